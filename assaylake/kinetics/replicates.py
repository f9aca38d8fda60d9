"""Replicate quality checks: outlier readings and undersampled (molecule, tissue, timepoint) cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative
from assaylake.functions.text import normalize_tissue
from assaylake.jobs import job
from assaylake.operators.joins import skew_safe_join
from assaylake.operators.medians import exact_medians
from assaylake.schemas import CONCENTRATION
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table

CELL_KEYS = ("molecule", "tissue", "timepoint")


def outlying_readings(
    measurements: DataFrame, factor: float = 4.0, min_replicates: int = 3
) -> DataFrame:
    """Return readings more than `factor` times above or below their cell's median, where that median is positive.

    A cell can contain an outlier only if its maximum exceeds `factor` times its minimum. A cheap
    aggregation finds those few candidate cells, and medians are computed only for them.
    """
    reading = F.col(CONCENTRATION)
    median = F.col("median")
    valid_measurements = measurements.filter(
        all_not_null(*CELL_KEYS) & is_non_negative(CONCENTRATION)
    )
    readings = valid_measurements.select(*CELL_KEYS, "mouse_id", reading)
    is_candidate = (F.count("*") >= min_replicates) & (
        F.max(reading) > factor * F.min(reading)
    )
    candidate_cells = materialize(
        readings.groupBy(*CELL_KEYS)
        .agg(is_candidate.alias("is_wide"))
        .filter("is_wide")
    ).frame
    candidate_readings = materialize(
        skew_safe_join(readings, candidate_cells, CELL_KEYS, "left_semi")
    ).frame
    return (
        skew_safe_join(
            candidate_readings,
            exact_medians(candidate_readings, CELL_KEYS, CONCENTRATION),
            CELL_KEYS,
        )
        .filter(
            (median > 0) & ((reading > factor * median) | (reading * factor < median))
        )
        .select(
            *readings.columns,
            median.alias("group_median"),
            F.col("n_values").alias("n_replicates"),
        )
    )


def undersampled_cells(measurements: DataFrame, min_mice: int = 3) -> DataFrame:
    """Return the cells of each molecule's sampling grid where fewer than `min_mice` mice have a valid reading.

    The grid is the Cartesian product of the molecule's tissues and timepoints, so cells that were never
    sampled are reported too. It is built from per-cell counts, not from raw rows.
    """
    sample_counts = (
        measurements.filter(
            all_not_null("molecule", "tissue") & (F.col("timepoint") >= 0)
        )
        .groupBy("molecule", normalize_tissue("tissue").alias("tissue"), "timepoint")
        .agg(
            F.count_distinct(
                F.when(is_non_negative(CONCENTRATION), F.col("mouse_id"))
            ).alias("n_mice"),
            F.count("*").alias("n_rows"),
        )
    )
    counts_by_timepoint = F.map_from_entries(
        F.collect_list(F.struct("timepoint", F.struct("n_mice", "n_rows")))
    )
    grid = (
        sample_counts.withColumn(
            "schedule", F.collect_set("timepoint").over(Window.partitionBy("molecule"))
        )
        .groupBy("molecule", "tissue")
        .agg(F.first("schedule").alias("schedule"), counts_by_timepoint.alias("counts"))
        .select(
            "molecule", "tissue", F.explode("schedule").alias("timepoint"), "counts"
        )
    )
    counts = F.try_element_at("counts", F.col("timepoint"))
    grid_counts = grid.select(
        *CELL_KEYS,
        *(F.zeroifnull(counts[name]).alias(name) for name in ("n_mice", "n_rows")),
    )
    return grid_counts.filter(F.col("n_mice") < min_mice)


@job
def replicate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among replicate readings, such as dilution errors."""
    return outlying_readings(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the molecule, tissue and timepoint combinations where too few mice have a valid reading."""
    return undersampled_cells(read_table(spark, data_dir, "in_vivo_measurements"))
