"""Per-protein affinity: summary statistics, pH sensitivity and values as of each in vivo sampling date."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.buffers import extract_buffer_ph
from assaylake.functions.dates import parse_long_us_date, parse_short_us_date
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import (
    geometric_mean,
    is_finite,
    is_non_negative,
    is_positive,
)
from assaylake.jobs import job
from assaylake.operators.frames import with_columns_computed_once
from assaylake.operators.joins import as_of_join
from assaylake.operators.medians import exact_medians
from assaylake.schemas import CLEANING_THRESHOLD, CONCENTRATION
from assaylake.sources.tables import read_table, read_tables

NEUTRAL_PH, HIGHEST_PH = 7, 14


def filter_valid_affinity(experiments: DataFrame) -> DataFrame:
    """Return experiments with a non-null protein ID and a finite, positive affinity."""
    return experiments.filter(all_not_null("protein_id") & is_positive("affinity"))


def summarize_binding(
    catalog: DataFrame, experiments: DataFrame, threshold: float = CLEANING_THRESHOLD
) -> DataFrame:
    """Return each catalog protein's experiment count and statistics for its finite affinities above `threshold`."""
    passes_threshold = is_finite("affinity") & (F.col("affinity") > threshold)
    affinities = experiments.filter(all_not_null("protein_id")).select(
        "protein_id",
        F.when(passes_threshold, F.col("affinity")).alias("kept"),
        F.when(passes_threshold, F.col("batch")).alias("batch"),
    )
    statistics = affinities.groupBy("protein_id").agg(
        F.count("*").alias("n_experiments"),
        F.count("kept").alias("n_kept"),
        F.count_distinct("batch").alias("n_batches"),
        geometric_mean(F.col("kept")).alias("geo_mean_affinity"),
        F.min("kept").alias("min_affinity"),
        F.max("kept").alias("max_affinity"),
    )
    return (
        catalog.select("protein_id")
        .filter(all_not_null("protein_id"))
        .distinct()
        .join(statistics, "protein_id", "left")
        .join(exact_medians(affinities, ["protein_id"], "kept"), "protein_id", "left")
        .select(
            "protein_id",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("n_experiments", "n_kept", "n_batches")
            ),
            "geo_mean_affinity",
            F.col("median").alias("median_affinity"),
            "min_affinity",
            "max_affinity",
        )
    )


def ph_sensitivity(experiments: DataFrame, min_ph_values: int = 3) -> DataFrame:
    """Regress log affinity on buffer pH for each protein with at least `min_ph_values` distinct pH values."""
    with_ph = with_columns_computed_once(
        filter_valid_affinity(experiments), ph=extract_buffer_ph("buffer_conditions")
    )
    log_affinity = F.log("affinity")
    centered_ph = F.col("ph") - NEUTRAL_PH
    by_protein = with_ph.filter(F.col("ph") <= HIGHEST_PH).groupBy("protein_id")
    fits = by_protein.agg(
        F.count_distinct("ph").alias("n_ph_values"),
        F.count("*").alias("n_experiments"),
        F.min("ph").alias("min_ph"),
        F.max("ph").alias("max_ph"),
        F.regr_slope(log_affinity, centered_ph).alias("slope"),
        F.exp(F.regr_intercept(log_affinity, centered_ph)).alias("affinity_at_ph7"),
    )
    return fits.filter(F.col("n_ph_values") >= min_ph_values).drop("n_ph_values")


def group_by_experiment_day(experiments: DataFrame) -> GroupedData:
    """Group valid experiments by protein and `experiment_day`, dropping rows with a missing or invalid date."""
    with_dates = with_columns_computed_once(
        filter_valid_affinity(experiments),
        experiment_day=parse_short_us_date(F.col("experiment_date")),
    )
    return with_dates.filter(all_not_null("experiment_day")).groupBy(
        "protein_id", "experiment_day"
    )


def affinity_when_sampled(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the daily mean concentration per protein and tissue, with the latest affinity as of that date."""
    samples = (
        measurements.filter(all_not_null("protein_id") & is_non_negative(CONCENTRATION))
        .groupBy("protein_id", "date", "tissue")
        .agg(F.avg(CONCENTRATION).alias("mean_concentration"))
    )
    # Each date has only one representation in this format, so it is safe to parse after aggregating.
    with_dates = with_columns_computed_once(
        samples, sample_date=parse_long_us_date(F.col("date"))
    ).filter(all_not_null("sample_date"))
    joined = as_of_join(
        with_dates.select("protein_id", "sample_date", "tissue", "mean_concentration"),
        group_by_experiment_day(experiments).agg(F.avg("affinity").alias("affinity")),
        ["protein_id"],
        at="sample_date",
        since="experiment_day",
    )
    return joined.withColumn("age_days", F.datediff("sample_date", "experiment_day"))


@job
def binding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binding statistics for every catalog protein after threshold cleaning."""
    return summarize_binding(
        *read_tables(spark, data_dir, "protein_info", "protein_binding")
    )


@job
def binding_ph_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each protein's affinity changes with the pH of the assay buffer."""
    return ph_sensitivity(read_table(spark, data_dir, "protein_binding"))


@job
def affinity_at_sampling_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's in vivo samples to the protein's most recent binding result."""
    return affinity_when_sampled(
        *read_tables(spark, data_dir, "in_vivo_measurements", "protein_binding")
    )
