"""Exposure summaries across all studies: percentiles, sigma-clipped means and study coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative, is_positive
from assaylake.jobs import job
from assaylake.operators.clipping import sigma_clip
from assaylake.operators.medians import COARSE, exact_percentiles
from assaylake.schemas import CONCENTRATION
from assaylake.sources.tables import read_table

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2^14 registers per sketch give a standard error of 0.8 percent.
SKETCH_BITS = 14


def compute_exposure_percentiles(
    measurements: DataFrame, accuracy: int = 2_000, exact: bool = False
) -> DataFrame:
    """Compute `PERCENTILES` of valid concentrations per tissue and timepoint.

    Unless `exact` is set, results are approximate, with a rank error of at most n/`accuracy`.
    """
    keys = ("tissue", "timepoint")
    valid_df = measurements.filter(is_non_negative(CONCENTRATION))
    if not exact:
        estimates = F.percentile_approx(
            CONCENTRATION, list(PERCENTILES.values()), accuracy
        )
        percentile_cols = (
            estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
        )
        return valid_df.groupBy(*keys).agg(
            F.count("*").alias("n_values"), *percentile_cols
        )
    percents = [round(100 * fraction) for fraction in PERCENTILES.values()]
    percentiles_df = exact_percentiles(valid_df, keys, CONCENTRATION, percents, COARSE)
    pivoted_df = (
        percentiles_df.groupBy(*keys, "n_values")
        .pivot("percent", percents)
        .max("percentile")
    )
    return pivoted_df.toDF(*keys, "n_values", *PERCENTILES)


def compute_clipped_exposure(measurements: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the geometric mean per tissue, payload and timepoint after sigma clipping on the log scale."""
    keys = ["tissue", "payload", "timepoint"]
    valid_df = measurements.filter(
        all_not_null("tissue", "timepoint") & is_positive(CONCENTRATION)
    )
    clipped_df = sigma_clip(
        valid_df.withColumn("log", F.log(CONCENTRATION)),
        keys,
        "log",
        sigmas,
        cell_width=2**-15,
    )
    return clipped_df.select(
        *keys, "n_values", "n_kept", F.exp("mean").alias("geo_mean_concentration")
    )


def estimate_study_coverage(measurements: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of mice and proteins.

    A single scan builds two HyperLogLog sketches per run; only the sketches are shuffled and merged.
    """
    id_columns = {"mice": "mouse_id", "proteins": "protein_id"}
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    sketches = measurements.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(
                F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
            ).alias(f"{name}_sketch")
            for name, column in id_columns.items()
        ),
    )
    cumulative_window = Window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "run_id",
        "n_rows",
        *(
            _estimate_cardinality(F.col(f"{name}_sketch")).alias(name)
            for name in id_columns
        ),
        *(
            _estimate_cardinality(
                F.hll_union_agg(f"{name}_sketch").over(cumulative_window)
            ).alias(f"{name}_so_far")
            for name in id_columns
        ),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    The self-union forces a register-only estimate, which is independent of row order and partitioning.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


@job
def approx_exposure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate concentration percentiles per tissue and timepoint."""
    return compute_exposure_percentiles(
        read_table(spark, data_dir, "in_vivo_measurements")
    )


@job
def robust_tissue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geometric mean exposure after iteratively removing outliers beyond three standard deviations."""
    return compute_clipped_exposure(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def approx_study_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct mice and proteins measured, per run and cumulatively."""
    return estimate_study_coverage(read_table(spark, data_dir, "in_vivo_measurements"))
