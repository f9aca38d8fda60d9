"""Protein biodistribution: comparisons across tissues, against plasma and the control, and between payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.dates import parse_long_us_date
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative
from assaylake.jobs import job
from assaylake.operators.frames import with_columns_computed_once, with_suffix
from assaylake.operators.joins import skew_safe_join
from assaylake.schemas import CONCENTRATION
from assaylake.sources.tables import read_table

MAIN_TISSUES = ("plasma", "tumor", "liver", "kidney", "spleen")
CONTROL_PROTEIN = "PX-00000001"


def _filter_usable_measurements(
    measurements: DataFrame, *extra_required_cols: str
) -> DataFrame:
    has_required_values = all_not_null(
        "protein_id", "tissue", "timepoint", *extra_required_cols
    )
    return measurements.filter(has_required_values & is_non_negative(CONCENTRATION))


def plasma_ratios(measurements: DataFrame) -> DataFrame:
    """Compute tissue-to-plasma ratios within each mouse, then aggregate with equal weight per mouse.

    A window over each mouse's tissues supplies the plasma level, avoiding a second scan and a self-join.
    """
    mouse_keys = ("protein_id", "mouse_id", "timepoint")
    is_plasma = F.col("tissue") == "plasma"
    levels = (
        _filter_usable_measurements(measurements, "mouse_id")
        .groupBy(*mouse_keys, "tissue")
        .agg(F.avg(CONCENTRATION).alias("level"))
    )
    ratio = F.col("level") / F.col("plasma")
    return (
        levels.withColumn(
            "plasma",
            F.max(F.when(is_plasma, F.col("level"))).over(
                Window.partitionBy(*mouse_keys)
            ),
        )
        .filter(~is_plasma & (F.col("plasma") > 0))
        .groupBy("protein_id", "tissue", "timepoint")
        .agg(
            F.count("*").alias("n_mice"),
            F.avg(ratio).alias("mean_ratio"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def tissue_matrix(measurements: DataFrame) -> DataFrame:
    """Pivot mean concentrations to one column per main tissue and one for all others; null if unmeasured."""
    tissue = F.col("organ")
    tissue_conditions = {
        **{name: tissue == name for name in MAIN_TISSUES},
        "other_tissues": ~tissue.isin(*MAIN_TISSUES),
    }
    return (
        with_columns_computed_once(
            _filter_usable_measurements(measurements), organ=F.lower(F.trim("tissue"))
        )
        .groupBy("protein_id", "payload", "timepoint")
        .agg(
            *(
                F.avg(F.when(condition, F.col(CONCENTRATION))).alias(name)
                for name, condition in tissue_conditions.items()
            ),
            F.count("*").alias("n_observations"),
        )
    )


def relative_to_control(
    measurements: DataFrame, control_id: str = CONTROL_PROTEIN
) -> DataFrame:
    """Compute the fold change of each protein's mean over the control's in the same quarter, tissue and timepoint."""
    join_keys = ["quarter_start", "tissue", "timepoint"]
    readings = with_columns_computed_once(
        _filter_usable_measurements(measurements),
        quarter_start=F.trunc(parse_long_us_date(F.col("date")), "quarter"),
    )
    readings = readings.filter(all_not_null("quarter_start"))
    is_control = F.col("protein_id") == control_id
    mean = F.avg(CONCENTRATION)
    row_count = F.count("*")
    proteins = (
        readings.filter(~is_control)
        .groupBy("protein_id", *join_keys)
        .agg(mean.alias("mean_concentration"))
    )
    controls = (
        readings.filter(is_control)
        .groupBy(*join_keys)
        .agg(mean.alias("control_mean"), row_count.alias("n_control"))
    )
    return (
        skew_safe_join(proteins, controls, join_keys, "left")
        .fillna({"n_control": 0})
        .withColumn(
            "fold_of_control", F.try_divide("mean_concentration", "control_mean")
        )
    )


def compare_payloads(measurements: DataFrame, min_rows: int = 3) -> DataFrame:
    """Run Welch's t-test on each pair of a protein's payloads, per tissue and timepoint.

    The self-join uses per-payload aggregates, not raw measurements, and each pair produces one output row.
    """
    join_keys = ["protein_id", "tissue", "timepoint"]
    # Merging partial variances can leave floating-point error for constant values, so force their variance to zero.
    variance = F.when(
        F.min(CONCENTRATION) < F.max(CONCENTRATION), F.var_samp(CONCENTRATION)
    ).otherwise(0.0)
    payload_stats = (
        _filter_usable_measurements(measurements, "payload")
        .groupBy(*join_keys, "payload")
        .agg(
            F.count("*").alias("n"),
            F.avg(CONCENTRATION).alias("mean"),
            (variance / F.count("*")).alias("error"),
        )
        .filter(F.col("n") >= min_rows)
    )
    stats_a, stats_b = (
        with_suffix(payload_stats, side, but=join_keys) for side in "ab"
    )

    diff_variance = F.col("error_a") + F.col("error_b")
    dof_term_a, dof_term_b = (
        F.try_divide(F.col(f"error_{side}"), diff_variance) ** 2
        / (F.col(f"n_{side}") - 1)
        for side in "ab"
    )
    return (
        stats_a.join(stats_b.hint("merge"), join_keys)
        .filter(F.col("payload_a") < F.col("payload_b"))
        .select(
            *join_keys,
            *(f"{name}_{side}" for name in ("payload", "n", "mean") for side in "ab"),
            F.try_divide(
                F.col("mean_a") - F.col("mean_b"), F.sqrt(diff_variance)
            ).alias("t_statistic"),
            F.try_divide(F.lit(1.0), dof_term_a + dof_term_b).alias(
                "degrees_of_freedom"
            ),
        )
    )


@job
def tissue_to_plasma_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tissue uptake relative to plasma in the same mouse."""
    return plasma_ratios(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def biodistribution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean concentrations to one column per main tissue."""
    return tissue_matrix(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def control_normalized_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each protein's exposure to the control protein's in the same quarter."""
    return relative_to_control(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def payload_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the payload changes a protein's exposure."""
    return compare_payloads(read_table(spark, data_dir, "in_vivo_measurements"))
