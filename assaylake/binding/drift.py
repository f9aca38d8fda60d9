"""Drift monitoring for the binding assay.

Window functions run over daily aggregates, so even the control protein has only one row per calendar day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.binding.affinity import group_by_experiment_day
from assaylake.jobs import job
from assaylake.sources.tables import read_table


def _daily_sums(experiments: DataFrame) -> DataFrame:
    grouped = group_by_experiment_day(experiments)
    return grouped.agg(
        F.count("*").alias("n_experiments"), F.sum(F.log("affinity")).alias("logs")
    )


def control_chart(experiments: DataFrame, baseline_days: int = 90) -> DataFrame:
    """Compare each protein's daily geometric mean affinity with its baseline over the preceding `baseline_days`."""
    baseline_window = (
        Window.partitionBy("protein_id")
        .orderBy(F.unix_date("experiment_day"))
        .rangeBetween(-baseline_days, -1)
    )
    n_baseline = F.sum("n_experiments").over(baseline_window)
    baseline_log_sum = F.sum("logs").over(baseline_window)
    return (
        _daily_sums(experiments)
        .withColumns({"n_before": n_baseline, "logs_before": baseline_log_sum})
        .select(
            "protein_id",
            "experiment_day",
            "n_experiments",
            F.exp(F.col("logs") / F.col("n_experiments")).alias("day_affinity"),
            F.zeroifnull("n_before").alias("n_baseline"),
            F.exp(F.col("logs_before") / F.col("n_before")).alias("baseline_affinity"),
        )
        .withColumn("fold_change", F.try_divide("day_affinity", "baseline_affinity"))
    )


def day_shifts(
    experiments: DataFrame, fold_threshold: float = 1.5, min_proteins: int = 5
) -> DataFrame:
    """Compute each day's fold change in affinity against the same proteins' other days, weighting proteins equally.

    `is_shifted` is true if at least `min_proteins` could be compared and the fold change exceeds `fold_threshold`
    in either direction. This indicates an instrument or reagent problem rather than a change in any one protein.
    """
    protein_window = Window.partitionBy("protein_id")
    n = F.col("n_experiments")
    log_sum = F.col("logs")
    other_days_mean = F.try_divide(
        F.sum(log_sum).over(protein_window) - log_sum, F.sum(n).over(protein_window) - n
    )
    n_proteins = F.count("shift")
    mean_shift = F.avg("shift")
    return (
        _daily_sums(experiments)
        .withColumn("shift", log_sum / n - other_days_mean)
        .groupBy("experiment_day")
        .agg(
            F.sum(n).alias("n_experiments"),
            n_proteins.alias("n_proteins"),
            F.exp(mean_shift).alias("fold_shift"),
            (
                (n_proteins >= min_proteins)
                & (F.abs(mean_shift) > math.log(fold_threshold))
            ).alias("is_shifted"),
        )
    )


@job
def binding_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor assay drift by comparing each protein's daily affinity with its own preceding 90 days."""
    return control_chart(read_table(spark, data_dir, "protein_binding"))


@job
def binding_day_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the binding assay read systematically high or low across proteins."""
    return day_shifts(read_table(spark, data_dir, "protein_binding"))
