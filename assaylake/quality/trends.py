"""Detect data quality regressions and distribution shifts across runs and deliveries."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.operators.ordering import distribution_gaps
from assaylake.quality.checks import run_all_checks
from assaylake.schemas import CONCENTRATION, STAGED_TABLES
from assaylake.sources.tables import read_table, read_tables


def build_scorecard(
    findings: DataFrame,
    staged: Mapping[str, DataFrame],
    min_relative_increase: float = 0.25,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return the failure rate per run, table and failed check, along with the rate across all earlier runs.

    `got_worse` is true if the increase exceeds both `min_relative_increase` times the earlier rate and
    `z_threshold` standard errors. Both windows operate on pre-aggregated counts, one row per run.
    """

    def sum_prior_runs(count_col: str, *keys: str) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy(*keys).orderBy("run_id")
        ) - F.col(count_col)

    row_counts = (
        union_all(
            df.select(F.lit(name).alias("table_name"), "run_id")
            for name, df in staged.items()
        )
        .groupBy("table_name", "run_id")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("rows_before", sum_prior_runs("n_rows", "table_name"))
    )
    failure_counts = (
        findings.groupBy("table_name", "run_id", "check_name")
        .agg(F.sum("n_rows").alias("n_failing"))
        .withColumn(
            "failing_before", sum_prior_runs("n_failing", "table_name", "check_name")
        )
    )
    failure_rate = F.col("n_failing") / F.col("n_rows")
    prior_rate = F.try_divide("failing_before", "rows_before")
    pooled_rate = (F.col("n_failing") + F.col("failing_before")) / (
        F.col("n_rows") + F.col("rows_before")
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / F.col("n_rows") + F.try_divide(F.lit(1), "rows_before"))
    )
    increase_threshold = F.greatest(
        z_threshold * std_error, min_relative_increase * prior_rate
    )
    return failure_counts.join(row_counts, ["table_name", "run_id"]).select(
        "run_id",
        "table_name",
        "check_name",
        "n_rows",
        "n_failing",
        failure_rate.alias("share"),
        prior_rate.alias("earlier_share"),
        F.coalesce(failure_rate - prior_rate > increase_threshold, F.lit(False)).alias(
            "got_worse"
        ),
    )


def detect_distribution_shifts(
    staged: DataFrame,
    delivery: DataFrame,
    min_ks_statistic: float = 0.2,
    significance: float = 0.001,
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on valid concentrations for each tissue and timepoint in both tables.

    `is_shifted` is true if the KS statistic (`gap`) is at least `min_ks_statistic` and statistically significant.
    This catches unit changes and instrument drift even when every reading passes its range check.
    """
    keys = ["tissue", "timepoint"]
    valid_dfs = (
        df.filter(all_not_null(*keys) & is_non_negative(CONCENTRATION))
        for df in (staged, delivery)
    )
    ks_stats = distribution_gaps(*valid_dfs, keys, CONCENTRATION).toDF(
        *keys, "n_staged", "n_delivered", "gap"
    )
    critical_value = F.sqrt(
        -math.log(significance / 2)
        / 2
        * (1 / F.col("n_staged") + 1 / F.col("n_delivered"))
    )
    return ks_stats.withColumn(
        "is_shifted",
        F.col("gap") >= F.greatest(critical_value, F.lit(min_ks_statistic)),
    )


@job
def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each check's failure rate per run and flag regressions."""
    staged = {name: read_table(spark, data_dir, name) for name in STAGED_TABLES}
    return build_scorecard(run_all_checks(staged), staged)


@job
def delivery_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tissues and timepoints where the new delivery's concentration distribution differs from the staged data."""
    return detect_distribution_shifts(
        *read_tables(spark, data_dir, "in_vivo_measurements", "in_vivo_delivery")
    )
