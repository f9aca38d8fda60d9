"""Trace staged rows back to the runs and code versions that loaded them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.dates import parse_long_us_date
from assaylake.functions.nulls import all_not_null
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.plans.runs import REGISTRY, latest_run
from assaylake.schemas import SAMPLE_KEY
from assaylake.sources.tables import read_table

COUNT_COLUMNS = {
    "protein_binding": "n_binding",
    "protein_info": "n_info",
    "protein_developability_metrics": "n_metrics",
    "in_vivo_measurements": "n_in_vivo",
}


def trace_runs(
    registry: DataFrame, staged: Mapping[str, DataFrame], late_after_days: int = 60
) -> DataFrame:
    """Return per-table row counts, the sample date range and the late sample count for each registered or staged run.

    Rows are pre-aggregated by run and date string, so parsing and joining operate on daily counts.
    """
    staged_rows = union_all(
        table.select(
            "run_id",
            F.lit(COUNT_COLUMNS[name]).alias("counted_as"),
            *({"date"} & set(table.columns)),
        )
        for name, table in staged.items()
    )
    daily_counts = (
        staged_rows.groupBy("run_id", "counted_as", "date")
        .count()
        .withColumn("day", parse_long_us_date(F.col("date")))
    )
    runs = registry.withColumnRenamed("id", "run_id").withColumn(
        "registered", F.lit(True)
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        daily_counts.join(runs, "run_id", "full")
        .groupBy(
            "run_id",
            F.col("registered").isNotNull().alias("registered"),
            "de_version",
            "start_date_time",
        )
        .agg(
            *(
                count_where(F.col("counted_as") == name).alias(name)
                for name in COUNT_COLUMNS.values()
            ),
            F.min("day").alias("first_sample"),
            F.max("day").alias("last_sample"),
            count_where(
                F.datediff(F.col("start_date_time").cast("date"), "day")
                > late_after_days
            ).alias("n_late"),
        )
    )


def find_samples_missing_from_run(measurements: DataFrame, run_id: int) -> DataFrame:
    """Count the samples missing from `run_id` per molecule, and find the oldest run needed to retain them."""
    samples = (
        measurements.filter(all_not_null(*SAMPLE_KEY))
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.when(~F.bool_or(F.col("run_id") == run_id), F.max("run_id")).alias(
                "last_held_by"
            )
        )
    )
    molecules = samples.groupBy("molecule").agg(
        F.count("*").alias("n_samples"),
        F.count("last_held_by").alias("n_left_behind"),
        F.min("last_held_by").alias("oldest_run_needed"),
    )
    return molecules.filter(F.col("n_left_behind") > 0)


@job
def run_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each run staged, including empty runs and late-arriving samples."""
    staged = {name: read_table(spark, data_dir, name) for name in COUNT_COLUMNS}
    return trace_runs(read_table(spark, data_dir, REGISTRY), staged)


@job
def samples_left_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples the latest run did not reload, which would be missing from tables built from that run alone."""
    run_id, _ = latest_run(read_table(spark, data_dir, REGISTRY))
    return find_samples_missing_from_run(
        read_table(spark, data_dir, "in_vivo_measurements"), run_id
    )
