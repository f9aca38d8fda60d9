"""Store measurements partitioned by run, and reload a single run by overwriting its partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.numbers import is_finite
from assaylake.jobs import job
from assaylake.operators.lineage import tag_run
from assaylake.plans.runs import REGISTRY, latest_run
from assaylake.quality.validation import conform_to_schema, require_columns
from assaylake.schemas import CONCENTRATION, SAMPLE_KEY
from assaylake.session import task_count_for_rows
from assaylake.sources.store import WriteResult
from assaylake.sources.tables import read_with_file_schema, read_table
from assaylake.sources.warehouse import Table, open_output_warehouse

MEASUREMENTS_BY_RUN = "in_vivo_measurements_by_run"


def write_partitioned_by_run(table: Table, measurements: DataFrame) -> WriteResult:
    """Overwrite `table` with `measurements`, partitioned by `run_id`.

    Range partitioning by run, input partition and sample key co-locates small runs and distributes large ones evenly,
    even if they come from one input partition. Each task sorts its partition before writing, so the partition count
    scales with the row count to keep partition size bounded.
    """
    range_cols = [
        "run_id",
        "task",
        *(name for name in SAMPLE_KEY if name in measurements.columns),
    ]
    partitioned_df = measurements.withColumn("task", F.spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(
        task_count_for_rows(measurements.count()), *range_cols
    )
    return table.replace(partitioned_df.drop("task"), partition_by="run_id")


def replace_run(table: Table, delivery: DataFrame, run_id: int) -> WriteResult:
    """Overwrite the `run_id` partition with `delivery`, leaving other partitions' files untouched."""
    require_columns(delivery, schemas.MEASUREMENT_SCHEMA.names, "The in vivo delivery")
    return table.replace_partition(
        tag_run(
            conform_to_schema(delivery, schemas.MEASUREMENT_SCHEMA), run_id, "long"
        ),
        "run_id",
        run_id,
    )


def summarize_runs(measurements: DataFrame) -> DataFrame:
    """Return the row count, distinct protein count and mean finite concentration per run."""
    return measurements.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("protein_id").alias("n_proteins"),
        F.avg(F.when(is_finite(CONCENTRATION), F.col(CONCENTRATION))).alias(
            "mean_concentration"
        ),
    )


@job
def rerun_replace_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the latest run from the new delivery, preserve earlier runs, and return a summary of every run."""
    table = open_output_warehouse(spark, output_dir).table(MEASUREMENTS_BY_RUN)
    if not table.exists:
        write_partitioned_by_run(
            table, read_with_file_schema(spark, data_dir, "in_vivo_measurements")
        )
    run_id, _ = latest_run(read_table(spark, data_dir, REGISTRY))
    replace_run(
        table, read_with_file_schema(spark, data_dir, "in_vivo_delivery"), run_id
    )
    return summarize_runs(table.read())
