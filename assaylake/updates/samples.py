"""Compare, upsert and deduplicate samples that are delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative
from assaylake.jobs import job
from assaylake.operators.joins import upsert, skew_safe_join
from assaylake.operators.lineage import tag_run
from assaylake.quality.validation import conform_to_schema
from assaylake.schemas import AD_HOC_RUN_ID, CONCENTRATION, SAMPLE_KEY
from assaylake.session import (
    run_concurrently,
    get_target_parallelism,
    task_count_for_rows,
)
from assaylake.sources.store import WriteResult
from assaylake.sources.tables import (
    bootstrap_table,
    read_with_file_schema,
    read_table,
    read_tables,
)
from assaylake.sources.warehouse import Table, Warehouse, open_output_warehouse

MEASUREMENTS = "in_vivo_measurements"
INCOMPLETE_SAMPLES = "in_vivo_incomplete_samples"


def merge_delivery(
    warehouse: Warehouse, delivery: DataFrame, run_id: int, into: str = MEASUREMENTS
) -> WriteResult:
    """Upsert a delivery by sample key, replacing each sample's existing rows with its distinct incoming rows.

    Rows with an incomplete sample key are quarantined under this run's id. If the table is
    partitioned by run, only the partitions containing a delivered sample are rewritten. Extra
    columns are preserved, and a delivery with missing columns is rejected.
    """
    incoming_df = tag_run(
        conform_to_schema(delivery, schemas.MEASUREMENT_SCHEMA), run_id, "long"
    )
    has_complete_key = all_not_null(*SAMPLE_KEY)
    return run_concurrently(
        warehouse.spark,
        lambda: _merge_samples(
            warehouse.table(into), incoming_df.filter(has_complete_key), run_id
        ),
        lambda: warehouse.table(INCOMPLETE_SAMPLES).replace_partition(
            incoming_df.filter(~has_complete_key), "run_id", run_id
        ),
    )[0]


def _merge_samples(table: Table, samples: DataFrame, run_id: int) -> WriteResult:
    existing_df = table.read()
    if table.partition_by != "run_id":
        return table.replace(upsert(existing_df, samples.distinct(), SAMPLE_KEY))
    superseded_df = skew_safe_join(
        existing_df, samples.select(*SAMPLE_KEY), SAMPLE_KEY, "left_semi"
    )
    affected_runs = {
        run_id,
        *(
            row.run_id
            for row in superseded_df.select("run_id").distinct().take(len(table.paths))
        ),
    }
    merged_df = upsert(
        existing_df.filter(F.col("run_id").isin(*affected_runs)),
        samples.distinct(),
        SAMPLE_KEY,
    )
    return table.replace_partitions(
        merged_df.hint("rebalance", "run_id"), "run_id", affected_runs
    )


def compare_delivery(staged_df: DataFrame, delivery: DataFrame) -> DataFrame:
    """Count the samples that are new, unchanged, changed or not re-sent for each delivered molecule.

    A sample is unchanged if each of its readings occurs on both sides. Two aggregations determine this
    without collecting a sample's readings into an array.
    """
    incoming_df = delivery.filter(all_not_null(*SAMPLE_KEY)).select(
        *SAMPLE_KEY, CONCENTRATION, F.lit(True).alias("is_new")
    )
    existing_df = staged_df.filter(all_not_null(*SAMPLE_KEY)).select(
        *SAMPLE_KEY, CONCENTRATION, F.lit(False).alias("is_new")
    )
    matched_df = skew_safe_join(
        existing_df,
        incoming_df.select("molecule").distinct(),
        ["molecule"],
        "left_semi",
    )

    in_delivery = F.col("sent")
    in_staged = F.col("held")
    is_unchanged = F.col("same")
    samples = (
        matched_df.unionByName(incoming_df)
        .groupBy(*SAMPLE_KEY, CONCENTRATION)
        .agg(
            F.bool_or("is_new").alias("sent"), F.bool_or(~F.col("is_new")).alias("held")
        )
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.bool_and(in_delivery & in_staged).alias("same"),
            F.bool_or(in_delivery).alias("sent"),
            F.bool_or(in_staged).alias("held"),
        )
    )
    return samples.groupBy("molecule").agg(
        F.count_if(~in_staged).alias("n_new"),
        F.count_if(is_unchanged).alias("n_unchanged"),
        F.count_if(in_delivery & in_staged & ~is_unchanged).alias("n_changed"),
        F.count_if(~in_delivery).alias("n_not_resent"),
    )


def get_latest_samples(measurements: DataFrame) -> DataFrame:
    """Return one value per sample: the mean of its distinct valid readings in the latest run that has any.

    Nearly all samples have a single value and are resolved by one aggregation. Only conflicting samples are
    joined back to their readings. Rows are repartitioned before grouping, with the partition count based on the
    row count: map-side aggregation would barely reduce the data and would hold a whole input split in memory.
    """
    n_partitions = task_count_for_rows(
        measurements.count(), get_target_parallelism(measurements.sparkSession)
    )
    valid_df = measurements.filter(
        all_not_null(*SAMPLE_KEY) & is_non_negative(CONCENTRATION)
    )
    by_sample = valid_df.repartition(n_partitions, *SAMPLE_KEY).groupBy(*SAMPLE_KEY)
    samples = by_sample.agg(
        F.max("run_id").alias("run_id"),
        F.max(CONCENTRATION).alias(CONCENTRATION),
        F.count("*").alias("n_rows"),
        (F.min(CONCENTRATION) < F.max(CONCENTRATION)).alias("conflicting"),
    )
    # Wrap the run id in an array to make the join null-safe.
    join_keys = [*SAMPLE_KEY, "run"]
    run_key = F.array("run_id").alias("run")
    readings = valid_df.select(
        *SAMPLE_KEY, run_key, F.col(CONCENTRATION).alias("reading")
    ).repartition(n_partitions, *join_keys)
    # Both branches keep every column of `samples` so that Spark can reuse its shuffle exchange.
    conflicts = (
        samples.filter("conflicting")
        .select("*", run_key)
        .repartition(n_partitions, *join_keys)
    )
    latest_readings = readings.join(
        conflicts.hint("shuffle_hash"), join_keys
    ).distinct()
    resolved_df = (
        latest_readings.groupBy(*conflicts.columns)
        .agg(F.avg("reading").alias("mean"))
        .drop("run")
    )
    return samples.filter(~F.col("conflicting")).union(
        resolved_df.withColumn(CONCENTRATION, F.col("mean")).drop("mean")
    )


@job
def upsert_in_vivo_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int = AD_HOC_RUN_ID,
) -> DataFrame:
    """Upsert a delivery of new, corrected and re-sent samples into the staged measurements, and return the result."""
    warehouse = open_output_warehouse(spark, output_dir)
    bootstrap_table(warehouse, data_dir, MEASUREMENTS)
    merge_delivery(
        warehouse, read_with_file_schema(spark, data_dir, "in_vivo_delivery"), run_id
    )
    return warehouse.read(MEASUREMENTS)


@job
def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per molecule how many samples the new delivery would add, change or omit."""
    return compare_delivery(
        *read_tables(spark, data_dir, MEASUREMENTS, "in_vivo_delivery")
    )


@job
def resolve_repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent and re-assayed measurements to one current value per sample, and flag conflicts."""
    return get_latest_samples(read_table(spark, data_dir, MEASUREMENTS))
