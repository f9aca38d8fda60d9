"""Tests for cluster-scale behavior: column pruning, skew handling and writes that tolerate task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from assaylake.binding import batch_effects
from assaylake.jobs import equivalent_sql
from assaylake.operators import joins
from assaylake.operators.joins import skew_safe_join
from assaylake.session import SQL_DEFAULTS, build_session
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table
from assaylake.updates.catalog import upsert_protein_catalog
from assaylake.updates.samples import resolve_repeated_samples, upsert_in_vivo_delivery
from tests.helpers import assert_same_rows, executed_plan, final_plan, query, settings

# Lower the thresholds so Spark plans kilobytes of test data as it would gigabytes on a cluster.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_samples_with_and_without_conflicts_share_one_shuffle(spark, awkward_lab):
    plan = final_plan(resolve_repeated_samples(spark, awkward_lab))
    assert "ReusedExchange" in plan and len(scanned_columns(plan)) == 2


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_self_join_with_aggregate_splits_skewed_partition(spark, hot_key):
    n_rows = 60_000
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(
        (F.col("id") % 997).cast("string")
    )
    df = spark.range(0, n_rows, 1, 24).select(
        join_key.alias("key"), F.sha1(F.col("id").cast("string")).alias("filler")
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("filler"), F.max("filler"), F.max("count")
        )
        partition_stats = stats_df.collect()
    assert "skew=true" in executed_plan(stats_df)
    assert (
        sum(row[1] for row in partition_stats) == n_rows
        and max(row[3] for row in partition_stats) == n_rows // 3
    )
    assert max(row[1] for row in partition_stats) < n_rows / 20


def test_batch_correction_avoids_control_skew_and_uses_bucketed_joins(
    spark, monkeypatch
):
    def materialize_spy(df, **totals):
        if "curvature" in totals:
            plans.append(executed_plan(df))
            bucket_files = [path for path in df.inputFiles() if "-buckets-" in path]
            row_counts.extend(
                row[1]
                for row in spark.read.parquet(*bucket_files)
                .groupBy("_metadata.file_path")
                .count()
                .collect()
            )
        return materialize(df, **totals)

    n_rows, plans, row_counts = 9_000, [], []
    monkeypatch.setattr(batch_effects, "CELLS_PER_PART", 50)
    monkeypatch.setattr(batch_effects, "materialize", materialize_spy)
    columns = (
        "if(id % 3 = 0, 'control', string(id)) AS protein_id",
        "if(id % 3 = 1, 'large', string(id)) AS batch",
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        batch_effects.batch_corrected(
            spark.range(n_rows).selectExpr(*columns, "2D AS affinity")
        )
    assert plans and all(plan.count("Bucketed: true") == 2 for plan in plans)
    assert max(row_counts) < n_rows / 10
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize("max_hashes", [0, joins.MAX_BROADCAST_HASHES])
@pytest.mark.parametrize("job", [upsert_in_vivo_delivery, upsert_protein_catalog])
def test_large_upserts_match_reference_sql(
    spark, awkward_lab, monkeypatch, job, max_hashes
):
    monkeypatch.setattr(joins, "LARGE_UPSERT_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", max_hashes)
    assert_same_rows(
        job(spark, awkward_lab), query(awkward_lab, equivalent_sql(job))[1]
    )


def fail_first_task_attempt(df):
    """Wrap `df` so the first attempt of each task fails after yielding all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_duplicate_rows_or_totals(spark, warehouse):
    numbers_df = fail_first_task_attempt(spark.range(0, 1000, 1, 4))
    result = materialize(numbers_df, total=F.sum("id"))
    assert (result.n_rows, result.totals["total"], result.frame.count()) == (
        1000,
        sum(range(1000)),
        1000,
    )
    assert warehouse.replace("numbers", numbers_df).row_count == 1000
    assert_same_rows(warehouse.read("numbers"), spark.range(1000))


def test_caller_settings_override_defaults(spark):
    timezone_key = "spark.sql.session.timeZone"
    assert spark.conf.get(timezone_key) == SQL_DEFAULTS[timezone_key]
    with settings(spark, {timezone_key: "Asia/Tokyo"}):
        assert build_session().conf.get(timezone_key) == "Asia/Tokyo"
