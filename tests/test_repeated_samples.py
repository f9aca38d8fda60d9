"""Test that sample deduplication bounds the rows per task, even with few input and shuffle partitions."""

from collections import Counter

from pyspark.sql import functions as F

from assaylake import session
from assaylake.updates.samples import get_latest_samples
from tests.helpers import assert_same_rows, frame, reading, settings


def test_partition_count_scales_with_sample_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    rows = [reading(mouse_id=f"M{i}") for i in range(2_000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        samples_df = get_latest_samples(
            frame(spark, "in_vivo_measurements", rows).coalesce(1)
        )
        partition_sizes = Counter(
            row.task
            for row in samples_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == len(rows) and max(partition_sizes.values()) < 200


def test_resolves_conflicts_using_distinct_values_with_and_without_run_id(spark):
    rows = [
        reading(value, run_id=run_id)
        for value, run_id in [(9.0, 1), (1.0, 2), (1.0, 2), (3.0, 2), (7.0, None)]
    ]
    rows += [reading(value, mouse_id="M2", run_id=None) for value in (4.0, 4.0, 6.0)]
    samples_df = get_latest_samples(frame(spark, "in_vivo_measurements", rows))
    expected = [
        ("P1-TOX", "M1", "liver", 24, 2, 2.0, 5, True),
        ("P1-TOX", "M2", "liver", 24, None, 5.0, 3, True),
    ]
    assert_same_rows(samples_df, expected)
