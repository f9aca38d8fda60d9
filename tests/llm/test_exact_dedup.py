"""Test exact deduplication against the equivalent SQL and brute-force text comparison."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from assaylake.jobs import equivalent_sql
from assaylake.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    group_digests,
)
from assaylake.llm.frames import filter_kept_documents
from assaylake.llm.queries import exact_duplicate_groups
from tests.helpers import assert_same_rows, query, settings
from tests.llm.corpora import corpus, collect_ids_and_texts, make_edge_case_rows, prose


def brute_force_duplicate_groups(rows, select_id):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        yield doc_id, select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        ), len(group_ids)


def test_job_matches_equivalent_sql(spark, lab, without_python):
    columns, expected = query(
        lab, equivalent_sql(exact_duplicate_groups), ["documents"]
    )
    actual = without_python(exact_duplicate_groups(spark, lab))
    assert actual.columns == columns
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_edge_case_rows_by_text(spark, keep, choose):
    rows = make_edge_case_rows()
    expected = [
        (*group, group[0] == group[1], sha256((text or "").encode()).hexdigest())
        for group, (_, text) in zip(brute_force_duplicate_groups(rows, choose), rows)
    ]
    assert_same_rows(
        exact_duplicates(corpus(spark, rows), keep).drop("text_hash"), expected
    )


@pytest.mark.parametrize("fan_in, n_partitions", [(2, 11), (4, 1)])
def test_hash_collisions_do_not_merge_distinct_texts_at_any_level(
    spark, fan_in, n_partitions
):
    rows = [(doc_id, f"text {doc_id * 7 % 90}") for doc_id in range(400)]
    weak_digest = F.unhex(F.md5((F.crc32("text") % 20).cast("string"))).alias("digest")
    digests_df = corpus(spark, rows, n_partitions).select(
        "doc_id", weak_digest, F.col("text").alias("witness")
    )
    actual = group_digests(digests_df, fan_in=fan_in, segment_size=8)
    assert_same_rows(
        actual.select("doc_id", "keep_id", "group_size"),
        brute_force_duplicate_groups(rows, min),
    )


def test_hot_key_is_spread_across_partitions(spark):
    text = F.when(F.col("id") % 3 == 0, "copied").otherwise(F.col("id").cast("string"))
    documents = spark.range(0, 9_000, 1, 40).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        actual = (
            exact_duplicates(documents)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
            .to_pylist()
        )
    partition_counts = Counter(
        row["task"]
        for row in actual
        if (row["keep_id"], row["group_size"]) == (0, 3_000)
    )
    assert partition_counts.total() == 3_000 and max(partition_counts.values()) < 1_000


def test_keeps_one_row_per_text_with_and_without_broadcast(spark):
    documents = corpus(spark, make_edge_case_rows())
    expected = Counter(
        [
            (1, prose(1)),
            (2, prose(2)),
            (None, prose(3)),
            (4, None),
            *make_edge_case_rows()[-3:],
        ]
    )
    assert collect_ids_and_texts(drop_exact_duplicates(documents)) == expected
    assert (
        collect_ids_and_texts(
            filter_kept_documents(
                documents, exact_duplicates(documents), max_broadcast_rows=0
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_ids_and_texts(drop_exact_duplicates(corpus(spark, [])))


def test_invalid_arguments_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="power of two"):
        exact_duplicates(corpus(spark, []), fan_in=3)
    with pytest.raises(ValueError, match="text"):
        exact_duplicates(corpus(spark, []).drop("text"))
