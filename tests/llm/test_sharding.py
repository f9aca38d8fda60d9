"""Test that shards are balanced, have contiguous slots, and keep the edge cut small."""

import random
import zlib
from collections import Counter, defaultdict

from assaylake.llm.queries import balanced_shards
from assaylake.llm.sharding import partition_graph, shard_documents
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import corpus, make_edge_case_rows


def assert_valid_shards(assignments, rows, n_shards):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts],
    )
    shards = [
        [row for row in assignments if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    target_size = sum(row.size for row in assignments) / n_shards
    max_row_size = max(row.size for row in assignments)
    for shard_rows in shards:
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max_row_size


def shards_by_text(assignments):
    shard_counts = defaultdict(Counter)
    for row in assignments:
        shard_counts[row.text_crc32][row.shard] += 1
    return shard_counts


def test_job_balances_shards_and_colocates_duplicates(spark, lab, without_python):
    assignments = without_python(balanced_shards(spark, lab)).collect()
    assert_valid_shards(
        assignments,
        [(row["doc_id"], row["text"]) for row in read_rows(lab, "documents")],
        24,
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    assert all(len(shards) == 1 for shards in shards_by_text(assignments).values())


def test_oversized_group_fills_a_shard_without_overloading_it(spark):
    rows = [
        (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04d}")
        for doc_id in range(1_800)
    ]
    assignments = shard_documents(corpus(spark, rows), 6).collect()
    assert_valid_shards(assignments, rows, 6)
    assert max(shards_by_text(assignments)[zlib.crc32(b"copy")].values()) >= 290


def test_assigns_all_edge_case_rows(spark):
    assert_valid_shards(
        shard_documents(corpus(spark, make_edge_case_rows()), 20).collect(),
        make_edge_case_rows(),
        20,
    )


def test_colocates_communities_when_no_nodes_are_isolated(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(5)
    ]
    nodes_df = spark.createDataFrame(
        [(node, 10) for node in range(800)], "node long, size long"
    )
    edges_df = spark.createDataFrame([*edges, (1, None), (2, 5_000)], "a long, b long")
    shard_by_node = dict(
        partition_graph(nodes_df, edges_df, 4, slack=0.05, max_passes=4)
        .select("node", "shard")
        .collect()
    )
    assert (
        len(shard_by_node) == 800
        and max(Counter(shard_by_node.values()).values()) <= 1.05 * 200 + 1
    )
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.15 * len(
        edges
    )


def test_empty_input_returns_no_rows(spark):
    assert not shard_documents(corpus(spark, []), 3).collect()
