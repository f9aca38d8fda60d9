"""Connected components by iterative randomized contraction.

Each iteration maps every node to its neighbour with the lowest random priority and drops the
resulting self-loops. This removes a constant fraction of the nodes, so the number of iterations is
logarithmic in the size of the largest component, regardless of its diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import skew_safe_join
from assaylake.sources.scratch import materialize

# Number of edges a task buffers in memory for local contraction.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return one row per `node` of the bigint edges `a` - `b`, labelled with a representative node as `component`."""
    mappings, previous_stars = [], None
    while True:
        salt = F.lit(len(mappings))
        ranked = edges.select(
            "a",
            "b",
            F.xxhash64("a", salt).alias("a_rank"),
            F.xxhash64("b", salt).alias("b_rank"),
        )
        stars = materialize(
            ranked.mapInArrow(
                lambda batches: _batches_to_stars(batches, max_local_edges),
                "a long, b long",
            )
        )
        if previous_stars:
            previous_stars.discard()
        previous_stars = stars
        if mappings and not stars.n_rows:
            break
        # Each star centre is its own neighbour, so the lowest-priority node maps to itself.
        adjacency = stars.frame.select(
            F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("neighbour")
        )
        mapping = adjacency.groupBy("node").agg(
            F.min_by("neighbour", F.xxhash64("neighbour", salt)).alias("component")
        )
        mappings.append(materialize(mapping).frame)
        contracted = _relabel_nodes(
            _relabel_nodes(stars.frame, "a", mappings[-1]), "b", mappings[-1]
        ).filter(F.col("a") != F.col("b"))
        edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()

    previous_stars.discard()
    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "component", labels)
    return labels


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `mapping`, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    joined = skew_safe_join(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _batches_to_stars(
    batches: Iterator[pa.RecordBatch], max_local_edges: int
) -> Iterator[pa.RecordBatch]:
    """Convert each chunk of edges to star graphs with the same connectivity, with `b` as the centre."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_local_edges):
            buffer.append(batch.slice(start, max_local_edges))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= max_local_edges:
                yield _edges_to_stars(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _edges_to_stars(pa.Table.from_batches(buffer))


def _edges_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes, (src, dst) = nodes[rank_order], np.split(
        np.argsort(rank_order)[inverse_indices], 2
    )
    return pa.record_batch(
        {"a": nodes, "b": nodes[lowest_reachable(len(nodes), src, dst)]}
    )


def lowest_reachable(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node reachable from each node of an in-memory graph with nodes 0 to `n_nodes` - 1."""
    parent = np.arange(n_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent
