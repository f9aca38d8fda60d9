"""Evenly sized shards that co-locate linked documents, using balanced label propagation. Built-in functions only.

Linked nodes start evenly distributed. In each pass, every node counts its edges into each shard and proposes a move to
the shard with the most. Each pair of shards gets a byte quota, based on what the two can swap and the target's free
capacity, and the highest-gain moves fill it (Ugander and Backstrom, "Balanced label propagation for partitioning
massive graphs", 2013). Isolated nodes can go anywhere, so they are assigned last to balance the shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.frames import (
    MAX_BROADCAST_ROWS,
    select_columns,
    salted_lookup,
    text_or_empty,
    materialize_with_origin,
)
from assaylake.operators.joins import skew_safe_join
from assaylake.operators.ordering import SLICE_COLUMN, with_running_total
from assaylake.session import get_target_parallelism
from assaylake.sources.scratch import Materialized, materialize, tidy

ID_BYTES = 8
LABEL_COLUMNS = ("node", "size", "shard")

# Two neighbours moving to each other's shard would only swap places. Each pass therefore allows a single direction,
# alternating where possible: only towards neighbours with a lower node id, or only towards those with a higher one.
MOVE_DIRECTIONS = ("downwards", "upwards")


@tidy
def shard_documents(
    documents: DataFrame, n_shards: int, slack: float = 0.0
) -> DataFrame:
    """Return each row's doc_id, `size` in bytes, `text_crc32`, `shard`, and `slot` (consecutive from 0 per shard).

    Identical texts are linked, so they share a shard unless they would exceed its capacity. Null text is treated as
    empty, and long texts are never split. Every row gets its own assignment, including duplicates and null ids.
    """
    text = text_or_empty()
    nodes = materialize_with_origin(
        select_columns(documents, "doc_id", "text").select(
            "doc_id",
            F.monotonically_increasing_id().alias("node"),
            (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    ).frame
    hubs = (
        nodes.groupBy("digest")
        .agg(F.min("node").alias("b"), F.count("*").alias("n_equal"))
        .filter("n_equal > 1")
    )
    links = salted_lookup(nodes, hubs, ["digest"]).select(F.col("node").alias("a"), "b")
    assignments = materialize(
        partition_graph(nodes, links, n_shards, slack).withColumn("one", F.lit(1))
    ).frame
    slots = with_running_total(
        _assign_slices(assignments, n_shards), ["shard"], "node", "one"
    )
    sharded = nodes.join(
        slots.select("node", "shard", F.col("total_before").alias("slot")), "node"
    )
    return sharded.select("doc_id", "size", "text_crc32", "shard", "slot")


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    max_passes: int = 30,
    min_gain: float = 0.01,
) -> DataFrame:
    """Assign a `shard` to each of the `nodes` (a unique bigint `node` and its `size`), cutting few `links` `a` - `b`.

    No shard exceeds its even share by more than the fraction `slack` plus one node. Iteration stops when no move has a
    gain, or when two consecutive passes each reduce the edge cut by less than the fraction `min_gain` of all links.
    The shards are valid after any number of passes. Links are undirected and deduplicated. Self-loops and links to
    null or unknown nodes are ignored.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    pairs = (
        select_columns(links, "a", "b")
        .filter("a != b")
        .select(F.expr("stack(2, a, b, b, a) AS (node, neighbour)"))
    )
    edges = materialize_with_origin(pairs.distinct())
    linked = edges.frame.select("node", F.lit(True).alias("linked")).distinct()
    flagged = (
        select_columns(nodes, "node", "size")
        .fillna({"size": 0})
        .join(linked, "node", "left")
        .fillna({"linked": False})
    )
    stored = materialize(
        flagged,
        total=F.sum("size"),
        largest=F.max("size"),
        linked=F.sum(F.when(F.col("linked"), F.col("size"))),
    )
    total_size, max_node_size, linked_size = (
        stored.totals[name] or 0 for name in ("total", "largest", "linked")
    )
    capacity = (1 + slack) * total_size / n_shards

    labels = materialize(
        _fill_shards(stored.frame.filter("linked"), [linked_size / n_shards] * n_shards)
    )
    loads, directions = _shard_loads(labels.frame, n_shards), MOVE_DIRECTIONS
    for _ in range(max_passes):
        proposals = _propose_moves(
            edges.frame, labels.frame, [capacity - load for load in loads]
        )
        with proposals as moves:
            if not (direction := next(filter(proposals.totals.get, directions), None)):
                break
            labels.discard()
            labels, loads = _apply_moves_within_quotas(
                moves.select(*LABEL_COLUMNS, f"{direction}.*"),
                loads,
                capacity,
                max_node_size,
            )
        if labels.totals["gain"] >= min_gain * edges.n_rows / 2:
            directions = sorted(
                MOVE_DIRECTIONS, key=lambda candidate: candidate == direction
            )
        elif not (
            directions := [
                candidate for candidate in directions if candidate != direction
            ]
        ):
            break
    edges.discard()
    isolated_labels = _fill_shards(
        stored.frame.filter("NOT linked"), _water_fill(loads, total_size - linked_size)
    )
    return labels.frame.select(*LABEL_COLUMNS).union(isolated_labels)


def _propose_moves(
    edges: DataFrame, labels: DataFrame, free_capacities: Sequence[float]
) -> Materialized:
    """Add to `labels` each node's best `target` shard and its `gain` in uncut edges, for each of `MOVE_DIRECTIONS`.

    The totals indicate, per direction, whether the shards' `free_capacities` or a swap allow any node to move.
    """
    neighbour_shards = labels.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    is_lower = F.col("neighbour") < F.col("node")
    direction_flags = (
        F.bool_or(condition).alias(name)
        for name, condition in zip(MOVE_DIRECTIONS, (is_lower, ~is_lower))
    )
    labelled_edges = salted_lookup(edges, neighbour_shards, ["neighbour"])
    votes = labelled_edges.groupBy("node", "target").agg(
        F.count("*").alias("votes"), *direction_flags
    )
    is_external = F.col("target") != F.col("shard")

    def select_best_move(direction: str) -> Column:
        best = F.max(
            F.when(
                is_external & F.col(direction),
                F.struct("votes", F.xxhash64("node", "target").alias("lot"), "target"),
            )
        )
        gain = best["votes"] - F.sum(F.when(~is_external, F.col("votes")).otherwise(0))
        return F.when(
            gain > 0, F.struct(best["target"].alias("target"), gain.alias("gain"))
        ).alias(direction)

    def has_feasible_move(direction: str) -> Column:
        target = F.col(direction)["target"]
        has_capacity = (
            F.count_if(F.col("size") <= F.get(F.lit(list(free_capacities)), target)) > 0
        )
        sources = F.collect_set(F.when(target.isNotNull(), F.col("shard")))
        return has_capacity | F.arrays_overlap(F.collect_set(target), sources)

    proposals = (
        labels.join(votes, "node")
        .groupBy(*LABEL_COLUMNS)
        .agg(*map(select_best_move, MOVE_DIRECTIONS))
    )
    return materialize(
        proposals,
        **{direction: has_feasible_move(direction) for direction in MOVE_DIRECTIONS},
    )


def _apply_moves_within_quotas(
    proposals: DataFrame, loads: Sequence[int], capacity: float, max_node_size: int
) -> tuple[Materialized, list[int]]:
    """Apply the moves that fit their quotas, and return the new labels and shard loads.

    Nodes are indivisible, so swaps can be uneven. If that overloads a shard, retry using free capacity only.
    """
    free_capacities = [capacity - load for load in loads]
    labels = materialize(
        _accept_moves(proposals, free_capacities, swap=True), gain=F.sum("gain")
    )
    new_loads = _shard_loads(labels.frame, len(loads))
    if max(new_loads) <= capacity + max_node_size:
        return labels, new_loads
    labels.discard()
    labels = materialize(
        _accept_moves(proposals, free_capacities, swap=False), gain=F.sum("gain")
    )
    return labels, _shard_loads(labels.frame, len(loads))


def _accept_moves(
    proposals: DataFrame, free_capacities: Sequence[float], swap: bool
) -> DataFrame:
    flow_keys = ["shard", "target"]
    moves = proposals.filter(F.col("target").isNotNull())
    flows = moves.groupBy(*flow_keys).agg(F.sum("size").alias("demand"))
    pair_window = Window.partitionBy(F.least(*flow_keys), F.greatest(*flow_keys))
    swap_quota = F.when(
        F.lit(swap) & (F.count("*").over(pair_window) == 2),
        F.min("demand").over(pair_window),
    ).otherwise(0)
    # An overloaded shard has negative free capacity, so it receives less than it sends.
    demand_share = F.try_divide(
        "demand", F.sum("demand").over(Window.partitionBy("target"))
    )
    capacity_quota = F.lit(list(free_capacities))[F.col("target")] * demand_share
    quotas = flows.select(
        *flow_keys, (swap_quota + F.coalesce(capacity_quota, F.lit(0))).alias("quota")
    )

    prioritized_moves = _assign_slices(
        moves, len(free_capacities), priority=F.floor(F.log2("gain"))
    )
    quota_lookup = (
        F.broadcast(quotas)
        if len(free_capacities) ** 2 <= MAX_BROADCAST_ROWS
        else quotas
    )
    moves_with_quota = skew_safe_join(
        with_running_total(prioritized_moves, flow_keys, "node", "size"),
        quota_lookup,
        flow_keys,
    )
    fits = F.col("total_before") + F.col("size") <= F.col("quota")
    new_shard = F.when(fits, F.col("target")).otherwise(F.col("shard"))
    gain = F.when(fits, F.col("gain")).otherwise(0)
    updated_labels = moves_with_quota.withColumns(
        {"shard": new_shard, "gain": gain}
    ).select(*LABEL_COLUMNS, "gain")
    return updated_labels.union(
        proposals.filter(F.col("target").isNull()).select(*LABEL_COLUMNS, F.lit(0))
    )


def _assign_slices(
    nodes: DataFrame, n_groups: int, priority: Column | None = None
) -> DataFrame:
    """Hash each group's nodes into enough slices to occupy all tasks. Nodes with higher `priority` sort first."""
    n_slices = math.ceil(4 * get_target_parallelism(nodes.sparkSession) / n_groups)
    bucket = F.pmod(F.xxhash64("node"), F.lit(n_slices))
    return nodes.withColumn(
        SLICE_COLUMN, bucket if priority is None else bucket - priority * n_slices
    )


def _fill_shards(nodes: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Fill shards to their `capacities` with nodes in pseudo-random order, rounding to the nearest node boundary."""
    upper_bounds = F.lit([*map(float, accumulate(capacities[:-1])), math.inf])
    midpoint = F.col("total_before") + F.col("size") / 2
    strides = F.lit(
        [2**power for power in reversed(range(len(capacities).bit_length()))]
    )

    def binary_search_step(shard: Column, stride: Column) -> Column:
        return F.when(
            F.get(upper_bounds, shard + stride - 1) <= midpoint, shard + stride
        ).otherwise(shard)

    running_totals = with_running_total(_assign_slices(nodes, 1), [], "node", "size")
    return running_totals.select(
        "node",
        "size",
        F.aggregate(strides, F.lit(0), binary_search_step).alias("shard"),
    )


def _shard_loads(labels: DataFrame, n_shards: int) -> list[int]:
    size_by_shard = dict(labels.groupBy("shard").sum("size").collect())
    return [size_by_shard.get(shard, 0) for shard in range(n_shards)]


def _water_fill(loads: Sequence[int], amount: int) -> list[float]:
    """Return each shard's allocation of `amount`, raising the least loaded shards to a common level."""
    level = min(
        (amount + prefix_sum) / count
        for count, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(level - load, 0.0) for load in loads]
