"""Compute the Pareto front (skyline) of three criteria per group without an all-pairs comparison.

Every dominated point is dominated by a point on the front, so any subset can be pruned
independently. Each task prunes its own partition first, which usually leaves few enough points for
a single sweep per group.

If the criteria conflict and many points remain, the first two are range-partitioned into slices. A
dominating point then lies in the same slice of the first criterion, in the same slice of the second,
or in lower slices of both. Two per-slice sweeps handle the first two cases. The last case only
needs the minimum of the third criterion in each grid cell.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.operators.joins import skew_safe_join
from assaylake.operators.ordering import compute_slice_bounds, with_slice
from assaylake.sources.scratch import Materialized, materialize

POINTS_PER_TASK = 200_000
SCALING_AGGREGATES = {"mean": F.avg, "spread": F.stddev_pop}

# Number of slices per axis. A group's grid has at most GRID_SIZE ** 2 cells.
GRID_SIZE = 64


def pareto_front(
    df: DataFrame,
    group: str,
    costs: Sequence[Column],
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the non-dominated rows of each group for three finite `costs`, where lower is better.

    One row dominates another if it is no worse in all three costs and better in at least one.
    """
    point_cols = [group, "x", "y", "z"]
    scaling_aggs = {
        f"{name}_{axis}": agg_fn(axis)
        for axis in "xyz"
        for name, agg_fn in SCALING_AGGREGATES.items()
    }
    materialized = materialize(
        df.withColumns(dict(zip("xyz", costs, strict=True))), **scaling_aggs
    )
    candidates = materialize(
        _filter_dominated_in_partition(
            _prefilter_dominated(materialized, group).distinct(), group
        )
    )
    if candidates.n_rows <= points_per_task:
        front = _filter_dominated_in_partition(
            candidates.frame.repartition(group), group
        )
    else:
        front = _pareto_front_by_slices(candidates.frame, group)
    return skew_safe_join(
        materialized.frame, front.select(*point_cols), point_cols, "left_semi"
    ).select(*df.columns)


def _prefilter_dominated(materialized: Materialized, group: str) -> DataFrame:
    """Drop the points dominated by their group's pivot, the point with the lowest maximum standardized cost.

    The pivot alone usually dominates most of its group.
    """
    points = materialized.frame.select(group, *"xyz")
    stats = materialized.totals
    max_scaled_cost = F.greatest(
        *(
            (F.col(axis) - stats[f"mean_{axis}"]) / (stats[f"spread_{axis}"] or 1)
            for axis in "xyz"
        )
    )
    pivots = points.groupBy(group).agg(
        F.min_by(F.struct(*"xyz"), max_scaled_cost).alias("leader")
    )
    is_non_dominated = F.expr(
        "x < leader.x OR y < leader.y OR z < leader.z OR struct(x, y, z) = leader"
    )
    return (
        skew_safe_join(points, pivots, [group]).filter(is_non_dominated).drop("leader")
    )


def _pareto_front_by_slices(candidates: DataFrame, group: str) -> DataFrame:
    points = candidates
    for axis in "xy":
        points = with_slice(
            points,
            F.col(axis),
            compute_slice_bounds(candidates, F.col(axis), GRID_SIZE),
            f"{axis}_slice",
        )
        points = _filter_dominated_in_partition(
            points.repartition(group, f"{axis}_slice"), group
        )
    points = materialize(points).frame
    joined = skew_safe_join(
        points,
        _min_z_of_lower_cells(points, group),
        [group, "x_slice", "y_slice"],
        "left",
    )
    return joined.filter(F.col("best_z").isNull() | (F.col("z") < F.col("best_z")))


def _min_z_of_lower_cells(points: DataFrame, group: str) -> DataFrame:
    """Return `best_z` for each grid cell: the minimum z over the cells that are lower in both x and y."""
    cells = points.groupBy(group, "x_slice", "y_slice").agg(F.min("z").alias("z"))
    # Pad each grid row to the group's full width so that the running minimum propagates down every column.
    grid = (
        cells.withColumn(
            "y_slices", F.collect_set("y_slice").over(Window.partitionBy(group))
        )
        .groupBy(group, "x_slice")
        .agg(
            F.first("y_slices").alias("y_slices"),
            F.map_from_entries(F.collect_list(F.struct("y_slice", "z"))).alias("zs"),
        )
        .select(group, "x_slice", "zs", F.explode("y_slices").alias("y_slice"))
    )

    def build_preceding_window(partition_by: str, order_by: str) -> WindowSpec:
        return (
            Window.partitionBy(group, partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    row_min_z = F.min(F.try_element_at("zs", F.col("y_slice"))).over(
        build_preceding_window("x_slice", "y_slice")
    )
    row_minima = grid.select(group, "x_slice", "y_slice", row_min_z.alias("best_z"))
    return row_minima.withColumn(
        "best_z", F.min("best_z").over(build_preceding_window("y_slice", "x_slice"))
    )


def _filter_dominated_in_partition(points: DataFrame, group: str) -> DataFrame:
    """Drop the points that are dominated within their own partition. `points` must be distinct."""
    return points.sortWithinPartitions(group, "x", "y", "z").mapInArrow(
        partial(_sweep_skyline, group), points.schema
    )


def _sweep_skyline(
    group: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-dominated points of batches sorted by group, x, y and z.

    The only state is a 2D front: the minimum z so far for each y, with z decreasing as y increases.
    """
    current_group, ys, zs = object(), [], []
    for batch in batches:
        keep_mask = []
        for group_key, y, z in zip(
            *(batch[column].to_pylist() for column in (group, "y", "z"))
        ):
            if group_key != current_group:
                current_group, ys, zs = group_key, [], []
            index = bisect_right(ys, y)
            keep_mask.append(index == 0 or z < zs[index - 1])
            if keep_mask[-1]:
                start = end = bisect_left(ys, y)
                while end < len(zs) and zs[end] >= z:
                    end += 1
                ys[start:end], zs[start:end] = [y], [z]
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
