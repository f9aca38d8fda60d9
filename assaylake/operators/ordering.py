"""Running totals, ranks and lag/lead values for groups that are too large for one task.

A window function sorts each group in a single task. To avoid that, the sort column is first
range-partitioned into slices of roughly equal size. One window runs within each slice of a group,
and a second window over per-slice aggregates supplies the offsets and boundary values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.operators.joins import skew_safe_join
from assaylake.session import get_target_parallelism
from assaylake.sources.scratch import materialize

SLICE_COLUMN = "slice"
SLICES_PER_TASK = 4

# Keeps the quantile sketch used for the slice bounds below a megabyte.
MAX_SLICES = 4_096

# From this magnitude on, distinct integers can round to the same double.
MAX_EXACT_INTEGER = 2**53


def compute_slice_bounds(
    df: DataFrame, sort_key: Column, max_slices: int = MAX_SLICES
) -> list[float]:
    """Return approximate quantiles that split `sort_key` into even slices. They affect load balance, never results.

    This scans `df` unless one slice is enough, so materialize it first. Per-task sketches are tree-aggregated.
    """
    n_slices = min(
        SLICES_PER_TASK * get_target_parallelism(df.sparkSession), max_slices
    )
    if n_slices <= 1:
        return []
    probabilities = [i / n_slices for i in range(n_slices)]
    return df.select(sort_key.cast("double").alias("number")).approxQuantile(
        "number", probabilities, 1 / (4 * n_slices)
    )


def with_slice(
    df: DataFrame,
    sort_key: Column,
    bounds: Sequence[float],
    output_col: str = SLICE_COLUMN,
) -> DataFrame:
    """Add the index of the slice that a finite `sort_key` falls into. Equal values share a slice."""
    splits = [-math.inf, *sorted(set(bounds or [0.0])), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="sliced_number", outputCol=output_col
    )
    sliced = bucketizer.transform(
        df.withColumn("sliced_number", sort_key.cast("double") + 0.0)
    )
    return sliced.withColumn(output_col, F.col(output_col).cast("int")).drop(
        "sliced_number"
    )


def slice_by_range(
    df: DataFrame, sort_key: Column, tiebreak: Column | None = None
) -> DataFrame:
    """Materialize `df` and add `SLICE_COLUMN` based on ranges of `sort_key`.

    A skewed value that would fill several slices is split further by `tiebreak`, if given.
    """
    materialized = materialize(df).frame
    bounds = compute_slice_bounds(materialized, sort_key)
    sliced = with_slice(materialized, sort_key, bounds)
    skewed_values = {
        bound
        for bound, next_bound in pairwise(bounds)
        if bound == next_bound and abs(bound) < MAX_EXACT_INTEGER
    }
    if tiebreak is None or not skewed_values:
        return sliced
    # A slice includes its lower bound, so the tied rows sort before all other rows in it.
    n_subslices = MAX_SLICES + 2
    is_tied = sort_key.isin(*skewed_values)
    subslice = F.when(is_tied, F.col("part")).otherwise(n_subslices - 1)
    subsliced = with_slice(
        sliced,
        tiebreak,
        compute_slice_bounds(materialized.filter(is_tied), tiebreak),
        "part",
    )
    return subsliced.withColumn(
        SLICE_COLUMN, F.col(SLICE_COLUMN) * n_subslices + subslice
    ).drop("part")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, amount_col: str
) -> DataFrame:
    """Add `total_before`, the sum of `amount_col` over the group's preceding rows, and `group_total`.

    `df` must be sliced by `order_by`, which must be unique within a group. Without `keys`, all rows form one group.
    """
    slice_totals = df.groupBy(*keys, SLICE_COLUMN).agg(
        F.sum(amount_col).alias("slice_total")
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    offsets = slice_totals.select(
        *keys,
        SLICE_COLUMN,
        (F.sum("slice_total").over(group_window) - F.col("slice_total")).alias(
            "offset"
        ),
        F.sum("slice_total").over(_unbounded_frame(group_window)).alias("group_total"),
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_by)
    local_totals = df.withColumn(
        "total_before", F.sum(amount_col).over(slice_window) - F.col(amount_col)
    )
    joined = skew_safe_join(local_totals, offsets, [*keys, SLICE_COLUMN])
    return joined.withColumn(
        "total_before", F.col("total_before") + F.col("offset")
    ).drop("offset")


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the 1-based `position`, the `group_size`, and the lag (`previous`) and lead (`following`) of `value`.

    `df` must be sliced by the first column of `order_by`, and `value` must not be null.
    """
    sort_key = F.struct(*order_by)
    slice_stats = df.groupBy(*keys, SLICE_COLUMN).agg(
        F.count("*").alias("size"),
        F.min_by(value, sort_key).alias("first"),
        F.max_by(value, sort_key).alias("last"),
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    slice_context = slice_stats.select(
        *keys,
        SLICE_COLUMN,
        (F.sum("size").over(group_window) - F.col("size")).alias("offset"),
        F.sum("size").over(_unbounded_frame(group_window)).alias("group_size"),
        F.lag("last").over(group_window).alias("before_slice"),
        F.lead("first").over(group_window).alias("after_slice"),
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    local_neighbours = df.withColumns(
        {
            "position": F.row_number().over(slice_window),
            "previous": F.lag(value).over(slice_window),
            "following": F.lead(value).over(slice_window),
        }
    )
    joined = skew_safe_join(
        local_neighbours, slice_context, [*keys, SLICE_COLUMN]
    ).withColumns(
        {
            "position": F.col("offset") + F.col("position"),
            "previous": F.coalesce("previous", "before_slice"),
            "following": F.coalesce("following", "after_slice"),
        }
    )
    return joined.drop("offset", "before_slice", "after_slice")


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank the finite `value_col` within each group, returning one row per group and distinct value.

    `mean_rank` is the average rank of the tied rows, and `share` is the fraction of the group at or
    below the value. Ties are aggregated before sorting, so a skewed value becomes a single row.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("n_tied"))
    ranked = with_running_total(
        slice_by_range(counts, F.col(value_col)), keys, value_col, "n_tied"
    )
    n_below = F.col("total_before")
    n_tied = F.col("n_tied")
    return ranked.select(
        *keys,
        value_col,
        (n_below + (n_tied + 1) / 2).alias("mean_rank"),
        ((n_below + n_tied) / F.col("group_total")).alias("share"),
    )


def rank_correlation(
    pairs: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return `n_pairs` and `spearman` per group. Ties get their mean rank; `spearman` is null if a side is constant."""
    ranks = value_ranks(
        pairs.unpivot(list(keys), [x, y], "side", "value"), [*keys, "side"], "value"
    )
    ranks = materialize(ranks.drop("share")).frame
    for side in (x, y):
        renames = {"value": side, "mean_rank": f"{side}_rank"}
        side_ranks = (
            ranks.filter(F.col("side") == side).drop("side").withColumnsRenamed(renames)
        )
        pairs = skew_safe_join(pairs, side_ranks, [*keys, side])
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = F.stddev_pop(f"{x}_rank") * F.stddev_pop(f"{y}_rank")
    correlation = F.try_divide(F.covar_pop(f"{x}_rank", f"{y}_rank"), stddev_product)
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"), F.when(both_vary, correlation).alias("spearman")
    )


def distribution_gaps(
    first: DataFrame, second: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `n_first`, `n_second` and the Kolmogorov-Smirnov statistic `gap` for each group present in both inputs.

    The statistic is the largest absolute difference between the two empirical CDFs of the finite `value_col`.
    """
    combined = first.select(*keys, value_col, F.lit(1).alias("n")).union(
        second.select(*keys, value_col, F.lit(0))
    )
    counts = combined.groupBy(*keys, value_col).agg(
        F.sum("n").alias("first"), F.sum(1 - F.col("n")).alias("second")
    )
    counts = slice_by_range(counts, F.col(value_col))
    sample_sizes = counts.groupBy(*keys).agg(
        F.sum("first").alias("n_first"), F.sum("second").alias("n_second")
    )
    step = F.col("first") / F.col("n_first") - F.col("second") / F.col("n_second")
    cdf_steps = skew_safe_join(
        counts, sample_sizes.filter("n_first > 0 AND n_second > 0"), keys
    ).withColumn("step", step)
    ks_statistic = F.max(F.abs(F.col("total_before") + F.col("step"))).alias("gap")
    return (
        with_running_total(cdf_steps, keys, value_col, "step")
        .groupBy(*keys, "n_first", "n_second")
        .agg(ks_statistic)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based row number as `place`.

    Spark optimizes this pattern into a window group limit: each task keeps `limit` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
