"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.session import get_target_parallelism


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_suffix(df: DataFrame, suffix: str, but: Collection[str] = ()) -> DataFrame:
    """Rename each column to `<name>_<suffix>`, except those in `but`, so that a table can be joined twice."""
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in but}
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    When Spark pushes a filter through a projection, it inlines the column's expression at every
    reference. Generator output cannot be inlined, so the columns are wrapped in a single-row generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` across the whole cluster ahead of compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few tasks.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a plain scan if it has fewer partitions than there are cores. Large inputs are unchanged."""
    return (
        spread(df)
        if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files of `df` without reading them. Non-file sources count as very large."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
