"""DataFrame helpers shared by the corpus operators. They use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import skew_safe_join
from assaylake.sources.scratch import Materialized, materialize

ORIGIN_COLUMN = "origin"
PACKED_ROW_COLUMN = "whole_row"

# Default broadcast threshold for `size_aware_join`. Assumes rows of a few dozen bytes.
MAX_BROADCAST_ROWS = 500_000


def select_columns(df: DataFrame, *names: str, whole_row: bool = False) -> DataFrame:
    """Select only `names` to avoid collisions with an operator's own columns. Duplicate names resolve to the first.

    With `whole_row`, all columns are also packed into the `PACKED_ROW_COLUMN` struct for `unpack_rows` to restore.
    """
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"Missing columns: {missing}")
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    selected_cols = [
        F.col(f"column_{df.columns.index(name)}").alias(name) for name in names
    ]
    return renamed.select(
        *selected_cols, *([F.struct("*").alias(PACKED_ROW_COLUMN)] if whole_row else [])
    )


def unpack_rows(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Expand the struct packed by `select_columns`, restoring the column names of `original_df`."""
    return df.select(f"{PACKED_ROW_COLUMN}.*").toDF(*original_df.columns)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def materialize_with_origin(df: DataFrame, **totals: Column) -> Materialized:
    """Materialize `df` with each row's partition ID in `ORIGIN_COLUMN`, so later task retries cannot change it."""
    return materialize(df.withColumn(ORIGIN_COLUMN, F.spark_partition_id()), **totals)


def salted_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `df` to `lookup`, which has one row per key, using the `ORIGIN_COLUMN` of `df` as a salt.

    Each source partition looks up a key once and gets its own copy of the match, so even a hot key
    covering a third of the rows stays as widely distributed as it was in the input.
    """
    salted_matches = df.select(*keys, ORIGIN_COLUMN).distinct().join(lookup, list(keys))
    return df.join(salted_matches, [*keys, ORIGIN_COLUMN], "left")


def size_aware_join(
    df: DataFrame,
    lookup: Materialized,
    keys: Sequence[str],
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run a null-safe join, broadcasting a `lookup` of at most `max_broadcast_rows` to avoid shuffling a wide `df`."""
    return skew_safe_join(
        df,
        (
            F.broadcast(lookup.frame)
            if lookup.n_rows <= max_broadcast_rows
            else lookup.frame
        ),
        keys,
        how,
    )


def filter_kept_documents(
    documents: DataFrame,
    keep_flags: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the `documents` marked as kept in `keep_flags` (doc_id, text_hash, kept), deduplicated by ID and text."""
    keys = ["doc_id", "text_hash"]
    key_stats = keep_flags.groupBy(*keys).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_equal")
    )
    dropped_or_duplicate_keys = materialize(
        key_stats.filter("NOT kept OR n_equal > 1"), n_kept=F.count_if("kept")
    )
    packed_rows = select_columns(documents, "doc_id", "text", whole_row=True).select(
        "doc_id", text_hash(), PACKED_ROW_COLUMN
    )
    retained_rows = size_aware_join(
        packed_rows, dropped_or_duplicate_keys, keys, "left_anti", max_broadcast_rows
    )
    if dropped_or_duplicate_keys.totals["n_kept"]:
        duplicate_rows = size_aware_join(
            packed_rows, dropped_or_duplicate_keys, keys, "inner", max_broadcast_rows
        ).filter("kept")
        retained_rows = retained_rows.union(
            duplicate_rows.groupBy(*keys).agg(F.first(PACKED_ROW_COLUMN))
        )
    return unpack_rows(retained_rows, documents)
