"""Exact deduplication using a tree merge of sorted digest runs. Uses only built-in Spark functions.

Each input partition produces one sorted run of distinct digests. The runs are then merged in a binomial tree:
each level merges runs whose IDs differ only in their lowest bits and combines equal digests into a single entry.
A run is stored as segments, one per digest range, and each merge subdivides the ranges by its fan-in.
This keeps segment sizes stable and gives the root the same parallelism as the leaves.
Texts are read once and never shuffled, and even a text with a billion duplicates takes only one entry per run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.frames import (
    ORIGIN_COLUMN,
    let,
    select_columns,
    salted_lookup,
    filter_kept_documents,
    text_hash,
    text_or_empty,
    materialize_with_origin,
)
from assaylake.sources.scratch import tidy

KeepPolicy = Literal["smallest", "largest"]

# Number of leading digest bits (15 hex digits) used to assign digests to ranges.
PREFIX_BITS = 60

# The lower bits of `monotonically_increasing_id` hold the row number within a partition.
ROW_NUMBER_MASK = 2**33 - 1


def exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return doc_id, `keep_id` (the retained duplicate), `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Texts are compared in full without normalization, and null is treated as empty. SHA-256 matches
    are verified at every merge level using the text length and a second, independent hash.
    Repeated rows are all counted and get the same result. A null ID is kept only if its group has no non-null ID.
    """
    text = text_or_empty()
    fingerprint = F.struct(F.octet_length(text).alias("n_bytes"), text_hash())
    entries = select_columns(documents, "doc_id", "text").select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        fingerprint.alias("witness"),
    )
    return group_digests(entries, keep, fan_in).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "witness.text_hash",
    )


@tidy
def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Deduplicate by text, preserving all columns. Ties between rows with the same ID and text are broken arbitrarily."""
    return filter_kept_documents(documents, exact_duplicates(documents, keep))


def group_digests(
    entries: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 8,
    segment_size: int = 1024,
) -> DataFrame:
    """Add `keep_id` and `group_size` to rows with doc_id, a binary `digest` of at least eight bytes, and a `witness`.

    To guard against hash collisions, entries must match on both `digest` and `witness`, which may be the text itself.
    `fan_in` is the number of runs merged at once. It must be a power of two; 2 gives a standard binomial tree.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two, not {fan_in}")
    select_keep_id = {"smallest": F.array_min, "largest": F.array_max}[keep]
    materialized = materialize_with_origin(
        entries.withColumn(
            "row_number", F.monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK)
        ),
        last_run=F.coalesce(F.max(ORIGIN_COLUMN), F.lit(0)),
        last_row=F.coalesce(F.max("row_number"), F.lit(0)),
    )
    fan_in_bits = fan_in.bit_length() - 1
    range_bits = (materialized.totals["last_row"] // segment_size).bit_length()
    runs = _build_sorted_runs(materialized.frame, range_bits, select_keep_id)
    for _ in range(0, materialized.totals["last_run"].bit_length(), fan_in_bits):
        range_bits += fan_in_bits
        runs = _merge_runs(runs, fan_in_bits, range_bits, select_keep_id)

    duplicate_groups = (
        runs.select(F.inline("segment")).filter("group_size > 1").drop("prefix")
    )
    return salted_lookup(
        materialized.frame, duplicate_groups, ["digest", "witness"]
    ).select(
        *entries.columns,
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_sorted_runs(
    entries: DataFrame, range_bits: int, select_keep_id: Callable[[Column], Column]
) -> DataFrame:
    """Build the leaf runs: one sorted `segment` of a partition's distinct entries per `run` and `digest_range`."""
    distinct_entries = entries.groupBy(
        F.col(ORIGIN_COLUMN).alias("run"), "digest", "witness"
    ).agg(
        select_keep_id(F.array(F.min("doc_id"), F.max("doc_id"))).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    prefix = F.conv(F.substring(F.hex("digest"), 1, PREFIX_BITS // 4), 16, 10).cast(
        "long"
    )
    entry = F.struct("prefix", "digest", "witness", "keep_id", "group_size")
    return (
        distinct_entries.withColumn("prefix", prefix)
        .groupBy(
            "run", _digest_range(F.col("prefix"), range_bits).alias("digest_range")
        )
        .agg(F.sort_array(F.collect_list(entry)).alias("segment"))
    )


def _merge_runs(
    runs: DataFrame,
    fan_in_bits: int,
    range_bits: int,
    select_keep_id: Callable[[Column], Column],
) -> DataFrame:
    """Merge runs whose IDs differ only in the lowest `fan_in_bits` bits, then split by `range_bits`-bit digest prefix."""

    def merge_duplicates(duplicates: Column) -> Column:
        group_size = F.aggregate(
            duplicates["group_size"],
            F.lit(0).cast("long"),
            lambda total, count: total + count,
        )
        return (
            duplicates[0]
            .withField("keep_id", select_keep_id(duplicates["keep_id"]))
            .withField("group_size", group_size)
        )

    grouped_runs = runs.groupBy(
        F.shiftright("run", fan_in_bits).alias("run"), "digest_range"
    )
    # Spark's array sort detects and merges presorted subsequences, which here are the input segments.
    merged = grouped_runs.agg(
        F.sort_array(F.flatten(F.collect_list("segment"))).alias("entries")
    )
    digest_groups = _split_on_key_change(
        F.col("entries"), lambda entry: F.struct(entry["digest"], entry["witness"])
    )
    segments = _split_on_key_change(
        F.transform(digest_groups, merge_duplicates),
        lambda entry: _digest_range(entry["prefix"], range_bits),
    )
    exploded = merged.select("run", F.explode(segments).alias("segment"))
    return exploded.withColumn(
        "digest_range", _digest_range(F.col("segment")[0]["prefix"], range_bits)
    )


def _digest_range(prefix: Column, range_bits: int) -> Column:
    return F.shiftright(prefix, PREFIX_BITS - range_bits)


def _split_on_key_change(values: Column, key: Callable[[Column], Column]) -> Column:
    """Split a non-empty array into subarrays of consecutive elements with the same `key`."""

    def split_array(items: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return F.when(
                index.between(1, F.size(items) - 1),
                key(items[index]) != key(items[index - 1]),
            ).otherwise(True)

        def slice_items(start: Column, end: Column) -> Column:
            return F.transform(F.sequence(start, end - 1), lambda index: items[index])

        def split_at(boundaries: Column) -> Column:
            return F.zip_with(
                F.slice(boundaries, 1, F.size(boundaries) - 1),
                F.slice(boundaries, 2, F.size(boundaries)),
                slice_items,
            )

        return let(F.filter(F.sequence(F.lit(0), F.size(items)), is_boundary), split_at)

    return let(values, split_array)
