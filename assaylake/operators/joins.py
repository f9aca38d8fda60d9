"""Joins that stay parallel when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.text import quoted
from assaylake.operators.frames import estimate_scan_bytes, spread, union_all
from assaylake.session import get_target_parallelism
from assaylake.sources.scratch import materialize

# Approximate input file size above which Spark no longer broadcasts the keys of an upsert.
LARGE_UPSERT_BYTES = 32 * 2**20

# Maximum number of hashes to broadcast, at eight bytes each.
MAX_BROADCAST_HASHES = 2_000_000

# A key with more rows than this on both sides of a join is salted into blocks of about this size.
BLOCK_ROWS = 64


def skew_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join with an aggregate
    on the same keys does not qualify and sends the hot key to one task. A null-safe join shuffles on
    its own key expressions, so it always qualifies. That shuffle also gives AQE the actual size of
    `other`, which is broadcast only if it is small.
    """
    other_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(other_key)) for key, other_key in other_keys.items()
    ]
    return rows.join(other.withColumnsRenamed(other_keys), conditions, how).drop(
        *other_keys.values()
    )


def broadcast_if_small(numbers: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric table if its row count `n_rows` is within the limit."""
    return F.broadcast(numbers) if n_rows <= MAX_BROADCAST_HASHES else numbers


def many_to_many_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left `skew_safe_join` in which a key may be skewed on both sides.

    AQE detects skew from a task's input bytes, so it misses a few thousand rows that fan out to millions.
    Hot keys are therefore salted into blocks on both sides, and each pair of blocks is joined independently.
    Both inputs are read more than once, so they should be plain scans or materialized.
    """
    right_counts = (
        other.groupBy(*keys)
        .agg(F.count("*").alias("n_right"))
        .filter(F.col("n_right") > BLOCK_ROWS)
    )
    if right_counts.isEmpty():
        return skew_safe_join(rows, other, keys, how)
    left_counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("n_left"))
        .filter(F.col("n_left") > BLOCK_ROWS)
    )
    # Increase the block size once there are more block pairs than needed to balance the load across tasks.
    target_block_rows = F.sqrt(
        F.col("n_left")
        / (16 * get_target_parallelism(rows.sparkSession))
        * F.col("n_right")
    )

    def count_blocks(side: str) -> Column:
        return F.ceil(
            F.col(f"n_{side}") / F.greatest(target_block_rows, F.lit(BLOCK_ROWS))
        ).alias(f"{side}_block")

    hot_keys = materialize(
        skew_safe_join(left_counts, right_counts, keys).select(
            *keys, count_blocks("left"), count_blocks("right")
        )
    ).frame

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        columns = list(map(quoted, df.columns))
        # Salting by row id separates even duplicate rows. Repartition and sort to keep ids stable across task retries.
        sorted_df = spread(skew_safe_join(df, hot_keys, keys)).sortWithinPartitions(
            *columns
        )
        salted = sorted_df.withColumn(
            salt_col, F.pmod(F.xxhash64(F.monotonically_increasing_id()), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        # Cast the join key to an identical type on both sides so that the join reuses this partitioning.
        return spread(
            replicated.select(
                *columns,
                F.struct(*hot_keys.columns).cast(hot_keys.schema).alias("cell"),
            ),
            "cell",
        )

    left = salt_and_replicate(rows, "left_block", "right_block")
    right = salt_and_replicate(other, "right_block", "left_block")
    hot_key_matches = left.join(right.drop(*keys), "cell").drop("cell")
    return skew_safe_join(
        skew_safe_join(rows, hot_keys, keys, "left_anti"), other, keys, how
    ).unionByName(hot_key_matches)


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest `history` row for its key with `since` on or before `at`.

    Both sides are unioned and forward-filled per key, which takes one shuffle and avoids a range join.
    Aggregate both to daily granularity first to bound the size of each window partition.
    """
    payload = F.struct(*(name for name in history.columns if name not in keys))
    entries = history.select(*keys, F.col(since).alias(at), payload.alias("entry"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(at, F.col("entry").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.unionByName(entries, allowMissingColumns=True)
        .withColumn("in_force", F.last("entry", ignorenulls=True).over(window))
        .filter(F.col("entry").isNull())
        .select(*rows.columns, "in_force.*")
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `incoming` plus the `existing` rows whose key is not in it. Missing columns are filled with null.

    When `incoming` is too large to broadcast, the hashes of its first key column often still fit.
    Existing rows without one of those hashes cannot match, so they pass through without a shuffle.
    """
    incoming_keys = incoming.select(*keys)
    unaffected = []
    if estimate_scan_bytes(incoming) > LARGE_UPSERT_BYTES:
        incoming_keys = incoming_keys.distinct()
        first_key_hash = F.xxhash64(keys[0])
        hashes = materialize(
            incoming.select(first_key_hash.alias("key_hash")).distinct()
        )
        if hashes.n_rows <= MAX_BROADCAST_HASHES:
            broadcast_hashes = F.broadcast(hashes.frame)
            hash_matches = first_key_hash == F.col("key_hash")
            existing, unaffected = existing.join(
                broadcast_hashes, hash_matches, "left_semi"
            ), [existing.join(broadcast_hashes, hash_matches, "left_anti")]
    return union_all(
        [
            skew_safe_join(existing, incoming_keys, keys, "left_anti"),
            *unaffected,
            incoming,
        ]
    )
