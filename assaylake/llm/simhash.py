"""Near-duplicate detection using SimHash and a meet-in-the-middle neighbour search.

Two fingerprints are within Hamming distance r only if some value lies within ceil(r / 2) bits of both. Each distinct
fingerprint therefore emits the variants in that Hamming ball, the variants are shuffled, and fingerprints that collide
on one are verified and linked. For any input, the ball's size bounds how many fingerprints can share a variant.

A ball of radius 2 has 2,081 variants, so they are shuffled in packed form. A variant's shuffle key, `route`, is a hash
that is linear under XOR. The variants of one fingerprint that share a route therefore form a fixed range of the
bit-flip mask table, which is shuffled as a single row and unpacked afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from assaylake.llm.arrays import concat_ranges
from assaylake.llm.frames import (
    size_aware_join,
    select_columns,
    salted_lookup,
    filter_kept_documents,
    text_hash,
    text_or_empty,
    materialize_with_origin,
)
from assaylake.operators.components import connected_components, lowest_reachable
from assaylake.operators.frames import spread
from assaylake.sources.scratch import materialize, tidy

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 2**16

# Average number of variants per shuffle group. Each takes about 50 bytes when unpacked.
VARIANTS_PER_ROUTE = 1_000_000


@tidy
def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    variants_per_route: int = VARIANTS_PER_ROUTE,
) -> DataFrame:
    """Return each row's doc_id, hex `fingerprint`, `component_id`, `kept` (one document per group), and `text_hash`.

    Fingerprints are linked if they differ in at most `max_distance` bits, and `component_id` is the smallest id in the
    connected component. Texts are never truncated. Null texts and texts without words have fingerprint zero and are
    linked like any other. Duplicate rows get the same result, a shared id does not link rows, and null ids sort last.
    """
    bits = fingerprint(text_or_empty(), shingle_words).alias("bits")
    rows = materialize_with_origin(
        select_columns(documents, "doc_id", "text").select("doc_id", text_hash(), bits)
    ).frame
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    distinct = materialize_with_origin(
        rows.groupBy("bits").agg(F.min(sort_key).alias("first"))
    )

    links = hamming_links(
        distinct.frame.select("bits"), distinct.n_rows, max_distance, variants_per_route
    )
    components = connected_components(links).withColumnRenamed("node", "bits")
    members = materialize_with_origin(
        components.join(distinct.frame.select("bits", "first"), "bits")
    ).frame
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = salted_lookup(members, leaders, ["component"]).select(
        "bits", "leader"
    )
    groups = distinct.frame.join(leader_lookup, "bits", "left").select(
        "bits", F.coalesce("leader", "first").alias("leader")
    )
    return salted_lookup(rows, groups, ["bits"]).select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), BITS // 4, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("kept"),
        "text_hash",
    )


@tidy
def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each of the `simhash_groups`, with all columns. Ties keep exactly one row."""
    return filter_kept_documents(
        documents, simhash_groups(documents, shingle_words, max_distance)
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text as a signed bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A to Z are lower-cased, and words
    are split on ASCII whitespace. A text with fewer than `shingle_words` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        simhashes = [
            _majority_bits(_shingle_hashes(text.as_py(), shingle_words))
            for text in texts
        ]
        return pa.array(np.frombuffer(b"".join(simhashes), np.int64))

    return fingerprints(text.cast("binary"))


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    characters = np.frombuffer(
        text.lower().strip().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")),
        np.uint8,
    )
    if not len(characters):
        return
    in_word = characters != ord(" ")
    characters = characters[in_word | np.roll(in_word, 1)]
    boundaries = np.concatenate(
        [[-1], np.flatnonzero(characters == ord(" ")), [len(characters)]]
    )
    width = min(shingle_words, len(boundaries) - 1)
    normalized = characters.tobytes()
    starts = boundaries[:-width] + 1
    ends = boundaries[width:]
    for offset in range(0, len(starts), SHINGLES_AT_ONCE):
        batch = slice(offset, offset + SHINGLES_AT_ONCE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        yield np.array(
            [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
            np.uint64,
        )


def _majority_bits(hash_batches: Iterator[np.ndarray]) -> bytes:
    bit_votes = np.zeros(BITS, np.int64)
    for hashes in hash_batches:
        bit_votes += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(
            axis=0, dtype=np.int32
        ) - len(hashes)
    return np.packbits(bit_votes > 0).tobytes()


def hamming_links(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    variants_per_route: int = VARIANTS_PER_ROUTE,
) -> DataFrame:
    """Return edges `a` - `b` between the distinct bigint `bits`.

    The edges yield the same connected components as linking all pairs within `max_distance`.
    """
    masks = _bit_flip_masks((max_distance + 1) // 2)
    route_bits = min(
        max((n_fingerprints * len(masks) // variants_per_route).bit_length(), 1),
        BITS // 2,
    )
    mask_hashes = reduce(
        np.bitwise_xor,
        (masks.view(np.uint64) >> shift for shift in range(0, BITS, route_bits)),
    )
    mask_hashes &= 2**route_bits - 1
    order = np.argsort(mask_hashes, kind="stable")
    masks, mask_ranges = masks[order], np.unique(
        mask_hashes[order], return_index=True, return_counts=True
    )

    ranges = F.arrays_zip(
        *(
            _bigint_array_literal(values).alias(name)
            for name, values in zip(("turn", "first", "count"), mask_ranges)
        )
    )
    shifted = (
        F.shiftrightunsigned("bits", shift) for shift in range(0, BITS, route_bits)
    )
    base_hash = reduce(lambda left, right: left.bitwiseXOR(right), shifted)
    packed = fingerprints.select("bits", F.inline(ranges)).select(
        base_hash.bitwiseAND(2**route_bits - 1)
        .bitwiseXOR(F.col("turn"))
        .alias("route"),
        "bits",
        "first",
        "count",
    )
    balanced = _split_skewed_routes(packed, masks, variants_per_route)
    groups = spread(balanced, "route", "part").groupBy("route", "part")
    return groups.applyInArrow(
        lambda group: _link_collisions(group, masks, max_distance), "a long, b long"
    ).distinct()


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most `radius` bits."""
    bit_sets = (
        bit_set
        for size in range(radius + 1)
        for bit_set in combinations(range(BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bit_set) for bit_set in bit_sets], np.uint64
    ).view(np.int64)


def _bigint_array_literal(values: np.ndarray) -> Column:
    """Build a constant bigint array, passing all values to Spark in a single call."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(
        "array<bigint>"
    )


def _split_skewed_routes(
    packed: DataFrame, masks: np.ndarray, variants_per_route: int
) -> DataFrame:
    """Add a `part` column that subdivides routes skewed by a very large cluster of near duplicates.

    On those routes, ranges are exploded to one row per variant and partitioned by the variant's hash.
    """
    n_parts = F.ceil(F.sum("count") / (2 * variants_per_route)).alias("n_parts")
    skewed_routes = materialize(
        packed.groupBy("route").agg(n_parts).filter("n_parts > 1")
    )
    is_skewed = F.col("n_parts").isNotNull()
    start = F.col("first")
    starts = F.when(is_skewed, F.sequence(start, start + F.col("count") - 1)).otherwise(
        F.array(start)
    )
    variant = F.col("bits").bitwiseXOR(_bigint_array_literal(masks)[start])
    part = F.when(is_skewed, F.pmod(F.xxhash64(variant), "n_parts")).otherwise(0)
    unpacked = size_aware_join(packed, skewed_routes, ["route"], "left").withColumn(
        "first", F.explode(starts)
    )
    count = F.when(is_skewed, 1).otherwise(F.col("count"))
    return unpacked.withColumns({"part": part, "count": count}).drop("n_parts")


def _link_collisions(
    packed: pa.Table, masks: np.ndarray, max_distance: int
) -> pa.Table:
    """Return a spanning forest of the verified pairs that share a variant in this group.

    To avoid generating all pairs, each fingerprint is paired only with the one nearest to the variant.
    Two close fingerprints have a variant halfway between them, and the fingerprint nearest to it is close to both.
    """
    nodes, row_node_ids = np.unique(packed["bits"].to_numpy(), return_inverse=True)
    counts = packed["count"].to_numpy()
    node_ids = np.repeat(row_node_ids, counts)
    variants = (
        nodes[node_ids] ^ masks[concat_ranges(packed["first"].to_numpy(), counts)]
    )

    order = np.argsort(variants)
    equals_previous = np.concatenate([[False], np.diff(variants[order]) == 0])
    collisions = order[equals_previous | np.roll(equals_previous, -1)]
    node_ids = node_ids[collisions]
    variants = variants[collisions]
    node_ids = node_ids[
        np.lexsort((_hamming_distance(nodes[node_ids], variants), variants))
    ]
    _, starts, sizes = np.unique(variants, return_index=True, return_counts=True)

    left, right = np.divmod(
        np.unique(np.repeat(node_ids[starts], sizes) * len(nodes) + node_ids),
        len(nodes),
    )
    is_match = _hamming_distance(nodes[left], nodes[right]) <= max_distance
    roots = nodes[lowest_reachable(len(nodes), left[is_match], right[is_match])]
    return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
