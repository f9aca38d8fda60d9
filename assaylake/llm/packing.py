"""Pack documents into training sequences with sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g free tokens. Each piece is placed to minimize the sum of
N(g) squared (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). This keeps gaps of every size
available, so later pieces can fill them exactly. Pieces are randomly partitioned into pools of bounded size, which
are packed in parallel. Unless token ids are requested, only a few numbers per piece are shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.llm.arrays import concat_ranges
from assaylake.llm.frames import select_columns
from assaylake.llm.tokens import map_token_ids
from assaylake.operators.frames import spread
from assaylake.schemas import WHOLE, struct_of
from assaylake.sources.scratch import materialize

PIECES_PER_POOL = 50_000
NO_GAP_SENTINEL = 2**30


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = False,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a training sequence.

    Returns doc_id, `piece`, `start`, `length`, `ids_crc32`, `ids` (if `with_ids`), `sequence_id` and `offset`.
    `eos_id` is appended to every document, so a null or empty text yields one token. Only documents longer than
    `capacity` are split, into pieces of that length plus a remainder. Duplicate rows and null ids are packed too.
    """
    df = select_columns(documents, "doc_id", "text")
    ddl = "piece int, start long, length long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    schema = StructType([df.schema["doc_id"], *StructType.fromDDL(ddl)])
    pieces = map_token_ids(
        df,
        tokenizer_file,
        lambda batch, ids: _split_into_pieces(
            batch["doc_id"], ids, capacity, eos_id
        ).select(schema.names),
        schema,
    )
    materialized = materialize(
        pieces.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    n_pools = max(math.ceil(materialized.n_rows / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("lot")
        pool = pool.take(packing_order(pool["length"].to_numpy(), capacity))
        bins, offsets = pack_sum_of_squares(pool["length"].to_numpy(), capacity)
        sequence_ids = pa.array(bins * n_pools + pool["pool"].to_numpy())
        return (
            pool.select(schema.names)
            .append_column("sequence_id", sequence_ids)
            .append_column("offset", [offsets])
        )

    pools = spread(
        materialized.frame.withColumn("pool", F.pmod("lot", F.lit(n_pools))), "pool"
    )
    return pools.groupBy("pool").applyInArrow(
        pack_pool, struct_of(schema, sequence_id=WHOLE, offset=WHOLE)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces packed `with_ids` into one row per `sequence_id`, with its `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def packing_order(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return indices that reorder randomly ordered items to reduce wasted capacity.

    Items over half the capacity need a bin each and come first. Sum-of-squares then works best on mixed sizes, but
    leaves gaps open at the end, so the last items are sorted by descending length to fill them.
    """
    order = np.argsort(2 * lengths <= capacity, kind="stable")
    tail = order[-capacity // 2 :]
    tail[:] = tail[np.argsort(-lengths[tail], kind="stable")]
    return order


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset. Ties go to the smallest gap."""
    # Change in the sum of squares from removing or adding a bin with a given gap. Empty and full bins are not counted.
    remove_delta = np.full(capacity + 1, NO_GAP_SENTINEL, np.int32)
    add_delta = np.ones(capacity + 1, np.int32)
    remove_delta[capacity] = add_delta[0] = 0
    bins_by_gap = defaultdict(list, {capacity: list(reversed(range(len(lengths))))})
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_delta[length:] + add_delta[: capacity + 1 - length]).argmin()
        )
        bin_id = bins_by_gap[new_gap + length].pop()
        bins_by_gap[new_gap].append(bin_id)
        bins[i], offsets[i] = bin_id, capacity - new_gap - length
        for gap in (new_gap, new_gap + length):
            if 0 < gap < capacity:
                count = len(bins_by_gap[gap])
                remove_delta[gap], add_delta[gap] = (
                    1 - 2 * count if count else NO_GAP_SENTINEL
                ), 1 + 2 * count
    return bins, offsets


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    n_tokens = token_ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(n_tokens), eos_id
    ).astype("<i4", copy=False)
    n_pieces = n_tokens // capacity + 1
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_idx] + 1 - piece_idx * capacity, capacity)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(tokens, offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), tokens),
        }
    )
