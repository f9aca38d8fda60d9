"""Test that sequence packing preserves all tokens, leaves no gaps, and follows the sum-of-squares heuristic."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np

from assaylake.llm.packing import (
    assemble_sequences,
    pack_documents,
    packing_order,
    pack_sum_of_squares,
)
from assaylake.llm.queries import packed_sequences
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import corpus, make_edge_case_rows


def expected_chunks(rows, token_ids, capacity):
    for doc_id, text in rows:
        ids = [*token_ids(text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, lab, token_ids):
    chunks = packed_sequences(spark, lab).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(lab, "documents")]
    assert_same_rows(
        [chunk[:5] for chunk in chunks], expected_chunks(rows, token_ids, 4096)
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 4096 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 4096
    )


def test_edge_case_rows_round_trip_across_multiple_pools(
    spark, tokenizer_file, token_ids
):
    rows = [
        *make_edge_case_rows(),
        *((100 + size, "a " * size) for size in (62, 63, 64, 127, 128)),
    ]
    packed_df = pack_documents(
        corpus(spark, rows), tokenizer_file, 64, 1, with_ids=True, pool_pieces=100
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_same_rows(
        [chunk[:5] for chunk in chunks], expected_chunks(rows, token_ids, 64)
    )
    assert max(sequence_lengths(chunks)) == 64
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[chunk.offset : chunk.offset + chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(bin_loads):
        return sum(
            count**2 for load, count in Counter(bin_loads).items() if 0 < load < 12
        )

    lengths = np.random.default_rng(0).integers(1, 13, 150)
    bin_loads = np.zeros(len(lengths), int)
    for length, bin_index, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        candidates = bin_loads + length * np.eye(len(bin_loads), dtype=int)
        assert offset == bin_loads[bin_index]
        assert sum_of_squares(candidates[bin_index]) == min(
            sum_of_squares(loads) for loads in candidates if loads.max() <= 12
        )
        bin_loads = candidates[bin_index]
    assert bin_loads.max() == 12


def test_full_pool_without_small_chunks_packs_near_optimally():
    lengths = (
        np.random.default_rng(0).lognormal(5.8, 0.7, 50_000).astype(int).clip(128, 4096)
    )
    bins, _ = pack_sum_of_squares(lengths[packing_order(lengths, 4096)], 4096)
    assert len(set(bins)) <= 1.003 * lengths.sum() / 4096


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert not pack_documents(corpus(spark, []), tokenizer_file, 64, 1).collect()
