"""Small NumPy and Arrow helpers for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PASSAGE_CHARS = 2**16

# An odd multiplier whose products are well mixed in their upper bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part has at most `max_bytes` of `text` beyond its first row."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            cuts = (
                np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes))
                + 1
            )
            for start, end in pairwise([0, *cuts, batch.num_rows]):
                yield batch.slice(start, end - start)


def concat_lists(parts: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """One list for each stretch of `parts` between two `offsets`, holding all their elements."""
    return pa.ListArray.from_arrays(parts.offsets.take(offsets), parts.values)


def split_passages(
    text: str, max_chars: int = PASSAGE_CHARS
) -> Iterator[tuple[int, str]]:
    """All of `text` in parts of bounded length, each with its offset. They end at a space wherever there is one."""
    start = 0
    while start < len(text):
        end = start + max_chars
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        yield start, text[start:end]
        start = end


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
