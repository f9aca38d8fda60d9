"""Tokenize full texts using a vocabulary file from the `tokenizers` library.

If a tokenizer encodes whitespace-separated words independently, each distinct word is encoded only once per worker
and its cached ids are reused for every occurrence. This produces the same ids several times faster.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from assaylake.llm.arrays import concat_lists, split_batches
from assaylake.llm.frames import text_or_empty

MAX_BATCH_BYTES = 8 * 2**20
CACHE_BYTES = 96 * 2**20
WORDS_PER_CALL = 256

# If a tokenizer preserves whitespace or uses context across it, encoding this text word by word gives different ids.
PROBE_TEXT = " It's  a\ttest,\n\nof 12 345 new york (words) . \x0b\x0c\r\n é 語 語 "


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def map_token_ids(
    df: DataFrame,
    tokenizer_file: str,
    summarize: Callable[[pa.RecordBatch, pa.ListArray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `summarize` to each batch of `df` and the token ids of its `text`, without adding special tokens.

    Null text is treated as empty. The tokenizer file is read on the driver and broadcast to the executors once.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            yield summarize(batch, broadcast.value["encoder"].encode(batch["text"]))

    return df.withColumn("text", text_or_empty()).mapInArrow(summarize_batches, schema)


class TextEncoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids_of(PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids_of, PROBE_TEXT.split()))
        )
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [np.array(self._ids_of(text.as_py()), np.int32) for text in texts],
                self._ids.type,
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        return concat_lists(
            self._recalled(words.dictionary).take(words.indices), word_lists.offsets
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct `words`, encoding and caching any misses.

        A full cache evicts its newer half, since common words tend to be seen early.
        """
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encoded(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], self._ids.type)]
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = words[start : start + WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                word_batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_batches)
