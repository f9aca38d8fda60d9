"""SentencePiece encoding and decoding of documents. Each distinct word is segmented only once, in the lattice.

Here a word is a span of normalized text whose boundaries no piece can cross. A fixed number of common words are
segmented first and sent to every task. Documents are then stored as compressed blocks of dictionary-encoded words.
Only a block's rare words are shuffled for segmentation, and their ids are joined back, so no word becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from assaylake.llm.arrays import code_points, concat_lists, split_batches, concat_ranges
from assaylake.llm.frames import select_columns, text_or_empty
from assaylake.llm.lattice import segment_words
from assaylake.llm.pieces import SPACE, SentencePieceModel
from assaylake.llm.seams import BoundaryMerger
from assaylake.operators.frames import spread
from assaylake.schemas import struct_of
from assaylake.session import temporary_settings
from assaylake.sources.scratch import materialize

Splitter = Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray, np.ndarray]]

COMMON_WORDS = 250_000
BLOCK_BYTES = 2 * 2**20

# The Viterbi fold is quadratic in word length, so longer words are segmented in chunks of this many characters.
FOLD_CHARS = 256

# For materialized stages: clean up shuffle files eagerly, compress the output, and cap Arrow batches at a few blocks.
LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BLOCK_BYTES),
}

PAIR_BITS = 20
PAIR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def encode_documents(
    documents: DataFrame,
    model: SentencePieceModel,
    carry: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Encode each row's full `text`, returning the `carry` columns, the token `ids` and optionally the `decoded` text.

    The ids match the SentencePiece library's output, without BOS or EOS tokens, for words of any length.
    A null or empty text yields no ids. Rows are encoded independently, including duplicates and rows with a null id.
    `common_words` limits the broadcast size and does not affect the result.
    """
    spark = documents.sparkSession
    df = select_columns(documents, *carry, "text").select(
        F.struct(*carry).alias("row"), text_or_empty().alias("text")
    )
    split_words = _build_word_splitter(model)
    with temporary_settings(spark, LOW_DISK_CONF), materialize(
        spark.createDataFrame(model.table())
    ) as pieces:
        with materialize(
            _most_frequent_words(df, split_words, common_words)
        ) as common_df:
            common_vocab = (
                segment_words(spread(common_df, "word"), pieces, model)
                .join(common_df, "word")
                .toArrow()
            )
        common_vocab = common_vocab.sort_by([("count", "descending")])

        blocks = materialize(
            _build_blocks(df, split_words, common_vocab["word"].combine_chunks())
        ).frame
        rare_df = spread(
            blocks.select("block", F.posexplode("rare_words").alias("slot", "word")),
            "word",
        )
        # The filter is always true. It prevents column pruning on `rare_df`, so both join sides reuse its shuffle.
        words = (
            rare_df.groupBy("word")
            .agg(F.min(F.col("block") + F.col("slot")).alias("first"))
            .filter("first >= 0")
        )
        rare_ids = F.sort_array(F.collect_list(F.struct("slot", "ids")))["ids"].alias(
            "rare_ids"
        )
        encoded = materialize(
            rare_df.join(segment_words(words, pieces, model), "word")
            .groupBy("block")
            .agg(rare_ids)
        )
    # Two flat arrays take about half the shuffle space of many short arrays.
    counts = F.transform("rare_ids", lambda ids: F.size(ids).cast("short")).alias(
        "n_rare_ids"
    )
    flattened = encoded.frame.select(
        "block", F.flatten("rare_ids").alias("rare_ids"), counts
    )
    blocks_with_ids = spread(blocks.drop("rare_words"), "block").join(
        flattened, "block", "left"
    )
    return _assemble_rows(
        blocks_with_ids, common_vocab["ids"].combine_chunks(), model, with_decoded
    )


def decode(ids: Column, model: SentencePieceModel) -> Column:
    """Decode token `ids` to text.

    A null array yields an empty string, null and out-of-range ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return F.arrow_udf(_build_decoder(model), "string")(ids.cast("array<int>"))


def _build_decoder(model: SentencePieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array([*model.surfaces, b""], pa.binary())
    dummy_prefix = b" " if model.normalize("a").startswith(SPACE) else b""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(surfaces) - 1,
        )
        offsets = np.concatenate([[0], id_lists.value_lengths().fill_null(0)]).cumsum()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces.take(ids)), b""
        ).to_pylist()
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    return decode_batch


def _build_word_splitter(model: SentencePieceModel) -> Splitter:
    """Build a function mapping texts to (words, word count per text, indices of long words' continuation chunks).

    It splits between any two characters that are never adjacent in a piece. Character pairs are looked up by hash;
    a collision only leaves a word longer than necessary.
    """

    def hash_pairs(chars: np.ndarray) -> np.ndarray:
        return (
            chars[:-1] * PAIR_HASH_MULTIPLIER + chars[1:]
        ) * PAIR_HASH_MULTIPLIER >> (32 - PAIR_BITS)

    normalize = model.normalize
    can_split = np.ones(2**PAIR_BITS, bool)
    pairs = "".join(
        {piece[i : i + 2] for piece in model.ids for i in range(len(piece) - 1)}
    )
    can_split[hash_pairs(code_points(pairs))[::2]] = False

    def split_words(
        texts: pa.Array,
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        normalized = [normalize(text) for text in texts.to_pylist()]
        joined_text = "".join(normalized)
        text_bounds = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.ones(len(joined_text) + 1, bool)
        is_boundary[1:-1] = can_split.take(hash_pairs(code_points(joined_text)))
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        long_word_idx = np.flatnonzero(np.diff(bounds) > FOLD_CHARS)
        n_cuts = (bounds[long_word_idx + 1] - bounds[long_word_idx] - 1) // FOLD_CHARS
        cuts = np.repeat(bounds[long_word_idx], n_cuts) + FOLD_CHARS * concat_ranges(
            np.ones_like(long_word_idx), n_cuts
        )
        bounds = np.insert(bounds, np.repeat(long_word_idx + 1, n_cuts), cuts)

        utf8 = np.frombuffer(f"{joined_text} ".encode(), np.uint8)
        offsets = np.flatnonzero(utf8 & 0xC0 != 0x80).take(bounds).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8)
        )
        return (
            words.dictionary_encode(),
            np.diff(np.searchsorted(bounds, text_bounds)),
            np.searchsorted(bounds, cuts),
        )

    return split_words


def _most_frequent_words(
    df: DataFrame, split_words: Splitter, n_words: int
) -> DataFrame:
    """Return the `n_words` words repeated most often within blocks, which benefit most from being pre-segmented."""

    def count_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, BLOCK_BYTES):
            words, _, _ = split_words(block["text"])
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch({"word": words.dictionary, "count": counts}).filter(
                counts > 1
            )

    by_word = (
        df.select("text")
        .mapInArrow(count_repeated_words, "word string, count long")
        .groupBy("word")
    )
    return (
        by_word.agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "word")
        .limit(n_words)
    )


def _build_blocks(
    df: DataFrame, split_words: Splitter, common_words: pa.Array
) -> DataFrame:
    """Return one row per `block`, with its `rows`, `n_words`, `seams`, `rare_words` and word codes (`numbers`).

    Common words get the lowest codes, most frequent first. Codes are stored by byte plane, which compresses well.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, BLOCK_BYTES):
            words, n_words, cont_idx = split_words(block["text"])
            dict_idx = (
                pc.index_in(common_words, words.dictionary).fill_null(-1).to_numpy()
            )
            codes = np.full(len(words.dictionary), -1, np.int32)
            codes[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
            rare_words = words.dictionary.filter(codes < 0)
            codes[codes < 0] = len(common_words) + np.arange(len(rare_words))
            byte_planes = (
                codes.take(words.indices.to_numpy()).view(np.uint8).reshape(-1, 4).T
            )
            arrays = dict(
                rows=block["row"],
                n_words=pa.array(n_words),
                seams=pa.array(cont_idx),
                rare_words=rare_words,
            )
            columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            yield pa.record_batch(
                {**columns, "numbers": [zstandard.compress(byte_planes.tobytes(), 1)]}
            )

    word_fields = StructType.fromDDL(
        "n_words array<long>, seams array<long>, rare_words array<string>, numbers binary"
    )
    schema = struct_of(
        struct_of(rows=ArrayType(df.schema["row"].dataType)), word_fields
    )
    return df.mapInArrow(encode_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _assemble_rows(
    blocks: DataFrame,
    common_ids: pa.ListArray,
    model: SentencePieceModel,
    with_decoded: bool,
) -> DataFrame:
    """Expand blocks back into rows, concatenating the token ids of each row's words into `ids`."""
    decode_batch = _build_decoder(model)
    unknown_id = None if model.byte_ids else model.unknown_id
    make_merger = partial(BoundaryMerger, model.scores, model.ids, model.is_bpe)

    def expand_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = make_merger()
        for block in (block for batch in batches for block in batch.to_struct_array()):
            byte_planes = np.frombuffer(
                zstandard.decompress(block["numbers"].as_py()), np.uint8
            ).reshape(4, -1)
            vocab = common_ids
            if block["rare_ids"].is_valid:
                offsets = np.append(0, block["n_rare_ids"].values).cumsum()
                rare_ids = pa.ListArray.from_arrays(
                    offsets, block["rare_ids"].values, common_ids.type
                )
                vocab = pa.concat_arrays([common_ids, rare_ids])
            codes = byte_planes.T.ravel().view(np.int32)
            cont_idx = block["seams"].values.to_numpy()
            ids_per_word = (
                _merge_split_words(vocab, codes, cont_idx, merger)
                if len(cont_idx)
                else vocab.take(codes)
            )
            ids = concat_lists(
                ids_per_word, pa.array(np.cumsum([0, *block["n_words"].as_py()]))
            )
            ids = ids if unknown_id is None else _collapse_unknown_runs(unknown_id, ids)
            decoded_column = {"decoded": decode_batch(ids)} if with_decoded else {}
            yield pa.record_batch(
                {"row": block["rows"].values, "ids": ids, **decoded_column}
            )

    added_fields = StructType.fromDDL(
        "ids array<int>" + (", decoded string" if with_decoded else "")
    )
    schema = struct_of(
        struct_of(row=blocks.schema["rows"].dataType.elementType), added_fields
    )
    return blocks.mapInArrow(expand_blocks, schema).select("row.*", *added_fields.names)


def _merge_split_words(
    vocab: pa.ListArray, codes: np.ndarray, cont_idx: np.ndarray, merger: BoundaryMerger
) -> pa.ListArray:
    """Look up the token ids for each word code, merging the chunks of long words.

    A long word's ids are all assigned to its first chunk; the continuation chunks at `cont_idx` get empty lists.
    """
    codes, new_entries = codes.copy(), [[]]
    for chunk_idx in np.split(cont_idx, np.flatnonzero(np.diff(cont_idx) > 1) + 1):
        start = chunk_idx[0] - 1
        merged_ids = merger.joined(
            vocab.take(codes[start : chunk_idx[-1] + 1]).to_pylist()
        )
        codes[start] = len(vocab) + len(new_entries)
        new_entries.append(merged_ids)
    codes[cont_idx] = len(vocab)
    return pa.concat_arrays([vocab, pa.array(new_entries, vocab.type)]).take(codes)


def _collapse_unknown_runs(unknown_id: int, id_lists: pa.ListArray) -> pa.ListArray:
    """Collapse consecutive `unknown_id` tokens within each list into one."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        keep_mask.cumsum()[offsets] - 1, ids[keep_mask[:-1]]
    )
