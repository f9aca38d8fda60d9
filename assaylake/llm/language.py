"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages, which are scored using its character n-grams.
The Viterbi algorithm then finds the best label sequence, with a penalty for each language switch:
a loanword takes the surrounding language, while a quoted sentence gets its own label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.llm.arrays import split_passages, split_batches
from assaylake.llm.frames import select_columns, text_or_empty
from assaylake.llm.scripts import Alphabet, Words

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# N-grams are hashed into buckets. More languages means fewer buckets, so a model never exceeds 32 MB.
MAX_BUCKET_BITS = 17
MAX_MODEL_CELLS = 2**23

# A language is a candidate for the scripts that make up at least this share of its words.
MIN_SCRIPT_SHARE = 0.02
EXCLUDED_SCORE = -1e4

# Fraction of each language's probability mass spread uniformly over all buckets to handle unseen n-grams.
SMOOTHING = 0.01

# Limit on the chunk a task labels at once, measured as bytes of text times number of languages.
MAX_CHUNK_CELLS = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """Score matrices with a column per language: `gram_scores` has a row per bucket, `script_scores` one per script."""

    languages: list[str]
    gram_scores: np.ndarray
    script_scores: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: Words) -> np.ndarray:
        """Return the log-likelihood of each word in each language."""
        buckets, word_offsets = _ngram_buckets(
            words, len(self.gram_scores).bit_length() - 1
        )
        position_scores = sum(
            self.gram_scores.take(bucket_ids, axis=0) for bucket_ids in buckets
        )
        return np.add.reduceat(
            position_scores, word_offsets
        ) / MAX_NGRAM_LENGTH + self.script_scores.take(words.scripts, axis=0)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train on n-gram and script counts per `lang`. Rows with a null `text` or `lang` are skipped; duplicates count."""
    df = select_columns(documents, "text", "lang").dropna()
    distinct_languages = (
        df.select("lang").distinct().limit(MAX_MODEL_CELLS // Alphabet.n_scripts + 1)
    )
    languages = sorted(row.lang for row in distinct_languages.collect())
    alphabet = Alphabet()
    if len(languages) * Alphabet.n_scripts > MAX_MODEL_CELLS:
        raise ValueError(
            "The column lang has too many different values to name languages"
        )
    bucket_bits = min(
        (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1, MAX_BUCKET_BITS
    )
    shape = (len(languages), 2**bucket_bits + Alphabet.n_scripts)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        counts_by_language = dict(zip(languages, counts))
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"].to_pylist()):
                for _, passage in split_passages(text.as_py()):
                    words = alphabet.words(passage)
                    np.add.at(
                        counts_by_language[language],
                        _ngram_buckets(words, bucket_bits)[0].ravel(),
                        1,
                    )
                    np.add.at(
                        counts_by_language[language][2**bucket_bits :], words.scripts, 1
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.mapInArrow(count_features, "cell long, count long")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    has_words = counts.any(axis=1)
    ngram_probs, script_probs = (
        part / part.sum(axis=0)
        for part in np.split(counts[has_words].T, [2**bucket_bits])
    )
    is_candidate = script_probs >= MIN_SCRIPT_SHARE
    return LanguageModel(
        [language for language, is_trained in zip(languages, has_words) if is_trained],
        np.ascontiguousarray(
            np.log((1 - SMOOTHING) * ngram_probs + SMOOTHING / len(ngram_probs)),
            np.float32,
        ),
        np.where(
            is_candidate | ~is_candidate.any(axis=1, keepdims=True), 0, EXCLUDED_SCORE
        ).astype(np.float32),
        alphabet,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return doc_id, `lang_pred`, a `score` from 0 to 1, and language `spans` (code point offsets) for each row.

    `lang_pred` is the language with the most letters, with ties broken by name. `score` is its share of the letters
    times the probability that its words are in that language. Null text, text without letters and an empty model all
    yield `und` with score 0. Texts are scored in full, and each row is scored independently regardless of its ID.
    """
    df = select_columns(documents, "doc_id", "text").withColumn("text", text_or_empty())
    prediction_schema = StructType.fromDDL(PREDICTION_SCHEMA)
    arrow_schema = to_arrow_schema(prediction_schema)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(
            batches, MAX_CHUNK_CELLS // max(len(model.languages), 4)
        ):
            predictions = _predict_languages(
                chunk["text"].to_pylist(), model, switch_penalty
            )
            yield pa.RecordBatch.from_pylist(predictions, arrow_schema).add_column(
                0, "doc_id", chunk["doc_id"]
            )

    return df.mapInArrow(
        predict_batches, StructType([df.schema["doc_id"], *prediction_schema])
    )


def viterbi_decode(
    sequences: Sequence[np.ndarray], switch_penalty: float
) -> list[np.ndarray]:
    """Return the Viterbi path for each non-empty (word, label) score matrix. Steps are vectorized across sequences."""
    lengths = np.array([len(scores) for scores in sequences])
    ends = lengths.cumsum()
    longest_first = np.argsort(-lengths)
    starts = (ends - lengths)[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max())
    ).tolist()

    path_scores = np.concatenate(sequences)
    for step in range(1, len(n_active)):
        indices = starts[: n_active[step]] + step
        prev_scores = path_scores.take(indices - 1, axis=0)
        path_scores[indices] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -switch_penalty
        )

    labels = path_scores.argmax(axis=1)
    should_keep_label = (
        path_scores >= path_scores.max(axis=1, keepdims=True) - switch_penalty
    )
    for step in reversed(range(1, len(n_active))):
        prev_indices = starts[: n_active[step]] + (step - 1)
        next_labels = labels[prev_indices + 1]
        labels[prev_indices] = np.where(
            should_keep_label[prev_indices, next_labels],
            next_labels,
            labels[prev_indices],
        )
    return np.split(labels, ends[:-1])


def _predict_languages(
    texts: Sequence[str], model: LanguageModel, switch_penalty: float
) -> list[dict]:
    predictions = [{"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
    scorable_indices = [
        index
        for index, text in enumerate(texts)
        if model.languages and any(map(str.isalpha, text))
    ]
    scored_texts = [_score_words(texts[index], model) for index in scorable_indices]
    paths = (
        viterbi_decode([scores for _, _, scores in scored_texts], switch_penalty)
        if scored_texts
        else []
    )
    for index, (starts, lengths, scores), labels in zip(
        scorable_indices, scored_texts, paths
    ):
        letter_counts = np.bincount(labels, lengths)
        top_label = letter_counts.argmax()
        log_likelihoods = (labels == top_label).astype(float) @ scores
        change_points = np.flatnonzero(labels[1:] != labels[:-1]).tolist()
        predictions[index] = {
            "lang_pred": model.languages[top_label],
            "score": letter_counts[top_label]
            / letter_counts.sum()
            * np.exp(log_likelihoods[top_label] - np.logaddexp.reduce(log_likelihoods)),
            "spans": [
                (
                    starts[prev_last_word + 1],
                    starts[last_word] + lengths[last_word],
                    model.languages[labels[last_word]],
                )
                for prev_last_word, last_word in zip(
                    [-1, *change_points], [*change_points, -1]
                )
            ],
        }
    return predictions


def _score_words(text: str, model: LanguageModel) -> list[np.ndarray]:
    """Return the start offset, length and per-language scores of every word."""
    passage_words = (
        (offset, model.alphabet.words(passage))
        for offset, passage in split_passages(text)
    )
    columns = zip(
        *(
            (offset + words.starts, words.lengths, model.word_scores(words))
            for offset, words in passage_words
        )
    )
    return [np.concatenate(column) for column in columns]


def _ngram_buckets(words: Words, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the n-grams of each length ending at each letter or end-of-word marker, and word offsets.

    N-grams never cross word boundaries, so a word's score is independent of its position.
    """
    word_offsets = words.firsts + np.arange(len(words.firsts))
    is_letter = np.ones(len(words.letters) + len(word_offsets), bool)
    is_letter[word_offsets + words.lengths] = False
    symbols = np.ones(len(is_letter), np.uint32)
    symbols[is_letter] = words.letters

    ngram_hashes = np.empty((MAX_NGRAM_LENGTH, len(symbols)), np.uint32)
    for prefix_length, hashes in enumerate(ngram_hashes):
        np.add(symbols, prefix_length << 24, out=hashes)
        if prefix_length:
            hashes[1:] += ngram_hashes[prefix_length - 1, :-1] * is_letter[:-1]
        hashes *= NGRAM_HASH_MULTIPLIER
    return ngram_hashes >> (32 - bucket_bits), word_offsets
