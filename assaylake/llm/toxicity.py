"""Compression-based toxicity classifier: toxic text compresses better with a dictionary trained on toxic text.

One zstandard dictionary is trained per class. Every window of a document is compressed with both, and the toxic
dictionary's byte savings above a calibrated threshold are converted to a probability. A toxic document consists mostly
of ordinary words, so two steps reduce noise. Words and their stems are encoded as fixed-width codes, which prevents
accidental substring matches and gives short and long insults equal weight. Each training document is also reduced to
the discriminative terms of its class, so that common words favour neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import HASH_MULTIPLIER, split_passages, concat_ranges
from assaylake.llm.frames import select_columns, unpack_rows, text_or_empty
from assaylake.llm.scripts import Alphabet
from assaylake.operators.frames import union_all
from assaylake.sources.scratch import materialize

WINDOW_WORDS = 24
WINDOWS_PER_PAGE = 16
STEM_LETTERS = 5
CODE_BYTES = 16
DICTIONARY_BYTES = 2**16
COMPRESSION_LEVEL = 1

# Every window is padded with trailing zeros. Otherwise zstandard would store it uncompressed rather than save a few bytes.
BLANK_CODES = 3

# Maximum terms a training document adds to its dictionary, and each term's minimum in-class to out-of-class rate ratio.
TERMS_PER_DOCUMENT = 3
MIN_RATE_RATIO = 8

N_FOLDS = 5
RIDGE_PENALTY = 0.1


class TermWindows(NamedTuple):
    """The distinct terms of each window, concatenated, and the number of terms per window."""

    terms: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, the per-window savings threshold, and logistic regression coefficients."""

    dictionaries: tuple[bytes, bytes]
    window_threshold: float
    coefficients: np.ndarray
    alphabet: Alphabet

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        compressors = _build_compressors(self.dictionaries)
        features = []
        for text in texts:
            savings = [
                _compression_savings(
                    _extract_windows(passage, self.alphabet), compressors
                )
                for _, passage in split_passages(text or " ")
            ]
            features.append(
                _build_features(np.concatenate(savings), self.window_threshold)
            )
        return _sigmoid(
            np.reshape(features, (-1, len(self.coefficients))) @ self.coefficients
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 5_000,
    max_training_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Fit a model to the `documents` that `labels` marks as `toxic` (1) or not (0).

    Training uses full texts, sampled by a hash of the id: at most `max_rows_per_class` per class and
    `max_training_bytes` in total. Null ids and labels are skipped. Labels are deduplicated by id, and an id is toxic if
    any of its labels is. Without examples of both classes, every text scores roughly the fraction of toxic labels.
    """
    doc_labels = select_columns(labels, "doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    ).withColumn("lot", F.xxhash64("doc_id"))
    doc_labels = materialize(doc_labels, n_toxic=F.count_if("toxic"))
    class_dfs = (
        doc_labels.frame.filter(F.col("toxic") == label) for label in (False, True)
    )
    sampled_labels = union_all(
        class_df.orderBy("lot").limit(max_rows_per_class) for class_df in class_dfs
    )
    texts = (
        select_columns(documents, "doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "toxic")
    )
    texts = texts.agg(F.max(text_or_empty()).alias("text")).withColumn(
        "n_bytes", F.octet_length("text")
    )
    candidates = materialize(texts.filter(F.col("n_bytes") <= max_training_bytes))

    sizes = candidates.frame.select("lot", "n_bytes").toArrow().sort_by("lot")
    over_budget = sizes["lot"].filter(
        sizes["n_bytes"].to_numpy().cumsum() > max_training_bytes
    )
    sample = (
        candidates.frame.filter(F.col("lot") < over_budget[0].as_py())
        if len(over_budget)
        else candidates.frame
    )
    sample = sample.toArrow().sort_by("lot")
    doc_labels.discard()
    candidates.discard()
    toxic_prior = (doc_labels.totals["n_toxic"] + 0.5) / (doc_labels.n_rows + 1)
    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    return fit_model((text.as_py() for text in sample["text"]), is_toxic, toxic_prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id and `score`, the probability that its text is toxic.

    All windows of the full text are used. Null text is treated as empty and scores like any text with no toxic window.
    Rows are scored independently, regardless of their ids.
    """
    return select_columns(documents, "doc_id", "text").select(
        "doc_id", _toxicity_score(model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, with all their columns."""
    return unpack_rows(
        select_columns(documents, "text", whole_row=True).filter(
            _toxicity_score(model) < threshold
        ),
        documents,
    )


def _toxicity_score(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.as_py() for text in texts))

    return toxicity("text")


def fit_model(
    texts: Iterator[str], is_toxic: np.ndarray, toxic_prior: float
) -> ToxicityModel:
    """Calibrate on out-of-fold compression savings, then train the final dictionaries on all texts."""
    alphabet = Alphabet()
    documents = [_extract_windows(text, alphabet) for text in texts]
    folds = np.argsort(np.argsort(is_toxic, kind="stable")) % N_FOLDS
    savings = [np.empty(0)] * len(documents)
    for fold in range(N_FOLDS):
        train_rows = np.flatnonzero(folds != fold)
        compressors = _build_compressors(
            _train_class_dictionaries(
                [documents[row] for row in train_rows], is_toxic[train_rows]
            )
        )
        for row in np.flatnonzero(folds == fold):
            savings[row] = _compression_savings(documents[row], compressors)

    threshold = _best_threshold(
        np.array([doc_savings.max(initial=0) for doc_savings in savings]), is_toxic
    )
    features = np.reshape(
        [_build_features(doc_savings, threshold) for doc_savings in savings],
        (-1, len(_build_features(np.empty(0), 0))),
    )
    coefficients = _fit_logistic_regression(features, is_toxic)
    sampled_odds = (is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 0.5)
    coefficients[0] += np.log(toxic_prior / (1 - toxic_prior) / sampled_odds)
    return ToxicityModel(
        _train_class_dictionaries(documents, is_toxic),
        threshold,
        coefficients,
        alphabet,
    )


def _extract_windows(text: str, alphabet: Alphabet) -> TermWindows:
    words = alphabet.words(text)
    positions = concat_ranges(np.zeros_like(words.lengths), words.lengths)
    letter_hashes = (words.letters + (positions << 21)).view(
        np.uint64
    ) * HASH_MULTIPLIER
    prefix_sums = np.zeros(len(letter_hashes) + 1, np.uint32)
    np.cumsum(
        (letter_hashes ^ (letter_hashes >> 29)) * HASH_MULTIPLIER >> 32,
        dtype=np.uint32,
        out=prefix_sums[1:],
    )

    terms = np.zeros(
        (-(-len(words.firsts) // WINDOW_WORDS) * WINDOW_WORDS, 2), np.uint32
    )
    terms[: len(words.firsts), 0] = ~(
        prefix_sums[words.firsts + words.lengths] - prefix_sums[words.firsts]
    )
    long_words = np.flatnonzero(words.lengths > STEM_LETTERS)
    terms[long_words, 1] = (
        prefix_sums[words.firsts[long_words] + STEM_LETTERS]
        - prefix_sums[words.firsts[long_words]]
    )

    windows = np.zeros(
        (len(terms) // WINDOW_WORDS, 2 * WINDOW_WORDS + BLANK_CODES), np.uint32
    )
    windows[:, :-BLANK_CODES] = np.sort(terms.reshape(-1, 2 * WINDOW_WORDS))
    keep_mask = np.ones(windows.shape, bool)
    keep_mask[:, :-BLANK_CODES] = (windows[:, :-BLANK_CODES] > 0) & (
        windows[:, :-BLANK_CODES] != windows[:, 1 : 1 - BLANK_CODES]
    )
    return TermWindows(windows[keep_mask], keep_mask.sum(axis=1))


def _encode_terms(terms: np.ndarray) -> bytes:
    codes = np.empty((len(terms), CODE_BYTES // 8), np.uint64)
    codes[:, 0] = terms * HASH_MULTIPLIER
    codes[:, 1] = (codes[:, 0] ^ (codes[:, 0] >> 29)) * HASH_MULTIPLIER
    return codes.tobytes()


def _train_class_dictionaries(
    documents: Sequence[TermWindows], is_toxic: np.ndarray
) -> tuple[bytes, bytes]:
    """Train one dictionary per class on the most discriminative terms of its documents."""
    docs_by_class = [
        [np.unique(documents[row].terms) for row in np.flatnonzero(is_toxic == label)]
        for label in (False, True)
    ]
    terms_by_class = [
        np.sort(np.concatenate([np.empty(0, np.uint32), *class_docs]))
        for class_docs in docs_by_class
    ]
    dictionaries = []
    for class_docs, own, other in zip(
        docs_by_class, terms_by_class, reversed(terms_by_class)
    ):
        terms, g_scores = _select_discriminative_terms(
            own, len(class_docs), other, len(documents) - len(class_docs)
        )
        samples = []
        for doc_terms in class_docs if len(terms) else []:
            indices = np.searchsorted(terms, doc_terms)
            matches = indices[terms.take(indices, mode="clip") == doc_terms]
            samples.append(
                _encode_terms(
                    terms[
                        matches[
                            np.argsort(-g_scores[matches], kind="stable")[
                                :TERMS_PER_DOCUMENT
                            ]
                        ]
                    ]
                )
            )
        dictionaries.append(
            _train_zstd_dictionary([sample for sample in samples if sample])
        )
    return tuple(dictionaries)


def _select_discriminative_terms(
    own: np.ndarray, n_own: int, other: np.ndarray, n_other: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms that a G-test finds over-represented in a class's documents, and their G statistics."""
    terms, own_counts = np.unique(own, return_counts=True)
    if not n_own or not n_other:
        return terms[:0], own_counts[:0]
    other_counts = np.searchsorted(other, terms, "right") - np.searchsorted(
        other, terms
    )
    rate = (own_counts + other_counts) / (n_own + n_other)
    g_scores = 2 * (
        own_counts * np.log(own_counts / n_own / rate)
        + other_counts * np.log(np.maximum(other_counts, 1) / n_other / rate)
    )
    # A term's absence from a small class is weaker evidence, so the threshold drops with the other class's relative size.
    min_g_score = 2 * np.log(n_own + n_other) * min(n_other / n_own, 1)
    is_discriminative = (
        own_counts / n_own >= MIN_RATE_RATIO * other_counts / n_other
    ) & (g_scores >= min_g_score)
    return terms[is_discriminative], g_scores[is_discriminative]


def _train_zstd_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=1024, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)


def _build_compressors(dictionaries: Sequence[bytes]) -> list[zstandard.ZstdCompressor]:
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
        compressors.append(
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary, write_dict_id=False)
        )
    return compressors


def _compression_savings(
    windows: TermWindows, compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the bytes saved per window by compressing with the toxic dictionary instead of the non-toxic one."""
    compress_non_toxic, compress_toxic = (
        compressor.compress for compressor in compressors
    )
    codes = _encode_terms(windows.terms)
    ends = (windows.sizes.cumsum() * CODE_BYTES).tolist()
    encoded_windows = (codes[start:end] for start, end in zip([0, *ends], ends))
    return np.array(
        [
            len(compress_non_toxic(window)) - len(compress_toxic(window))
            for window in encoded_windows
        ],
        float,
    )


def _best_threshold(max_savings: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the threshold on per-text `max_savings` that maximizes Youden's J (TPR - FPR), taking the median on ties."""
    thresholds = np.arange(CODE_BYTES // 4, CODE_BYTES)
    tpr, fpr = (
        (max_savings[mask, None] > thresholds).sum(axis=0) / max(mask.sum(), 1)
        for mask in (is_toxic, ~is_toxic)
    )
    return float(np.median(thresholds[tpr - fpr == (tpr - fpr).max()]))


def _build_features(savings: np.ndarray, threshold: float) -> list[float]:
    """Return an intercept and the square roots of the total and per-page terms saved in windows above `threshold`."""
    terms_saved = savings[savings > threshold].sum() / CODE_BYTES
    return [
        1.0,
        terms_saved**0.5,
        (terms_saved * WINDOWS_PER_PAGE / max(len(savings), 1)) ** 0.5,
    ]


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, halving each step until the loss falls to ensure convergence."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + RIDGE_PENALTY / 2 * coefficients @ coefficients

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() < 1e-6:
            return weights
        weights += step


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
