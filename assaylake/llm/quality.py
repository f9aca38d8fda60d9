"""Quality filtering by repetition and distance from a language profile. Uses only built-in Spark functions.

The first pass builds a profile for each language: its distributions over a few character classes and over its most
common words. The second computes the same two histograms per document and rejects documents whose Jensen-Shannon
distance from the profile is too large given their length. The character histogram catches all-caps text and symbol
spam; the word histogram catches keyword lists and gibberish. Both passes work row by row, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.frames import (
    size_aware_join,
    let,
    select_columns,
    unpack_rows,
    text_or_empty,
)
from assaylake.operators.frames import with_columns_computed_once
from assaylake.operators.ordering import top_per_group
from assaylake.sources.scratch import Materialized, materialize

SPACES = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"

# Uppercase, digits, symbols and "!?". The remaining classes are lowercase or caseless letters, whitespace, and other.
MARKED_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[\p{S}#*%&@_\\]", "[!?]")
PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
N_CLASSES = len(MARKED_CLASSES) + 3

WINDOW_WORDS = 3
POSITION_MASK = 2**31 - 1

# A profile takes about a kilobyte.
MAX_BROADCAST_PROFILES = 20_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Distances range from 0 (identical distributions) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.28
    max_word_distance: float = 0.35
    # The word histogram has one bin for each of the most common short words, and one for all other words.
    common_words: int = 24
    common_word_chars: int = 5
    # Below these sample sizes, histograms are too noisy to reject a document or to profile a language.
    min_judged_chars: int = 100
    min_judged_words: int = 50
    min_profile_words: int = 2_000


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute counts, both distances, and the `base_failed` and `kept` flags for each (doc_id, text, lang) row.

    `word_chars` counts non-whitespace characters, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words in trigrams that occur more than once. `base_failed` flags texts that are too
    short (including null or empty) or too repetitive. A distance is null if the text is too short to measure it.
    A document whose language is null or has no profile is compared only with the corpus-wide character distribution.
    Texts are never truncated. Rows are evaluated independently, including duplicates and rows with a null id.
    """
    return _apply_quality_rules(
        select_columns(documents, "doc_id", "text", "lang"), rules
    ).select(
        "doc_id",
        *(
            F.col(name).cast("long")
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their original columns."""
    return unpack_rows(
        _apply_quality_rules(
            select_columns(documents, "text", "lang", whole_row=True), rules
        ).filter("kept"),
        documents,
    )


def _apply_quality_rules(df: DataFrame, rules: QualityRules) -> DataFrame:
    df = df.withColumn("text", text_or_empty())
    profiles = _language_profiles(df.select("text", "lang"), rules)
    corpus_classes = F.array(
        *(F.lit(total or 0).cast("long") for total in profiles.totals.values())
    )
    words, n_words = F.col("words"), F.col("n_words")

    df = _with_char_classes(
        size_aware_join(df, profiles, ["lang"], "left", MAX_BROADCAST_PROFILES)
    )
    # Sort outside a lambda so Spark can use codegen for the numeric array, which is many times faster.
    df = df.withColumn("words", _words()).withColumn(
        "windows", F.sort_array(_hash_windows(words))
    )
    counts_df = with_columns_computed_once(
        df,
        n_words=F.size(words),
        n_repeat_words=_count_repeat_words(words, F.col("windows")),
        own_words=_word_histogram(
            words, F.col("common_words"), rules.common_word_chars
        ),
    )
    expected_classes = F.when(
        F.col("common_words").isNotNull(), F.col("usual_classes")
    ).otherwise(corpus_classes)
    n_chars = F.length("text")
    distances_df = with_columns_computed_once(
        counts_df,
        class_distance=F.when(
            n_chars >= rules.min_judged_chars,
            js_distance(F.col("classes"), expected_classes),
        ),
        word_distance=F.when(
            n_words >= rules.min_judged_words,
            js_distance(F.col("own_words"), F.col("usual_words")),
        ),
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words").cast("long")
        > rules.max_repeat_percent * n_words.cast("long")
    )
    class_failed = _exceeds_distance_limit(
        F.col("class_distance"), rules.max_class_distance, N_CLASSES, n_chars
    )
    word_failed = _exceeds_distance_limit(
        F.col("word_distance"), rules.max_word_distance, rules.common_words + 1, n_words
    )
    nonblank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]")
    )
    return distances_df.withColumns(
        {
            "n_symbols": F.regexp_count("marked", F.lit(SYMBOLS)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "base_failed": base_failed,
            "kept": ~(base_failed | class_failed | word_failed),
        }
    )


def _language_profiles(df: DataFrame, rules: QualityRules) -> Materialized:
    """Materialize one profile per language, along with corpus-wide totals per character class.

    Every profile has `usual_classes`; `common_words` and `usual_words` are null unless the language has enough text.
    """
    class_sums = F.array(*(F.sum(F.col("classes")[i]) for i in range(N_CLASSES)))
    class_counts = (
        _with_char_classes(df).groupBy("lang").agg(class_sums.alias("usual_classes"))
    )

    words = df.filter(F.col("lang").isNotNull()).select(
        "lang", F.explode(_words()).alias("word")
    )
    short_word = F.when(F.length("word") <= rules.common_word_chars, F.col("word"))
    word_counts = materialize(words.groupBy("lang", short_word.alias("word")).count())
    sizes = word_counts.frame.groupBy("lang").agg(F.sum("count").alias("all_words"))
    top_words = top_per_group(
        word_counts.frame.dropna(),
        ["lang"],
        [F.desc("count"), "word"],
        rules.common_words,
    )
    top = F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias("top")
    vocab = (
        top_words.groupBy("lang")
        .agg(top)
        .join(sizes, "lang")
        .filter(F.col("all_words") >= rules.min_profile_words)
    )

    joined = class_counts.join(vocab, "lang", "left").select(
        "lang",
        "usual_classes",
        F.col("top.word").alias("common_words"),
        _with_remainder(F.col("top.count"), F.col("all_words")).alias("usual_words"),
    )
    totals = {f"class_{i}": F.sum(F.col("usual_classes")[i]) for i in range(N_CLASSES)}
    profiles = materialize(joined, **totals)
    word_counts.discard()
    return profiles


def _normalize_whitespace() -> Column:
    """Replace each whitespace character in `text` with a plain space."""
    return reduce(
        lambda text, space: F.replace(text, F.lit(space), F.lit(" ")),
        SPACES[1:],
        F.col("text"),
    )


def _words() -> Column:
    return F.array_remove(F.split(_normalize_whitespace(), " "), "")


def _with_char_classes(df: DataFrame) -> DataFrame:
    """Add the `classes` histogram (whitespace first) and `marked`, the text without whitespace or `PLAIN_LETTERS`."""
    # Explicitly listed characters are matched with a lookup table, which is much faster than ranges or properties.
    marked = F.regexp_replace(
        F.regexp_replace("text", f"[{ascii_lowercase}{SPACES}]+", ""), PLAIN_LETTERS, ""
    )
    df = with_columns_computed_once(
        df,
        marked=marked,
        word_chars=F.length(F.replace(_normalize_whitespace(), F.lit(" "))),
    )
    n_marked = F.length("marked")
    word_chars = F.col("word_chars")
    marked_counts = F.array(
        *(F.regexp_count("marked", F.lit(pattern)) for pattern in MARKED_CLASSES)
    )
    unmarked_counts = F.array(F.length("text") - word_chars, word_chars - n_marked)
    return with_columns_computed_once(
        df, classes=F.concat(unmarked_counts, _with_remainder(marked_counts, n_marked))
    )


def _word_histogram(words: Column, common_words: Column, max_chars: int) -> Column:
    def count_per_bin(bins: Column) -> Column:
        return F.transform(
            common_words,
            lambda _, i: F.size(bins)
            - F.size(F.array_remove(bins, (i + 1).cast("long"))),
        )

    short_words = F.filter(words, lambda word: F.length(word) <= max_chars)
    word_bins = F.array_remove(
        F.transform(short_words, lambda word: F.array_position(common_words, word)), 0
    )
    return _with_remainder(let(word_bins, count_per_bin), F.size(words))


def _hash_windows(words: Column) -> Column:
    """Encode each sliding window as a long, with a hash of its words in the high bits and its position in the low."""

    def encode_window(word: Column, pos: Column) -> Column:
        window_hash = F.xxhash64(
            word, *(F.get(words, pos + offset) for offset in range(1, WINDOW_WORDS))
        )
        return window_hash.bitwiseAND(~POSITION_MASK).bitwiseOR(pos)

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))),
        encode_window,
    )


def _count_repeat_words(words: Column, sorted_windows: Column) -> Column:
    """Count the words covered by repeated windows. Only the few windows with matching hashes are compared as text."""

    def decode_window(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(POSITION_MASK).cast("int")
        # Avoid slice here: inside a lambda, it copies the whole word array on every call.
        window = F.concat_ws(
            " ", *(words[pos + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(window.alias("window"), pos.alias("at"))

    candidates = _filter_duplicate_keys(
        sorted_windows, lambda encoded: encoded.bitwiseOR(POSITION_MASK)
    )
    repeats = let(
        F.sort_array(F.transform(candidates, decode_window)),
        lambda windows: _filter_duplicate_keys(windows, lambda x: x["window"]),
    )
    covered_positions = F.transform(
        repeats["at"], lambda pos: F.sequence(pos, pos + WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array that have the same `key` as an adjacent element."""
    indices = F.sequence(F.lit(0), F.size(items))
    repeat_idx = F.filter(
        indices, lambda i: key(F.get(items, i)) == key(F.get(items, i - 1))
    )
    duplicate_idx = F.array_distinct(
        F.flatten(F.transform(repeat_idx, lambda i: F.array(i - 1, i)))
    )
    return F.transform(duplicate_idx, lambda i: items[i])


def js_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two count arrays, or null if either is null or sums to zero."""

    def normalize(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: F.transform(values, lambda value: F.try_divide(value, total)),
        )

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p / 2 * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    )


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: int, sample_size: Column
) -> Column:
    """Check whether `distance` exceeds `limit` after correcting for the divergence expected from sampling noise."""
    sampling_bias = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return F.coalesce(distance * distance - sampling_bias > limit**2, F.lit(False))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _with_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<bigint>"),
        lambda values: F.array_append(values, total - _array_sum(values)),
    )
