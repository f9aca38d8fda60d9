"""Test quality rules against a Python reference implementation and labels. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assaylake.llm.quality import assess_quality, drop_low_quality, js_distance
from assaylake.llm.queries import quality_verdicts
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import corpus, collect_ids_and_texts, make_edge_case_rows, prose

CLEAN_DOCUMENTS = [
    (100 + i, prose(100 + i, lang=lang), lang)
    for i, lang in enumerate(["north", "south"] * 30)
]


def expected_quality_metrics(doc_id, text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_job_matches_reference_metrics_and_labels(spark, lab, without_python):
    results = {
        row.doc_id: row
        for row in without_python(quality_verdicts(spark, lab)).collect()
    }
    expected = [
        expected_quality_metrics(row["doc_id"], row["text"])
        for row in read_rows(lab, "documents")
    ]
    assert_same_rows([row[:7] for row in results.values()], expected)
    labelled_results = [
        (results[row["doc_id"]], row["quality"]) for row in read_rows(lab, "labels")
    ]
    assert all(
        result.kept == (is_high_quality and not result.base_failed)
        for result, is_high_quality in labelled_results
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        *(
            "".join(rng.choices("ab  \n\r\t#|<\x85\x1c🧬", k=size))
            for size in range(0, 400, 7)
        ),
        *(" ".join(distinct_words[:size]) for size in (2, 3, 49, 50)),
        *(" ".join(distinct_words[:size] + distinct_words[:15]) for size in (44, 45)),
        "a a a",
        "a a a a",
        "a " * 300_000,
        "x\nx\r\nx\n \n \nx",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    actual = assess_quality(corpus(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in actual], [expected_quality_metrics(*row) for row in rows]
    )
    assert not any(row.kept is None or row.kept and row.base_failed for row in actual)


def test_rejects_distribution_outliers_and_skips_word_distance_for_unknown_languages(
    spark,
):
    words = prose(0, 300).split()
    outliers = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(word for word in words if len(word) > 6),
    ]
    outliers = [
        (doc_id, text, "north")
        for doc_id, text in enumerate([*outliers, prose(0, lang="south")])
    ]
    unknown_lang_rows = [
        (10, prose(1, lang="south"), None),
        (11, prose(2, lang="east"), "east"),
    ]
    actual = assess_quality(
        corpus(
            spark,
            [
                *CLEAN_DOCUMENTS,
                *outliers,
                *unknown_lang_rows,
                (12, outliers[0][1], None),
            ],
        )
    ).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == {0, 1, 2, 3, 12}
    assert {row.doc_id for row in actual if row.word_distance is None} == {10, 11, 12}


def test_js_distance_matches_known_values(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    actual = spark.createDataFrame(pairs, "a array<long>, b array<long>").select(
        js_distance(F.col("a"), F.col("b"))
    )
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None, None]
    assert [row[0] for row in actual.collect()] == pytest.approx(expected)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    expected = Counter(
        row[:2]
        for row in [
            *CLEAN_DOCUMENTS,
            *make_edge_case_rows()[:7],
            make_edge_case_rows()[-1],
        ]
    )
    assert (
        collect_ids_and_texts(
            drop_low_quality(corpus(spark, [*CLEAN_DOCUMENTS, *make_edge_case_rows()]))
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_ids_and_texts(drop_low_quality(corpus(spark, [])))
