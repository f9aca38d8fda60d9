"""Test language identification on held-out documents, on mixed-language text, and against brute-force decoding."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from assaylake.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from assaylake.llm.queries import document_languages
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import SYLLABLES, corpus, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20, 100)
    ]
    invalid_rows = [(None, None, "north"), (1, prose(1), None), (2, "123", "digits")]
    return train_language_model(corpus(spark, rows + invalid_rows))


def test_predicts_language_of_held_out_documents(spark, lab):
    expected_langs = {row["doc_id"]: row["lang"] for row in read_rows(lab, "documents")}
    predictions = document_languages(spark, lab).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    languages = (
        "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "north"
        for doc_id in range(30)
    )
    rows = [(doc_id, prose(doc_id), lang) for doc_id, lang in enumerate(languages)]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {row.lang_pred for row in document_languages(spark, tmp_path).collect()} == {
        "north"
    }


def test_spans_split_on_passages_and_script_changes_but_not_same_script_loanwords(
    spark, model
):
    parts = [("🧬 ", None), ("thanst ouer " * 9 + "ci wheding anth", "north")]
    parts += [(". ", None), ("ciónga osez uemi", "south")]
    parts += [(" (", None), ("ж", "east"), (") ", None), ("stouth erwh eding", "north")]
    end_offsets = np.cumsum([len(text) for text, _ in parts]).tolist()
    [prediction] = identify_languages(
        corpus(spark, [(1, "".join(text for text, _ in parts))]), model
    ).collect()
    expected = [
        (end - len(text), end, lang)
        for (text, lang), end in zip(parts, end_offsets)
        if lang
    ]
    assert list(map(tuple, prediction.spans)) == expected
    assert prediction.lang_pred == "north" and prediction.score == pytest.approx(
        118 / 133
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows()[:10],
        make_edge_case_rows()[-1],
        (8, "12 + 3 ́"),
        (9, "th" * 100_000 + "1" * 200_000),
    ]
    rows.append((10, prose(0, 12_000, "south") + prose(0, 30_000, "east")))
    predictions = identify_languages(corpus(spark, rows), model).collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        ["north"] * 7 + ["und"] * 3 + ["north", "und", "north", "east"],
    )
    assert model.languages == ["east", "north", "south"]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(
        (row.score == 0 and not row.spans) == (row.lang_pred == "und")
        for row in predictions
    )


def test_unknown_script_predicts_known_language_with_low_score(spark, model):
    [prediction] = identify_languages(corpus(spark, [(1, "語")]), model).collect()
    assert prediction.lang_pred in SYLLABLES and prediction.score < 0.6


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    sequences = [rng.normal(0, 2, (size, 3)) for size in rng.integers(1, 7, 40)]
    for scores, labels in zip(sequences, viterbi_decode(sequences, 1.5)):
        path_scores = {
            path: scores[range(len(path)), path].sum()
            - 1.5 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(scores))
        }
        assert tuple(labels) == max(path_scores, key=path_scores.get)


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(
    spark, model
):
    assert not identify_languages(corpus(spark, []), model).collect()
    empty_model = train_language_model(corpus(spark, []))
    assert_same_rows(
        identify_languages(corpus(spark, [(1, "words")]), empty_model),
        [(1, "und", 0.0, [])],
    )
