"""Test toxicity classification on held-out documents. The insults are nonsense words made up for the tests."""

import random
import zlib
from collections import Counter

import pytest
import zstandard

from assaylake.llm import toxicity
from assaylake.llm.queries import toxicity_scores
from assaylake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.helpers import read_rows
from tests.llm.corpora import corpus, collect_ids_and_texts, make_edge_case_rows, prose

INSULTS = ["grub", "snorfle", "blatherwick", "muckle", "drivvel"]


def insulting(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for index in rng.sample(range(n_words), max(n_words // 40, 2)):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 400)]
LABELLED_DOCUMENTS = [
    (doc_id, (insulting if is_toxic else prose)(doc_id, 40 + doc_id))
    for doc_id, is_toxic in LABELS
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 0),
        (4, 0),
        (100, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        corpus(spark, LABELLED_DOCUMENTS + make_edge_case_rows()),
        make_labels_df(spark, LABELS + edge_case_labels),
    )


def test_classifies_held_out_documents(spark, lab):
    predictions = {row.doc_id: row for row in toxicity_scores(spark, lab).collect()}
    assert len(predictions) == len(read_rows(lab, "documents"))
    for row in predictions.values():
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = [
        row for row in read_rows(lab, "labels") if predictions[row["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]].predicted) for row in labels
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        (doc_id, is_toxic * (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, is_toxic in LABELS
    ]
    corpus(spark, LABELLED_DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert len({row.score for row in toxicity_scores(spark, tmp_path).collect()}) == 1


def test_drops_toxic_documents_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [
        (50, insulting(50)),
        (None, insulting(51).upper()),
        (52, prose(52, 40_000) + " " + insulting(53, 600)),
    ]
    assert zstandard.ZstdCompressionDict(model.dictionaries[1]).dict_id()
    assert collect_ids_and_texts(
        drop_toxic(corpus(spark, toxic_rows + make_edge_case_rows()), model, 0.7)
    ) == Counter(make_edge_case_rows())


def test_null_and_empty_texts_have_same_score(spark, model):
    [score] = {
        row.score
        for row in score_toxicity(
            corpus(spark, [(1, None), (2, ""), (3, "123")]), model
        ).collect()
    }
    assert 0 < score < 0.1


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_model", lambda texts, is_toxic, _: list(zip(texts, is_toxic))
    )
    documents = corpus(spark, LABELLED_DOCUMENTS)
    labels = make_labels_df(spark, LABELS)
    assert Counter(
        is_toxic for _, is_toxic in train_toxicity_model(documents, labels, 20)
    ) == {False: 20, True: 20}
    assert (
        7_000
        < sum(
            len(text) for text, _ in train_toxicity_model(documents, labels, 20, 10_000)
        )
        <= 10_000
    )


def test_empty_input_returns_no_rows_and_empty_model_drops_nothing(spark, model):
    assert not collect_ids_and_texts(drop_toxic(corpus(spark, []), model, 0.7))
    empty_model = train_toxicity_model(corpus(spark, []), make_labels_df(spark, []))
    assert collect_ids_and_texts(
        drop_toxic(corpus(spark, LABELLED_DOCUMENTS), empty_model, 0.7)
    ) == Counter(LABELLED_DOCUMENTS)
