"""Test each corpus pipeline stage on the output of the previous stage. All texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from assaylake.sources.scratch import materialize
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import corpus, collect_ids_and_texts, make_edge_case_rows, prose
from tests.llm.test_packing import expected_chunks, sequence_lengths
from tests.llm.test_toxicity import (
    LABELLED_DOCUMENTS,
    LABELS,
    insulting,
    make_labels_df,
)


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    corpus(spark, LABELLED_DOCUMENTS).write.parquet(str(data_dir / "documents.parquet"))
    make_labels_df(spark, LABELS).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, labels_dir, token_ids):
    long_text = prose(9, 3_000)
    dropped_by_stage = [
        [*make_edge_case_rows()[7:11], (20, prose(20).upper())],
        [
            (21, insulting(21)),
            *(
                row
                for row, (_, is_toxic) in zip(LABELLED_DOCUMENTS, LABELS)
                if is_toxic
            ),
        ],
        [(1, prose(1)), (1, prose(1)), (None, prose(2)), (None, prose(3))],
        [(23, long_text + " ending")],
    ]
    rows = Counter(
        [
            *make_edge_case_rows(),
            *LABELLED_DOCUMENTS,
            dropped_by_stage[0][-1],
            dropped_by_stage[1][0],
            (22, long_text),
            *dropped_by_stage[3],
        ]
    )
    docs = corpus(spark, list(rows.elements()))
    for (_, stage), dropped_rows in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = materialize(stage(spark, docs, labels_dir)).frame
        rows = rows - Counter(dropped_rows)
        assert collect_ids_and_texts(docs) == rows
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, labels_dir).collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], expected_chunks(rows, token_ids, 4096)
    )


def test_run_packs_only_deduplicated_high_quality_documents(spark, small_lab):
    chunks = corpus_pipeline.run(spark, small_lab).collect()
    packed_doc_ids = {chunk.doc_id for chunk in chunks}
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_lab, "documents")}
    assert (
        len(texts) / 2
        < len(packed_doc_ids)
        == len({texts[doc_id] for doc_id in packed_doc_ids})
    )
    assert all(
        row["quality"]
        for row in read_rows(small_lab, "labels")
        if row["doc_id"] in packed_doc_ids
    )
    assert max(sequence_lengths(chunks)) <= 4096


def test_all_stages_handle_empty_input(spark, labels_dir):
    docs = corpus(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, labels_dir)).frame
    assert not docs.collect()
