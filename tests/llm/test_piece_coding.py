"""Test lattice-based tokenization against the SentencePiece library and an exhaustive segmentation search."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from assaylake.llm.piece_coding import decode, encode_documents
from assaylake.llm.pieces import SentencePieceModel
from assaylake.llm.queries import PIECE_MODEL, piece_encodings
from assaylake.llm.seams import BoundaryMerger
from assaylake.llm.tokens import vocabulary_file
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import corpus, make_edge_case_rows


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(vocabulary_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_file(PIECE_MODEL))


def test_job_matches_sentencepiece_and_round_trips(spark, small_lab, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in read_rows(small_lab, "documents")
    ]
    assert_same_rows(
        piece_encodings(spark, small_lab),
        [(doc_id, len(ids), ids, True) for doc_id, ids in encoded],
    )


def test_ties_whitespace_and_unknown_characters_match_sentencepiece(
    spark, model, library
):
    rng, pieces = random.Random(0), sorted(model.ids)
    texts = [
        *(
            symbol * size
            for symbol in ("a", " ", "-", "=", "ab", ".", "🧬")
            for size in range(1, 40)
        ),
        *("".join(rng.choices("aeinst  \n", k=30)) for _ in range(300)),
        *("".join(rng.choices(pieces, k=6)).replace("▁", "") for _ in range(1_000)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    actual = encode_documents(corpus(spark, rows), model, common_words=20)
    assert_same_rows(
        actual, [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    )


def test_very_long_words_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(0)
    texts = [
        "a" * 100_000,
        *(
            symbol * size
            for symbol in (" ", "=", "ab", "the", "🧬")
            for size in (255, 256, 257, 1_025)
        ),
        *(
            "".join(rng.choices(alphabet, k=3_000))
            for alphabet in ("aeinst", "ACGT", "-=", "ab")
        ),
        f"two {'-' * 700} rules {'e' * 300}🧬{'s' * 513}",
    ]
    encoded_df = encode_documents(
        corpus(spark, list(enumerate(texts))), model, common_words=0
    )
    expected = [
        (doc_id, library.encode(text), text) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode(F.col("ids"), model)), expected
    )


def test_boundary_merger_handles_arbitrary_split_points(model, library):
    rng = random.Random(0)
    merger = BoundaryMerger(model.scores, model.ids, model.is_bpe)

    def encode_without_dummy_prefix(part):
        return library.encode(f"\n{part}")[2:]

    for _ in range(3_000):
        alphabet = rng.choice(["a", "ab", "aeinst", " -", "the 🧬"])
        parts = ["".join(rng.choices(alphabet, k=rng.randint(1, 20))) for _ in range(4)]
        assert merger.joined(
            list(map(encode_without_dummy_prefix, parts))
        ) == encode_without_dummy_prefix("".join(parts))


def test_unigram_model_selects_most_probable_segmentation(spark):
    rng = random.Random(1)
    vocab = [
        "a",
        "b",
        *sorted({"".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(20)}),
    ]
    scores = {piece: -rng.uniform(1, 6) for piece in vocab}
    ids = {piece: piece_id for piece_id, piece in enumerate(vocab, 1)}
    model = SentencePieceModel(
        scores, ids, [b"?", *map(str.encode, vocab)], [], 0, is_bpe=False, normalize=str
    )

    def compute_best_score(word):
        best = {"": 0.0}
        for suffix in (word[start:] for start in reversed(range(len(word)))):
            best[suffix] = max(
                score + best[suffix[len(piece) :]]
                for piece, score in scores.items()
                if suffix.startswith(piece)
            )
        return best[word]

    words = [
        "".join(rng.choices("ab", k=size))
        for size in (*(size % 12 for size in range(100)), 257, 2_000)
    ]
    actual = dict(
        encode_documents(
            corpus(spark, [*enumerate(words), (-1, "axyzb")]), model
        ).collect()
    )
    assert actual.pop(-1) == [ids["a"], 0, ids["b"]]
    for doc_id, word in enumerate(words):
        pieces = [vocab[piece_id - 1] for piece_id in actual[doc_id]]
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(compute_best_score(word))


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    partial_utf8_id = model.byte_ids[0xC3]
    id_lists = [
        None,
        [],
        [library.bos_id(), *hello_ids, library.eos_id()],
        [-1, None, 10**6, *hello_ids],
        [partial_utf8_id],
    ]
    actual = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).select(decode(F.col("ids"), model))
    assert [row[0] for row in actual.collect()] == [
        "",
        "",
        "hello",
        "hello",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert not encode_documents(corpus(spark, []), model).collect()
