"""Test token ids and counts against full texts encoded with the reference tokenizer."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from assaylake.llm.queries import COMMON_CONTEXT_LENGTHS, token_length_histogram
from assaylake.llm.token_counts import (
    context_limits,
    length_histogram,
    length_quantiles,
)
from assaylake.llm.tokens import TextEncoder, vocabulary_file
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import corpus, make_edge_case_rows


def expected_length_report(lengths, limits):
    for limit in {*lengths, *limits}:
        over_limit = [length for length in lengths if length > limit]
        retained_tokens = sum(min(length, limit) for length in lengths)
        fraction_within_limit = 1 - len(over_limit) / len(lengths)
        yield limit, lengths.count(limit), len(over_limit), sum(
            over_limit
        ), retained_tokens, fraction_within_limit, len(lengths), sum(lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_do_not_change_token_ids(name):
    rng = random.Random(0)
    parts = [*"aAΣσİß1,.' \t\n\v\x1c\x85\xa0́　語🧬", "'s", "the", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    encoder = TextEncoder(Path(vocabulary_file(name)).read_text(), cache_bytes=5_000)
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(200)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[3:]
        ]
        assert encoder.encode(pa.array(texts)[3:]).to_pylist() == expected


def test_job_reports_all_observed_lengths_and_context_limits(
    spark, small_lab, token_ids
):
    lengths = [len(token_ids(row["text"])) for row in read_rows(small_lab, "documents")]
    assert_same_rows(
        token_length_histogram(spark, small_lab),
        expected_length_report(lengths, COMMON_CONTEXT_LENGTHS),
    )


def test_histogram_and_quantiles_include_all_edge_case_rows(
    spark, tokenizer_file, token_ids
):
    lengths = sorted(len(token_ids(text)) for _, text in make_edge_case_rows())
    histogram = length_histogram(corpus(spark, make_edge_case_rows()), tokenizer_file)
    assert_same_rows(context_limits(histogram), expected_length_report(lengths, []))
    expected = {
        0.0: lengths[0],
        0.25: lengths[2],
        0.26: lengths[3],
        0.5: lengths[5],
        1.0: lengths[11],
    }
    assert_same_rows(length_quantiles(histogram, list(expected)), expected.items())


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    histogram = length_histogram(corpus(spark, []), tokenizer_file)
    assert (
        not context_limits(histogram, [8]).collect()
        and not length_quantiles(histogram, [0.5]).collect()
    )
