"""Valid JSON parses regardless of size, number length or nesting depth. The documents are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest

from assaylake.functions import json_values
from assaylake.functions.json_values import to_json_text, parse_json
from assaylake.plans.parsing import parse_proteins
from tests.helpers import assert_same_rows, make_delivered_files, frame


def test_preserves_long_strings_long_numbers_and_deep_nesting(spark):
    values = [
        '"' + "x" * 21_000_000 + '"',
        "7" * 6_000,
        "[" * 1_200 + "]" * 1_200,
        '{"a":[' * 30_000 + "]}" * 30_000,
    ]
    valid_docs = [
        '{"proteins": [{"developability_metrics": {}, "odd": %s}]}' % value
        for value in values
    ]
    malformed_docs = [
        valid_docs[-1].replace("[]", fragment)
        for fragment in ("[NaN]", "[,]", "[}", "[")
    ]
    parsed = parse_proteins(
        frame(
            spark, "protein_files", make_delivered_files(*valid_docs, *malformed_docs)
        ),
        keep_new_columns=True,
    )
    assert_same_rows(
        parsed.rejected.select("file_id", "reason"),
        [(file_id, "invalid_json") for file_id in range(5, 9)],
    )
    assert {row.odd for row in parsed.records.select("odd").collect()} == {
        value.strip('"') for value in values
    }


@pytest.mark.parametrize("layer_depth", [1, 2])
def test_layered_parsing_matches_single_pass_parsing(monkeypatch, layer_depth):
    def try_round_trip(parser, text):
        try:
            return to_json_text([parser(text)])
        except ValueError:
            return None

    monkeypatch.setattr(json_values, "LAYER_DEPTH", layer_depth)
    rng = random.Random(0)
    valid_json = '[{"a]":[1.50,[],{"b":["\\"[",null]}],"c":{}},[[true],-0e1]]'
    assert to_json_text(parse_json(valid_json)) == valid_json
    for _ in range(5_000):
        start = rng.randrange(len(valid_json))
        mutated = (
            valid_json[:start]
            + rng.choice([*'[]{}",:1\\ -', "", "NaN", "[]"])
            + valid_json[start + rng.randrange(3) :]
        )
        assert try_round_trip(
            json_values._parse_json_in_layers, mutated
        ) == try_round_trip(parse_json, mutated)
