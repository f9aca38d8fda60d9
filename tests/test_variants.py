"""Test point mutation pairs and variant families against a brute-force pairwise comparison."""

import random
from itertools import combinations, combinations_with_replacement

import pytest

from assaylake.sequences.variants import point_mutation_effects, variant_families
from tests.brute_force import (
    query_protein_sequences,
    find_connected_components,
    within_one_edit,
)
from tests.helpers import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def engineered_lab(tmp_path_factory):
    """Generate random walks of 1-2 edits per step over a small alphabet, at lengths where the segment width changes."""
    rng, sequences = random.Random(3), ["A" * 17] * 30
    for length in (1, 4, 9, 16, 25, 26, 100, 3000):
        residues = rng.choices("ACD", k=length)
        for _ in range(40):
            for _ in range(rng.choice([1, 1, 1, 2])):
                position = rng.choice(
                    [0, len(residues), rng.randrange(len(residues) + 1)]
                )
                residues[position : position + rng.randrange(2)] = rng.choices(
                    "ACD", k=rng.randrange(2)
                )
            sequences.append("".join(residues))
    catalog = [
        {"protein_id": f"P{rng.random():.9f}", "sequence": sequence, "run_id": 1}
        for sequence in sequences
    ]
    return write_tables(tmp_path_factory.mktemp("engineered_lab"), protein_info=catalog)


@pytest.mark.parametrize("source", ["lab", "awkward_lab", "engineered_lab"])
def test_variant_families_match_brute_force(spark, request, source):
    data_dir = request.getfixturevalue(source)
    sequences = query_protein_sequences(data_dir)
    pairs = combinations_with_replacement(sequences, 2)
    edges = [(a, b) for a, b in pairs if within_one_edit(sequences[a], sequences[b])]
    expected = [
        (member, min(family), len(family))
        for family in find_connected_components(edges)
        for member in family
    ]
    assert_same_rows(variant_families(spark, data_dir), expected)


def test_finds_all_single_substitution_pairs(spark, engineered_lab):
    expected = []
    for (id_a, seq_a), (id_b, seq_b) in combinations(
        sorted(query_protein_sequences(engineered_lab).items()), 2
    ):
        differences = (
            [(i + 1, x, y) for i, (x, y) in enumerate(zip(seq_a, seq_b)) if x != y]
            if len(seq_a) == len(seq_b)
            else []
        )
        if len(differences) == 1:
            expected.append((id_a, id_b, *differences[0], None))
    assert expected
    assert_same_rows(point_mutation_effects(spark, engineered_lab), expected)
