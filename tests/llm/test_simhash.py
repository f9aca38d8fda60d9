"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from assaylake.llm.queries import near_duplicate_groups
from assaylake.llm.simhash import drop_near_duplicates, hamming_links, simhash_groups
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import corpus, collect_ids_and_texts, make_edge_case_rows, prose


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return components


def find_pairs_within_distance(values, max_distance):
    return (
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def expected_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(
        values, find_pairs_within_distance(values, 4)
    )
    for doc_id, value in fingerprints:
        ids = (
            other_id
            for other_id, other_value in fingerprints
            if other_id is not None and other_value in components[value]
        )
        yield doc_id, f"{value:016x}", min(ids, default=None)


def test_job_matches_brute_force(spark, small_lab):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_lab, "documents")]
    assert_same_rows(
        near_duplicate_groups(spark, small_lab).drop("kept"), expected_groups(rows)
    )


def test_groups_edge_case_rows_and_short_texts(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(["One", " one\n", "É b c", "é b c", "a b c d e", "x " * 70_000], 10),
    ]
    actual = simhash_groups(corpus(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(actual, expected_groups(rows))


@pytest.mark.parametrize(
    "distance, variants_per_route", [(0, 50), (1, 500), (3, 10**6), (4, 2_000)]
)
def test_hamming_links_match_brute_force_components(
    spark, distance, variants_per_route
):
    rng, values = random.Random(distance), set()
    for cluster_size in [300] + [3] * 80:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            )
    values = {value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame([(value,) for value in values], "bits long")
    edges = hamming_links(
        fingerprints_df, len(values), distance, variants_per_route
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_keeps_one_row_per_group(spark):
    long_text = prose(9, 3_000)
    rows = [
        *make_edge_case_rows(),
        (21, long_text + " with an ending"),
        (20, long_text),
        (22, "A heading " + long_text.upper()),
    ]
    expected = [
        (1, prose(1)),
        (2, prose(2)),
        (None, prose(3)),
        *make_edge_case_rows()[-3:],
        (20, long_text),
    ]
    assert collect_ids_and_texts(drop_near_duplicates(corpus(spark, rows))) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_ids_and_texts(drop_near_duplicates(corpus(spark, [])))
