"""Skewed joins with a hot key on both sides emit every pair, with each task producing under a quarter of them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from assaylake.operators.joins import many_to_many_join
from assaylake.sequences.variants import point_mutation_effects
from assaylake.streaming.studies import stream_tumor_plasma_pairs
from tests.helpers import reading, settings, write_tables

N_HOT = 1_000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def assert_evenly_distributed(df, partition_col, n_expected):
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    assert sum(sizes) == n_expected and max(sizes) < n_expected / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_block_join_matches_naive_join(spark, how):
    left = [(key, i % 90) for key in ("hot", None, "only left") for i in range(150)] + [
        ("few", 0)
    ]
    right = [(key, i % 70) for key in ("hot", None, "few") for i in range(140)]
    expected = Counter(
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    )
    expected.update(
        (key, a, None) for key, a in left if how == "left" and key == "only left"
    )
    input_dfs = spark.createDataFrame(
        left, "key string, a long"
    ), spark.createDataFrame(right, "key string, b long")
    assert (
        Counter(map(tuple, many_to_many_join(*input_dfs, ["key"], how).collect()))
        == expected
    )


def test_point_mutation_join_handles_skew(spark, tmp_path):
    catalog = [
        {"protein_id": f"P{i}", "sequence": "MKT" + "AC"[i % 2]}
        for i in range(2 * N_HOT)
    ]
    pairs_df = point_mutation_effects(
        spark, write_tables(tmp_path, protein_info=catalog)
    )
    assert_evenly_distributed(
        pairs_df.filter("protein_a < protein_b"), F.spark_partition_id(), N_HOT**2
    )


@pytest.mark.parametrize("n_values", [1, N_HOT])
def test_tumor_plasma_join_handles_single_mouse_skew(spark, tmp_path, n_values):
    values = [1.0 + i % n_values for i in range(N_HOT)]
    rows = [
        reading(value, tissue=tissue)
        for tissue in ("tumor", "plasma")
        for value in values
    ]
    pairs_df = stream_tumor_plasma_pairs(
        spark, write_tables(tmp_path, in_vivo_measurements=rows)
    )
    assert_evenly_distributed(pairs_df, F.input_file_name(), N_HOT**2)
    assert pairs_df.distinct().count() == n_values**2
