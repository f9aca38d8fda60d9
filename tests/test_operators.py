"""Compare the generic operators with brute-force implementations on inputs that trigger their slow paths."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from assaylake.operators.clipping import sigma_clip
from assaylake.operators.components import connected_components
from assaylake.operators.joins import as_of_join
from assaylake.operators.ordering import (
    rank_correlation,
    slice_by_range,
    with_neighbours,
    with_running_total,
)
from assaylake.operators.skyline import pareto_front
from tests.brute_force import sigma_clip_values, find_connected_components
from tests.helpers import assert_same_rows, settings


@pytest.fixture
def rng():
    return random.Random(1)


def make_grouped_df(spark, groups: dict):
    return spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values],
        "key string, value double",
    )


def test_running_totals_and_neighbours_cross_slice_boundaries(spark, rng):
    groups = {
        "hot": sorted(rng.sample(range(-5000, 5000), 600)),
        "sparse": [-4000, 10, 4000],
        None: [2**62, 2**62 + 1],
    }
    rows = [
        (key, value, value % 5) for key, values in groups.items() for value in values
    ]
    sliced_df = slice_by_range(
        spark.createDataFrame(rows, "key string, place long, amount long"),
        F.col("place"),
    )
    assert sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 60

    expected_totals, expected_neighbours = [], []
    for key, values in groups.items():
        prefix_sums = [0, *accumulate(value % 5 for value in values)]
        padded = [None, *values, None]
        expected_totals += [
            (value, prefix_sums[i], prefix_sums[-1]) for i, value in enumerate(values)
        ]
        expected_neighbours += [
            (key, value, i + 1, len(values), padded[i], padded[i + 2])
            for i, value in enumerate(values)
        ]
    totals_df = with_running_total(sliced_df, ["key"], "place", "amount")
    assert_same_rows(
        totals_df.select("place", "total_before", "group_total"), expected_totals
    )
    neighbours_df = with_neighbours(sliced_df, ["key"], ["place"], F.col("place"))
    assert_same_rows(
        neighbours_df.select(
            "key", "place", "position", "group_size", "previous", "following"
        ),
        expected_neighbours,
    )


def test_skewed_sort_key_is_split_by_tiebreaker(spark, rng):
    sorted_rows = sorted(
        (rng.choice([5, 5, rng.randrange(200)]), serial)
        for serial in rng.sample(range(9000), 900)
    )
    df = spark.createDataFrame(sorted_rows, "time long, serial long")
    sliced_df = slice_by_range(df, F.col("time"), tiebreak=F.col("serial"))
    assert sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 60
    neighbours_df = with_neighbours(sliced_df, [], ["time", "serial"], F.col("serial"))
    serials = [None, *(serial for _, serial in sorted_rows)]
    expected = [
        (position, *neighbours)
        for position, neighbours in enumerate(pairwise(serials), start=1)
    ]
    assert_same_rows(neighbours_df.select("position", "previous", "serial"), expected)


def test_rank_correlation_with_ties_and_constant_column(spark, rng):
    xs = [float(rng.randrange(8)) for _ in range(200)]
    ys = [x + rng.randrange(12) for x in xs]
    rows = [("tied", x, y) for x, y in zip(xs, ys)] + [("constant", 0.1, y) for y in ys]
    actual_df = rank_correlation(
        spark.createDataFrame(rows, "key string, x double, y double"), ["key"], "x", "y"
    )
    assert_same_rows(
        actual_df,
        [
            ("tied", 200, statistics.correlation(xs, ys, method="ranked")),
            ("constant", 200, None),
        ],
    )


def test_as_of_join_matches_latest_record_on_or_before(spark):
    events_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 9), ("b", 9)], "key string, day int"
    )
    history_rows = [("a", 2, "x"), ("a", 5, None), ("a", 10, "z")]
    history_df = spark.createDataFrame(
        history_rows, "key string, since int, note string"
    )
    expected = [
        ("a", 1, None, None),
        ("a", 2, 2, "x"),
        ("a", 9, 5, None),
        ("b", 9, None, None),
    ]
    assert_same_rows(
        as_of_join(events_df, history_df, ["key"], "day", "since"), expected
    )


@pytest.mark.parametrize("points_per_task", [10, 10_000])
def test_pareto_front_with_anticorrelated_tied_and_duplicate_points(
    spark, rng, points_per_task
):
    points = [
        ("ties", *(float(rng.randrange(4)) + (i == 0) for i in range(3)))
        for _ in range(40)
    ]
    for _ in range(700):
        x, y = rng.random(), rng.random()
        points += [
            ("conflicting", x, y, rng.random() / 2 - x - y),
            ("independent", x, y, rng.random()),
        ]
    points += points[:60]

    def is_dominated(point):
        return any(
            p != point
            and p[0] == point[0]
            and all(a <= b for a, b in zip(p[1:], point[1:]))
            for p in points
        )

    df = spark.createDataFrame(points, "name string, a double, b double, c double")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        front = pareto_front(
            df, "name", [F.col(name) for name in "abc"], points_per_task
        ).collect()
    assert_same_rows(front, [point for point in points if not is_dominated(point)])


@pytest.mark.parametrize("local_edges", [3, 1_000])
def test_connected_components_of_path_and_star_graphs(spark, rng, local_edges):
    nodes = rng.sample(range(-(2**62), 2**62, 2**40), 500)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[200:300])]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(90)]
    rng.shuffle(edges)

    components = defaultdict(set)
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), local_edges
    ).collect()
    for node, component in labels:
        components[component].add(node)
    assert {
        frozenset(members) for members in components.values()
    } == find_connected_components(edges)
    assert len(labels) == len(dict(labels)) and all(
        component in members for component, members in components.items()
    )


@pytest.mark.parametrize("cell_width", [2**-12, 0.5])
def test_sigma_clip_is_independent_of_bin_width(spark, rng, cell_width):
    groups = {
        "heavy tails": [
            rng.gauss(0, 1) * rng.choice([1, 1, 1, 3]) for _ in range(1500)
        ],
        "far outliers": [rng.gauss(0, 1) for _ in range(400)] + [1e3, -1e5, 1e7],
        "constant": [0.1] * 30,
        "constant but one": [0.1] * 30 + [0.1 + 1e-7],
        None: [-4.0],
    }
    inliers = {key: sigma_clip_values(values) for key, values in groups.items()}
    expected = [
        (key, len(values), len(inliers[key]), statistics.fmean(inliers[key]))
        for key, values in groups.items()
    ]
    assert_same_rows(
        sigma_clip(make_grouped_df(spark, groups), ["key"], "value", 3.0, cell_width),
        expected,
    )
