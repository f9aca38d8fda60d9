"""Approximate and iterative summaries stay within their documented error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylake.binding import batch_effects
from assaylake.binding.batch_effects import binding_batch_effects
from assaylake.summaries.exposure import (
    PERCENTILES,
    approx_exposure_percentiles,
    approx_study_coverage,
    robust_tissue_exposure,
    estimate_study_coverage,
)
from tests.brute_force import (
    sigma_clip_values,
    query_concentrations,
    query_values_by_key,
)
from tests.helpers import assert_same_rows, query


def test_percentiles_are_observed_values_within_rank_tolerance(spark, any_lab):
    groups = query_concentrations(any_lab, "tissue, timepoint", "c >= 0")
    estimates = approx_exposure_percentiles(spark, any_lab).collect()
    assert {row[:2]: row.n_values for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values, tol = sorted(groups[row[:2]]), row.n_values / 1000 + 1
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in PERCENTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tol
                <= math.ceil(quantile * row.n_values)
                <= max_rank + tol
            )


def test_coverage_is_within_five_percent(spark, any_lab):
    estimates = approx_study_coverage(spark, any_lab).orderBy("run_id").collect()
    for name, column in {"mice": "mouse_id", "proteins": "protein_id"}.items():
        ids_by_run, seen = (
            query_values_by_key(
                any_lab, f"SELECT run_id, {column} FROM in_vivo_measurements"
            ),
            set(),
        )
        assert {row[:1]: row.n_rows for row in estimates} == {
            run: len(ids) for run, ids in ids_by_run.items()
        }
        for row in estimates:
            ids = set(ids_by_run[row[:1]]) - {None}
            seen |= ids
            assert (row[name], row[f"{name}_so_far"]) == pytest.approx(
                (len(ids), len(seen)), rel=0.05, abs=2
            )


def test_coverage_ignores_duplicates_and_partitioning(spark):
    df = spark.range(0, 60_000, 1, 1).select(
        F.floor(F.log10(F.col("id") + 1)).alias("run_id"),
        F.col("id").cast("string").alias("mouse_id"),
        F.lit(None).cast("string").alias("protein_id"),
    )
    baseline = estimate_study_coverage(df).drop("n_rows").collect()
    assert_same_rows(
        estimate_study_coverage(df.union(df).repartition(5)).drop("n_rows"), baseline
    )
    assert max(row.mice_so_far for row in baseline) == pytest.approx(60_000, rel=0.05)
    assert {row.proteins_so_far for row in baseline} == {0}


def test_robust_exposure_matches_iterative_sigma_clipping(spark, any_lab):
    groups = query_concentrations(
        any_lab,
        "tissue, payload, timepoint",
        "c > 0 AND tissue NOT NULL AND timepoint NOT NULL",
    )
    expected = []
    for key, values in groups.items():
        inliers = sigma_clip_values([math.log(value) for value in values])
        expected.append(
            (*key, len(values), len(inliers), math.exp(statistics.fmean(inliers)))
        )
    assert_same_rows(robust_tissue_exposure(spark, any_lab), expected)


@pytest.mark.parametrize("cells_per_part", [2, batch_effects.CELLS_PER_PART])
def test_batch_effects_match_closed_form_ridge_solution(
    spark, any_lab, monkeypatch, cells_per_part
):
    monkeypatch.setattr(batch_effects, "CELLS_PER_PART", cells_per_part)
    predicate = (
        "protein_id NOT NULL AND batch NOT NULL AND isfinite(affinity) AND affinity > 0"
    )
    experiments = query(
        any_lab,
        f"SELECT protein_id, batch, ln(affinity) FROM protein_binding WHERE {predicate}",
    )[1]
    terms = [
        (("protein", protein), ("batch", batch)) for protein, batch, _ in experiments
    ]
    columns = {
        term: i for i, term in enumerate({term for pair in terms for term in pair})
    }
    design = np.zeros((len(terms), len(columns)))
    log_affinities = np.array([row[2] for row in experiments])
    for row, pair in zip(design, terms):
        row[[columns[term] for term in pair]] = 1
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(columns)),
        design.T @ (log_affinities - log_affinities.mean()),
    )

    estimates = binding_batch_effects(spark, any_lab).collect()
    assert sorted(row[:2] for row in estimates) == sorted(columns)
    for row in estimates:
        column = columns[row[:2]]
        assert row.n_experiments == design[:, column].sum()
        expected = effects[column] + (row.kind == "protein") * log_affinities.mean()
        assert math.log(row.estimate) == pytest.approx(expected, abs=0.002)
