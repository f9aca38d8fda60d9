"""Cohort aggregation minimises shuffles and gives the same result regardless of how mice are partitioned."""

import math
import random
from itertools import product

import pytest

from assaylake.population import cohorts, records
from assaylake.population.fit import INPUT_TABLES
from assaylake.population.records import LabRecords
from assaylake.sources.tables import read_table, read_tables
from tests.helpers import assert_same_rows, final_plan, reading, write_tables


def log_readings(spark, data_dir):
    return LabRecords.read(spark, data_dir).log_readings(
        read_table(spark, data_dir, "in_vivo_measurements")
    )


@pytest.fixture
def one_protein(tmp_path) -> str:
    rng = random.Random(0)
    rows = [
        reading(
            rng.lognormvariate(mouse % 3, 0.5),
            mouse_id=f"M{mouse}",
            tissue=tissue,
            timepoint=1 + mouse % 2,
        )
        for mouse, tissue in product(range(60), ["plasma", "liver"])
    ]
    limits = [{"protein_id": "P1", "tissue": "liver", "lloq_ug_ml": 1.0}]
    return write_tables(tmp_path, in_vivo_measurements=rows, assay_limits=limits)


def test_mouse_and_cohort_aggregation_uses_one_shuffle(spark, one_protein):
    assert (
        final_plan(cohorts._aggregate_cells(log_readings(spark, one_protein))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_partitioning_a_protein_does_not_change_studies(
    spark, one_protein, monkeypatch
):
    protein_dfs = read_tables(spark, one_protein, *INPUT_TABLES[1:])
    baseline = cohorts.reduce_studies(log_readings(spark, one_protein), *protein_dfs)
    monkeypatch.setattr(records, "READINGS_PER_PART", 30)
    readings_df = log_readings(spark, one_protein)
    partitioned = cohorts.reduce_studies(readings_df, *protein_dfs)
    assert readings_df.select("part").distinct().count() == 4
    assert_same_rows(
        *(
            studies.proteins.selectExpr("inline(cells)")
            for studies in (partitioned, baseline)
        )
    )
    assert (partitioned.mouse_variance, partitioned.reading_variance) == pytest.approx(
        (baseline.mouse_variance, baseline.reading_variance), rel=1e-9
    )


def test_censoring_uses_tissue_lloq_above_and_below_max_lloq(spark, tmp_path):
    limits = [
        {"protein_id": "p1", "tissue": name, "lloq_ug_ml": limit}
        for name, limit in [("Liver", 1), ("skin", 4)]
    ]
    inputs = [
        ("liver", 0.5),
        ("liver", 2.0),
        ("liver", 8.0),
        ("skin", 2.0),
        ("skin", 4.0),
        ("lung", 0.0),
        ("lung", 0.5),
    ]
    rows = [
        reading(value, tissue=tissue, mouse_id=f"M{i}")
        for i, (tissue, value) in enumerate(inputs)
    ]
    actual_df = log_readings(
        spark, write_tables(tmp_path, in_vivo_measurements=rows, assay_limits=limits)
    )
    expected_censoring = [
        (True, 1),
        (False, 2),
        (False, 8),
        (True, 4),
        (False, 4),
        (True, 4),
        (False, 0.5),
    ]
    expected = [
        (f"M{i}", censored, math.log(value))
        for i, (censored, value) in enumerate(expected_censoring)
    ]
    assert_same_rows(actual_df.select("mouse_id", "censored", "level"), expected)
