"""Tests for reports on data quality trends across runs."""

import random
from collections import Counter

from assaylake.jobs import equivalent_sql
from assaylake.quality.checks import (
    data_checks_binding,
    data_checks_foreign_keys,
    data_checks_in_vivo,
    data_checks_proteins,
    check_measurements,
)
from assaylake.quality.trends import (
    data_quality_scorecard,
    detect_distribution_shifts,
    build_scorecard,
)
from assaylake.schemas import STAGED_TABLES
from tests.helpers import assert_same_rows, frame, query, read_rows, reading


def test_scorecard_aggregates_findings_from_all_checks(spark, awkward_lab):
    failure_counts = Counter()
    table_by_check = {
        data_checks_binding: "protein_binding",
        data_checks_in_vivo: "in_vivo_measurements",
    }
    for check in (*table_by_check, data_checks_proteins, data_checks_foreign_keys):
        columns, rows = query(awkward_lab, equivalent_sql(check))
        for row in rows:
            finding = {"table_name": table_by_check.get(check), "n_rows": 1} | dict(
                zip(columns, row)
            )
            failure_counts[
                finding["run_id"], finding["table_name"], finding["check_name"]
            ] += finding["n_rows"]
    row_counts = {
        name: Counter(row["run_id"] for row in read_rows(awkward_lab, name))
        for name in STAGED_TABLES
    }

    expected = []
    for (run_id, table, check), n_failing in failure_counts.items():
        n_rows, prior_counts = row_counts[table][run_id], {
            run: n for run, n in row_counts[table].items() if run < run_id
        }
        prior_failure_rate = (
            sum(failure_counts[run, table, check] for run in prior_counts)
            / sum(prior_counts.values())
            if prior_counts
            else None
        )
        expected.append(
            (
                run_id,
                table,
                check,
                n_rows,
                n_failing,
                n_failing / n_rows,
                prior_failure_rate,
            )
        )
    assert_same_rows(
        data_quality_scorecard(spark, awkward_lab).drop("got_worse"), expected
    )


def test_flags_only_significant_failure_rate_increases(spark):
    n_bad_dates = {1: 5, 2: 0, 3: 6, 4: 30, 5: 4}
    rows = [
        reading(run_id=run_id, **({"date": "soon"} if i < n_bad else {}))
        for run_id, n_bad in n_bad_dates.items()
        for i in range(200)
    ]
    measurements_df = frame(spark, "in_vivo_measurements", rows)
    scorecard_df = build_scorecard(
        check_measurements(measurements_df), {"in_vivo_measurements": measurements_df}
    )
    assert_same_rows(
        scorecard_df.select("run_id", "got_worse"),
        [(1, False), (3, False), (4, True), (5, False)],
    )


def test_detects_unit_change_but_ignores_noise_and_small_samples(spark):
    rng = random.Random(2)

    def make_readings(tissue, count, factor=1):
        return [
            reading(factor * rng.lognormvariate(0, 0.5), tissue=tissue)
            for _ in range(count)
        ]

    staged = (
        make_readings("liver", 400)
        + make_readings("tumor", 400)
        + make_readings("lung", 400)
    )
    delivered = (
        make_readings("liver", 100)
        + make_readings("tumor", 100, 1000)
        + make_readings("lung", 2, 1000)
        + make_readings("skin", 9)
    )
    shifts_df = detect_distribution_shifts(
        frame(spark, "in_vivo_delivery", staged),
        frame(spark, "in_vivo_delivery", delivered),
    )
    assert_same_rows(
        shifts_df.select("tissue", "is_shifted"),
        [("liver", False), ("tumor", True), ("lung", False)],
    )
