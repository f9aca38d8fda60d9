"""Test that every job with a reference DuckDB query returns the same rows as that query."""

import pytest

from assaylake.jobs import all_jobs, equivalent_sql
from tests.helpers import assert_same_rows, query, run_jobs_concurrently

UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}


@pytest.fixture(scope="module")
def outcomes(spark, any_lab, selected_jobs):
    return run_jobs_concurrently(spark, selected_jobs, any_lab)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(any_lab, outcomes, name):
    expected_columns, expected_rows = query(
        any_lab, equivalent_sql(JOBS_WITH_SQL[name])
    )
    result = outcomes[name].result()
    assert expected_rows
    assert result.columns == expected_columns
    assert_same_rows(result.rows, expected_rows)
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in result.plan]
