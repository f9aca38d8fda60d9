"""Test that Python workers receive proteins in size-limited Arrow batches, regardless of partition size."""

import numpy as np
import pyarrow as pa
import pytest

from assaylake.population import fit
from assaylake.population.cohorts import Studies
from assaylake.population.protein_effects import population_sums, protein_parameters

N_PROTEINS = 1_000
CELL_SQL = "named_struct('cohort', n, 'hours', n, 'n_mice', 3, 'censored', false, 'organ', 'plasma', 'level', -0.01D * n)"


def with_batch_size_limit(func):
    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 6 * 2**20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    return lambda model, batches: func(model, map(check_batch_size, batches))


@pytest.fixture
def studies(spark) -> Studies:
    cells_expr = f"transform(sequence(1, 400), n -> {CELL_SQL}) AS cells"
    columns = (
        "string(id) AS protein_id",
        "array(1D, 0D, 0D, 0D, 0D, 0D) AS covariates",
        cells_expr,
    )
    return Studies(
        spark.range(0, N_PROTEINS, 1, 1).selectExpr(*columns), [], 0.0, 0.04, 0.01
    )


def test_fit_and_estimates_limit_arrow_batch_size(spark, studies, monkeypatch):
    monkeypatch.setattr(fit, "reduce_studies", lambda *_: studies)
    monkeypatch.setattr(fit, "population_sums", with_batch_size_limit(population_sums))
    monkeypatch.setattr(
        fit, "protein_parameters", with_batch_size_limit(protein_parameters)
    )
    estimates = (
        fit.fit_population(None, None, None, max_iterations=1)
        .protein_estimates()
        .collect()
    )
    assert (
        len(estimates) == 4 * N_PROTEINS
        and np.isfinite([row.estimate for row in estimates]).all()
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
