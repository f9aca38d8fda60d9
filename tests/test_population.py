"""Test the population PK model against known parameters, held-out mice and a reference likelihood."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from assaylake.population.fit import INPUT_TABLES, fit_population, population_pk_model
from assaylake.population.model import PopulationModel
from assaylake.population.protein_effects import protein_parameters
from assaylake.population.records import LabRecords
from assaylake.population.validation import population_pk_validation
from assaylake.sources.tables import read_tables
from tests.helpers import INF, NAN, reading, write_tables

MOUSE_DEVIATION, READING_DEVIATION = 0.15, 0.1


@pytest.fixture(scope="module")
def known_lab(tmp_path_factory):
    """Simulate model data with some invalid rows; return the data directory and each protein's true slow rate."""
    rng = np.random.default_rng(0)
    rows = []
    metrics = []
    slow_rates = {}
    scores = rng.uniform(0.1, 0.9, 80)
    for i, z in enumerate((scores - scores.mean()) / scores.std(ddof=1)):
        protein_id = f"P{i}"
        metrics.append(
            {"protein_id": protein_id, "aggregation_score": scores[i], "run_id": 1}
        )
        slow_rates[protein_id] = 0.02 * np.exp(0.3 * z + rng.normal(0, 0.2))
        partition_coef = 0.5 * np.exp(rng.normal(0, 0.3))
        for hour in np.repeat([1, 4, 8, 24, 72, 168], 3).tolist():
            slow_phase = 40 * np.exp(-slow_rates[protein_id] * hour)
            mouse_effect = rng.lognormal(0, MOUSE_DEVIATION)
            concentrations = {
                "plasma": 60 * np.exp(-0.3 * hour) + slow_phase,
                " Liver": slow_phase * partition_coef * -np.expm1(-0.1 * hour),
            }
            mouse_fields = {
                "protein_id": protein_id,
                "mouse_id": f"M{len(rows)}",
                "timepoint": hour,
            }
            for tissue, concentration in concentrations.items():
                value = (
                    concentration
                    * mouse_effect
                    * rng.lognormal(0, READING_DEVIATION)
                    * (rng.random() > 0.05)
                )
                rows.append(reading(value, tissue=tissue, **mouse_fields))
    invalid_values = [{"value": value} for value in (None, NAN, INF, -1.0)]
    invalid_keys = [
        {"protein_id": None},
        {"mouse_id": None},
        {"tissue": None},
        {"timepoint": -1},
        {"timepoint": 0},
    ]
    for mouse_id, overrides in product(["M0", "M2"], invalid_values + invalid_keys):
        rows.append(
            reading(
                **{"value": 1e6, "protein_id": "P0", "mouse_id": mouse_id} | overrides
            )
        )
    tables = {
        "in_vivo_measurements": rows,
        "protein_info": metrics,
        "protein_developability_metrics": metrics,
    }
    return write_tables(tmp_path_factory.mktemp("known_lab"), **tables), slow_rates


def test_known_parameters_are_recovered(spark, known_lab):
    data_dir, slow_rates = known_lab
    estimates = population_pk_model(spark, data_dir).collect()
    actual = {
        (row.parameter, row.term): row.estimate
        for row in estimates
        if row.kind != "protein"
    }
    expected = {
        ("fast_amount", "typical_value"): 60,
        ("fast_rate", "typical_value"): 0.3,
        ("slow_amount", "typical_value"): 40,
        ("slow_rate", "typical_value"): 0.02,
        ("slow_rate", "aggregation_score"): np.exp(0.3),
        ("partition", "typical_value"): 0.5,
        ("partition", "aggregation_score"): 1,
        ("uptake_rate", "typical_value"): 0.1,
        (None, "between_mice"): MOUSE_DEVIATION,
        (None, "between_readings"): READING_DEVIATION,
    }
    assert {key: actual[key] for key in expected} == pytest.approx(expected, rel=0.1)
    protein_stddevs = [
        actual[name, "between_proteins"]
        for name in ("slow_rate", "partition", "slow_amount")
    ]
    assert protein_stddevs == pytest.approx([0.2, 0.3, 0], abs=0.06)
    fitted_rates = {
        row.protein_id: row.estimate
        for row in estimates
        if (row.kind, row.parameter) == ("protein", "slow_rate")
    }
    assert fitted_rates == pytest.approx(slow_rates, rel=0.2)
    assert all(row.converged for row in estimates)


def test_estimates_partition_coefficient_per_tissue(spark, tmp_path):
    rng, rows = np.random.default_rng(2), []
    partition_coefs = {f"tissue {i}": 0.05 * 1.2**i for i in range(20)}
    for protein_index in range(60):
        tissues = rng.choice(list(partition_coefs), 8).tolist()
        sampled_coefs = {
            tissue: partition_coefs[tissue] * rng.lognormal(0, 0.1)
            for tissue in tissues
        }
        for hour in np.repeat([1, 4, 8, 24, 72, 168], 2).tolist():
            slow_phase, mouse_fields = 40 * np.exp(-0.02 * hour), {
                "protein_id": f"P{protein_index}",
                "mouse_id": f"M{len(rows)}",
            }
            concentrations = {
                tissue: slow_phase * coef * -np.expm1(-0.1 * hour)
                for tissue, coef in sampled_coefs.items()
            }
            for tissue, concentration in {
                "plasma": 60 * np.exp(-0.3 * hour) + slow_phase,
                **concentrations,
            }.items():
                rows.append(
                    reading(
                        concentration * rng.lognormal(0, 0.1),
                        tissue=tissue,
                        timepoint=hour,
                        **mouse_fields,
                    )
                )
    estimates_df = population_pk_model(
        spark, write_tables(tmp_path, in_vivo_measurements=rows)
    )
    typical_df = estimates_df.filter(
        "parameter = 'partition' AND term = 'typical_value' AND converged"
    )
    assert dict(typical_df.select("tissue", "estimate").collect()) == pytest.approx(
        partition_coefs, rel=0.1
    )


def test_fit_accounts_for_dose_and_readings_below_lloq(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    dosing = []
    for i, hour in enumerate([1, 4, 8, 24, 168] * 3_000):
        dose = rng.choice([100.0, 400.0])
        weight = rng.choice([16.0, 25.0])
        concentration = (
            (60 * np.exp(-0.3 * hour) + 40 * np.exp(-0.02 * hour))
            * dose
            / weight
            / 10
            * rng.lognormal(0, 0.5)
        )
        mouse_fields = {"protein_id": f"P{i // 1_000}", "mouse_id": f"M{i}"}
        rows.append(
            reading(
                concentration * (concentration >= 3),
                tissue="plasma",
                timepoint=hour,
                **mouse_fields,
            )
        )
        for recorded_dose in (10 * dose * (i % 3), dose):
            record = {
                "mouse_id": f"m{i}",
                "dose_ug": recorded_dose,
                "body_weight_g": weight,
            }
            dosing.append({"dosing_id": len(dosing), **record})
    limits = [
        {"protein_id": f"P{i}", "tissue": "Plasma", "lloq_ug_ml": 3.0}
        for i in range(10)
    ]
    data_dir = write_tables(
        tmp_path, in_vivo_measurements=rows, mouse_dosing=dosing, assay_limits=limits
    )
    typical_df = population_pk_model(spark, data_dir).filter(
        "term = 'typical_value' AND parameter LIKE 'slow%'"
    )
    actual = dict(typical_df.select("parameter", "estimate").collect())
    assert actual == pytest.approx({"slow_amount": 40, "slow_rate": 0.02}, rel=0.06)


def test_fit_reports_non_convergence_at_max_iterations(spark, known_lab, tmp_path):
    measurements_df, *protein_dfs = read_tables(spark, known_lab[0], *INPUT_TABLES)
    fit = fit_population(
        LabRecords.read(spark, tmp_path).log_readings(measurements_df),
        *protein_dfs,
        max_iterations=1,
    )
    assert {
        row.converged
        for row in fit.population_estimates().union(fit.protein_estimates()).collect()
    } == {False}


def test_estimates_are_finite_on_all_datasets(spark, any_lab):
    estimates = population_pk_model(spark, any_lab).collect()
    assert estimates and all(0 <= row.estimate < np.inf for row in estimates)


def pooled_rms(rows, column):
    rows = [row for row in rows if row.n_readings]
    return np.sqrt(
        np.average(
            [row[column] ** 2 for row in rows], weights=[row.n_readings for row in rows]
        )
    )


def test_holdout_error_is_close_to_noise_floor(spark, known_lab):
    metrics = population_pk_validation(spark, known_lab[0]).collect()
    assert len(metrics) == 12 and {row.tissue for row in metrics} == {"plasma", "liver"}
    assert (
        0.9
        < pooled_rms(metrics, "own_error")
        / np.hypot(MOUSE_DEVIATION, READING_DEVIATION)
        < 1.25
    )
    assert pooled_rms(metrics, "bias") < 0.06
    assert (
        pooled_rms(metrics, "own_error")
        < pooled_rms(metrics, "population_error")
        < pooled_rms(metrics, "spread")
    )


def test_model_outperforms_protein_agnostic_baseline_on_sample_data(spark, lab):
    metrics = population_pk_validation(spark, lab).collect()
    assert pooled_rms(metrics, "own_error") < 0.5 * pooled_rms(metrics, "spread")
    assert pooled_rms(metrics, "population_error") < pooled_rms(metrics, "spread")
    assert sum(row.n_censored_right for row in metrics) > 0.8 * sum(
        row.n_censored for row in metrics
    )
    assert all(row.converged for row in metrics)


def test_protein_parameters_maximize_full_covariance_likelihood():
    rng = np.random.default_rng(1)
    hours = np.array([1.0, 4, 24, 72, 168])
    n_mice = np.array([3.0, 1, 2, 5, 3])
    typical_params = np.log([60, 0.3, 40, 0.02, 0.5, 0.1, 0.2, 0.4])
    model = PopulationModel(
        ["liver", "tumor"],
        typical_params[:, None],
        np.linspace(0.05, 0.2, 8),
        0.04,
        0.01,
    )

    def predict(log_params):
        fast_amount, fast_rate, slow_amount, slow_rate, *tissue_params = np.exp(
            log_params
        )
        slow_phase = slow_amount * np.exp(-slow_rate * hours)
        tissue_curves = (
            slow_phase * tissue_params[i] * (1 - np.exp(-tissue_params[i + 1] * hours))
            for i in (0, 2)
        )
        return np.log(
            [fast_amount * np.exp(-fast_rate * hours) + slow_phase, *tissue_curves]
        ).T

    def cost(log_params, observed):
        total = ((log_params - typical_params) ** 2 / model.protein_variances).sum()
        for residuals, n in zip(observed - predict(log_params), n_mice):
            residuals = residuals[~np.isnan(residuals)]
            covariance = (
                model.mouse_variance + model.reading_variance * np.eye(len(residuals))
            ) / n
            total += residuals @ np.linalg.solve(covariance, residuals)
        return total

    studies = [
        predict(typical_params + rng.normal(0, 0.3, 8))
        + rng.choice([NAN, -0.05, 0, 0.1], (5, 3))
        for _ in range(6)
    ]
    cells = [
        [
            {
                "cohort": row,
                "hours": hours[row],
                "n_mice": n_mice[row],
                "censored": False,
            }
            | {"organ": organ, "level": observed[row, column]}
            for row, (column, organ) in product(
                range(5), enumerate(["plasma", *model.tissues])
            )
            if not np.isnan(observed[row, column])
        ]
        for observed in studies
    ]
    protein_batch = pa.record_batch(
        {"protein_id": list("ABCDEF"), "covariates": [[1.0]] * 6, "cells": cells}
    )
    [fitted_batch] = protein_parameters(model, [protein_batch])
    for params, observed in zip(fitted_batch["own"].to_numpy().reshape(6, 8), studies):
        assert all(
            cost(params, observed) < cost(params + step, observed)
            for step in 0.02 * np.vstack([np.eye(8), -np.eye(8)])
        )
