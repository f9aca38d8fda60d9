"""Validate curve fits against a grid search and bootstrap errors against the closed-form variance."""

import statistics
from collections import defaultdict

import numpy as np
import pytest

from assaylake.models.bootstrap import bootstrap_auc, bootstrap_tumor_auc
from assaylake.models.two_phase import (
    FASTEST_RATE,
    SLOWEST_RATE,
    fit_curve,
    two_phase_pk_fit,
)
from assaylake.sources.tables import read_table
from tests.brute_force import query_concentrations


def load_curves(data_dir, condition, min_timepoints):
    """Map each molecule with at least `min_timepoints` timepoints to its sorted hours and the readings at each."""
    curves = defaultdict(dict)
    predicate = f"molecule NOT NULL AND timepoint >= 0 AND {condition}"
    for (molecule, hour), values in sorted(
        query_concentrations(data_dir, "molecule, timepoint", predicate).items()
    ):
        curves[molecule][hour] = values
    return {
        name: (np.array([*c]), [*c.values()])
        for name, c in curves.items()
        if len(c) >= min_timepoints
    }


def grid_search_min_loss(hours, means):
    """Return the minimum loss over all single rates and rate pairs on a dense grid."""
    basis = (
        np.exp(
            -np.outer(np.geomspace(SLOWEST_RATE, FASTEST_RATE, 700), hours - hours[0])
        )
        / means
    )
    gram, sums = basis @ basis.T, basis.sum(axis=1)
    diagonal = np.diag(gram)
    determinant = np.outer(diagonal, diagonal) - gram**2
    with np.errstate(all="ignore"):
        amounts = (np.outer(sums, diagonal) - gram * sums) / determinant
        feasible = (
            (amounts >= 0)
            & (amounts.T >= 0)
            & (determinant > 1e-9 * np.outer(diagonal, diagonal))
        )
        loss_reductions = np.where(
            feasible, amounts * sums[:, None] + amounts.T * sums, 0
        )
    return len(hours) - max(loss_reductions.max(), (sums**2 / diagonal).max())


def test_two_phase_fit_loss_is_near_grid_search_minimum(spark, any_lab):
    curves = load_curves(any_lab, "tissue = 'plasma' AND c > 0", 5)
    fits = two_phase_pk_fit(spark, any_lab).collect()
    assert sorted(fit.molecule for fit in fits) == sorted(curves)
    for fit in fits:
        hours, readings = curves[fit.molecule]
        means = np.array([statistics.fmean(values) for values in readings])
        fitted = fit.fast_amount * np.exp(
            -fit.fast_rate * hours
        ) + fit.slow_amount * np.exp(-fit.slow_rate * hours)
        assert (
            fit.n_timepoints == len(hours)
            and min(fit.fast_amount, fit.slow_amount) >= 0
        )
        assert SLOWEST_RATE <= fit.slow_rate <= fit.fast_rate <= FASTEST_RATE
        assert fit.loss == pytest.approx(np.sum((fitted / means - 1) ** 2), abs=1e-6)
        assert fit.loss <= 1.1 * grid_search_min_loss(hours, means) + 0.01


def test_fit_recovers_noiseless_two_phase_parameters():
    hours = np.array([0, 1, 4, 8, 24, 72, 168, 336])
    fit = fit_curve(hours, 60 * np.exp(-0.3 * hours) + 40 * np.exp(-0.01 * hours))
    assert fit[:4] == pytest.approx((60, 0.3, 40, 0.01), rel=0.02)


def test_fit_parameters_are_finite_for_late_timepoints():
    assert np.isfinite(
        fit_curve(np.arange(5000, 5005), np.array([100.0, 10, 1, 0.1, 0.01]))
    ).all()


def fraction_with_expected_variance(data_dir, estimates):
    """Return the fraction of molecules whose standard error and CI match the closed-form bootstrap variance."""
    curves = load_curves(data_dir, "tissue = 'tumor' AND c >= 0", 2)
    matches = []
    assert sorted(row.molecule for row in estimates) == sorted(curves)
    for row in estimates:
        hours, readings = curves[row.molecule]
        weights = np.trapezoid(np.eye(len(hours)), hours)
        assert row.auc == pytest.approx(
            weights @ [np.mean(values) for values in readings]
        )
        expected_se, tol = (
            np.sqrt(weights**2 @ [np.var(values) / len(values) for values in readings]),
            row.auc / 1e6,
        )
        ci_margins = (row.auc - row.ci_low, row.ci_high - row.auc)
        in_range = all(
            expected_se - tol <= margin <= 3 * expected_se + tol
            for margin in ci_margins
        )
        matches.append(
            in_range and abs(row.std_error - expected_se) <= 0.2 * expected_se + tol
        )
    return statistics.fmean(matches)


def test_bootstrap_errors_match_closed_form(spark, any_lab):
    assert (
        fraction_with_expected_variance(
            any_lab, bootstrap_tumor_auc(spark, any_lab).collect()
        )
        >= 0.95
    )


def test_chunked_bootstrap_is_deterministic_and_matches_closed_form(spark, awkward_lab):
    measurements_df = read_table(spark, awkward_lab, "in_vivo_measurements")
    input_dfs = (measurements_df, measurements_df.repartition(5))
    estimates, repartitioned_estimates = (
        bootstrap_auc(df, values_per_piece=2).collect() for df in input_dfs
    )
    assert sorted(estimates) == sorted(repartitioned_estimates)
    assert fraction_with_expected_variance(awkward_lab, estimates) >= 0.95
