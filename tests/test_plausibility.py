"""Tests for consistency checks and extrapolation, using examples that can be verified by hand."""

import math

import pytest

from assaylake.binding.drift import day_shifts
from assaylake.kinetics.curves import extrapolated_exposure
from assaylake.quality.intake import find_duplicate_files
from assaylake.quality.plausibility import (
    find_implausible_masses,
    find_inconsistent_rates,
    find_misattributed_samples,
)
from assaylake.updates.consolidation import consolidated_proteins
from tests.helpers import assert_same_rows, make_delivered_files, frame, reading

# The average mass of the dipeptide glycylglycine.
GG_MASS = 132.12


def test_flags_masses_inconsistent_with_sequence(spark):
    declared_masses = {
        "sound": GG_MASS * 1.1,
        "in kDa": GG_MASS / 1000,
        "dimer": GG_MASS * 2,
        "missing": None,
    }
    rows = [
        {"protein_id": name, "sequence": "GG", "molecular_weight_da": mass}
        for name, mass in declared_masses.items()
    ]
    flagged_df = find_implausible_masses(
        frame(spark, "protein_info", [*rows, rows[1] | {"sequence": "GX"}])
    )
    assert_same_rows(
        flagged_df.select("protein_id", "likely_cause"),
        [("in kDa", "decimal_point"), ("dimer", "unknown")],
    )
    assert flagged_df.first().sequence_mass_da == pytest.approx(GG_MASS, abs=0.01)


def test_classifies_rate_unit_errors(spark):
    rates = [0.001, 0.06, 1e-6, 0.01, 0.0, None]
    rows = [
        {
            "index": index,
            "affinity": 10.0,
            "association_rate": 1e5,
            "disassociation_rate": rate,
        }
        for index, rate in enumerate(rates)
    ]
    flagged_df = find_inconsistent_rates(frame(spark, "protein_binding", rows)).select(
        "index", "likely_cause"
    )
    assert_same_rows(
        flagged_df, [(1, "minutes_for_seconds"), (2, "metric_prefix"), (3, "unknown")]
    )


def test_flags_less_frequent_mouse_assignment(spark):
    rows = [
        reading(),
        reading(tissue="tumor"),
        reading(timepoint=48),
        reading(timepoint=None),
        reading(mouse_id="M2"),
    ]
    flagged_df = find_misattributed_samples(frame(spark, "in_vivo_measurements", rows))
    assert_same_rows(flagged_df, [("M1", "P1-TOX", 48, 1, "P1-TOX", 24, 2)])


def test_flags_day_with_systematic_affinity_shift(spark):
    factors = {f"1/{day}/24": 1.0 for day in range(1, 9)} | {"2/1/24": 3.0}
    rows = [
        {"protein_id": f"P{i}", "experiment_date": day, "affinity": 10.0**i * factor}
        for i in range(5)
        for day, factor in factors.items()
    ]
    [shifted_day] = (
        day_shifts(frame(spark, "protein_binding", rows)).filter("is_shifted").collect()
    )
    assert (
        shifted_day.experiment_day.month,
        shifted_day.n_proteins,
        shifted_day.fold_shift,
    ) == (2, 5, pytest.approx(3))


def test_extrapolates_exponential_decay_to_analytical_auc(spark):
    initial_concentration, rate = 80.0, 0.02
    rows = [
        reading(initial_concentration * math.exp(-rate * hour), timepoint=hour)
        for hour in range(51)
    ]
    rising_rows = [
        reading(1.0 + hour, timepoint=hour, tissue="tumor") for hour in range(3)
    ]
    [curve] = extrapolated_exposure(
        frame(spark, "in_vivo_measurements", rows + rising_rows)
    ).collect()
    assert curve[3:] == pytest.approx(
        (initial_concentration / rate, math.exp(-1), 1 / rate), rel=1e-3
    )


def test_consolidation_takes_the_latest_valid_value_of_each_field(spark):
    catalog = [
        {
            "protein_id": "P1",
            "sequence": "GG",
            "theoretical_pi": 6.0,
            "target": "T ",
            "run_id": 1,
        },
        {
            "protein_id": " p1",
            "sequence": "G*",
            "theoretical_pi": 5.0,
            "target": "T",
            "run_id": 2,
        },
    ]
    metrics = [
        {"protein_id": name, "stability_score": 0.5, "run_id": 1}
        for name in ("P1", "unknown")
    ]
    merged_df = consolidated_proteins(
        frame(spark, "protein_info", catalog),
        frame(spark, "protein_developability_metrics", metrics),
    )
    assert_same_rows(
        merged_df,
        [("P1", "GG", None, 5.0, None, "T", None, 0.5, None, 2, "theoretical_pi")],
    )


def test_duplicate_files_reference_first_delivery(spark):
    files_df = frame(
        spark,
        "binding_files",
        make_delivered_files("a", "b", "a", "a", "", "", names="xyxzuv"),
    )
    assert_same_rows(
        find_duplicate_files({"lab": files_df}),
        [("lab", 3, "x", 1, False), ("lab", 4, "z", 1, True)],
    )
