"""Find values that pass range checks but are inconsistent with others for the same protein, experiment or mouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.properties import chain_mass, is_valid, kinetic_affinity
from assaylake.jobs import job
from assaylake.operators.frames import with_columns_computed_once
from assaylake.operators.joins import skew_safe_join
from assaylake.sources.tables import read_table

# Factors by which common unit errors scale a rate or an affinity, in either direction.
UNIT_ERROR_FACTORS = {"minutes_for_seconds": 60.0, "metric_prefix": 1_000.0}
UNIT_ERROR_TOLERANCE = 1.5


def _fold_difference(a: Column, b: Column) -> Column:
    """Return the ratio of the larger to the smaller of two positive numbers."""
    return F.greatest(F.try_divide(a, b), F.try_divide(b, a))


def find_implausible_masses(catalog: DataFrame, tolerance: float = 1.2) -> DataFrame:
    """Return catalog rows whose declared mass differs from the sequence mass by more than a factor of `tolerance`.

    The tolerance allows for glycosylation and tags. `likely_cause` is `decimal_point` if the value
    is off by approximately a power of ten.
    """
    valid_catalog = catalog.filter(
        is_valid("sequence") & is_valid("molecular_weight_da")
    )
    fold_diff = _fold_difference(
        F.col("molecular_weight_da"), F.col("sequence_mass_da")
    )
    is_power_of_ten = (
        _fold_difference(fold_diff, 10 ** F.round(F.log10(fold_diff))) <= tolerance
    )
    return (
        with_columns_computed_once(valid_catalog, sequence_mass_da=chain_mass())
        .filter(fold_diff > tolerance)
        .withColumn(
            "likely_cause",
            F.when(is_power_of_ten, "decimal_point").otherwise("unknown"),
        )
        .select(
            "run_id",
            "protein_id",
            "molecular_weight_da",
            "sequence_mass_da",
            "likely_cause",
        )
    )


def find_inconsistent_rates(
    experiments: DataFrame, tolerance: float = 3.0
) -> DataFrame:
    """Return experiments whose affinity differs from the rate-derived KD by more than a factor of `tolerance`.

    `likely_cause` names the entry in `UNIT_ERROR_FACTORS` that would explain the discrepancy.
    """
    fold_diff = _fold_difference(F.col("affinity"), F.col("kd_nm"))
    unit_errors = (
        F.when(_fold_difference(fold_diff, F.lit(factor)) <= UNIT_ERROR_TOLERANCE, name)
        for name, factor in UNIT_ERROR_FACTORS.items()
    )
    return (
        experiments.withColumn("kd_nm", kinetic_affinity())
        .filter(is_valid("affinity") & (fold_diff > tolerance))
        .withColumn("likely_cause", F.coalesce(*unit_errors, F.lit("unknown")))
        .select("run_id", "index", "protein_id", "affinity", "kd_nm", "likely_cause")
    )


def find_misattributed_samples(measurements: DataFrame) -> DataFrame:
    """Find readings whose (molecule, timepoint) pair differs from the most frequent one for their mouse.

    Each mouse is dosed and sampled once, so these readings probably have the wrong mouse ID and distort
    distinct mouse counts. Frequency ties are broken in favor of the pair that sorts last.
    """
    assignment_cols = ("molecule", "timepoint")
    assignments = (
        measurements.filter(all_not_null("mouse_id", *assignment_cols))
        .groupBy("mouse_id", *assignment_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    rank_key = F.struct("n_rows", *assignment_cols)
    conflicts = (
        assignments.groupBy("mouse_id")
        .agg(F.max(rank_key).alias("likely"), F.count("*").alias("n_versions"))
        .filter(F.col("n_versions") > 1)
    )
    return (
        skew_safe_join(assignments, conflicts, ["mouse_id"])
        .filter(rank_key != F.col("likely"))
        .select(
            *assignments.columns,
            *(
                F.col("likely")[name].alias(f"likely_{name}")
                for name in (*assignment_cols, "n_rows")
            ),
        )
    )


@job
def sequence_mass_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog rows whose declared mass is inconsistent with their sequence."""
    return find_implausible_masses(read_table(spark, data_dir, "protein_info"))


@job
def binding_rate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find binding experiments whose affinity is inconsistent with their rates, e.g. due to a unit error."""
    return find_inconsistent_rates(read_table(spark, data_dir, "protein_binding"))


@job
def mouse_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that probably have the wrong mouse ID."""
    return find_misattributed_samples(
        read_table(spark, data_dir, "in_vivo_measurements")
    )
