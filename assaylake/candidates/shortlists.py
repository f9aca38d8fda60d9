"""Shortlists of the most promising proteins for each target.

Experiments and measurements are aggregated to one row per protein before being joined to the catalog.
A protein is evaluated once for each distinct target it has in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.binding.affinity import filter_valid_affinity
from assaylake.candidates.properties import (
    value_for_property,
    property_medians,
    unpivot_properties,
)
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import exceeds, is_positive
from assaylake.jobs import job
from assaylake.kinetics.curves import filter_curve_readings, trapezoid_area
from assaylake.operators.aggregates import side_by_side
from assaylake.operators.joins import skew_safe_join
from assaylake.operators.medians import exact_medians
from assaylake.operators.ordering import top_per_group
from assaylake.operators.skyline import pareto_front
from assaylake.schemas import CLEANING_THRESHOLD, CONCENTRATION
from assaylake.sources.tables import read_tables


def _join_targets(catalog: DataFrame, proteins: DataFrame) -> DataFrame:
    protein_targets = (
        catalog.filter(all_not_null("target", "protein_id"))
        .select("target", "protein_id")
        .distinct()
    )
    return skew_safe_join(protein_targets, proteins, ["protein_id"])


def tightest_binders(
    experiments: DataFrame,
    catalog: DataFrame,
    top_n: int = 10,
    min_experiments: int = 2,
) -> DataFrame:
    """Return the `top_n` proteins with the lowest median affinity per target."""
    medians = exact_medians(
        filter_valid_affinity(experiments), ["protein_id"], "affinity"
    )
    candidates = _join_targets(
        catalog, medians.filter(F.col("n_values") >= min_experiments)
    )
    ranked = top_per_group(candidates, ["target"], ["median", "protein_id"], top_n)
    renamed = ranked.withColumnsRenamed(
        {"median": "median_affinity", "n_values": "n_experiments"}
    )
    return renamed.select(
        "target", "protein_id", "place", "median_affinity", "n_experiments"
    )


def most_tumor_selective(
    measurements: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` proteins per target with the highest tumor-to-liver AUC (area under the curve) ratio.

    Only timepoints measured in both tissues are included, so both AUCs cover the same period.
    """
    tissues = ("tumor", "liver")
    means = (
        filter_curve_readings(
            measurements.filter(F.col("tissue").isin(*tissues)), ["protein_id"]
        )
        .groupBy("protein_id", "timepoint")
        .agg(
            *(
                F.avg(F.when(F.col("tissue") == tissue, F.col(CONCENTRATION))).alias(
                    tissue
                )
                for tissue in tissues
            )
        )
        .filter(all_not_null(*tissues))
    )
    aucs = (
        means.withColumns(
            {tissue: trapezoid_area(["protein_id"], tissue) for tissue in tissues}
        )
        .groupBy("protein_id")
        .agg(*(F.sum(tissue).alias(f"{tissue}_auc") for tissue in tissues))
        .filter(F.col("liver_auc") > 0)
        .withColumn("selectivity", F.col("tumor_auc") / F.col("liver_auc"))
    )
    ranked = top_per_group(
        _join_targets(catalog, aucs),
        ["target"],
        [F.desc("selectivity"), "protein_id"],
        top_n,
    )
    return ranked.select(
        "target", "protein_id", "place", "tumor_auc", "liver_auc", "selectivity"
    )


def unbeaten_candidates(
    catalog: DataFrame, experiments: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each target's Pareto-optimal proteins by median affinity, aggregation and stability."""
    criteria = ("affinity", "aggregation_score", "stability_score")
    scores = (
        property_medians(
            unpivot_properties(experiments, criteria[0]),
            unpivot_properties(metrics, *criteria[1:]),
        )
        .groupBy("protein_id")
        .agg(*(value_for_property(name, "median").alias(name) for name in criteria))
        .filter(all_not_null(*criteria))
    )
    costs = [F.col("affinity"), F.col("aggregation_score"), -F.col("stability_score")]
    return pareto_front(
        _join_targets(catalog, scores).select("target", "protein_id", *criteria),
        "target",
        costs,
    )


def funnel(
    catalog: DataFrame,
    metrics: DataFrame,
    experiments: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Count the proteins per target that passed each stage and all preceding stages."""
    passed = F.lit(True)
    in_tumor = (F.col("tissue") == "tumor") & is_positive(CONCENTRATION)
    stage_flags = side_by_side(
        ["protein_id"],
        metrics.select("protein_id", passed.alias("with_metrics")),
        experiments.filter(exceeds("affinity", CLEANING_THRESHOLD)).select(
            "protein_id", passed.alias("with_binding")
        ),
        measurements.select(
            "protein_id", passed.alias("dosed"), in_tumor.alias("in_tumor")
        ),
    )
    counts = [F.count("*").alias("n_registered")]
    for stage in stage_flags.columns[1:]:
        passed = passed & F.col(stage)
        counts.append(F.count_if(passed).alias(f"n_{stage}"))
    registered = (
        catalog.filter(all_not_null("protein_id"))
        .select("target", "protein_id")
        .distinct()
    )
    return (
        skew_safe_join(registered, stage_flags, ["protein_id"], "left")
        .groupBy("target")
        .agg(*counts)
    )


@job
def top_binders_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist the ten tightest binders of each target."""
    return tightest_binders(
        *read_tables(spark, data_dir, "protein_binding", "protein_info")
    )


@job
def tumor_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five proteins per target with the highest tumor-to-liver exposure ratio."""
    return most_tumor_selective(
        *read_tables(spark, data_dir, "in_vivo_measurements", "protein_info")
    )


@job
def candidate_pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target's Pareto-optimal proteins by affinity, aggregation and stability."""
    table_names = ("protein_info", "protein_binding", "protein_developability_metrics")
    return unbeaten_candidates(*read_tables(spark, data_dir, *table_names))


@job
def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the proteins per target that passed the metrics, binding, dosing and tumor detection stages."""
    table_names = (
        "protein_info",
        "protein_developability_metrics",
        "protein_binding",
        "in_vivo_measurements",
    )
    return funnel(*read_tables(spark, data_dir, *table_names))
