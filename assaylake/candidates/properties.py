"""Per-protein property medians, percentile ranks and rank correlations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative
from assaylake.functions.properties import is_valid
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.operators.joins import skew_safe_join
from assaylake.operators.medians import exact_medians
from assaylake.operators.ordering import rank_correlation, value_ranks
from assaylake.schemas import CONCENTRATION
from assaylake.session import run_concurrently
from assaylake.sources.tables import read_tables

SHARE_COLUMNS = {
    "aggregation_score": "aggregation_share",
    "stability_score": "stability_share",
    "expression_level_mg_l": "expression_share",
}


def unpivot_properties(
    df: DataFrame, *columns: str, rule: Callable[[str], Column] = is_valid
) -> DataFrame:
    """Unpivot `columns` into `protein_id`, `property` and `value` rows. Values that fail `rule` become null."""
    values = [F.when(rule(name), F.col(name)).alias(name) for name in columns]
    return df.filter(all_not_null("protein_id")).unpivot(
        "protein_id", values, "property", "value"
    )


def property_medians(*dfs: DataFrame) -> DataFrame:
    """Compute the exact `median` per protein and property across `unpivot_properties` outputs in one pass."""
    return exact_medians(union_all(dfs), ["protein_id", "property"], "value").drop(
        "n_values"
    )


def value_for_property(property_name: str, value_col: str) -> Column:
    """Return an aggregate expression that selects `value_col` from the group's row for `property_name`."""
    return F.max(F.when(F.col("property") == property_name, F.col(value_col)))


def shares_within_structure(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute each protein's percentile rank per metric within its structure type.

    The rank is the fraction of proteins whose median is less than or equal to this protein's.
    """
    proteins = catalog.filter(all_not_null("protein_id", "structure_type"))
    proteins = proteins.select(
        "protein_id", F.lower("structure_type").alias("structure_type")
    ).distinct()
    scores = property_medians(unpivot_properties(metrics, *SHARE_COLUMNS))
    medians = skew_safe_join(proteins, scores, ["protein_id"], "left")
    group_keys = ["structure_type", "property"]
    ranks = value_ranks(medians.filter(all_not_null("median")), group_keys, "median")
    return (
        skew_safe_join(medians, ranks, [*group_keys, "median"], "left")
        .groupBy("protein_id", "structure_type")
        .agg(
            *(
                value_for_property(metric, "share").alias(name)
                for metric, name in SHARE_COLUMNS.items()
            )
        )
    )


def exposure_correlations(
    measurements: DataFrame,
    experiments: DataFrame,
    catalog: DataFrame,
    metrics: DataFrame,
    timepoint: int = 24,
    min_proteins: int = 10,
) -> DataFrame:
    """Compute the Spearman correlation between each laboratory property and median exposure, per tissue."""
    readings = measurements.filter(
        all_not_null("protein_id", "tissue")
        & (F.col("timepoint") == timepoint)
        & is_non_negative(CONCENTRATION)
    )
    property_dfs = (
        unpivot_properties(experiments, "affinity", rule=is_non_negative),
        unpivot_properties(
            catalog, "molecular_weight_da", "theoretical_pi", rule=is_non_negative
        ),
        unpivot_properties(
            metrics, "aggregation_score", "stability_score", rule=is_non_negative
        ),
    )
    exposures, properties = run_concurrently(
        measurements.sparkSession,
        lambda: exact_medians(readings, ["protein_id", "tissue"], CONCENTRATION),
        lambda: property_medians(*property_dfs),
    )
    pairs = exposures.withColumnRenamed("median", "x").join(
        properties.withColumnRenamed("median", "y"), "protein_id"
    )
    correlations = rank_correlation(
        pairs, ["tissue", "property"], "x", "y"
    ).withColumnRenamed("n_pairs", "n_proteins")
    return correlations.filter(F.col("n_proteins") >= min_proteins)


@job
def developability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks for each protein's developability metrics within its structure type."""
    return shares_within_structure(
        *read_tables(spark, data_dir, "protein_info", "protein_developability_metrics")
    )


@job
def property_exposure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-correlate laboratory properties of proteins with their 24-hour exposure in each tissue."""
    table_names = (
        "in_vivo_measurements",
        "protein_binding",
        "protein_info",
        "protein_developability_metrics",
    )
    return exposure_correlations(*read_tables(spark, data_dir, *table_names))
