"""Per-protein features shared across models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.nulls import all_not_null
from assaylake.functions.properties import valid_or_null
from assaylake.sources.scratch import materialize

CATALOG_PROPERTIES = ("molecular_weight_da", "theoretical_pi")
PROPERTIES = (*CATALOG_PROPERTIES, *schemas.METRICS_SCHEMA.names)


def is_held_out(id_col: str = "protein_id") -> Column:
    """Flag the 20% of proteins or mice that are held out from training for evaluation."""
    return F.col(id_col).endswith("0") | F.col(id_col).endswith("5")


def split_holdout(
    df: DataFrame, label_col: str, label_description: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` with a `held_out` flag and return the full dataset and its labelled training subset."""
    is_training = ~F.col("held_out") & F.col(label_col).isNotNull()
    materialized = materialize(
        df.withColumn("held_out", is_held_out()), n_training=F.count_if(is_training)
    )
    if not materialized.totals["n_training"]:
        raise ValueError(
            f"No protein outside the held-out set has {label_description} to learn from"
        )
    return materialized.frame, materialized.frame.filter(is_training)


def protein_properties(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per catalog protein, averaging the valid values of each column in `PROPERTIES`."""

    def average_by_protein(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        grouped = df.filter(all_not_null("protein_id")).groupBy("protein_id")
        return grouped.agg(
            *(F.avg(valid_or_null(name)).alias(name) for name in columns)
        )

    return average_by_protein(catalog, CATALOG_PROPERTIES).join(
        average_by_protein(metrics, schemas.METRICS_SCHEMA.names), "protein_id", "left"
    )


def structure_types(catalog: DataFrame) -> DataFrame:
    """Return one lowercase `structure_type` per protein: the first alphabetically, or null if it has none."""
    return catalog.groupBy("protein_id").agg(
        F.min(F.lower("structure_type")).alias("structure_type")
    )


def standardize(
    df: DataFrame, columns: Sequence[str], limit: float | None = None
) -> DataFrame:
    """Replace `columns` with their z-scores. Missing values and constant columns become 0.

    `limit` clips scores to that many standard deviations, so outliers such as a misplaced decimal cannot skew a fit.
    """
    materialized = materialize(
        df,
        **{f"mean_{name}": F.avg(name) for name in columns},
        **{
            f"deviation_{name}": F.when(F.min(name) < F.max(name), F.stddev_samp(name))
            for name in columns
        },
    )

    def z_score(name: str) -> Column:
        mean = materialized.totals[f"mean_{name}"]
        stddev = materialized.totals[f"deviation_{name}"]
        z = F.zeroifnull((F.col(name) - mean) / stddev) if stddev else F.lit(0.0)
        return z if limit is None else clamp(z, -limit, limit)

    return materialized.frame.withColumns({name: z_score(name) for name in columns})


def clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
