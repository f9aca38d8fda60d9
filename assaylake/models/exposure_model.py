"""Predict tissue concentrations from laboratory data, ahead of in vivo studies."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.binding.affinity import filter_valid_affinity
from assaylake.functions.numbers import is_positive
from assaylake.functions.text import normalize_tissue
from assaylake.jobs import job
from assaylake.kinetics.curves import filter_curve_readings
from assaylake.models.features import (
    PROPERTIES,
    split_holdout,
    protein_properties,
    standardize,
    structure_types,
)
from assaylake.models.group_effects import Term, fit_term
from assaylake.operators.frames import spread
from assaylake.schemas import CONCENTRATION
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_tables

PROTEIN_FEATURES = (*PROPERTIES, "log_affinity")
HOURS_PER_WEEK = 168

# Intercept, linear time and log time. Interactions with these let a protein feature or format change the decay curve.
TIME_COURSE_FEATURES = ("one", "weeks", "log_hours")

# Group effects by format, tissue and time bucket, from general to specific. Each is fitted to the preceding residuals.
TERMS = (
    Term(["organ"], ["one"], penalty=1),
    Term(["format"], TIME_COURSE_FEATURES, penalty=10),
    Term(["organ", "band"], ["one"], penalty=2),
    Term(["organ"], PROTEIN_FEATURES, penalty=100),
    Term(["organ", "format"], ["one"], penalty=10),
)


def concentration_predictions(
    measurements: DataFrame,
    catalog: DataFrame,
    metrics: DataFrame,
    experiments: DataFrame,
) -> DataFrame:
    """Return the observed and predicted mean log concentration per catalog protein, tissue and timepoint.

    A global ridge regression models how each protein feature affects the decay over time. `TERMS` then add an
    intercept per tissue and time bucket, and the effects of format and protein features on each tissue's uptake.
    """
    observed = (
        filter_curve_readings(
            measurements.filter(is_positive(CONCENTRATION)), ["protein_id", "tissue"]
        )
        .groupBy("protein_id", "tissue", "timepoint")
        .agg(F.avg(F.log(CONCENTRATION)).alias("observed_log"))
    )
    enriched = observed.join(
        _build_protein_features(catalog, metrics, experiments), "protein_id"
    ).withColumns(
        {
            "organ": normalize_tissue("tissue"),
            "band": F.floor(4 * F.log1p("timepoint")),
            "one": F.lit(1.0),
            "weeks": F.col("timepoint") / HOURS_PER_WEEK,
            "log_hours": F.log1p("timepoint"),
        }
    )
    features = array_to_vector(
        F.array(
            *(
                F.col(name) * F.col(time)
                for name in ("one", *PROTEIN_FEATURES)
                for time in TIME_COURSE_FEATURES
            )
        )
    )
    full_df, train_df = (
        df.withColumn("features", features)
        for df in split_holdout(
            spread(enriched, "protein_id"), "observed_log", "a positive concentration"
        )
    )
    predictions = (
        LinearRegression(labelCol="observed_log", regParam=0.001)
        .fit(train_df)
        .transform(full_df)
    )
    materialized = materialize(predictions.drop("features"))
    for term in TERMS:
        with materialized as predictions:
            materialized = materialize(
                fit_term(predictions, term, "observed_log", ~F.col("held_out"))
            )
    predicted = F.col("prediction").alias("predicted_log")
    return materialized.frame.select(
        "protein_id", "tissue", "timepoint", "held_out", "observed_log", predicted
    )


def _build_protein_features(
    catalog: DataFrame, metrics: DataFrame, experiments: DataFrame
) -> DataFrame:
    affinities = (
        filter_valid_affinity(experiments)
        .groupBy("protein_id")
        .agg(F.avg(F.log("affinity")).alias("log_affinity"))
    )
    formats = structure_types(catalog).withColumnRenamed("structure_type", "format")
    features = (
        protein_properties(catalog, metrics)
        .join(formats, "protein_id")
        .join(affinities, "protein_id", "left")
    )
    return standardize(
        features.withColumn("molecular_weight_da", F.log("molecular_weight_da")),
        PROTEIN_FEATURES,
        limit=3.0,
    )


@job
def predict_tissue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict tissue concentration over time from a protein's laboratory properties."""
    table_names = (
        "in_vivo_measurements",
        "protein_info",
        "protein_developability_metrics",
        "protein_binding",
    )
    return concentration_predictions(*read_tables(spark, data_dir, *table_names))
