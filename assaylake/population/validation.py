"""Validate the population model on held-out mice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.jobs import job
from assaylake.models.features import is_held_out
from assaylake.operators.joins import skew_safe_join
from assaylake.population.fit import INPUT_TABLES, PopulationFit, fit_population
from assaylake.population.model import predict_log_concentration
from assaylake.population.records import LabRecords
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_tables


def compute_holdout_errors(
    readings: DataFrame, catalog: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Fit the model on 80% of the mice and return its holdout errors per tissue and timepoint.

    All errors are on the log scale. `own_error` is the RMSE using protein-specific parameters, and `bias` is
    the mean residual (observed minus predicted) of that prediction. `population_error` uses only the protein's
    properties, as a prediction before any study would. `spread` is the error of a baseline that ignores the protein.
    Proteins and tissues that occur only in held-out mice cannot be predicted and are excluded.
    `n_censored` counts readings below their assay's limit, which are excluded from the errors, and
    `n_censored_right` counts those also predicted to be below it. `converged` indicates whether the fit converged.
    """
    held_out = is_held_out("mouse_id")
    fit = fit_population(readings.filter(~held_out), catalog, metrics)
    holdout_stats = (
        readings.filter(held_out)
        .groupBy("protein_id", "organ", "timepoint", "censored")
        .agg(
            F.count("*").alias("n"),
            F.avg("level").alias("level"),
            F.var_pop("level").alias("scatter"),
        )
    )
    organ, hours = F.col("organ"), F.col("timepoint")
    residuals = {
        name: F.col("level")
        - predict_log_concentration(F.col(f"plasma_{name}"), F.col(name), organ, hours)
        for name in ("own", "expected")
    }
    with_residuals = _join_parameters(holdout_stats, fit).withColumns(residuals)
    n_censored = F.col("n") * F.col("censored").cast("long")
    n_uncensored = F.col("n") - n_censored

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(n_uncensored * value), F.sum(n_uncensored))

    def mean_square(name: str) -> Column:
        return weighted_mean(F.col(name) ** 2 + F.col("scatter"))

    return with_residuals.groupBy(F.col("organ").alias("tissue"), "timepoint").agg(
        F.sum(n_uncensored).alias("n_readings"),
        weighted_mean(F.col("own")).alias("bias"),
        F.sqrt(mean_square("own")).alias("own_error"),
        F.sqrt(mean_square("expected")).alias("population_error"),
        F.sqrt(F.abs(mean_square("level") - weighted_mean(F.col("level")) ** 2)).alias(
            "spread"
        ),
        F.sum(n_censored).alias("n_censored"),
        F.sum(n_censored * (F.col("own") > 0).cast("long")).alias("n_censored_right"),
        F.lit(fit.converged).alias("converged"),
    )


def _join_parameters(df: DataFrame, fit: PopulationFit) -> DataFrame:
    """Join the `own` and `expected` log parameters for each row's organ and for plasma.

    `own` falls back to `expected` for organs in which the protein has no training data.
    """

    def collect_ordered(name: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("place", name)))[name].alias(name)

    def predict_parameter(effects: Column) -> Column:
        products = F.zip_with(
            effects, "covariates", lambda effect, covariate: effect * covariate
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    organ = F.col("tissue").alias("organ")
    by_organ = fit.log_parameters().groupBy("protein_id", "covariates", organ)
    organ_params = materialize(
        by_organ.agg(collect_ordered("own"), collect_ordered("expected"))
    ).frame
    plasma_params = organ_params.filter("organ = 'plasma'").drop("organ")
    plasma_params = plasma_params.withColumnsRenamed(
        {"own": "plasma_own", "expected": "plasma_expected"}
    )
    df = skew_safe_join(
        df,
        fit.parameter_table().groupBy(organ).agg(collect_ordered("effects")),
        ["organ"],
    )
    df = skew_safe_join(df, plasma_params, ["protein_id"]).withColumn(
        "expected", F.transform("effects", predict_parameter)
    )
    df = skew_safe_join(
        df,
        organ_params.select("protein_id", "organ", "own"),
        ["protein_id", "organ"],
        "left",
    )
    return df.withColumn("own", F.coalesce("own", "expected"))


@job
def population_pk_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the population model's prediction error on held-out mice by tissue and timepoint."""
    measurements, catalog, metrics = read_tables(spark, data_dir, *INPUT_TABLES)
    return compute_holdout_errors(
        LabRecords.read(spark, data_dir).log_readings(measurements), catalog, metrics
    )
