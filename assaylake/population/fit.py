"""Fit the population model using the alternating algorithm of Lindstrom and Bates (1990).

Tasks compute each protein's maximum a posteriori (MAP) parameters. The summed scores and information matrices
give a Newton step for plasma and for each tissue, and only these sums are collected to the driver. Cross-tissue
information is omitted, which changes the optimization path but not the solution, and keeps the size of the sums
linear in the number of tissues.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from assaylake.jobs import job
from assaylake.models.features import PROPERTIES
from assaylake.operators.joins import skew_safe_join
from assaylake.population.cohorts import Studies, reduce_studies
from assaylake.population.model import (
    N_PLASMA,
    N_TISSUE,
    PLASMA_PARAMETERS,
    TISSUE_PARAMETERS,
    COVARIATE_PARAMETERS,
    PopulationModel,
)
from assaylake.population.protein_effects import (
    PARAMETERS_SCHEMA,
    SUMS_SCHEMA,
    update_step_size,
    population_sums,
    protein_parameters,
    build_sums_dtype,
)
from assaylake.population.records import LabRecords
from assaylake.schemas import NUMBER, TEXT, WHOLE, struct_of
from assaylake.session import create_metadata_df, temporary_settings
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_tables

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "in_vivo_measurements",
    "protein_info",
    "protein_developability_metrics",
)

# A weak prior on the fixed effects keeps the fit well defined for parameters the data cannot identify.
PRIOR_PRECISION = 0.1
SMALLEST_VARIANCE = 1e-4
STARTING_VARIANCE = 0.25
LARGEST_VARIANCE = 4.0

# Each row holds all of a protein's cells, and a batch expands to several times its size on the worker, so Spark's
# default Arrow batch size of 10,000 rows is too large.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# `log_std_error` is the log-scale standard error. For population estimates it is conditional on the other organs.
ESTIMATE_SCHEMA = struct_of(
    kind=TEXT,
    protein_id=TEXT,
    parameter=TEXT,
    tissue=TEXT,
    term=TEXT,
    estimate=NUMBER,
    log_std_error=NUMBER,
)


@dataclass(frozen=True)
class PopulationFit:
    """A fitted model with the standard errors of its `effects`, its input proteins, and its convergence status."""

    model: PopulationModel
    std_errors: np.ndarray
    proteins: DataFrame
    converged: bool

    def population_estimates(self) -> DataFrame:
        """Return typical values, the fold change per standard deviation (SD) of each property, and log-scale SDs."""
        model = self.model
        terms = ("typical_value", *PROPERTIES)
        rows = [
            (
                "deviation",
                None,
                None,
                None,
                "between_mice",
                model.mouse_variance**0.5,
                None,
            ),
            (
                "deviation",
                None,
                None,
                None,
                "between_readings",
                model.reading_variance**0.5,
                None,
            ),
        ]
        by_parameter = zip(
            model.parameters, model.effects, self.std_errors, model.protein_variances
        )
        for (name, tissue), effects, std_errors, variance in by_parameter:
            rows.append(
                (
                    "deviation",
                    None,
                    name,
                    tissue,
                    "between_proteins",
                    variance**0.5,
                    None,
                )
            )
            term_estimates = zip(
                terms if name in COVARIATE_PARAMETERS else terms[:1],
                np.exp(effects),
                std_errors,
            )
            rows.extend(
                ("population", None, name, tissue, *estimate)
                for estimate in term_estimates
            )
        estimates = create_metadata_df(
            self.proteins.sparkSession, rows, ESTIMATE_SCHEMA
        )
        return estimates.withColumn("converged", F.lit(self.converged))

    def parameter_table(self) -> DataFrame:
        """Return the index (`place`), name, `tissue` and `effects` of each model parameter."""
        rows = (
            (index, *labels, self.model.effects[index])
            for index, labels in enumerate(self.model.parameters)
        )
        schema = struct_of(
            place=WHOLE, parameter=TEXT, tissue=TEXT, effects=ArrayType(NUMBER)
        )
        return create_metadata_df(self.proteins.sparkSession, rows, schema)

    def log_parameters(self) -> DataFrame:
        """Return each protein's log parameters for plasma and its sampled tissues, labeled by name.

        `expected` is the population prediction and `own` is the individual estimate.
        """
        with temporary_settings(self.proteins.sparkSession, ARROW_BATCH_SETTINGS):
            estimates = materialize(
                self.proteins.mapInArrow(
                    partial(protein_parameters, self.model), PARAMETERS_SCHEMA
                )
            ).frame
        return skew_safe_join(
            estimates, self.parameter_table().drop("effects"), ["place"]
        )

    def protein_estimates(self) -> DataFrame:
        """Return per-protein parameter estimates, shrunk towards the population values where data is sparse."""
        columns = (
            F.lit("protein"),
            "protein_id",
            "parameter",
            "tissue",
            F.lit("own_value"),
            F.exp("own"),
            "std_error",
        )
        converged = F.col("converged") & self.converged
        return (
            self.log_parameters()
            .select(*columns, converged)
            .toDF(*ESTIMATE_SCHEMA.names, "converged")
        )


def fit_population(
    readings: DataFrame,
    catalog: DataFrame,
    metrics: DataFrame,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> PopulationFit:
    """Fit the model to the output of `log_readings` until every undamped log-scale update is below `tolerance`.

    `converged` is false if the population estimates or any protein have not converged after `max_iterations`.
    """
    studies = reduce_studies(readings, catalog, metrics)
    model = initial_model = _initialize_model(studies)
    step_sizes = np.ones(initial_model.effects.shape)
    prev_steps = 0
    for _ in range(max_iterations):
        sums = _aggregate_parameter_sums(model, studies.proteins)
        steps, std_errors = _compute_newton_steps(model, initial_model, sums)
        # MacKay's variance update: sum of squared random effects divided by the effective number of parameters.
        variances = (sums["squares"] + SMALLEST_VARIANCE) / (sums["learned"] + 1)
        variances = np.clip(variances, SMALLEST_VARIANCE, LARGEST_VARIANCE)
        max_step = max(
            np.abs(steps).max(),
            np.abs(variances**0.5 - model.protein_variances**0.5).max(),
        )
        step_sizes = update_step_size(step_sizes, steps * prev_steps)
        prev_steps = steps
        model = replace(
            model,
            effects=model.effects + step_sizes * np.clip(steps, -2, 2),
            protein_variances=variances,
        )
        if max_step < tolerance:
            break
    converged = bool(max_step < tolerance and not sums["n_moving"].any())
    if not converged:
        log.warning("The population model has not converged")
    return PopulationFit(model, std_errors, studies.proteins, converged)


def _initialize_model(studies: Studies) -> PopulationModel:
    values = [
        *PLASMA_PARAMETERS.values(),
        *np.tile(list(TISSUE_PARAMETERS.values()), len(studies.tissues)),
    ]
    effects = np.zeros((len(values), 1 + len(PROPERTIES)))
    effects[:, 0] = np.log(values)
    amount_idx = [
        index for index, name in enumerate(PLASMA_PARAMETERS) if name.endswith("amount")
    ]
    effects[amount_idx, 0] += studies.log_plasma_level
    variances = np.full(len(values), STARTING_VARIANCE)
    return PopulationModel(
        studies.tissues,
        effects,
        variances,
        studies.mouse_variance,
        max(studies.reading_variance, SMALLEST_VARIANCE),
    )


def _aggregate_parameter_sums(
    model: PopulationModel, proteins: DataFrame
) -> np.ndarray:
    """Compute the per-parameter sums in a single pass over the proteins and collect them to the driver."""
    partial_sums = proteins.mapInArrow(partial(population_sums, model), SUMS_SCHEMA)
    with temporary_settings(proteins.sparkSession, ARROW_BATCH_SETTINGS):
        totals = (
            partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
    sums = np.zeros(len(model.effects), build_sums_dtype(model))
    sums.view(float)[totals["place"].to_numpy()] = totals["value"].to_numpy()
    return sums


def _compute_newton_steps(
    model: PopulationModel, start: PopulationModel, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Newton steps and standard errors for all fixed effects, solving one small linear system per organ."""
    free_mask = model.free_effects
    n_terms = model.effects.shape[1]
    scores = (
        sums["score"] - PRIOR_PRECISION * (model.effects - start.effects)
    ) * free_mask
    steps, std_errors = np.zeros((2, *free_mask.shape))
    for rows, n_parameters in (
        (slice(N_PLASMA), N_PLASMA),
        (slice(N_PLASMA, None), N_TISSUE),
    ):
        size = n_parameters * n_terms
        is_free = free_mask[rows].reshape(-1, size, 1)
        information = sums["information"][rows, :, :n_parameters].reshape(
            -1, size, size
        ) * (is_free & is_free.mT)
        covariances = np.linalg.inv(information + PRIOR_PRECISION * np.eye(size))
        steps[rows] = (covariances @ scores[rows].reshape(-1, size, 1)).reshape(
            -1, n_terms
        )
        std_errors[rows] = np.sqrt(np.einsum("nii->ni", covariances)).reshape(
            -1, n_terms
        )
    return steps, std_errors


@job
def population_pk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a joint mixed-effects model of plasma and tissue kinetics, and return population and protein estimates."""
    measurements, catalog, metrics = read_tables(spark, data_dir, *INPUT_TABLES)
    fit = fit_population(
        LabRecords.read(spark, data_dir).log_readings(measurements), catalog, metrics
    )
    return fit.population_estimates().unionByName(fit.protein_estimates())
