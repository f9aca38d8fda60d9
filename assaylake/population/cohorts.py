"""Aggregate readings into the summary statistics needed for the model's likelihood.

A cohort is a group of mice dosed with the same protein and sampled in the same tissues at the same timepoint.
Its size and mean readings are sufficient statistics for the protein's parameters, so even the control protein
reduces to a short list. Within-cohort variation gives the between-mouse and residual variances.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.models.features import PROPERTIES, protein_properties, standardize
from assaylake.operators.frames import spread
from assaylake.sources.scratch import materialize

# Bin width for dose-normalized log limits. Censored readings share a cohort only if their limits are in the same bin.
LIMIT_STEP = 0.25

# Fallback residual variance, used when no cohort has at least two mice and two tissues.
UNKNOWN_READING_VARIANCE = 0.1

CELL_KEY = ("protein_id", "cohort", "hours", "censored", "n_organs", "organ")


@dataclass(frozen=True)
class Studies:
    """Aggregated data from all studies, with one row in `proteins` per dosed protein.

    Each row holds the protein's `covariates` (an intercept and its standardized properties) and its `cells`. A cell is
    the mean log `level` of one `organ` in one `cohort` of `n_mice` at `hours`. A `censored` cell is the only cell in
    its cohort, and its level is an upper bound on the readings. `tissues` lists all organs except plasma.
    """

    proteins: DataFrame
    tissues: Sequence[str]
    log_plasma_level: float
    mouse_variance: float
    reading_variance: float


def reduce_studies(
    readings: DataFrame, catalog: DataFrame, metrics: DataFrame
) -> Studies:
    """Aggregate and materialize the output of `log_readings`, and decompose within-cohort variance using ANOVA."""
    properties = protein_properties(catalog, metrics).withColumn(
        "molecular_weight_da", F.log("molecular_weight_da")
    )
    mouse_dof = F.col("n_mice") - 1
    n_organs = F.col("n_organs")
    # Each cell contributes its share of the cohort's sums of squares and degrees of freedom.
    anova_terms = {
        "reading_squares": F.col("squares") - F.col("mouse_squares"),
        "reading_freedom": mouse_dof * (n_organs - 1) / n_organs,
        "mouse_squares": F.col("mouse_squares"),
        "mouse_freedom": mouse_dof / n_organs,
        "mouse_readings": mouse_dof,
    }
    proteins = (
        _pool_cells(spread(_aggregate_cells(readings), "protein_id"))
        .groupBy("protein_id")
        .agg(
            F.collect_list(
                F.struct("cohort", "hours", "n_mice", "censored", "organ", "level")
            ).alias("cells"),
            F.avg(F.when(F.col("organ") == "plasma", F.col("level"))).alias(
                "plasma_level"
            ),
            *(
                F.sum(F.when(F.col("censored"), 0).otherwise(value)).alias(name)
                for name, value in anova_terms.items()
            ),
        )
        .join(standardize(properties, PROPERTIES, limit=3.0), "protein_id", "left")
        .withColumn("covariates", F.array(F.lit(1.0), *map(F.zeroifnull, PROPERTIES)))
    )
    materialized = materialize(
        proteins,
        plasma_level=F.avg("plasma_level"),
        **{name: F.sum(name) for name in anova_terms},
    )
    if not materialized.n_rows:
        raise ValueError(
            "There is no positive concentration to fit a population model to"
        )
    tissues = (
        materialized.frame.select(F.explode("cells.organ").alias("organ"))
        .filter("organ != 'plasma'")
        .distinct()
    )
    return Studies(
        materialized.frame.select("protein_id", "covariates", "cells"),
        sorted(row.organ for row in tissues.collect()),
        materialized.totals["plasma_level"] or 0.0,
        *_estimate_variance_components(
            **{name: materialized.totals[name] for name in anova_terms}
        ),
    )


def _aggregate_cells(readings: DataFrame) -> DataFrame:
    """Compute the mean `level` and the total and between-mouse sums of squares per cohort, organ and `part`."""
    mouse_key = ["protein_id", "part", "mouse_id", "timepoint"]
    samples = readings.groupBy(*mouse_key, "organ")
    levels = samples.agg(
        F.avg("level").alias("level"), F.bool_and("censored").alias("censored")
    )
    mice = levels.groupBy(
        *mouse_key, "censored", F.when(F.col("censored"), F.col("organ"))
    ).agg(
        F.sort_array(F.collect_list(F.struct("organ", "level"))).alias("given"),
        F.avg("level").alias("mouse_level"),
    )
    limit_bin = F.when(F.col("censored"), F.floor(F.col("mouse_level") / LIMIT_STEP))
    cohort_id = F.xxhash64(
        "protein_id", "timepoint", "censored", limit_bin, "given.organ"
    )
    n_organs = F.size("given")
    return (
        mice.withColumns(
            {"cohort": cohort_id, "n_organs": n_organs, "hours": F.col("timepoint")}
        )
        .select(
            "protein_id",
            "part",
            "cohort",
            "hours",
            "censored",
            "n_organs",
            "mouse_level",
            F.inline("given"),
        )
        .groupBy(*CELL_KEY, "part")
        .agg(
            F.count("*").alias("n_mice"),
            F.avg("level").alias("level"),
            F.avg("mouse_level").alias("mouse_level"),
            (F.count("*") * F.var_pop("level")).alias("squares"),
            (F.count("*") * F.var_pop("mouse_level")).alias("mouse_squares"),
        )
    )


def _pool_cells(cells: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per cohort and organ, adding between- and within-part sums of squares."""
    n_mice = F.col("n_mice")

    def weighted_mean(x: Column) -> Column:
        return F.sum(n_mice * x) / F.sum(n_mice)

    def sum_squares_between_parts(x: Column) -> Column:
        return F.when(
            F.count("*") > 1,
            F.sum(n_mice) * (weighted_mean(x * x) - weighted_mean(x) ** 2),
        ).otherwise(0.0)

    return cells.groupBy(*CELL_KEY).agg(
        F.sum(n_mice).alias("n_mice"),
        weighted_mean(F.col("level")).alias("level"),
        (F.sum("squares") + sum_squares_between_parts(F.col("level"))).alias("squares"),
        (
            F.sum("mouse_squares") + sum_squares_between_parts(F.col("mouse_level"))
        ).alias("mouse_squares"),
    )


def _estimate_variance_components(
    reading_squares: float,
    reading_freedom: float,
    mouse_squares: float,
    mouse_freedom: float,
    mouse_readings: int,
) -> tuple[float, float]:
    """Return the between-mouse and residual (between-reading) variances on the log scale."""
    reading_variance = (
        reading_squares / reading_freedom
        if reading_freedom
        else UNKNOWN_READING_VARIANCE
    )
    excess_sum_squares = mouse_squares - mouse_freedom * reading_variance
    return max(excess_sum_squares / max(mouse_readings, 1), 0.0), reading_variance
