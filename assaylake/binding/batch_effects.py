"""Batch effect correction for protein affinity.

Log affinity is modelled as the global mean plus a protein effect plus a batch effect, with an L2
(ridge) penalty of 1 on every effect. Given the batch effects, each protein effect is a regularized
mean, so it can be eliminated. The remaining linear system in the batch effects is solved in a few
conjugate gradient iterations. Every vector is a DataFrame; each iteration collects only three scalars
to the driver. The matrix is bucketed twice, by batch and by protein, so only the vectors are shuffled.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.binding.affinity import filter_valid_affinity
from assaylake.functions.nulls import all_not_null
from assaylake.jobs import job
from assaylake.operators.joins import skew_safe_join
from assaylake.sources.scratch import bucketed, materialize
from assaylake.sources.tables import read_table

# To limit skew, a batch or protein with more matrix cells than this (e.g. the control) is salted across buckets.
CELLS_PER_PART = 10_000


def batch_corrected(experiments: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return one row per protein with its corrected affinity, and one per batch with its bias factor.

    On the log scale, every estimate is guaranteed to be within `tolerance` of the optimum.
    """
    n, log_sum = F.col("n"), F.col("logs")
    grouped = (
        filter_valid_affinity(experiments)
        .filter(all_not_null("batch"))
        .groupBy("protein_id", "batch")
    )
    materialized = materialize(
        grouped.agg(F.count("*").alias("n"), F.sum(F.log("affinity")).alias("logs")),
        mean=F.try_divide(F.sum(log_sum), F.sum(n)),
    )
    global_mean = materialized.totals["mean"] or 0.0
    cells = materialized.frame.withColumn("logs", log_sum - n * global_mean)

    with _bucket_cells(cells, "batch") as by_batch, _bucket_cells(
        cells, "protein_id"
    ) as by_protein:
        batches = _solve_batch_effects(by_batch, by_protein, tolerance)
    regularized_mean = F.sum(log_sum - n * F.col("effect")) / (F.sum(n) + 1)
    proteins = (
        skew_safe_join(cells, batches.select("batch", "effect"), ["batch"])
        .groupBy("protein_id")
        .agg(
            F.sum(n).alias("n_experiments"),
            (global_mean + regularized_mean).alias("effect"),
        )
    )

    def select_estimates(effects: DataFrame, kind: str, name_col: str) -> DataFrame:
        return effects.select(
            F.lit(kind).alias("kind"),
            F.col(name_col).alias("name"),
            "n_experiments",
            F.exp("effect").alias("estimate"),
        )

    return select_estimates(proteins, "protein", "protein_id").unionByName(
        select_estimates(batches, "batch", "batch")
    )


def _partition_count() -> Column:
    return F.ceil(F.count("*") / CELLS_PER_PART).alias("n_parts")


def _bucket_cells(cells: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
    """Bucket `cells` by `key` and the salt column `part`."""
    with_n_parts = skew_safe_join(
        cells,
        cells.groupBy(key).agg(_partition_count()).filter("n_parts > 1"),
        [key],
        "left",
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("protein_id", "batch"), "n_parts"))
    return bucketed(with_n_parts.withColumn("part", salt).drop("n_parts"), key, "part")


def _join_vector(bucketed_cells: DataFrame, vector: DataFrame, key: str) -> DataFrame:
    """Join `vector` to the cells on `key`, replicating each vector row across its `n_parts` salt values."""
    replicated = vector.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    return bucketed_cells.join(replicated.drop("n_parts"), [key, "part"])


def _solve_batch_effects(
    by_batch: DataFrame, by_protein: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for the batch effects with the Chronopoulos-Gear preconditioned conjugate gradient method.

    This variant needs one write per iteration. Each row of the system is diagonally dominant by its
    `margin`, so max(|residual| / margin) bounds the error of every effect and is the stopping criterion.
    """
    residual = F.col("residual")
    precond_residual = F.col("guess")
    matvec = F.col("image")
    batches = _initial_solver_state(by_protein)
    previous_state = None
    previous_gamma = None
    alpha = None
    while True:
        state = materialize(
            _with_matvec_product(
                by_batch,
                by_protein,
                batches.withColumn("guess", residual / F.col("diagonal")),
            ),
            fit=F.sum(residual * precond_residual),
            curvature=F.sum(matvec * precond_residual),
            error=F.max(F.abs(residual) / F.col("margin")),
        )
        if previous_state:
            previous_state.discard()
        if not state.n_rows or state.totals["error"] <= tolerance:
            return state.frame

        gamma = state.totals["fit"]
        beta = gamma / previous_gamma if previous_state else 0.0
        alpha = gamma / (
            state.totals["curvature"]
            - (beta * gamma / alpha if previous_state else 0.0)
        )
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        batches = state.frame.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        ).drop("image")
        previous_state, previous_gamma = state, gamma


def _initial_solver_state(by_protein: DataFrame) -> DataFrame:
    """Return each batch's reduced-system coefficients and initial residual, with all effects set to 0."""
    n = F.col("n")
    proteins = by_protein.groupBy("protein_id").agg(
        _partition_count(),
        (F.sum(n) + 1).alias("weight"),
        F.sum("logs").alias("protein_logs"),
    )
    weight_fraction = n / F.col("weight")
    batches = (
        _join_vector(by_protein, proteins, "protein_id")
        .groupBy("batch")
        .agg(
            _partition_count(),
            F.sum(n).alias("n_experiments"),
            (1 + F.sum(n - n * weight_fraction)).alias("diagonal"),
            (1 + F.sum(weight_fraction)).alias("margin"),
            F.sum(F.col("logs") - weight_fraction * F.col("protein_logs")).alias(
                "residual"
            ),
        )
    )
    return materialize(
        batches.withColumns(
            dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
        )
    ).frame


def _with_matvec_product(
    by_batch: DataFrame, by_protein: DataFrame, batches: DataFrame
) -> DataFrame:
    """Add an `image` column with the product of the reduced system's matrix and the `guess` vector."""
    n = F.col("n")
    protein_terms = (
        _join_vector(by_batch, batches.select("batch", "n_parts", "guess"), "batch")
        .groupBy("protein_id")
        .agg(
            _partition_count(),
            (F.sum(n * F.col("guess")) / (F.sum(n) + 1)).alias("absorbed"),
        )
    )
    batch_terms = (
        _join_vector(by_protein, protein_terms, "protein_id")
        .groupBy("batch")
        .agg(F.sum(n * F.col("absorbed")).alias("returned"))
    )
    matvec = (F.col("n_experiments") + 1) * F.col("guess") - F.col("returned")
    return batch_terms.join(batches, "batch").select(
        *batches.columns, matvec.alias("image")
    )


@job
def binding_batch_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate assay batch bias from protein affinity so that proteins are comparable across batches."""
    return batch_corrected(read_table(spark, data_dir, "protein_binding"))
