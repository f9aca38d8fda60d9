"""Identify k-mers associated with protein aggregation, using the laboratory's own data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.properties import is_valid
from assaylake.jobs import job
from assaylake.operators.frames import spread
from assaylake.sequences.variants import select_protein_sequences
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_tables


def score_kmers(
    catalog: DataFrame, metrics: DataFrame, k: int = 5, min_sequences: int = 5
) -> DataFrame:
    """Compute the mean aggregation score for each k-mer found in at least `min_sequences` distinct sequences.

    `z_score` is the number of standard errors above the mean of all sequences. Proteins with identical
    sequences count once. Close variants still share k-mers, so treat the score only as a ranking.
    """
    valid_metrics = metrics.filter(is_valid("aggregation_score"))
    scores = valid_metrics.groupBy("protein_id").agg(
        F.avg("aggregation_score").alias("score")
    )
    by_sequence = (
        select_protein_sequences(catalog).join(scores, "protein_id").groupBy("sequence")
    )
    sequences = materialize(
        spread(by_sequence.agg(F.avg("score").alias("score")), "sequence"),
        mean=F.avg("score"),
        deviation=F.when(F.min("score") < F.max("score"), F.stddev_pop("score")),
    )
    mean, stddev = (
        F.lit(sequences.totals[name]).cast("double") for name in ("mean", "deviation")
    )
    kmers = F.array_distinct(
        F.regexp_extract_all("sequence", F.lit(f"(?=(.{{{k}}}))"), 1)
    )
    return (
        sequences.frame.select(F.explode(kmers).alias("stretch"), "score")
        .groupBy("stretch")
        .agg(F.count("*").alias("n_sequences"), F.avg("score").alias("mean_score"))
        .filter(F.col("n_sequences") >= min_sequences)
        .withColumn(
            "z_score", (F.col("mean_score") - mean) * F.sqrt("n_sequences") / stddev
        )
    )


@job
def aggregation_by_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 5-mers by the aggregation of the proteins that contain them, to guide new designs."""
    return score_kmers(
        *read_tables(spark, data_dir, "protein_info", "protein_developability_metrics")
    )
