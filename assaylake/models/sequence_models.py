"""Sequence-based predictions for designs that have not yet been produced or labelled."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.properties import AMINO_ACIDS, valid_or_null, residue_count
from assaylake.jobs import job
from assaylake.models.features import clamp, split_holdout, structure_types
from assaylake.operators.frames import spread, union_all
from assaylake.sequences.variants import select_protein_sequences
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table, read_tables

RESULT_COLUMNS = ("protein_id", "held_out", "observed", "predicted")
N_TRIGRAMS = len(AMINO_ACIDS) ** 3
SMOOTHING = 0.05

# Sentinel trigram index emitted once per protein, so the same table also counts the proteins of each type.
PROTEIN_COUNT_INDEX = N_TRIGRAMS

# Approximate number of structure types whose weights (16 MB) are sent to the tasks at a time.
TYPES_PER_BLOCK = 256


def aggregation_predictions(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each protein's observed aggregation score and the score predicted from its amino acid composition.

    Aggregation depends on the fraction of hydrophobic and charged residues, which ridge regression on the
    20 residue fractions captures in a single pass over the proteins.
    """
    scores = metrics.groupBy("protein_id").agg(
        F.avg(valid_or_null("aggregation_score")).alias("observed")
    )
    fractions = F.array(
        *(
            residue_count(residue) / F.octet_length("sequence")
            for residue in AMINO_ACIDS
        )
    )
    compositions = select_protein_sequences(catalog).select(
        "protein_id", fractions.alias("shares")
    )
    proteins = compositions.join(scores, "protein_id", "left")
    full_df, train_df = (
        df.withColumn("features", array_to_vector("shares"))
        for df in split_holdout(proteins, "observed", "an aggregation score")
    )
    model = LinearRegression(labelCol="observed", regParam=0.001, solver="normal").fit(
        train_df
    )
    return (
        model.transform(full_df)
        .withColumn("predicted", clamp(F.col("prediction"), 0.0, 1.0))
        .select(*RESULT_COLUMNS)
    )


def structure_predictions(catalog: DataFrame) -> DataFrame:
    """Return each protein's declared structure type and the type predicted from its sequence.

    Proteins of the same format share framework regions, which naive Bayes on overlapping residue trigrams detects.
    Training is a single materialized count aggregation. Types are scored in blocks to support any number of them.
    """
    types = structure_types(catalog).withColumnRenamed("structure_type", "observed")
    proteins = spread(select_protein_sequences(catalog).join(types, "protein_id"))
    full_df, train_df = split_holdout(proteins, "observed", "a structure type")
    counts = materialize(
        count_trigrams(train_df),
        n_types=F.count_if(F.col("triple") == PROTEIN_COUNT_INDEX),
    )
    n_blocks = math.ceil(counts.totals["n_types"] / TYPES_PER_BLOCK)
    with counts as counts_df:
        blocks = (
            counts_df.filter(F.pmod(F.xxhash64("observed"), F.lit(n_blocks)) == block)
            for block in range(n_blocks)
        )
        block_predictions = union_all(
            [
                materialize(_likeliest(full_df, block.toArrow())).frame
                for block in blocks
            ]
        )
    return block_predictions.groupBy(*RESULT_COLUMNS[:-1]).agg(
        F.max(F.struct("score", "predicted"))["predicted"].alias("predicted")
    )


def count_trigrams(proteins: DataFrame) -> DataFrame:
    """Count each trigram index (`triple`), including the `PROTEIN_COUNT_INDEX` sentinel, per `observed` type."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (row_indices, trigrams), types = (
                _extract_trigrams(batch["sequence"]),
                batch["observed"].dictionary_encode(),
            )
            composite_keys = (
                types.indices.to_numpy().astype(np.int64)[row_indices]
                * (N_TRIGRAMS + 1)
                + trigrams
            )
            composite_keys, counts = np.unique(composite_keys, return_counts=True)
            type_indices, trigrams = np.divmod(composite_keys, N_TRIGRAMS + 1)
            yield pa.record_batch(
                {
                    "observed": types.dictionary.take(type_indices),
                    "triple": trigrams,
                    "count": counts,
                }
            )

    partial_counts = proteins.select("observed", "sequence").mapInArrow(
        count_per_batch, "observed string, triple long, count long"
    )
    return partial_counts.groupBy("observed", "triple").agg(
        F.sum("count").alias("count")
    )


def _likeliest(proteins: DataFrame, counts: pa.Table) -> DataFrame:
    """Return each protein's most likely type in `counts` as `predicted`, and its unnormalized log posterior as `score`."""
    types = pc.unique(counts["observed"]).sort()
    count_matrix = np.zeros((len(types), N_TRIGRAMS + 1))
    count_matrix[
        pc.index_in(counts["observed"], types).to_numpy(), counts["triple"].to_numpy()
    ] = counts["count"].to_numpy()
    smoothed = count_matrix[:, :PROTEIN_COUNT_INDEX] + SMOOTHING
    weights = np.log(
        np.hstack(
            [
                smoothed / smoothed.sum(axis=1, keepdims=True),
                count_matrix[:, PROTEIN_COUNT_INDEX:],
            ]
        )
    )

    @F.arrow_udf("struct<score: double, predicted: string>")
    def predict(sequences: pa.Array) -> pa.Array:
        row_indices, trigrams = _extract_trigrams(sequences)
        scores = np.array(
            [
                np.bincount(row_indices, type_weights[trigrams])
                for type_weights in weights
            ]
        )
        predicted = types.take(scores.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [scores.max(axis=0), predicted], ["score", "predicted"]
        )

    return proteins.select(
        *RESULT_COLUMNS[:-1], predict("sequence").alias("best")
    ).select(*RESULT_COLUMNS[:-1], "best.*")


def _extract_trigrams(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and index of every overlapping trigram in valid `sequences`, plus one `PROTEIN_COUNT_INDEX` per row."""
    to_digits = bytes.maketrans(AMINO_ACIDS.encode(), bytes(range(len(AMINO_ACIDS))))
    base = len(AMINO_ACIDS)
    residues = pc.binary_join(
        pa.ListArray.from_arrays([0, len(sequences)], sequences.cast(pa.binary())), b""
    )[0].as_py()
    digits = np.frombuffer(residues.translate(to_digits), np.uint8).astype(np.int32)
    rows = np.arange(len(sequences))
    row_indices = np.repeat(rows, pc.binary_length(sequences).to_numpy())
    trigrams = (digits[:-2] * base + digits[1:-1]) * base + digits[2:]
    in_same_row = row_indices[:-2] == row_indices[2:]
    return np.append(row_indices[2:][in_same_row], rows), np.append(
        trigrams[in_same_row], np.full(len(rows), PROTEIN_COUNT_INDEX)
    )


@job
def predict_aggregation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a protein's aggregation score from its sequence, to screen designs early."""
    return aggregation_predictions(
        *read_tables(spark, data_dir, "protein_info", "protein_developability_metrics")
    )


@job
def classify_structure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify structure types from sequences, to fill in missing catalog entries and detect mislabelled ones."""
    return structure_predictions(read_table(spark, data_dir, "protein_info"))
