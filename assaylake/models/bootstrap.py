"""Bootstrap confidence intervals for the area under the curve (AUC), resampling readings within each timepoint.

Each mouse contributes only one timepoint, so there are no per-animal curves to estimate the variance from.

Readings are first aggregated to value counts, and high-cardinality timepoints are split into chunks.
The chunks use a shared seed to agree on how the n draws are allocated among them, then sample
independently. This is equivalent to resampling the full timepoint, without loading it into one task.
Seeds are derived from the molecule and timepoint, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.jobs import job
from assaylake.kinetics.curves import filter_curve_readings
from assaylake.operators.frames import spread
from assaylake.operators.joins import skew_safe_join
from assaylake.schemas import CONCENTRATION, NUMBER, struct_of
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table

CELL_KEYS = ("molecule", "timepoint")
VALUES_PER_CHUNK = 10_000
AUC_ESTIMATE_SCHEMA = struct_of(
    auc=NUMBER, std_error=NUMBER, ci_low=NUMBER, ci_high=NUMBER
)


def bootstrap_auc(
    measurements: DataFrame,
    tissue: str = "tumor",
    n_resamples: int = 500,
    values_per_piece: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Return each molecule's trapezoidal AUC in `tissue`, with its standard error and 95% confidence interval."""

    @F.pandas_udf("array<double>")
    def resample(chunks: pd.Series) -> pd.Series:
        return pd.Series(
            [
                sum(_chunk_auc_contributions(n_resamples, **chunk) for chunk in group)
                for group in chunks
            ]
        )

    @F.pandas_udf(AUC_ESTIMATE_SCHEMA)
    def summarize(partial_aucs: pd.Series) -> pd.DataFrame:
        aucs = np.array([sum(group) for group in partial_aucs]).reshape(
            -1, n_resamples + 1
        )
        stats = [
            aucs[:, 0],
            aucs[:, 1:].std(axis=1, ddof=1),
            *np.percentile(aucs[:, 1:], [2.5, 97.5], axis=1),
        ]
        return pd.DataFrame(dict(zip(AUC_ESTIMATE_SCHEMA.names, stats)))

    readings = filter_curve_readings(
        measurements.where(F.col("tissue") == tissue), ["molecule"]
    )
    chunks = materialize(_chunk_readings(readings, values_per_piece)).frame
    chunk_args = F.struct(
        F.xxhash64(*CELL_KEYS).alias("seed"),
        "weight",
        (F.array_position("layout.piece", F.col("piece")) - 1).alias("place"),
        F.col("layout.size").alias("sizes"),
        F.col("values.value").alias("values"),
        F.col("values.count").alias("counts"),
    )
    return (
        spread(
            skew_safe_join(chunks, _timepoint_weights(chunks), CELL_KEYS),
            "molecule",
            "piece",
        )
        .groupBy("molecule", "piece")
        .agg(F.sort_array(F.collect_list(chunk_args)).alias("pieces"))
        .withColumn("areas", resample("pieces"))
        .groupBy("molecule")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "areas"))).alias("parts"))
        .select("molecule", summarize("parts.areas").alias("bars"))
        .select("molecule", "bars.*")
    )


def _chunk_readings(readings: DataFrame, values_per_piece: int) -> DataFrame:
    """Split each timepoint's distinct `values` and their counts into chunks of about `values_per_piece`."""
    value_counts = readings.groupBy(
        *CELL_KEYS, F.col(CONCENTRATION).alias("value")
    ).count()
    chunk_counts = value_counts.groupBy(*CELL_KEYS).agg(
        F.ceil(F.count("count") / values_per_piece).alias("n_pieces")
    )
    return (
        skew_safe_join(
            value_counts, chunk_counts.where(F.col("n_pieces") > 1), CELL_KEYS, "left"
        )
        .groupBy(
            *CELL_KEYS,
            F.zeroifnull(F.pmod(F.xxhash64("value"), "n_pieces")).alias("piece"),
        )
        .agg(
            F.sum("count").alias("size"),
            F.sort_array(F.collect_list(F.struct("value", "count"))).alias("values"),
        )
    )


def _timepoint_weights(chunks: DataFrame) -> DataFrame:
    """Return each timepoint's trapezoidal `weight` and chunk `layout`, for curves with at least two timepoints."""
    window = Window.partitionBy("molecule").orderBy("timepoint")
    time = F.col("timepoint")
    weight = (
        F.coalesce(F.lead(time).over(window), time)
        - F.coalesce(F.lag(time).over(window), time)
    ) / 2
    layouts = chunks.groupBy(*CELL_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("piece", "size"))).alias("layout")
    )
    return layouts.withColumn("weight", weight).where(F.col("weight") > 0)


def _chunk_auc_contributions(
    n_resamples: int, seed: int, weight: float, place: int, sizes, values, counts
) -> np.ndarray:
    """Return one chunk's contribution to the observed AUC, followed by its contribution to each resampled AUC."""
    seed = int(seed) % 2**64
    n_rows = sizes.sum()
    n_draws = sizes[place]
    if len(sizes) > 1:
        n_draws = np.random.default_rng(seed).multinomial(
            n_rows, sizes / n_rows, n_resamples
        )[:, place]
    resampled_counts = np.random.default_rng([seed, place + 1]).multinomial(
        n_draws, counts / sizes[place], n_resamples
    )
    return (np.vstack([counts, resampled_counts]) * values).sum(axis=1) * (
        weight / n_rows
    )


@job
def bootstrap_tumor_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each molecule's tumor exposure."""
    return bootstrap_auc(read_table(spark, data_dir, "in_vivo_measurements"))
