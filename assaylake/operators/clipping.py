"""Iterative sigma clipping to convergence, for groups of any size.

Clipping only removes values from the tails, so a group's remaining values form a range. Spark
aggregates each group to a histogram of moments: one core bin, plus narrow bins for the few values
in the tails. Clipping iterates on that histogram as long as both bounds fall between bins.
A bound that falls inside a bin ends the pass for that group, whose values are then filtered to the
new range and aggregated again. The result is exact, and one pass usually covers all iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from assaylake.operators.frames import union_all
from assaylake.operators.joins import skew_safe_join
from assaylake.schemas import NUMBER, WHOLE, struct_of
from assaylake.sources.scratch import materialize

# The core bin covers this fraction of the distance from the mean to the initial bounds, leaving them room to tighten.
CORE_SHARE = 0.5

CELL_COLUMNS = ("size", "centre", "squares", "low", "high")
CLIP_RESULT_SCHEMA = struct_of(
    n_kept=WHOLE,
    mean=NUMBER,
    reach=NUMBER,
    low=NUMBER,
    high=NUMBER,
    settled=BooleanType(),
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float, cell_width: float
) -> DataFrame:
    """Sigma-clip each group until convergence and return its initial `n_values` and final `n_kept` and `mean`.

    Each iteration removes all values more than `sigmas` sample standard deviations from the mean. A task holds at
    most one bin per `cell_width` of a group's tails, regardless of the group's size.
    """

    @F.pandas_udf(CLIP_RESULT_SCHEMA)
    def clip(histograms: pd.DataFrame) -> pd.DataFrame:
        results = [
            _clip_histogram(*bins, sigmas)
            for bins in histograms.itertuples(index=False)
        ]
        return pd.DataFrame(results, columns=CLIP_RESULT_SCHEMA.names)

    reading = F.col("reading")
    readings = df.select(*keys, F.col(value_col).alias("reading"))
    initial_stats = readings.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        F.avg(reading).alias("mean"),
        (sigmas * F.stddev_samp(reading)).alias("reach"),
        F.min(reading).alias("low"),
        F.max(reading).alias("high"),
    )
    pending = materialize(initial_stats).frame
    converged = []
    while True:
        remaining = skew_safe_join(readings, pending, keys).where(
            reading.between(F.col("low"), F.col("high"))
        )
        clipped = _build_histograms(
            remaining, [*keys, "n_values"], cell_width
        ).withColumn("outcome", clip("cells"))
        results = materialize(
            clipped.select(*keys, "n_values", "outcome.*"),
            n_open=F.count_if(~F.col("settled")),
        )
        converged.append(results.frame.where("settled"))
        if not results.totals["n_open"]:
            return union_all(converged).select(*keys, "n_values", "n_kept", "mean")
        pending = results.frame.where(~F.col("settled"))


def _build_histograms(
    readings: DataFrame, keys: Sequence[str], cell_width: float
) -> DataFrame:
    """Return one row per group with its histogram in `cells`, a struct with one array per field in `CELL_COLUMNS`."""
    reading = F.col("reading")
    in_tail = F.abs(reading - F.col("mean")) > CORE_SHARE * F.col("reach")
    bins = readings.groupBy(
        *keys, F.when(in_tail, F.floor(reading / cell_width)).alias("cell")
    ).agg(
        F.count("*").alias("size"),
        F.avg(reading).alias("centre"),
        (F.var_pop(reading) * F.count("*")).alias("squares"),
        F.min(reading).alias("low"),
        F.max(reading).alias("high"),
    )
    histograms = bins.groupBy(*keys).agg(
        F.collect_list(F.struct(*CELL_COLUMNS)).alias("cells")
    )
    return histograms.withColumn(
        "cells", F.struct(*(F.col("cells")[name].alias(name) for name in CELL_COLUMNS))
    )


def _clip_histogram(counts, bin_means, sum_squares, low, high, sigmas: float) -> tuple:
    """Iteratively clip one group's histogram until it converges or a bound falls inside a bin."""
    while True:
        n_kept = counts.sum()
        min_value = low.min()
        max_value = high.max()
        if min_value == max_value:
            return n_kept, min_value, 0.0, min_value, max_value, True
        mean = counts @ bin_means / n_kept
        threshold = sigmas * np.sqrt(
            (sum_squares.sum() + counts @ (bin_means - mean) ** 2) / (n_kept - 1)
        )
        inside = (low >= mean - threshold) & (high <= mean + threshold)
        outside = (high < mean - threshold) | (low > mean + threshold)
        if inside.all() or not (inside | outside).all():
            return (
                n_kept,
                mean,
                threshold,
                max(min_value, mean - threshold),
                min(max_value, mean + threshold),
                bool(inside.all()),
            )
        counts, bin_means, sum_squares, low, high = (
            column[inside] for column in (counts, bin_means, sum_squares, low, high)
        )
