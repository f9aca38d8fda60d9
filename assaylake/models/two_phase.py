"""Fit a biexponential model (a fast and a slow phase) to each molecule's plasma curve.

Spark aggregates the measurements to one short curve per molecule and distributes the curves across the cluster.
For any pair of rates the optimal amplitudes have a closed form, so only the rates need a grid search:
first over the full allowed range, to avoid local minima, then on successively finer grids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_positive
from assaylake.jobs import job
from assaylake.kinetics.curves import mean_curves
from assaylake.operators.frames import spread
from assaylake.schemas import CONCENTRATION, NUMBER, struct_of
from assaylake.sources.tables import read_table

# Bounds on the rate constants, per hour.
SLOWEST_RATE, FASTEST_RATE = 1e-4, 2.0

# Late timepoints tightly constrain the slow rate, so it needs the finer grid.
N_FAST_RATES, N_SLOW_RATES = 24, 240
N_REFINEMENTS = 4

FIT_SCHEMA = struct_of(
    fast_amount=NUMBER,
    fast_rate=NUMBER,
    slow_amount=NUMBER,
    slow_rate=NUMBER,
    loss=NUMBER,
)


def two_phase_fits(measurements: DataFrame, min_timepoints: int = 5) -> DataFrame:
    """Fit two phases to each molecule's plasma curve by minimizing `loss`, the sum of squared relative errors."""

    @F.pandas_udf(FIT_SCHEMA)
    def fit(hours: pd.Series, means: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_curve, hours, means), columns=FIT_SCHEMA.names)

    plasma = measurements.where(
        (F.col("tissue") == "plasma") & is_positive(CONCENTRATION)
    )
    curves = (
        spread(mean_curves(plasma, ["molecule"]), "molecule")
        .groupBy("molecule")
        .agg(
            F.count("*").alias("n_timepoints"),
            F.sort_array(F.collect_list(F.struct("timepoint", "mean"))).alias("curve"),
        )
        .where(F.col("n_timepoints") >= min_timepoints)
    )
    return curves.withColumn("fit", fit("curve.timepoint", "curve.mean")).select(
        "molecule", "n_timepoints", "fit.*"
    )


def fit_curve(hours: np.ndarray, means: np.ndarray) -> tuple[float, ...]:
    """Fit one curve and return its parameters and loss in `FIT_SCHEMA` order."""
    grids = [
        np.geomspace(SLOWEST_RATE, FASTEST_RATE, size)
        for size in (N_FAST_RATES, N_SLOW_RATES)
    ]
    log_radii = np.log([grids[0][1] / grids[0][0], grids[1][4] / grids[1][0]])
    for _ in range(N_REFINEMENTS):
        rates, amplitudes = _find_best_rate_pair(hours, means, *grids)
        grids = np.clip(
            rates[:, None] * np.exp(np.outer(log_radii, np.linspace(-1, 1, 13))),
            SLOWEST_RATE,
            FASTEST_RATE,
        )
        log_radii /= 3
    loss = np.sum((amplitudes @ np.exp(-np.outer(rates, hours)) / means - 1) ** 2)
    slow, fast = np.argsort(rates)
    return amplitudes[fast], rates[fast], amplitudes[slow], rates[slow], loss


def _find_best_rate_pair(
    hours, means, first_rates, second_rates
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best-fitting pair of rates, one from each grid, and their non-negative amplitudes."""
    with np.errstate(all="ignore"):
        bases = [
            np.exp(-np.outer(rates, hours)) / means
            for rates in (first_rates, second_rates)
        ]
        norms = [np.maximum(np.linalg.norm(basis, axis=1), 1e-150) for basis in bases]
        first, second = (
            np.nan_to_num(basis / norm[:, None]) for basis, norm in zip(bases, norms)
        )
        # Solve least squares for two unit vectors. If an amplitude would be negative, or the
        # vectors are nearly collinear, fit only the second phase.
        cosine = first @ second.T
        first_projection = first.sum(axis=1)[:, None]
        second_projection = second.sum(axis=1)
        determinant = 1 - cosine**2
        a = (first_projection - cosine * second_projection) / determinant
        a = np.where(
            (determinant > 1e-9) & (a > 0) & (second_projection >= cosine * a), a, 0.0
        )
    b = second_projection - cosine * a
    i, j = np.unravel_index(
        np.argmax(a * first_projection + b * second_projection), a.shape
    )
    return np.array([first_rates[i], second_rates[j]]), np.array(
        [a[i, j] / norms[0][i], b[i, j] / norms[1][j]]
    )


@job
def two_phase_pk_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fast distribution phase and a slow elimination phase to each molecule's plasma curve."""
    return two_phase_fits(read_table(spark, data_dir, "in_vivo_measurements"))
