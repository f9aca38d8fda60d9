"""Concentration-time curve metrics: Cmax, AUC, half-life and mean residence time.

A curve is the mean concentration at each timepoint. Rows are aggregated to those means before any
window function runs, so each window partition has one row per timepoint regardless of the number of mice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative, is_positive
from assaylake.jobs import job
from assaylake.operators.ordering import top_per_group
from assaylake.schemas import CONCENTRATION
from assaylake.sources.tables import read_table

CURVE_KEYS = ("molecule", "tissue")

# Relative tolerance for treating a mean as equal to the peak.
PEAK_TOLERANCE = 1e-9

# A log-concentration slope (per hour) above this is treated as flat or rising, and has no half-life.
MAX_TERMINAL_SLOPE = -1e-6


def filter_curve_readings(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with non-null `keys`, a non-negative timepoint and a valid concentration."""
    return measurements.filter(
        all_not_null(*keys) & (F.col("timepoint") >= 0) & is_non_negative(CONCENTRATION)
    )


def mean_curves(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `mean` concentration per curve and timepoint."""
    return (
        filter_curve_readings(measurements, keys)
        .groupBy(*keys, "timepoint")
        .agg(F.avg(CONCENTRATION).alias("mean"))
    )


def _timepoint_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("timepoint")


def trapezoid_area(keys: Sequence[str], value_col: str) -> Column:
    """Return the trapezoid area between the previous and current points, or null for a curve's first point."""
    window = _timepoint_window(keys)
    return (
        (F.col("timepoint") - F.lag("timepoint").over(window))
        * (F.col(value_col) + F.lag(value_col).over(window))
        / 2
    )


def curve_parameters(measurements: DataFrame) -> DataFrame:
    """Compute Cmax, Tmax, the last observation and trapezoidal AUC per molecule and tissue."""
    curve_window = _timepoint_window(CURVE_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points = mean_curves(measurements, CURVE_KEYS).withColumns(
        {
            "area": trapezoid_area(CURVE_KEYS, "mean"),
            "peak": F.max("mean").over(curve_window),
        }
    )
    is_peak = F.col("mean") >= F.col("peak") * (1 - PEAK_TOLERANCE)
    return points.groupBy(*CURVE_KEYS).agg(
        F.count("*").alias("n_timepoints"),
        F.max("mean").alias("cmax"),
        F.min(F.when(is_peak, F.col("timepoint"))).alias("tmax"),
        F.max("timepoint").alias("t_last"),
        F.max_by("mean", "timepoint").alias("c_last"),
        F.sum("area").alias("auc"),
    )


def half_lives(measurements: DataFrame, n_points: int = 3) -> DataFrame:
    """Estimate terminal half-life from a log-linear fit to each curve's last `n_points` means."""
    curves = mean_curves(measurements.filter(is_positive(CONCENTRATION)), CURVE_KEYS)
    log_mean, time = F.log("mean"), F.col("timepoint")
    slope = F.regr_slope(log_mean, time)
    is_declining = slope < MAX_TERMINAL_SLOPE
    terminal_groups = top_per_group(
        curves, CURVE_KEYS, [time.desc()], n_points
    ).groupBy(*CURVE_KEYS)
    return (
        terminal_groups.agg(
            F.count("*").alias("n_points"),
            F.min(time).alias("t_first"),
            F.max(time).alias("t_last"),
            F.when(is_declining, -math.log(2) / slope).alias("half_life_h"),
            F.when(is_declining, F.regr_r2(log_mean, time)).alias("r_squared"),
        )
        .filter(F.col("n_points") == n_points)
        .drop("n_points")
    )


def extrapolated_exposure(measurements: DataFrame, n_points: int = 3) -> DataFrame:
    """Run noncompartmental analysis on each curve of positive means whose last `n_points` decline.

    The terminal phase is extrapolated to infinity to obtain total AUC and mean residence time.
    If `extrapolated_share` exceeds about 0.2, the study ended too early for either estimate to be reliable.
    """
    time, mean = F.col("timepoint"), F.col("mean")
    points = (
        mean_curves(measurements.filter(is_positive(CONCENTRATION)), CURVE_KEYS)
        .withColumn("moment", time * mean)
        .withColumns(
            {
                "area": trapezoid_area(CURVE_KEYS, "mean"),
                "moment_area": trapezoid_area(CURVE_KEYS, "moment"),
                "final_log": F.when(
                    F.lead(time, n_points).over(_timepoint_window(CURVE_KEYS)).isNull(),
                    F.log(mean),
                ),
            }
        )
    )
    curves = points.groupBy(*CURVE_KEYS).agg(
        F.count("*").alias("n_timepoints"),
        F.sum("area").alias("auc_last"),
        F.sum("moment_area").alias("moment_last"),
        F.max(time).alias("t_last"),
        F.max_by(mean, time).alias("c_last"),
        (-F.regr_slope("final_log", time)).alias("rate"),
    )
    rate = F.col("rate")
    auc_tail = F.col("c_last") / rate
    auc_inf = F.col("auc_last") + auc_tail
    return curves.filter(
        (F.col("n_timepoints") >= n_points) & (-rate < MAX_TERMINAL_SLOPE)
    ).select(
        *CURVE_KEYS,
        "auc_last",
        auc_inf.alias("auc_infinity"),
        (auc_tail / auc_inf).alias("extrapolated_share"),
        (
            (F.col("moment_last") + auc_tail * (F.col("t_last") + 1 / rate)) / auc_inf
        ).alias("mean_residence_h"),
    )


@job
def pk_curve_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concentration, time to peak and area under the curve per molecule and tissue."""
    return curve_parameters(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def terminal_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the terminal elimination half-life per molecule and tissue."""
    return half_lives(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def total_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each curve to infinity to estimate total AUC and mean residence time."""
    return extrapolated_exposure(read_table(spark, data_dir, "in_vivo_measurements"))
