"""Enrich readings with lab reference data: the dose per mouse and the limit of quantification per assay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.numbers import is_non_negative, is_positive
from assaylake.functions.text import normalize_id, normalize_tissue
from assaylake.kinetics.curves import filter_curve_readings
from assaylake.operators.frames import union_all, with_columns_computed_once
from assaylake.operators.joins import broadcast_if_small, skew_safe_join
from assaylake.schemas import CONCENTRATION
from assaylake.session import (
    create_metadata_df,
    run_concurrently,
    get_target_parallelism,
    task_count_for_rows,
)
from assaylake.sources.scratch import Materialized, materialize
from assaylake.sources.tables import read_table

# Proteins with more readings than this, such as the control, are salted by mouse into parts of about this size.
READINGS_PER_PART = 50_000


@dataclass(frozen=True)
class LabRecords:
    """Lookup tables for each mouse's `log_dose` per body weight and each assay's `limit` of quantification."""

    doses: Materialized
    limits: Materialized

    @classmethod
    def of(cls, dosing: DataFrame, assays: DataFrame) -> LabRecords:
        """Build the lookups from the latest record per mouse and the highest (most conservative) limit per assay."""
        has_valid_dose = is_positive("dose_ug") & is_positive("body_weight_g")
        log_dose = F.log("dose_ug") - F.log("body_weight_g")
        by_mouse = dosing.groupBy(normalize_id("mouse_id").alias("mouse"))
        doses = by_mouse.agg(
            F.max_by(F.when(has_valid_dose, log_dose), "dosing_id").alias("log_dose")
        )
        assay_keys = (
            normalize_id("protein_id").alias("protein"),
            normalize_tissue("tissue").alias("organ"),
        )
        limits = (
            assays.filter(is_positive("lloq_ug_ml"))
            .groupBy(*assay_keys)
            .agg(F.max("lloq_ug_ml").alias("limit"))
        )
        materialized = run_concurrently(
            dosing.sparkSession,
            lambda: materialize(doses, typical=F.avg("log_dose")),
            lambda: materialize(limits, highest=F.max("limit")),
        )
        return cls(*materialized)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LabRecords:
        """Read the lab records from `data_dir`, treating missing tables as empty."""

        def read_or_empty(name: str) -> DataFrame:
            try:
                return read_table(spark, data_dir, name)
            except FileNotFoundError:
                return create_metadata_df(spark, [], schemas.TABLE_SCHEMAS[name])

        return cls.of(read_or_empty("mouse_dosing"), read_or_empty("assay_limits"))

    def log_readings(self, measurements: DataFrame) -> DataFrame:
        """Return the model's input readings with a normalized `organ` and the log concentration as `level`.

        Levels are scaled to the typical dose per body weight, which is assumed for mice without a dosing record.
        A reading below its assay's limit is flagged as `censored` and set to that limit. A zero from an unknown assay
        is censored at the highest known limit. Zeros are dropped if no limits are known. Tissue readings at dosing
        time are also dropped, because the model predicts 0 for them.

        Only readings below the highest limit need the join to the limits table. The result is partitioned by protein
        and `part`, so readings can be aggregated by mouse and then by cohort without another shuffle.
        """
        readings = with_columns_computed_once(
            filter_curve_readings(
                measurements.filter(is_non_negative(CONCENTRATION)),
                ["protein_id", "mouse_id", "tissue"],
            ),
            organ=normalize_tissue("tissue"),
        ).filter((F.col("organ") == "plasma") | (F.col("timepoint") > 0))
        value = F.col(CONCENTRATION)
        max_limit = self.limits.totals["highest"] or 0.0
        low_readings = readings.filter(value < max_limit).withColumn(
            "protein", normalize_id("protein_id")
        )
        low_readings = skew_safe_join(
            low_readings, self.limits.frame, ["protein", "organ"], "left"
        )
        limit = F.coalesce("limit", F.when(value == 0, max_limit), F.lit(0.0))
        sample_cols = ("protein_id", "mouse_id", "timepoint", "organ")
        readings = union_all(
            [low_readings, readings.filter(value >= max_limit)]
        ).select(
            *sample_cols,
            normalize_id("mouse_id").alias("mouse"),
            (value < limit).alias("censored"),
            F.greatest(value, limit).alias(CONCENTRATION),
        )

        with_doses = skew_safe_join(
            readings.filter(value > 0), self.doses.frame, ["mouse"], "left"
        )
        level = F.log(value) - F.zeroifnull(
            F.col("log_dose") - F.lit(self.doses.totals["typical"])
        )
        return _partition_by_mouse(
            with_doses.select(*sample_cols, "censored", level.alias("level")),
            measurements,
        )


def _partition_by_mouse(readings: DataFrame, measurements: DataFrame) -> DataFrame:
    """Repartition by protein and a `part` salt hashed from the mouse ID, to keep task sizes bounded."""
    counts = materialize(
        measurements.groupBy("protein_id").count(),
        n_readings=F.zeroifnull(F.sum("count")),
    )
    n_readings = counts.totals["n_readings"]
    n_parts = F.ceil(F.col("count") / READINGS_PER_PART)
    skewed_proteins = counts.frame.filter(n_parts > 1).select(
        "protein_id", n_parts.alias("n_parts")
    )
    return (
        readings.join(
            broadcast_if_small(skewed_proteins, n_readings // READINGS_PER_PART),
            "protein_id",
            "left",
        )
        .withColumn(
            "part", F.pmod(F.xxhash64("mouse_id"), F.coalesce("n_parts", F.lit(1)))
        )
        .drop("n_parts")
        .repartition(
            task_count_for_rows(
                n_readings, get_target_parallelism(readings.sparkSession)
            ),
            "protein_id",
            "part",
        )
    )
