"""Streaming jobs that reconstruct studies from out-of-order measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.dates import parse_long_us_date
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_positive
from assaylake.jobs import job
from assaylake.operators.frames import with_columns_computed_once
from assaylake.operators.joins import many_to_many_join, skew_safe_join
from assaylake.schemas import CONCENTRATION
from assaylake.sources.scratch import Materialized, materialize
from assaylake.sources.warehouse import Warehouse, open_output_warehouse
from assaylake.streaming.plumbing import (
    BATCH_ID_COLUMN,
    read_table_stream,
    await_all,
    is_batch_committed,
    read_current,
    start_upsert,
    upsert_batch,
)

PAIRS = "live_tumor_plasma_pairs"
READINGS = "live_tumor_plasma_readings"
STUDIES = "live_study_periods"


def start_tumor_plasma_pairing(
    measurements: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Join tumor and plasma readings on molecule, mouse and timepoint, appending each pair once both have arrived.

    Readings are persisted in a narrow table, so matches are found after any delay or restart. Each batch scans it for
    its own join keys. A stream-stream join would avoid that scan, but could split a skewed key only by replicating
    the readings of every key. Here rows are counted per key, and only skewed keys are split.
    """
    join_keys = ["molecule", "mouse_id", "timepoint"]
    is_new = F.col("is_new")
    is_eligible = F.col("tissue").isin("tumor", "plasma") & is_positive(CONCENTRATION)
    valid_df = measurements.filter(all_not_null(*join_keys) & is_eligible)
    pending_cleanup: list[Materialized] = []

    def build_new_pairs(batch_df: DataFrame, batch_id: int) -> DataFrame:
        table = warehouse.table(READINGS)
        if not is_batch_committed(table, batch_id):
            upsert_batch(table, batch_df, batch_id)
        all_readings = table.read().withColumn(
            "is_new", F.col(BATCH_ID_COLUMN) == batch_id
        )
        while pending_cleanup:
            pending_cleanup.pop().discard()
        batch_keys = all_readings.filter(is_new).select(*join_keys).distinct()
        matched_readings = materialize(
            skew_safe_join(all_readings, batch_keys, join_keys, "left_semi")
        )
        pending_cleanup.append(matched_readings)

        def select_readings(tissue: str, condition: Column) -> DataFrame:
            tissue_df = matched_readings.frame.filter(
                (F.col("tissue") == tissue) & condition
            )
            return tissue_df.select(
                *join_keys, F.col(CONCENTRATION).alias(f"{tissue}_concentration")
            )

        pairs = many_to_many_join(
            select_readings("tumor", is_new),
            select_readings("plasma", F.lit(True)),
            join_keys,
        )
        pairs = pairs.union(
            many_to_many_join(
                select_readings("tumor", ~is_new),
                select_readings("plasma", is_new),
                join_keys,
            )
        )
        return pairs.withColumn(
            "ratio", F.col("tumor_concentration") / F.col("plasma_concentration")
        )

    return start_upsert(
        valid_df.select(*join_keys, "tissue", CONCENTRATION),
        warehouse,
        PAIRS,
        (),
        trigger_interval,
        build_new_pairs,
    )


def start_study_periods(
    measurements: DataFrame,
    warehouse: Warehouse,
    max_gap_days: int = 14,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each molecule's sampling dates into studies, splitting at gaps longer than `max_gap_days`.

    Spark's session windows emit a session only after a watermark closes it, which would drop late rows.
    The studies table serves as the state instead: each batch is aggregated by sampling day and merged with
    the existing studies of its molecules, so a late-arriving day that bridges two studies merges them into one.
    """

    def merge_with_existing_studies(batch_df: DataFrame, _: int) -> DataFrame:
        periods = _to_single_day_periods(batch_df)
        if warehouse.table(STUDIES).exists:
            molecules = periods.select("molecule").distinct()
            periods = periods.unionByName(
                read_current(warehouse, STUDIES).join(
                    molecules, "molecule", "left_semi"
                )
            )
        return merge_periods(periods, max_gap_days)

    valid_df = measurements.filter(all_not_null("molecule", "date")).select(
        "molecule", "date", "timepoint"
    )
    return start_upsert(
        valid_df,
        warehouse,
        STUDIES,
        ["molecule"],
        trigger_interval,
        merge_with_existing_studies,
    )


def merge_periods(periods: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each molecule's periods that overlap or are at most `max_gap_days` apart."""
    molecule_window = Window.partitionBy("molecule").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        molecule_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "after_gap", F.datediff("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("study", F.count_if("after_gap").over(molecule_window))
        .groupBy("molecule", "study")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_samples").alias("n_samples"),
            F.max("last_timepoint").alias("last_timepoint"),
        )
        .drop("study")
    )


def _to_single_day_periods(measurements: DataFrame) -> DataFrame:
    daily_df = measurements.groupBy("molecule", "date").agg(
        F.count("*").alias("n_samples"), F.max("timepoint").alias("last_timepoint")
    )
    parsed_df = with_columns_computed_once(
        daily_df, first_date=parse_long_us_date(F.col("date"))
    ).filter(all_not_null("first_date"))
    return parsed_df.withColumn("last_date", F.col("first_date")).drop("date")


@job
def stream_tumor_plasma_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair incoming tumor and plasma readings of the same mouse, and return all pairs so far."""
    warehouse = open_output_warehouse(spark, output_dir)
    await_all(
        start_tumor_plasma_pairing(
            read_table_stream(spark, data_dir, "in_vivo_measurements"), warehouse
        )
    )
    return read_current(warehouse, PAIRS)


@job
def stream_study_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct each molecule's studies from the sampling dates of incoming measurements, and return them."""
    warehouse = open_output_warehouse(spark, output_dir)
    await_all(
        start_study_periods(
            read_table_stream(spark, data_dir, "in_vivo_measurements"), warehouse
        )
    )
    return read_current(warehouse, STUDIES)
