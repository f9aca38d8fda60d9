"""Incrementally updated summaries. Each is an aggregation whose result is independent of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake import schemas
from assaylake.functions.dates import parse_long_us_date
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative
from assaylake.functions.text import normalize_id
from assaylake.jobs import job
from assaylake.operators.frames import with_columns_computed_once
from assaylake.operators.moments import as_statistics, merge_moments, moments
from assaylake.schemas import CONCENTRATION, NESTED_METRICS
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table
from assaylake.sources.warehouse import Warehouse, open_output_warehouse
from assaylake.streaming.plumbing import (
    read_table_stream,
    await_all,
    read_current,
    start_upsert,
)
from assaylake.summaries.analytical import PK_KEYS
from assaylake.updates.catalog import UPDATE_ORDER

PK_SUMMARY = "live_pk_summary"
WEEKLY_EXPOSURE = "live_weekly_exposure"
CURRENT_METRICS = "live_developability_metrics"
UNKNOWN_PROTEINS = "live_unknown_proteins"


def start_pk_summary(
    measurements: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    expected_rows: int = 0,
) -> StreamingQuery:
    """Maintain the moments of concentration per protein, tissue and timepoint over deduplicated measurements.

    The state holds each distinct row with the times of its first and last batch; the row is new while they are equal.
    State is as large as the input, so `expected_rows` sets its partition count if the session's is too low.
    Rows are repartitioned by state key before grouping; otherwise a task would hold a whole input split in memory.
    Use `read_pk_summary` to read the result.
    """

    def merge_batch_moments(batch_df: DataFrame, _: int) -> DataFrame:
        batch_moments = moments(
            batch_df.filter("is_new"), PK_KEYS, F.col(CONCENTRATION)
        )
        if not warehouse.table(PK_SUMMARY).exists:
            return batch_moments
        return (
            merge_moments(read_current(warehouse, PK_SUMMARY), batch_moments, PK_KEYS)
            .filter("n_added > 0")
            .drop("n_added")
        )

    # State keys are compared bytewise; adding 0 normalizes -0.0 to 0.0.
    valid_df = measurements.filter(is_non_negative(CONCENTRATION)).withColumn(
        CONCENTRATION, F.col(CONCENTRATION) + 0.0
    )
    repartitioned_df = valid_df.select(*schemas.MEASUREMENT_SCHEMA.names).repartition(
        *schemas.MEASUREMENT_SCHEMA.names
    )
    grouped = repartitioned_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        *schemas.MEASUREMENT_SCHEMA.names
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return start_upsert(
        grouped.agg(is_new),
        warehouse,
        PK_SUMMARY,
        PK_KEYS,
        trigger_interval,
        merge_batch_moments,
        expected_rows,
    )


def read_pk_summary(warehouse: Warehouse) -> DataFrame:
    return read_current(warehouse, PK_SUMMARY).select(
        *PK_KEYS, *as_statistics("concentration")
    )


def start_weekly_exposure(
    measurements: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain sample counts and exposure per sampling week (starting Monday), updating past weeks for late rows."""
    keys = ("week_start", "tissue", "payload")
    valid_concentration = F.when(is_non_negative(CONCENTRATION), F.col(CONCENTRATION))
    weekly_df = (
        with_columns_computed_once(
            measurements, week_start=F.trunc(parse_long_us_date(F.col("date")), "week")
        )
        .filter(all_not_null("week_start"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_samples"),
            F.count(valid_concentration).alias("n_usable"),
            F.avg(valid_concentration).alias("mean_concentration"),
            F.max(valid_concentration).alias("max_concentration"),
        )
    )
    return start_upsert(weekly_df, warehouse, WEEKLY_EXPOSURE, keys, trigger_interval)


def start_metrics_upsert(
    updates: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest non-null value of every metric for each protein.

    Each value is kept in state with its update time, so a late-arriving older update can fill a null
    but never overwrites a newer value.
    """

    def get_latest_value(metric_name: str) -> Column:
        value = F.col(NESTED_METRICS)[metric_name]
        return F.max(
            F.when(value.isNotNull(), F.struct(*UPDATE_ORDER, value.alias("value")))
        )["value"].alias(metric_name)

    last_update = F.max(F.struct(*UPDATE_ORDER))
    latest_metrics = (
        updates.filter(all_not_null("protein_id"))
        .groupBy("protein_id")
        .agg(
            last_update["update_id"].alias("last_update_id"),
            last_update["changed_at"].alias("changed_at"),
            *map(get_latest_value, schemas.METRICS_SCHEMA.names),
        )
    )
    return start_upsert(
        latest_metrics, warehouse, CURRENT_METRICS, ["protein_id"], trigger_interval
    )


def start_unknown_protein_alerts(
    measurements: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a row count for each protein id missing from the catalog, with its likely match by normalized id.

    Rows are aggregated before the join, so each batch looks up only one row per protein.
    """
    known_ids = materialize(
        catalog.select("protein_id").filter(all_not_null("protein_id")).distinct()
    ).frame
    normalized_id = normalize_id("protein_id").alias("spelling")
    id_lookup = known_ids.groupBy(normalized_id).agg(
        F.min("protein_id").alias("likely_id")
    )

    def build_alerts(batch_df: DataFrame, _: int) -> DataFrame:
        unmatched_df = batch_df.join(known_ids, "protein_id", "left_anti")
        return (
            unmatched_df.select("*", normalized_id)
            .join(id_lookup, "spelling", "left")
            .drop("spelling")
        )

    protein_counts = (
        measurements.filter(all_not_null("protein_id"))
        .groupBy("protein_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return start_upsert(
        protein_counts,
        warehouse,
        UNKNOWN_PROTEINS,
        ["protein_id"],
        trigger_interval,
        build_alerts,
    )


@job
def stream_pk_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the concentration summary with new measurements, and return it."""
    warehouse = open_output_warehouse(spark, output_dir)
    measurements = read_table_stream(spark, data_dir, "in_vivo_measurements")
    n_input_rows = read_table(spark, data_dir, "in_vivo_measurements").count()
    await_all(start_pk_summary(measurements, warehouse, expected_rows=n_input_rows))
    return read_pk_summary(warehouse)


@job
def stream_weekly_exposure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly sample counts and exposure with new measurements, and return them."""
    warehouse = open_output_warehouse(spark, output_dir)
    await_all(
        start_weekly_exposure(
            read_table_stream(spark, data_dir, "in_vivo_measurements"), warehouse
        )
    )
    return read_current(warehouse, WEEKLY_EXPOSURE)


@job
def stream_metrics_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late, partial and duplicate updates to each protein's developability metrics, and return the metrics."""
    warehouse = open_output_warehouse(spark, output_dir)
    await_all(
        start_metrics_upsert(
            read_table_stream(spark, data_dir, "protein_updates"), warehouse
        )
    )
    return read_current(warehouse, CURRENT_METRICS)


@job
def stream_unknown_proteins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record alerts for new measurements of proteins missing from the catalog, and return all alerts."""
    warehouse = open_output_warehouse(spark, output_dir)
    measurements = read_table_stream(spark, data_dir, "in_vivo_delivery")
    await_all(
        start_unknown_protein_alerts(
            measurements, read_table(spark, data_dir, "protein_info"), warehouse
        )
    )
    return read_current(warehouse, UNKNOWN_PROTEINS)
