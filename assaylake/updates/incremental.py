"""Incrementally update the concentration summary from new deliveries without rescanning old measurements."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.numbers import is_finite
from assaylake.jobs import job
from assaylake.operators.moments import as_statistics, merge_moments, moments
from assaylake.quality.validation import conform_to_schema
from assaylake.schemas import CONCENTRATION
from assaylake.sources.tables import read_with_file_schema, read_table
from assaylake.sources.warehouse import Warehouse, open_output_warehouse
from assaylake.summaries.analytical import PK_KEYS

log = logging.getLogger(__name__)

PK_MOMENTS = "pk_moments"


def initialize_summary(warehouse: Warehouse, measurements: DataFrame) -> None:
    """Write the initial summary of `measurements` as moments that later deliveries can be merged into."""
    summary = _compute_pk_moments(measurements).withColumn(
        "n_added", F.lit(0).cast("long")
    )
    warehouse.table(PK_MOMENTS).replace(summary, labels={"deliveries": []})


def add_delivery(
    warehouse: Warehouse, delivery: DataFrame, delivery_id: str | None = None
) -> bool:
    """Idempotently merge a delivery into the stored summary. Return True if merged, False if already applied.

    A delivery is identified by `delivery_id`, or by a content fingerprint if none is given. The id is committed
    atomically with the updated moments, so a failure can neither lose a delivery nor double-count it.
    """
    delivery = conform_to_schema(delivery, schemas.MEASUREMENT_SCHEMA)
    table = warehouse.table(PK_MOMENTS)
    existing_df = table.read()
    applied_ids = table.labels["deliveries"]
    delivery_id = delivery_id or _compute_fingerprint(delivery)
    if delivery_id in applied_ids:
        log.info("Delivery %s is already part of the summary", delivery_id)
        return False
    table.replace(
        merge_moments(existing_df, _compute_pk_moments(delivery), PK_KEYS),
        labels={"deliveries": [*applied_ids, delivery_id]},
    )
    return True


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Return cumulative statistics of the finite concentrations; `n_added` counts rows from the last delivery."""
    return warehouse.read(PK_MOMENTS).select(
        *PK_KEYS, *as_statistics("concentration"), "n_added"
    )


def _compute_pk_moments(measurements: DataFrame) -> DataFrame:
    return moments(
        measurements, PK_KEYS, F.when(is_finite(CONCENTRATION), F.col(CONCENTRATION))
    )


def _compute_fingerprint(delivery: DataFrame) -> str:
    """Fingerprint a delivery by its row count and sum of row hashes, independent of row order and file layout."""
    columns = schemas.MEASUREMENT_SCHEMA.names
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    n_rows, hash_sum = delivery.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{n_rows}:{hash_sum}"


@job
def incremental_pk_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the new delivery into the stored concentration summary, and return the summary."""
    warehouse = open_output_warehouse(spark, output_dir)
    if not warehouse.table(PK_MOMENTS).exists:
        initialize_summary(
            warehouse, read_table(spark, data_dir, "in_vivo_measurements")
        )
    add_delivery(warehouse, read_with_file_schema(spark, data_dir, "in_vivo_delivery"))
    return read_summary(warehouse)
