"""Apply the protein change feed to the current catalog and build its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.jobs import job
from assaylake.operators.joins import upsert, skew_safe_join
from assaylake.operators.lineage import tag_run
from assaylake.operators.ordering import (
    SLICE_COLUMN,
    slice_by_range,
    top_per_group,
    with_neighbours,
)
from assaylake.quality.validation import conform_to_schema
from assaylake.schemas import AD_HOC_RUN_ID, NESTED_METRICS
from assaylake.session import run_concurrently
from assaylake.sources.scratch import materialize
from assaylake.sources.store import WriteResult
from assaylake.sources.tables import bootstrap_table, read_with_file_schema
from assaylake.sources.warehouse import Warehouse, open_output_warehouse

CATALOG = "protein_info"
UPDATES = "protein_updates"
UPDATE_ORDER = ("changed_at", "update_id")


def merge_catalog(warehouse: Warehouse, updates: DataFrame, run_id: int) -> WriteResult:
    """Upsert each protein's latest update into the stored catalog.

    The update replaces all existing rows with its id. The `action` column records this merge's outcome for
    each row: `updated`, `inserted` or `kept`. Updates with a null id are quarantined in a separate table.
    """
    updates, table = conform_to_schema(
        updates, schemas.TABLE_SCHEMAS[UPDATES]
    ), warehouse.table(CATALOG)
    existing_df = table.read().withColumn("action", F.lit("kept"))
    has_id = F.col("protein_id").isNotNull()
    latest_updates = top_per_group(
        updates.filter(has_id),
        ["protein_id"],
        [F.desc(name) for name in UPDATE_ORDER],
        1,
    )
    existing_ids = (
        existing_df.select("protein_id")
        .distinct()
        .withColumn("action", F.lit("updated"))
    )
    incoming_df = skew_safe_join(
        latest_updates.drop(*UPDATE_ORDER, NESTED_METRICS, "place"),
        existing_ids,
        ["protein_id"],
        "left",
    )
    merged_df = upsert(
        existing_df,
        tag_run(incoming_df.fillna({"action": "inserted"}), run_id, "long"),
        ["protein_id"],
    )
    return run_concurrently(
        warehouse.spark,
        lambda: table.replace(merged_df),
        lambda: warehouse.table("protein_updates_without_id").replace_partition(
            tag_run(updates.filter(~has_id), run_id), "run_id", run_id
        ),
    )[0]


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per protein version, with its values and validity period.

    An update starts a new version if any value differs from the previous update. Updates are compared
    within time-range slices, so a frequently updated protein is still distributed across many tasks.
    """
    attribute_cols = [
        name for name in schemas.PROTEIN_SCHEMA.names if name != "protein_id"
    ]
    values = F.struct(*attribute_cols, f"{NESTED_METRICS}.*").alias("values")
    deduplicated_df = (
        updates.filter(F.col("protein_id").isNotNull())
        .select("protein_id", *UPDATE_ORDER, values)
        .distinct()
    )
    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', changed_at)"
    )
    sliced_df = slice_by_range(
        deduplicated_df, epoch_micros, tiebreak=F.col("update_id")
    )

    version_starts = (
        with_neighbours(sliced_df, ["protein_id"], UPDATE_ORDER, F.col("values"))
        .filter(~F.col("values").eqNullSafe(F.col("previous")))
        .withColumnsRenamed({"position": "nth", "group_size": "n_all"})
        .select("protein_id", SLICE_COLUMN, *UPDATE_ORDER, "values", "nth", "n_all")
    )
    versions = with_neighbours(
        materialize(version_starts).frame,
        ["protein_id"],
        UPDATE_ORDER,
        F.struct("changed_at", "nth"),
    )
    return versions.select(
        "protein_id",
        F.col("position").cast("int").alias("version"),
        "update_id",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        (F.coalesce("following.nth", F.col("n_all") + 1) - F.col("nth")).alias(
            "n_updates"
        ),
        "values.*",
    )


@job
def upsert_protein_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int = AD_HOC_RUN_ID,
) -> DataFrame:
    """Upsert new and updated protein records into the stored catalog, and return it."""
    warehouse = open_output_warehouse(spark, output_dir)
    bootstrap_table(warehouse, data_dir, CATALOG)
    merge_catalog(warehouse, read_with_file_schema(spark, data_dir, UPDATES), run_id)
    return warehouse.read(CATALOG)


@job
def protein_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the protein version history, and return each version's validity period."""
    warehouse = open_output_warehouse(spark, output_dir)
    updates = conform_to_schema(
        read_with_file_schema(spark, data_dir, UPDATES), schemas.TABLE_SCHEMAS[UPDATES]
    )
    warehouse.replace("protein_history", build_version_history(updates))
    history = warehouse.read("protein_history")
    return history.select(
        "protein_id", "version", "update_id", "valid_from", "valid_to", "n_updates"
    )
