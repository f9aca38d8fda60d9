"""Save rejected CSV deliveries to a retry folder and reprocess them with relaxed validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.text import strip_bom
from assaylake.jobs import job
from assaylake.operators.joins import skew_safe_join
from assaylake.operators.lineage import tag_run
from assaylake.schemas import AD_HOC_RUN_ID
from assaylake.sources.csv_files import CsvFiles, csv_from_table
from assaylake.sources.deliveries import FILE_COLUMNS, is_accepted, get_rejected_files
from assaylake.sources.store import TableStore, WriteResult
from assaylake.sources.tables import read_table
from assaylake.sources.warehouse import open_output_warehouse

RETRY_FOLDER = "retry_binding_files"
RECOVERED = "recovered_protein_binding"

# Instrument-specific aliases for the binding columns, and the minimum columns a usable row needs.
COLUMN_ALIASES = {
    "kd_nm": "affinity",
    "kon": "association_rate",
    "koff": "disassociation_rate",
}
REQUIRED_COLUMNS = ("protein_id", "affinity")


def write_retry_folder(store: TableStore, csv: CsvFiles) -> WriteResult:
    """Write each rejected file's full content and reason, flagged `superseded` if a later file has the same name."""
    arrival_order = F.struct("delivered_at", "file_id")
    rejected = get_rejected_files(
        csv.with_rejected_texts(csv.judged(schemas.EXPERIMENT_SCHEMA.names))
    )
    latest = csv.files.groupBy("file_name").agg(F.max(arrival_order).alias("latest"))
    flagged = skew_safe_join(rejected, latest, ["file_name"], "left").withColumn(
        "superseded", arrival_order < F.col("latest")
    )
    return store.replace(RETRY_FOLDER, flagged.drop("latest"))


def retry_rejected_files(
    store: TableStore,
    run_id: int,
    aliases: Mapping[str, str] = COLUMN_ALIASES,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> WriteResult:
    """Overwrite `RECOVERED` with the rows of non-superseded retry files that have the `required` columns.

    Header names are resolved through `aliases`. The retry folder is not modified, so files can be retried
    with different settings.
    """
    current_files = store.read(RETRY_FOLDER).filter("NOT superseded")
    csv = csv_from_table(
        current_files.select(
            *FILE_COLUMNS, strip_bom(F.col("content")).alias("content")
        )
    )
    header = F.transform("header", lambda name: _resolve_column_alias(name, aliases))
    accepted_files = (
        csv.only(csv.files.withColumn("header", header))
        .judged(required)
        .filter(is_accepted())
    )
    records = csv.records(accepted_files, schemas.EXPERIMENT_SCHEMA).select(
        "file_id", "row_no", "record.*"
    )
    return store.replace(RECOVERED, tag_run(records, run_id))


def build_retry_report(store: TableStore) -> DataFrame:
    """Return the state (`superseded`, `loaded` or `waiting`) and loaded row count of each file in the retry folder."""
    loaded_counts = store.read(RECOVERED).groupBy("file_id").count()
    state = (
        F.when(F.col("superseded"), "superseded")
        .when(F.col("count") > 0, "loaded")
        .otherwise("waiting")
    )
    files = store.read(RETRY_FOLDER).join(loaded_counts, "file_id", "left")
    n_loaded = F.zeroifnull("count").alias("n_loaded")
    return files.select(
        "file_id", "file_name", "reason", "content", state.alias("state"), n_loaded
    )


def _resolve_column_alias(name: Column, aliases: Mapping[str, str]) -> Column:
    """Map an alias to its canonical column name, unless the header already contains the canonical name."""
    replacements = (
        F.when((name == alias) & ~F.array_contains("header", canonical), canonical)
        for alias, canonical in aliases.items()
    )
    return F.coalesce(*replacements, name)


@job
def retry_binding_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int = AD_HOC_RUN_ID,
) -> DataFrame:
    """Copy rejected CSV deliveries to a retry folder, load the recoverable ones, and return a per-file report."""
    warehouse = open_output_warehouse(spark, output_dir)
    write_retry_folder(
        warehouse, csv_from_table(read_table(spark, data_dir, "binding_files"))
    )
    retry_rejected_files(warehouse, run_id)
    return build_retry_report(warehouse)
