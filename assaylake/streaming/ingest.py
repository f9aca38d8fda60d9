"""Streaming ingestion of deliveries. These jobs are stateless and need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake import schemas
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import exceeds, is_unusable
from assaylake.jobs import job
from assaylake.operators.lineage import tag_run
from assaylake.schemas import AD_HOC_RUN_ID, CLEANING_THRESHOLD, CONCENTRATION
from assaylake.sources.csv_files import csv_from_table
from assaylake.sources.deliveries import is_accepted, get_rejected_files
from assaylake.sources.warehouse import Warehouse, open_output_warehouse
from assaylake.streaming.plumbing import read_table_stream, await_all, start_append

SOUND_MEASUREMENTS = "live_in_vivo_measurements"
QUARANTINE = "live_in_vivo_quarantine"
CLEANED_BINDING = "live_cleaned_protein_binding"
REJECTED_FILES = "live_rejected_binding_files"


def start_measurement_ingest(
    measurements: DataFrame,
    warehouse: Warehouse,
    run_id: int,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append valid measurements to one table, and invalid ones to a quarantine table with a rejection `reason`."""
    reason = (
        F.when(~all_not_null("protein_id", "mouse_id", "tissue"), "missing_key")
        .when(F.col("timepoint").isNull() | (F.col("timepoint") < 0), "bad_timepoint")
        .when(is_unusable(CONCENTRATION), "bad_concentration")
    )
    tagged_df = tag_run(measurements, run_id)
    return [
        start_append(
            tagged_df.filter(reason.isNull()),
            warehouse,
            SOUND_MEASUREMENTS,
            trigger_interval,
        ),
        start_append(
            tagged_df.withColumn("reason", reason).filter(all_not_null("reason")),
            warehouse,
            QUARANTINE,
            trigger_interval,
        ),
    ]


def start_binding_cleaning(
    files: DataFrame,
    warehouse: Warehouse,
    threshold: float = CLEANING_THRESHOLD,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append experiments with affinity above `threshold` from accepted CSV files, and record rejected files separately."""
    csv = csv_from_table(files)
    validated_files = csv.judged(schemas.EXPERIMENT_SCHEMA.names)
    column_names = ("protein_id", "experiment_date", "affinity", "batch")
    record_schema = schemas.struct_of(
        [schemas.EXPERIMENT_SCHEMA[name] for name in column_names]
    )
    experiments = csv.records(
        validated_files.filter(is_accepted()), record_schema
    ).select("file_id", "row_no", "record.*")
    return [
        start_append(
            experiments.filter(exceeds("affinity", threshold)),
            warehouse,
            CLEANED_BINDING,
            trigger_interval,
        ),
        start_append(
            get_rejected_files(validated_files),
            warehouse,
            REJECTED_FILES,
            trigger_interval,
        ),
    ]


@job
def stream_ingest_in_vivo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int = AD_HOC_RUN_ID,
) -> DataFrame:
    """Ingest new measurements, quarantine the invalid ones, and return the table of valid rows."""
    warehouse = open_output_warehouse(spark, output_dir)
    await_all(
        *start_measurement_ingest(
            read_table_stream(spark, data_dir, "in_vivo_delivery"), warehouse, run_id
        )
    )
    return warehouse.read(SOUND_MEASUREMENTS)


@job
def stream_clean_binding_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse new CSV files, and return the table of experiments that pass the affinity threshold."""
    warehouse = open_output_warehouse(spark, output_dir)
    await_all(
        *start_binding_cleaning(
            read_table_stream(spark, data_dir, "binding_files"), warehouse
        )
    )
    return warehouse.read(CLEANED_BINDING)
