"""Track rejected files until a later delivery with the same file name is accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.jobs import job
from assaylake.operators.joins import skew_safe_join
from assaylake.sources.deliveries import FILE_COLUMNS, is_accepted, get_rejected_files
from assaylake.sources.json_files import validate_documents
from assaylake.sources.scratch import materialize
from assaylake.sources.store import TableStore
from assaylake.sources.tables import read_table
from assaylake.sources.warehouse import open_output_warehouse

RETRY_FOLDER = "retry_protein_files"


def track_retries(
    store: TableStore, validated_files: DataFrame, folder: str = RETRY_FOLDER
) -> DataFrame:
    """Refresh the retry `folder` from validated JSON or CSV files, and return one row per file name ever rejected.

    A file name is `waiting` if its latest delivery was rejected. The retry folder holds exactly those
    deliveries, with their content and rejection reason. Otherwise it is `recovered`, and `recovered_by`
    identifies the first delivery after its last rejection.
    """
    rejected_content = F.when(~is_accepted(), F.col("content")).alias("content")
    attempts = materialize(
        validated_files.select(*FILE_COLUMNS, "status", rejected_content)
    ).frame
    delivery_order = F.struct("delivered_at", "file_id")
    rejection_summary = (
        attempts.groupBy("file_name")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~is_accepted()).alias("n_rejected"),
            F.max(F.when(~is_accepted(), delivery_order)).alias("last_rejected"),
            F.max(delivery_order).alias("last"),
        )
        .filter(F.col("n_rejected") > 0)
    )

    pending_ids = rejection_summary.filter(
        F.col("last") == F.col("last_rejected")
    ).select("last.file_id")
    store.replace(
        folder, get_rejected_files(attempts).join(pending_ids, "file_id", "left_semi")
    )

    next_attempt = F.min(
        F.when(delivery_order > F.col("last_rejected"), delivery_order)
    )
    return (
        skew_safe_join(attempts, rejection_summary, ["file_name"])
        .groupBy(
            "file_name",
            "n_attempts",
            "n_rejected",
            F.col("last_rejected.file_id").alias("last_rejected_id"),
        )
        .agg(next_attempt["file_id"].alias("recovered_by"))
        .withColumn(
            "state",
            F.when(F.col("recovered_by").isNull(), "waiting").otherwise("recovered"),
        )
    )


@job
def retry_rejected_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a retry folder of rejected JSON files and report which were successfully redelivered."""
    validated_files = validate_documents(read_table(spark, data_dir, "protein_files"))
    return track_retries(open_output_warehouse(spark, output_dir), validated_files)
