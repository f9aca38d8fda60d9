"""Reconcile delivered files by reporting which were accepted, rejected or duplicated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.operators.joins import skew_safe_join
from assaylake.sources.csv_files import CsvFiles, csv_from_table
from assaylake.sources.deliveries import FILE_COLUMNS
from assaylake.sources.json_files import validate_documents
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table, read_tables

SOURCES = ("binding_files", "protein_files")


def summarize_daily_intake(csv: CsvFiles, documents: DataFrame) -> DataFrame:
    """Count files and records per source, delivery day and validation status.

    Record counts with status `ok` sum to the number a load writes, so the two can be reconciled. A record
    is a CSV data line or an element of `proteins`; an unparseable document has no records.
    """
    validated = (
        csv.judged(schemas.EXPERIMENT_SCHEMA.names).withColumnRenamed(
            "n_rows", "n_records"
        ),
        validate_documents(documents),
    )
    day = F.col("delivered_at").cast("date").alias("delivery_day")
    file_statuses = union_all(
        files.select(F.lit(source).alias("source"), day, "status", "n_records")
        for source, files in zip(SOURCES, validated)
    )
    return file_statuses.groupBy("source", "delivery_day", "status").agg(
        F.count("*").alias("n_files"), F.sum("n_records").alias("n_records")
    )


def find_duplicate_files(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-empty files that duplicate earlier content from the same source, with the original file's ID.

    Loads do not deduplicate files, so these would be double-counted. Content is hashed to avoid shuffling it.
    """
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    files = union_all(
        df.filter(F.col("content") != "").select(
            F.lit(source).alias("source"), *FILE_COLUMNS, digest
        )
        for source, df in deliveries.items()
    )
    files = materialize(files).frame
    originals = (
        files.groupBy("source", "digest")
        .agg(
            F.min(F.struct("delivered_at", "file_id", "file_name")).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
    )
    return (
        skew_safe_join(files, originals, ["source", "digest"])
        .filter(F.col("file_id") != F.col("first.file_id"))
        .select(
            "source",
            "file_id",
            "file_name",
            F.col("first.file_id").alias("original_id"),
            (F.col("file_name") != F.col("first.file_name")).alias("renamed"),
        )
    )


@job
def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all delivered files and records by day and validation status."""
    binding_files, protein_files = read_tables(spark, data_dir, *SOURCES)
    return summarize_daily_intake(csv_from_table(binding_files), protein_files)


@job
def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files with duplicate content that a load would double-count."""
    return find_duplicate_files(
        {source: read_table(spark, data_dir, source) for source in SOURCES}
    )
