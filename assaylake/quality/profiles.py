"""Profile deliveries to detect schema or data drift before it breaks a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.schemas import NESTED_METRICS
from assaylake.sources.csv_files import CsvFiles, csv_from_table
from assaylake.sources.json_files import count_record_fields
from assaylake.sources.tables import read_table

# Ordered from narrowest to widest. A column takes the widest type of any of its values.
CSV_TYPES = ["bigint", "double", "string"]


def infer_csv_types(csv: CsvFiles) -> DataFrame:
    """Infer each column's type across all files, and count its non-numeric values and the files containing them."""
    value = F.col("value")
    max_type_rank = F.max("width")
    type_rank = (
        F.when(value.rlike(INTEGER_PATTERN), CSV_TYPES.index("bigint"))
        .when(value.rlike(DECIMAL_PATTERN), CSV_TYPES.index("double"))
        .when(value.isNotNull(), CSV_TYPES.index("string"))
    )
    cells = csv.cells().select("file_id", "column_name", type_rank.alias("width"))
    headers = csv.files.select("file_id", F.explode("header").alias("column_name"))
    per_file = (
        union_all([cells, headers])
        .groupBy("file_id", "column_name")
        .agg(
            F.count("width").alias("n_values"),
            F.count_if(F.col("width") == CSV_TYPES.index("string")).alias("n_text"),
            max_type_rank.alias("width"),
        )
    )
    return per_file.groupBy("column_name").agg(
        F.count("*").alias("n_files"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_text").alias("n_not_numeric"),
        F.count_if(F.col("n_text") > 0).alias("n_files_not_numeric"),
        F.coalesce(F.get(F.lit(CSV_TYPES), max_type_rank), F.lit("string")).alias(
            "inferred_type"
        ),
    )


def profile_json_fields(documents: DataFrame) -> DataFrame:
    """Return the record count, file count and first-seen time per field and JSON type, including nested metrics."""
    field_name = F.concat_ws(
        ".", F.when(F.col("in_metrics"), NESTED_METRICS), "member"
    ).alias("field_name")
    per_file = count_record_fields(documents).groupBy(
        field_name, "json_type", "file_id", "delivered_at"
    )
    return (
        per_file.agg(F.sum("n_records").alias("count"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("n_files"),
            F.min("delivered_at").alias("first_seen"),
        )
    )


def profile_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count rows, nulls, exact distinct values and occurrences of the most frequent value per table and column."""
    return union_all(
        _profile_table(df, columns).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile all `columns` in a single scan, using one grouping set per column to count values."""
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("n")
    )
    n_rows = F.coalesce(F.expr(f"sum(n) div {len(columns)}"), F.lit(0))

    def build_column_stats(name: str) -> Column:
        frequency = F.when(F.col(name).isNotNull(), F.col("n"))
        return F.struct(
            F.lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - F.coalesce(F.sum(frequency), F.lit(0))).alias("n_null"),
            F.count(name).alias("n_distinct"),
            F.coalesce(F.max(frequency), F.lit(0)).alias("top_count"),
        )

    return value_counts.agg(
        F.array(*map(build_column_stats, columns)).alias("profiles")
    ).select(F.inline("profiles"))


@job
def binding_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type across all deliveries and count its non-numeric values."""
    return infer_csv_types(csv_from_table(read_table(spark, data_dir, "binding_files")))


@job
def protein_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type seen in delivered protein records."""
    return profile_json_fields(read_table(spark, data_dir, "protein_files"))


@job
def in_vivo_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement column in both the new delivery and the staged table."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("in_vivo_measurements", "in_vivo_delivery")
    }
    return profile_columns(tables, schemas.MEASUREMENT_SCHEMA.names)
