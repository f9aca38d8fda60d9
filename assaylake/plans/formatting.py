"""Post-processing: staged tables keep raw source values; formatted tables have parsed types and normalized values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.buffers import buffer_name, extract_buffer_ph
from assaylake.functions.dates import (
    parse_iso_date,
    parse_long_us_date,
    parse_short_us_date,
)
from assaylake.functions.numbers import is_non_negative
from assaylake.functions.properties import kinetic_affinity
from assaylake.functions.text import (
    empty_to_null,
    normalize_id,
    normalize_tissue,
    trim_padding,
)
from assaylake.jobs import job
from assaylake.schemas import CONCENTRATION
from assaylake.sources.store import TableStore, WriteResult, replace_tables
from assaylake.sources.tables import read_table
from assaylake.sources.warehouse import open_output_warehouse

FORMATTED_BINDING = "formatted_protein_binding"
FORMATTED_MEASUREMENTS = "formatted_in_vivo_measurements"


def format_experiments(experiments: DataFrame) -> DataFrame:
    """Return binding rows with a parsed date, the buffer name and pH, and the KD derived from the two rate constants."""
    date = F.col("experiment_date")
    return experiments.select(
        "run_id",
        "index",
        empty_to_null(normalize_id("protein_id")).alias("protein_id"),
        F.coalesce(parse_short_us_date(date), parse_iso_date(date)).alias(
            "experiment_day"
        ),
        buffer_name("buffer_conditions").alias("buffer_name"),
        extract_buffer_ph("buffer_conditions").alias("ph"),
        "affinity",
        kinetic_affinity().alias("kd_nm"),
    )


def format_measurements(measurements: DataFrame) -> DataFrame:
    """Normalize ids and tissue names, parse the date, and replace sentinel values with null."""
    normalized_ids = {
        name: empty_to_null(F.upper(trim_padding(name)))
        for name in ("molecule", "mouse_id", "protein_id", "payload")
    }
    date = F.col("date")
    formatted = measurements.withColumn("date", trim_padding(date)).withColumns(
        {
            **normalized_ids,
            "date": F.coalesce(parse_long_us_date(date), parse_iso_date(date)),
            "tissue": empty_to_null(normalize_tissue("tissue")),
            "timepoint": F.when(F.col("timepoint") >= 0, F.col("timepoint")),
            CONCENTRATION: F.when(is_non_negative(CONCENTRATION), F.col(CONCENTRATION)),
        }
    )
    return formatted.withColumnRenamed("date", "sample_date")


def format_tables(store: TableStore) -> list[WriteResult]:
    """Rebuild both formatted tables from the staged tables in the same store."""
    tables = {
        FORMATTED_BINDING: format_experiments(store.read("protein_binding")),
        FORMATTED_MEASUREMENTS: format_measurements(store.read("in_vivo_measurements")),
    }
    return replace_tables(store, tables)


@job
def format_binding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format the staged binding rows, then write and return the result."""
    warehouse = open_output_warehouse(spark, output_dir)
    formatted = format_experiments(read_table(spark, data_dir, "protein_binding"))
    return warehouse.read(warehouse.replace(FORMATTED_BINDING, formatted).table_name)


@job
def format_in_vivo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format the staged measurements, then write and return the result."""
    warehouse = open_output_warehouse(spark, output_dir)
    formatted = format_measurements(read_table(spark, data_dir, "in_vivo_measurements"))
    return warehouse.read(
        warehouse.replace(FORMATTED_MEASUREMENTS, formatted).table_name
    )
