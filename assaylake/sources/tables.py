"""Readers for the laboratory's Parquet tables in a data directory.

A data directory holds each table as `<name>.parquet`, either a file or a directory of files. A
warehouse root is also accepted, so every report can run on the tables that a load has written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaylake import schemas
from assaylake.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


@contextmanager
def plain_read_errors(path: str) -> Iterator[None]:
    """Translate Spark errors into `FileNotFoundError` for a missing input and `ValueError` for one with no data files."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Input not found: {path}") from error
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise ValueError(f"Input is empty: {path}") from error
        raise


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files. If `schema` is omitted, it is inferred so that the actual columns can be validated."""
    with plain_read_errors(path):
        return spark.read.load(str(path), "parquet", schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema, so no data file is opened until an action runs."""
    table = Warehouse(spark, data_dir).table(name)
    return (
        table.read()
        if table.exists
        else read_parquet(
            spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
        )
    )


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the actual schema of its files. A declared schema would fill missing columns with nulls."""
    table = Warehouse(spark, data_dir).table(name)
    return (
        table.read()
        if table.exists
        else read_parquet(spark, table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def bootstrap_table(warehouse: Warehouse, data_dir: str, name: str) -> None:
    """Start a warehouse table from the data folder's table of that name, unless it already exists."""
    target_table = warehouse.table(name)
    if target_table.exists:
        return
    source_table = Warehouse(warehouse.spark, data_dir).table(name)
    if source_table.exists:
        target_table.replace(source_table.read())
    else:
        target_table.link(
            table_path(data_dir, name),
            read_parquet(warehouse.spark, table_path(data_dir, name)).schema,
        )
