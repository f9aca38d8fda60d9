"""File-level and table-level validation that runs before any data is loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructType,
    TimestampType,
)

from assaylake import schemas
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.sources.csv_files import csv_from_table
from assaylake.sources.deliveries import ACCEPTED, UNREADABLE
from assaylake.sources.json_files import validate_documents
from assaylake.sources.tables import read_with_file_schema, read_table

# Maps each rejection status to the exception type and message raised during a load.
REJECTION_ERRORS = {
    UNREADABLE: (
        ValueError,
        "cannot be read, because Spark skips names that start with an underscore",
    ),
    "no_data": (ValueError, "contains no data"),
    "no_rows": (ValueError, "is empty below its header"),
    "missing_columns": (ValueError, "lacks required columns"),
    "invalid_json": (ValueError, "is not valid JSON"),
    "missing_key": (KeyError, "has no 'proteins' member"),
    "empty": (ValueError, "has an empty 'proteins' member"),
    "missing_metrics": (KeyError, f"has records without '{schemas.NESTED_METRICS}'"),
}

# Columns that downstream consumers require in each table.
EXPECTED_COLUMNS = {
    "in_vivo_delivery": schemas.MEASUREMENT_SCHEMA.names,
    "in_vivo_measurements": schemas.MEASUREMENT_SCHEMA.names,
    "protein_binding": ["protein_id", "target", "kd_nm"],
}


def build_rejection_error(file_name: str, status: str) -> Exception:
    error_type, message = REJECTION_ERRORS[status]
    return error_type(f"{file_name} {message}")


def require_columns(
    df: DataFrame, expected: Sequence[str] = (), name: str = "The table"
) -> None:
    """Raise `ValueError` if `df` is empty or is missing an expected column. Extra columns are allowed."""
    if df.isEmpty():
        raise ValueError(f"{name} is empty")
    if missing := _format_missing_names(expected, df.columns):
        raise ValueError(f"{name} lacks the columns {missing}")


def conform_to_schema(
    df: DataFrame, schema: StructType, name: str = "The delivery"
) -> DataFrame:
    """Cast and reorder the columns of `df` to match `schema`, keeping extra columns last. `df` may be empty.

    Raises `ValueError` if a column is missing or cannot be upcast to its declared type.
    Merging such a column as nulls would overwrite existing values.
    """
    actual = df.schema
    if missing := _format_missing_names(schema.names, actual.names):
        raise ValueError(f"{name} lacks the columns {missing}")
    if mismatched := [
        field.name
        for field in schema
        if not _can_upcast(actual[field.name].dataType, field.dataType)
    ]:
        raise ValueError(
            f"{name} has the wrong type in the columns {','.join(mismatched)}"
        )
    return df.to(
        schemas.struct_of(
            schema, [field for field in actual if field.name not in schema.names]
        )
    )


def _can_upcast(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        field_types = {field.name.lower(): field.dataType for field in source_type}
        return all(
            _can_upcast(field_types.get(field.name.lower()), field.dataType)
            for field in target_type
        )
    compatible_types = {
        schemas.WHOLE: IntegralType,
        schemas.NUMBER: NumericType,
        schemas.TIME: TimestampType,
    }
    return source_type == target_type or isinstance(
        source_type, compatible_types.get(target_type, ())
    )


def validate_tables(
    tables: Mapping[str, DataFrame],
    expected: Mapping[str, Sequence[str]],
    strict: bool = False,
) -> DataFrame:
    """Return one row per table with its status, row count, and missing and extra columns.

    The status is `empty`, `missing_columns` or `ok`. In `strict` mode, a failed check raises `ValueError` instead.
    """
    results = []
    for name, df in tables.items():
        if strict:
            require_columns(df, expected[name], name)
        missing = _format_missing_names(expected[name], df.columns)
        status = F.when(F.count("*") == 0, "empty").otherwise(
            "missing_columns" if missing else ACCEPTED
        )
        results.append(
            df.agg(
                F.lit(name).alias("table_name"),
                status.alias("status"),
                F.count("*").alias("n_rows"),
                F.lit(missing).alias("missing_columns"),
                F.lit(_format_missing_names(df.columns, expected[name])).alias(
                    "extra_columns"
                ),
            )
        )
    return union_all(results)


def _format_missing_names(names: Sequence[str], available: Sequence[str]) -> str:
    return ",".join(sorted(name for name in set(names) if name not in available))


@job
def validate_binding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each delivered CSV file: no data, no rows, missing columns or ok."""
    validated = csv_from_table(read_table(spark, data_dir, "binding_files")).judged(
        schemas.EXPERIMENT_SCHEMA.names
    )
    return validated.select("file_id", "status", "n_rows", "missing_columns")


@job
def validate_protein_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each delivered JSON file: invalid, missing key, empty, missing metrics or ok."""
    validated = validate_documents(read_table(spark, data_dir, "protein_files"))
    return validated.select("file_id", "status", "n_records", "n_without_metrics")


@job
def validate_table_schemas(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that tables are non-empty and have the columns that downstream consumers require."""
    tables = {
        name: read_with_file_schema(spark, data_dir, name) for name in EXPECTED_COLUMNS
    }
    return validate_tables(tables, EXPECTED_COLUMNS, strict)
