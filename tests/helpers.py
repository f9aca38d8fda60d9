"""Helpers for building small test tables and comparing results."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from assaylake import schemas
from assaylake.jobs import Job

NAN, INF = math.nan, math.inf
BINDING_HEADER = ",".join(schemas.EXPERIMENT_SCHEMA.names)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    )


def frame(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all known tables to `data_dir` as Parquet and return its path. Tables not provided are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reading(value=1.0, **changes) -> dict:
    """Build a valid in vivo measurement row, overriding its defaults with `changes`."""
    row = {
        "molecule": "P1-TOX",
        "mouse_id": "M1",
        "date": "03/02/2026",
        "tissue": "liver",
        "timepoint": 24,
        "protein_id": "P1",
        "payload": "TOX",
        "concentration_ug_ml": value,
        "run_id": 1,
    }
    return row | changes


def make_delivered_files(*contents: str, names=None) -> list[dict]:
    """Build delivered file records with sequential ids starting at 1 and timestamps one hour apart."""
    return [
        {
            "file_id": file_id,
            "file_name": names[file_id - 1] if names else f"file_{file_id}",
            "delivered_at": datetime(2026, 3, 1) + timedelta(hours=file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents, start=1)
    ]


def query(
    data_dir: str, sql: str, tables=tuple(schemas.TABLE_SCHEMAS)
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan used when `df` was last collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return executed_plan(df)


class JobResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plan: str


def run_jobs_concurrently(
    spark, jobs: dict[str, Job], data_dir: str
) -> dict[str, Future[JobResult]]:
    """Run jobs concurrently on one session, which is faster and checks that they do not interfere with each other."""

    def run_job(job: Job) -> JobResult:
        result = job(spark, data_dir)
        return JobResult(result.columns, result.collect(), executed_plan(result))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
