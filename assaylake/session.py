"""SparkSession creation, configuration and utilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates several hundred classes. Cache them all under one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These settings affect performance only, never results.
TUNING_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches use sort-based aggregation above this many groups per task. Tissues and payloads yield a few hundred.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A measurement takes about six bytes in Parquet, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
}

SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}

# A sort or hash table over this many measurements uses about 100 MB.
ROWS_PER_TASK = 500_000

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and `spark-submit` options override `SQL_DEFAULTS` and `TUNING_SETTINGS`."""
    builder = SparkSession.builder.appName("assaylake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(spark, SQL_DEFAULTS)
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply `TUNING_SETTINGS` and, in local mode, one shuffle partition per core. Keys already set are skipped."""
    _set_defaults(spark, TUNING_SETTINGS)
    if is_local(spark):
        _set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` that are not already set, for the duration of a short block.

    Session config is shared across threads, so a lock prevents one thread from unsetting a value another relies on.
    """
    with _SETTINGS_LOCK:
        applied_keys = _set_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like `temporary_settings`, but also override existing values and restore them on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count_for_rows(n_rows: int, min_tasks: int = 1) -> int:
    """Return the number of tasks needed for each to hold at most `ROWS_PER_TASK` rows in memory."""
    return max(min_tasks, math.ceil(n_rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    Waits for all jobs to finish before raising the first failure, so no writes are left in progress.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame of run metadata, using Arrow to avoid starting a Python worker."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)
