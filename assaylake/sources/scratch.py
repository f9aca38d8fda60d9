"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet. Unlike cached blocks, they survive executor
loss, and they give the optimizer accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assaylake.session import is_local, get_target_parallelism
from assaylake.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Results that the innermost active `tidy` call has materialized and not yet discarded, keyed by directory name.
_MATERIALIZED_RESULTS: ContextVar[dict[str, Materialized]] = ContextVar("stored")


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under `spark.checkpoint.dir` without creating the directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="assaylake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"assaylake-{purpose}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Materialized:
    """A materialized intermediate result, with the aggregates observed while writing it.

    As a context manager, it returns `frame` on entry and deletes its files on exit.
    """

    frame: DataFrame
    n_rows: int
    totals: dict[str, Any]
    _folder: Location

    def discard(self) -> None:
        """Delete the backing files early. `frame` must not be used afterwards."""
        _MATERIALIZED_RESULTS.get({}).pop(self._folder.name, None)
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def __enter__(self) -> DataFrame:
        return self.frame

    def __exit__(self, *_: object) -> None:
        self.discard()


def materialize(rows: DataFrame, **aggregates: Column) -> Materialized:
    """Truncate the lineage of `rows` by writing them to a scratch directory that is deleted on application exit.

    `aggregates` are computed over all rows. They are observed during the write, so they need no second pass.
    Every task reports a partial result, so use simple aggregates such as sum, min and max rather than large sketches.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_folder(spark, "step")
    observation = Observation()
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    rows.observe(observation, F.count("*").alias("n_rows"), *agg_exprs).write.parquet(
        scratch_dir.path
    )
    scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    metrics = observation.get
    materialized = Materialized(
        spark.read.schema(rows.schema).parquet(scratch_dir.path),
        metrics.pop("n_rows"),
        metrics,
        scratch_dir,
    )
    _MATERIALIZED_RESULTS.get({})[scratch_dir.name] = materialized
    return materialized


@contextmanager
def bucketed(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Yield a temporary copy of `rows` bucketed by `keys`, so that joins on those keys do not shuffle it again.

    Spark reads bucketing metadata only from the catalog, so a table is registered and dropped once it is resolved.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_folder(spark, "buckets")
    table_name = scratch_dir.name.replace("-", "_")
    n_buckets = min(
        get_target_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    try:
        writer = rows.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=scratch_dir.file_system.makeQualified(
                scratch_dir.hadoop_path
            ).toString(),
        )
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        yield bucketed_df
    finally:
        scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)


def tidy(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `function` to delete, on return, any intermediates it materialized that its result does not read."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        intermediates = {}
        token = _MATERIALIZED_RESULTS.set(intermediates)
        try:
            result = function(*args, **kwargs)
        finally:
            _MATERIALIZED_RESULTS.reset(token)
        input_paths = _input_files(result) if intermediates else ""
        for name, materialized in intermediates.items():
            if name in input_paths:
                _MATERIALIZED_RESULTS.get({})[name] = materialized
            else:
                materialized.discard()
        return result

    return wrapper


def _input_files(rows: DataFrame) -> str:
    """Return the input file paths of `rows`, fetched from the JVM as a single space-separated string."""
    return (
        getattr(rows.sparkSession._jvm, "scala.Predef")
        .genericWrapArray(rows._jdf.inputFiles())
        .mkString(" ")
    )
