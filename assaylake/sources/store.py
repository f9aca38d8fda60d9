"""The table storage interface used by jobs, backed by either a directory or a database."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from assaylake.session import run_concurrently


@dataclass(frozen=True)
class WriteResult:
    """The destination and row count of a table write."""

    table_name: str
    path: str
    row_count: int


class TableStore(Protocol):
    """A store of named tables that can be read and fully overwritten."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""

    def snapshot(self, name: str) -> DataFrame:
        """Return a snapshot of a table that is cheap to scan repeatedly."""

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> WriteResult:
        """Overwrite a table's data and schema with `df`.

        `partition_by` names the partition column, for stores that support directory partitioning.
        """

    def prepare(self, name: str, df: DataFrame) -> Callable[[], WriteResult]:
        """Stage `df` in full without modifying the table, and return a callback that commits the overwrite."""


def replace_tables(
    store: TableStore, tables: Mapping[str, DataFrame]
) -> list[WriteResult]:
    """Stage several tables concurrently, and commit the overwrites only after all are staged."""
    commit_callbacks = run_concurrently(
        store.spark, *(partial(store.prepare, name, df) for name, df in tables.items())
    )
    return run_concurrently(store.spark, *commit_callbacks)


def snapshot_tables(store: TableStore, names: Sequence[str]) -> dict[str, DataFrame]:
    """Snapshot several tables concurrently, and return the snapshots keyed by table name."""
    return dict(
        zip(
            names,
            run_concurrently(
                store.spark, *(partial(store.snapshot, name) for name in names)
            ),
        )
    )
