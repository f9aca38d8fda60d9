"""Versioned Parquet tables that stay readable while they are overwritten.

Spark's `overwrite` mode deletes the old files before writing the new ones, so a failed job loses
the table and a job cannot read the table it overwrites. Here every write goes to a new directory
and becomes visible only once a numbered version manifest references it:

    <root>/<table>/load=<token>/[<column>=<value>/]part-*.parquet
    <root>/<table>/_versions/00000001.json

Files are never modified or deleted. `Table.superseded_folders` lists cleanup candidates for a retention job.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.sources.locations import Location, format_entry_name
from assaylake.sources.scratch import new_scratch_folder
from assaylake.sources.store import WriteResult

log = logging.getLogger(__name__)

LOAD = "load"


class Table:
    """A table pinned to the version at which it was opened or last written through this object.

    Writes use optimistic concurrency control: they raise `FileExistsError` if another writer has
    committed in the meantime, so a read-modify-write cannot cause a lost update.
    """

    def __init__(self, folder: Location, name: str):
        self.folder = folder
        self.name = name
        self._versions = folder / "_versions"
        self._number = self._versions.last_number()
        self._current = {"folders": [], "labels": {}}
        if self.exists:
            self._current = self._versions.read_note(format_entry_name(self._number))

    @property
    def exists(self) -> bool:
        return self._number > 0

    @property
    def labels(self) -> dict[str, Any]:
        """Small metadata values committed with the data, such as the deliveries it includes."""
        return dict(self._current["labels"])

    @property
    def partition_by(self) -> str | None:
        return self._current.get("partition_by")

    @property
    def paths(self) -> list[str]:
        """The data paths of the current version."""
        data_dirs = self._current["folders"]
        return [
            (self.folder / name).path if name.startswith(f"{LOAD}=") else name
            for name in data_dirs
        ]

    def read(self) -> DataFrame:
        """Read the current version. Filters on the partition column benefit from partition pruning."""
        if not self.exists:
            raise FileNotFoundError(f"No table at {self.folder.path}")
        schema = StructType.fromJson(self._current["schema"])
        reader = self.folder.spark.read.schema(schema)
        if self.partition_by:
            return (
                reader.option("basePath", self.folder.path)
                .parquet(*self.paths)
                .select(*schema.names)
            )
        return reader.parquet(*self.paths)

    def link(self, path: str, schema: StructType) -> None:
        """Register existing Parquet files as the table's data, without copying or ever modifying them."""
        self._publish(
            [Location(self.folder.spark, path).absolute()], schema, None, None
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        labels: Mapping | None = None,
    ) -> WriteResult:
        """Overwrite the table with `df`, optionally partitioned by a column."""
        return self.prepare(df, partition_by, labels)()

    def prepare(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        labels: Mapping | None = None,
    ) -> Callable[[], WriteResult]:
        """Stage the data files for `replace`, and return a callback that commits them."""
        load_dir = _new_load_partition()
        result = self._write(df, load_dir, partition_by)
        data_dirs = (
            self._partitions_in(load_dir, partition_by) if partition_by else [load_dir]
        )

        def commit() -> WriteResult:
            self._publish(data_dirs, df.schema, partition_by, labels)
            return result

        return commit

    def append(self, df: DataFrame, labels: Mapping | None = None) -> WriteResult:
        """Append `df` to an unpartitioned table."""
        schema = self._schema_with(df, None)
        load_dir = _new_load_partition()
        result = self._write(df, load_dir)
        self._publish([*self._current["folders"], load_dir], schema, None, labels)
        return result

    def replace_partition(
        self,
        df: DataFrame,
        column: str,
        value: int | str,
        labels: Mapping | None = None,
    ) -> WriteResult:
        """Overwrite the partition where `column` equals `value` with `df`, whose rows must all have that value.

        Other partitions keep their files. An empty `df` leaves the partition empty.
        """
        schema = self._schema_with(df, column)
        partition_dir = f"{_new_load_partition()}/{column}={value}"
        result = self._write(df.drop(column), partition_dir)
        self._publish(
            [*self._partitions_but(column, [value]), partition_dir],
            schema,
            column,
            labels,
        )
        return result

    def replace_partitions(
        self, df: DataFrame, column: str, values: Collection[int]
    ) -> WriteResult:
        """Like `replace_partition`, but overwrite the partitions for several `values` in one atomic commit."""
        schema = self._schema_with(df, column)
        load_dir = _new_load_partition()
        result = self._write(df, load_dir, column)
        data_dirs = self._partitions_but(column, values) + self._partitions_in(
            load_dir, column
        )
        self._publish(data_dirs, schema, column, None)
        return result

    def superseded_folders(self) -> list[str]:
        """List directories from earlier, failed or in-progress writes that the current version does not reference."""
        current_dirs = set(self._current["folders"])
        active_loads = {name.partition("/")[0] for name in current_dirs}
        all_loads = {
            name for name in self.folder.names() if name.startswith(f"{LOAD}=")
        }
        partitioned_loads = (all_loads & active_loads) - current_dirs
        partition_dirs = {
            name
            for load_dir in partitioned_loads
            for name in self._partitions_in(load_dir, self.partition_by)
        }
        return [
            (self.folder / name).path
            for name in sorted(
                (all_loads - active_loads) | (partition_dirs - current_dirs)
            )
        ]

    def _partitions_in(self, load_dir: str, column: str) -> list[str]:
        return [
            f"{load_dir}/{name}"
            for name in (self.folder / load_dir).names()
            if name.startswith(f"{column}=")
        ]

    def _partitions_but(self, column: str, values: Collection[int | str]) -> list[str]:
        excluded_suffixes = tuple(f"/{column}={value}" for value in values)
        return [
            name
            for name in self._current["folders"]
            if not name.endswith(excluded_suffixes)
        ]

    def _schema_with(self, df: DataFrame, partition_by: str | None) -> StructType:
        """Merge the schemas of the table and `df`, raising `ValueError` on a type or partitioning mismatch."""
        if not self.exists:
            return df.schema
        if self.partition_by != partition_by:
            raise ValueError(
                f"{self.name} is partitioned by {self.partition_by}, not by {partition_by}"
            )
        fields = {
            field.name.lower(): field
            for field in StructType.fromJson(self._current["schema"])
        }
        for new_field in df.schema:
            types = [
                field.dataType.simpleString()
                for field in (
                    fields.setdefault(new_field.name.lower(), new_field),
                    new_field,
                )
            ]
            if types[0] != types[1]:
                raise ValueError(
                    f"{self.name} holds {new_field.name} as {types[0]}, not as {types[1]}"
                )
        return StructType(list(fields.values()))

    def _write(
        self, df: DataFrame, subdir: str, partition_by: str | None = None
    ) -> WriteResult:
        path = (self.folder / subdir).path
        observation = Observation()
        df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            path, partitionBy=partition_by
        )
        result = WriteResult(self.name, path, observation.get["n_rows"])
        log.info("Wrote %d rows of %s to %s", result.row_count, self.name, path)
        return result

    def _publish(
        self,
        data_dirs: list[str],
        schema: StructType,
        partition_by: str | None,
        labels: Mapping | None,
    ) -> None:
        manifest = {
            "folders": data_dirs,
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "labels": dict(labels or {}),
        }
        self._versions.write_note(format_entry_name(self._number + 1), manifest)
        self._number, self._current = self._number + 1, manifest


class Warehouse:
    """A directory of tables on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        if not self.root.hadoop_path.isAbsolute():
            self.root = Location(spark, self.root.absolute())

    def table(self, name: str) -> Table:
        return Table(self.root / name, name)

    def tables(self) -> list[Table]:
        """Return all tables, sorted by name."""
        return [table for table in map(self.table, self.root.names()) if table.exists]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def snapshot(self, name: str) -> DataFrame:
        return self.read(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> WriteResult:
        return self.table(name).replace(df, partition_by)

    def prepare(self, name: str, df: DataFrame) -> Callable[[], WriteResult]:
        return self.table(name).prepare(df)


def open_output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse at `output_dir`, or a new one in the shared checkpoint directory if none is given."""
    return Warehouse(spark, output_dir or new_scratch_folder(spark, "tables").path)


def _new_load_partition() -> str:
    return f"{LOAD}=x{uuid.uuid4().hex[:16]}"
