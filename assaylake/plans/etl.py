"""The end-to-end ETL pipeline, from input files to the manifest, run in one call or step by step by an orchestrator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaylake.jobs import job
from assaylake.plans.cleaning import clean_table
from assaylake.plans.formatting import format_tables
from assaylake.plans.ingest import load_binding, load_measurements, load_proteins
from assaylake.plans.manifest import MANIFEST, write_manifest
from assaylake.plans.reshape import RESHAPE_INPUTS, reshape
from assaylake.plans.runs import OWN_VERSION, REGISTRY, CodeVersion, Run
from assaylake.quality.checks import DATA_CHECKS, run_all_checks
from assaylake.schemas import DELIVERED_FILE_SCHEMA, STAGED_TABLES
from assaylake.session import run_concurrently
from assaylake.sources.csv_files import CsvFiles, csv_from_folder, csv_from_table
from assaylake.sources.json_files import json_from_folder
from assaylake.sources.store import TableStore, WriteResult, snapshot_tables
from assaylake.sources.tables import bootstrap_table, read_parquet, table_path
from assaylake.sources.warehouse import Warehouse, open_output_warehouse

# The load steps are independent of each other, as are the steps that follow them.
LOAD_STEPS = ("load_binding", "load_proteins", "load_measurements")
TRANSFORM_STEPS = ("check", "reshape", "clean")
OPTIONAL_STEPS = ("format",)
STEPS = (*LOAD_STEPS, *TRANSFORM_STEPS, *OPTIONAL_STEPS)


@dataclass(frozen=True)
class InputSources:
    """Input paths and read options for a run. Each path is required only by the step that loads it.

    `binding` and `proteins` each point to a text file, a directory of them, or a `.parquet` table with one
    source file per row. `in_vivo` points to Parquet files. With `strict`, any rejected file fails its load step.
    """

    binding: str | None = None
    proteins: str | None = None
    in_vivo: str | None = None
    json_lines: bool = False
    multi_line_csv: bool = False
    strict: bool = False
    keep_new_columns: bool = False

    def binding_files(self, spark: SparkSession) -> CsvFiles:
        path = self._path("binding")
        if path.endswith(".parquet"):
            return csv_from_table(
                read_parquet(spark, path, DELIVERED_FILE_SCHEMA), self.multi_line_csv
            )
        return csv_from_folder(spark, path, self.multi_line_csv)

    def protein_files(self, spark: SparkSession) -> DataFrame:
        path = self._path("proteins")
        if path.endswith(".parquet"):
            return read_parquet(spark, path, DELIVERED_FILE_SCHEMA)
        return json_from_folder(spark, path, self.json_lines)

    def measurements(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self._path("in_vivo"))

    def _path(self, name: str) -> str:
        if getattr(self, name) is None:
            raise ValueError(f"No path was given for the {name} delivery")
        return str(getattr(self, name)).rstrip("/")


class EtlPipeline:
    """Executes the `STEPS` of one run. Steps share only the run's journal, so each can run in a separate process.

    Tables are stored in the run's warehouse, unless `tables` specifies another store such as a database.
    """

    def __init__(
        self,
        run: Run,
        deliveries: InputSources | None = None,
        tables: TableStore | None = None,
    ):
        self.run = run
        self.deliveries = deliveries or InputSources()
        self.store = tables or run.warehouse
        self.spark = run.warehouse.spark

    def announce(self) -> None:
        """Copy the run registry to the external store, if any, so that its users see a run as soon as it starts."""
        if self.store is not self.run.warehouse:
            self.store.replace(REGISTRY, self.run.warehouse.read(REGISTRY))

    def do(self, *steps: str) -> None:
        """Run `steps` concurrently, skipping those completed by an earlier attempt."""
        handlers = {
            "load_binding": self._load_binding,
            "load_proteins": self._load_proteins,
            "load_measurements": self._load_measurements,
            "check": self._check,
            "reshape": self._reshape,
            "clean": self._clean,
            "format": self._format,
        }
        if unknown := set(steps) - set(handlers):
            raise ValueError(f"There is no step {', '.join(sorted(unknown))}")
        if not set(steps) <= set(LOAD_STEPS):
            self._require(LOAD_STEPS)
        run_concurrently(
            self.spark,
            *(partial(self.run.step, name, handlers[name]) for name in steps),
        )

    def finalize(self) -> DataFrame:
        """Write and return the manifest, and close the run. All non-optional steps must have finished.

        The manifest is copied to the external store, if any. There, a registered run without a manifest is unfinished.
        """
        self._require((*LOAD_STEPS, *TRANSFORM_STEPS))
        write_results = (
            table
            for step in map(self.run.finished, STEPS)
            if step
            for table in step.tables
        )
        manifest_tables = [
            table for table in write_results if table.table_name != DATA_CHECKS
        ]
        manifest = write_manifest(
            self.run.warehouse, self.run.run_id, self.run.version, manifest_tables
        )
        if self.store is not self.run.warehouse:
            self.announce()
            self.store.replace(
                MANIFEST, self.run.warehouse.read(MANIFEST), partition_by="run_id"
            )
        self.run.close()
        return manifest

    def _require(self, steps: Sequence[str]) -> None:
        if unfinished := [name for name in steps if not self.run.finished(name)]:
            raise RuntimeError(
                f"Run {self.run.run_id} has not finished {', '.join(unfinished)}"
            )

    def _load_binding(self) -> list[WriteResult]:
        sources = self.deliveries
        files = sources.binding_files(self.spark)
        return load_binding(
            self.store, files, self.run.run_id, sources.strict, sources.keep_new_columns
        )

    def _load_proteins(self) -> list[WriteResult]:
        sources = self.deliveries
        files = sources.protein_files(self.spark)
        return load_proteins(
            self.store, files, self.run.run_id, sources.strict, sources.keep_new_columns
        )

    def _load_measurements(self) -> list[WriteResult]:
        return load_measurements(
            self.store, self.deliveries.measurements(self.spark), self.run.run_id
        )

    def _check(self) -> list[WriteResult]:
        check_results = run_all_checks(snapshot_tables(self.store, STAGED_TABLES))
        return [self.store.replace(DATA_CHECKS, check_results, partition_by="suite")]

    def _reshape(self) -> list[WriteResult]:
        return reshape(
            self.store,
            self.run.run_id,
            *snapshot_tables(self.store, RESHAPE_INPUTS).values(),
        )

    def _clean(self) -> list[WriteResult]:
        return [clean_table(self.store, "protein_binding", "affinity")]

    def _format(self) -> list[WriteResult]:
        return format_tables(self.store)


def run_etl(
    deliveries: InputSources,
    warehouse: Warehouse,
    version: CodeVersion,
    *,
    tables: TableStore | None = None,
    resume: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Load `deliveries` in a single run and return its manifest.

    The registry, journal and manifest are stored in `warehouse`. With `resume`, an interrupted run keeps
    its id and skips its completed steps. `also` lists the `OPTIONAL_STEPS` to include.
    """
    pipeline = EtlPipeline(Run.start(warehouse, version, resume), deliveries, tables)
    pipeline.announce()
    pipeline.do(*LOAD_STEPS)
    pipeline.do(*TRANSFORM_STEPS, *also)
    return pipeline.finalize()


@job
def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: CodeVersion = OWN_VERSION,
) -> DataFrame:
    """Run the full pipeline on the inputs in `data_dir` and return a summary of the tables written."""
    warehouse = open_output_warehouse(spark, output_dir)
    bootstrap_table(warehouse, data_dir, REGISTRY)
    input_paths = (
        table_path(data_dir, name)
        for name in ("binding_files", "protein_files", "in_vivo_delivery")
    )
    return run_etl(InputSources(*input_paths), warehouse, version).select(
        "run_id", "table_name", "path", "row_count"
    )
