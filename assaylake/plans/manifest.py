"""Run finalization: the manifest records the name, path and row count of each table a run wrote."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.jobs import job
from assaylake.operators.lineage import filter_by_run
from assaylake.plans.runs import REGISTRY, CodeVersion, latest_run
from assaylake.schemas import STAGED_TABLES, TEXT, WHOLE, struct_of
from assaylake.session import create_metadata_df, run_concurrently
from assaylake.sources.store import WriteResult, replace_tables
from assaylake.sources.tables import read_table
from assaylake.sources.warehouse import Warehouse, open_output_warehouse

MANIFEST = "run_manifest"
MANIFEST_SCHEMA = struct_of(
    table_name=TEXT,
    run_id=WHOLE,
    de_version=TEXT,
    git_commit_hash=TEXT,
    path=TEXT,
    row_count=WHOLE,
    n_left_out=WHOLE,
)


def write_manifest(
    warehouse: Warehouse,
    run_id: int,
    version: CodeVersion,
    tables: Sequence[WriteResult],
    excluded_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite one run's manifest partition and return its rows. Other runs are unaffected."""
    excluded_counts = excluded_counts or {}
    entries = (
        (
            table.table_name,
            run_id,
            *astuple(version),
            table.path,
            table.row_count,
            excluded_counts.get(table.table_name, 0),
        )
        for table in tables
    )
    manifest = warehouse.table(MANIFEST)
    manifest.replace_partition(
        create_metadata_df(warehouse.spark, entries, MANIFEST_SCHEMA), "run_id", run_id
    )
    return filter_by_run(manifest.read(), run_id)


def publish_run(
    warehouse: Warehouse,
    run_id: int,
    version: CodeVersion,
    staged_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Publish `staged_tables` filtered to this run, then write the manifest once all writes have completed."""
    write_results, *excluded_counts = run_concurrently(
        warehouse.spark,
        lambda: replace_tables(
            warehouse,
            {name: filter_by_run(df, run_id) for name, df in staged_tables.items()},
        ),
        *(
            df.filter(~F.col("run_id").eqNullSafe(run_id)).count
            for df in staged_tables.values()
        ),
    )
    return write_manifest(
        warehouse,
        run_id,
        version,
        write_results,
        dict(zip(staged_tables, excluded_counts)),
    )


@job
def finalize_run_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest run's staged tables and return the manifest of their paths and row counts."""
    run_id, version = latest_run(read_table(spark, data_dir, REGISTRY))
    staged_tables = {name: read_table(spark, data_dir, name) for name in STAGED_TABLES}
    return publish_run(
        open_output_warehouse(spark, output_dir), run_id, version, staged_tables
    )
