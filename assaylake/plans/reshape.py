"""Rebuild the analytical tables from the staged rows of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.operators.lineage import filter_by_run
from assaylake.plans.runs import REGISTRY, latest_run
from assaylake.sources.scratch import materialize
from assaylake.sources.store import TableStore, WriteResult, replace_tables
from assaylake.sources.tables import read_table, read_tables
from assaylake.sources.warehouse import open_output_warehouse
from assaylake.summaries.analytical import (
    build_protein_master,
    study_cells,
    summarize_pk,
    summarize_tissue_exposure,
)

RESHAPE_INPUTS = (
    "protein_info",
    "protein_developability_metrics",
    "in_vivo_measurements",
)

# The column of each analytical table whose sum can be reconciled with the staged rows.
CONTROL_COLUMNS = {
    "pk_summary": "n_observations",
    "protein_master": "n_mice_tested",
    "tissue_exposure_summary": "n_mice",
}


def reshape(
    store: TableStore,
    run_id: int,
    catalog: DataFrame,
    metrics: DataFrame,
    measurements: DataFrame,
) -> list[WriteResult]:
    """Overwrite the three analytical tables with summaries of the rows staged by run `run_id`."""
    catalog, metrics, measurements = (
        filter_by_run(df, run_id) for df in (catalog, metrics, measurements)
    )
    with materialize(study_cells(measurements)) as cells:
        tables = {
            "pk_summary": summarize_pk(measurements, run_id, cells),
            "protein_master": build_protein_master(
                catalog, metrics, measurements, run_id, cells
            ),
            "tissue_exposure_summary": summarize_tissue_exposure(
                measurements, run_id, cells=cells
            ),
        }
        return replace_tables(store, tables)


def compute_control_totals(store: TableStore, run_id: int) -> DataFrame:
    """Read each analytical table back from the store and return its row count and control total."""
    return union_all(
        store.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(run_id).cast("long").alias("run_id"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(column), F.lit(0)).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


@job
def reshape_latest_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three analytical tables from the latest run, and return their control totals."""
    warehouse = open_output_warehouse(spark, output_dir)
    run_id, _ = latest_run(read_table(spark, data_dir, REGISTRY))
    reshape(warehouse, run_id, *read_tables(spark, data_dir, *RESHAPE_INPUTS))
    return compute_control_totals(warehouse, run_id)
