"""Load source files with an inferred schema, so that schema evolution requires no code changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from assaylake.functions.text import quoted
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.operators.lineage import tag_run
from assaylake.plans.ingest import (
    REJECTED_BINDING_FILES,
    REJECTED_PROTEIN_FILES,
    protein_tables,
    store_parsed,
)
from assaylake.plans.parsing import parse_csv, parse_proteins
from assaylake.schemas import AD_HOC_RUN_ID, TEXT, get_source_name, struct_of
from assaylake.session import create_metadata_df, run_concurrently
from assaylake.sources.csv_files import CsvFiles, csv_from_table
from assaylake.sources.store import TableStore, WriteResult
from assaylake.sources.tables import read_tables
from assaylake.sources.warehouse import open_output_warehouse

MINIMAL_RECORD_SCHEMA = struct_of(developability_metrics=StructType())
RENAMED_COLUMNS = "renamed_columns"
RENAMED_COLUMNS_SCHEMA = struct_of(table_name=TEXT, delivered_as=TEXT, stored_as=TEXT)


def load_with_inferred_schema(
    store: TableStore, csv_files: CsvFiles, json_files: DataFrame, run_id: int
) -> list[WriteResult]:
    """Overwrite the binding, catalog and metrics tables together, using schemas inferred from the files.

    Files that yield no rows are quarantined with a rejection reason. Column renames are recorded in `RENAMED_COLUMNS`.
    """
    binding, proteins = run_concurrently(
        store.spark,
        lambda: parse_csv(csv_files, StructType(), keep_new_columns=True),
        lambda: parse_proteins(
            json_files, keep_new_columns=True, declared=MINIMAL_RECORD_SCHEMA
        ),
    )
    tables = {"protein_binding": binding.records, **protein_tables(proteins.records)}
    write_results = store_parsed(
        store,
        tables,
        {REJECTED_BINDING_FILES: binding, REJECTED_PROTEIN_FILES: proteins},
        run_id,
    )
    name_mappings = (
        (table, get_source_name(field), field.name)
        for table, df in tables.items()
        for field in df.schema
    )
    renames = create_metadata_df(
        store.spark,
        (entry for entry in name_mappings if entry[1] != entry[2]),
        RENAMED_COLUMNS_SCHEMA,
    )
    store.replace(RENAMED_COLUMNS, tag_run(renames, run_id))
    return write_results


def compute_column_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Return the data type, row count, non-null count and numeric sum of each column, under its source name."""

    def build_column_stats(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        source_name = get_source_name(field)
        numeric_value = (
            value if isinstance(field.dataType, NumericType) else F.lit(None)
        )
        return F.struct(
            F.lit(field.name if source_name in df.columns else source_name).alias(
                "column_name"
            ),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(value).alias("n_values"),
            F.sum(numeric_value.cast("double")).alias("total"),
        )

    totals = df.agg(F.array(*map(build_column_stats, df.schema)).alias("figures"))
    return totals.select(F.lit(table_name).alias("table_name"), F.inline("figures"))


@job
def ingest_evolving_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int = AD_HOC_RUN_ID,
) -> DataFrame:
    """Load the CSV and JSON inputs with all source columns, and report each stored column's type and totals."""
    warehouse = open_output_warehouse(spark, output_dir)
    binding_files, protein_files = read_tables(
        spark, data_dir, "binding_files", "protein_files"
    )
    write_results = load_with_inferred_schema(
        warehouse, csv_from_table(binding_files), protein_files, run_id
    )
    tables = {
        result.table_name: warehouse.read(result.table_name).drop("run_id")
        for result in write_results
    }
    tables["protein_binding"] = tables["protein_binding"].drop("index")
    return union_all(compute_column_totals(name, df) for name, df in tables.items())
