"""Publish a run's valid rows, quarantining invalid rows and rows that reference an unpublished protein."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_non_negative
from assaylake.functions.properties import is_valid
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.operators.joins import skew_safe_join
from assaylake.operators.lineage import filter_by_run
from assaylake.plans.runs import REGISTRY, latest_run
from assaylake.schemas import CONCENTRATION, STAGED_TABLES
from assaylake.sources.scratch import materialize
from assaylake.sources.store import TableStore, WriteResult, replace_tables
from assaylake.sources.tables import read_with_file_schema, read_table
from assaylake.sources.warehouse import open_output_warehouse

PUBLISHED = "published"


def publish_validated(
    store: TableStore, staged: Mapping[str, DataFrame]
) -> list[WriteResult]:
    """Write each `staged` row unchanged to `published_<table>`, or with its `outcome` to `quarantined_<table>`.

    A row is quarantined if it is `invalid`, if its protein is not in the catalog (`unknown_protein`), or if all of that
    protein's catalog rows are invalid (`parent_invalid`). Tables are replaced only after all have been written.
    """
    has_parent = F.bool_or(_is_valid_row("protein_info")).alias("has_parent")
    protein_validity = staged["protein_info"].groupBy("protein_id").agg(has_parent)
    with materialize(protein_validity) as parents:
        tables = {}
        for name, df in staged.items():
            outcome = (
                F.when(~_is_valid_row(name), "invalid")
                .when(F.col("has_parent").isNull(), "unknown_protein")
                .when(~F.col("has_parent"), "parent_invalid")
            )
            joined = skew_safe_join(df, parents, ["protein_id"], "left")
            validated = joined.withColumn("outcome", outcome).drop("has_parent")
            tables[f"published_{name}"] = validated.filter(
                F.col("outcome").isNull()
            ).drop("outcome")
            tables[f"quarantined_{name}"] = validated.filter(
                F.col("outcome").isNotNull()
            )
        return replace_tables(store, tables)


def summarize_publish_outcomes(store: TableStore) -> DataFrame:
    """Count rows and distinct proteins per staged table and outcome (published, or the quarantine reason)."""
    outcome_dfs = (
        df.select(F.lit(name).alias("table_name"), "outcome", "protein_id")
        for name in STAGED_TABLES
        for df in (
            store.read(f"published_{name}").withColumn("outcome", F.lit(PUBLISHED)),
            store.read(f"quarantined_{name}"),
        )
    )
    grouped = union_all(outcome_dfs).groupBy("table_name", "outcome")
    return grouped.agg(
        F.count("*").alias("n_rows"), F.count_distinct("protein_id").alias("n_proteins")
    )


def _is_valid_row(table: str) -> Column:
    """Return the row-level validation predicate for `table`. It never evaluates to null."""
    score_checks = [
        F.col(name).isNull() | is_valid(name)
        for name in ("aggregation_score", "stability_score")
    ]
    is_valid_sample = all_not_null("molecule", "mouse_id", "tissue") & (
        F.col("timepoint") >= 0
    )
    rules = {
        "protein_info": is_valid("sequence"),
        "protein_developability_metrics": score_checks[0] & score_checks[1],
        "protein_binding": is_valid("affinity"),
        "in_vivo_measurements": is_valid_sample & is_non_negative(CONCENTRATION),
    }
    return F.coalesce(all_not_null("protein_id") & rules[table], F.lit(False))


@job
def publish_validated_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest run's valid rows, quarantine invalid and orphaned rows, and return counts per outcome."""
    warehouse = open_output_warehouse(spark, output_dir)
    run_id, _ = latest_run(read_table(spark, data_dir, REGISTRY))
    staged = {
        name: filter_by_run(read_with_file_schema(spark, data_dir, name), run_id)
        for name in STAGED_TABLES
    }
    publish_validated(warehouse, staged)
    return summarize_publish_outcomes(warehouse)
