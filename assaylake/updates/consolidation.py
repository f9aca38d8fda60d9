"""Deduplicate the catalog to one record per protein, normalizing ids and resolving conflicting values.

Duplicate ids cause join fan-out in the master table. Joining this table instead counts every protein once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.properties import valid_or_null
from assaylake.functions.text import empty_to_null, normalize_id, trim_padding
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.sources.tables import read_tables
from assaylake.sources.warehouse import open_output_warehouse

CONSOLIDATED = "consolidated_proteins"
FIELDS = (*schemas.PROTEIN_SCHEMA.names[1:], *schemas.METRICS_SCHEMA.names)


def consolidated_proteins(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per normalized catalog id, taking each field from the latest run with a valid value.

    Ties within a run resolve to the highest value, so the result is deterministic. `conflicting_fields` lists
    the fields with more than one distinct valid value, for review.
    """
    key_cols = (empty_to_null(normalize_id("protein_id")).alias("protein_id"), "run_id")
    cleaned_catalog = catalog.select(
        *key_cols,
        *(
            valid_or_null(name).alias(name)
            for name in ("sequence", "molecular_weight_da", "theoretical_pi")
        ),
        empty_to_null(F.lower(trim_padding("structure_type"))).alias("structure_type"),
        empty_to_null(trim_padding("target")).alias("target"),
        F.lit(True).alias("in_catalog"),
    )
    cleaned_metrics = metrics.select(
        *key_cols,
        *(valid_or_null(name).alias(name) for name in schemas.METRICS_SCHEMA.names),
    )

    def get_latest_non_null(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("run_id", name)))[
            name
        ].alias(name)

    conflicts = (F.when(F.min(name) < F.max(name), name) for name in FIELDS)
    return (
        union_all([cleaned_catalog, cleaned_metrics])
        .filter(F.col("protein_id").isNotNull())
        .groupBy("protein_id")
        .agg(
            *map(get_latest_non_null, FIELDS),
            F.count("in_catalog").alias("n_catalog_rows"),
            F.concat_ws(",", *conflicts).alias("conflicting_fields"),
        )
        .filter(F.col("n_catalog_rows") > 0)
    )


@job
def consolidate_protein_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one record per protein, with its latest valid values and conflicting fields."""
    warehouse = open_output_warehouse(spark, output_dir)
    staged_tables = read_tables(
        spark, data_dir, "protein_info", "protein_developability_metrics"
    )
    warehouse.replace(CONSOLIDATED, consolidated_proteins(*staged_tables))
    return warehouse.read(CONSOLIDATED)
