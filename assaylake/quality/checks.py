"""Type, value and key checks for the staged tables.

All findings are written to the `data_checks` table, which is partitioned by suite. Rerunning a
suite overwrites only its own partition. Checks record findings but never fail a run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.dates import parse_long_us_date, parse_short_us_date
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import violates_rule, is_positive, is_unusable
from assaylake.functions.properties import is_valid
from assaylake.jobs import job
from assaylake.operators.frames import union_all
from assaylake.schemas import CONCENTRATION, STAGED_TABLES, TEXT, WHOLE
from assaylake.sources.tables import read_table, read_tables
from assaylake.sources.warehouse import Warehouse, open_output_warehouse

DATA_CHECKS = "data_checks"
CATALOG = "protein_info"

# Each finding covers `n_rows` rows, identified by `protein_id` or by `index` in the binding
# table. Measurements have no ID, so their findings include the full offending row.
FINDING_SCHEMA = schemas.struct_of(
    schemas.struct_of(
        suite=TEXT,
        table_name=TEXT,
        run_id=WHOLE,
        check_name=TEXT,
        n_rows=WHOLE,
        index=WHOLE,
    ),
    schemas.MEASUREMENT_SCHEMA,
)


def check_binding(experiments: DataFrame) -> DataFrame:
    """Return one finding per binding row and failed check. Null numeric values pass."""
    checks = {
        "missing_protein_id": F.col("protein_id").isNull()
        | (F.trim("protein_id") == ""),
        "bad_date": parse_short_us_date(F.col("experiment_date")).isNull(),
        "bad_association_rate": violates_rule(
            "association_rate", is_positive("association_rate")
        ),
        "bad_disassociation_rate": violates_rule(
            "disassociation_rate", is_positive("disassociation_rate")
        ),
        "bad_affinity": violates_rule("affinity", is_positive("affinity")),
        "bad_temperature": violates_rule(
            "experiment_temp", F.col("experiment_temp").between(0, 100)
        ),
    }
    return _to_findings(
        _find_failing_rows(experiments, "protein_binding", checks), "binding"
    )


def check_measurements(measurements: DataFrame) -> DataFrame:
    """Return one finding per measurement row and failed check."""
    expected_molecule = F.concat_ws("-", "protein_id", "payload")
    checks = {
        "missing_key": ~all_not_null(*schemas.SAMPLE_KEY, "protein_id"),
        "bad_date": parse_long_us_date(F.col("date")).isNull(),
        "negative_timepoint": F.col("timepoint") < 0,
        "bad_concentration": is_unusable(CONCENTRATION),
        "molecule_mismatch": F.col("protein_id").isNotNull()
        & (F.col("molecule") != expected_molecule),
    }
    return _to_findings(
        _find_failing_rows(measurements, "in_vivo_measurements", checks), "in_vivo"
    )


def check_proteins(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one finding per table, run, protein and failed check, with the number of failing rows."""

    def is_invalid(name: str) -> Column:
        return violates_rule(name, is_valid(name))

    catalog_checks = {
        "bad_sequence": F.col("sequence").isNull() | ~is_valid("sequence"),
        "bad_weight": is_invalid("molecular_weight_da"),
        "bad_pi": is_invalid("theoretical_pi"),
    }
    metric_checks = {
        "bad_aggregation": is_invalid("aggregation_score"),
        "bad_stability": is_invalid("stability_score"),
        "bad_expression": is_invalid("expression_level_mg_l"),
    }
    failures = _count_failures_per_protein(
        catalog, CATALOG, catalog_checks
    ).unionByName(
        _count_failures_per_protein(
            metrics, "protein_developability_metrics", metric_checks
        )
    )
    return _to_findings(failures, "proteins")


def check_referential_integrity(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return one finding per table, run and protein that is missing from that run's catalog.

    All tables are unioned and counted per protein and run. This avoids row-level joins and leaves
    only one row per run in each protein's window partition.
    """
    references = union_all(
        df.select("protein_id", "run_id", F.lit(i).alias("table_no"))
        for i, df in enumerate(staged.values())
    )
    counts = (
        references.filter(F.col("protein_id").isNotNull())
        .groupBy("protein_id", "run_id")
        .agg(
            *(
                F.count_if(F.col("table_no") == i).alias(name)
                for i, name in enumerate(staged)
            )
        )
    )
    in_any_run = F.max(CATALOG).over(Window.partitionBy("protein_id")) > 0
    orphans = (
        counts.withColumn(
            "check_name", F.when(in_any_run, "not_in_run").otherwise("unknown_protein")
        )
        .filter(F.col(CATALOG) == 0)
        .unpivot(
            ["protein_id", "run_id", "check_name"], list(staged), "table_name", "n_rows"
        )
    )
    return _to_findings(orphans.filter(F.col("n_rows") > 0), "foreign_keys")


def run_all_checks(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Run all four suites on the staged tables and return the combined findings."""
    return union_all(
        [
            check_binding(staged["protein_binding"]),
            check_measurements(staged["in_vivo_measurements"]),
            check_proteins(staged[CATALOG], staged["protein_developability_metrics"]),
            check_referential_integrity(staged),
        ]
    )


def write_findings(warehouse: Warehouse, suite: str, findings: DataFrame) -> DataFrame:
    """Overwrite the suite's partition with `findings` and return the stored rows."""
    table = warehouse.table(DATA_CHECKS)
    table.replace_partition(findings, "suite", suite)
    return table.read().filter(F.col("suite") == suite)


def _find_failing_rows(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    failed_check = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    ).alias("check_name")
    finding_cols = (
        name
        for name in schemas.TABLE_SCHEMAS[table_name].names
        if name in FINDING_SCHEMA.names
    )
    results = df.select(
        *finding_cols,
        failed_check,
        F.lit(table_name).alias("table_name"),
        F.lit(1).alias("n_rows"),
    )
    return results.filter(F.col("check_name").isNotNull())


def _count_failures_per_protein(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    n_with_id = F.count("protein_id")
    counts = {
        "missing_protein_id": F.count("*") - n_with_id,
        "repeated_protein_id": F.when(n_with_id > 1, n_with_id),
        **{name: F.count_if(condition) for name, condition in checks.items()},
    }
    return (
        df.groupBy("run_id", "protein_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .unpivot(["run_id", "protein_id"], list(counts), "check_name", "n_rows")
        .filter(F.col("n_rows") > 0)
        .withColumn("table_name", F.lit(table_name))
    )


def _to_findings(failures: DataFrame, suite: str) -> DataFrame:
    return failures.withColumn("suite", F.lit(suite)).to(FINDING_SCHEMA)


@job
def data_checks_binding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record type and value errors in the staged binding experiments."""
    findings = check_binding(read_table(spark, data_dir, "protein_binding"))
    stored = write_findings(
        open_output_warehouse(spark, output_dir), "binding", findings
    )
    return stored.select("run_id", "index", "check_name", "protein_id")


@job
def data_checks_in_vivo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record type, value and consistency errors in the staged measurements, with the offending rows."""
    findings = check_measurements(read_table(spark, data_dir, "in_vivo_measurements"))
    stored = write_findings(
        open_output_warehouse(spark, output_dir), "in_vivo", findings
    )
    return stored.select("check_name", *schemas.MEASUREMENT_SCHEMA.names, "run_id")


@job
def data_checks_proteins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record key and value errors in the staged catalog and its metrics."""
    findings = check_proteins(
        *read_tables(spark, data_dir, CATALOG, "protein_developability_metrics")
    )
    stored = write_findings(
        open_output_warehouse(spark, output_dir), "proteins", findings
    )
    return stored.select("table_name", "run_id", "protein_id", "check_name", "n_rows")


@job
def data_checks_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record measurements, experiments and metrics whose protein is missing from their run's catalog."""
    findings = check_referential_integrity(
        {name: read_table(spark, data_dir, name) for name in STAGED_TABLES}
    )
    stored = write_findings(
        open_output_warehouse(spark, output_dir), "foreign_keys", findings
    )
    return stored.select("table_name", "run_id", "protein_id", "check_name", "n_rows")
