"""Schema evolution: unexpected columns and names cause no data loss or table corruption. All inputs are synthetic."""

import csv
import json
import re
import shutil
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assaylake.jobs import all_jobs
from assaylake.plans.evolving import RENAMED_COLUMNS, ingest_evolving_schema
from assaylake.plans.parsing import read_csv
from assaylake.plans.retry_run import (
    RECOVERED,
    write_retry_folder,
    retry_rejected_files,
    build_retry_report,
)
from assaylake.schemas import CONCENTRATION, MEASUREMENT_SCHEMA, NESTED_METRICS
from assaylake.sources.csv_files import csv_from_folder
from assaylake.sources.warehouse import Table
from assaylake.updates.rerun import replace_run, write_partitioned_by_run
from assaylake.updates.samples import merge_delivery
from tests.helpers import (
    assert_same_rows,
    make_delivered_files,
    frame,
    read_rows,
    reading,
    write_tables,
)
from tests.test_ingest import VALID_CSV, write_input_folder, protein_files


def test_ingest_preserves_column_names_and_infers_types(spark, warehouse, tmp_path):
    binding = [
        "conc. (nM),ok,index,n,n\n 1.5 ,TRUE,7,1,x\n2, false,8\n",
        "N,a`b,,n\nNaN,,e,3\n",
        "unused\n",
    ]
    records = [
        {
            "protein_id": "P",
            "pH 7.4": 1,
            "on-hold": True,
            "lot": 7,
            NESTED_METRICS: {"t.m": 1, "tags": [1.0]},
        },
        {
            "pH 7.4": 2,
            "on-hold": None,
            "lot": "7",
            "developability_metrics": {"t.m": 1e0},
        },
    ]
    proteins = [json.dumps({"proteins": records}), '{"proteins": [{"unused": 1}]}']
    data_dir = write_tables(
        tmp_path / "lab",
        binding_files=make_delivered_files(*binding),
        protein_files=make_delivered_files(*proteins),
    )
    assert_same_rows(
        ingest_evolving_schema(spark, data_dir, warehouse.root.path),
        [
            ("protein_binding", "conc. (nM)", "double", 3, 2, 3.5),
            ("protein_binding", "ok", "boolean", 3, 2, None),
            ("protein_binding", "index", "bigint", 3, 2, 15.0),
            ("protein_binding", "n", "bigint", 3, 2, 4.0),
            ("protein_binding", "N", "string", 3, 1, None),
            ("protein_binding", "a`b", "string", 3, 0, None),
            ("protein_binding", "", "string", 3, 1, None),
            ("protein_info", "protein_id", "string", 2, 1, None),
            ("protein_info", "pH 7.4", "bigint", 2, 2, 3.0),
            ("protein_info", "on-hold", "boolean", 2, 1, None),
            ("protein_info", "lot", "string", 2, 2, None),
            ("protein_developability_metrics", "t.m", "double", 2, 2, 2.0),
            ("protein_developability_metrics", "tags", "string", 2, 1, None),
            ("protein_developability_metrics", "protein_id", "string", 2, 1, None),
        ],
    )
    renamed_df = warehouse.read(RENAMED_COLUMNS).select("delivered_as", "stored_as")
    assert_same_rows(renamed_df, [("index", "index_2"), ("n", "n_2"), ("", "_2")])
    assert_same_rows(
        warehouse.read("protein_developability_metrics").select("tags"),
        [("[1.0]",), (None,)],
    )


def expected_column_totals(table, records):
    """Yield the expected type, counts and sum per column. Each record maps column names to raw text or None."""
    patterns = {
        "bigint": r"[+-]?\d{1,18}",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?",
        "boolean": "true|false",
    }
    for name in {name for record in records for name in record}:
        values = [
            record[name].strip(" ").lower() for record in records if record.get(name)
        ]
        matching_types = (
            dtype
            for dtype in patterns
            if values and all(re.fullmatch(patterns[dtype], value) for value in values)
        )
        dtype = next(matching_types, "string")
        total = sum(map(float, values)) if dtype in ("bigint", "double") else None
        yield table, name, dtype, len(records), len(values), total


def test_sample_ingest_matches_stdlib_parsers(spark, lab):
    def serialize_values(record):
        return {
            name: None if value is None else json.dumps(value)
            for name, value in record.items()
        }

    binding, catalog, metrics = [], [], []
    for file in read_rows(lab, "binding_files"):
        rows = [
            next(csv.reader([line]))
            for line in re.split(r"\r?\n", file["content"])
            if line
        ]
        binding += [dict(zip(rows[0], row + [None] * len(rows[0]))) for row in rows[1:]]
    for file in read_rows(lab, "protein_files"):
        with suppress(ValueError, KeyError, TypeError):
            records = json.loads(file["content"])["proteins"]
            metrics += [
                serialize_values(
                    record.pop(NESTED_METRICS)
                    | {"protein_id": record.get("protein_id")}
                )
                for record in records
            ]
            catalog += map(serialize_values, records)
    tables = {
        "protein_binding": binding,
        "protein_info": catalog,
        "protein_developability_metrics": metrics,
    }
    expected = [
        column for table in tables.items() for column in expected_column_totals(*table)
    ]
    assert_same_rows(ingest_evolving_schema(spark, lab), expected)


def test_ingests_records_with_only_empty_metrics(spark, tmp_path):
    document = json.dumps({"proteins": [{NESTED_METRICS: {}}]})
    files = {
        "binding_files": make_delivered_files("a\n1"),
        "protein_files": make_delivered_files(document),
    }
    report_df = ingest_evolving_schema(spark, write_tables(tmp_path, **files))
    assert_same_rows(
        report_df.select("column_name", "n_rows", "n_values"),
        [("a", 1, 1), *[("protein_id", 1, 0)] * 2],
    )


def test_load_and_merge_preserve_extra_columns(spark, warehouse, tmp_path):
    content = f"{','.join(MEASUREMENT_SCHEMA.names)},conc. (nM),fasted\nP1-TOX,M2,03/02/2026,liver,24,P1,TOX,2,0.5,true\n"
    warehouse.replace(
        "in_vivo_measurements", frame(spark, "in_vivo_measurements", [reading()])
    )
    merge_delivery(
        warehouse, read_csv(spark, write_input_folder(tmp_path, [content])), 2
    )
    merged_df = warehouse.read("in_vivo_measurements").select(
        CONCENTRATION, "`conc. (nM)`", "fasted"
    )
    assert_same_rows(merged_df, [(1.0, None, None), (2.0, 0.5, True)])


def test_rejected_files_retain_content_and_can_be_retried(spark, warehouse, tmp_path):
    recoverable = "\N{BYTE ORDER MARK}protein_id,kd_nm,kon,association_rate\r\n\r\nP1,2.5,1,7\r\nP1,n.d.\n"
    waiting = ["", "\n", "name,affinity\n\nµ,1\r"]
    write_retry_folder(
        warehouse,
        csv_from_folder(
            spark, write_input_folder(tmp_path, [VALID_CSV, recoverable, *waiting])
        ),
    )
    for _ in range(2):
        retry_rejected_files(warehouse, 5)
    expected = [
        (recoverable, "loaded", 2),
        *((content, "waiting", 0) for content in waiting),
    ]
    assert_same_rows(
        build_retry_report(warehouse).select("content", "state", "n_loaded"), expected
    )
    recovered_df = warehouse.read(RECOVERED).select(
        "affinity", "association_rate", "batch", "run_id"
    )
    assert_same_rows(recovered_df, [(2.5, 7.0, None, 5), (None, None, None, 5)])
    assert (
        retry_rejected_files(
            warehouse, 6, {"name": "protein_id", "kd_nm": "affinity"}
        ).row_count
        == 3
    )


@pytest.mark.parametrize(
    "name, table, column",
    [
        ("upsert_in_vivo_delivery", "in_vivo_delivery", CONCENTRATION),
        ("rerun_replace_run", "in_vivo_delivery", CONCENTRATION),
        ("incremental_pk_summary", "in_vivo_delivery", CONCENTRATION),
        ("upsert_protein_catalog", "protein_updates", "sequence"),
        ("protein_change_history", "protein_updates", "sequence"),
    ],
)
def test_missing_column_fails_without_modifying_tables(
    spark, warehouse, awkward_lab, tmp_path, name, table, column
):
    def get_table_paths():
        return {
            table.name: table.paths
            for table in warehouse.tables()
            if table.name != "start_info"
        }

    data_dir = shutil.copytree(awkward_lab, tmp_path / "lab")
    job = all_jobs()[name]
    job(spark, data_dir, warehouse.root.path)
    paths_before = get_table_paths()
    input_path = data_dir / f"{table}.parquet"
    pq.write_table(pq.read_table(input_path).drop_columns(column), input_path)
    with pytest.raises(ValueError, match=f"lacks the columns {column}"):
        job(spark, data_dir, warehouse.root.path)
    assert get_table_paths() == paths_before


def test_replace_run_merges_schemas_and_supersedes_old_partition(spark, warehouse):
    table = warehouse.table("runs")
    delivery_df = frame(spark, "in_vivo_delivery", [reading()])
    existing_df = frame(spark, "in_vivo_measurements", [reading(), reading(run_id=2)])
    write_partitioned_by_run(table, existing_df.withColumn("dose", F.lit(1.5)))
    replaced_paths = [path for path in table.paths if path.endswith("run_id=2")]
    replace_run(table, delivery_df.withColumn("site", F.lit("left")), 2)
    assert_same_rows(
        table.read().select("run_id", "dose", "site"),
        [(1, 1.5, None), (2, None, "left")],
    )
    assert table.superseded_folders() == replaced_paths
    for column in ("dose", CONCENTRATION):
        with pytest.raises(ValueError, match=column):
            replace_run(table, delivery_df.withColumn(column, F.lit("high")), 2)
