"""Test that streams produce the same tables regardless of input order, micro-batch boundaries and restarts."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from assaylake import schemas
from assaylake.jobs import equivalent_sql
from assaylake.sources.warehouse import Table
from assaylake.streaming import plumbing
from assaylake.streaming.ingest import (
    CLEANED_BINDING,
    QUARANTINE,
    REJECTED_FILES,
    start_binding_cleaning,
    stream_clean_binding_files,
    stream_ingest_in_vivo,
)
from assaylake.streaming.plumbing import (
    read_parquet_stream,
    read_text_stream,
    await_all,
    read_current,
    start_append,
)
from assaylake.streaming.studies import (
    PAIRS,
    STUDIES,
    start_study_periods,
    start_tumor_plasma_pairing,
    stream_study_periods,
    stream_tumor_plasma_pairs,
)
from assaylake.streaming.summaries import (
    stream_metrics_upsert,
    stream_pk_summary,
    stream_unknown_proteins,
    stream_weekly_exposure,
)
from tests.helpers import (
    BINDING_HEADER,
    make_arrow_table,
    assert_same_rows,
    frame,
    query,
    read_rows,
    reading,
)

STREAMED_TABLES = {
    stream_ingest_in_vivo: "in_vivo_delivery",
    stream_clean_binding_files: "binding_files",
    stream_metrics_upsert: "protein_updates",
    stream_pk_summary: "in_vivo_measurements",
    stream_weekly_exposure: "in_vivo_measurements",
    stream_unknown_proteins: "in_vivo_delivery",
    stream_tumor_plasma_pairs: "in_vivo_measurements",
    stream_study_periods: "in_vivo_measurements",
}


def append_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    input_dir = data_dir / f"{table_name}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def delete_last_commits(root: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(root).glob("*/_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_out_of_order_batches_match_reference_sql_after_restarts_and_replay(
    spark, warehouse, awkward_lab, tmp_path, job
):
    rows = read_rows(awkward_lab, STREAMED_TABLES[job])
    random.Random(5).shuffle(rows)
    append_input_file(tmp_path, "protein_info", read_rows(awkward_lab, "protein_info"))
    for batch_index in range(3):
        append_input_file(tmp_path, STREAMED_TABLES[job], rows[batch_index::3])
        result_df = job(spark, str(tmp_path), warehouse.root.path)
        if batch_index == 1:
            delete_last_commits(warehouse.root.path)
    assert_same_rows(result_df, query(awkward_lab, equivalent_sql(job))[1])


def test_failed_batch_is_retried_on_restart(spark, warehouse, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("storage is away")

    append_input_file(
        tmp_path,
        "in_vivo_measurements",
        [reading(1.0), reading(3.0), reading(3.0, run_id=2)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(Table, "_publish", fail_publish)
        stream_pk_summary(spark, str(tmp_path), warehouse.root.path)
    summary_df = stream_pk_summary(spark, str(tmp_path), warehouse.root.path)
    assert_same_rows(
        summary_df.select("n_observations", "mean_concentration"), [(2, 2.0)]
    )


def test_await_all_stops_other_queries_when_one_fails(spark, warehouse, tmp_path):
    append_input_file(tmp_path, "in_vivo_delivery", [reading()])
    stream_df = read_parquet_stream(
        spark, tmp_path / "in_vivo_delivery.parquet", schemas.MEASUREMENT_SCHEMA
    )
    healthy_query = start_append(stream_df, warehouse, "healthy", "1 second")
    failing_query = start_append(
        stream_df.selectExpr("1 / (timepoint - 24) AS ratio"),
        warehouse,
        "failing",
        "1 second",
    )
    with pytest.raises(StreamingQueryException):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_pairing_preserves_duplicate_readings(spark, warehouse, tmp_path):
    append_input_file(
        tmp_path,
        "in_vivo_delivery",
        [reading(6.0, tissue="tumor")] * 3000 + [reading(2.0, tissue="plasma")] * 2,
    )
    stream_df = read_parquet_stream(
        spark, tmp_path / "in_vivo_delivery.parquet", schemas.MEASUREMENT_SCHEMA
    )
    await_all(start_tumor_plasma_pairing(stream_df, warehouse))
    assert_same_rows(
        read_current(warehouse, PAIRS).groupBy("ratio").count(), [(3.0, 6000)]
    )


def test_pairs_are_emitted_once_across_compactions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(plumbing, "BATCHES_BEFORE_COMPACTION", 2)
    for value, tissue in [
        (6.0, "tumor"),
        (2.0, "plasma"),
        (12.0, "tumor"),
        (3.0, "plasma"),
    ]:
        append_input_file(tmp_path, "in_vivo_delivery", [reading(value, tissue=tissue)])
    stream_df = read_parquet_stream(
        spark,
        tmp_path / "in_vivo_delivery.parquet",
        schemas.MEASUREMENT_SCHEMA,
        files_per_batch=1,
    )
    await_all(start_tumor_plasma_pairing(stream_df, warehouse))
    assert_same_rows(
        read_current(warehouse, PAIRS).select("ratio"), [(3.0,), (6.0,), (2.0,), (4.0,)]
    )


@pytest.mark.parametrize("partition_by", [None, "run_id"])
def test_warehouse_table_works_as_streaming_source(spark, warehouse, partition_by):
    df = frame(spark, "in_vivo_measurements", [reading(1.0), reading(3.0, run_id=2)])
    for version_df in (df.withColumn("mouse_id", df.tissue), df):
        warehouse.replace("in_vivo_measurements", version_df, partition_by)
    summary_df = stream_pk_summary(spark, warehouse.root.path)
    assert_same_rows(
        summary_df.select("n_observations", "mean_concentration"), [(2, 2.0)]
    )


def test_ingests_file_with_old_modification_time(spark, warehouse, tmp_path):
    for i, mtime in enumerate(
        [datetime(2026, 3, 1).timestamp(), datetime(2020, 1, 1).timestamp()]
    ):
        append_input_file(tmp_path, "in_vivo_measurements", [reading()])
        os.utime(
            tmp_path / "in_vivo_measurements.parquet" / f"{i}.parquet", (mtime, mtime)
        )
        weekly_df = stream_weekly_exposure(spark, str(tmp_path), warehouse.root.path)
    assert_same_rows(weekly_df.select("n_samples"), [(2,)])


def test_late_data_merges_study_periods_across_compactions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(plumbing, "BATCHES_BEFORE_COMPACTION", 2)

    def ingest_and_get_studies(*events):
        for molecule, day in events:
            append_input_file(
                tmp_path,
                "in_vivo_delivery",
                [reading(molecule=molecule, date=f"01/{day:02d}/2026")],
            )
        stream_df = read_parquet_stream(
            spark,
            tmp_path / "in_vivo_delivery.parquet",
            schemas.MEASUREMENT_SCHEMA,
            files_per_batch=1,
        )
        await_all(start_study_periods(stream_df, warehouse))
        studies = read_current(warehouse, STUDIES).collect()
        return sorted(
            (row.molecule, row.first_date.day, row.last_date.day, row.n_samples)
            for row in studies
        )

    unmerged = [("B", 1, 1, 1), ("B", 16, 16, 1)]
    assert ingest_and_get_studies(("A", 1), ("B", 1), ("A", 29), ("B", 16)) == [
        ("A", 1, 1, 1),
        ("A", 29, 29, 1),
        *unmerged,
    ]
    assert ingest_and_get_studies(("A", 15)) == [("A", 1, 29, 3), *unmerged]
    assert len(warehouse.table(STUDIES).paths) == 2


def test_valid_and_quarantined_rows_reconcile_with_input(spark, warehouse, awkward_lab):
    valid_df = stream_ingest_in_vivo(spark, awkward_lab, warehouse.root.path)
    quarantine_df = warehouse.read(QUARANTINE)
    input_rows = (row.values() for row in read_rows(awkward_lab, "in_vivo_delivery"))
    assert_same_rows(
        valid_df.union(quarantine_df.drop("reason")).drop("run_id"), input_rows
    )
    reasons_df = quarantine_df.select("reason").distinct()
    assert_same_rows(
        reasons_df, [("missing_key",), ("bad_timepoint",), ("bad_concentration",)]
    )


def test_rejected_files_are_recorded_with_reason(spark, warehouse, awkward_lab):
    stream_clean_binding_files(spark, awkward_lab, warehouse.root.path)
    reason_counts_df = warehouse.read(REJECTED_FILES).groupBy("reason").count()
    assert_same_rows(
        reason_counts_df, [("no_data", 4), ("no_rows", 4), ("missing_columns", 4)]
    )


def test_csv_files_are_cleaned_on_arrival(spark, warehouse, tmp_path):
    input_dir = tmp_path / "incoming" / "east"
    input_dir.mkdir(parents=True)
    for i, lines in enumerate(["P1,,,,4,,,B1\nP2,,,,6,,,B1", "P3,,,,7.5,,,B2"]):
        (input_dir / f"{i}.csv").write_text(
            f"{BINDING_HEADER}\n{lines}\n", encoding="utf-8-sig"
        )
        (input_dir / f"{i}.txt").write_text("a note\nfor the laboratory")
        await_all(
            *start_binding_cleaning(
                read_text_stream(spark, input_dir.parent), warehouse
            )
        )
    cleaned_df = warehouse.read(CLEANED_BINDING)
    assert_same_rows(
        cleaned_df.select("row_no", "protein_id", "affinity"),
        [(1, "P2", 6.0), (0, "P3", 7.5)],
    )
    assert (
        cleaned_df.select("file_id").distinct().count()
        == warehouse.read(REJECTED_FILES).count()
        == 2
    )
