"""Test what the data quality jobs persist in addition to the rows they return. Malformed files are synthetic."""

import pytest
from assaylake.quality.checks import (
    DATA_CHECKS,
    data_checks_binding,
    data_checks_in_vivo,
)
from assaylake.quality.retries import RETRY_FOLDER, track_retries
from assaylake.quality.validation import validate_tables, validate_table_schemas
from assaylake.sources.json_files import validate_documents
from tests.awkward_lab import VALID_DOCUMENT
from tests.helpers import (
    NAN,
    assert_same_rows,
    make_delivered_files,
    frame,
    reading,
    write_tables,
)


def test_check_overwrites_only_its_own_findings(
    spark, warehouse, awkward_lab, tmp_path
):
    n_binding = data_checks_binding(spark, awkward_lab, warehouse.root.path).count()
    for _ in range(2):
        n_in_vivo = data_checks_in_vivo(spark, awkward_lab, warehouse.root.path).count()
    assert warehouse.read(DATA_CHECKS).count() == n_binding + n_in_vivo

    corrected_dir = write_tables(tmp_path / "mended", in_vivo_measurements=[reading()])
    assert data_checks_in_vivo(spark, corrected_dir, warehouse.root.path).isEmpty()
    assert warehouse.read(DATA_CHECKS).count() == n_binding


def test_detects_nan_not_reflected_in_parquet_statistics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, in_vivo_measurements=[reading(1.0), reading(NAN), reading(2.0)]
    )
    assert_same_rows(
        data_checks_in_vivo(spark, data_dir).select("check_name"),
        [("bad_concentration",)],
    )


def test_retry_folder_contains_latest_attempt_of_pending_files(spark, warehouse):
    attempts = make_delivered_files(
        "{",
        '{"proteins": []}',
        "",
        VALID_DOCUMENT,
        VALID_DOCUMENT,
        names=["a", "a", "b", "b", "a"],
    )
    for _ in range(2):
        report_df = track_retries(
            warehouse, validate_documents(frame(spark, "protein_files", attempts[:4]))
        )
    assert_same_rows(
        report_df, [("a", 2, 2, 2, None, "waiting"), ("b", 2, 1, 3, 4, "recovered")]
    )
    pending_df = warehouse.read(RETRY_FOLDER).select("file_name", "reason", "content")
    assert_same_rows(pending_df, [("a", "empty", '{"proteins": []}')])

    track_retries(
        warehouse, validate_documents(frame(spark, "protein_files", attempts))
    )
    assert warehouse.read(RETRY_FOLDER).isEmpty()


def test_empty_status_takes_precedence_over_missing_columns(spark):
    results_df = validate_tables(
        {"none": spark.range(0), "some": spark.range(2)},
        {"none": ["x"], "some": ["ID", "b"]},
    )
    assert_same_rows(
        results_df,
        [("none", "empty", 0, "x", "id"), ("some", "missing_columns", 2, "ID,b", "id")],
    )


def test_strict_validation_error_lists_missing_columns(spark, small_lab):
    with pytest.raises(
        ValueError, match="protein_binding lacks the columns kd_nm,target"
    ):
        validate_table_schemas(spark, small_lab, strict=True)
