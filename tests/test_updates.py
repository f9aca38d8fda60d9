"""Test that merges are idempotent and atomic, and that they record rejected rows."""

import statistics

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assaylake.jobs import equivalent_sql
from assaylake.schemas import SAMPLE_KEY
from assaylake.sources.tables import bootstrap_table, read_table
from assaylake.updates.catalog import (
    merge_catalog,
    protein_change_history,
    upsert_protein_catalog,
)
from assaylake.updates.incremental import add_delivery, read_summary, initialize_summary
from assaylake.updates.rerun import (
    MEASUREMENTS_BY_RUN,
    replace_run,
    rerun_replace_run,
    write_partitioned_by_run,
)
from assaylake.updates.samples import (
    INCOMPLETE_SAMPLES,
    merge_delivery,
    upsert_in_vivo_delivery,
)
from tests.helpers import assert_same_rows, frame, query, read_rows, reading


def test_catalog_upsert_is_idempotent(spark, warehouse, awkward_lab):
    first_df, second_df = (
        upsert_protein_catalog(spark, awkward_lab, warehouse.root.path).drop("action")
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    null_id_updates = [
        update
        for update in read_rows(awkward_lab, "protein_updates")
        if update["protein_id"] is None
    ]
    assert (
        warehouse.read("protein_updates_without_id").count() == len(null_id_updates) > 0
    )


def test_delivery_upsert_is_idempotent(spark, warehouse, awkward_lab):
    first_df, second_df = (
        upsert_in_vivo_delivery(spark, awkward_lab, warehouse.root.path)
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    null_key_rows = [
        row
        for row in read_rows(awkward_lab, "in_vivo_delivery")
        if None in map(row.get, SAMPLE_KEY)
    ]
    assert warehouse.read(INCOMPLETE_SAMPLES).count() == len(null_key_rows) > 0


def test_merge_rewrites_only_affected_run_partitions(spark, warehouse, awkward_lab):
    delivered = read_rows(awkward_lab, "in_vivo_delivery")
    unrelated_row = reading(mouse_id="never sent again", run_id=50)
    superseded_row = next(
        row for row in delivered if None not in map(row.get, SAMPLE_KEY)
    ) | {"run_id": 51}
    staged = [
        *read_rows(awkward_lab, "in_vivo_measurements"),
        unrelated_row,
        superseded_row,
    ]
    write_partitioned_by_run(
        warehouse.table(MEASUREMENTS_BY_RUN),
        frame(spark, "in_vivo_measurements", staged),
    )
    paths_before = set(warehouse.table(MEASUREMENTS_BY_RUN).paths)

    expected = [
        *query(awkward_lab, equivalent_sql(upsert_in_vivo_delivery))[1],
        unrelated_row.values(),
    ]
    for _ in range(2):
        merge_delivery(
            warehouse,
            frame(spark, "in_vivo_delivery", delivered),
            1000,
            into=MEASUREMENTS_BY_RUN,
        )
        assert_same_rows(warehouse.read(MEASUREMENTS_BY_RUN), expected)
    [unchanged_path] = paths_before & set(warehouse.table(MEASUREMENTS_BY_RUN).paths)
    assert unchanged_path.endswith("/run_id=50")


@pytest.mark.parametrize(
    "merge, table, source",
    [
        (merge_catalog, "protein_info", "protein_updates"),
        (merge_delivery, "in_vivo_measurements", "in_vivo_delivery"),
    ],
)
def test_merge_preserves_extra_target_columns(
    spark, warehouse, small_lab, merge, table, source
):
    warehouse.replace(
        table, read_table(spark, small_lab, table).withColumn("site", F.lit("east"))
    )
    merge(warehouse, read_table(spark, small_lab, source), 5000)
    sites_df = warehouse.read(table).select(F.col("run_id") == 5000, "site").distinct()
    assert_same_rows(sites_df, [(False, "east"), (True, None)])


@pytest.mark.parametrize(
    "merge, table, source, column",
    [
        (merge_catalog, "protein_info", "protein_updates", "target"),
        (merge_delivery, "in_vivo_measurements", "in_vivo_delivery", "payload"),
    ],
)
def test_failed_merge_leaves_target_table_unchanged(
    spark, warehouse, small_lab, merge, table, source, column
):
    bootstrap_table(warehouse, small_lab, table)
    failing_df = read_table(spark, small_lab, source).withColumn(
        column, F.raise_error("stop").cast("string")
    )
    # When several stages fail at once, Spark reports them together as a plain JVM error.
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="USER_RAISED_EXCEPTION"
    ):
        merge(warehouse, failing_df, 5)
    assert_same_rows(warehouse.read(table), read_table(spark, small_lab, table))


def test_history_versions_match_source_updates(spark, warehouse, small_lab):
    protein_change_history(spark, small_lab, warehouse.root.path)
    updates_by_id = {
        update["update_id"]: update
        for update in read_rows(small_lab, "protein_updates")
    }
    for version in warehouse.read("protein_history").collect():
        source_update = updates_by_id[version.update_id]
        assert version.sequence == source_update["sequence"]
        assert version.stability_score == (
            source_update["developability_metrics"] or {}
        ).get("stability_score")


def test_incremental_summary_is_idempotent_and_numerically_stable(spark, warehouse):
    values = [1e9 + step / 4 for step in range(6)]
    staged_df, first_df, second_df = (
        frame(spark, "in_vivo_delivery", list(map(reading, values[i : i + 2])))
        for i in (0, 2, 4)
    )
    initialize_summary(warehouse, staged_df)
    reordered_df = first_df.orderBy(F.desc("concentration_ug_ml"))
    assert [
        add_delivery(warehouse, df) for df in (first_df, second_df, reordered_df)
    ] == [True, True, False]
    expected = (
        6,
        statistics.mean(values),
        statistics.stdev(values),
        values[0],
        values[-1],
        2,
    )
    assert_same_rows(read_summary(warehouse), [("P1", "liver", 24, *expected)])


def test_reloading_run_leaves_other_partitions_unchanged(spark, warehouse, awkward_lab):
    def list_other_run_files():
        return {
            path
            for path in warehouse.read(MEASUREMENTS_BY_RUN).inputFiles()
            if "/run_id=7/" not in path
        }

    first_df = rerun_replace_run(spark, awkward_lab, warehouse.root.path)
    files_before = list_other_run_files()
    with pytest.raises(ValueError, match="empty"):
        replace_run(
            warehouse.table(MEASUREMENTS_BY_RUN),
            frame(spark, "in_vivo_delivery", []),
            1,
        )
    assert_same_rows(
        rerun_replace_run(spark, awkward_lab, warehouse.root.path), first_df
    )
    assert list_other_run_files() == files_before
