from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assaylake.session import run_concurrently
from assaylake.sources.locations import format_entry_name
from assaylake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_folder,
    tidy,
)
from assaylake.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, settings


def use_scratch_dir(spark, directory):
    base_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return settings(spark, base_conf | {CHECKPOINT_SETTING: str(directory)})


def test_replace_can_change_schema_and_read_from_same_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    write_result = warehouse.replace(
        "numbers", warehouse.read("numbers").select((F.col("id") * 2).alias("double"))
    )
    assert write_result.row_count == spark.read.parquet(write_result.path).count() == 3
    assert_same_rows(warehouse.read("numbers").select("double"), [(0,), (2,), (4,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("stop")).otherwise(1)
    )
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_empty_table_preserves_columns(spark, warehouse):
    empty_df = spark.range(0).withColumn("part", F.lit(1))
    for partition_by in (None, "part"):
        assert warehouse.replace("numbers", empty_df, partition_by).row_count == 0
        assert (
            warehouse.read("numbers").columns == ["id", "part"]
            and warehouse.read("numbers").isEmpty()
        )


def test_replace_partition_preserves_other_partition_files(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(
        spark.range(6).select((F.col("id") % 3).alias("part"), "id"),
        partition_by="part",
    )
    unchanged_files = {path for path in table.read().inputFiles() if "part=0" in path}
    table.replace_partition(
        spark.range(9, 10).select(F.lit(1).cast("long").alias("part"), "id"), "part", 1
    )
    table.replace_partition(table.read().filter("false"), "part", 2)
    assert_same_rows(warehouse.read("numbers"), [(0, 0), (0, 3), (1, 9)])
    assert unchanged_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="partitioned by part"):
        table.append(table.read())


def test_second_writer_fails_on_commit_conflict(spark, warehouse):
    first_writer = warehouse.table("numbers")
    second_writer = warehouse.table("numbers")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(5))
    assert warehouse.read("numbers").count() == 1


def test_linked_and_superseded_files_are_never_removed(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    table = warehouse.table("numbers")
    table.link(tmp_path / "given", spark.range(0).schema)
    append_result = table.append(spark.range(2, 3))
    assert table.read().count() == 3 and table.superseded_folders() == []
    table.replace(spark.range(1))
    assert table.superseded_folders() == [append_result.path]
    assert spark.read.parquet(str(tmp_path / "given"), append_result.path).count() == 3


def test_last_number_tracks_latest_log_entry(warehouse):
    for entry_number in range(20):
        assert warehouse.root.last_number() == entry_number
        warehouse.root.write_note(format_entry_name(entry_number + 1), {})


def test_relative_root_resolves_to_absolute_uri(spark):
    assert Warehouse(spark, "lab").root.path == f"file:{Path.cwd()}/lab"


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")


def test_intermediate_results_are_stored_in_checkpoint_dir(spark, tmp_path):
    with use_scratch_dir(spark, tmp_path):
        assert Path(new_scratch_folder(spark, "test").path).parent == tmp_path
        materialized = materialize(spark.range(5), total=F.sum("id"))
    assert (materialized.n_rows, materialized.totals, materialized.frame.count()) == (
        5,
        {"total": 10},
        5,
    )
    materialized.discard()
    assert not list(tmp_path.iterdir())


def test_tidy_removes_intermediates_not_referenced_by_result(spark, tmp_path):
    @tidy
    def inner():
        first, _ = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(9)),
        )
        return first.frame

    @tidy
    def outer():
        return materialize(inner()).frame.union(materialize(spark.range(0)).frame)

    with use_scratch_dir(spark, tmp_path):
        preexisting = materialize(spark.range(5))
        result_df = outer()
    assert (
        preexisting.frame.count(),
        result_df.count(),
        len(list(tmp_path.iterdir())),
    ) == (5, 3, 3)
