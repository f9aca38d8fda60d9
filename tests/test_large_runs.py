"""Writes of large runs are split across many tasks so that each sorts a bounded number of rows."""

from assaylake import session
from assaylake.updates.rerun import MEASUREMENTS_BY_RUN, write_partitioned_by_run
from tests.helpers import assert_same_rows, frame, reading


def test_single_partition_input_is_written_with_bounded_rows_per_file(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200, raising=False)
    rows = [reading(mouse_id=f"M{i}", run_id=min(i // 10, 2)) for i in range(2_000)]
    measurements_df = frame(spark, "in_vivo_measurements", rows)
    table = warehouse.table(MEASUREMENTS_BY_RUN)
    assert write_partitioned_by_run(
        table, measurements_df.coalesce(1)
    ).row_count == len(rows)
    rows_per_file = (
        spark.read.parquet(*table.paths)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert max(n_rows for _, n_rows in rows_per_file) < 400
    assert_same_rows(table.read(), measurements_df)
