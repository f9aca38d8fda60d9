"""Test that a stream's state partition count is based on its backlog size and preserved across restarts."""

from pathlib import Path

import pyarrow.parquet as pq

from assaylake import session
from assaylake.streaming.summaries import PK_SUMMARY, stream_pk_summary
from tests.helpers import make_arrow_table, assert_same_rows, reading, settings


def test_state_partitions_scale_with_backlog_and_persist_across_restarts(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20, raising=False)
    input_dir = tmp_path / "in_vivo_measurements.parquet"
    input_dir.mkdir()
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for n_values in (100, 150):
            rows = [reading(float(value)) for value in range(n_values)]
            pq.write_table(
                make_arrow_table("in_vivo_measurements", rows),
                input_dir / f"{n_values}.parquet",
            )
            summary_df = stream_pk_summary(spark, str(tmp_path), warehouse.root.path)
            assert_same_rows(
                summary_df.select("n_observations", "mean_concentration"),
                [(n_values, (n_values - 1) / 2)],
            )
            assert (
                len(
                    list(
                        Path(
                            warehouse.root.path, PK_SUMMARY, "_checkpoint/state/0"
                        ).glob("[0-9]*")
                    )
                )
                == 5
            )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.unloadOnCommit", None)
            is None
        )
