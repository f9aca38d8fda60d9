"""Helpers for the `run_id` lineage column, which links every stored row to the run that wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_run(df: DataFrame, run_id: int, id_type: str = "int") -> DataFrame:
    """Set `run_id` on every row, replacing the column in place or appending it. The id must fit in `id_type`."""
    if run_id is None:
        raise ValueError("Rows cannot be tagged without a run id")
    if id_type == "int" and not -(2**31) <= run_id < 2**31:
        raise ValueError(f"Run id {run_id} does not fit an int")
    return df.withColumn("run_id", F.lit(int(run_id)).cast(id_type))


def filter_by_run(df: DataFrame, run_id: int) -> DataFrame:
    """Return the rows of one run. The predicate is pushed down to both Parquet and database scans."""
    return df.filter(F.col("run_id") == run_id)
