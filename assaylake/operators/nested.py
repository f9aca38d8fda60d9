"""Flatten records with a nested struct into linked parent and child tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SplitRecords(NamedTuple):
    parents: DataFrame
    children: DataFrame
    incomplete: DataFrame


def split_nested(
    df: DataFrame, nested_col: str, parent_keys: Sequence[str]
) -> SplitRecords:
    """Split each record into a parent row without `nested_col` and one child row.

    A child holds the nested fields followed by the `parent_keys` columns. Both come from the same
    row, so no join is needed. Records whose nested value is null are returned as `incomplete`.
    """
    if nested_col not in df.columns:
        raise KeyError(f"Records lack the required '{nested_col}' field")
    complete = df.filter(F.col(nested_col).isNotNull())
    return SplitRecords(
        parents=complete.drop(nested_col),
        children=complete.select(f"{nested_col}.*", *parent_keys),
        incomplete=df.filter(F.col(nested_col).isNull()),
    )
