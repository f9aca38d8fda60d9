"""Schema evolution: extend the declared schemas with any new columns in a delivery, keeping their source names."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from assaylake.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from assaylake.schemas import (
    DELIVERED_AS,
    FLAG,
    NESTED_METRICS,
    NUMBER,
    TEXT,
    WHOLE,
    struct_of,
)
from assaylake.sources.csv_files import CsvFiles
from assaylake.sources.deliveries import is_accepted
from assaylake.sources.json_files import count_record_fields

log = logging.getLogger(__name__)

BOOLEAN_PATTERN = r"(?i)\A *+(?:true|false) *+\z"

# Ordered from narrowest to widest. A value's type mask (`fit`) has one bit set for each type that can hold it.
CANDIDATE_TYPES = (WHOLE, NUMBER, FLAG, TEXT)


def infer_csv_schema(csv: CsvFiles, declared: StructType) -> StructType:
    """Extend `declared` with any new CSV columns in header order, using the narrowest compatible type for each."""
    value = F.col("value")
    type_mask = _compatible_type_mask(
        value.rlike(INTEGER_PATTERN),
        value.rlike(DECIMAL_PATTERN),
        value.rlike(BOOLEAN_PATTERN),
        value.isNotNull(),
    )
    # Only the first occurrence of a duplicate column name is loaded, so infer the type from that one alone.
    header = F.transform(
        "header",
        lambda name, i: F.when(F.array_position("header", name) == i + 1, name),
    )
    cells = (
        csv.only(csv.files.withColumn("header", header))
        .cells()
        .dropna(subset="column_name")
    )
    columns = cells.groupBy("column_name").agg(
        F.min("column_no").alias("place"), F.bit_and(type_mask).alias("fit")
    )
    ordered_columns = sorted(columns.select("place", "column_name", "fit").collect())
    return _extend_schema(
        declared,
        {row.column_name: row.fit for row in ordered_columns},
        reserved=["index", "run_id"],
    )


def infer_record_schema(documents: DataFrame, declared: StructType) -> StructType:
    """Extend the `declared` record schema and its nested metrics with any new fields in accepted documents."""
    json_type = F.col("json_type")
    type_mask = _compatible_type_mask(
        F.col("is_whole"),
        json_type == "number",
        json_type == "boolean",
        json_type != "null",
    )
    field_masks = (
        count_record_fields(documents)
        .filter(is_accepted())
        .groupBy("in_metrics", "member")
        .agg(F.bit_and(type_mask))
    )
    top_level_masks, metric_masks = {}, {}
    for in_metrics, name, mask in sorted(field_masks.collect()):
        (metric_masks if in_metrics else top_level_masks)[name] = mask
    top_level_masks.pop(NESTED_METRICS, None)
    flat_schema = StructType(
        [field for field in declared if field.name != NESTED_METRICS]
    )
    if "protein_id" not in flat_schema.names:
        top_level_masks = {"protein_id": None, **top_level_masks}
    metrics_schema = _extend_schema(
        declared[NESTED_METRICS].dataType,
        metric_masks,
        reserved=["protein_id", "run_id"],
    )
    # Parquet does not support empty structs. Fall back to a `run_id` field, which run tagging populates later.
    metrics_schema = metrics_schema or struct_of(run_id=TEXT)
    return struct_of(
        _extend_schema(
            flat_schema, top_level_masks, reserved=[NESTED_METRICS, "run_id"]
        ),
        developability_metrics=metrics_schema,
    )


def _compatible_type_mask(
    is_integer: Column, is_number: Column, is_boolean: Column, is_not_null: Column
) -> Column:
    int_bit, number_bit, bool_bit, string_bit = (
        1 << i for i in range(len(CANDIDATE_TYPES))
    )
    numeric_mask = F.when(is_integer, int_bit | number_bit | string_bit).when(
        is_number, number_bit | string_bit
    )
    return numeric_mask.when(is_boolean, bool_bit | string_bit).when(
        is_not_null, string_bit
    )


def _extend_schema(
    declared: StructType,
    type_masks: Mapping[str, int | None],
    reserved: Collection[str],
) -> StructType:
    """Return `declared` extended with the new columns in `type_masks`.

    Only empty or conflicting names get a suffix. Names are compared case-insensitively, as the table stores do.
    """
    fields = list(declared)
    used_names = {"", *(name.lower() for name in (*declared.names, *reserved))}
    source_names = {name.lower() for name in type_masks}
    for name, mask in type_masks.items():
        if name in declared.names:
            continue
        suffixed = (
            f"{name}_{suffix}"
            for suffix in count(2)
            if f"{name}_{suffix}".lower() not in source_names
        )
        stored_name = next(
            candidate
            for candidate in chain([name], suffixed)
            if candidate.lower() not in used_names
        )
        used_names.add(stored_name.lower())
        if stored_name != name:
            log.warning("The delivered column %r is stored as %r", name, stored_name)
        data_type = next(
            (
                data_type
                for i, data_type in enumerate(CANDIDATE_TYPES)
                if (mask or 0) >> i & 1
            ),
            TEXT,
        )
        fields.append(
            StructField(
                stored_name,
                data_type,
                metadata={DELIVERED_AS: name} if stored_name != name else None,
            )
        )
    return StructType(fields)
