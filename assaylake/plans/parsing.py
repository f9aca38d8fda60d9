"""Parse delivered CSV and JSON files into typed rows without writing any tables.

Each file is accepted or rejected as a whole. Undeclared columns are ignored unless
`keep_new_columns` is set, which costs an extra scan for schema inference.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.operators.joins import broadcast_if_small
from assaylake.operators.ordering import (
    MAX_SLICES,
    compute_slice_bounds,
    with_running_total,
    with_slice,
)
from assaylake.quality.new_columns import infer_csv_schema, infer_record_schema
from assaylake.quality.validation import build_rejection_error
from assaylake.sources.csv_files import CsvFiles, csv_from_folder
from assaylake.sources.deliveries import FILE_COLUMNS, is_accepted, get_rejected_files
from assaylake.sources.json_files import (
    RECORD_SCHEMA,
    json_from_folder,
    split_documents,
)
from assaylake.sources.scratch import Materialized, materialize

# Small enough for a single task to sum the per-file row counts quickly.
FILES_PER_SLICE = 100_000


@dataclass(frozen=True)
class ParseResult:
    """Parsed `records` from a delivery's accepted files, and the validation status of every file (`verdicts`)."""

    records: DataFrame
    verdicts: Materialized

    @property
    def rejected(self) -> DataFrame:
        return get_rejected_files(self.verdicts.frame)

    def failure(self, strict: bool) -> Exception | None:
        """Return the first rejection as an error if no file was accepted or, in `strict` mode, any was rejected."""
        first = self.verdicts.totals["first_rejected"]
        if self.verdicts.totals["n_accepted"] and not (strict and first):
            return None
        return (
            build_rejection_error(first.file_name, first.status)
            if first
            else ValueError("No file was delivered")
        )

    def checked(self, strict: bool = True) -> DataFrame:
        """Return `records`, or raise the error from `failure` if the delivery failed validation."""
        if error := self.failure(strict):
            raise error
        return self.records


def parse_csv(
    csv: CsvFiles, declared: StructType, keep_new_columns: bool = False
) -> ParseResult:
    """Parse the CSV files that contain all `declared` columns.

    `index` is a contiguous row number, ordered by file and then by line. It is derived from a running total of
    per-file row counts, which avoids sorting the rows.
    """
    validated_files = csv.judged(declared.names)
    statuses = _materialize_file_statuses(
        csv.with_rejected_texts(validated_files), "n_rows"
    )
    row_counts = statuses.frame.filter(is_accepted()).select("file_id", "n_rows")
    file_id = F.col("file_id")
    n_files = statuses.totals["n_accepted"]
    bounds = compute_slice_bounds(
        row_counts, file_id, min(math.ceil(n_files / FILES_PER_SLICE), MAX_SLICES)
    )
    running_totals = with_running_total(
        with_slice(row_counts, file_id, bounds), [], "file_id", "n_rows"
    )
    offsets = broadcast_if_small(
        running_totals.select("file_id", "total_before"), n_files
    )

    accepted_files = validated_files.filter(is_accepted())
    schema = (
        infer_csv_schema(csv.only(accepted_files), declared)
        if keep_new_columns
        else declared
    )
    # A left join prevents Spark from broadcasting the file contents, however small their compressed size.
    files_with_offsets = accepted_files.select("file_id", "header", "body").join(
        offsets, "file_id", "left"
    )
    index = (F.col("total_before") + F.col("row_no")).alias("index")
    return ParseResult(
        csv.records(files_with_offsets, schema).select(index, "record.*"), statuses
    )


def parse_proteins(
    documents: DataFrame,
    keep_new_columns: bool = False,
    declared: StructType = RECORD_SCHEMA,
) -> ParseResult:
    """Parse protein records from JSON `documents`, leaving their metrics nested."""
    schema = infer_record_schema(documents, declared) if keep_new_columns else declared
    statuses = _materialize_file_statuses(split_documents(documents, schema), "records")
    return ParseResult(statuses.frame.select(F.inline("records")), statuses)


def read_csv(
    spark: SparkSession,
    path: str,
    declared: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, keeping all columns and adding a row index. Raise if any file is rejected.

    Columns not in `declared` are inferred as the narrowest type that fits their values across all files.
    """
    csv = csv_from_folder(spark, path, multi_line)
    return parse_csv(csv, declared or StructType(), keep_new_columns=True).checked()


def read_proteins(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read protein records from a JSON file or directory, keeping all fields. Raise if any file is rejected."""
    return parse_proteins(
        json_from_folder(spark, path, json_lines), keep_new_columns=True
    ).checked()


def _materialize_file_statuses(
    validated_files: DataFrame, extra_column: str
) -> Materialized:
    """Materialize each file's status and `extra_column`, retaining raw content only for rejected files."""
    content = F.when(~is_accepted(), F.col("content")).alias("content")
    return materialize(
        validated_files.select(*FILE_COLUMNS, "status", content, extra_column),
        n_accepted=F.count_if(is_accepted()),
        first_rejected=F.min(
            F.when(~is_accepted(), F.struct("file_id", "file_name", "status"))
        ),
    )
