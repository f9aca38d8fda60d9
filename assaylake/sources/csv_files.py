"""Read delivered CSV files, each with its own header.

`CsvFiles.files` has one row per file, with its `header` and data row count `n_rows`.
Jobs filter or enrich these rows and then expand them into lines, so per-file values
such as column positions are computed once per file rather than once per line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from assaylake.functions.csv_text import (
    split_raw_fields,
    split_fields,
    split_lines,
    split_records,
    unquoted,
)
from assaylake.functions.numbers import parse_decimal
from assaylake.functions.text import empty_to_null
from assaylake.operators.frames import with_columns_computed_once
from assaylake.schemas import get_source_name
from assaylake.sources.deliveries import (
    ACCEPTED,
    FILE_COLUMNS,
    UNREADABLE,
    recursive_reader,
    is_accepted,
    list_files,
    read_text_files,
)
from assaylake.sources.scratch import materialize


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files. `_lines_of` uses the `body` column of `files` to look up each file's lines.

    `with_rejected_texts` takes the output of `judged` and ensures `content` is populated for rejected files.
    """

    files: DataFrame
    _lines_of: Callable[[DataFrame], DataFrame]
    with_rejected_texts: Callable[[DataFrame], DataFrame]

    def judged(self, required_columns: Sequence[str]) -> DataFrame:
        """Validate `files`, adding each header's `missing_columns` and a `status`.

        The status is the first match among `unreadable`, `no_data`, `no_rows`, `missing_columns` and `ok`.
        """
        missing = F.array_join(
            F.array_except(F.lit(sorted(required_columns)), "header"), ","
        )
        status = (
            F.when(F.col("header").isNull(), UNREADABLE)
            .when(F.size("header") == 0, "no_data")
            .when(F.col("n_rows") == 0, "no_rows")
            .when(F.col("missing_columns") != "", "missing_columns")
            .otherwise(ACCEPTED)
        )
        return self.files.withColumn("missing_columns", missing).withColumn(
            "status", status
        )

    def only(self, files: DataFrame) -> CsvFiles:
        """Return a copy of this source restricted to the given `files`."""
        return replace(self, files=files)

    def lines(self, files: DataFrame) -> DataFrame:
        """Return one row per data line with its file's columns, a 0-based `row_no` and the still-quoted `fields`."""
        lines = self._lines_of(files.drop("content"))
        return with_columns_computed_once(
            lines, fields=split_raw_fields(F.col("line"))
        ).drop("line")

    def records(self, files: DataFrame, schema: StructType) -> DataFrame:
        """Parse each line of the accepted `files` into a `record` struct, matching `schema` columns by name.

        Empty fields, missing fields and numbers not in decimal notation become null.
        """
        indices = F.array(
            *(
                F.array_position("header", get_source_name(field)).cast("int") - 1
                for field in schema
            )
        )
        lines = self.lines(with_columns_computed_once(files, places=indices))
        raw_cols = {
            f"text_{i}": _get_field_text(F.col("places")[i]) for i in range(len(schema))
        }
        values = (
            _cast_text(F.col(raw_name), field.dataType).alias(
                field.name, metadata=field.metadata
            )
            for raw_name, field in zip(raw_cols, schema)
        )
        return (
            lines.withColumns(raw_cols)
            .withColumn("record", F.struct(*values))
            .drop("fields", "places", *raw_cols)
        )

    def cells(self) -> DataFrame:
        """Unpivot all files to one row per data line and header column, with the value as a string."""
        header_columns = F.posexplode("header").alias("column_no", "column_name")
        cells = self.lines(self.files).select(
            "file_id", "row_no", header_columns, "fields"
        )
        return cells.withColumn("value", _get_field_text(F.col("column_no"))).drop(
            "fields"
        )


def _get_field_text(index: Column) -> Column:
    return empty_to_null(unquoted(F.get("fields", index)))


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    return text.try_cast(data_type)


def csv_from_table(raw_files: DataFrame, multi_line: bool = False) -> CsvFiles:
    """Parse CSV files stored as rows with their full `content`. Requires no shuffle and supports streaming.

    With `multi_line`, quoted fields may contain line breaks.
    """
    with_lines = raw_files.withColumn(
        "lines", (split_records if multi_line else split_lines)(F.col("content"))
    )
    files = with_columns_computed_once(
        with_lines,
        header=F.when(
            F.col("content").isNotNull(),
            F.coalesce(split_fields(F.get("lines", 0)), F.array()),
        ),
        n_rows=F.greatest(F.size("lines") - 1, F.lit(0)).cast("long"),
        body=F.slice("lines", 2, F.size("lines")),
    )

    def get_lines(selected_files: DataFrame) -> DataFrame:
        lines = selected_files.select(
            "*", F.posexplode("body").alias("row_no", "line")
        ).drop("body")
        return lines.withColumn("row_no", F.col("row_no").cast("long"))

    return CsvFiles(files.drop("lines"), get_lines, lambda validated: validated)


def csv_from_folder(
    spark: SparkSession, path: str, multi_line: bool = False
) -> CsvFiles:
    """Read the CSV file at `path`, or all files under it, regardless of size.

    Large files are read in parallel splits. Lines are numbered within each split and then offset by
    the line counts of the preceding splits, so no file has to go through a single task.
    Only `multi_line` files are read whole, because a split could start inside a field.
    """
    if multi_line:
        return csv_from_table(read_text_files(spark, path), multi_line)
    listing = list_files(spark, path)
    text_df = recursive_reader(spark).text(str(path), lineSep="\n")
    raw_lines = text_df.select(
        F.input_file_name().alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.col("value").endswith("\r").alias("had_return"),
    )
    # Materialize once, because Spark may split the files differently on the next scan.
    # `place` numbers all lines; `serial` numbers only non-empty lines.
    line_id = F.when(F.col("line") != "", F.monotonically_increasing_id())
    all_lines = materialize(
        raw_lines.withColumns(
            {"place": F.monotonically_increasing_id(), "serial": line_id}
        )
    ).frame
    lines = all_lines.filter(F.col("serial").isNotNull()).drop("had_return", "place")

    splits = lines.groupBy("uri", "split").agg(
        F.count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        F.min_by("line", "serial").alias("first_line"),
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("uri").orderBy("split")
    ) - F.col("n_lines")
    layouts = (
        splits.withColumn("shift", line_offset - 1 - F.col("first_serial"))
        .groupBy("uri")
        .agg(
            F.min_by("first_line", "split").alias("header_line"),
            F.sum("n_lines").alias("n_lines"),
            F.collect_list(F.struct("uri", "split", "shift")).alias("body"),
        )
    )
    files = listing.join(layouts, "uri", "left").select(
        *FILE_COLUMNS,
        F.lit(None).cast("string").alias("content"),
        F.when(
            F.col("n_bytes").isNotNull(),
            F.coalesce(split_fields(F.col("header_line")), F.array()),
        ).alias("header"),
        F.coalesce(F.col("n_lines") - 1, F.lit(0)).alias("n_rows"),
        "body",
    )

    def get_lines(selected_files: DataFrame) -> DataFrame:
        with_offsets = lines.join(
            selected_files.select("*", F.inline("body")).drop("body"), ["uri", "split"]
        )
        numbered = with_offsets.withColumn("row_no", F.col("serial") + F.col("shift"))
        return numbered.filter(F.col("row_no") >= 0).drop(
            "uri", "split", "serial", "shift"
        )

    def with_rejected_texts(validated: DataFrame) -> DataFrame:
        rejected = materialize(
            listing.join(validated.filter(~is_accepted()), "file_id", "left_semi")
        ).frame
        return validated.drop("content").join(
            _reassemble_files(rejected, all_lines), "file_id", "left"
        )

    return CsvFiles(materialize(files).frame, get_lines, with_rejected_texts)


def _reassemble_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconstruct the files in `listing` from their `lines`, so that no other file has to be read whole.

    The line reader strips the 3-byte BOM and the trailing newline. The size difference determines which to restore.
    """
    line = F.concat("line", F.when(F.col("had_return"), "\r").otherwise("")).alias(
        "line"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", line)))[
        "line"
    ]
    texts = (
        lines.join(listing, "uri", "left_semi")
        .groupBy("uri")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
    )
    text = F.coalesce("text", F.lit(""))
    missing_bytes = F.col("n_bytes") - F.octet_length(text)
    bom = F.when(missing_bytes >= 3, "\N{BYTE ORDER MARK}").otherwise("")
    content = F.concat(
        bom, text, F.repeat(F.lit("\n"), (missing_bytes % 3).cast("int"))
    )
    return listing.join(texts, "uri", "left").select(
        "file_id", content.alias("content")
    )
