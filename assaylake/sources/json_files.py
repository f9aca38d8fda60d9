"""Read delivered JSON documents of the form `{"proteins": [record, ...]}`.

Each document is parsed into records and validated in the task that scans it. Spark's built-in parsers reject
long strings, long numbers, deep nesting and large documents, and cannot distinguish these from malformed JSON.
Documents are therefore parsed in Arrow batches, using the same code path for all sizes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from assaylake import schemas
from assaylake.functions.json_values import (
    JSON_TYPES,
    RawNumber,
    to_json_text,
    parse_json,
)
from assaylake.schemas import (
    FLAG,
    NESTED_METRICS,
    NUMBER,
    TEXT,
    WHOLE,
    get_source_name,
    struct_of,
)
from assaylake.sources.deliveries import (
    ACCEPTED,
    FILE_COLUMNS,
    UNREADABLE,
    read_text_files,
)

RECORD_SCHEMA = struct_of(
    schemas.PROTEIN_SCHEMA, developability_metrics=schemas.DELIVERED_METRICS_SCHEMA
)
VALIDATION_RESULT_SCHEMA = struct_of(
    status=TEXT, n_records=WHOLE, n_without_metrics=WHOLE, content=TEXT
)

# Approximate number of source characters per output row and per Arrow batch.
CHUNK_CHARS = 2**22


def json_from_folder(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read the JSON file at `path`, or all files under it, into rows with a `content` column.

    With `json_lines`, each line holds one record and is wrapped as a separate document. These files are
    read in splits, and a malformed line is rejected without affecting the rest of its file. Otherwise,
    each file is read by a single task and must fit in its memory.
    """
    text_df = read_text_files(spark, path, by_line=json_lines)
    wrapped_content = F.concat(F.lit('{"proteins": ['), "content", F.lit("]}"))
    return text_df.withColumn("content", wrapped_content) if json_lines else text_df


def validate_documents(files: DataFrame) -> DataFrame:
    """Validate each file, returning `n_records`, `n_without_metrics`, `status` and, if rejected, its `content`.

    For readable files, the status is the first match among `invalid_json`, `missing_key`, `empty`,
    `missing_metrics` and `ok`.
    """
    return _map_documents(
        files, lambda content: [_parse_document(content)[0]], VALIDATION_RESULT_SCHEMA
    )


def split_documents(files: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Return the output of `validate_documents` plus the parsed `records` of accepted files.

    Fields are matched to `schema` by exact name. Large documents are chunked across multiple rows,
    and only the first row has a status.
    """
    convert = _make_converter(schema)

    def chunk_records(content: str | None) -> Iterator[dict]:
        result, records = _parse_document(content)
        if result["status"] != ACCEPTED:
            yield result
            return
        chunk_size = max(len(records) * CHUNK_CHARS // len(content), 1)
        for start in range(0, len(records), chunk_size):
            yield {
                **({} if start else result),
                "records": list(map(convert, records[start : start + chunk_size])),
            }

    return _map_documents(
        files,
        chunk_records,
        struct_of(VALIDATION_RESULT_SCHEMA, records=ArrayType(schema)),
    )


def count_record_fields(files: DataFrame) -> DataFrame:
    """Count each file's records by field name (`member`), nesting (`in_metrics`) and `json_type`.

    `is_whole` is true only for integers of up to 18 digits. `status` is the file's validation status.
    """
    key_schema = struct_of(in_metrics=FLAG, member=TEXT, json_type=TEXT, is_whole=FLAG)

    def iter_fields(obj: Any, in_metrics: bool = False) -> Iterator[tuple]:
        for name, value in obj.items() if isinstance(obj, dict) else ():
            is_integer = (
                isinstance(value, RawNumber)
                and (digits := value.lstrip("-")).isdigit()
                and len(digits) <= 18
            )
            yield in_metrics, name, JSON_TYPES[type(value)], is_integer
            if name == NESTED_METRICS and not in_metrics:
                yield from iter_fields(value, in_metrics=True)

    def count_fields(content: str | None) -> Iterator[dict]:
        result, records = _parse_document(content)
        for key, count in Counter(
            field for record in records for field in iter_fields(record)
        ).items():
            yield dict(
                zip(key_schema.names, key),
                member=to_json_text(key[1]),
                status=result["status"],
                n_records=count,
            )

    return _map_documents(
        files, count_fields, struct_of(key_schema, status=TEXT, n_records=WHOLE)
    )


def _parse_document(content: str | None) -> tuple[dict, list]:
    """Return a document's validation result (see `VALIDATION_RESULT_SCHEMA`) and its `proteins` records."""
    try:
        document = parse_json(content or "")
    except ValueError:
        status, records = UNREADABLE if content is None else "invalid_json", []
    else:
        has_key = isinstance(document, dict) and "proteins" in document
        records = (
            document["proteins"]
            if has_key and isinstance(document["proteins"], list)
            else []
        )
        status = ACCEPTED if records else "empty" if has_key else "missing_key"
    n_without_metrics = sum(
        not (isinstance(r, dict) and isinstance(r.get(NESTED_METRICS), dict))
        for r in records
    )
    status = "missing_metrics" if n_without_metrics else status
    return (
        dict(
            zip(
                VALIDATION_RESULT_SCHEMA.names,
                (
                    status,
                    len(records),
                    n_without_metrics,
                    None if status == ACCEPTED else content,
                ),
            )
        ),
        records,
    )


def _make_converter(data_type: DataType) -> Callable[[Any], Any]:
    """Build a function that converts a parsed JSON value to `data_type`.

    Numeric and boolean columns become null if the JSON type does not match. String columns accept any value.
    """
    if isinstance(data_type, StructType):
        converters = [
            (get_source_name(field), _make_converter(field.dataType))
            for field in data_type
        ]
        return lambda obj: tuple(
            [convert(obj.get(name)) for name, convert in converters]
        )
    if data_type == TEXT:
        return lambda value: None if value is None else to_json_text(value)
    expected_type, convert = {
        NUMBER: (RawNumber, float),
        WHOLE: (RawNumber, int),
        FLAG: (bool, bool),
    }[data_type]
    return lambda value: convert(value) if isinstance(value, expected_type) else None


def _map_documents(
    files: DataFrame, map_fn: Callable[[str | None], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Flat-map `map_fn` over each file's content, returning `FILE_COLUMNS` followed by the columns of `schema`."""
    files = files.select(*FILE_COLUMNS, "content")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, n_chars = [], [], 0
            for index, content in enumerate(text.as_py() for text in batch["content"]):
                rows.extend(map_fn(content))
                source_indices += [index] * (len(rows) - len(source_indices))
                n_chars += len(content or "")
                if rows and (n_chars >= CHUNK_CHARS or index == batch.num_rows - 1):
                    results = pa.RecordBatch.from_pylist(rows, arrow_schema)
                    file_metadata = batch.select(FILE_COLUMNS).take(source_indices)
                    yield pa.record_batch(
                        [*file_metadata.columns, *results.columns],
                        [*FILE_COLUMNS, *schema.names],
                    )
                    source_indices, rows, n_chars = [], [], 0

    return files.mapInArrow(
        map_batches, struct_of(files.schema[: len(FILE_COLUMNS)], schema)
    )
