"""Splitting CSV text whose columns are not known in advance.

`from_csv` matches fields by position against one fixed schema, while every delivered file brings
a header of its own, so lines are split into arrays and matched by name afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_AND_COMMA_PATTERN = rf"({QUOTED_FIELD_PATTERN}|[^,]*+),"

# Quotes protect a line break only where they open a field.
RECORD_PATTERN = rf'(?:(?<![^,\n]){QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'


def split_lines(content: Column) -> Column:
    """The non-empty lines of a text with LF or CRLF line ends."""
    return F.array_remove(
        F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_records(content: Column) -> Column:
    """Like `split_lines`, but a line break inside a quoted field belongs to that field."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0)


def split_fields(line: Column) -> Column:
    """The fields of one line, unquoted and otherwise unaltered."""
    return F.transform(split_raw_fields(line), unquoted)


def split_raw_fields(line: Column) -> Column:
    """The fields of one line with their quotes. Unlike `split_fields`, this stays in generated code."""
    with_quotes = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), with_quotes).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """The text of a field, otherwise unaltered."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
