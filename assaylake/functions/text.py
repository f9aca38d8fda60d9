"""String normalization for identifiers and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_CHARS = " \t\N{NO-BREAK SPACE}"


def trim_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and non-breaking spaces."""
    return F.trim(text, F.lit(PADDING_CHARS))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some programs write to files."""
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def normalize_id(identifier: Column | str) -> Column:
    """Trim surrounding spaces from an identifier and convert it to uppercase."""
    return F.upper(F.trim(identifier))


def normalize_tissue(tissue: Column | str) -> Column:
    """Trim padding from a tissue name and convert it to lowercase."""
    return F.lower(trim_padding(tissue))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"
