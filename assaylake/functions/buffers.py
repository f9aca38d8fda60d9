"""Parsers for free-text buffer descriptions such as `MOPS pH 7.2, 0.05% surfactant`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.text import empty_to_null

PH_PATTERN = r" [pP][hH] *+(\d++(?:\.\d++)?)"


def extract_buffer_ph(conditions: Column | str) -> Column:
    """Extract the first pH value, or null if there is none."""
    return F.regexp_extract(conditions, PH_PATTERN, 1).try_cast("double")


def buffer_name(conditions: Column | str) -> Column:
    """Extract and lowercase the text before the first pH match, or the whole string if there is no match."""
    return empty_to_null(F.lower(F.trim(F.split(conditions, PH_PATTERN, 2)[0])))
