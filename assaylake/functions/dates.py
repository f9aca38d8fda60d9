"""Strict parsers for the laboratory's three date formats.

Each returns null unless the text matches its format exactly and is a valid calendar date. Components
are rearranged into ISO order and cast, which is faster than a datetime pattern and accepts no other input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_long_us_date(text: Column) -> Column:
    """Parse `MM/dd/yyyy`, the format used for sampling dates."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(r"\A\d\d/\d\d/(?!0000)\d{4}\z"), iso_text.try_cast("date"))


def parse_short_us_date(text: Column) -> Column:
    """Parse `M/d/yy` (years 2000 to 2099), the format used for experiment dates."""
    pattern = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "20$3-$1-$2").try_cast("date"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
