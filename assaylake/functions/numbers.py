"""Predicates and conversions for numeric measurements.

Spark orders NaN above infinity, so a plain `> 0` filter matches NaN. These predicates account for that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
INTEGER_PATTERN = r"\A *+[+-]?+\d{1,18}+ *+\z"


def is_finite(name: str) -> Column:
    """Check that the value is neither NaN nor infinite. Like the range checks below, null input yields null."""
    return F.abs(name) < math.inf


def is_non_negative(name: str) -> Column:
    """Check that the value is finite and at least 0."""
    return (F.col(name) >= 0) & (F.col(name) < math.inf)


def is_positive(name: str) -> Column:
    """Check that the value is finite and greater than 0."""
    return (F.col(name) > 0) & (F.col(name) < math.inf)


def exceeds(name: str, threshold: float) -> Column:
    """Check that the value is strictly greater than `threshold`. Infinity passes; NaN does not."""
    return (F.col(name) > threshold) & ~F.isnan(name)


def violates_rule(name: str, rule: Column) -> Column:
    """Check whether the value is NaN or fails `rule`.

    NaN is checked explicitly because Parquet statistics exclude it: a pushed-down range predicate
    alone would skip files in which NaN is the only invalid value.
    """
    return F.isnan(name) | ~rule


def is_unusable(name: str) -> Column:
    """Check whether the value is null, NaN, infinite or negative."""
    return F.col(name).isNull() | violates_rule(name, is_non_negative(name))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign, exponent and surrounding spaces as a double, or null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def geometric_mean(column: Column) -> Column:
    """Return an aggregate expression for the geometric mean of positive values."""
    return F.exp(F.avg(F.log(column)))
