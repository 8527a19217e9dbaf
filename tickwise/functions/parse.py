"""Parsing and validity tests for raw trace fields.

All tests are JVM-side expressions; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time is an optional minus sign followed by ASCII digits (the whole field).
TIME_PATTERN = r"\A-?[0-9]+\z"
# A metric is a decimal number: optional sign, digits with an optional fraction, optional exponent.
METRIC_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Blank means empty or white space only.
BLANK_PATTERN = r"\A\s*\z"


def is_blank(text: Column) -> Column:
    """True when the text is empty or holds only white space."""
    return text.rlike(BLANK_PATTERN)


def is_finite(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value != F.lit(float("inf")))
        & (value != F.lit(float("-inf")))
    )


def parse_time(field: Column) -> Column:
    """A 64-bit integer tick, or NULL for anything else ('1.5', '1e3', ' 5', overflow)."""
    return F.when(field.rlike(TIME_PATTERN), field.try_cast("bigint"))


def parse_metric(field: Column) -> Column:
    """A finite double, or NULL for text, NaN, infinities and overflow."""
    value = F.when(field.rlike(METRIC_PATTERN), field.try_cast("double"))
    return F.when(is_finite(value), value)


def is_status(status: Column, name: str) -> Column:
    """Status equality that ignores surrounding white space and case."""
    return F.lower(F.regexp_replace(status, r"^\s+|\s+$", "")) == F.lit(name.lower())
