"""Column expressions shared by the operators."""

from tickwise.functions.exact import exact, exact_to_double
from tickwise.functions.format import double_text
from tickwise.functions.parse import (
    is_blank,
    is_finite,
    is_status,
    parse_metric,
    parse_time,
)

__all__ = [
    "double_text",
    "exact",
    "exact_to_double",
    "is_blank",
    "is_finite",
    "is_status",
    "parse_metric",
    "parse_time",
]
