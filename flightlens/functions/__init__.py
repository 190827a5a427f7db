"""Column expressions used across the library."""

from flightlens.functions.parse import (
    MONTH_ABBREVIATIONS,
    WEEKDAY_NAMES,
    month_name,
    parse_int_text,
    weekday_name,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "WEEKDAY_NAMES",
    "month_name",
    "parse_int_text",
    "weekday_name",
]
