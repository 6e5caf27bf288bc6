"""Column expressions shared by all jobs."""

from ledgerlens.functions.columns import (
    WHITESPACE,
    is_cancelled,
    is_missing_number,
    is_regular,
    month_key,
    nan_to_null,
    strip_whitespace,
    utc_wall_clock,
    wall_clock_as_utc,
)

__all__ = [
    "WHITESPACE",
    "is_cancelled",
    "is_missing_number",
    "is_regular",
    "month_key",
    "nan_to_null",
    "strip_whitespace",
    "utc_wall_clock",
    "wall_clock_as_utc",
]
