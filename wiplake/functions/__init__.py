"""Column expressions shared by batch and streaming jobs."""

from wiplake.functions.dates import (
    DATE_TEXT_PATTERN,
    month_key,
    parse_date,
    parse_timestamp,
    year_key,
)
from wiplake.functions.codes import move_type

__all__ = [
    "DATE_TEXT_PATTERN",
    "month_key",
    "move_type",
    "parse_date",
    "parse_timestamp",
    "year_key",
]
