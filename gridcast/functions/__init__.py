"""Column expressions shared by the jobs: time parsing, calendar labels, numeric cleaning."""

from gridcast.functions.columns import (
    clean_double,
    hour_start,
    parse_utc_text,
    plus_hours,
    require_columns,
    week_end,
)
from gridcast.functions.calendar import calendar_columns

__all__ = [
    "calendar_columns",
    "clean_double",
    "hour_start",
    "parse_utc_text",
    "plus_hours",
    "require_columns",
    "week_end",
]
