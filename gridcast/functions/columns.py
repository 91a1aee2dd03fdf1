"""Scalar column expressions used across the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation. Jobs that call them expect the session time
zone to be UTC (see ``gridcast.plans.workspace.prepare_session``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(table: DataFrame, needed: Iterable[str], called: str) -> None:
    """Refuse a table that lacks columns a job reads, naming them before any work starts."""
    absent = sorted(set(needed).difference(table.columns))
    if absent:
        raise ValueError(f"{called}: no column {', '.join(absent)} (found {', '.join(table.columns)})")


def parse_utc_text(text: Column | str) -> Column:
    """Parse raw time text to a UTC instant; anything else gives NULL.

    Accepted, after trimming blanks: ``YYYY-MM-DDTHH:MM:SS`` followed by
    ``Z`` or a numeric offset (``+HH:MM``, ``+HHMM`` or ``+HH``), and ``YYYY-MM-DD HH:MM:SS``,
    which is read as UTC. The shape is checked with cheap length and
    character tests (no regular expression per row); the cast then
    validates digits and calendar fields, so month 13 or 30 February give
    NULL. The result does not depend on the session time zone.

    Each shape has a branch of its own and none builds on another, as Spark repeats
    an expression wherever it is used: code that grows too long is never compiled by the JVM.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    n, zoned = F.length(t), F.substring(t, 11, 1) == "T"
    offset = zoned & F.substring(t, 20, 1).isin("+", "-")
    normalised = (
        F.when((n == 20) & zoned & t.endswith("Z"), t)
        .when((n == 25) & offset & (F.substring(t, 23, 1) == ":"), t)
        .when((n == 19) & (F.substring(t, 11, 1) == " "), F.concat(t, F.lit("Z")))
        .when((n == 22) & offset, F.concat(t, F.lit(":00")))
        .when((n == 24) & offset, F.concat(F.substring(t, 1, 22), F.lit(":"), F.substring(t, 23, 2)))
    )
    return normalised.try_cast("timestamp")


def clean_double(c: Column | str) -> Column:
    """Cast to double with NaN mapped to NULL (Spark's avg would propagate NaN)."""
    x = F.col(c) if isinstance(c, str) else c
    x = x.cast("double")
    return F.when(~F.isnan(x), x)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour of an instant (independent of the session time zone)."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def plus_hours(ts: Column | str, hours: Column | int) -> Column:
    """Instant shifted by a whole number of hours, exact across DST-free UTC."""
    t = F.col(ts) if isinstance(ts, str) else ts
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_seconds(F.unix_seconds(t) + h.cast("long") * F.lit(3600))


def week_end(ts_or_date: Column | str) -> Column:
    """Sunday that ends the Monday-to-Sunday week of a date or UTC instant."""
    c = F.col(ts_or_date) if isinstance(ts_or_date, str) else ts_or_date
    d = F.to_date(c)
    # weekday(): Monday = 0 ... Sunday = 6
    return F.date_add(d, F.lit(6) - F.weekday(d))
