"""Headed CSV files of one or many series, read as typed long series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import clean_double, parse_utc_text, require_columns


def read_series_csv(
    spark: SparkSession,
    path: str,
    ts: str,
    values: Sequence[str] | Mapping[str, str],
    series_column: str | None = None,
) -> DataFrame:
    """Read a headed CSV with every column as text, then type it.

    The time column is parsed with ``parse_utc_text`` and rows whose time
    does not parse are dropped; value columns become doubles with bad
    numbers as NULL. ``values`` may map raw column names to output names.
    With ``series_column`` the value columns are unpivoted into one long
    series per column, named in that column.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    mapping = dict(values) if isinstance(values, Mapping) else {v: v for v in values}
    require_columns(raw, [ts, *mapping], f"series file {path}")
    typed = raw.select(
        parse_utc_text(ts).alias("ts"),
        *[clean_double(F.col(f"`{src}`").try_cast("double")).alias(dst) for src, dst in mapping.items()],
    ).where(F.col("ts").isNotNull())
    if series_column is None:
        return typed
    return typed.unpivot("ts", list(mapping.values()), series_column, "value")


def select_series(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns by raw name and rename them (raw name -> output name)."""
    require_columns(df, list(mapping), "series table")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def coerce_numeric(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Cast columns to double: bad values become NULL, or fail the job when ``strict``."""
    cast = (lambda c: F.col(c).cast("double")) if strict else (lambda c: F.col(c).try_cast("double"))
    return df.withColumns({c: clean_double(cast(c)) for c in cols})
