"""The weekly feature table: 39 columns of load, weather, calendar, holidays, lags and trailing
statistics, with a dictionary describing each column.

All lag and trailing columns share one window (partitioned by series,
ordered by week), so the whole table is one Window operator after one
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import calendar_columns
from gridcast.operators import windows

LOAD_LAGS = (1, 2, 3, 4, 8, 12, 26, 52)
TEMP_LAGS = (1, 2, 4, 8, 52)
LOAD_TRAILING = (4, 8, 13, 26, 52)
TEMP_TRAILING = (4, 8, 13, 26)
TEMPERATURES = ("temperature_2m_mean", "temperature_2m_min", "temperature_2m_max")
CALENDAR = ("week_of_year", "month", "quarter", "year", "sin_week", "cos_week")
HOLIDAYS = ("holiday_count", "has_holiday")


def lag_feature_columns(keys: Sequence[str], ts: str = "week_end") -> list[F.Column]:
    return windows.lag_columns(keys, ts, "load_mw", LOAD_LAGS, "load_lag") + windows.lag_columns(
        keys, ts, "temperature_2m_mean", TEMP_LAGS, "temp_lag"
    )


def trailing_feature_columns(keys: Sequence[str], ts: str = "week_end") -> list[F.Column]:
    cols = []
    for n in LOAD_TRAILING:
        cols.append(windows.trailing_mean(keys, ts, "load_mw", n).alias(f"load_roll_mean_{n}"))
        cols.append(windows.trailing_std(keys, ts, "load_mw", n).alias(f"load_roll_std_{n}"))
    for n in TEMP_TRAILING:
        cols.append(windows.trailing_mean(keys, ts, "temperature_2m_mean", n).alias(f"temp_roll_mean_{n}"))
    return cols


def feature_table(weekly: DataFrame, keys: Sequence[str], ts: str = "week_end") -> DataFrame:
    """Weekly features from rows with load and all temperatures present; incomplete rows dropped.

    ``weekly`` holds ``keys, ts, load_mw``, the three temperatures and the
    holiday columns. Positions count the complete input rows, so each
    series loses at least its first 52 rows to the longest lag.
    """
    complete = weekly.dropna(subset=["load_mw", *TEMPERATURES])
    table = complete.select(
        *keys,
        ts,
        "load_mw",
        *TEMPERATURES,
        *calendar_columns(ts),
        F.col("holiday_count").cast("int").alias("holiday_count"),
        F.col("has_holiday").cast("int").alias("has_holiday"),
        *lag_feature_columns(keys, ts),
        *trailing_feature_columns(keys, ts),
    )
    return table.dropna()


def feature_names() -> list[str]:
    names = ["load_mw", *TEMPERATURES, *CALENDAR, *HOLIDAYS]
    names += [f"load_lag_{k}" for k in LOAD_LAGS] + [f"temp_lag_{k}" for k in TEMP_LAGS]
    for n in LOAD_TRAILING:
        names += [f"load_roll_mean_{n}", f"load_roll_std_{n}"]
    names += [f"temp_roll_mean_{n}" for n in TEMP_TRAILING]
    return names


def _describe(name: str) -> tuple[str, str]:
    fixed = {
        "load_mw": ("target", "Mean load of the Monday-to-Sunday week in MW"),
        "temperature_2m_mean": ("contemporaneous", "Weekly mean of daily mean 2 m temperature, same week"),
        "temperature_2m_min": ("contemporaneous", "Weekly mean of daily minimum 2 m temperature, same week"),
        "temperature_2m_max": ("contemporaneous", "Weekly mean of daily maximum 2 m temperature, same week"),
        "week_of_year": ("known", "ISO week number of the Sunday week label"),
        "month": ("known", "Calendar month of the Sunday week label"),
        "quarter": ("known", "Calendar quarter of the Sunday week label"),
        "year": ("known", "Calendar year of the Sunday week label"),
        "sin_week": ("known", "Sine of 2 pi times ISO week over 52"),
        "cos_week": ("known", "Cosine of 2 pi times ISO week over 52"),
        "holiday_count": ("known", "Distinct holiday dates in the week for the point's country and region"),
        "has_holiday": ("known", "1 if the week holds a holiday, else 0"),
    }
    if name in fixed:
        return fixed[name]
    kind, _, n = name.rpartition("_")
    if kind == "load_lag":
        return "lagged", f"Weekly load {n} rows (weeks) earlier"
    if kind == "temp_lag":
        return "lagged", f"Weekly mean temperature {n} rows (weeks) earlier"
    if kind == "load_roll_mean":
        return "lagged", f"Mean weekly load over the {n} previous weeks, excluding the current week"
    if kind == "load_roll_std":
        return "lagged", f"Sample deviation of weekly load over the {n} previous weeks, excluding the current week"
    if kind == "temp_roll_mean":
        return "lagged", f"Mean weekly temperature over the {n} previous weeks, excluding the current week"
    raise KeyError(name)


def feature_dictionary(table: DataFrame, keys: Sequence[str], ts: str = "week_end") -> DataFrame:
    """Position, name, role and description of each feature column of a table, in its order."""
    names = [c for c in table.columns if c not in (*keys, ts)]
    rows = [(i + 1, name, *_describe(name)) for i, name in enumerate(names)]
    return table.sparkSession.createDataFrame(rows, "position int, feature string, role string, description string")
