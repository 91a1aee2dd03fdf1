"""Hourly grids, missing-hour runs and linear gap filling.

All three work from the known hours only. One window per series pairs each
known hour with the next known hour (``lead``); the hours in between are
generated with ``sequence``. No grid table is built and joined back, so
the only shuffle is the window's partitioning by series key, and a
series' work is bounded by its number of hours, not by how many raw
readings it had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import plus_hours


def _with_next_known(hourly: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(ts)
    known = hourly.where(F.col(value).isNotNull()).select(*keys, ts, value)
    return known.select(
        *keys,
        ts,
        value,
        F.lead(ts).over(w).alias("_next_ts"),
        F.lead(value).over(w).alias("_next_value"),
    ).withColumn(
        "_gap",
        F.coalesce(
            ((F.unix_seconds("_next_ts") - F.unix_seconds(ts)) / F.lit(3600)).cast("long") - 1,
            F.lit(0),
        ),
    )


def fill_hourly(
    hourly: DataFrame,
    keys: Sequence[str] = ("point_code",),
    ts: str = "hour_ts",
    value: str = "load_mw",
    max_gap: int | None = 3,
) -> DataFrame:
    """Complete hourly grid per series with short gaps filled linearly in time.

    Returns one row per hour from each series' first to last known hour
    with columns ``keys, ts, value, filled``. A missing run of at most
    ``max_gap`` hours between known values a (at ta) and b (at tb) gets
    a + (b - a)(t - ta)/(tb - ta); longer runs stay NULL. ``max_gap=0``
    only regularises; ``max_gap=None`` fills every inner gap.
    """
    base = _with_next_known(hourly, keys, ts, value)
    offsets = F.when(F.col("_gap") > 0, F.sequence(F.lit(0), F.col("_gap"))).otherwise(F.array(F.lit(0)))
    exploded = base.select(*keys, ts, value, "_next_value", "_gap", F.explode(offsets).alias("_k"))
    fillable = F.lit(True) if max_gap is None else (F.col("_gap") <= F.lit(max_gap))
    step = F.col("_k").cast("double") / (F.col("_gap") + 1).cast("double")
    interpolated = F.col(value) + (F.col("_next_value") - F.col(value)) * step
    is_gap = F.col("_k") > 0
    return exploded.select(
        *keys,
        plus_hours(ts, F.col("_k")).alias(ts),
        F.when(~is_gap, F.col(value)).when(fillable, interpolated).alias(value),
        (is_gap & fillable).alias("filled"),
    )


def regularize_hourly(
    hourly: DataFrame, keys: Sequence[str] = ("point_code",), ts: str = "hour_ts", value: str = "load_mw"
) -> DataFrame:
    """Every whole hour from each series' first to last known hour; NULL where absent."""
    return fill_hourly(hourly, keys, ts, value, max_gap=0).drop("filled")


def gap_runs(
    hourly: DataFrame, keys: Sequence[str] = ("point_code",), ts: str = "hour_ts", value: str = "load_mw"
) -> DataFrame:
    """Each maximal run of missing hours between known hours, with its length."""
    base = _with_next_known(hourly, keys, ts, value)
    return base.where(F.col("_gap") > 0).select(
        *keys,
        plus_hours(ts, 1).alias("run_start"),
        plus_hours("_next_ts", -1).alias("run_end"),
        F.col("_gap").cast("long").alias("hours"),
    )


def complete_weeks(df: DataFrame, keys: Sequence[str], label: str, values: Sequence[str]) -> DataFrame:
    """Add the absent weekly labels between each series' first and last label, values NULL."""
    w = Window.partitionBy(*keys).orderBy(label)
    nxt = F.lead(label).over(w)
    with_next = df.select(*keys, label, *values, nxt.alias("_next"))
    missing_weeks = F.coalesce(F.datediff("_next", label) / F.lit(7) - 1, F.lit(0)).cast("int")
    offsets = F.when(missing_weeks > 0, F.sequence(F.lit(0), missing_weeks)).otherwise(F.array(F.lit(0)))
    exploded = with_next.select(*keys, label, *values, F.explode(offsets).alias("_k"))
    return exploded.select(
        *keys,
        F.date_add(label, F.col("_k") * 7).alias(label),
        *[F.when(F.col("_k") == 0, F.col(v)).alias(v) for v in values],
    )
