"""Row-counted window features: lags, trailing and rolling statistics, differences, sequences.

Lags and frames count rows, not dates, so a missing period is skipped over.
Every feature of one table uses the same window partitioning and order, so
Catalyst evaluates them in a single Window operator after one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(keys: Sequence[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def lag_columns(keys: Sequence[str], ts: str, col: str, lags: Sequence[int], prefix: str) -> list[Column]:
    w = ordered(keys, ts)
    return [F.lag(col, k).over(w).alias(f"{prefix}_{k}") for k in lags]


def trailing_mean(keys: Sequence[str], ts: str, col: str, n: int, include_current: bool = False) -> Column:
    """Mean over the ``n`` rows before the current one (or ending at it); NULL unless all exist."""
    frame = ordered(keys, ts).rowsBetween(-n + 1, 0) if include_current else ordered(keys, ts).rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def trailing_std(keys: Sequence[str], ts: str, col: str, n: int, include_current: bool = False) -> Column:
    """Sample deviation over the same frames as ``trailing_mean``; NULL unless all rows exist."""
    frame = ordered(keys, ts).rowsBetween(-n + 1, 0) if include_current else ordered(keys, ts).rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, F.stddev_samp(col).over(frame))


def differenced(df: DataFrame, keys: Sequence[str], ts: str, value: str, season: int = 52) -> DataFrame:
    """Long table of ``level``, ``diff_1``, ``diff_<season>`` and ``diff_1_<season>`` values."""
    w = ordered(keys, ts)
    d1 = F.col(value) - F.lag(value, 1).over(w)
    base = df.select(*keys, ts, F.col(value).alias("level"), d1.alias("diff_1"),
                     (F.col(value) - F.lag(value, season).over(w)).alias(f"diff_{season}"))
    base = base.withColumn(f"diff_1_{season}", F.col("diff_1") - F.lag("diff_1", season).over(w))
    variants = ["level", "diff_1", f"diff_{season}", f"diff_1_{season}"]
    return (
        base.select(*keys, ts, F.inline(F.array(*[
            F.struct(F.lit(v).alias("variant"), F.col(v).alias("value")) for v in variants
        ])))
        .where(F.col("value").isNotNull())
        .select(*keys, "variant", ts, "value")
    )


def sequence_windows(
    df: DataFrame, keys: Sequence[str], ts: str, value: str, lookback: int = 168, horizon: int = 1
) -> DataFrame:
    """Windows of ``lookback`` consecutive rows with the value ``horizon`` rows after as label.

    One row per label row that has a full window: ``window`` holds the
    values of rows j .. j+lookback-1 and ``label`` the value of row
    j+lookback+horizon-1, whose time is ``target_ts``.
    """
    frame = ordered(keys, ts).rowsBetween(-(lookback + horizon - 1), -horizon)
    win = F.collect_list(value).over(frame)
    return (
        df.select(*keys, F.col(ts).alias("target_ts"), win.alias("window"), F.col(value).alias("label"))
        .where(F.size("window") == lookback)
    )
