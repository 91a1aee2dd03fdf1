"""Chronological splits: holdout by calendar offset, expanding folds, validation tails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def holdout_split(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    years: int = 0,
    days: int = 0,
    step_name: str = "h",
) -> DataFrame:
    """Mark rows ``train`` up to the series' last time minus the offset, else ``test``.

    The offset is calendar years (2020-02-29 minus 2 years is 2018-02-28)
    and/or whole days, applied to dates or timestamps without losing the time
    of day. Test rows get ``h`` = 1, 2, ... in time order; train rows NULL.
    One window partitioned by the series key does all of it.
    """
    g = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(ts).over(g)
    cutoff = _minus(last, years, days)
    is_test = F.col(ts) > F.col("_cutoff")
    marked = df.withColumn("_cutoff", cutoff).withColumn("split", F.when(is_test, "test").otherwise("train"))
    step = F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).over(w)
    return marked.withColumn(step_name, F.when(F.col("split") == "test", step).cast("int")).drop("_cutoff")


def _minus(c: Column, years: int, days: int) -> Column:
    out = c
    if years:
        out = out - F.make_ym_interval(F.lit(years), F.lit(0))
    if days:
        out = out - F.make_dt_interval(F.lit(days))
    return out


def expanding_folds(df: DataFrame, keys: Sequence[str], ts: str, k: int = 3) -> DataFrame:
    """Rows of ``k`` expanding-window folds per series: fold i trains on n-(k-i)t rows, tests on t.

    ``t = n div (k+1)``; series with t = 0 give no rows. Output columns are
    ``keys, fold, ts, role``.
    """
    g = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(ts)
    ranked = df.select(*keys, ts, F.row_number().over(w).alias("_pos"), F.count(F.lit(1)).over(g).alias("_n"))
    t = F.floor(F.col("_n") / F.lit(k + 1))
    with_folds = ranked.withColumn("_t", t).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    train_end = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_t")
    role = F.when(F.col("_pos") <= train_end, "train").when(F.col("_pos") <= train_end + F.col("_t"), "test")
    return (
        with_folds.where(F.col("_t") > 0)
        .withColumn("role", role)
        .where(F.col("role").isNotNull())
        .select(*keys, F.col("fold").cast("int").alias("fold"), ts, "role")
    )


def validation_tail(df: DataFrame, keys: Sequence[str], ts: str, fraction: float = 0.1) -> DataFrame:
    """Mark the last ``max(1, floor(n * fraction))`` rows of each series ``validation``, others ``fit``."""
    g = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(F.desc(ts))
    n = F.count(F.lit(1)).over(g)
    tail = F.greatest(F.lit(1), F.floor(n * F.lit(fraction)))
    return df.withColumn("role", F.when(F.row_number().over(w) <= tail, "validation").otherwise("fit"))
