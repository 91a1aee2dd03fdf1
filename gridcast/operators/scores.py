"""Forecast scores per series and model, skill against a baseline, and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ("n", "rmse", "mae", "mape", "smape", "mase")


def on_shared_times(forecasts: DataFrame, keys: Sequence[str], model: str, ts: str) -> DataFrame:
    """The rows at times for which every model of the series has a forecast, so that scores compare like with like."""
    rows = forecasts.where(F.col("forecast").isNotNull() & F.col("actual").isNotNull())
    models = F.size(F.collect_set(model).over(Window.partitionBy(*keys)))
    present = F.size(F.collect_set(model).over(Window.partitionBy(*keys, ts)))
    return rows.withColumn("_all", models).withColumn("_here", present).where("_all = _here").drop("_all", "_here")


def forecast_metrics(
    forecasts: DataFrame,
    group: Sequence[str],
    ts: str,
    season: int = 52,
    actual: str = "actual",
    forecast: str = "forecast",
    scale_rows: str = "all",
) -> DataFrame:
    """RMSE, MAE, MAPE, sMAPE and MASE per group; also ``zero_actuals``.

    Pairs count when both actual and forecast are non-null. MAPE skips zero
    actuals (their count is ``zero_actuals``) and sMAPE skips zero
    denominators. MASE divides MAE by the mean absolute ``season``-row
    difference of the actuals in time order, and is NULL when n <= season.
    ``scale_rows='all'`` takes that difference over every row of the group,
    ``'pairs'`` over the scored pairs only.
    """
    rows = forecasts
    if scale_rows == "pairs":
        rows = rows.where(F.col(actual).isNotNull() & F.col(forecast).isNotNull())
    w = Window.partitionBy(*group).orderBy(ts)
    seasonal_diff = F.abs(F.col(actual) - F.lag(actual, season).over(w))
    a, f = F.col(actual), F.col(forecast)
    paired = a.isNotNull() & f.isNotNull()
    e = F.when(paired, a - f)
    denom = F.abs(a) + F.abs(f)
    scored = rows.select(*group, actual, forecast, e.alias("_e"), seasonal_diff.alias("_sd"), paired.alias("_paired"),
                         denom.alias("_den"))
    agg = scored.groupBy(*group).agg(
        F.count_if(F.col("_paired")).alias("n"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.avg(F.abs("_e")).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(F.col("_paired") & (F.col(actual) != 0), F.abs(F.col("_e") / F.col(actual))))).alias("mape"),
        (F.lit(100.0) * F.avg(F.when(F.col("_paired") & (F.col("_den") != 0), F.lit(2.0) * F.abs("_e") / F.col("_den")))).alias("smape"),
        F.avg("_sd").alias("_scale"),
        F.count_if(F.col("_paired") & (F.col(actual) == 0)).alias("zero_actuals"),
    )
    mase = F.when(F.col("n") > season, F.try_divide(F.col("mae"), F.col("_scale")))
    return agg.select(*group, "n", "rmse", "mae", "mape", "smape", mase.alias("mase"), "zero_actuals")


def shared_metrics(forecasts: DataFrame, keys: Sequence[str], model: str, ts: str, season: int) -> DataFrame:
    """Scores of every model of each series on the times that all its models share; ``n`` is 0 where there are none."""
    metrics = forecast_metrics(on_shared_times(forecasts, keys, model, ts), [*keys, model], ts, season=season).drop("zero_actuals")
    every = forecasts.select(*keys, model).distinct()
    return every.join(metrics, [*keys, model], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))


def skill_and_rank(
    metrics: DataFrame,
    keys: Sequence[str],
    model: str = "model",
    baseline: str = "seasonal_naive",
    measures: Sequence[str] = ("rmse", "mae"),
    rank_by: str = "rmse",
) -> DataFrame:
    """Add ``<m>_skill`` = 100 (base - m)/base against the baseline row, and a rank.

    The baseline's scores are picked with a window over the series instead
    of a self-join. Rank orders models by ``rank_by`` ascending, NULLs last,
    ties by model name.
    """
    g = Window.partitionBy(*keys)
    out = metrics
    for m in measures:
        base = F.max(F.when(F.col(model) == baseline, F.col(m))).over(g)
        out = out.withColumn(f"{m}_skill", F.when(base != 0, F.lit(100.0) * (base - F.col(m)) / base))
    order = Window.partitionBy(*keys).orderBy(F.col(rank_by).asc_nulls_last(), F.col(model))
    return out.withColumn("rank", F.row_number().over(order).cast("int"))
