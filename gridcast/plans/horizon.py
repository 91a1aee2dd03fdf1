"""Horizon stage: how the error of each weekly model grows with the number of weeks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import arima
from gridcast.plans.exploration import SEASON
from gridcast.plans.models import load_grid, select_best_order
from gridcast.plans.preparation import KEYS
from gridcast.plans.workspace import output_dir, prepare_session, write_table

HORIZON = 52


def horizon_scores(grid: DataFrame, searched: DataFrame) -> DataFrame:
    """Errors of the four baselines and of ``arima`` per point and weeks ahead (``h``), over all origins.

    ``grid`` has every week of a point with its ``split``; ``searched`` has
    point_code, week_end (the origin), h and forecast. Origins are the last
    train week and all test weeks that have a later one. A baseline knows the
    loads up to its origin, by running aggregates over the grid. ``n`` counts
    the origins whose target week has a load.

    The rows of all origins and horizons shuffle to very few bytes, so Spark would take them
    for a small table and collect them on the driver to broadcast them; the hints keep the joins distributed.
    """
    week = Window.partitionBy(*KEYS).orderBy("week_end")
    so_far = week.rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("load_mw").isNotNull(), F.col("week_end"))
    rows = grid.select(
        *KEYS, "week_end", "split", "load_mw",
        F.lead("split").over(week).alias("next"), F.lag("load_mw", SEASON).over(week).alias("year_ago"),
        F.avg("load_mw").over(so_far).alias("historical_mean"), F.last("load_mw", True).over(so_far).alias("naive"),
        F.first("load_mw", True).over(so_far).alias("first"),
        (F.datediff(F.max(known).over(so_far), F.min(known).over(so_far)) / 7).alias("weeks"),
    )
    origins = rows.where("next = 'test'").select(
        *KEYS, "week_end", "historical_mean", "naive", F.when(F.col("weeks") > 0, (F.col("naive") - F.col("first")) / F.col("weeks")).alias("slope"),
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("h"),
    ).withColumn("target", F.date_add("week_end", F.col("h") * 7))
    targets = rows.where("load_mw is not null").select(*KEYS, F.col("week_end").alias("target"), F.col("load_mw").alias("actual"), "year_ago")
    pairs = origins.hint("merge").join(targets, [*KEYS, "target"]).hint("merge").join(
        searched.withColumnRenamed("forecast", "arima"), [*KEYS, "week_end", "h"], "left")
    forecasts = {
        "historical_mean": F.col("historical_mean"), "naive": F.col("naive"), "seasonal_naive": F.col("year_ago"),
        "drift": F.col("naive") + F.col("h") * F.col("slope"), "arima": F.col("arima"),
    }
    each = F.array(*[F.struct(F.lit(name).alias("model"), (F.col("actual") - value).alias("error")) for name, value in forecasts.items()])
    return pairs.select(*KEYS, "h", F.inline(each)).groupBy(*KEYS, "model", "h").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("error")).alias("mae"))


def score_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each weekly model 1 to 52 weeks ahead, forecasting anew from every week of the holdout."""
    prepare_session(spark)
    grid = write_table(load_grid(spark, folder), f"{output_dir(spark, folder)}/_work/horizon_grid")
    searched = arima.sarima_by_origin(grid, select_best_order(spark, folder), KEYS, "week_end", "load_mw", HORIZON)
    return horizon_scores(grid, searched)
