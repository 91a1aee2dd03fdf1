"""Outlook stage: forecasts beyond the data, with the model that did best on each point's holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import arima, baselines, covariates
from gridcast.plans.baselines import forecast_table
from gridcast.plans.covariates import weekly_temperature_table
from gridcast.plans.exploration import SEASON, holdout_table
from gridcast.plans.models import SARIMAX_COVARIATES, on_weekly_grid, sarima_outputs, select_best_order, standardized_split
from gridcast.plans.preparation import KEYS
from gridcast.plans.preparation import stored_weekly_table as weekly_table
from gridcast.plans.workspace import output_dir, prepare_session, read_table, write_table

WEEKS = 52


def holdout_scores(forecasts: DataFrame, test: DataFrame) -> DataFrame:
    """RMSE of each point's models that forecast all its test weeks; the others have no score.

    ``forecasts`` has point_code, model, week_end and forecast; ``test`` has point_code, week_end and load_mw.
    """
    models = forecasts.select(*KEYS, "model").distinct()
    pairs = test.join(models, list(KEYS)).join(forecasts, [*KEYS, "model", "week_end"], "left")
    error = F.col("load_mw") - F.col("forecast")
    complete = F.count("forecast") == F.count("*")
    return pairs.groupBy(*KEYS, "model").agg(F.when(complete, F.sqrt(F.avg(error * error))).alias("holdout_rmse"))


def choose_models(points: DataFrame, scored: DataFrame) -> DataFrame:
    """The model of least error per point, ties by name; naive, without a score, where no model has one."""
    order = Window.partitionBy(*KEYS).orderBy("holdout_rmse", "model")
    best = scored.where("holdout_rmse is not null").withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r")
    return points.join(best, list(KEYS), "left").withColumn("model", F.coalesce("model", F.lit("naive")))


def with_next_weeks(rows: DataFrame) -> DataFrame:
    """All rows as train part, and the ``WEEKS`` weeks after each point's last one, without load, as test part."""
    known = rows.select(*KEYS, "week_end", "load_mw", F.lit("train").alias("split"), F.lit(None).cast("int").alias("h"))
    last = rows.groupBy(*KEYS).agg(F.max("week_end").alias("last")).select("*", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("h"))
    ahead = last.select(*KEYS, F.date_add("last", F.col("h") * 7).alias("week_end"), F.lit(None).cast("double").alias("load_mw"), F.lit("test").alias("split"), "h")
    return known.unionByName(ahead)


def weekly_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's next 52 weeks, forecast by the model that scored best on its two-year holdout.

    The winner among the four baselines and the searched ARIMA model is fitted
    again to all weeks of the point. Writes every candidate's holdout score and the forecasts.
    """
    prepare_session(spark)
    out = f"{output_dir(spark, folder)}/weekly_outlook"
    columns = [*KEYS, "model", "week_end", "forecast"]
    searched = sarima_outputs(spark, folder)[0].withColumn("model", F.lit("arima"))
    test = holdout_table(spark, folder).where("split = 'test'").select(*KEYS, "week_end", "load_mw")
    scored = write_table(holdout_scores(forecast_table(spark, folder).select(columns).unionByName(searched.select(columns)), test), f"{out}/scores")
    weekly = weekly_table(spark, folder).select(*KEYS, "week_end", "load_mw")
    chosen = choose_models(weekly.select(*KEYS).distinct(), scored)
    plain = baselines.baseline_forecasts(with_next_weeks(weekly), KEYS, "week_end", "load_mw", season=SEASON)
    orders = select_best_order(spark, folder).join(chosen.where("model = 'arima'").select(*KEYS), list(KEYS), "left_semi")
    refitted = weekly.join(orders.select(*KEYS), list(KEYS), "left_semi")
    grid = with_next_weeks(on_weekly_grid(refitted, KEYS, ["load_mw"]))
    model = arima.sarima_forecast(grid, orders, KEYS, "week_end", "load_mw", beyond=True)[0].withColumn("model", F.lit("arima"))
    ahead = plain.select(*columns, "h").unionByName(model.select(*columns, "h"))
    forecasts = chosen.join(ahead, [*KEYS, "model"]).select(*KEYS, F.col("h").cast("int").alias("h"), "week_end", "model", "holdout_rmse", "forecast")
    return write_table(forecasts, f"{out}/forecasts")


def past_weather(future: DataFrame, stations: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Temperatures of each point's ``future`` weeks (point_code, h, week_end) as they were in past years, by ``scenario``.

    Scenario k repeats the weather of 52 k weeks earlier. Only scenarios that
    know the temperature of every week are kept. Weeks meet on their number
    modulo 52, so no week is compared with all others.
    """
    def slot(day: str) -> F.Column:
        return F.pmod(F.floor(F.unix_date(day) / 7), F.lit(WEEKS))

    past = temperatures.where("temperature_2m_mean is not null").select(
        "station_code", F.col("week_end").alias("past"), F.col("temperature_2m_mean").alias("temperature"), slot("week_end").alias("slot"))
    years = F.datediff("week_end", "past") / (7 * WEEKS)
    rows = future.join(stations.select(*KEYS, "station_code"), list(KEYS)).withColumn("slot", slot("week_end")).join(past, ["station_code", "slot"])
    rows = rows.withColumn("scenario", years.cast("int")).where("scenario >= 1")
    whole = F.count("*").over(Window.partitionBy(*KEYS, "scenario")) == WEEKS
    return rows.withColumn("_whole", whole).where("_whole").select(*KEYS, "scenario", "h", "week_end", "temperature")


def weather_scenario_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's next 52 weeks under the weather of every past year, to show how much load depends on it.

    The regression-ARIMA model is fitted once to all weeks of a point and
    forecasts them without covariates; the effects of temperature and
    holidays, which are linear, are added to it for each scenario.
    """
    prepare_session(spark)
    out = f"{output_dir(spark, folder)}/weather_scenarios"
    raw = ["temperature_2m_mean", "holiday_count"]
    known = write_table(standardized_split(spark, folder).select(*KEYS, "week_end", "load_mw", *raw), f"{out}/weeks")
    # Covariates are centred on their means and divided by their spread, so that both have a similar size.
    scale = known.groupBy(*KEYS).agg(*[f(c).alias(f"{n}_{c}") for c in raw for n, f in (("mean", F.avg), ("sd", F.stddev_pop))])

    def scaled(column: str, of: str) -> F.Column:
        return (F.col(column) - F.col(f"mean_{of}")) / F.when(F.col(f"sd_{of}") == 0, 1.0).otherwise(F.col(f"sd_{of}"))

    future = with_next_weeks(known).where("split = 'test'")
    train = known.join(scale, list(KEYS)).select(
        *KEYS, "week_end", "load_mw", F.lit("train").alias("split"), *[scaled(c, c).alias(z) for c, z in zip(raw, SARIMAX_COVARIATES)])
    plain = future.select(*KEYS, "week_end", "load_mw", "split", *[F.lit(0.0).alias(z) for z in SARIMAX_COVARIATES])
    base, effects = arima.sarimax_forecast(train.unionByName(plain), KEYS, "week_end", "load_mw", SARIMAX_COVARIATES, beyond=True)
    effects = effects.groupBy(*KEYS).agg(*[F.max(F.when(F.col("name") == z, F.col("value"))).alias(z) for z in SARIMAX_COVARIATES])
    points = read_table(spark, folder, "metering_points")
    holidays = covariates.holiday_week_features(future, points, read_table(spark, folder, "holiday_calendar"))
    weather = past_weather(future.select(*KEYS, "h", "week_end"), points, weekly_temperature_table(spark, folder))
    rows = (
        weather.join(holidays.select(*KEYS, "week_end", "holiday_count"), [*KEYS, "week_end"])
        .join(base.select(*KEYS, "week_end", "forecast"), [*KEYS, "week_end"], "left")
        .join(effects, list(KEYS), "left").join(scale, list(KEYS))
    )
    temperature, holiday = SARIMAX_COVARIATES
    forecast = F.col("forecast") + F.col(temperature) * scaled("temperature", raw[0]) + F.col(holiday) * scaled("holiday_count", raw[1])
    result = rows.select(*KEYS, "scenario", F.col("h").cast("int").alias("h"), "week_end", "temperature", "holiday_count", forecast.alias("forecast"))
    return write_table(result, f"{out}/forecasts")
