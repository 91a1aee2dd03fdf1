"""Covariates for weekly load: station temperatures and holiday calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import require_columns, week_end
from gridcast.operators.gaps import complete_weeks

TEMPERATURE_COLUMNS = ("temperature_2m_mean", "temperature_2m_min", "temperature_2m_max")


def weekly_temperature(daily: DataFrame, key: str = "station_code") -> DataFrame:
    """Weekly means of complete daily rows per station, every week from first to last day.

    Days missing any of the three temperatures are dropped first, so weekly
    min and max are means of daily min and max. Weeks with no remaining day
    are listed with NULL values.
    """
    complete = daily.dropna(subset=list(TEMPERATURE_COLUMNS))
    weekly = complete.groupBy(key, week_end("date").alias("week_end")).agg(
        *[F.avg(c).alias(c) for c in TEMPERATURE_COLUMNS]
    )
    return complete_weeks(weekly, [key], "week_end", TEMPERATURE_COLUMNS)


def join_weekly_temperature(weekly_load: DataFrame, points: DataFrame, weekly_temp: DataFrame) -> DataFrame:
    """Each weekly load row with its point's station temperatures (NULL when unmatched)."""
    require_columns(points, ["point_code", "station_code"], "metering points")
    stations = points.select("point_code", "station_code")
    with_station = weekly_load.join(stations, "point_code", "left")
    return with_station.join(weekly_temp, ["station_code", "week_end"], "left").select(
        "point_code", "week_end", "load_mw", *TEMPERATURE_COLUMNS
    )


def holiday_weeks(calendar: DataFrame) -> DataFrame:
    """Distinct holiday dates per country, subdivision and week label."""
    require_columns(calendar, ["country_code", "subdivision", "holiday_date"], "holiday calendar")
    return calendar.select(
        "country_code", "subdivision", "holiday_date", week_end("holiday_date").alias("week_end")
    ).distinct()


def holiday_week_features(weekly: DataFrame, points: DataFrame, calendar: DataFrame) -> DataFrame:
    """``holiday_count`` (distinct holiday dates in the week) and ``has_holiday`` per weekly row.

    A calendar row applies to a point when the country matches and its
    subdivision is NULL (national) or equals the point's. Repeated rows and
    two names on one date count once. Unknown points get 0.
    """
    require_columns(points, ["point_code", "country_code", "subdivision"], "metering points")
    where = points.select("point_code", "country_code", F.col("subdivision").alias("point_subdivision"))
    weeks = weekly.select("point_code", "week_end").join(where, "point_code", "left")
    hol = holiday_weeks(calendar).withColumnRenamed("country_code", "_country")
    applies = (
        (weeks.country_code == hol._country)
        & (weeks.week_end == hol.week_end)
        & (hol.subdivision.isNull() | (hol.subdivision == weeks.point_subdivision))
    )
    matched = weeks.join(hol, applies, "left").select(weeks.point_code, weeks.week_end, hol.holiday_date)
    counts = matched.groupBy("point_code", "week_end").agg(
        F.count_distinct("holiday_date").cast("int").alias("holiday_count")
    )
    return counts.withColumn("has_holiday", (F.col("holiday_count") > 0).cast("int"))


def weekly_with_covariates(
    weekly: DataFrame, points: DataFrame, weekly_temp: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Weekly load with station temperatures, ``holiday_count`` and ``has_holiday`` in one pass.

    The weekly rows flow once through the point, temperature and calendar
    joins and one aggregation on (point, week), so the weekly series is not
    computed again for each covariate and joined back. ``collect_set`` of the
    holiday dates (a handful per week) counts distinct dates with a
    partial aggregate.
    """
    require_columns(points, ["point_code", "station_code", "country_code", "subdivision"], "metering points")
    pts = points.select(
        "point_code", "station_code", "country_code", F.col("subdivision").alias("point_subdivision")
    )
    with_temp = weekly.join(pts, "point_code", "left").join(weekly_temp, ["station_code", "week_end"], "left")
    hol = holiday_weeks(calendar).select(
        F.col("country_code").alias("_country"), F.col("subdivision").alias("_subdivision"),
        F.col("week_end").alias("_week"), "holiday_date",
    )
    applies = (
        (with_temp.country_code == hol._country)
        & (with_temp.week_end == hol._week)
        & (hol._subdivision.isNull() | (hol._subdivision == with_temp.point_subdivision))
    )
    joined = with_temp.join(hol, applies, "left")
    carried = [c for c in weekly.columns if c not in ("point_code", "week_end")] + list(TEMPERATURE_COLUMNS)
    counted = joined.groupBy("point_code", "week_end").agg(
        *[F.first(c).alias(c) for c in carried],
        F.size(F.collect_set("holiday_date")).cast("int").alias("holiday_count"),
    )
    return counted.withColumn("has_holiday", (F.col("holiday_count") > 0).cast("int"))
