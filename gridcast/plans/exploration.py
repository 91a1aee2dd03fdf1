"""Exploration stage: seasonal profiles, rolling statistics, recent weeks, splits and differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import resample, splits, windows
from gridcast.plans.preparation import INTERPOLATE_GAPS_SQL, KEYS, WEEKLY_LOAD_SQL, filled_hourly_table, stored_weekly_table, weekly_table

HOLDOUT_YEARS = 2
SEASON = 52

# DuckDB statement of the same result over the raw tables as views; all 24 hours per point.
HOUR_PROFILE_SQL = """
WITH f AS (""" + INTERPOLATE_GAPS_SQL + """), p AS (SELECT DISTINCT point_code FROM f),
s AS (SELECT point_code, hour FROM p, range(24) AS r(hour))
SELECT s.point_code, CAST(s.hour AS INTEGER) AS hour, avg(f.load_mw) AS load_mw, count(f.load_mw) AS n_obs
FROM s LEFT JOIN f ON f.point_code = s.point_code AND hour(f.hour_ts) = s.hour
GROUP BY 1, 2
"""

# DuckDB statement of the same result over the raw tables as views.
SPLIT_SUMMARY_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """), s AS (
  SELECT point_code, week_end,
         CASE WHEN week_end <= max(week_end) OVER (PARTITION BY point_code) - INTERVAL 2 YEAR
              THEN 'train' ELSE 'test' END AS split
  FROM y
)
SELECT point_code, split, min(week_end) AS first_week, max(week_end) AS last_week, count(*) AS rows
FROM s GROUP BY 1, 2
"""


# DuckDB statement of the same result over the raw tables as views; weekday 0 is Monday.
WEEKDAY_PROFILE_SQL = """
WITH f AS (""" + INTERPOLATE_GAPS_SQL + """), p AS (SELECT DISTINCT point_code FROM f),
s AS (SELECT point_code, weekday FROM p, range(7) AS r(weekday))
SELECT s.point_code, CAST(s.weekday AS INTEGER) AS weekday, avg(f.load_mw) AS load_mw, count(f.load_mw) AS n_obs
FROM s LEFT JOIN f ON f.point_code = s.point_code AND isodow(f.hour_ts) - 1 = s.weekday
GROUP BY 1, 2
"""

# DuckDB statement of the same result over the raw tables as views; months of the Sunday labels.
MONTH_PROFILE_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """), p AS (SELECT DISTINCT point_code FROM y),
s AS (SELECT point_code, month FROM p, range(1, 13) AS r(month))
SELECT s.point_code, CAST(s.month AS INTEGER) AS month, avg(y.load_mw) AS load_mw, count(y.load_mw) AS n_weeks
FROM s LEFT JOIN y ON y.point_code = s.point_code AND month(y.week_end) = s.month
GROUP BY 1, 2
"""

# DuckDB statement of the same result over the raw tables as views: 52-row frames ending at the
# current week, NULL until all 52 rows exist.
ROLLING_STATS_52_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """)
SELECT point_code, week_end, load_mw,
       CASE WHEN count(load_mw) OVER w = 52 THEN avg(load_mw) OVER w END AS roll_mean,
       CASE WHEN count(load_mw) OVER w = 52 THEN stddev_samp(load_mw) OVER w END AS roll_std
FROM y
WINDOW w AS (PARTITION BY point_code ORDER BY week_end ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
"""

# DuckDB statement of the same result over the raw tables as views.
LAST_104_WEEKS_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """)
SELECT point_code, week_end, load_mw FROM y
QUALIFY row_number() OVER (PARTITION BY point_code ORDER BY week_end DESC) <= 104
"""

# DuckDB statement of the same result over the raw tables as views; rows without the earlier
# values a difference needs are left out.
DIFFERENCED_SERIES_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """), d AS (
  SELECT point_code, week_end, load_mw,
         load_mw - lag(load_mw, 1) OVER w AS diff_1, load_mw - lag(load_mw, 52) OVER w AS diff_52
  FROM y WINDOW w AS (PARTITION BY point_code ORDER BY week_end)
), e AS (
  SELECT *, diff_1 - lag(diff_1, 52) OVER (PARTITION BY point_code ORDER BY week_end) AS diff_1_52 FROM d
)
SELECT point_code, 'level' AS variant, week_end, load_mw AS value FROM e WHERE load_mw IS NOT NULL
UNION ALL SELECT point_code, 'diff_1', week_end, diff_1 FROM e WHERE diff_1 IS NOT NULL
UNION ALL SELECT point_code, 'diff_52', week_end, diff_52 FROM e WHERE diff_52 IS NOT NULL
UNION ALL SELECT point_code, 'diff_1_52', week_end, diff_1_52 FROM e WHERE diff_1_52 IS NOT NULL
"""


# DuckDB statement of the same result over the raw tables as views: train up to the last week
# minus two calendar years, test steps numbered from 1.
HOLDOUT_SPLIT_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """), s AS (
  SELECT point_code, week_end, load_mw,
         CASE WHEN week_end <= max(week_end) OVER (PARTITION BY point_code) - INTERVAL 2 YEAR
              THEN 'train' ELSE 'test' END AS split
  FROM y
)
SELECT point_code, week_end, load_mw, split,
       CASE WHEN split = 'test'
            THEN CAST(row_number() OVER (PARTITION BY point_code, split ORDER BY week_end) AS INTEGER) END AS h
FROM s
"""


def weekday_profile_of(filled: DataFrame) -> DataFrame:
    return resample.slot_profile(filled, KEYS, F.weekday("hour_ts"), range(7), "load_mw", "weekday")


def hour_profile_of(filled: DataFrame) -> DataFrame:
    return resample.slot_profile(filled, KEYS, F.hour("hour_ts"), range(24), "load_mw", "hour")


def month_profile_of(weekly: DataFrame) -> DataFrame:
    return resample.slot_profile(
        weekly, KEYS, F.month("week_end"), range(1, 13), "load_mw", "month", count_name="n_weeks"
    )


def rolling_stats_of(weekly: DataFrame) -> DataFrame:
    return weekly.select(
        *KEYS,
        "week_end",
        "load_mw",
        windows.trailing_mean(KEYS, "week_end", "load_mw", 52, include_current=True).alias("roll_mean"),
        windows.trailing_std(KEYS, "week_end", "load_mw", 52, include_current=True).alias("roll_std"),
    )


def last_weeks_of(weekly: DataFrame, weeks: int = 104) -> DataFrame:
    w = Window.partitionBy(*KEYS).orderBy(F.desc("week_end"))
    return weekly.where(F.col("load_mw").isNotNull()).withColumn("_r", F.row_number().over(w)).where(
        F.col("_r") <= weeks
    ).select(*KEYS, "week_end", "load_mw")


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hourly load per point and weekday (Monday = 0), all seven present."""
    return weekday_profile_of(filled_hourly_table(spark, folder))


def hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hourly load per point and UTC hour of day, all 24 present."""
    return hour_profile_of(filled_hourly_table(spark, folder))


def month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of weekly load per point and month of the week label, all twelve present."""
    return month_profile_of(weekly_table(spark, folder))


def rolling_stats_52(spark: SparkSession, folder: str) -> DataFrame:
    """52-week rolling mean and sample deviation including the current week."""
    return rolling_stats_of(weekly_table(spark, folder))


def last_104_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The 104 most recent weekly rows of each point (a per-point top-k)."""
    return last_weeks_of(weekly_table(spark, folder), 104)


def holdout_table(spark: SparkSession, folder: str) -> DataFrame:
    weekly = stored_weekly_table(spark, folder).select(*KEYS, "week_end", "load_mw")
    return splits.holdout_split(weekly, KEYS, "week_end", years=HOLDOUT_YEARS)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows marked train/test with a two-year holdout ending at each point's last week."""
    return holdout_table(spark, folder)


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First week, last week and row count of each point's train and test parts."""
    return holdout_table(spark, folder).groupBy(*KEYS, "split").agg(
        F.min("week_end").alias("first_week"), F.max("week_end").alias("last_week"), F.count(F.lit(1)).alias("rows")
    )


def differenced_table(spark: SparkSession, folder: str) -> DataFrame:
    return windows.differenced(weekly_table(spark, folder), KEYS, "week_end", "load_mw", season=SEASON)


def differenced_series(spark: SparkSession, folder: str) -> DataFrame:
    """Level, first, seasonal and first-then-seasonal differences of weekly load."""
    return differenced_table(spark, folder)


def stl_of(weekly: DataFrame) -> DataFrame:
    from gridcast.operators.stl import stl_decomposition as stl

    return stl(weekly, KEYS, "week_end", "load_mw", period=SEASON)


def pairs_of(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("temperature_2m_mean").isNotNull()).select(
        *KEYS, "week_end", "load_mw", "temperature_2m_mean"
    )


def stl_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, seasonal (period 52) and residual parts of each point's weekly load."""
    from gridcast.plans.workspace import prepare_session

    prepare_session(spark)
    return stl_of(weekly_table(spark, folder))


def load_temperature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly load against same-week station mean temperature per point (weeks with both)."""
    from gridcast.plans.covariates import join_weekly_temperature

    return pairs_of(join_weekly_temperature(spark, folder))


def explore_load_series(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every exploratory table per point and returns (table, rows) for each.

    The raw telemetry is scanned and shuffled once: the gap-filled hourly
    table and the weekly table are written first, and every exploratory
    table is derived from those written tables.
    """
    from gridcast.operators import covariates as cov
    from gridcast.plans.covariates import weekly_temperature_table
    from gridcast.plans.preparation import with_month
    from gridcast.plans.workspace import output_dir, prepare_session, read_table, write_table

    prepare_session(spark)
    out = f"{output_dir(spark, folder)}/exploration"
    filled = write_table(
        with_month(filled_hourly_table(spark, folder)), f"{out}/hourly_filled", ["month"],
        sort_by=["month", *KEYS, "hour_ts"],
    ).drop("month")
    weekly = write_table(
        resample.resample_mean(filled.select(*KEYS, "hour_ts", "load_mw"), KEYS, "hour_ts", "load_mw", "week", "week_end"),
        f"{out}/weekly_load",
    )
    joined = cov.join_weekly_temperature(
        weekly, read_table(spark, folder, "metering_points"), weekly_temperature_table(spark, folder)
    )
    tables = {
        "weekday_profile": weekday_profile_of(filled),
        "hour_profile": hour_profile_of(filled),
        "month_profile": month_profile_of(weekly),
        "rolling_stats_52": rolling_stats_of(weekly),
        "last_104_weeks": last_weeks_of(weekly, 104),
        "stl_decomposition": stl_of(weekly),
        "load_temperature_pairs": pairs_of(joined),
    }
    counts = []
    for name, df in tables.items():
        written = write_table(df, f"{out}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
