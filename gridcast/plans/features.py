"""Feature stage: the merged weekly table, calendar, lag and trailing features, folds and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import calendar_columns
from gridcast.operators import covariates as cov
from gridcast.operators import features as feat
from gridcast.operators import scaling, splits, windows
from gridcast.plans.covariates import HOLIDAY_WEEK_FEATURES_SQL, JOIN_WEEKLY_TEMPERATURE_SQL, weekly_temperature_table
from gridcast.plans.exploration import HOLDOUT_YEARS
from gridcast.plans.preparation import (
    INTERPOLATE_GAPS_SQL,
    KEYS,
    WEEKLY_LOAD_SQL,
    filled_hourly_table,
    prepared_table,
    stored_weekly_table,
    weekly_table,
)
from gridcast.plans.workspace import output_dir, prepare_session, read_table, write_table

LOOKBACK_HOURS = 168


def merged_weekly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly load with station temperatures and holiday features per point."""
    prepared = prepared_table(spark, folder, "weekly_merged")
    if prepared is not None:
        return prepared
    merged = cov.weekly_with_covariates(
        stored_weekly_table(spark, folder),
        read_table(spark, folder, "metering_points"),
        weekly_temperature_table(spark, folder),
        read_table(spark, folder, "holiday_calendar"),
    )
    return merged.select(*KEYS, "week_end", "load_mw", "n_obs", *feat.TEMPERATURES, "holiday_count", "has_holiday")


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feat.feature_table(merged_weekly_table(spark, folder), KEYS)


def complete_weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    temps = cov.join_weekly_temperature(
        weekly_table(spark, folder), read_table(spark, folder, "metering_points"), weekly_temperature_table(spark, folder)
    )
    return temps.dropna(subset=["load_mw", *feat.TEMPERATURES])


# DuckDB statement of the input rows of the lag and trailing features: weekly load rows whose
# load and three temperatures are all present.
COMPLETE_WEATHER_ROWS_SQL = """
SELECT * FROM (""" + JOIN_WEEKLY_TEMPERATURE_SQL + """)
WHERE load_mw IS NOT NULL AND temperature_2m_mean IS NOT NULL AND temperature_2m_min IS NOT NULL
  AND temperature_2m_max IS NOT NULL
"""

# Select-list pieces of the DuckDB feature statements: lags counted in rows over window w, and
# trailing statistics over frames wN of the N rows before the current one, NULL until all N exist.
LAG_COLUMNS_SQL = """
       lag(load_mw, 1) OVER w AS load_lag_1, lag(load_mw, 2) OVER w AS load_lag_2,
       lag(load_mw, 3) OVER w AS load_lag_3, lag(load_mw, 4) OVER w AS load_lag_4,
       lag(load_mw, 8) OVER w AS load_lag_8, lag(load_mw, 12) OVER w AS load_lag_12,
       lag(load_mw, 26) OVER w AS load_lag_26, lag(load_mw, 52) OVER w AS load_lag_52,
       lag(temperature_2m_mean, 1) OVER w AS temp_lag_1, lag(temperature_2m_mean, 2) OVER w AS temp_lag_2,
       lag(temperature_2m_mean, 4) OVER w AS temp_lag_4, lag(temperature_2m_mean, 8) OVER w AS temp_lag_8,
       lag(temperature_2m_mean, 52) OVER w AS temp_lag_52"""
TRAILING_COLUMNS_SQL = """
       CASE WHEN count(load_mw) OVER w4 = 4 THEN avg(load_mw) OVER w4 END AS load_roll_mean_4,
       CASE WHEN count(load_mw) OVER w4 = 4 THEN stddev_samp(load_mw) OVER w4 END AS load_roll_std_4,
       CASE WHEN count(load_mw) OVER w8 = 8 THEN avg(load_mw) OVER w8 END AS load_roll_mean_8,
       CASE WHEN count(load_mw) OVER w8 = 8 THEN stddev_samp(load_mw) OVER w8 END AS load_roll_std_8,
       CASE WHEN count(load_mw) OVER w13 = 13 THEN avg(load_mw) OVER w13 END AS load_roll_mean_13,
       CASE WHEN count(load_mw) OVER w13 = 13 THEN stddev_samp(load_mw) OVER w13 END AS load_roll_std_13,
       CASE WHEN count(load_mw) OVER w26 = 26 THEN avg(load_mw) OVER w26 END AS load_roll_mean_26,
       CASE WHEN count(load_mw) OVER w26 = 26 THEN stddev_samp(load_mw) OVER w26 END AS load_roll_std_26,
       CASE WHEN count(load_mw) OVER w52 = 52 THEN avg(load_mw) OVER w52 END AS load_roll_mean_52,
       CASE WHEN count(load_mw) OVER w52 = 52 THEN stddev_samp(load_mw) OVER w52 END AS load_roll_std_52,
       CASE WHEN count(temperature_2m_mean) OVER w4 = 4 THEN avg(temperature_2m_mean) OVER w4 END AS temp_roll_mean_4,
       CASE WHEN count(temperature_2m_mean) OVER w8 = 8 THEN avg(temperature_2m_mean) OVER w8 END AS temp_roll_mean_8,
       CASE WHEN count(temperature_2m_mean) OVER w13 = 13 THEN avg(temperature_2m_mean) OVER w13 END AS temp_roll_mean_13,
       CASE WHEN count(temperature_2m_mean) OVER w26 = 26 THEN avg(temperature_2m_mean) OVER w26 END AS temp_roll_mean_26"""
FEATURE_WINDOWS_SQL = """
WINDOW w AS (PARTITION BY point_code ORDER BY week_end),
       w4 AS (PARTITION BY point_code ORDER BY week_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w8 AS (PARTITION BY point_code ORDER BY week_end ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
       w13 AS (PARTITION BY point_code ORDER BY week_end ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING),
       w26 AS (PARTITION BY point_code ORDER BY week_end ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING),
       w52 AS (PARTITION BY point_code ORDER BY week_end ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
"""

# DuckDB statement of the same result over the raw tables as views: lags counted in rows.
LAG_FEATURES_SQL = (
    "SELECT point_code, week_end," + LAG_COLUMNS_SQL
    + "\nFROM (" + COMPLETE_WEATHER_ROWS_SQL + ")" + FEATURE_WINDOWS_SQL
)

# DuckDB statement of the same result over the raw tables as views: trailing means and deviations.
TRAILING_WINDOW_FEATURES_SQL = (
    "SELECT point_code, week_end," + TRAILING_COLUMNS_SQL
    + "\nFROM (" + COMPLETE_WEATHER_ROWS_SQL + ")" + FEATURE_WINDOWS_SQL
)

# DuckDB statement of the same result over the raw tables as views: the merged weekly rows with
# load and temperatures present, calendar, holiday, lag and trailing columns, rows with any NULL
# feature dropped.
FEATURE_TABLE_SQL = """
WITH c AS (
  SELECT r.*, h.holiday_count, h.has_holiday
  FROM (""" + COMPLETE_WEATHER_ROWS_SQL + """) r
  JOIN (""" + HOLIDAY_WEEK_FEATURES_SQL + """) h ON h.point_code = r.point_code AND h.week_end = r.week_end
), f AS (
  SELECT point_code, week_end, load_mw, temperature_2m_mean, temperature_2m_min, temperature_2m_max,
         CAST(weekofyear(week_end) AS INTEGER) AS week_of_year, CAST(month(week_end) AS INTEGER) AS month,
         CAST(quarter(week_end) AS INTEGER) AS quarter, CAST(year(week_end) AS INTEGER) AS year,
         sin(2 * pi() * weekofyear(week_end) / 52) AS sin_week, cos(2 * pi() * weekofyear(week_end) / 52) AS cos_week,
         holiday_count, has_holiday,""" + LAG_COLUMNS_SQL + "," + TRAILING_COLUMNS_SQL + """
  FROM c""" + FEATURE_WINDOWS_SQL + """)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL
"""

# DuckDB statement of the same result over the raw tables as views: three expanding folds over
# each point's feature rows, t = n div 4 test rows each.
EXPANDING_FOLDS_SQL = """
WITH r AS (
  SELECT point_code, week_end, row_number() OVER (PARTITION BY point_code ORDER BY week_end) AS pos,
         count(*) OVER (PARTITION BY point_code) AS n
  FROM (""" + FEATURE_TABLE_SQL + """)
), k AS (
  SELECT r.*, n // 4 AS t, fold FROM r, range(3) AS f(fold)
)
SELECT point_code, CAST(fold AS INTEGER) AS fold, week_end,
       CASE WHEN pos <= n - (3 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM k WHERE t > 0 AND pos <= n - (3 - fold) * t + t
"""

# DuckDB statement of the same result over the raw tables as views: train-period mean and
# population deviation per point (a zero deviation divides by 1).
STANDARDIZE_COVARIATES_SQL = """
WITH c AS (
  SELECT r.point_code, r.week_end, r.temperature_2m_mean, h.holiday_count
  FROM (""" + COMPLETE_WEATHER_ROWS_SQL + """) r
  JOIN (""" + HOLIDAY_WEEK_FEATURES_SQL + """) h ON h.point_code = r.point_code AND h.week_end = r.week_end
), s AS (
  SELECT *, CASE WHEN week_end <= max(week_end) OVER (PARTITION BY point_code) - INTERVAL 2 YEAR
                 THEN 'train' ELSE 'test' END AS split
  FROM c
), st AS (
  SELECT point_code, avg(temperature_2m_mean) AS mt, stddev_pop(temperature_2m_mean) AS st_t,
         avg(holiday_count) AS mh, stddev_pop(holiday_count) AS st_h
  FROM s WHERE split = 'train' GROUP BY 1
)
SELECT s.point_code, s.week_end, s.split,
       (s.temperature_2m_mean - st.mt) / CASE WHEN st.st_t = 0 THEN 1 ELSE st.st_t END AS temp_z,
       (s.holiday_count - st.mh) / CASE WHEN st.st_h = 0 THEN 1 ELSE st.st_h END AS holiday_z
FROM s LEFT JOIN st ON st.point_code = s.point_code
"""


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Row-counted lags of weekly load and temperature per point."""
    rows = complete_weather_rows(spark, folder)
    return rows.select(*KEYS, "week_end", *feat.lag_feature_columns(KEYS))


def trailing_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing means and deviations over previous weeks, excluding the current one."""
    rows = complete_weather_rows(spark, folder)
    return rows.select(*KEYS, "week_end", *feat.trailing_feature_columns(KEYS))


# DuckDB statement of the same result over the raw tables as views: ISO week, calendar month,
# quarter and year of each week label, and the week's angle on a 52-week circle.
CALENDAR_FEATURES_SQL = """
SELECT point_code, week_end, CAST(weekofyear(week_end) AS INTEGER) AS week_of_year,
       CAST(month(week_end) AS INTEGER) AS month, CAST(quarter(week_end) AS INTEGER) AS quarter,
       CAST(year(week_end) AS INTEGER) AS year,
       sin(2 * pi() * weekofyear(week_end) / 52) AS sin_week, cos(2 * pi() * weekofyear(week_end) / 52) AS cos_week
FROM (""" + WEEKLY_LOAD_SQL + """)
"""


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """ISO week, month, quarter, year and cyclical week of each weekly label."""
    return weekly_table(spark, folder).select(*KEYS, "week_end", *calendar_columns("week_end"))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 39-column weekly feature table; writes it and its column dictionary."""
    out = output_dir(spark, folder)
    table = write_table(feature_rows(spark, folder), f"{out}/weekly_features")
    write_table(feat.feature_dictionary(table, KEYS), f"{out}/feature_dictionary")
    return table


def feature_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Name, role and description of each column of the weekly feature table as it is built."""
    return feat.feature_dictionary(build_feature_table(spark, folder), KEYS)


def feature_row_losses(spark: SparkSession, folder: str) -> DataFrame:
    """How many weeks of each point reach the feature table, and why a point has none there."""
    prepare_session(spark)
    weekly = write_table(merged_weekly_table(spark, folder), f"{output_dir(spark, folder)}/_work/feature_row_losses")
    complete = F.greatest(*[F.col(c).isNull() for c in feat.TEMPERATURES]) == F.lit(False)
    counts = weekly.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("weekly_rows"), F.count_if(complete).alias("temperature_rows")
    )
    kept = feat.feature_table(weekly, KEYS).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("feature_rows"))
    weather = weekly_temperature_table(spark, folder).select("station_code", F.lit(True).alias("_weather")).distinct()
    points = read_table(spark, folder, "metering_points").join(weather, "station_code", "left").groupBy(*KEYS).agg(
        F.max(F.col("station_code").isNotNull()).alias("_station"), F.max("_weather").alias("_weather")
    )
    reason = (
        F.when(F.col("feature_rows") > 0, None)
        .when(F.col("_station").isNull(), "unknown_point")
        .when(~F.col("_station"), "no_station")
        .when(F.col("_weather").isNull(), "no_weather")
        .when(F.col("temperature_rows") == 0, "no_common_weeks")
        .otherwise("short_history")
    )
    return counts.join(kept, list(KEYS), "left").join(points, list(KEYS), "left").select(
        *KEYS, "weekly_rows", "temperature_rows", F.coalesce("feature_rows", F.lit(0)).alias("feature_rows"), reason.alias("reason")
    )


def temperatures_for_all_points(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly load with station temperatures, or those of the network total's station where a point has none.

    Also writes the feature table built from these temperatures, which keeps points without weather.
    """
    prepare_session(spark)
    out = output_dir(spark, folder)
    central = read_table(spark, folder, "metering_points").where("zone = 'ALL' and station_code is not null").agg(
        F.min_by("station_code", "point_id").alias("station_code")
    )
    proxy = weekly_temperature_table(spark, folder).dropna(subset=list(feat.TEMPERATURES)).join(central, "station_code").select(
        "week_end", F.struct(*feat.TEMPERATURES).alias("_proxy")
    )
    own = F.greatest(*[F.col(c).isNull() for c in feat.TEMPERATURES]) == F.lit(False)
    joined = merged_weekly_table(spark, folder).join(proxy, "week_end", "left").withColumn("_own", own)
    filled = joined.select(
        *KEYS, "week_end", "load_mw",
        *[F.when(F.col("_own"), F.col(c)).otherwise(F.col("_proxy")[c]).alias(c) for c in feat.TEMPERATURES],
        "holiday_count", "has_holiday",
        F.when(F.col("_own"), "station").when(F.col("_proxy").isNotNull(), "proxy").alias("source"),
    )
    filled = write_table(filled, f"{out}/weekly_all_temperatures")
    write_table(feat.feature_table(filled, KEYS), f"{out}/weekly_features_all_points")
    return filled.select(*KEYS, "week_end", "load_mw", *feat.TEMPERATURES, "source")


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three expanding cross-validation folds over each point's feature rows."""
    return splits.expanding_folds(feature_rows(spark, folder), KEYS, "week_end", k=3)


def standardize_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of weekly temperature and holiday count from train-period statistics."""
    rows = merged_weekly_table(spark, folder).dropna(subset=["load_mw", *feat.TEMPERATURES])
    split = splits.holdout_split(rows, KEYS, "week_end", years=HOLDOUT_YEARS)
    scaled = scaling.standard_scale(split, KEYS, {"temperature_2m_mean": "temp_z", "holiday_count": "holiday_z"})
    return scaled.select(*KEYS, "week_end", "split", "temp_z", "holiday_z")


# DuckDB statement of the hourly split used by the recurrent model: non-null gap-filled hours,
# train up to the last hour minus two calendar years.
HOURLY_SPLIT_SQL = """
SELECT point_code, hour_ts, load_mw,
       CASE WHEN hour_ts <= max(hour_ts) OVER (PARTITION BY point_code) - INTERVAL 2 YEAR
            THEN 'train' ELSE 'test' END AS split
FROM (""" + INTERPOLATE_GAPS_SQL + """) WHERE load_mw IS NOT NULL
"""

# DuckDB statement of the same result over the raw tables as views: the train range per point,
# a zero range dividing by 1.
MINMAX_SCALE_SQL = """
WITH s AS (""" + HOURLY_SPLIT_SQL + """), st AS (
  SELECT point_code, min(load_mw) AS lo, max(load_mw) AS hi FROM s WHERE split = 'train' GROUP BY 1
)
SELECT s.point_code, s.hour_ts, s.split,
       (s.load_mw - st.lo) / CASE WHEN st.hi - st.lo = 0 THEN 1 ELSE st.hi - st.lo END AS scaled
FROM s LEFT JOIN st ON st.point_code = s.point_code
"""

# DuckDB statement of the same result over the raw tables as views: train rows after the first
# 168 are window targets; the last max(1, floor(n / 10)) of them are for validation.
VALIDATION_TAIL_SQL = """
WITH t AS (
  SELECT point_code, hour_ts AS target_ts FROM (""" + HOURLY_SPLIT_SQL + """) WHERE split = 'train'
  QUALIFY row_number() OVER (PARTITION BY point_code ORDER BY hour_ts) > 168
), r AS (
  SELECT *, row_number() OVER (PARTITION BY point_code ORDER BY target_ts DESC) AS back,
         count(*) OVER (PARTITION BY point_code) AS n
  FROM t
)
SELECT point_code, target_ts, CASE WHEN back <= greatest(1, floor(n * 0.1)) THEN 'validation' ELSE 'fit' END AS role
FROM r
"""


def hourly_split_table(spark: SparkSession, folder: str, filled: DataFrame | None = None) -> DataFrame:
    """Known hours of ``filled``, by default the gap-filled hourly load, split into train and the last two years."""
    hourly = (filled_hourly_table(spark, folder) if filled is None else filled).where(F.col("load_mw").isNotNull()).select(*KEYS, "hour_ts", "load_mw")
    return splits.holdout_split(hourly, KEYS, "hour_ts", years=HOLDOUT_YEARS)


def minmax_scale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load scaled to each point's train range, test values not clipped."""
    scaled = scaling.minmax_scale(hourly_split_table(spark, folder), KEYS, "load_mw", "scaled")
    return scaled.select(*KEYS, "hour_ts", "split", "scaled")


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """168-hour lookback windows with the next hour as label, within train and test separately."""
    split = hourly_split_table(spark, folder)
    return windows.sequence_windows(split, [*KEYS, "split"], "hour_ts", "load_mw", lookback=LOOKBACK_HOURS).select(
        *KEYS, "split", "target_ts", "window", "label"
    )


def validation_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The last tenth of each point's training windows marked for validation.

    A window exists for every row after the first ``lookback`` rows of the
    split, so the windows themselves need not be built here.
    """
    split = hourly_split_table(spark, folder).where(F.col("split") == "train")
    w = Window.partitionBy(*KEYS).orderBy("hour_ts")
    targets = split.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") > LOOKBACK_HOURS)
    tail = splits.validation_tail(targets.select(*KEYS, F.col("hour_ts").alias("target_ts")), KEYS, "target_ts")
    return tail.select(*KEYS, "target_ts", "role")
