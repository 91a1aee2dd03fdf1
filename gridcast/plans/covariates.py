"""Weather and holiday stage: parse station files, weekly temperatures, holiday features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import covariates as cov
from gridcast.plans.preparation import WEEKLY_LOAD_SQL, weekly_table
from gridcast.plans.workspace import output_dir, read_table, prepare_session, write_table
from gridcast.sources import weather


# DuckDB statement of the same result over the raw tables as views: per station the latest file
# with a header line; data lines after it with a YYYY-MM-DD first cell; columns found by header name.
PARSE_WEATHER_SQL = """
WITH f AS (
  SELECT file_id, delivered_at, string_split_regex(content, '\\r?\\n') AS lines FROM weather_files
), l AS (
  SELECT file_id, i AS pos, lines[i] AS line, lower(trim(split_part(lines[i], ',', 1))) AS first_cell
  FROM f, range(1, len(lines) + 1) AS r(i)
), h AS (
  SELECT file_id, min(pos) FILTER (WHERE first_cell IN ('time', 'date')) AS header_pos,
         arg_min(trim(split_part(line, ',', 2)), pos) FILTER (WHERE first_cell = 'station') AS station_code
  FROM l GROUP BY 1
), chosen AS (
  SELECT h.file_id, h.station_code, h.header_pos,
         list_transform(string_split(hl.line, ','),
                        lambda x: lower(trim(regexp_replace(trim(x), ' \\(°C\\)$', '')))) AS header_cells
  FROM h JOIN f ON f.file_id = h.file_id
  JOIN l hl ON hl.file_id = h.file_id AND hl.pos = h.header_pos
  WHERE h.header_pos IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.station_code ORDER BY f.delivered_at DESC, h.file_id DESC) = 1
), cells AS (
  SELECT c.station_code, c.file_id, l.pos, string_split(l.line, ',') AS v, c.header_cells
  FROM chosen c JOIN l ON l.file_id = c.file_id AND l.pos > c.header_pos
), typed AS (
  SELECT station_code, file_id, pos,
         CASE WHEN regexp_full_match(trim(v[1]), '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(trim(v[1]), '%Y-%m-%d') AS DATE) END AS date,
         try_cast(trim(v[list_position(header_cells, 'temperature_2m_mean')]) AS DOUBLE) AS t_mean,
         try_cast(trim(v[list_position(header_cells, 'temperature_2m_min')]) AS DOUBLE) AS t_min,
         try_cast(trim(v[list_position(header_cells, 'temperature_2m_max')]) AS DOUBLE) AS t_max
  FROM cells
)
SELECT station_code, date,
       arg_max(CASE WHEN isnan(t_mean) THEN NULL ELSE t_mean END, pos) AS temperature_2m_mean,
       arg_max(CASE WHEN isnan(t_min) THEN NULL ELSE t_min END, pos) AS temperature_2m_min,
       arg_max(CASE WHEN isnan(t_max) THEN NULL ELSE t_max END, pos) AS temperature_2m_max,
       arg_max(file_id, pos) AS file_id
FROM typed WHERE date IS NOT NULL GROUP BY 1, 2
"""

# DuckDB statement of the same result over the raw tables as views: complete days averaged per
# Monday-to-Sunday week, every week from a station's first to last complete day.
WEEKLY_TEMPERATURE_SQL = """
WITH d AS (
  SELECT * FROM (""" + PARSE_WEATHER_SQL + """)
  WHERE temperature_2m_mean IS NOT NULL AND temperature_2m_min IS NOT NULL AND temperature_2m_max IS NOT NULL
), w AS (
  SELECT station_code, CAST(date_trunc('week', date) AS DATE) + 6 AS week_end,
         avg(temperature_2m_mean) AS temperature_2m_mean, avg(temperature_2m_min) AS temperature_2m_min,
         avg(temperature_2m_max) AS temperature_2m_max
  FROM d GROUP BY 1, 2
), g AS (
  SELECT station_code, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM w GROUP BY 1
)
SELECT g.station_code, g.week_end, w.temperature_2m_mean, w.temperature_2m_min, w.temperature_2m_max
FROM g LEFT JOIN w ON w.station_code = g.station_code AND w.week_end = g.week_end
"""

# DuckDB statement of the same result over the raw tables as views: every weekly load row with
# its point's station temperatures (NULL when unmatched).
JOIN_WEEKLY_TEMPERATURE_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """), t AS (""" + WEEKLY_TEMPERATURE_SQL + """)
SELECT y.point_code, y.week_end, y.load_mw, t.temperature_2m_mean, t.temperature_2m_min, t.temperature_2m_max
FROM y LEFT JOIN metering_points mp ON mp.point_code = y.point_code
LEFT JOIN t ON t.station_code = mp.station_code AND t.week_end = y.week_end
"""


def daily_weather_table(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return weather.parse_weather_files(read_table(spark, folder, "weather_files"))


def weekly_temperature_table(spark: SparkSession, folder: str) -> DataFrame:
    return cov.weekly_temperature(daily_weather_table(spark, folder))


def parse_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily station temperatures; writes them and the list of rejected files."""
    prepare_session(spark)
    files = read_table(spark, folder, "weather_files")
    out = output_dir(spark, folder)
    weather.rejected_files(files).write.mode("overwrite").parquet(f"{out}/weather_rejected_files")
    return write_table(weather.parse_weather_files(files), f"{out}/weather_daily")


def weekly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly station temperatures, every week from first to last complete day."""
    return weekly_temperature_table(spark, folder)


def join_weekly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly load with the point's station temperatures, every load week kept."""
    return cov.join_weekly_temperature(
        weekly_table(spark, folder),
        read_table(spark, folder, "metering_points"),
        weekly_temperature_table(spark, folder),
    )


# DuckDB statement of the same result over the raw tables as views: distinct holiday dates of the
# point's country (national or the point's subdivision) within each Monday-to-Sunday week.
HOLIDAY_WEEK_FEATURES_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """), hw AS (
  SELECT y.point_code, y.week_end, count(DISTINCT hc.holiday_date) AS cnt
  FROM y
  JOIN metering_points mp ON mp.point_code = y.point_code
  JOIN holiday_calendar hc ON hc.country_code = mp.country_code
   AND (hc.subdivision IS NULL OR hc.subdivision = mp.subdivision)
   AND hc.holiday_date BETWEEN y.week_end - 6 AND y.week_end
  GROUP BY 1, 2
)
SELECT y.point_code, y.week_end, CAST(coalesce(hw.cnt, 0) AS INTEGER) AS holiday_count,
       CAST(coalesce(hw.cnt, 0) > 0 AS INTEGER) AS has_holiday
FROM y LEFT JOIN hw ON hw.point_code = y.point_code AND hw.week_end = y.week_end
"""


def holiday_week_features(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday count and flag per point and load week."""
    return cov.holiday_week_features(
        weekly_table(spark, folder),
        read_table(spark, folder, "metering_points"),
        read_table(spark, folder, "holiday_calendar"),
    )


# DuckDB statement of the weekly modelling table that preparation writes, over the raw tables as
# views: weekly load with station temperatures and holiday counts, every load week kept.
MERGED_WEEKLY_SQL = """
SELECT y.point_code, y.week_end, y.load_mw, y.n_obs, t.temperature_2m_mean, t.temperature_2m_min,
       t.temperature_2m_max, h.holiday_count, h.has_holiday
FROM (""" + WEEKLY_LOAD_SQL + """) y
JOIN (""" + JOIN_WEEKLY_TEMPERATURE_SQL + """) t ON t.point_code = y.point_code AND t.week_end = y.week_end
JOIN (""" + HOLIDAY_WEEK_FEATURES_SQL + """) h ON h.point_code = y.point_code AND h.week_end = y.week_end
"""

# DuckDB statement of the load-temperature scatter data over the raw tables as views: weekly load
# rows whose station mean temperature is known.
LOAD_TEMPERATURE_PAIRS_SQL = """
SELECT point_code, week_end, load_mw, temperature_2m_mean
FROM (""" + JOIN_WEEKLY_TEMPERATURE_SQL + """) WHERE temperature_2m_mean IS NOT NULL
"""
