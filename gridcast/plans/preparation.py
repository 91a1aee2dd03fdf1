"""Preparation stage: raw telemetry to typed hourly, gap-filled, daily and weekly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import gaps, resample
from gridcast.plans.versions import input_state, read_version, remembered
from gridcast.plans.workspace import output_dir, read_table, prepare_session, table_exists, write_table
from gridcast.sources import telemetry as tele

KEYS = ("point_code",)
MAX_GAP_HOURS = 3

# DuckDB statement of the same result over the raw tables as views; timestamps as UTC wall-clock values.
# Typed hourly load: accepted time shapes, copies counted once, NaN as null, from 2015 on.
HOURLY_LOAD_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, point_code, trim(utc_timestamp) AS t,
         CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END AS load_mw
  FROM load_telemetry
), p AS (
  SELECT reading_id, point_code, load_mw,
         CASE
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|[+-]\\d{2}:\\d{2})')
             THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ))
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
             THEN try_cast(t AS TIMESTAMP)
         END AS ts
  FROM r
)
SELECT point_code, date_trunc('hour', ts) AS hour_ts, avg(load_mw) AS load_mw,
       count(reading_id) AS n_readings
FROM p
WHERE ts IS NOT NULL AND load_mw IS NOT NULL AND ts >= TIMESTAMP '2015-01-01'
GROUP BY 1, 2
"""

# DuckDB statement of the same result over the raw tables as views; timestamps as UTC wall-clock values.
GAP_RUNS_SQL = """
WITH h AS (""" + HOURLY_LOAD_SQL + """), k AS (
  SELECT point_code, hour_ts, lead(hour_ts) OVER (PARTITION BY point_code ORDER BY hour_ts) AS next_ts FROM h
)
SELECT point_code, hour_ts + INTERVAL 1 HOUR AS run_start, next_ts - INTERVAL 1 HOUR AS run_end,
       CAST((epoch(next_ts) - epoch(hour_ts)) // 3600 - 1 AS BIGINT) AS hours
FROM k WHERE next_ts IS NOT NULL AND next_ts > hour_ts + INTERVAL 1 HOUR
"""

# DuckDB statement of the same result over the raw tables as views: the hourly grid with gaps of
# up to three hours filled linearly in time.
INTERPOLATE_GAPS_SQL = """
WITH h AS (""" + HOURLY_LOAD_SQL + """), k AS (
  SELECT point_code, hour_ts, load_mw,
         lead(hour_ts) OVER (PARTITION BY point_code ORDER BY hour_ts) AS next_ts,
         lead(load_mw) OVER (PARTITION BY point_code ORDER BY hour_ts) AS next_v
  FROM h
), g AS (
  SELECT point_code, hour_ts, load_mw, next_v,
         coalesce((epoch(next_ts) - epoch(hour_ts)) // 3600 - 1, 0) AS gap
  FROM k
)
SELECT point_code, hour_ts + to_hours(CAST(j AS BIGINT)) AS hour_ts,
       CASE WHEN j = 0 THEN load_mw
            WHEN gap <= 3 THEN load_mw + (next_v - load_mw) * j / (gap + 1) END AS load_mw,
       j > 0 AND gap <= 3 AS filled
FROM g, unnest(generate_series(0, CAST(gap AS BIGINT))) AS t(j)
"""

# DuckDB statement of the same result over the raw tables as views; weeks run Monday to Sunday.
WEEKLY_LOAD_SQL = """
SELECT point_code, CAST(date_trunc('week', hour_ts) AS DATE) + 6 AS week_end, avg(load_mw) AS load_mw,
       count(load_mw) AS n_obs
FROM (""" + INTERPOLATE_GAPS_SQL + """) WHERE load_mw IS NOT NULL GROUP BY 1, 2
"""

# DuckDB statement of the same result over the raw tables as views.
DAILY_LOAD_SQL = """
SELECT point_code, CAST(hour_ts AS DATE) AS date, avg(load_mw) AS load_mw, count(load_mw) AS n_obs
FROM (""" + INTERPOLATE_GAPS_SQL + """) WHERE load_mw IS NOT NULL GROUP BY 1, 2
"""

# DuckDB statement of the same result over the raw tables as views; timestamps as UTC wall-clock values.
# Repeat and revision counts per point.
DEDUPE_SUMMARY_SQL = """
WITH per_reading AS (
  SELECT point_code, reading_id, count(*) AS copies, any_value(trim(utc_timestamp)) AS t
  FROM load_telemetry GROUP BY 1, 2
), parsed AS (
  SELECT *, CASE
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|[+-]\\d{2}:\\d{2})')
             THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ))
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
             THEN try_cast(t AS TIMESTAMP)
         END AS ts
  FROM per_reading
)
SELECT point_code, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_readings,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       (count(ts) - count(DISTINCT ts))::BIGINT AS revised_readings
FROM parsed GROUP BY 1
"""


# DuckDB statement of the same result over the raw tables as views: every hour from each point's
# first to last hour, NULL load where the hourly table has none.
REGULARIZE_HOURLY_SQL = """
WITH h AS (""" + HOURLY_LOAD_SQL + """), b AS (
  SELECT point_code, min(hour_ts) AS lo, max(hour_ts) AS hi FROM h GROUP BY 1
), grid AS (
  SELECT point_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts FROM b
)
SELECT grid.point_code, grid.hour_ts, h.load_mw
FROM grid LEFT JOIN h ON h.point_code = grid.point_code AND h.hour_ts = grid.hour_ts
"""

# DuckDB statement of the same result over the raw tables as views: per point, distinct readings
# with a bad or too early time, and missing, filled and unfilled hours of the hourly grid.
QUALITY_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, point_code, trim(utc_timestamp) AS t FROM load_telemetry
  WHERE point_code IS NOT NULL
), p AS (
  SELECT point_code, CASE
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|[+-]\\d{2}:\\d{2})')
             THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ))
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
             THEN try_cast(t AS TIMESTAMP)
         END AS ts
  FROM r
), removed AS (
  SELECT point_code, count(*) FILTER (WHERE ts IS NULL) AS bad_timestamp,
         count(*) FILTER (WHERE ts < TIMESTAMP '2015-01-01') AS before_start
  FROM p GROUP BY 1
), g AS (
  SELECT point_code, count(*) FILTER (WHERE load_mw IS NULL OR filled) AS missing_hours,
         count(*) FILTER (WHERE filled) AS filled_hours
  FROM (""" + INTERPOLATE_GAPS_SQL + """) GROUP BY 1
), j AS (
  SELECT coalesce(removed.point_code, g.point_code) AS point_code,
         coalesce(bad_timestamp, 0) AS bad_timestamp, coalesce(before_start, 0) AS before_start,
         coalesce(missing_hours, 0) AS missing_hours, coalesce(filled_hours, 0) AS filled_hours
  FROM removed FULL JOIN g ON removed.point_code = g.point_code
)
SELECT point_code, 'bad_timestamp' AS step, bad_timestamp::BIGINT AS n FROM j
UNION ALL SELECT point_code, 'before_start', before_start::BIGINT FROM j
UNION ALL SELECT point_code, 'missing_hours', missing_hours::BIGINT FROM j
UNION ALL SELECT point_code, 'filled_hours', filled_hours::BIGINT FROM j
UNION ALL SELECT point_code, 'long_gap_hours', (missing_hours - filled_hours)::BIGINT FROM j
"""


# DuckDB statement of the same result over the raw tables as views: each distinct reading with the
# first rule it fails, in the order bad time, unknown point, before 2015, missing load.
QUARANTINE_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, point_code, trim(utc_timestamp) AS t, load_mw FROM load_telemetry
), p AS (
  SELECT reading_id, point_code, load_mw, CASE
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|[+-]\\d{2}:\\d{2})')
             THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ))
           WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
             THEN try_cast(t AS TIMESTAMP)
         END AS ts
  FROM r
), c AS (
  SELECT p.reading_id, p.point_code, CASE
           WHEN p.ts IS NULL THEN 'bad_timestamp'
           WHEN k.point_code IS NULL THEN 'unknown_point'
           WHEN p.ts < TIMESTAMP '2015-01-01' THEN 'before_start'
           WHEN p.load_mw IS NULL OR isnan(p.load_mw) THEN 'missing_load'
         END AS reason
  FROM p LEFT JOIN (SELECT DISTINCT point_code FROM metering_points) k ON k.point_code = p.point_code
)
SELECT reading_id, point_code, reason FROM c WHERE reason IS NOT NULL
"""


def hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean load per point from the raw telemetry of ``folder`` (not written)."""
    prepare_session(spark)
    return tele.hourly_load(read_table(spark, folder, "load_telemetry"))


# Session setting naming the folder of tables that prepare_load_data wrote earlier in the same
# run. The stage runner sets it after preparation so later stages read those tables instead of
# recomputing them from the raw telemetry; standalone jobs leave it unset and read the raw tables.
PREPARED_TABLES_CONF = "spark.gridcast.preparedTables"


def prepared_dir(spark: SparkSession, folder: str) -> str:
    return f"{output_dir(spark, folder)}/prepared"


def prepared_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A table written by preparation in this run, or None when the session names none for ``folder``."""
    root = spark.conf.get(PREPARED_TABLES_CONF, None)
    if not root or root != prepared_dir(spark, folder) or not table_exists(spark, f"{root}/{name}"):
        return None
    return spark.read.parquet(f"{root}/{name}")


def filled_hourly_table(spark: SparkSession, folder: str, max_gap: int | None = MAX_GAP_HOURS) -> DataFrame:
    """Complete hourly grid per point with gaps of up to ``max_gap`` hours filled."""
    if max_gap == MAX_GAP_HOURS:
        prepared = prepared_table(spark, folder, "hourly_filled")
        if prepared is not None:
            return prepared.drop("month")
    return gaps.fill_hourly(hourly_table(spark, folder), KEYS, "hour_ts", "load_mw", max_gap=max_gap)


def weekly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean of the gap-filled hourly load per point, labelled by the week's Sunday."""
    prepared = prepared_table(spark, folder, "weekly_load")
    if prepared is not None:
        return prepared
    filled = filled_hourly_table(spark, folder)
    return resample.resample_mean(filled, KEYS, "hour_ts", "load_mw", "week", "week_end")


def stored_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-filled hourly load of the telemetry as it is now, for jobs that need both it and the weekly load."""
    prepare_session(spark)
    path = f"{output_dir(spark, folder)}/stored_hourly_load"
    return remembered(spark, path, input_state(spark, folder, "load_telemetry"), lambda: filled_hourly_table(spark, folder))


def stored_weekly_table(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly load of the telemetry as it is now, for jobs that use it many times; the first of them stores it."""
    prepared = prepared_table(spark, folder, "weekly_load")
    if prepared is not None:
        return prepared
    prepare_session(spark)
    out, key = output_dir(spark, folder), input_state(spark, folder, "load_telemetry")

    def make() -> DataFrame:
        hourly = read_version(spark, f"{out}/stored_hourly_load", key)
        return weekly_table(spark, folder) if hourly is None else resample.resample_mean(hourly, KEYS, "hour_ts", "load_mw", "week", "week_end")

    return remembered(spark, f"{out}/stored_weekly_load", key, make)


def with_month(df: DataFrame, ts: str = "hour_ts") -> DataFrame:
    """Add the ``month`` partition column (first day of the UTC month of ``ts``).

    Month partitions keep the file count at tasks x months; a day partition
    would multiply it by thirty, and a point partition by the number of points.
    """
    return df.withColumn("month", F.trunc(F.to_date(ts), "month"))


def hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hourly load per point, written partitioned by month of the hour and returned."""
    hourly = with_month(hourly_table(spark, folder))
    path = f"{output_dir(spark, folder)}/hourly_load"
    written = write_table(hourly, path, ["month"], sort_by=["month", "point_code", "hour_ts"])
    return written.select("point_code", "hour_ts", "load_mw", "n_readings")


def dedupe_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Per-point repeat and revision counts; writes the de-duplicated readings."""
    prepare_session(spark)
    raw = read_table(spark, folder, "load_telemetry")
    out = output_dir(spark, folder)
    raw.dropDuplicates(["reading_id"]).write.mode("overwrite").parquet(f"{out}/telemetry_deduplicated")
    return tele.dedupe_summary(raw)


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings failing a cleaning rule with the first reason; writes clean and quarantined rows."""
    prepare_session(spark)
    classified = tele.classify_readings(
        read_table(spark, folder, "load_telemetry"), read_table(spark, folder, "metering_points")
    )
    out = output_dir(spark, folder)
    classified = write_table(classified, f"{out}/telemetry_classified", ["reason"])
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        f"{out}/telemetry_clean"
    )
    quarantined = classified.where(F.col("reason").isNotNull()).select("reading_id", "point_code", "reason")
    quarantined.write.mode("overwrite").parquet(f"{out}/telemetry_quarantined")
    return quarantined


def regularize_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly grid per point from first to last known hour, NULL where absent."""
    return gaps.regularize_hourly(hourly_table(spark, folder), KEYS)


def gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive missing hours per point."""
    return gaps.gap_runs(hourly_table(spark, folder), KEYS)


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly grid with gaps of at most three hours filled linearly in time."""
    return filled_hourly_table(spark, folder)


def zone_load(filled: DataFrame, points: DataFrame) -> DataFrame:
    """Hourly load per zone, with how many of its reporting points the sum holds and lacks."""
    zones = points.select("point_code", "zone").distinct()
    return filled.join(zones, "point_code").groupBy("zone", "hour_ts").agg(
        F.sum("load_mw").alias("load_mw"),
        F.count("load_mw").alias("n_points"),
        F.count_if(F.col("load_mw").isNull()).alias("n_missing"),
    )


def zone_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Total gap-filled hourly load of each grid zone's metering points."""
    return zone_load(filled_hourly_table(spark, folder), read_table(spark, folder, "metering_points"))


def daily_load_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap-filled load per point and UTC day."""
    filled = filled_hourly_table(spark, folder)
    return resample.resample_mean(filled, KEYS, "hour_ts", "load_mw", "day", "date")


def weekly_load_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap-filled load per point and Monday-to-Sunday week."""
    return weekly_table(spark, folder)


def quality_table(raw: DataFrame, filled: DataFrame) -> DataFrame:
    """Per point, what each cleaning step removed or filled, one row per step (all five listed).

    ``raw`` is the telemetry, ``filled`` the gap-filled hourly grid (with ``filled``).
    Copies of a reading are identical, so each copy falls in the same step.
    Only the rows a step removes keep their ``reading_id`` for de-duplication;
    all other rows of a point collapse to one row in the map-side partial
    aggregate, so the shuffle carries the removed rows, not the telemetry.
    """
    start = F.to_timestamp(F.lit(tele.SERIES_START))
    ts = F.col("reading_ts")
    reason = F.when(ts.isNull(), F.lit("bad_timestamp")).when(ts < start, F.lit("before_start"))
    marked = tele.parse_readings(raw).where(F.col("point_code").isNotNull()).select(
        "point_code", reason.alias("reason"), F.when(reason.isNotNull(), F.col("reading_id")).alias("removed_id")
    )
    removed = marked.distinct().groupBy("point_code").agg(
        F.count_if(F.col("reason") == "bad_timestamp").alias("bad_timestamp"),
        F.count_if(F.col("reason") == "before_start").alias("before_start"),
    )
    grid = filled.groupBy("point_code").agg(
        F.count_if(F.col("load_mw").isNull() | F.col("filled")).alias("missing_hours"),
        F.count_if(F.col("filled")).alias("filled_hours"),
    )
    steps = ["bad_timestamp", "before_start", "missing_hours", "filled_hours", "long_gap_hours"]
    joined = removed.join(grid, "point_code", "full").select(
        "point_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in steps[:4]],
    ).withColumn("long_gap_hours", F.col("missing_hours") - F.col("filled_hours"))
    return joined.select(
        "point_code",
        F.inline(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("n")) for s in steps])),
    )


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per point, what each cleaning step removed or filled, one row per step."""
    prepare_session(spark)
    raw = read_table(spark, folder, "load_telemetry")
    filled = gaps.fill_hourly(tele.hourly_load(raw), KEYS, max_gap=MAX_GAP_HOURS)
    return quality_table(raw, filled)

RAW_TABLES = ("load_telemetry", "metering_points", "weather_files", "holiday_calendar", "issued_forecasts")
REQUIRED_COLUMNS = {
    "load_telemetry": tele.TELEMETRY_COLUMNS,
    "metering_points": ("point_code", "country_code", "subdivision", "station_code"),
    "weather_files": ("file_id", "file_name", "delivered_at", "content"),
    "holiday_calendar": ("country_code", "subdivision", "holiday_date", "holiday_name"),
    "issued_forecasts": ("forecast_id", "point_code", "provider", "issued_at", "target_ts", "forecast_mw"),
}


# DuckDB statement of the same result over the raw tables as views: each column's name, 1-based
# position and type (DuckDB type names mapped to Spark's), with its table's row count.
TABLE_PROFILE_SQL = """
WITH n AS (
  SELECT 'load_telemetry' AS table_name, count(*) AS row_count FROM load_telemetry
  UNION ALL SELECT 'metering_points', count(*) FROM metering_points
  UNION ALL SELECT 'weather_files', count(*) FROM weather_files
  UNION ALL SELECT 'holiday_calendar', count(*) FROM holiday_calendar
  UNION ALL SELECT 'issued_forecasts', count(*) FROM issued_forecasts
)
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'SMALLINT' THEN 'smallint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(c.data_type) END AS data_type,
       n.row_count
FROM information_schema.columns c JOIN n ON n.table_name = c.table_name
"""


def inspect_raw_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and column name, position and type of every raw input table."""
    from gridcast.sources.profile import check_required, profile_tables

    prepare_session(spark)
    tables = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    check_required(tables, REQUIRED_COLUMNS)
    return profile_tables(spark, tables)


def prepare_load_data(spark: SparkSession, folder: str) -> DataFrame:
    """Raw telemetry, weather files and holidays to the weekly modelling table per point.

    Writes the filled hourly, daily, weekly load, weekly temperature, merged
    weekly and data-quality tables, overwriting earlier outputs. The filled
    hourly table is written once and the later tables read it back, so the
    raw telemetry is scanned and shuffled once.
    """
    from gridcast.operators import covariates as cov
    from gridcast.sources import weather

    prepare_session(spark)
    tables = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    from gridcast.sources.profile import check_required

    check_required(tables, {k: v for k, v in REQUIRED_COLUMNS.items() if k != "issued_forecasts"})
    filled = gaps.fill_hourly(tele.hourly_load(tables["load_telemetry"]), KEYS, max_gap=MAX_GAP_HOURS)
    prep = prepared_dir(spark, folder)
    filled = write_table(
        with_month(filled), f"{prep}/hourly_filled", ["month"], sort_by=["month", "point_code", "hour_ts"]
    ).drop("month")
    filled_values = filled.select(*KEYS, "hour_ts", "load_mw")
    daily = resample.resample_mean(filled_values, KEYS, "hour_ts", "load_mw", "day", "date")
    write_table(daily, f"{prep}/daily_load")
    weekly = write_table(resample.resample_mean(filled_values, KEYS, "hour_ts", "load_mw", "week", "week_end"),
                         f"{prep}/weekly_load")
    temps = write_table(cov.weekly_temperature(weather.parse_weather_files(tables["weather_files"])),
                        f"{prep}/weekly_temperature")
    merged = cov.weekly_with_covariates(weekly, tables["metering_points"], temps, tables["holiday_calendar"]).select(
        *KEYS, "week_end", "load_mw", "n_obs",
        "temperature_2m_mean", "temperature_2m_min", "temperature_2m_max", "holiday_count", "has_holiday",
    )
    merged = write_table(merged, f"{prep}/weekly_merged")
    write_table(quality_table(tables["load_telemetry"], filled), f"{prep}/data_quality_summary")
    return merged
