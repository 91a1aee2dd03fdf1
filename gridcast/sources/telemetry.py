"""Raw load telemetry: parse, de-duplicate, quarantine and average to hours.

Telemetry is delivered at least once, so a reading can arrive several times
under the same ``reading_id``; those rows are exact copies. Revisions carry a
new ``reading_id`` for the same point and time and are averaged in with the
original, like any other reading of the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clean_double, hour_start, parse_utc_text, require_columns

TELEMETRY_COLUMNS = ("reading_id", "point_code", "utc_timestamp", "load_mw", "received_at")
SERIES_START = "2015-01-01"


def parse_readings(telemetry: DataFrame) -> DataFrame:
    """Add ``reading_ts`` (UTC instant or NULL) and a NaN-free ``load_mw``."""
    require_columns(telemetry, TELEMETRY_COLUMNS, "load telemetry")
    return telemetry.select(
        "reading_id",
        "point_code",
        parse_utc_text("utc_timestamp").alias("reading_ts"),
        clean_double("load_mw").alias("load_mw"),
        "received_at",
    )


def hourly_load(telemetry: DataFrame, start: str = SERIES_START) -> DataFrame:
    """Mean of non-null readings per point and UTC hour, from ``start`` on.

    Copies of a reading count once: the first aggregation keys on
    ``reading_id`` inside the hour, the second averages the distinct
    readings. The rows are shuffled once, hashed on (point, hour), which
    satisfies both aggregations; hashing on the hour as well keeps a point
    that sends most of the readings spread over many tasks.
    """
    readings = (
        parse_readings(telemetry)
        .where(F.col("load_mw").isNotNull() & (F.col("reading_ts") >= F.to_timestamp(F.lit(start))))
        .select("point_code", hour_start("reading_ts").alias("hour_ts"), "reading_id", "load_mw")
        .repartition("point_code", "hour_ts")
    )
    per_reading = readings.groupBy("point_code", "hour_ts", "reading_id").agg(
        F.first("load_mw").alias("load_mw")
    )
    return per_reading.groupBy("point_code", "hour_ts").agg(
        F.avg("load_mw").alias("load_mw"),
        F.count("reading_id").alias("n_readings"),
    )


def distinct_readings(telemetry: DataFrame) -> DataFrame:
    """One row per ``reading_id`` (re-deliveries are exact copies)."""
    return telemetry.dropDuplicates(["reading_id"])


def dedupe_summary(telemetry: DataFrame) -> DataFrame:
    """Per point: rows, distinct readings, repeated rows and revised readings.

    A reading is a revision when another distinct reading of the same point
    and parsed instant was received earlier, so each (point, instant) with m
    distinct readings holds m - 1 revisions. Readings without a parseable
    time are not revisions. Null point codes form a group of their own.
    """
    per_reading = telemetry.groupBy("point_code", "reading_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("utc_timestamp").alias("utc_timestamp"),
    )
    return (
        per_reading.withColumn("reading_ts", parse_utc_text("utc_timestamp"))
        .groupBy("point_code")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_readings"),
            (F.count("reading_ts") - F.count_distinct("reading_ts")).alias("revised_readings"),
        )
        .select(
            "point_code",
            F.col("rows").cast("long").alias("rows"),
            F.col("distinct_readings").cast("long").alias("distinct_readings"),
            (F.col("rows") - F.col("distinct_readings")).cast("long").alias("repeated_rows"),
            F.col("revised_readings").cast("long").alias("revised_readings"),
        )
    )


def classify_readings(telemetry: DataFrame, points: DataFrame, start: str = SERIES_START) -> DataFrame:
    """Each distinct reading with the first rule it fails, or NULL when it is clean.

    Rules in order: bad_timestamp, unknown_point, before_start, missing_load.
    The known-point lookup is a left join on the point register; Spark's
    adaptive execution broadcasts it when its measured size is small.
    """
    require_columns(points, ["point_code"], "metering points")
    known = points.select("point_code").distinct().withColumn("known", F.lit(True))
    parsed = parse_readings(distinct_readings(telemetry)).join(known, "point_code", "left")
    reason = (
        F.when(F.col("reading_ts").isNull(), "bad_timestamp")
        .when(F.col("known").isNull(), "unknown_point")
        .when(F.col("reading_ts") < F.to_timestamp(F.lit(start)), "before_start")
        .when(F.col("load_mw").isNull(), "missing_load")
    )
    return parsed.select(
        "reading_id", "point_code", "reading_ts", "load_mw", "received_at", reason.alias("reason")
    )
