"""Upsert of newly received telemetry into a stored hourly table.

State lives in two Parquet tables under one folder:

* ``readings``: every received reading, partitioned by the month of its
  hour and by the batch that delivered it. A batch overwrites only its own
  partitions, so replaying a batch leaves the log unchanged.
* ``hourly``: the hourly means, partitioned by month. A batch recomputes the
  (point, hour) keys it touches from all readings received so far and
  rewrites only the months holding them.

Only the months a batch touches are read, so a batch costs in proportion
to its own months, not to the whole history. The result after any batch
equals the hourly means of everything received up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import hour_start
from gridcast.sources.telemetry import SERIES_START, parse_readings

HOURLY_COLUMNS = ("point_code", "hour_ts", "load_mw", "n_readings")
READINGS_SCHEMA = (
    "reading_id bigint, point_code string, hour_ts timestamp, load_mw double, received_at timestamp, "
    "month date, batch string"
)
HOURLY_SCHEMA = "point_code string, hour_ts timestamp, load_mw double, n_readings bigint, month date"


def read_log(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{state}/readings")


def read_hourly(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{state}/hourly")


def is_initialised(spark: SparkSession, state: str) -> bool:
    from gridcast.plans.workspace import table_exists

    return table_exists(spark, f"{state}/_initialised")


def _readings(batch: DataFrame, tag: str) -> DataFrame:
    parsed = parse_readings(batch).where(
        F.col("reading_ts").isNotNull() & (F.col("reading_ts") >= F.to_timestamp(F.lit(SERIES_START)))
    )
    return parsed.select(
        "reading_id", "point_code", hour_start("reading_ts").alias("hour_ts"), "load_mw", "received_at",
        F.trunc(F.to_date(hour_start("reading_ts")), "month").alias("month"), F.lit(tag).alias("batch"),
    )


def _hourly_from(readings: DataFrame) -> DataFrame:
    valid = readings.where(F.col("load_mw").isNotNull())
    per_reading = valid.groupBy("point_code", "hour_ts", "reading_id").agg(F.first("load_mw").alias("load_mw"))
    return per_reading.groupBy("point_code", "hour_ts").agg(
        F.avg("load_mw").alias("load_mw"), F.count("reading_id").alias("n_readings")
    )


def _overwrite_months(df: DataFrame, path: str, staging: str) -> None:
    """Write ``df`` (with a ``month`` column) over just its months of the table at ``path``."""
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy("month").parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.write.mode("overwrite").partitionBy("month").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def initialise(spark: SparkSession, state: str, telemetry: DataFrame, tag: str = "initial") -> DataFrame:
    """Start the state from a first set of rows (overwrites any earlier state)."""
    readings = _readings(telemetry, tag)
    readings.write.mode("overwrite").partitionBy("month", "batch").parquet(f"{state}/readings")
    log = read_log(spark, state)
    hourly = _hourly_from(log).withColumn("month", F.trunc(F.to_date("hour_ts"), "month"))
    hourly.write.mode("overwrite").partitionBy("month").parquet(f"{state}/hourly")
    spark.createDataFrame([(tag,)], "tag string").write.mode("overwrite").parquet(f"{state}/_initialised")
    return hourly_table(spark, state)


def merge_batch(spark: SparkSession, state: str, batch: DataFrame, tag: str) -> None:
    """Merge one batch of raw telemetry rows; rerunning the same batch is a no-op."""
    new = _readings(batch, tag)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        new.write.mode("overwrite").partitionBy("month", "batch").parquet(f"{state}/readings")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    log = read_log(spark, state)
    this_batch = log.where(F.col("batch") == tag)
    touched = this_batch.select("point_code", "hour_ts", "month").distinct()
    months = [r["month"] for r in touched.select("month").distinct().collect()]
    if not months:
        return
    history = log.where(F.col("month").isin(months)).join(touched.drop("month"), ["point_code", "hour_ts"], "left_semi")
    recomputed = _hourly_from(history).withColumn("month", F.trunc(F.to_date("hour_ts"), "month"))
    stored = read_hourly(spark, state).where(F.col("month").isin(months))
    kept = stored.join(touched, ["point_code", "hour_ts", "month"], "left_anti")
    merged = kept.select(*HOURLY_COLUMNS, "month").unionByName(recomputed.select(*HOURLY_COLUMNS, "month"))
    _overwrite_months(merged, f"{state}/hourly", f"{state}/staging/{tag}")


def hourly_table(spark: SparkSession, state: str) -> DataFrame:
    return read_hourly(spark, state).select(*HOURLY_COLUMNS)
