"""Provider scores kept current while issued forecasts and telemetry both arrive as streams.

One streaming query reads both landing folders (forecast files and
telemetry files, each in the order they appear). Every micro-batch

1. merges its telemetry rows into the hourly table (``upsert.merge_batch``),
2. merges its forecast rows into the latest-forecast table: for each touched
   (point, provider, target hour) the greatest ``issued_at`` (then
   ``forecast_id``) of the stored row and the new rows wins, and
3. recomputes the scores of the points it touched and replaces their rows
   in the stored score table.

Each step recomputes from stored state, so a micro-batch replayed after a
stop changes nothing, and the final score table equals scoring the whole
tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.workspace import table_exists
from gridcast.sources.forecasts import ISSUED_COLUMNS, latest_issued, pair_with_actuals
from gridcast.streaming import upsert


def _merge_latest(spark: SparkSession, state: str, forecasts: DataFrame, tag: str) -> DataFrame:
    """Merge new issues into the latest table; returns the touched (point_code) keys.

    Only the target months present in the new issues are read and rewritten.
    """
    new = latest_issued(forecasts).withColumn("month", F.trunc(F.to_date("target_ts"), "month"))
    path = f"{state}/latest"
    if not table_exists(spark, path):
        new.write.mode("overwrite").partitionBy("month").parquet(path)
        return new.select("point_code").distinct()
    staged_new = f"{state}/staging/{tag}-new"
    new.write.mode("overwrite").parquet(staged_new)
    new = spark.read.parquet(staged_new)
    months = [r[0] for r in new.select("month").distinct().collect()]
    if not months:
        return new.select("point_code").distinct()
    stored = spark.read.parquet(path).where(F.col("month").isin(months))
    both = stored.select(*ISSUED_COLUMNS, "month").unionByName(new.select(*ISSUED_COLUMNS, "month"))
    merged = latest_issued(both.drop("month")).withColumn("month", F.trunc(F.to_date("target_ts"), "month"))
    upsert._overwrite_months(merged, path, f"{state}/staging/{tag}-latest")
    return new.select("point_code").distinct()


def _refresh_scores(spark: SparkSession, state: str, touched: DataFrame, tag: str) -> None:
    """Recompute the scores of the touched points from stored state.

    Hourly actuals are read only for the months that hold forecasts of
    those points (a short list of partition values), not the whole history.
    """
    from gridcast.plans.issued import score_table

    latest = spark.read.parquet(f"{state}/latest").join(touched, "point_code", "left_semi")
    months = [r[0] for r in latest.select("month").distinct().collect()]
    hourly = (
        upsert.read_hourly(spark, state)
        .where(F.col("month").isin(months))
        .join(touched, "point_code", "left_semi")
        .select(*upsert.HOURLY_COLUMNS)
    )
    fresh = score_table(pair_with_actuals(latest.select(*ISSUED_COLUMNS), hourly))
    path = f"{state}/scores"
    if table_exists(spark, path):
        kept = spark.read.parquet(path).join(touched, "point_code", "left_anti")
        fresh = kept.unionByName(fresh)
    staging = f"{state}/staging/{tag}-scores"
    fresh.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)


def stream_scores(
    spark: SparkSession,
    state: str,
    telemetry_source: str,
    forecast_source: str,
    telemetry_schema,
    forecast_schema,
    files_per_trigger: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Run (or resume) the combined stream to the end of both folders; returns the score table.

    Every micro-batch takes ``files_per_trigger`` files of telemetry and of forecasts.
    """
    telemetry_columns = [f.name for f in spark.createDataFrame([], telemetry_schema).schema.fields]
    forecast_columns = [f.name for f in spark.createDataFrame([], forecast_schema).schema.fields]
    if not upsert.is_initialised(spark, state):
        upsert.initialise(spark, state, spark.createDataFrame([], telemetry_schema))

    tele_stream = (
        spark.readStream.schema(telemetry_schema).option("maxFilesPerTrigger", files_per_trigger[0])
        .option("recursiveFileLookup", "true").parquet(telemetry_source)
        .withColumn("_kind", F.lit("telemetry"))
    )
    fc_stream = (
        spark.readStream.schema(forecast_schema).option("maxFilesPerTrigger", files_per_trigger[1])
        .option("recursiveFileLookup", "true").parquet(forecast_source)
        .withColumn("_kind", F.lit("forecast"))
    )
    both = tele_stream.unionByName(fc_stream, allowMissingColumns=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tag = f"scores-{batch_id:06d}"
        batch.write.mode("overwrite").parquet(f"{state}/staging/{tag}-input")
        rows = session.read.parquet(f"{state}/staging/{tag}-input")
        tele_rows = rows.where(F.col("_kind") == "telemetry").select(*telemetry_columns)
        fc_rows = rows.where(F.col("_kind") == "forecast").select(*forecast_columns)
        upsert.merge_batch(session, state, tele_rows, tag)
        touched = tele_rows.select("point_code").distinct()
        if fc_rows.limit(1).count():
            touched = touched.unionByName(_merge_latest(session, state, fc_rows, tag)).distinct()
        if table_exists(session, f"{state}/latest"):
            _refresh_scores(session, state, touched, tag)

    query = (
        both.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{state}/scores")
