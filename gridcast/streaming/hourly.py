"""Hourly load maintained from telemetry files that land in a folder and are read as a stream.

Batch deliveries (one call per delivered batch) use ``upsert.merge_batch``
directly; this module adds the streaming driver loop around it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from gridcast.streaming import upsert


def run_stream(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    files_per_trigger: int = 1,
) -> None:
    """Process every file under ``source`` in arrival order, resuming from ``checkpoint``."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_hourly(spark: SparkSession, state: str, source: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Maintain the hourly table from raw telemetry files landing under ``source``.

    Files are taken in the order they appear, ``files_per_trigger`` in each
    micro-batch. A micro-batch costs a few seconds whatever its size, so a
    delivery of many files is best taken at once. The stream's progress is checkpointed under ``state``; a micro-batch that is
    replayed after a stop merges to the same table, so readings are neither
    lost nor counted twice.
    """
    if not upsert.is_initialised(spark, state):
        upsert.initialise(spark, state, spark.createDataFrame([], schema))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_batch(batch.sparkSession, state, batch, f"stream-{batch_id:06d}")

    run_stream(spark, source, schema, f"{state}/checkpoint", on_batch, files_per_trigger)
    return upsert.hourly_table(spark, state)
