"""Tables that are replaced safely and remembered by their inputs.

Each write of a table goes to a folder of its own. A one-row entry in the
table's list of versions is added last, so a stop during a write leaves the
earlier version in place, and a job that reads a version is never disturbed by
the next write. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.workspace import table_exists

ENTRY = "key string, version string, written double"


def input_state(spark: SparkSession, folder: str, *tables: str) -> str:
    """A short text that changes with the files (names, sizes, times) of an input folder's tables.

    Only the file listing is read, not the files.
    """
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return f"{(state or 0) & (1 << 64) - 1:016x}"


def latest(spark: SparkSession, path: str, key: str | None = None) -> str | None:
    """The folder of the latest version, or of the latest one written for ``key``; None if there is none."""
    if not table_exists(spark, f"{path}/list"):
        return None
    entries = spark.read.schema(ENTRY).parquet(f"{path}/list")
    if key is not None:
        entries = entries.where(F.col("key") == key)
    version = entries.agg(F.max_by("version", "written")).first()[0]
    return f"{path}/{version}" if version else None


def add_version(spark: SparkSession, path: str, key: str, save: Callable[[str], None]) -> str:
    """Let ``save`` fill a new folder, make it the latest version, and return it."""
    version = f"version-{uuid.uuid4().hex}"
    save(f"{path}/{version}")
    spark.createDataFrame([(key, version, time.time())], ENTRY).coalesce(1).write.mode("append").parquet(f"{path}/list")
    return f"{path}/{version}"


def read_version(spark: SparkSession, path: str, key: str | None = None) -> DataFrame | None:
    """The latest version of a table, or the latest one written for ``key``; None if there is none."""
    version = latest(spark, path, key)
    return spark.read.parquet(version) if version else None


def write_version(df: DataFrame, path: str, key: str = "") -> DataFrame:
    """Write a new version of a table, make it the latest, and return it read back."""
    return df.sparkSession.read.parquet(add_version(df.sparkSession, path, key, df.write.parquet))


def remembered(spark: SparkSession, path: str, key: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table written for ``key``; made and written only if there is none."""
    known = read_version(spark, path, key)
    return known if known is not None else write_version(make(), path, key)
