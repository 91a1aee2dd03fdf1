"""Where jobs write their tables, and session settings the jobs rely on.

Outputs go under the shared folder named by the session's
``spark.checkpoint.dir``. That folder must be visible to every executor, so
a job never falls back to a machine-local temporary folder on a cluster; in
local mode (tests, a laptop) an unset setting is filled with a fresh
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.checkpoint.dir"


_SHIPPED: set[str] = set()


# A shuffle starts with this many partitions; adaptive execution then merges small ones up to this size.
# Readings take about thirty times their shuffled size in a task's memory.
SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def prepare_session(spark: SparkSession) -> None:
    """Prepare the workers, and keep the partitions of large shuffles small.

    Adaptive execution merges small partitions but does not split large ones, so
    the memory of a task would grow with the readings. Settings made by the user stay.
    """
    prepare_workers(spark)
    for name, value in SHUFFLE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def prepare_workers(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and make this package importable on executors.

    Hour, day and week labels are UTC. Grouped Arrow jobs run functions of
    this package in executor Python workers, so the package is zipped once
    per application and added with ``addPyFile``, whatever store the shared folder is in.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    shared_root(spark)
    # Spark itself carries the file to the executors, so it may lie anywhere the driver can read.
    local = os.path.join(tempfile.mkdtemp(prefix="gridcast-package-"), "gridcast.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(local)
    _SHIPPED.add(app)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session; set only where unset in local mode."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {OUTPUT_ROOT_CONF} to a folder shared by all executors before running jobs"
        )
    root = tempfile.mkdtemp(prefix="gridcast-")
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


# Layout version of the written state (stream checkpoints, arrival logs, stage markers).
# A new version starts from empty state instead of resuming state of another layout.
STATE_VERSION = "v3"


def output_dir(spark: SparkSession, inputs: str) -> str:
    """Stable output folder for one input folder, so a rerun overwrites its earlier outputs
    and resumable jobs (streams, the stage runner) pick up their saved progress."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(inputs.rstrip("/")))[-40:]
    digest = hashlib.sha1(inputs.encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/gridcast-out/{STATE_VERSION}/{slug}-{digest}"


def write_layout(df: DataFrame, partition_by: list[str] | None, sort_by: list[str] | None) -> DataFrame:
    """The rows as ``write_table`` hands them to the writer: rebalanced on the partition columns, sorted within tasks."""
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    return out


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Overwrite a table and return it read back (this also cuts lineage).

    ``sort_by`` orders rows within each task before writing, so files hold
    narrow key and time ranges and their min/max statistics skip well.
    With ``partition_by``, rows are first rebalanced on the partition
    columns: each partition value hashes to one shuffle partition, and
    adaptive execution splits a large one into tasks of the advisory size
    and merges small ones. Each task then writes a few files, instead of
    every task writing one small file into every partition folder, a hot
    value is still spread over many tasks, and unlike range partitioning no
    extra sampling pass recomputes the input.
    ``fmt`` is ``parquet`` or ``csv`` (with a header); CSV is read back as text.
    """
    out = write_layout(df, partition_by, sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
        back = df.sparkSession.read.option("header", True).csv(path)
    else:
        writer.parquet(path)
        back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
