"""Files that executors write and read in the folder the whole cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gridcast.plans.workspace import shared_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared folder, never used before."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new table in the shared folder and read back: compact, and safe from lost executors."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_file(path: str, parts) -> None:
    """Write byte parts to a new file; readers learn its name only after the task has succeeded."""
    system, inner = store(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner) as out:
        for part in parts:
            out.write(part)
