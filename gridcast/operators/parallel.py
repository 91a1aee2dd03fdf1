"""Spreading CPU-heavy per-series work over all executor cores.

Model fits are small in bytes and heavy in CPU. Adaptive execution sizes
shuffle partitions by bytes and would pack every series into one or two
tasks, so grouped fits hash-partition their input into an explicit number
of partitions, which adaptive execution leaves as it is: three per core,
and more than the session's shuffle partitions, as executors may still join.
An equal number would make the shuffle look redundant where the rows are
hashed on the same columns already; Spark then drops it, and with it the spreading.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def fit_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * 3, int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` into ``fit_partitions`` partitions."""
    return df.repartition(fit_partitions(df), *cols)


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], Result]]) -> list[Result]:
    """The results of several jobs that Spark runs at the same time.

    For jobs of many short stages, which leave most cores idle while the next stage is planned.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return list(pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs]))
