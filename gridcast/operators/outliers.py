"""Implausible values, judged beside the same hour on nearby days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def beside_nearby_days(
    hourly: DataFrame, keys: Sequence[str], ts: str = "hour_ts", value: str = "load_mw",
    days: int = 7, least: int = 4, share: float = 0.5,
) -> DataFrame:
    """Add ``expected`` and ``outlier`` to hourly rows, one per series and hour.

    ``expected`` is the median of the series' values at the same UTC hour on
    the ``days`` calendar days before and after, without the row itself; null
    where fewer than ``least`` are known. An outlier is further from it than
    ``share`` of its size. A window never holds more than 2 x ``days`` rows.
    """
    hours = F.floor(F.unix_seconds(ts) / HOUR)
    w = Window.partitionBy(*keys, F.pmod(hours, F.lit(24))).orderBy(F.floor(hours / 24))
    around = F.concat(F.collect_list(value).over(w.rangeBetween(-days, -1)), F.collect_list(value).over(w.rangeBetween(1, days)))
    n = F.size("_near")
    middle = (F.get("_near", F.floor((n - 1) / 2).cast("int")) + F.get("_near", F.floor(n / 2).cast("int"))) / 2
    judged = hourly.withColumn("_near", F.sort_array(around)).withColumn("expected", F.when(n >= least, middle)).drop("_near")
    far = F.abs(F.col(value) - F.col("expected")) > share * F.abs("expected")
    return judged.withColumn("outlier", F.coalesce(far, F.lit(False)))
