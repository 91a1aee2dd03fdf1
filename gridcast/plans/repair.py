"""Repair stage: hourly and weekly load without implausible hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import gaps, resample
from gridcast.operators.outliers import beside_nearby_days
from gridcast.plans.preparation import HOURLY_LOAD_SQL, KEYS, MAX_GAP_HOURS, hourly_table, with_month
from gridcast.plans.workspace import output_dir, write_table

# DuckDB statement of the same result over the raw tables as views: hours further than half of the
# median of the same hour on the seven days before and after from that median.
LOAD_OUTLIERS_SQL = f"""
SELECT point_code, hour_ts, load_mw, expected
FROM (
  SELECT point_code, hour_ts, load_mw, count(*) OVER near AS n, median(load_mw) OVER near AS expected
  FROM ({HOURLY_LOAD_SQL})
  WINDOW near AS (PARTITION BY point_code, hour(hour_ts) ORDER BY hour_ts
                  RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING EXCLUDE CURRENT ROW)
)
WHERE n >= 4 AND abs(load_mw - expected) > 0.5 * abs(expected)
"""


def repair_load_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly loads that are implausible beside the same hour on nearby days, with the load expected there.

    Writes the hourly load without them, and the weekly load that follows from it once short gaps are filled.
    """
    out = f"{output_dir(spark, folder)}/repaired"
    judged = with_month(beside_nearby_days(hourly_table(spark, folder), KEYS))
    judged = write_table(judged, f"{out}/judged_hours", ["month"], sort_by=["month", "point_code", "hour_ts"])
    clean = judged.where("not outlier").drop("expected", "outlier")
    hourly = write_table(clean, f"{out}/hourly_load", ["month"], sort_by=["month", "point_code", "hour_ts"])
    filled = gaps.fill_hourly(hourly.drop("month"), KEYS, "hour_ts", "load_mw", max_gap=MAX_GAP_HOURS)
    write_table(resample.resample_mean(filled, KEYS, "hour_ts", "load_mw", "week", "week_end"), f"{out}/weekly_load")
    return judged.where("outlier").select(*KEYS, "hour_ts", "load_mw", "expected")
