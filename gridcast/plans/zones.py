"""Zone stage: weather of grid zones and of the whole network, weighted by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import features as feat
from gridcast.plans.covariates import JOIN_WEEKLY_TEMPERATURE_SQL
from gridcast.plans.features import merged_weekly_table
from gridcast.plans.preparation import KEYS
from gridcast.plans.workspace import output_dir, prepare_session, read_table, write_table

# The zone of metering points that measure the whole network, and the name of its rows.
NETWORK = "ALL"

# DuckDB statement of the same result over the raw tables as views: load-weighted weekly
# temperatures per zone, and over the points of all zones together.
ZONE_WEATHER_SQL = f"""
WITH t AS (
  SELECT p.zone, w.* FROM ({JOIN_WEEKLY_TEMPERATURE_SQL}) w
  JOIN (SELECT DISTINCT point_code, zone FROM metering_points WHERE zone <> '{NETWORK}') p USING (point_code)
  WHERE load_mw > 0 AND temperature_2m_mean IS NOT NULL AND temperature_2m_min IS NOT NULL AND temperature_2m_max IS NOT NULL
), both_levels AS (
  SELECT * FROM t UNION ALL SELECT * REPLACE ('{NETWORK}' AS zone) FROM t
)
SELECT zone, week_end,
       sum(load_mw * temperature_2m_mean) / sum(load_mw) AS temperature_2m_mean,
       sum(load_mw * temperature_2m_min) / sum(load_mw) AS temperature_2m_min,
       sum(load_mw * temperature_2m_max) / sum(load_mw) AS temperature_2m_max,
       count(*) AS n_points
FROM both_levels GROUP BY 1, 2
"""


def weighted_weather(weekly: DataFrame, points: DataFrame) -> DataFrame:
    """Temperatures per zone and week, and for all zones together, weighted by the load of their points.

    ``weekly`` has one row per point and week. Weeks without load or without
    all temperatures carry no weight; points that measure the network itself are left out.
    """
    zones = points.where(F.col("zone") != NETWORK).select(*KEYS, "zone").distinct()
    rows = weekly.dropna(subset=list(feat.TEMPERATURES)).where("load_mw > 0").join(zones, list(KEYS))
    levels = rows.withColumn("zone", F.explode(F.array("zone", F.lit(NETWORK))))
    return levels.groupBy("zone", "week_end").agg(
        *[(F.sum(F.col("load_mw") * F.col(c)) / F.sum("load_mw")).alias(c) for c in feat.TEMPERATURES],
        F.count("*").alias("n_points"),
    )


def zone_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly temperatures of every grid zone and of the whole network, weighted by load.

    Writes them, and the weekly feature table of the points that measure the
    whole network, with the network's temperatures in place of one station's.
    """
    prepare_session(spark)
    out = f"{output_dir(spark, folder)}/zone_weather"
    weekly = write_table(merged_weekly_table(spark, folder), f"{out}/weekly")
    points = read_table(spark, folder, "metering_points")
    weather = write_table(weighted_weather(weekly, points), f"{out}/temperatures")
    totals = weekly.drop(*feat.TEMPERATURES).join(points.where(F.col("zone") == NETWORK).select(*KEYS), list(KEYS), "left_semi")
    network = totals.join(weather.where(F.col("zone") == NETWORK).drop("zone", "n_points"), "week_end", "left")
    write_table(feat.feature_table(network, KEYS), f"{out}/network_features")
    return weather
