"""Resampling to days and weeks, and seasonal profiles with every slot present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import week_end


def resample_mean(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    freq: str,
    label: str,
) -> DataFrame:
    """Mean of non-null values per series and UTC day or Monday-to-Sunday week.

    Buckets without any value are dropped. ``freq`` is ``'day'`` or
    ``'week'`` (labelled by its Sunday). Partial weeks count as they are;
    ``n_obs`` tells how many values each mean used.
    """
    bucket = {"day": F.to_date(F.col(ts)), "week": week_end(ts)}[freq]
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, bucket.alias(label))
        .agg(F.avg(value).alias(value), F.count(value).alias("n_obs"))
    )


def slot_profile(
    df: DataFrame,
    keys: Sequence[str],
    slot: F.Column,
    slots: Sequence[int],
    value: str,
    slot_name: str,
    count_name: str = "n_obs",
) -> DataFrame:
    """Mean of ``value`` per series and slot, with every slot listed even if empty.

    One grouped aggregation computes all slots as conditional means (map-side
    partial aggregation, no join to a slot table); ``inline`` then turns the
    per-slot structs into rows.
    """
    s = slot.alias("_slot")
    per_slot = [
        F.struct(
            F.lit(k).cast("int").alias(slot_name),
            F.avg(F.when(F.col("_slot") == k, F.col(value))).alias(value),
            F.count(F.when(F.col("_slot") == k, F.col(value))).alias(count_name),
        )
        for k in slots
    ]
    return (
        df.select(*keys, s, value)
        .groupBy(*keys)
        .agg(F.array(*per_slot).alias("_slots"))
        .select(*keys, F.inline("_slots"))
    )
