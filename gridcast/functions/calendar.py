"""Calendar and cyclical week features of a weekly label."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(label: str = "week_end", period: int = 52) -> list[Column]:
    """ISO week with calendar month, quarter and year, plus sine and cosine of the week.

    The ISO week and the calendar year can disagree at year ends: 2016-01-03
    is ISO week 53 but calendar year 2016. Week 53 maps to the same angle as
    week 1 because the period is 52.
    """
    d = F.col(label)
    week = F.weekofyear(d)
    angle = F.lit(2.0 * math.pi) * week / F.lit(float(period))
    return [
        week.cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.sin(angle).alias("sin_week"),
        F.cos(angle).alias("cos_week"),
    ]
