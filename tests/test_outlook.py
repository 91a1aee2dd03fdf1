"""The yearly outlook: which model is chosen, and what it forecasts."""

import datetime as dt

import numpy as np
import pytest

from gridcast.plans import outlook


def test_a_model_must_forecast_every_test_week(spark):
    days = [dt.date(2020, 1, 5) + dt.timedelta(weeks=i) for i in range(3)]
    test = spark.createDataFrame([("a", d, 10.0) for d in days] + [("b", days[0], 1.0)], "point_code string, week_end date, load_mw double")
    rows = [("a", "naive", d, 12.0) for d in days] + [("a", "drift", d, 8.0) for d in days] + [("a", "arima", d, 10.0) for d in days[:2]] + [("b", "arima", days[0], None)]
    forecasts = spark.createDataFrame(rows, "point_code string, model string, week_end date, forecast double")
    scored = outlook.holdout_scores(forecasts, test)
    assert {(r.point_code, r.model, r.holdout_rmse) for r in scored.collect()} == {("a", "naive", 2.0), ("a", "drift", 2.0), ("a", "arima", None), ("b", "arima", None)}
    points = spark.createDataFrame([("a",), ("b",), ("c",)], "point_code string")
    assert {tuple(r) for r in outlook.choose_models(points, scored).collect()} == {("a", "drift", 2.0), ("b", "naive", None), ("c", "naive", None)}
