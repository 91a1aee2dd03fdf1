"""Missing weeks, points without a model, fair comparison, and checks that read stored tables."""

import datetime as dt
import math

import numpy as np
import pytest

from gridcast.operators import  scores
from gridcast.plans import diagnostics, features, preparation
from gridcast.plans.workspace import prepare_session

SUNDAY = dt.date(2015, 1, 4)


def week(i):
    return SUNDAY + dt.timedelta(weeks=i)


def test_models_are_compared_on_shared_weeks(spark):
    rows = [("a", m, week(i), 1.0, 2.0) for m, weeks in (("x", range(10)), ("y", range(4, 12))) for i in weeks]
    rows += [("b", "x", week(i), 1.0, 2.0) for i in range(5)] + [("b", "z", week(1), 1.0, None)]
    table = spark.createDataFrame(rows, "point_code string, model string, week_end date, actual double, forecast double")
    shared = scores.on_shared_times(table, ["point_code"], "model", "week_end").groupBy("point_code", "model").count()
    assert {tuple(r) for r in shared.collect()} == {("a", "x", 6), ("a", "y", 6), ("b", "x", 5)}


def test_zone_totals_count_each_point_once(spark):
    hour = dt.datetime(2020, 1, 1)
    filled = spark.createDataFrame(
        [("a", hour, 1.0), ("b", hour, 2.0), ("c", hour, None), ("stray", hour, 9.0), ("d", hour, None)],
        "point_code string, hour_ts timestamp, load_mw double")
    points = spark.createDataFrame([("a", "N"), ("a", "N"), ("b", "N"), ("c", "N"), ("d", "S")], "point_code string, zone string")
    rows = {(r.zone, r.load_mw, r.n_points, r.n_missing) for r in preparation.zone_load(filled, points).collect()}
    assert rows == {("N", 3.0, 2, 1), ("S", None, 0, 1)}


def test_correlogram_starts_at_lag_zero(spark):
    values = [1.0, 3.0, 2.0, 5.0, 4.0, 6.0]
    rows = [("a", week(i), v) for i, v in enumerate(values)] + [("flat", week(i), 412.7) for i in range(6)] + [("one", week(0), 1.0)]
    series = spark.createDataFrame(rows, "point_code string, week_end date, value double")
    found = {(r.point_code, r.lag): (r.acf, r.pacf) for r in diagnostics.correlogram(series).collect()}
    z = np.array(values) - np.mean(values)
    s = [z @ z, z[1:] @ z[:-1], z[2:] @ z[:-2]]
    c = [s[k] / (6 - k) for k in range(3)]
    second = np.linalg.solve([[c[0], c[1]], [c[1], c[0]]], c[1:])[1]
    assert set(found) == {(p, k) for p in ("a", "flat") for k in range(3)}
    assert [found["a", k][0] for k in range(3)] == pytest.approx([x / s[0] for x in s])
    assert [found["a", k][1] for k in range(3)] == pytest.approx([1, c[1] / c[0], second])
    assert all(found["flat", k] == (None, None) for k in range(3))


def test_points_without_features_are_explained(spark, data_dir):
    rows = {r.point_code: r for r in features.feature_row_losses(spark, data_dir).collect()}
    built = features.build_feature_table(spark, data_dir).groupBy("point_code").count().collect()
    assert {p: r.feature_rows for p, r in rows.items() if r.feature_rows} == {r.point_code: r["count"] for r in built}
    known = {r.point_code: r.station_code for r in spark.read.parquet(f"{data_dir}/metering_points.parquet").collect()}
    for point, r in rows.items():
        assert r.weekly_rows >= r.temperature_rows >= r.feature_rows
        assert (r.reason is None) == (r.feature_rows > 0)
        assert (r.reason == "unknown_point") == (point not in known)
        assert (r.reason == "no_station") == (point in known and known[point] is None)
