"""Jobs that depend on when readings arrived, and forecasts from many origins. All series are made up."""

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from gridcast.operators.outliers import beside_nearby_days
from gridcast.plans import horizon, models, outlook, validation

START = dt.datetime(2021, 1, 1)


def hours(values, point="a"):
    return [(point, START + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]


def test_a_single_bad_hour_is_found_and_its_neighbours_are_not(spark):
    loads = np.full(24 * 20, 100.0)
    loads[[100, 201, 302]] = 1000.0, 0.0, -100.0
    rows = hours(loads) + hours([5.0] * 48, "short") + hours(loads * 3, "scaled")
    judged = beside_nearby_days(spark.createDataFrame(rows, "point_code string, hour_ts timestamp, load_mw double"), ["point_code"])
    found = {(r.point_code, (r.hour_ts - START) // dt.timedelta(hours=1), r.expected) for r in judged.where("outlier").collect()}
    assert found == {(p, i, e) for p, e in (("a", 100.0), ("scaled", 300.0)) for i in (100, 201, 302)}
    assert judged.where("point_code = 'short' and expected is not null").count() == 0


def test_late_readings_move_only_their_points_scores(spark, tmp_path):
    every = spark.range(24 * 365 * 4).select(F.explode(F.array(F.lit("a"), F.lit("b"))).alias("point_code"), F.col("id"))
    # One late reading in point a's test period.
    late = F.when((F.col("point_code") == "a") & (F.col("id") == 30_000), F.lit("2020-12-01")).otherwise("2020-09-01").cast("timestamp")
    at = F.timestamp_seconds(F.lit(1_454_284_800) + F.col("id") * 3600)
    readings = every.select(
        F.concat("point_code", F.col("id").cast("string")).alias("reading_id"), "point_code", F.date_format(at, "yyyy-MM-dd HH:mm:ss").alias("utc_timestamp"),
        F.when(F.col("id") == 30_000, 5_000.0).otherwise(100 + F.pmod(F.col("id"), F.lit(1009)) / 10).alias("load_mw"), late.alias("received_at"))
    readings.write.parquet(f"{tmp_path}/load_telemetry.parquet")
    rows = {tuple(r) for r in validation.check_expected_scores(spark, str(tmp_path)).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW load_telemetry AS SELECT * FROM read_parquet('{tmp_path}/load_telemetry.parquet/*.parquet')")
    expected = {r[:3]: r[3:] for r in con.sql(validation.MOVED_SCORES_SQL).fetchall()}
    assert expected and {r[0] for r in rows} == {"a"}
    assert {r[:3]: pytest.approx(r[3:]) for r in rows} == expected


def test_baselines_from_every_origin_equal_plain_loops(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2018, 1, 7) + dt.timedelta(weeks=i) for i in range(170)]
    loads = [None if i in (60, 100, 168) else float(v) for i, v in enumerate(rng.normal(100, 9, 170))]
    weekly = spark.createDataFrame([("a", d, v) for d, v in zip(days, loads)], "point_code string, week_end date, load_mw double")
    grid = models.on_weekly_grid(weekly, ["point_code"], ["load_mw"])
    none = spark.createDataFrame([], "point_code string, week_end date, h int, forecast double")
    found = {(r.model, r.h): r for r in horizon.horizon_scores(grid, none).collect()}
    train = grid.where("split = 'train'").count()
    for h in (1, 30, 52):
        errors = {m: [] for m in ("historical_mean", "naive", "seasonal_naive", "drift")}
        n = 0
        for origin in range(train - 1, 169):
            if origin + h >= 170 or loads[origin + h] is None:
                continue
            n += 1
            known = [(i, v) for i, v in enumerate(loads[: origin + 1]) if v is not None]
            (i, first), (j, last) = known[0], known[-1]
            values = np.mean([v for _, v in known]), last, loads[origin + h - 52], last + h * (last - first) / (j - i)
            for name, value in zip(errors, values):
                errors[name] += [] if value is None else [loads[origin + h] - value]
        for name, e in errors.items():
            row = found[name, h]
            assert (row.n, row.rmse, row.mae) == (n, pytest.approx(np.sqrt(np.mean(np.square(e)))), pytest.approx(np.mean(np.abs(e))))
        assert (found["arima", h].n, found["arima", h].rmse) == (n, None)


def test_scenarios_differ_by_their_temperature_only(spark, data_dir):
    rows = outlook.weather_scenario_outlook(spark, data_dir).toPandas()
    assert len(rows) and (rows.groupby(["point_code", "scenario"]).size() == 52).all()
    for _, part in rows.dropna(subset=["forecast"]).groupby("point_code"):
        wide = part.pivot(index="h", columns="scenario", values=["forecast", "temperature"])
        for k in wide["forecast"].columns[1:]:
            load, warmth = wide["forecast"][k] - wide["forecast"].iloc[:, 0], wide["temperature"][k] - wide["temperature"].iloc[:, 0]
            slope = (load @ warmth) / (warmth @ warmth)
            assert load.to_numpy() == pytest.approx((slope * warmth).to_numpy(), abs=1e-5 * part["forecast"].abs().max())
