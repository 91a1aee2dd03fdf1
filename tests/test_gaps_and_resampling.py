import datetime as dt
import random

from pyspark.sql import functions as F

from gridcast.operators import gaps, resample

BASE = dt.datetime(2016, 1, 1)


def _known(spark):
    # Hourly NULL, 10, NULL, NULL, 40, NULL x4, 90, NULL under two keys: only known hours are rows.
    rows = []
    for key in ("a", "b"):
        for h, v in ((1, 10.0), (4, 40.0), (9, 90.0)):
            rows.append((key, BASE + dt.timedelta(hours=h), v))
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "point_code string, hour_ts timestamp, load_mw double")


def test_gap_runs_between_known_hours(spark):
    runs = gaps.gap_runs(_known(spark)).where("point_code = 'a'").orderBy("run_start").collect()
    assert [r.hours for r in runs] == [2, 4]
    assert runs[0].run_start == BASE + dt.timedelta(hours=2)
    assert runs[1].run_end == BASE + dt.timedelta(hours=8)


def test_interpolation_fills_short_gaps_only(spark):
    out = gaps.fill_hourly(_known(spark), max_gap=3)
    for key in ("a", "b"):
        vals = [r.load_mw for r in out.where(F.col("point_code") == key).orderBy("hour_ts").collect()]
        assert vals == [10.0, 20.0, 30.0, 40.0, None, None, None, None, 90.0]
    filled = out.where("filled").count()
    assert filled == 4


def test_interpolation_without_limit_fills_every_inner_gap(spark):
    out = gaps.fill_hourly(_known(spark), max_gap=None).where("point_code = 'a'").orderBy("hour_ts")
    assert [round(r.load_mw, 9) for r in out.collect()] == [10, 20, 30, 40, 50, 60, 70, 80, 90]


def test_regularize_has_one_row_per_hour(spark):
    out = gaps.regularize_hourly(_known(spark))
    assert out.count() == 18
    assert out.where("load_mw is not null").count() == 6


def test_weekly_mean_and_slot_profile(spark):
    rows = [("a", BASE + dt.timedelta(hours=h), float(h)) for h in range(0, 24 * 14)]
    df = spark.createDataFrame(rows, "point_code string, hour_ts timestamp, load_mw double")
    weekly = resample.resample_mean(df, ["point_code"], "hour_ts", "load_mw", "week", "week_end").orderBy("week_end")
    first = weekly.first()
    assert first.week_end == dt.date(2016, 1, 3) and first.n_obs == 72
    prof = resample.slot_profile(df, ["point_code"], F.hour("hour_ts"), range(24), "load_mw", "hour")
    assert prof.count() == 24
    empty = resample.slot_profile(df.where(F.hour("hour_ts") != 5), ["point_code"], F.hour("hour_ts"), range(24),
                                  "load_mw", "hour")
    row5 = empty.where("hour = 5").first()
    assert row5.load_mw is None and row5.n_obs == 0
