import datetime as dt

from pyspark.sql import functions as F

from gridcast.operators import splits, windows
from tests.helpers import approx


def _series(spark, values, keys=("a", "b")):
    rows = [(k, dt.date(2020, 1, 5) + dt.timedelta(weeks=i), float(v)) for k in keys for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "point_code string, week_end date, load_mw double")


def test_trailing_mean_and_std_exclude_current_row(spark):
    df = _series(spark, [1, 2, 3, 4, 5])
    out = df.select(
        "point_code", "week_end",
        windows.trailing_mean(["point_code"], "week_end", "load_mw", 4).alias("m"),
        windows.trailing_std(["point_code"], "week_end", "load_mw", 4).alias("s"),
    ).where("point_code = 'b'").orderBy("week_end").collect()
    assert [r.m for r in out[:4]] == [None] * 4
    assert approx(out[4].m, 2.5) and approx(out[4].s, 1.290994)


def test_sequence_windows_with_horizon(spark):
    df = _series(spark, [1, 2, 3, 4, 5, 6], keys=("a",))
    out = windows.sequence_windows(df, ["point_code"], "week_end", "load_mw", lookback=3, horizon=2).orderBy("target_ts")
    assert [(r.window, r.label) for r in out.collect()] == [([1.0, 2.0, 3.0], 5.0), ([2.0, 3.0, 4.0], 6.0)]


def test_differences_drop_warm_up_rows(spark):
    df = _series(spark, list(range(60)), keys=("a",))
    out = windows.differenced(df, ["point_code"], "week_end", "load_mw", season=52)
    counts = {r.variant: r["count"] for r in out.groupBy("variant").count().collect()}
    assert counts == {"level": 60, "diff_1": 59, "diff_52": 8, "diff_1_52": 7}


def test_expanding_folds_sizes(spark):
    df = _series(spark, list(range(249)), keys=("a",))
    folds = splits.expanding_folds(df, ["point_code"], "week_end", k=3)
    sizes = {(r.fold, r.role): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    assert [sizes[(i, "train")] for i in range(3)] == [63, 125, 187]
    assert all(sizes[(i, "test")] == 62 for i in range(3))


def test_validation_tail_marks_last_tenth(spark):
    df = _series(spark, list(range(25)), keys=("a",))
    out = splits.validation_tail(df, ["point_code"], "week_end")
    assert out.where(F.col("role") == "validation").count() == 2
