import datetime as dt


from gridcast.operators import scores, splits
from tests.helpers import approx


def _split(spark, train, test):
    rows = []
    for key in ("k1", "k2"):
        d = dt.date(2020, 1, 5)
        for i, v in enumerate(train):
            rows.append((key, d + dt.timedelta(weeks=i), float(v), "train", None))
        for h, v in enumerate(test, start=1):
            rows.append((key, d + dt.timedelta(weeks=len(train) + h - 1), float(v), "test", h))
    return spark.createDataFrame(rows, "point_code string, week_end date, load_mw double, split string, h int")


def test_holdout_cutoff_is_two_calendar_years(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2018, 2, 28), 1.0), ("a", dt.date(2018, 3, 1), 2.0), ("a", dt.date(2020, 2, 29), 3.0)],
        "point_code string, week_end date, load_mw double",
    )
    out = {r.week_end: (r.split, r.h) for r in splits.holdout_split(df, ["point_code"], "week_end", years=2).collect()}
    assert out[dt.date(2018, 2, 28)] == ("train", None)
    assert out[dt.date(2018, 3, 1)] == ("test", 1)
    assert out[dt.date(2020, 2, 29)] == ("test", 2)


def test_metrics_on_published_example(spark):
    rows = [("p", "m", i, a, f) for i, (a, f) in enumerate([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)])]
    df = spark.createDataFrame(rows, "point_code string, model string, t int, actual double, forecast double")
    m = scores.forecast_metrics(df, ["point_code", "model"], "t", season=52).first()
    assert approx(m.rmse, 0.577350) and approx(m.mae, 0.333333)
    assert approx(m.mape, 11.111111) and approx(m.smape, 9.523810) and m.mase is None
    m1 = scores.forecast_metrics(df, ["point_code", "model"], "t", season=1).first()
    assert approx(m1.mase, 0.333333)


def test_zero_actuals_are_skipped_and_counted(spark):
    df = spark.createDataFrame([("p", "m", 0, 0.0, 1.0), ("p", "m", 1, 2.0, 1.0)],
                               "point_code string, model string, t int, actual double, forecast double")
    m = scores.forecast_metrics(df, ["point_code", "model"], "t", season=1).first()
    assert m.zero_actuals == 1 and approx(m.mape, 50.0)


def test_skill_against_seasonal_naive(spark):
    df = spark.createDataFrame(
        [("p", "seasonal_naive", 2997.625258, 1.0), ("p", "random_forest", 2650.601793, 1.0), ("p", "drift", None, 1.0)],
        "point_code string, model string, rmse double, mae double",
    )
    out = {r.model: r for r in scores.skill_and_rank(df, ["point_code"]).collect()}
    assert approx(out["random_forest"].rmse_skill, 11.576613)
    assert out["random_forest"].rank == 1 and out["drift"].rank == 3
