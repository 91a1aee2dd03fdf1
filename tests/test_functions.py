import datetime as dt


from gridcast.functions import calendar_columns, clean_double, parse_utc_text, week_end


def test_parse_utc_text_accepts_only_the_documented_shapes(spark):
    cases = [
        ("2016-03-27T01:00:00Z", dt.datetime(2016, 3, 27, 1)),
        ("2016-03-27T01:00:00+00:00", dt.datetime(2016, 3, 27, 1)),
        ("2016-03-27T01:00:00+02:00", dt.datetime(2016, 3, 26, 23)),
        ("2016-03-27T01:00:00+0230", dt.datetime(2016, 3, 26, 22, 30)),
        ("2016-03-27T01:00:00-02", dt.datetime(2016, 3, 27, 3)),
        ("2016-03-27 01:00:00", dt.datetime(2016, 3, 27, 1)),
        ("  2016-03-27T01:00:00Z   ", dt.datetime(2016, 3, 27, 1)),
        ("2016-13-27T01:00:00Z", None),
        ("2016-02-30T01:00:00Z", None),
        ("31.12.2017 23:00", None),
        ("n/a", None),
        ("NaT", None),
        ("--", None),
        ("", None),
        (None, None),
        ("2016-03-27T01:00:00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_utc_text("s")).collect()]
    assert got == [e for _, e in cases]


def test_week_end_labels_monday_to_sunday_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 1, 4, 23),), (dt.datetime(2015, 1, 5, 0),)], "t timestamp")
    got = [r[0] for r in df.select(week_end("t")).collect()]
    assert got == [dt.date(2015, 1, 4), dt.date(2015, 1, 11)]


def test_calendar_columns_use_iso_week_and_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 1, 10),)], "week_end date")
    rows = df.select(*calendar_columns("week_end")).collect()
    assert (rows[0].week_of_year, rows[0].month, rows[0].quarter, rows[0].year) == (53, 1, 1, 2016)
    assert abs(rows[0].sin_week - rows[1].sin_week) < 1e-12


def test_clean_double_maps_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(clean_double("x")).collect()] == [None, 1.5, None]
