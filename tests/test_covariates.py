import datetime as dt

from gridcast.operators import covariates as cov
from gridcast.sources import weather

# Made-up weather file for the test: a metadata preamble, then a header and rows.
GOOD_FILE = (
    "latitude,longitude\r\n50.1,10.2\r\nstation,WS-T1\r\n\r\n"
    " Time ,temperature_2m_max (°C),temperature_2m_min (°C),temperature_2m_mean (°C)\r\n"
    "2016-01-04,3.0,1.0,2.0\r\n2016-02-30,9,9,9\r\n2016-01-05,--,1.5,2.5\r\n31.01.2016,1,1,1\r\n\r\n"
)
NO_HEADER = "station,WS-T2\n2016-01-04,1,2,3\n"


def test_weather_file_parsing_and_rejection(spark):
    files = spark.createDataFrame(
        [(1, "raw/weather/ws-t1_daily.csv", dt.datetime(2020, 1, 1), GOOD_FILE),
         (2, "raw/weather/ws-t2_daily.csv", dt.datetime(2020, 1, 1), NO_HEADER)],
        "file_id bigint, file_name string, delivered_at timestamp, content string",
    )
    rows = weather.parse_weather_files(files).orderBy("date").collect()
    assert [(r.station_code, r.date) for r in rows] == [("WS-T1", dt.date(2016, 1, 4)), ("WS-T1", dt.date(2016, 1, 5))]
    assert rows[0].temperature_2m_mean == 2.0 and rows[0].temperature_2m_max == 3.0
    assert rows[1].temperature_2m_max is None
    assert [r.file_id for r in weather.rejected_files(files).collect()] == [2]


def test_latest_delivery_wins_per_station(spark):
    later = GOOD_FILE.replace("2016-01-04,3.0,1.0,2.0", "2016-01-04,3.0,1.0,7.0")
    files = spark.createDataFrame(
        [(1, "a", dt.datetime(2020, 1, 1), GOOD_FILE), (5, "b", dt.datetime(2020, 2, 1), later)],
        "file_id bigint, file_name string, delivered_at timestamp, content string",
    )
    row = weather.parse_weather_files(files).where("date = date'2016-01-04'").first()
    assert row.temperature_2m_mean == 7.0 and row.file_id == 5


def test_files_without_a_usable_station_line_do_not_fail_the_job(spark):
    # Made-up files: one with no station line, one whose station line has no code cell.
    body = "time,temperature_2m_mean,temperature_2m_min,temperature_2m_max\n2016-01-04,1,0,2\n"
    files = spark.createDataFrame(
        [(1, "a", dt.datetime(2020, 1, 1), "latitude\n50\n" + body),
         (2, "b", dt.datetime(2020, 1, 1), "station\n" + body)],
        "file_id bigint, file_name string, delivered_at timestamp, content string",
    )
    headers = {r.file_id: r for r in weather.file_headers(files).collect()}
    assert headers[1].station_code is None and headers[2].station_code is None
    assert headers[1].header_line == 3 and headers[2].header_line == 2
    rows = weather.parse_weather_files(files).collect()
    assert [(r.station_code, r.date, r.temperature_2m_mean) for r in rows] == [(None, dt.date(2016, 1, 4), 1.0)]


def test_weekly_temperature_lists_empty_weeks(spark):
    daily = spark.createDataFrame(
        [("S", dt.date(2016, 1, 4), 1.0, 0.0, 2.0), ("S", dt.date(2016, 1, 20), 3.0, 1.0, 4.0),
         ("S", dt.date(2016, 1, 12), None, 0.0, 1.0)],
        "station_code string, date date, temperature_2m_mean double, temperature_2m_min double, temperature_2m_max double",
    )
    rows = cov.weekly_temperature(daily).orderBy("week_end").collect()
    assert [r.week_end for r in rows] == [dt.date(2016, 1, 10), dt.date(2016, 1, 17), dt.date(2016, 1, 24)]
    assert rows[1].temperature_2m_mean is None


def test_holiday_counts_per_week(spark):
    # Made-up calendar: fixed-date holidays, a repeated row and a second name on one date.
    cal = spark.createDataFrame(
        [("XA", None, dt.date(2015, 12, 25), "Winter Feast"), ("XA", None, dt.date(2015, 12, 25), "Winter Feast (observed)"),
         ("XA", None, dt.date(2015, 12, 26), "Second Feast Day"), ("XA", None, dt.date(2015, 12, 26), "Second Feast Day"),
         ("XA", None, dt.date(2016, 12, 25), "Winter Feast"), ("XA", None, dt.date(2016, 12, 26), "Second Feast Day"),
         ("XA", None, dt.date(2017, 1, 1), "New Year"), ("XA", "XA-09", dt.date(2017, 1, 1), "Regional Day"),
         ("XA", "XA-01", dt.date(2016, 12, 21), "Regional Day")],
        "country_code string, subdivision string, holiday_date date, holiday_name string",
    )
    points = spark.createDataFrame([("P1", "XA", "XA-01"), ("P2", "XB", None)],
                                   "point_code string, country_code string, subdivision string")
    weeks = [dt.date(2015, 12, 27), dt.date(2016, 12, 25), dt.date(2017, 1, 1)]
    weekly = spark.createDataFrame([(p, w) for p in ("P1", "P2", "P9") for w in weeks], "point_code string, week_end date")
    out = {(r.point_code, r.week_end): r.holiday_count for r in cov.holiday_week_features(weekly, points, cal).collect()}
    assert [out[("P1", w)] for w in weeks] == [2, 2, 2]
    assert all(out[(p, w)] == 0 for p in ("P2", "P9") for w in weeks)


def test_one_pass_covariates_equal_separate_joins(spark):
    cal = spark.createDataFrame(
        [("XA", None, dt.date(2015, 12, 25), "Winter Feast"), ("XA", None, dt.date(2015, 12, 25), "Other name"),
         ("XA", "XA-01", dt.date(2015, 12, 21), "Regional Day"), ("XB", None, dt.date(2015, 12, 22), "Day")],
        "country_code string, subdivision string, holiday_date date, holiday_name string",
    )
    points = spark.createDataFrame([("P1", "S1", "XA", "XA-01"), ("P2", None, "XB", None)],
                                   "point_code string, station_code string, country_code string, subdivision string")
    temps = spark.createDataFrame([("S1", dt.date(2015, 12, 27), 1.0, 0.0, 2.0)],
                                  "station_code string, week_end date, temperature_2m_mean double, "
                                  "temperature_2m_min double, temperature_2m_max double")
    weekly = spark.createDataFrame(
        [(p, w, 10.0, 7) for p in ("P1", "P2", "P9") for w in (dt.date(2015, 12, 27), dt.date(2016, 1, 3))],
        "point_code string, week_end date, load_mw double, n_obs bigint",
    )
    merged = {(r.point_code, r.week_end): r for r in cov.weekly_with_covariates(weekly, points, temps, cal).collect()}
    temp_rows = {(r.point_code, r.week_end): r for r in cov.join_weekly_temperature(weekly, points, temps).collect()}
    hol_rows = {(r.point_code, r.week_end): r for r in cov.holiday_week_features(weekly, points, cal).collect()}
    assert set(merged) == set(temp_rows) == set(hol_rows)
    for k, r in merged.items():
        assert r.temperature_2m_mean == temp_rows[k].temperature_2m_mean
        assert (r.holiday_count, r.has_holiday) == (hol_rows[k].holiday_count, hol_rows[k].has_holiday)
    assert merged[("P1", dt.date(2015, 12, 27))].holiday_count == 2
    assert merged[("P2", dt.date(2015, 12, 27))].holiday_count == 1


def test_weather_files_read_from_storage(spark, tmp_path):
    path = tmp_path / "ws-t1_daily.csv"
    path.write_text(GOOD_FILE, encoding="utf-8")
    files = weather.weather_files_from_paths(spark, str(path))
    rows = weather.parse_weather_files(files).collect()
    assert {r.station_code for r in rows} == {"WS-T1"} and len(rows) == 2
