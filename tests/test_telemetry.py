import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gridcast.plans import preparation
from gridcast.plans.workspace import prepare_session
from gridcast.sources import telemetry as tele

SCHEMA = "reading_id bigint, point_code string, utc_timestamp string, load_mw double, source string, received_at timestamp"
RECEIVED = dt.datetime(2016, 1, 2)


def _rows(spark):
    # Made-up telemetry: a re-delivered copy, a revision, an off-grid reading, NaN, junk and an early row.
    rows = [
        (1, "P1", "2016-01-01T10:00:00Z", 10.0, "scada", RECEIVED),
        (1, "P1", "2016-01-01T10:00:00Z", 10.0, "scada", RECEIVED),
        (2, "P1", "2016-01-01T10:00:00Z", 20.0, "meter", RECEIVED + dt.timedelta(days=3)),
        (3, "P1", " 2016-01-01 10:30:00 ", 30.0, "scada", RECEIVED),
        (4, "P1", "2016-01-01T11:00:00+01:00", float("nan"), "scada", RECEIVED),
        (5, "P1", "n/a", 5.0, "scada", RECEIVED),
        (6, "P1", "2014-12-31T23:00:00Z", 5.0, "scada", RECEIVED),
        (7, "PX", "2016-01-01T10:00:00Z", 7.0, None, RECEIVED),
        (8, "P1", "2016-01-01T12:00:00Z", None, "estimate", RECEIVED),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_hourly_load_counts_copies_once(spark):
    prepare_session(spark)
    out = {(r.point_code, r.hour_ts): r for r in tele.hourly_load(_rows(spark)).collect()}
    p1 = out[("P1", dt.datetime(2016, 1, 1, 10))]
    assert p1.n_readings == 3 and p1.load_mw == 20.0
    assert ("P1", dt.datetime(2014, 12, 31, 23)) not in out
    assert len(out) == 2


def test_dedupe_summary(spark):
    out = {r.point_code: r for r in tele.dedupe_summary(_rows(spark)).collect()}
    assert (out["P1"].rows, out["P1"].distinct_readings, out["P1"].repeated_rows) == (8, 7, 1)
    assert out["P1"].revised_readings == 2


def test_quarantine_reasons(spark):
    points = spark.createDataFrame([("P1",)], "point_code string")
    out = {r.reading_id: r.reason for r in tele.classify_readings(_rows(spark), points).collect()}
    assert out == {1: None, 2: None, 3: None, 4: "missing_load", 5: "bad_timestamp", 6: "before_start",
                   7: "unknown_point", 8: "missing_load"}


def test_hourly_load_ignores_row_order_and_partitioning(spark):
    df = _rows(spark)
    a = sorted(tele.hourly_load(df).collect())
    b = sorted(tele.hourly_load(df.repartition(5).orderBy(F.rand(7))).collect())
    assert a == b


def _duck(folder, names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(folder, n)}.parquet')")
    return con


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _compare(spark_rows, duck_rows):
    left = sorted(tuple(r) for r in spark_rows)
    right = sorted(tuple(r) for r in duck_rows)
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)


@pytest.mark.parametrize("odd", [False, True])
def test_hourly_load_matches_duckdb(spark, data_dir, odd):
    folder = os.path.join(os.path.dirname(data_dir), "odd") if odd else data_dir
    prepare_session(spark)
    got = tele.hourly_load(spark.read.parquet(f"{folder}/load_telemetry.parquet")).collect()
    con = _duck(folder, ["load_telemetry"])
    _compare(got, con.execute(preparation.HOURLY_LOAD_SQL).fetchall())


def test_dedupe_summary_matches_duckdb(spark, data_dir):
    folder = os.path.join(os.path.dirname(data_dir), "odd")
    got = tele.dedupe_summary(spark.read.parquet(f"{folder}/load_telemetry.parquet")).collect()
    _compare(got, _duck(folder, ["load_telemetry"]).execute(preparation.DEDUPE_SUMMARY_SQL).fetchall())


def test_quality_table_counts_removed_readings_once_and_lists_every_point(spark):
    prepare_session(spark)
    from gridcast.operators import gaps

    # Made-up telemetry: copies of a junk-time and an early reading, a 2-hour and a 5-hour gap,
    # and a point whose only readings have no load.
    rows = [
        (1, "P1", "junk", 1.0, "scada", RECEIVED),
        (1, "P1", "junk", 1.0, "scada", RECEIVED),
        (2, "P1", None, 1.0, "scada", RECEIVED),
        (3, "P1", "2014-06-01T00:00:00Z", 1.0, "scada", RECEIVED),
        (3, "P1", "2014-06-01T00:00:00Z", 1.0, "scada", RECEIVED),
        (4, "P1", "2016-01-01T00:00:00Z", 1.0, "scada", RECEIVED),
        (5, "P1", "2016-01-01T03:00:00Z", 4.0, "scada", RECEIVED),
        (6, "P1", "2016-01-01T09:00:00Z", 4.0, "scada", RECEIVED),
        (7, "P2", "2016-01-01T00:00:00Z", None, "scada", RECEIVED),
        (7, "P2", "2016-01-01T00:00:00Z", None, "scada", RECEIVED),
        (8, "P2", "2013-01-01T00:00:00Z", None, "scada", RECEIVED),
        (9, "P3", "2016-01-01T00:00:00Z", None, "scada", RECEIVED),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    filled = gaps.fill_hourly(tele.hourly_load(raw), ["point_code"], max_gap=preparation.MAX_GAP_HOURS)
    got = {(r.point_code, r.step): r.n for r in preparation.quality_table(raw, filled).collect()}
    steps = ("bad_timestamp", "before_start", "missing_hours", "filled_hours", "long_gap_hours")
    assert {p: [got[(p, s)] for s in steps] for p in ("P1", "P2", "P3")} == {
        "P1": [2, 1, 7, 2, 5],
        "P2": [0, 1, 0, 0, 0],
        "P3": [0, 0, 0, 0, 0],
    }
    assert len(got) == 15
