import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcast.plans.workspace import prepare_session
from gridcast.sources import telemetry as tele
from gridcast.streaming import hourly, upsert

SCHEMA = "reading_id bigint, point_code string, utc_timestamp string, load_mw double, source string, received_at timestamp"


def _telemetry(spark):
    # Made-up telemetry arriving over four quarters, with a re-delivered copy and a late revision.
    rows = []
    rid = 0
    for q, month in enumerate((1, 4, 7, 10)):
        for day in range(1, 4):
            for hour in range(3):
                rid += 1
                ts = dt.datetime(2016, month, day, hour)
                rows.append((rid, "P1", ts.strftime("%Y-%m-%dT%H:%M:%SZ"), float(rid), "scada", ts + dt.timedelta(minutes=5)))
    rows.append((5, "P1", "2016-01-01T01:00:00Z", 5.0, "scada", dt.datetime(2016, 7, 2)))
    rows.append((999, "P1", "2016-01-01T01:00:00Z", 100.0, "meter", dt.datetime(2016, 10, 5)))
    return spark.createDataFrame(rows, SCHEMA)


def _sorted(df):
    return sorted((r.point_code, r.hour_ts, round(r.load_mw, 9), r.n_readings) for r in df.collect())


def _land_by_quarter(raw, folder, ts="received_at"):
    """Write the rows as one landing folder per quarter of ``ts``, oldest first."""
    quarters = raw.withColumn("_q", F.concat(F.year(ts), F.lit("-Q"), F.quarter(ts)))
    for (q,) in sorted(quarters.select("_q").distinct().collect()):
        quarters.where(F.col("_q") == q).drop("_q").write.parquet(f"{folder}/arrived={q}")


def test_daily_batches_end_equal_to_full_recompute_and_replay_is_a_no_op(spark):
    prepare_session(spark)
    raw = _telemetry(spark)
    state = tempfile.mkdtemp(prefix="gridcast-merge-")
    start = F.to_timestamp(F.lit("2016-07-01"))
    upsert.initialise(spark, state, raw.where(F.col("received_at") < start))
    later = raw.where(F.col("received_at") >= start)
    for (day,) in sorted(later.select(F.to_date("received_at")).distinct().collect()):
        upsert.merge_batch(spark, state, later.where(F.to_date("received_at") == F.lit(day)), f"day-{day}")
    expected = _sorted(tele.hourly_load(raw))
    assert _sorted(upsert.hourly_table(spark, state)) == expected
    replay = raw.where(F.to_date("received_at") == F.lit(dt.date(2016, 10, 5)))
    upsert.merge_batch(spark, state, replay, "day-2016-10-05")
    assert _sorted(upsert.hourly_table(spark, state)) == expected


def test_stream_resumes_after_a_failed_batch_without_double_counting(spark):
    prepare_session(spark)
    raw = _telemetry(spark)
    state = tempfile.mkdtemp(prefix="gridcast-stream-")
    _land_by_quarter(raw, f"{state}/arrivals")
    upsert.initialise(spark, state, raw.limit(0))

    def failing(batch, batch_id):
        upsert.merge_batch(batch.sparkSession, state, batch, f"stream-{batch_id:06d}")
        if batch_id == 1:
            raise RuntimeError("stop after the second batch was merged but before it was committed")

    with pytest.raises(Exception):
        hourly.run_stream(spark, f"{state}/arrivals", raw.schema, f"{state}/checkpoint", failing)
    result = hourly.stream_hourly(spark, state, f"{state}/arrivals", raw.schema)
    assert _sorted(result) == _sorted(tele.hourly_load(raw))


FORECAST_SCHEMA = (
    "forecast_id bigint, point_code string, provider string, issued_at timestamp, target_ts timestamp, "
    "horizon_h int, forecast_mw double, lower_80 double, upper_80 double, lower_95 double, upper_95 double"
)


def _forecasts(spark):
    # Made-up provider forecasts for the hours of the made-up telemetry, with a later re-issue.
    rows = []
    fid = 0
    for month in (1, 4, 7, 10):
        for day in range(1, 4):
            for hour in range(3):
                fid += 1
                target = dt.datetime(2016, month, day, hour)
                issued = target - dt.timedelta(hours=24)
                f = float(fid) + 0.5
                rows.append((fid, "P1", "acme", issued, target, 24, f, f - 1, f + 1, f - 2, f + 2))
    rows.append((500, "P1", "acme", dt.datetime(2016, 9, 1), dt.datetime(2016, 1, 1, 1), 6000, 3.0, 2.0, 4.0, 1.0, 5.0))
    return spark.createDataFrame(rows, FORECAST_SCHEMA)
