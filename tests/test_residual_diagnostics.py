"""Residuals of the refitted ARIMA models, their tests, and tables remembered by their inputs."""

import pytest
from pyspark.sql import functions as F
from gridcast.plans import models, versions
from gridcast.plans.workspace import output_dir


def test_every_point_has_a_row_that_describes_its_residuals(spark, data_dir):
    rows = {r.point_code: r for r in models.arima_residual_diagnostics(spark, data_dir).collect()}
    out = f"{output_dir(spark, data_dir)}/arima_residuals"
    values = spark.read.parquet(f"{out}/values").toPandas().sort_values("week_end").groupby("point_code")["residual"]
    assert set(rows) == {r.point_code for r in models.weekly_table(spark, data_dir).select("point_code").distinct().collect()}
    fitted = {p: r for p, r in rows.items() if r.error is None}
    assert fitted and set(fitted) == set(values.groups)
    for point, r in fitted.items():
        e = values.get_group(point).to_numpy()
        z = e - e.mean()
        q = len(e) * (len(e) + 2) * sum((z[k:] @ z[:-k] / (z @ z)) ** 2 / (len(e) - k) for k in range(1, r.ljung_box_lag + 1))
        assert r.burn_in == r.d + 52 + max(r.p, r.q + 1) and r.ljung_box_lag == min(52, max(1, len(e) - 1))
        assert (r.n, r.mean, r.std, r.ljung_box_stat) == pytest.approx((len(e), e.mean(), e.std(ddof=1), q), rel=1e-6)
    for r in rows.values():
        assert r.error is None or [r[c] for c in r.asDict() if c not in ("point_code", "error")] == [None] * 12
    lags = spark.read.parquet(f"{out}/autocorrelation").groupBy("point_code").agg(F.max("lag").alias("lag")).collect()
    assert {r.point_code: r.lag for r in lags} == {p: min(52, max(1, r.n // 2 - 1)) for p, r in fitted.items()}
    assert spark.read.parquet(f"{out}/quantiles").count() == sum(r.n for r in fitted.values())
    forecasts = models.sarima_search_forecast(spark, data_dir).where("point_code = 'PT-NET-TOTAL' and error is null")
    worst = forecasts.agg(F.max(F.abs(F.col("forecast") / F.col("actual") - 1))).first()[0]
    assert worst is None or worst < 1


def test_versions_survive_a_failed_write_and_follow_the_input(spark, tmp_path):
    path, table = f"{tmp_path}/table", spark.range(3)
    assert versions.read_version(spark, path) is None
    assert versions.remembered(spark, path, "a", lambda: table).count() == 3
    assert versions.remembered(spark, path, "a", lambda: pytest.fail("made again")).count() == 3
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.write_version(broken, path, "a")
    assert versions.read_version(spark, path).count() == 3
    versions.write_version(spark.range(7), path, "b")
    assert (versions.read_version(spark, path).count(), versions.read_version(spark, path, "a").count()) == (7, 3)
    table.write.parquet(f"{tmp_path}/in/t.parquet")
    before = versions.input_state(spark, f"{tmp_path}/in", "t")
    assert before == versions.input_state(spark, f"{tmp_path}/in", "t")
    table.write.mode("append").parquet(f"{tmp_path}/in/t.parquet")
    assert before != versions.input_state(spark, f"{tmp_path}/in", "t")
