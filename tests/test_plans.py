"""Physical-plan properties of the main jobs: shuffles, pruning and pushdown."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from gridcast.plans import preparation


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_weekly_load_shuffles_raw_rows_once_and_prunes_columns(spark, data_dir):
    plan = _plan(preparation.weekly_load_means(spark, data_dir))
    tree = plan.split("\n\n")[0]
    # One shuffle of raw readings on (point, hour), one on point for the gap-filling window.
    assert tree.count("Exchange") == 2
    assert "ReadSchema: struct<reading_id:bigint,point_code:string,utc_timestamp:string,load_mw:double>" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stage_runner_setting_reads_prepared_tables_only_for_its_folder(spark, data_dir):
    import math

    from gridcast.plans import features, preparation

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    def close(a, b):
        return len(a) == len(b) and all(
            (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) else x == y)
            for ra, rb in zip(a, b) for x, y in zip(ra, rb)
        )

    raw_weekly = rows(preparation.weekly_table(spark, data_dir))
    raw_merged = rows(features.merged_weekly_table(spark, data_dir))
    raw_filled_n = preparation.filled_hourly_table(spark, data_dir).count()
    preparation.prepare_load_data(spark, data_dir)
    other = os.path.join(os.path.dirname(data_dir), "odd")
    spark.conf.set(preparation.PREPARED_TABLES_CONF, preparation.prepared_dir(spark, data_dir))
    try:
        weekly = preparation.weekly_table(spark, data_dir)
        assert "utc_timestamp" not in weekly._jdf.queryExecution().optimizedPlan().toString()
        assert close(rows(weekly), raw_weekly)
        assert close(rows(features.merged_weekly_table(spark, data_dir)), raw_merged)
        assert preparation.filled_hourly_table(spark, data_dir).count() == raw_filled_n
        odd_plan = preparation.weekly_table(spark, other)._jdf.queryExecution().optimizedPlan().toString()
        assert "utc_timestamp" in odd_plan
    finally:
        spark.conf.unset(preparation.PREPARED_TABLES_CONF)


def test_month_partitioned_hourly_write_is_rebalanced_not_spread_over_every_task(spark, data_dir):
    from gridcast.plans.workspace import write_layout

    hourly = preparation.with_month(preparation.hourly_table(spark, data_dir))
    plan = write_layout(hourly, ["month"], ["month", "point_code", "hour_ts"])._jdf.queryExecution().optimizedPlan()
    text = plan.toString()
    assert "RebalancePartitions [month" in text


def test_scores_by_horizon_collect_no_table_on_the_driver(spark):
    from gridcast.plans.horizon import horizon_scores

    # Made-up weekly loads of one point, the last ten weeks of which are tested.
    days = F.date_add(F.lit("2019-01-06").cast("date"), (F.col("id") * 7).cast("int"))
    grid = spark.range(80).select(F.lit("a").alias("point_code"), days.alias("week_end"), F.col("id").cast("double").alias("load_mw"),
                                  F.when(F.col("id") < 70, "train").otherwise("test").alias("split"))
    searched = grid.select("point_code", "week_end", F.lit(1).alias("h"), F.col("load_mw").alias("forecast"))
    scores = horizon_scores(grid, searched)
    assert {r.n for r in scores.where("h = 1").collect()} == {10}
    assert "Broadcast" not in scores._jdf.queryExecution().executedPlan().toString()


def test_model_jobs_read_the_telemetry_once_to_store_the_weekly_load(spark, data_dir):
    from gridcast.plans import exploration, features, models

    for rows in (exploration.holdout_table(spark, data_dir), features.merged_weekly_table(spark, data_dir), models.load_grid(spark, data_dir)):
        assert "utc_timestamp" not in rows._jdf.queryExecution().optimizedPlan().toString()
    stored = {tuple(r) for r in preparation.stored_weekly_table(spark, data_dir).select("point_code", "week_end", "n_obs").collect()}
    assert stored == {tuple(r) for r in preparation.weekly_table(spark, data_dir).select("point_code", "week_end", "n_obs").collect()}
