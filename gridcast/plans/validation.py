"""Validation stage and the whole run: every table check over the written outputs, and a
resumable runner for all stages in order."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import baselines as forecasters
from gridcast.operators import checks, gaps, resample, splits
from gridcast.plans.baselines import BASELINE_LEADERBOARD_SQL, leaderboard_table, ranked_scores
from gridcast.plans.exploration import HOLDOUT_YEARS, SEASON
from gridcast.plans.preparation import KEYS, MAX_GAP_HOURS, PREPARED_TABLES_CONF, prepared_dir
from gridcast.plans.versions import input_state, latest, remembered, write_version
from gridcast.plans.workspace import output_dir, prepare_session, read_table, table_exists, write_table
from gridcast.sources import telemetry

# The baseline scores were accepted as they stood at this time (UTC), with these tolerances.
ACCEPTED_AT = "2020-10-01T00:00:00Z"
TOLERANCES = {"rmse": 0.001, "mae": 0.001, "rmse_skill": 0.02, "mae_skill": 0.02}

# DuckDB statement of the same result over the raw tables as views: scores from the readings received
# before the time of acceptance beside those from all readings.
MOVED_SCORES_SQL = f"""
WITH early AS ({BASELINE_LEADERBOARD_SQL.replace("FROM load_telemetry", f"FROM load_telemetry WHERE received_at < TIMESTAMPTZ '{ACCEPTED_AT}'")}),
expected AS (UNPIVOT (SELECT point_code, model, rmse, mae, rmse_skill, mae_skill FROM early)
             ON rmse, mae, rmse_skill, mae_skill INTO NAME metric VALUE expected),
late AS ({BASELINE_LEADERBOARD_SQL}),
actual AS (UNPIVOT (SELECT point_code, model, rmse, mae, rmse_skill, mae_skill FROM late)
           ON rmse, mae, rmse_skill, mae_skill INTO NAME metric VALUE actual)
SELECT point_code, model, metric, expected, actual
FROM expected FULL JOIN actual USING (point_code, model, metric)
WHERE expected IS NULL OR actual IS NULL
   OR abs(expected - actual) > CASE WHEN metric IN ('rmse', 'mae') THEN 0.001 ELSE 0.02 END
"""


def _summary(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check"), "violations", (F.col("violations") == 0).alias("passed")
    )


def final_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run every table check on the written outputs, producing any output not yet written.

    Checks: unique hourly and forecast timestamps, model dates aligned with
    the test weeks, nested intervals, a complete order grid, stored coverage
    equal to a recomputation, stored tree forecasts for exactly the test weeks,
    and importances summing to one per model. Points without station weather have no
    tree forecasts, so their test weeks count as missing.
    """
    from gridcast.plans import baselines, issued, models, trees

    prepare_session(spark)
    out = output_dir(spark, folder)
    if not table_exists(spark, f"{out}/baseline_forecasts"):
        baselines.backtest_baselines(spark, folder)
    for name, job in (("sarima_forecast", models.sarima_search_forecast), ("sarimax_forecast", models.sarimax_forecast)):
        if not table_exists(spark, f"{out}/{name}"):
            job(spark, folder)
    if not table_exists(spark, f"{out}/tree_importances"):
        trees.train_tree_forecasters(spark, folder)
    read = spark.read.parquet
    test_weeks = baselines.holdout_table(spark, folder).where(F.col("split") == "test").select(*KEYS, "week_end")
    weekly_models = (
        read(f"{out}/baseline_forecasts").select(*KEYS, "model", "week_end")
        .unionByName(read(f"{out}/sarima_forecast").select(*KEYS, "model", "week_end"))
        .unionByName(read(f"{out}/sarimax_forecast").select(*KEYS, "model", "week_end"))
    )
    model_intervals = read(f"{out}/sarima_forecast").unionByName(read(f"{out}/sarimax_forecast")).withColumnRenamed(
        "forecast", "forecast_mw"
    )
    importance = read(f"{out}/tree_importances").groupBy("model").agg(F.sum("importance").alias("total")).where(
        F.abs(F.col("total") - 1.0) > 1e-6
    )
    parts = [
        _summary("unique_timestamps", issued.check_unique_timestamps(spark, folder)),
        _summary("aligned_test_dates", checks.alignment_problems(weekly_models, test_weeks, KEYS, "model", "week_end")),
        _summary("nested_model_intervals", checks.interval_order_violations(model_intervals)),
        _summary("complete_grid", models.check_grid_complete(spark, folder)),
        _summary("recomputed_coverage", issued.reconcile_coverage(spark, folder)),
        _summary("aligned_tree_weeks", trees.check_tree_alignment(spark, folder)),
        _summary("importance_sums", importance),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def accepted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The stored baseline scores and their tolerances; stored, for the telemetry as it is now, by the first check."""

    def make() -> DataFrame:
        early = read_table(spark, folder, "load_telemetry").where(F.col("received_at") < F.lit(ACCEPTED_AT).cast("timestamp"))
        filled = gaps.fill_hourly(telemetry.hourly_load(early), KEYS, "hour_ts", "load_mw", max_gap=MAX_GAP_HOURS)
        weekly = resample.resample_mean(filled, KEYS, "hour_ts", "load_mw", "week", "week_end")
        split = splits.holdout_split(weekly, KEYS, "week_end", years=HOLDOUT_YEARS)
        scores = ranked_scores(forecasters.baseline_forecasts(split, KEYS, "week_end", "load_mw", season=SEASON))
        return checks.with_tolerances(scores, [*KEYS, "model"], TOLERANCES)

    path = f"{output_dir(spark, folder)}/accepted_scores"
    return remembered(spark, path, input_state(spark, folder, "load_telemetry"), make)


def check_expected_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline scores that moved beyond their tolerance since they were accepted, with both values.

    Where an earlier run of ``train_tree_forecasters`` has stored scores of the
    tree models, they are checked in the same way against the scores of the
    models for the present input; that result is written as ``moved_tree_scores``.
    """
    from gridcast.plans.trees import tree_forecast_metrics

    prepare_session(spark)
    out, by = output_dir(spark, folder), [*KEYS, "model"]
    if table_exists(spark, f"{out}/tree_metrics"):
        tolerances = {m: t for m, t in TOLERANCES.items() if m in ("rmse", "mae")}
        stored = checks.with_tolerances(spark.read.parquet(f"{out}/tree_metrics"), by, tolerances)
        write_table(checks.moved_scores(stored, tree_forecast_metrics(spark, folder), by), f"{out}/moved_tree_scores")
    return checks.moved_scores(accepted_scores(spark, folder), leaderboard_table(spark, folder), by)


INPUTS = ("load_telemetry", "metering_points", "weather_files", "holiday_calendar", "issued_forecasts")
STAGES = (
    ("inspection", "gridcast.plans.preparation", "inspect_raw_inputs"),
    ("preparation", "gridcast.plans.preparation", "prepare_load_data"),
    ("exploration", "gridcast.plans.exploration", "explore_load_series"),
    ("baselines", "gridcast.plans.baselines", "backtest_baselines"),
    ("arima", "gridcast.plans.models", "sarima_search_forecast"),
    ("regression_arima", "gridcast.plans.models", "sarimax_forecast"),
    ("features", "gridcast.plans.features", "build_feature_table"),
    ("trees", "gridcast.plans.trees", "train_tree_forecasters"),
    ("recurrent", "gridcast.plans.recurrent", "train_recurrent_forecaster"),
    ("evaluation", "gridcast.plans.validation", "final_validation"),
)


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage in order; a stage that finished in an earlier run over the same input is skipped.

    Completion of each stage is recorded, with the state of the input's files, as a small table in the
    output folder after the stage's own tables are written, so a run stopped midway
    resumes at the first unfinished stage, and new input runs every stage again. Once preparation is done, later
    stages read its written hourly, weekly and merged tables, so the raw
    telemetry is scanned and shuffled by preparation (and the hourly jobs
    of inspection) only, not again in every stage.
    """
    import importlib

    prepare_session(spark)
    out, state = output_dir(spark, folder), input_state(spark, folder, *INPUTS)
    rows = []
    try:
        for stage, module, job in STAGES:
            marker = f"{out}/_stages/{stage}"
            if latest(spark, marker, state):
                rows.append((stage, "skipped", 0.0))
            else:
                start = time.perf_counter()
                result = getattr(importlib.import_module(module), job)(spark, folder)
                result.write.mode("overwrite").format("noop").save()
                seconds = time.perf_counter() - start
                write_version(spark.createDataFrame([(stage, seconds)], "stage string, seconds double"), marker, state)
                rows.append((stage, "completed", seconds))
            if stage == "preparation":
                # Later stages read the tables preparation wrote instead of the raw telemetry.
                spark.conf.set(PREPARED_TABLES_CONF, prepared_dir(spark, folder))
    finally:
        spark.conf.unset(PREPARED_TABLES_CONF)
    return spark.createDataFrame(rows, "stage string, status string, seconds double")
