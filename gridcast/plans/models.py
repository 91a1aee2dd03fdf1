"""Model stage: seasonal ARIMA search and forecasts, regression-ARIMA, and the weekly comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import arima, scaling, scores, splits
from gridcast.operators import diagnostics as diag
from gridcast.operators.features import TEMPERATURES
from gridcast.operators.gaps import complete_weeks
from gridcast.plans.exploration import HOLDOUT_YEARS, SEASON, holdout_table
from gridcast.plans.features import merged_weekly_table
from gridcast.plans.preparation import KEYS
from gridcast.plans.preparation import stored_weekly_table as weekly_table
from gridcast.plans.versions import input_state, remembered, write_version
from gridcast.plans.workspace import output_dir, prepare_session, write_table

SARIMAX_COVARIATES = ("temp_z", "holiday_z")


def on_weekly_grid(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Every week from each series' first to last row, split into train and the last two years.

    Weeks without a row have null values, so lag 52 is always a year and each forecast step its own week.
    """
    return splits.holdout_split(complete_weeks(rows, keys, "week_end", values), keys, "week_end", years=HOLDOUT_YEARS)


def weekly_model_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The evenly spaced weeks both ARIMA models are fitted on, with their train and test parts."""
    prepare_session(spark)
    complete = F.greatest(*[F.col(c).isNull() for c in TEMPERATURES]) == F.lit(False)
    used = merged_weekly_table(spark, folder).withColumn(
        "model", F.explode(F.array_compact(F.array(F.lit("sarima"), F.when(complete, "sarimax"))))
    )
    covariate = F.col("model") == "sarimax"
    rows = used.select(*KEYS, "model", "week_end", "load_mw",
                       *[F.when(covariate, F.col(c)).alias(c) for c in ("temperature_2m_mean", "holiday_count")])
    values = ["load_mw", "temperature_2m_mean", "holiday_count"]
    return on_weekly_grid(rows, [*KEYS, "model"], values).select(*KEYS, "model", "week_end", *values, "split", "h")


def load_grid(spark: SparkSession, folder: str) -> DataFrame:
    return on_weekly_grid(weekly_table(spark, folder).select(*KEYS, "week_end", "load_mw"), KEYS, ["load_mw"])


def grid_table(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    train = load_grid(spark, folder).where(F.col("split") == "train")
    return arima.sarima_grid(train, KEYS, "week_end", "load_mw")


def grid_path(spark: SparkSession, folder: str) -> str:
    return f"{output_dir(spark, folder)}/order_grid"


def stored_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The order-search grid of the telemetry as it is now; fitted only if no earlier job has stored it."""
    return remembered(spark, grid_path(spark, folder), input_state(spark, folder, "load_telemetry"), lambda: grid_table(spark, folder))


def sarima_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All 147 (p,d,q)(0,1,0,52) fits per point on weekly train data; stored for the jobs that choose an order."""
    return write_version(grid_table(spark, folder), grid_path(spark, folder), input_state(spark, folder, "load_telemetry"))


def select_best_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per point, the least-AIC converged order (else least AIC), or an error row."""
    return arima.select_best_order(stored_grid(spark, folder), KEYS)


def check_grid_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate orders missing from, repeated in or foreign to the stored grid of each point with train weeks."""
    trained = holdout_table(spark, folder).where(F.col("split") == "train")
    return arima.grid_violations(stored_grid(spark, folder), KEYS, series=trained)


def sarima_outputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Forecasts, coefficients and residuals of each point's chosen and refitted order."""
    prepare_session(spark)
    return arima.sarima_forecast(load_grid(spark, folder), select_best_order(spark, folder), KEYS, "week_end", "load_mw")


def sarima_search_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Search, choose and refit per point; forecast the test weeks with 80% and 95% intervals."""
    return write_table(sarima_outputs(spark, folder)[0], f"{output_dir(spark, folder)}/sarima_forecast")


def residual_tests(residuals: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per point of ``chosen`` orders: description and tests of its model's residuals, or why there are none."""
    stats = residuals.groupBy(*KEYS).agg(
        F.first("burn_in").alias("burn_in"), F.count("residual").alias("n"), F.avg("residual").alias("mean"), F.stddev_samp("residual").alias("std")
    )
    box = diag.ljung_box(residuals, KEYS, "week_end", "residual", max_lag=SEASON)
    normal = diag.jarque_bera(residuals, KEYS, "residual")
    fitted = F.col("n").isNotNull()
    return (
        chosen.join(stats, list(KEYS), "left")
        .join(box.select(*KEYS, F.col("statistic").alias("ljung_box_stat"), F.col("p_value").alias("ljung_box_p_value")), list(KEYS), "left")
        .join(normal.select(*KEYS, F.col("statistic").alias("jarque_bera_stat"), F.col("p_value").alias("jarque_bera_p_value")), list(KEYS), "left")
        .select(
            *KEYS, *[F.when(fitted, F.col(c)).alias(c) for c in ("p", "d", "q")], "burn_in", "n", "mean", "std",
            F.when(fitted, F.least(F.lit(SEASON), F.greatest(F.lit(1), F.col("n") - 1))).cast("int").alias("ljung_box_lag"),
            "ljung_box_stat", "ljung_box_p_value", "jarque_bera_stat", "jarque_bera_p_value",
            F.when(~fitted, F.coalesce("error", F.lit("the chosen order could not be refitted"))).alias("error"),
        )
    )


def arima_residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Tests of each point's refitted ARIMA model by its own one-step errors in MW.

    Writes the residuals per point and week, and their autocorrelation,
    histogram, density and normal quantile points. A point without a model has one row with the reason.
    """
    prepare_session(spark)
    out = f"{output_dir(spark, folder)}/arima_residuals"
    residuals = write_table(sarima_outputs(spark, folder)[2], f"{out}/values")
    write_table(diag.autocorrelation(residuals, KEYS, "week_end", "residual", max_lag=SEASON, least_lag=1), f"{out}/autocorrelation")
    write_table(diag.histogram(residuals, KEYS, "residual"), f"{out}/histogram")
    write_table(diag.kernel_density(residuals, KEYS, "residual"), f"{out}/density")
    write_table(diag.qq_points(residuals, KEYS, "residual"), f"{out}/quantiles")
    # Points with fewer than two years of weeks have no train part and so no grid.
    points = weekly_table(spark, folder).select(*KEYS).distinct()
    chosen = points.join(select_best_order(spark, folder), list(KEYS), "left").withColumn(
        "error", F.when(F.col("p").isNull(), F.coalesce("error", F.lit("no weeks before the holdout"))))
    return residual_tests(residuals, chosen)


def standardized_split(spark: SparkSession, folder: str) -> DataFrame:
    """Merged weekly rows with complete weather, split, and covariates z-scored on train rows."""
    rows = merged_weekly_table(spark, folder).dropna(
        subset=["load_mw", *TEMPERATURES]
    )
    split = on_weekly_grid(rows, KEYS, ["load_mw", "temperature_2m_mean", "holiday_count"])
    return scaling.standard_scale(split, KEYS, {"temperature_2m_mean": "temp_z", "holiday_count": "holiday_z"})


def sarimax_outputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return arima.sarimax_forecast(standardized_split(spark, folder), KEYS, "week_end", "load_mw", SARIMAX_COVARIATES)


def sarimax_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Regression on standardised temperature and holidays with (1,1,1)(0,1,0,52) errors."""
    forecasts, _ = sarimax_outputs(spark, folder)
    return write_table(forecasts, f"{output_dir(spark, folder)}/sarimax_forecast")


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Covariate, AR, MA and variance parameters of each point's ARIMA and regression-ARIMA fits."""
    c1 = sarima_outputs(spark, folder)[1]
    _, c2 = sarimax_outputs(spark, folder)
    return c1.unionByName(c2)


def compare_weekly_models(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of every weekly model per point: scores, skill over seasonal naive, rank.

    All models of a point are scored on the ``n`` weeks for which each of them has a forecast. A
    model without any, or a point whose models share no week, keeps its rows, with n = 0 and no scores.
    """
    from gridcast.plans.baselines import forecast_table
    from gridcast.plans.trees import tree_forecast_table

    base = forecast_table(spark, folder).select(*KEYS, "model", "week_end", "actual", "forecast")
    s1 = sarima_outputs(spark, folder)[0]
    s2, _ = sarimax_outputs(spark, folder)
    trees_part = tree_forecast_table(spark, folder).select(base.columns)
    parts = [base, s1.select(base.columns), s2.select(base.columns), trees_part]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    return scores.skill_and_rank(scores.shared_metrics(allf, KEYS, "model", "week_end", SEASON), KEYS)


def weekly_interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the ARIMA and regression-ARIMA 80% and 95% intervals per point."""
    s1 = sarima_outputs(spark, folder)[0]
    s2, _ = sarimax_outputs(spark, folder)
    both = s1.unionByName(s2)
    levels = F.array(
        F.struct(F.lit("80").alias("level"), F.col("lower_80").alias("lower"), F.col("upper_80").alias("upper")),
        F.struct(F.lit("95").alias("level"), F.col("lower_95").alias("lower"), F.col("upper_95").alias("upper")),
    )
    stacked = both.where("error is null").select(*KEYS, "model", "actual", F.inline(levels))
    return stacked.groupBy(*KEYS, "model", "level").agg(
        F.count_if((F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))).alias("covered_count"),
        F.count(F.lit(1)).alias("total_count"),
    ).withColumn("coverage", F.col("covered_count") / F.col("total_count"))
