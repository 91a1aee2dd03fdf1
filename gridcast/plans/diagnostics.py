"""Diagnostics stage: autocorrelation and stationarity of weekly load, and residual checks.

Residuals are the one-step errors of the seasonal naive model, i.e. the
52-week differences of weekly load; the first 52 weeks have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import diagnostics as diag
from gridcast.plans.exploration import DIFFERENCED_SERIES_SQL, SEASON, differenced_table
from gridcast.plans.preparation import KEYS, WEEKLY_LOAD_SQL, weekly_table


# DuckDB statement of the same result over the raw tables as views: lagged products of the
# demeaned weekly load counted in rows, over the sum of squares, lags 0 to min(60, n div 2 - 1).
AUTOCORRELATION_SQL = """
WITH y AS (""" + WEEKLY_LOAD_SQL + """), d AS (
  SELECT point_code, row_number() OVER (PARTITION BY point_code ORDER BY week_end) AS pos,
         load_mw - avg(load_mw) OVER (PARTITION BY point_code) AS z, count(*) OVER (PARTITION BY point_code) AS n
  FROM y
), s0 AS (
  SELECT point_code, n, sum(z * z) AS s0 FROM d GROUP BY 1, 2
), lags AS (
  SELECT point_code, s0, unnest(range(0, least(60, n // 2 - 1) + 1)) AS lag FROM s0
), prod AS (
  SELECT a.point_code, a.pos - b.pos AS lag, sum(a.z * b.z) AS sk
  FROM d a JOIN d b ON a.point_code = b.point_code AND a.pos - b.pos BETWEEN 0 AND 60
  GROUP BY 1, 2
)
SELECT lags.point_code, CAST(lags.lag AS INTEGER) AS lag, CASE WHEN lags.s0 <> 0 THEN prod.sk / lags.s0 END AS acf
FROM lags LEFT JOIN prod ON prod.point_code = lags.point_code AND prod.lag = lags.lag
"""

# DuckDB statement of the seasonal-naive residuals: the 52-week differences of weekly load.
RESIDUALS_SQL = """
SELECT point_code, week_end, value AS residual FROM (""" + DIFFERENCED_SERIES_SQL + """) WHERE variant = 'diff_52'
"""

# DuckDB statement of the same result over the raw tables as views.
RESIDUAL_SUMMARY_SQL = """
SELECT point_code, CAST(52 AS INTEGER) AS burn_in, count(residual)::BIGINT AS n, avg(residual) AS mean,
       stddev_samp(residual) AS std
FROM (""" + RESIDUALS_SQL + """) GROUP BY 1
"""

# DuckDB statement of the same result over the raw tables as views: population skewness, excess
# kurtosis, the statistic and its chi-square (2 degrees of freedom) tail, for non-constant residuals.
JARQUE_BERA_SQL = """
WITH r AS (""" + RESIDUALS_SQL + """), m AS (
  SELECT point_code, count(residual) AS n, avg(residual) AS mu, min(residual) AS lo, max(residual) AS hi
  FROM r GROUP BY 1
), c AS (
  SELECT m.point_code, m.n, avg(power(residual - mu, 2)) AS m2, avg(power(residual - mu, 3)) AS m3,
         avg(power(residual - mu, 4)) AS m4
  FROM r JOIN m ON m.point_code = r.point_code WHERE m.n >= 3 AND m.hi > m.lo GROUP BY 1, 2
), k AS (
  SELECT point_code, n, m3 / power(m2, 1.5) AS skew, m4 / (m2 * m2) - 3 AS kurtosis FROM c
)
SELECT point_code, skew, kurtosis, n / 6.0 * (skew * skew + kurtosis * kurtosis / 4.0) AS statistic,
       exp(-(n / 6.0 * (skew * skew + kurtosis * kurtosis / 4.0)) / 2.0) AS p_value
FROM k
"""

# DuckDB statement of the same result over the raw tables as views: 20 equal-width bins from the
# minimum to the maximum; a value on an inner edge counts in the upper bin; one bin when constant.
RESIDUAL_HISTOGRAM_SQL = """
WITH r AS (""" + RESIDUALS_SQL + """), b AS (
  SELECT point_code, min(residual) AS lo, max(residual) AS hi, (max(residual) - min(residual)) / 20.0 AS width
  FROM r GROUP BY 1
), v AS (
  SELECT r.point_code, CASE WHEN b.hi > b.lo
                            THEN 1 + len(list_filter(range(1, 20), lambda k: r.residual >= b.lo + k * b.width))
                            ELSE 1 END AS bin
  FROM r JOIN b ON b.point_code = r.point_code
), g AS (
  SELECT point_code, lo, hi, width, unnest(range(1, CASE WHEN hi > lo THEN 21 ELSE 2 END)) AS bin FROM b
)
SELECT g.point_code, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * g.width END AS lower,
       CASE WHEN g.hi = g.lo OR g.bin = 20 THEN g.hi ELSE g.lo + g.bin * g.width END AS upper,
       (SELECT count(*) FROM v WHERE v.point_code = g.point_code AND v.bin = g.bin)::BIGINT AS count
FROM g
"""


# DuckDB statement of the same result over the raw tables as views: bandwidth sd * n^(-1/5) and
# 1,000 grid points from min - range/2 to max + range/2, for non-constant residuals with n >= 2.
RESIDUAL_DENSITY_SQL = """
WITH r AS (""" + RESIDUALS_SQL + """), st AS (
  SELECT point_code, count(residual) AS n, stddev_samp(residual) * power(count(residual), -0.2) AS b,
         min(residual) - (max(residual) - min(residual)) / 2 AS x0, max(residual) + (max(residual) - min(residual)) / 2 AS x1
  FROM r GROUP BY 1 HAVING count(residual) >= 2 AND max(residual) > min(residual)
), g AS (
  SELECT point_code, n, b, j, CASE WHEN j = 999 THEN x1 ELSE x0 + j * (x1 - x0) / 999.0 END AS x
  FROM st, range(1000) AS t(j)
)
SELECT g.point_code, CAST(g.j AS INTEGER) AS j, g.x,
       sum(exp(-0.5 * power((g.x - r.residual) / g.b, 2))) / (g.n * g.b * sqrt(2 * pi())) AS density
FROM g JOIN r ON r.point_code = g.point_code
GROUP BY g.point_code, g.j, g.x, g.n, g.b
"""


def residual_table(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive one-step residuals per point and week."""
    d = differenced_table(spark, folder)
    return d.where(F.col("variant") == f"diff_{SEASON}").select(*KEYS, "week_end", F.col("value").alias("residual"))


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """ADF test per point on weekly load and its three differenced variants."""
    d = differenced_table(spark, folder)
    return diag.adf_test(d, [*KEYS, "variant"], "week_end", "value")


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Autocorrelation of weekly load up to lag min(60, n div 2 - 1)."""
    return diag.autocorrelation(weekly_table(spark, folder), KEYS, "week_end", "load_mw")


def partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Partial autocorrelation of weekly load on the same lags, from 1."""
    return diag.partial_autocorrelation(weekly_table(spark, folder), KEYS, "week_end", "load_mw")


def residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and deviation of residuals after the 52-week burn-in."""
    return diag.residual_summary(residual_table(spark, folder), KEYS, "residual", burn_in=SEASON)


def ljung_box(spark: SparkSession, folder: str) -> DataFrame:
    """Ljung-Box test of the residuals at lag min(52, max(1, n-1))."""
    return diag.ljung_box(residual_table(spark, folder), KEYS, "week_end", "residual", max_lag=52)


def jarque_bera(spark: SparkSession, folder: str) -> DataFrame:
    """Jarque-Bera normality test of the residuals."""
    return diag.jarque_bera(residual_table(spark, folder), KEYS, "residual")


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bin counts of the residuals."""
    return diag.histogram(residual_table(spark, folder), KEYS, "residual", bins=20)


def residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of the residuals on 1,000 grid points."""
    return diag.kernel_density(residual_table(spark, folder), KEYS, "residual", points=1000)


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points of the residuals with a least-squares line."""
    return diag.qq_points(residual_table(spark, folder), KEYS, "residual")


def correlogram(series: DataFrame) -> DataFrame:
    """Autocorrelation and partial autocorrelation of each point's values side by side, from lag 0."""
    acf = diag.autocorrelation(series, KEYS, "week_end", "value")
    pacf = diag.partial_autocorrelation(series, KEYS, "week_end", "value")
    first = F.when(F.col("acf").isNotNull(), F.lit(1.0))
    return acf.join(pacf, [*KEYS, "lag"], "left").select(
        *KEYS, "lag", "acf", F.when(F.col("lag") == 0, first).otherwise(F.col("pacf")).alias("pacf")
    )


def differenced_correlogram(spark: SparkSession, folder: str) -> DataFrame:
    """Both correlations of weekly load after first and seasonal differencing, for judging ARIMA orders."""
    return correlogram(differenced_table(spark, folder).where(F.col("variant") == f"diff_1_{SEASON}"))
