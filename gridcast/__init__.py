"""gridcast: time-series analytics and forecasting for many metering points at once.

Every job takes long Spark DataFrames keyed by series (a metering point, a
weather station, a forecast provider) and returns a DataFrame. Work is
expressed with the DataFrame API so Catalyst plans the shuffles; grouped
Arrow jobs are used only for per-series model fitting.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
