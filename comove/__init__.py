"""comove: cross-market daily quote analytics on Spark.

The library turns raw vendor quote rows into clean, de-duplicated, calendar-filled
and currency-converted daily bars keyed by ``(series, date)``, then studies how
markets move together: returns, summary statistics, correlations, Granger tests,
GARCH / EGARCH / DCC volatility models and per-series boosted-tree forecasts.

Every operator is a plain function from DataFrame(s) to a DataFrame, so it can be
chained with ``DataFrame.transform`` and runs unchanged on five series or on
millions of them.  Nothing here creates a SparkSession.
"""

__version__ = "0.1.0"
