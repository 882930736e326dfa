"""revplan: revenue-planning analytics on Spark.

Deal-ledger snapshots and monthly revenue series go in as DataFrames; quality
reports, monthly roll-ups, engineered features, fitted per-series linear models,
month-by-month and year-end forecasts, backtests and attributions come out as
DataFrames.  Every operator handles any number of series at once and keeps the
heavy work inside Spark (aggregations, windows, joins); Python runs on the
executors only for the small per-series model fits.
"""

__version__ = "0.1.0"
