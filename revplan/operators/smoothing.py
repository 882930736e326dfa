"""Per-series smoothing, running totals, trailing statistics and slopes of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.columns import month_index, quarter
from revplan.functions.windows import ewm_adjusted, ewm_recursive, period_to_date, rows_mean, rows_std, series_window
from revplan.operators.series import KEY, series_rows, with_position


def ewm_adjusted_revenue(ms: DataFrame, span: float = 6) -> DataFrame:
    """Exponentially weighted mean of revenue with weights (1−α)^age in rows; null rows add age only."""
    df = with_position(series_rows(ms))
    return df.select(*KEY, ewm_adjusted("actual_revenue", "pos", series_window(), span).alias("revenue_ewm"))


def ewm_recursive_revenue(ms: DataFrame, span: float = 6) -> DataFrame:
    """Recursively smoothed revenue; a gap of k rows decays the previous level by (1−α)^k."""
    df = with_position(series_rows(ms))
    return df.select(*KEY, ewm_recursive("actual_revenue", "pos", series_window(), span).alias("revenue_ewm"))


def period_to_date_revenue(ms: DataFrame) -> DataFrame:
    """Year-to-date and quarter-to-date running revenue; null on null rows."""
    df = series_rows(ms).withColumn("q", quarter())
    return df.select(
        *KEY,
        period_to_date("actual_revenue", ["series_id"], ["year"]).alias("ytd"),
        period_to_date("actual_revenue", ["series_id"], ["year", "q"]).alias("qtd"),
    )


def rolling_window_stats(ms: DataFrame) -> DataFrame:
    """Mean of the three rows before and sample std of the six rows before each month."""
    df = series_rows(ms)
    w = series_window()
    return df.select(*KEY, rows_mean("actual_revenue", w, -3, -1).alias("mean_3"), rows_std("actual_revenue", w, -6, -1).alias("std_6"))


def trend_slope(ms: DataFrame, months: int = 6) -> DataFrame:
    """Least-squares slope of revenue per month over the ``months`` calendar months before each month."""
    df = series_rows(ms).withColumn("t", month_index())
    w = Window.partitionBy("series_id").orderBy("t").rangeBetween(-months, -1)
    slope = F.regr_slope(F.col("actual_revenue"), F.col("t").cast("double")).over(w)
    return df.select(*KEY, slope.alias(f"slope_{months}"))


# Reference SQL (DuckDB dialect) for ``period_to_date_revenue`` over the raw ``monthly_series`` table.
PERIOD_TO_DATE_SQL = """
WITH rows AS (
  SELECT series_id, year, month_num, actual_revenue, (month_num - 1) // 3 AS q
  FROM monthly_series
  QUALIFY ROW_NUMBER() OVER (PARTITION BY series_id, year, month_num ORDER BY row_index) = 1
)
SELECT series_id, year, month_num,
       CASE WHEN actual_revenue IS NULL THEN NULL
            ELSE SUM(actual_revenue) OVER (PARTITION BY series_id, year ORDER BY month_num) END AS ytd,
       CASE WHEN actual_revenue IS NULL THEN NULL
            ELSE SUM(actual_revenue) OVER (PARTITION BY series_id, year, q ORDER BY month_num) END AS qtd
FROM rows
"""

TREND_SLOPE_SQL = """
WITH rows AS (
  SELECT *, year * 12 + month_num AS t FROM monthly_series QUALIFY ROW_NUMBER() OVER (PARTITION BY series_id, year, month_num ORDER BY row_index) = 1)
SELECT r.series_id, r.year, r.month_num, CASE WHEN COUNT(p.t) > 1 THEN regr_slope(p.actual_revenue, p.t) END AS slope_6
FROM rows r LEFT JOIN rows p ON p.series_id = r.series_id AND p.t BETWEEN r.t - 6 AND r.t - 1 AND p.actual_revenue IS NOT NULL
GROUP BY r.series_id, r.year, r.month_num
"""
