"""Monthly-series operators: loading, coverage, profiles, splits and lookups.

A monthly series is one row per (series_id, year, month_num).  Extract files
may repeat a row under a new ``row_index``; every operator first keeps the row
with the smallest index, as a grouped min over a struct led by ``row_index``
(partially aggregated before the shuffle, no sort).  Per-series windows then
share one exchange on ``series_id``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.columns import div, month_id, month_index, month_name
from revplan.functions.windows import UNBOUNDED, series_window

KEY = ["series_id", "year", "month_num"]
AMOUNTS = ["committed_sign_revenue", "committed_unsig_revenue", "wtd_pipeline_revenue"]
INPUTS = [*AMOUNTS, "avg_prob_pct"]
VALUES = ["actual_revenue", *INPUTS]


def dedupe(ms: DataFrame, keys=("series_id",)) -> DataFrame:
    """One row per (keys, year, month_num): the one with the smallest row_index."""
    k = [*keys, "year", "month_num"]
    others = [c for c in ms.columns if c not in k and c != "row_index"]
    g = ms.groupBy(*k).agg(F.min(F.struct("row_index", *others)).alias("r"))
    return g.select(*k, *[F.col("r")[c].alias(c) for c in ["row_index", *others]])


def grouped_for_fits(rows: DataFrame, *keys: str):
    """``rows`` grouped by ``keys`` for a pandas function that fits a model to each group.

    The groups are small but take long.  With a stated number of partitions they
    stay spread over the cluster, where Spark would put them together by size.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys).groupBy(*keys)


def series_rows(ms: DataFrame) -> DataFrame:
    """Deduplicated rows without the index and the raw month text."""
    return dedupe(ms).drop("row_index", "month")


def load_monthly_series(ms: DataFrame) -> DataFrame:
    """Normalized series: period keys added, amount columns renamed, re-sent rows removed."""
    df = series_rows(ms)
    return df.select(
        "series_id",
        "segment",
        "year",
        "month_num",
        month_id().alias("month_id"),
        F.make_date("year", "month_num", F.lit(1)).alias("period_start"),
        month_name("month_num").alias("month_name"),
        "actual_revenue",
        F.col("committed_sign_revenue").alias("committed_signed"),
        F.col("committed_unsig_revenue").alias("committed_unsigned"),
        F.col("wtd_pipeline_revenue").alias("wtd_pipeline"),
        "avg_prob_pct",
    )


def _long(df: DataFrame, columns) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*KEY, F.inline(pairs))


def missing_report(ms: DataFrame) -> DataFrame:
    """Per series and input column: missing count, percent of the series' rows, and the affected months."""
    long = _long(series_rows(ms), VALUES)
    mid = month_id()
    g = long.groupBy("series_id", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("value").isNull(), mid))).alias("months"),
    )
    return g.select("series_id", "column_name", "n_missing", (F.lit(100.0) * F.col("n_missing") / F.col("n")).alias("missing_pct"), "months")


def period_coverage(ms: DataFrame) -> DataFrame:
    """Months present per series and year, with the series' first and last month id."""
    df = ms.select("series_id", "year", "month_num").distinct()
    g = df.groupBy("series_id", "year").agg(F.sort_array(F.collect_list("month_num")).alias("months"))
    w = Window.partitionBy("series_id")
    first = F.min(F.col("year") * 100 + F.element_at("months", 1)).over(w)
    last = F.max(F.col("year") * 100 + F.element_at("months", -1)).over(w)
    return g.select(
        "series_id",
        "year",
        "months",
        F.size("months").cast("int").alias("n_months"),
        (F.size("months") == 12).alias("complete"),
        first.cast("int").alias("first_month_id"),
        last.cast("int").alias("last_month_id"),
    )


def target_profile(ms: DataFrame, recent: int = 10) -> DataFrame:
    """Spread, missing count and recent direction of each series' revenue target."""
    df = series_rows(ms)
    w = Window.partitionBy("series_id").orderBy(F.desc("year"), F.desc("month_num"))
    df = df.withColumn("rn", F.row_number().over(w))
    x = F.col("actual_revenue")
    g = df.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(x.isNull()).alias("n_missing"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(F.when(F.col("rn") <= recent, x)).alias("recent_mean"),
    )
    trend = F.when(F.col("recent_mean").isNull() | F.col("mean").isNull(), F.lit(None).cast("string")).when(
        F.col("recent_mean") > F.col("mean"), F.lit("Increasing")
    ).otherwise(F.lit("Decreasing"))
    return g.select("series_id", "n_rows", "n_missing", "mean", "std", "min", "max", trend.alias("trend"))


def missing_months(ms: DataFrame) -> DataFrame:
    """Calendar months with no row inside each series' span of years."""
    present = ms.select("series_id", "year", "month_num").distinct()
    span = present.groupBy("series_id").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    grid = span.select(
        "series_id", F.explode(F.sequence("y0", "y1")).alias("year")
    ).select("series_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_num"))
    return grid.join(present, ["series_id", "year", "month_num"], "left_anti")


def calendar_lookup(ms: DataFrame) -> DataFrame:
    """Revenue beside that of exactly one calendar month and one year earlier; gaps are not bridged."""
    df = series_rows(ms).withColumn("t", month_index())
    w = Window.partitionBy("series_id").orderBy("t")
    prev_m = F.first("actual_revenue").over(w.rangeBetween(-1, -1))
    prev_y = F.first("actual_revenue").over(w.rangeBetween(-12, -12))
    return df.select(*KEY, "actual_revenue", prev_m.alias("prev_month_revenue"), prev_y.alias("prev_year_revenue"))


def vintage_vs_last_year(ms: DataFrame, year: int = 2026, month: int = 6) -> DataFrame:
    """A sitting month's inputs beside the same month one year earlier, per series."""
    df = series_rows(ms)
    cur = df.filter((F.col("year") == year) & (F.col("month_num") == month)).select("series_id", *VALUES)
    ly = df.filter((F.col("year") == year - 1) & (F.col("month_num") == month)).select(
        "series_id", *[F.col(c).alias("ly_" + c) for c in VALUES]
    )
    out = cur.join(ly, "series_id", "left")
    growth = div("committed_sign_revenue", "ly_committed_sign_revenue") - 1
    return out.withColumn("signed_growth", growth)


def recent_rows(ms: DataFrame, as_of: datetime = datetime(2026, 12, 31), months: int = 6) -> DataFrame:
    """Rows whose month starts at or after ``as_of`` minus 30·months days."""
    cutoff = (as_of - timedelta(days=30 * months)).date()
    df = series_rows(ms)
    start = F.make_date("year", "month_num", F.lit(1))
    return df.filter(start >= F.lit(cutoff)).select(*KEY, *VALUES)


def with_series_max_year(df: DataFrame) -> DataFrame:
    return df.withColumn("series_max_year", F.max("year").over(Window.partitionBy("series_id")))


def train_test_split(ms: DataFrame, test_year: int | None = None) -> DataFrame:
    """Label rows 'test' (the test year), 'train' (earlier with a target) or 'none'."""
    df = with_series_max_year(series_rows(ms))
    ty = F.lit(test_year) if test_year is not None else F.col("series_max_year")
    split = (
        F.when(F.col("year") == ty, F.lit("test"))
        .when((F.col("year") < ty) & F.col("actual_revenue").isNotNull(), F.lit("train"))
        .otherwise(F.lit("none"))
    )
    return df.select(*KEY, split.alias("split"))


def training_rows(ms: DataFrame, before: int | None = None) -> DataFrame:
    """Deduplicated rows that carry a target, before the given year or else before the series' last year."""
    if before is not None:
        return series_rows(ms).filter((F.col("year") < before) & F.col("actual_revenue").isNotNull())
    df = with_series_max_year(series_rows(ms))
    return df.filter((F.col("year") < F.col("series_max_year")) & F.col("actual_revenue").isNotNull()).drop("series_max_year")


def background_explain_split(ms: DataFrame, frac: float = 0.8, fallback: int = 10) -> DataFrame:
    """First floor(frac·n) rows of each series are background, the rest explained (last ``fallback`` if none)."""
    df = series_rows(ms)
    w = series_window()
    df = df.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    )
    cut = F.floor(F.lit(frac) * F.col("n"))
    cut = F.when(cut >= F.col("n"), F.col("n") - F.least(F.lit(fallback), F.col("n"))).otherwise(cut)
    role = F.when(F.col("position") <= cut, F.lit("background")).otherwise(F.lit("explain"))
    return df.select(*KEY, "position", role.alias("role"))


def horizon_grid(ms: DataFrame, year: int = 2026) -> DataFrame:
    """Every sitting month of ``year`` paired with each target month from it to December."""
    df = ms.filter(F.col("year") == year).select("series_id", F.col("month_num").alias("sitting_month")).distinct()
    df = df.select("series_id", "sitting_month", F.explode(F.sequence("sitting_month", F.lit(12))).alias("target_month"))
    return df.withColumn("horizon", (F.col("target_month") - F.col("sitting_month")).cast("int"))


def stand_in_forecast(s="committed_sign_revenue", u="committed_unsig_revenue", p="wtd_pipeline_revenue", m="month_num"):
    """Run-rate forecast of a month: rest-of-year amounts (nulls as 0) spread over the months left."""
    total = F.coalesce(F.col(s), F.lit(0.0)) + F.coalesce(F.col(u), F.lit(0.0)) + F.coalesce(F.col(p), F.lit(0.0))
    return total / (F.lit(13) - F.col(m))


def with_position(df: DataFrame) -> DataFrame:
    return df.withColumn("pos", F.row_number().over(series_window()).cast("int"))


__all__ = [name for name in dir() if not name.startswith("_")] + ["UNBOUNDED"]


# Reference SQL (DuckDB dialect) over the raw ``monthly_series`` table.

MISSING_MONTHS_SQL = """
WITH present AS (SELECT DISTINCT series_id, year, month_num FROM monthly_series),
     span AS (SELECT series_id, MIN(year) AS y0, MAX(year) AS y1 FROM present GROUP BY series_id),
     grid AS (SELECT series_id, y.year, m.month_num
              FROM span, LATERAL (SELECT UNNEST(range(y0, y1 + 1)) AS year) y,
                   (SELECT UNNEST(range(1, 13)) AS month_num) m)
SELECT g.series_id, CAST(g.year AS INTEGER) AS year, CAST(g.month_num AS INTEGER) AS month_num
FROM grid g ANTI JOIN present p ON g.series_id = p.series_id AND g.year = p.year AND g.month_num = p.month_num
"""

CALENDAR_LOOKUP_SQL = """
WITH rows AS (
  SELECT series_id, year, month_num, actual_revenue, year * 12 + month_num AS t
  FROM monthly_series
  QUALIFY ROW_NUMBER() OVER (PARTITION BY series_id, year, month_num ORDER BY row_index) = 1
)
SELECT r.series_id, r.year, r.month_num, r.actual_revenue,
       pm.actual_revenue AS prev_month_revenue, py.actual_revenue AS prev_year_revenue
FROM rows r
LEFT JOIN rows pm ON pm.series_id = r.series_id AND pm.t = r.t - 1
LEFT JOIN rows py ON py.series_id = r.series_id AND py.t = r.t - 12
"""

HORIZON_GRID_SQL = """
WITH sitting AS (SELECT DISTINCT series_id, month_num AS sitting_month FROM monthly_series WHERE year = 2026)
SELECT series_id, sitting_month, CAST(target_month AS INTEGER) AS target_month, CAST(target_month - sitting_month AS INTEGER) AS horizon
FROM sitting, LATERAL (SELECT UNNEST(range(sitting_month, 13)) AS target_month)
"""
