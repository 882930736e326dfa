"""Window and fold builders over ordered monthly series.

Offsets count rows unless a builder says calendar months.  The smoothing
builders fold over the series' earlier rows with a higher-order ``aggregate``
evaluated inside the window; a monthly series holds twelve rows a year, so the
per-row history is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.columns import col
from revplan.session import ensure_checkpoint_dir

UNBOUNDED = Window.unboundedPreceding


def series_window(keys=("series_id",), order=("year", "month_num")):
    return Window.partitionBy(*keys).orderBy(*order)


def history(x, pos, w) -> Column:
    """Array of (p, x) structs of this and all earlier rows of the window."""
    return F.collect_list(F.struct(col(pos).alias("p"), col(x).cast("double").alias("x"))).over(w.rowsBetween(UNBOUNDED, 0))


def ewm_adjusted_of(hist: Column, pos, span: float) -> Column:
    """Σ (1−α)^(i−j)·x_j / Σ (1−α)^(i−j) over non-null x_j of the history, α = 2/(span+1)."""
    a = 2.0 / (span + 1.0)
    cur = col(pos)
    vals = F.filter(hist, lambda e: e["x"].isNotNull())
    acc0 = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"))

    def step(acc, e):
        w = F.pow(F.lit(1.0 - a), cur - e["p"])
        return F.struct((acc["num"] + w * e["x"]).alias("num"), (acc["den"] + w).alias("den"))

    return F.aggregate(vals, acc0, step, lambda acc: F.when(acc["den"] > 0, acc["num"] / acc["den"]))


def ewm_recursive_of(hist: Column, span: float) -> Column:
    """Recursive smoothing with gap-lengthened decay.

    Starts at the first value; at each later value y = (d·y + α·x)/(d + α) with
    d = (1−α)^k, k the rows since the previous value.  Null rows repeat y.
    """
    a = 2.0 / (span + 1.0)
    vals = F.filter(hist, lambda e: e["x"].isNotNull())
    acc0 = F.struct(F.lit(None).cast("double").alias("y"), F.lit(None).cast("int").alias("lp"))

    def step(acc, e):
        d = F.pow(F.lit(1.0 - a), e["p"] - acc["lp"])
        y = F.when(acc["y"].isNull(), e["x"]).otherwise((d * acc["y"] + F.lit(a) * e["x"]) / (d + F.lit(a)))
        return F.struct(y.alias("y"), e["p"].cast("int").alias("lp"))

    return F.aggregate(vals, acc0, step, lambda acc: acc["y"])


def ewm_simple_of(values: Column, alpha: float) -> Column:
    """Plain recursive mean over an array of non-null values: y = (1−α)·y + α·x, starting at the first."""
    rest = F.slice(values, 2, 1 << 30)
    return F.when(
        F.size(values) > 0,
        F.aggregate(rest, F.element_at(values, 1), lambda y, x: F.lit(1.0 - alpha) * y + F.lit(alpha) * x),
    )


def ewm_adjusted(x, pos, w, span: float) -> Column:
    return ewm_adjusted_of(history(x, pos, w), pos, span)


def ewm_recursive(x, pos, w, span: float) -> Column:
    return ewm_recursive_of(history(x, pos, w), span)


def period_to_date(x, keys, period_cols, order="month_num") -> Column:
    """Running sum within a period (year or quarter); null on a null row, later rows resume."""
    w = Window.partitionBy(*keys, *period_cols).orderBy(order).rowsBetween(UNBOUNDED, 0)
    return F.when(col(x).isNotNull(), F.sum(col(x)).over(w))


def rows_mean(x, w, a: int, b: int) -> Column:
    """Mean of non-null values in rows a..b relative to the current row."""
    return F.avg(col(x)).over(w.rowsBetween(a, b))


def rows_std(x, w, a: int, b: int) -> Column:
    """Sample standard deviation in rows a..b; null below two values."""
    return F.stddev_samp(col(x)).over(w.rowsBetween(a, b))


def lag(x, k: int, w) -> Column:
    return F.lag(col(x), k).over(w)


def last_non_null(x, w) -> Column:
    return F.last(col(x), ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0))


def last_non_null_before(x, w) -> Column:
    return F.last(col(x), ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1))


def with_rank(df: DataFrame, name: str, *order) -> DataFrame:
    """Number all rows from 1 in the given order, without bringing them into one task.

    Rows are sorted in ranges and written to the shared folder with their place
    in their range; only the ranges' sizes are added up in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the id hold the range, the lower 33 the place in it.
    placed = placed.withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    sizes = placed.groupBy("_range").count()
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(UNBOUNDED, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    ranked = placed.join(F.broadcast(starts), "_range")
    return ranked.withColumn(name, F.col("_start") + F.col("_place") + 1).drop("_range", "_place", "_start")
