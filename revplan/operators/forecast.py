"""Forecasting: horizons, projections, year-end totals, intervals and the recursive forecast.

Three strategies are supported:

* direct: each future month is scored from the sitting month's row with the
  terms that depend on months remaining recomputed (``horizon_features``);
* projected: inputs are extrapolated month by month from a weighted mean of
  their last six values (``project_features``) and then scored;
* recursive: each prediction feeds the next month's revenue lags
  (``forecast_recursive``), folded over at most twelve months per series.

Horizons are generated with ``explode(sequence(M, 12))`` and actuals attached
by equi-joins on (series, year, month), so no range or cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.columns import EPS, business_cycle_score, clip, month_name, nz, ratio_eps, time_decay
from revplan.operators.features import CORE_FEATURES, add_core_features
from revplan.operators.series import INPUTS, series_rows, stand_in_forecast, with_position

S, U, P = "committed_sign_revenue", "committed_unsig_revenue", "wtd_pipeline_revenue"

# Two-sided standard normal quantiles of the published interval levels (65, 75, 85, 95 percent).
INTERVAL_Z = [(65, 0.934589), (75, 1.150349), (85, 1.439531), (95, 1.959964)]


def trend_band(ms: DataFrame, years=(2023, 2024), default=(0.02, 0.05)) -> DataFrame:
    """25th-75th percentile of positive month-on-month changes of the signed share, per series."""
    df = series_rows(ms)
    total = F.col(S) + F.col(U) + F.col(P)
    ratio = F.when(total != 0, F.col(S) / total)
    r = df.filter(F.col("year").isin(*years)).withColumn("ratio", ratio).filter(F.col("ratio").isNotNull())
    w = Window.partitionBy("series_id", "year").orderBy("month_num")
    r = r.withColumn("chg", F.try_divide(F.col("ratio"), F.lag("ratio", 1).over(w)) - 1).filter(F.col("chg") > 0)
    g = r.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.percentile("chg", 0.25).alias("p25"),
        F.percentile("chg", 0.75).alias("p75"),
    )
    out = df.select("series_id").distinct().join(g, "series_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("int")
    few = n < 2
    return out.select(
        "series_id",
        n.alias("n_changes"),
        F.when(few, F.lit(default[0])).otherwise(F.col("p25")).alias("lo"),
        F.when(few, F.lit(default[1])).otherwise(F.col("p75")).alias("hi"),
    )


def horizon_terms(s, u, p, t) -> dict:
    """Terms that depend on months remaining, for target month ``t`` from amounts s, u, p."""
    r = (F.lit(13) - F.col(t)).cast("double")
    total = F.col(s) + F.col(u) + F.col(p)
    conv = F.col(s) / (total + EPS)
    tp = F.lit(1.0) / (r + 0.5)
    return {
        "signed_run_rate": F.col(s) / r,
        "unsigned_run_rate": F.col(u) / r,
        "pipeline_run_rate": F.col(p) / r,
        "total_run_rate": total / r,
        "conversion_ratio": conv,
        "time_pressure": tp,
        "cycle_score": business_cycle_score(F.col(t)),
        "pressure_efficiency": tp * conv,
        "time_adjusted_pipeline": time_decay(F.col(p), r, 0.1),
    }


HORIZON_FEATURES = [
    "signed_run_rate", "unsigned_run_rate", "pipeline_run_rate", "total_run_rate", "conversion_ratio",
    "time_pressure", "cycle_score", "pressure_efficiency", "time_adjusted_pipeline",
]


def horizon_features(ms: DataFrame, year: int = 2025) -> DataFrame:
    """For every sitting month of ``year`` and each target month to December, the recomputed horizon terms."""
    df = series_rows(ms).filter(F.col("year") == year)
    df = df.select(
        "series_id",
        F.col("month_num").alias("sitting_month"),
        nz(S).alias("s"), nz(U).alias("u"), nz(P).alias("p"),
    )
    df = df.withColumn("target_month", F.explode(F.sequence("sitting_month", F.lit(12))))
    terms = horizon_terms("s", "u", "p", "target_month")
    return df.select("series_id", "sitting_month", "target_month", *[terms[k].alias(k) for k in HORIZON_FEATURES])


def project_features(ms: DataFrame, year: int = 2026, month: int = 6, features=INPUTS, n_last: int = 6, alpha: float = 2.0 / 7.0) -> DataFrame:
    """Extrapolate each input past the sitting month from a weighted mean of its last six values.

    Next value = max(0, w)·factor, with w the (1−α)^k-weighted mean of the last
    six history values (plain mean below six, 0 with none) and factor 0.95 for
    December-February, 1.05 for June-August, 1 otherwise; it joins the history.
    """
    df = series_rows(ms)
    upto = (F.col("year") < year) | ((F.col("year") == year) & (F.col("month_num") <= month))
    anchor = df.filter((F.col("year") == year) & (F.col("month_num") == month)).select("series_id").distinct()
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])
    long = df.filter(upto).select("series_id", "year", "month_num", F.inline(pairs)).filter(F.col("v").isNotNull())
    long = long.join(anchor, "series_id", "left_semi")
    g = long.groupBy("series_id", "feature").agg(F.sort_array(F.collect_list(F.struct("year", "month_num", "v"))).alias("h"))
    g = g.select("series_id", "feature", F.transform("h", lambda e: e["v"]).alias("h"))
    every = anchor.select("series_id", F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    g = every.join(g, ["series_id", "feature"], "left").withColumn(
        "h", F.coalesce(F.col("h"), F.array().cast("array<double>"))
    )
    a = alpha
    fold = f"""
    aggregate(
      filter(sequence(1, 12), m -> m > {month}),
      named_struct('h', h, 'out', CAST(array() AS ARRAY<STRUCT<target_month: INT, value: DOUBLE>>)),
      (acc, t) -> named_struct(
        'h', concat(acc.h, array(proj(acc.h, t))),
        'out', concat(acc.out, array(named_struct('target_month', t, 'value', proj(acc.h, t))))
      ),
      acc -> acc.out)"""
    w6 = f"""
      CASE WHEN size(hh) >= {n_last} THEN
        aggregate(sequence(0, {n_last - 1}), 0D, (s, k) -> s + pow(1D - {a}D, k) * element_at(hh, -1 - k))
        / aggregate(sequence(0, {n_last - 1}), 0D, (s, k) -> s + pow(1D - {a}D, k))
      WHEN size(hh) > 0 THEN aggregate(hh, 0D, (s, x) -> s + x) / size(hh)
      ELSE 0D END"""
    factor = "CASE WHEN tt IN (12, 1, 2) THEN 0.95D WHEN tt IN (6, 7, 8) THEN 1.05D ELSE 1D END"
    proj = f"(greatest(0D, {w6}) * {factor})"
    expr = fold
    while "proj(acc.h, t)" in expr:
        expr = expr.replace("proj(acc.h, t)", proj.replace("hh", "acc.h").replace("tt", "t"), 1)
    g = g.select("series_id", "feature", F.inline(F.expr(expr)))
    return g.select("series_id", "feature", F.col("target_month").cast("int"), "value")


def year_end_forecast(ms: DataFrame, year: int = 2025) -> DataFrame:
    """Actuals before each sitting month plus the run-rate forecast of the rest of the year."""
    df = series_rows(ms).filter(F.col("year") == year)
    w = Window.partitionBy("series_id").orderBy("month_num").rowsBetween(Window.unboundedPreceding, -1)
    ytd = F.coalesce(F.sum("actual_revenue").over(w), F.lit(0.0))
    rest = stand_in_forecast() * (F.lit(13) - F.col("month_num"))
    df = df.select("series_id", F.col("month_num").alias("sitting_month"), ytd.alias("ytd_actual"), rest.alias("predicted_rest"))
    return df.withColumn("year_end", F.col("ytd_actual") + F.col("predicted_rest"))


def prediction_intervals(ms: DataFrame, year: int = 2026, error_year: int = 2025, levels=INTERVAL_Z) -> DataFrame:
    """Normal intervals around each month's run-rate forecast, σ the RMSE of the previous year's errors."""
    df = series_rows(ms).withColumn("point", stand_in_forecast())
    held = df.filter((F.col("year") == error_year) & F.col("actual_revenue").isNotNull())
    sigma = held.groupBy("series_id").agg(F.sqrt(F.avg(F.pow(F.col("actual_revenue") - F.col("point"), 2))).alias("sigma"))
    z = F.array(*[F.struct(F.lit(lv).alias("level"), F.lit(zv).alias("z")) for lv, zv in levels])
    cur = df.filter(F.col("year") == year).join(sigma, "series_id", "left")
    cur = cur.select("series_id", "month_num", "point", "sigma", F.inline(z))
    return cur.select(
        "series_id", "month_num", F.col("level").cast("int"), "point",
        (F.col("point") - F.col("z") * F.col("sigma")).alias("lower"),
        (F.col("point") + F.col("z") * F.col("sigma")).alias("upper"),
    )


def _twelve_months(ms: DataFrame, year: int, month: int) -> DataFrame:
    df = series_rows(ms).filter(F.col("year") == year)
    sit = df.filter(F.col("month_num") == month).select("series_id", stand_in_forecast().alias("rate"))
    grid = sit.select("series_id", "rate", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_num"))
    act = df.select("series_id", "month_num", "actual_revenue")
    return grid.join(act, ["series_id", "month_num"], "left")


def cumulative_path(ms: DataFrame, year: int = 2025, month: int = 4) -> DataFrame:
    """Running total of actuals then forecasts, beside the running actuals (null from the first missing one)."""
    df = _twelve_months(ms, year, month)
    before = F.col("month_num") < month
    value = F.when(before, nz("actual_revenue")).otherwise(F.col("rate"))
    w = Window.partitionBy("series_id").orderBy("month_num").rowsBetween(Window.unboundedPreceding, 0)
    gap = (~before) & F.col("actual_revenue").isNull()
    df = df.withColumns({"value": value, "_gap": F.max(gap.cast("int")).over(w)})
    cum_act = F.when(F.col("_gap") == 0, F.sum(nz("actual_revenue")).over(w))
    return df.select("series_id", F.col("month_num").cast("int"), "value", F.sum("value").over(w).alias("cumulative"), cum_act.alias("cumulative_actual"))


def sitting_month_view(ms: DataFrame, year: int = 2025) -> DataFrame:
    """For every sitting month, twelve months showing actuals before it and forecasts from it."""
    df = series_rows(ms).filter(F.col("year") == year)
    sit = df.select("series_id", F.col("month_num").alias("sitting_month"), stand_in_forecast().alias("rate"))
    grid = sit.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("target_month"))
    act = df.select("series_id", F.col("month_num").alias("target_month"), F.col("actual_revenue").alias("actual"))
    g = grid.join(act, ["series_id", "target_month"], "left")
    is_fc = F.col("target_month") >= F.col("sitting_month")
    pred = F.when(is_fc, F.col("rate"))
    return g.select(
        "series_id", "sitting_month", F.col("target_month").cast("int"), "actual", pred.alias("predicted"),
        F.when(is_fc, pred).otherwise(F.col("actual")).alias("shown"), is_fc.alias("is_forecast"),
    )


def sitting_months(ms: DataFrame, year: int = 2026, month: int | None = None) -> DataFrame:
    """(series_id, sit_year, m): ``month``, or each series' first month of ``year`` without an actual."""
    df = series_rows(ms)
    if month is None:
        sit = df.filter((F.col("year") == year) & F.col("actual_revenue").isNull()).groupBy("series_id").agg(F.min("month_num").alias("m"))
    else:
        sit = df.filter(F.col("year") == year).select("series_id").distinct().withColumn("m", F.lit(month))
    return sit.withColumn("sit_year", F.lit(year))


def _using(value, use) -> F.Column:
    """``use(value)`` with the value worked out once, however often the result needs it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def forecast_recursive(
    ms: DataFrame, bundles: DataFrame, year: int = 2026, month: int | None = None, burn: float = 0.9, top: float = 0.95,
    sitting: DataFrame | None = None, every_series: bool = False,
) -> DataFrame:
    """Recursive forecast from a sitting month to December with each series' registry bundle.

    ``sitting`` lists (series_id, sit_year, m) runs; by default one run per
    series sitting in ``month`` of ``year``, or in its first month of ``year``
    without an actual.  History h holds the series' non-null actuals before the
    sitting month.  At each step the bundle scores values built from h (revenue
    lags and three-month mean), last year's same-month actual, calendar terms
    and the rest-of-year amounts, and the prediction is appended to h.  Between
    steps the rest-of-year total burns down by ``burn`` × prediction (never
    below zero), and the signed share of it grows by the middle of the series'
    trend band, up to ``top``; unsigned and pipeline keep their proportion.

    Series without a bundle or a row in the sitting month are left out, unless
    ``every_series`` is set: then the run rate of the latest known amounts
    stands in, and ``model_name`` is null where there is no model.  Rows: one
    per (series, run, target month), with errors where an actual exists.
    """
    df = series_rows(ms)
    sit = sitting if sitting is not None else sitting_months(ms, year, month)
    d = df.join(sit, "series_id")
    sy, at = F.col("sit_year"), F.struct("year", "month_num")
    before = at < F.struct(sy, "m")
    now = at == F.struct(sy, "m")
    amounts = F.max_by(F.when(before | now, F.struct(*INPUTS)), F.when(before | now, at)) if every_series else F.max(F.when(now, F.struct(*INPUTS)))
    hist = d.groupBy("series_id", "sit_year", "m").agg(
        F.sort_array(F.collect_list(F.when(before & F.col("actual_revenue").isNotNull(), F.struct("year", "month_num", "actual_revenue")))).alias("h"),
        amounts.alias("row"),
        F.collect_list(F.when(F.col("year") == sy - 1, F.struct("month_num", "actual_revenue"))).alias("ly"),
    )
    if not every_series:
        hist = hist.filter(F.col("row").isNotNull())
    # The band is learned from 2023 and 2024, so earlier runs take the middle of its default.
    band = trend_band(ms).select("series_id", ((F.col("lo") + F.col("hi")) / 2).alias("band"))
    hist = hist.join(band, "series_id").select(
        "series_id", "sit_year", "m", F.transform("h", lambda e: e["actual_revenue"]).alias("h"), F.map_from_entries("ly").alias("ly"),
        *[nz(f"row.{c}").alias(c) for c in (S, U, P)], F.col("row.avg_prob_pct").alias("avg_prob_pct"),
        F.when(sy > 2024, F.col("band")).otherwise(F.lit(0.035)).alias("growth"),
    )
    b = bundles.select("model_name", "series_id", "version", "intercept", "features", "coefficients", "medians", "centers", "scales")
    x = hist.join(b, "series_id", "left" if every_series else "inner")

    def values(acc, t):
        h, left = acc["h"], (F.lit(13) - t).cast("double")
        last = F.slice(h, -F.least(F.lit(3), F.size(h)), 3)
        mean = F.when(F.size(h) > 0, F.aggregate(last, F.lit(0.0), lambda a, v: a + v) / F.size(last))
        named = {
            S: acc["s"], U: acc["u"], P: acc["p"], "avg_prob_pct": F.col("avg_prob_pct"), "remaining_months": left,
            "quarter": (F.floor((t - 1) / 3) + 1).cast("double"),
            "revenue_lag_1": F.try_element_at(h, F.lit(-1)), "revenue_lag_2": F.try_element_at(h, F.lit(-2)), "revenue_lag_3": F.try_element_at(h, F.lit(-3)),
            "signed_per_month": acc["s"] / left, "ly_same_month_revenue": F.try_element_at(F.col("ly"), t), "revenue_3mo_avg": mean,
        }
        return F.create_map(*[v for name, value in named.items() for v in (F.lit(name), value)])

    def score(v):
        def term(total, i):
            scale = F.element_at("scales", i)
            value = F.coalesce(F.try_element_at(v, F.element_at("features", i)), F.element_at("medians", i))
            return total + F.element_at("coefficients", i) * (value - F.element_at("centers", i)) / F.when(scale == 0, 1.0).otherwise(scale)

        return F.when(F.col("intercept").isNotNull(), F.col("intercept") + F.aggregate(F.sequence(F.lit(1), F.size("features")), F.lit(0.0), term))

    def step(acc, t):
        total = acc["s"] + acc["u"] + acc["p"]

        def advance(predicted):
            left = F.greatest(F.lit(0.0), total - burn * predicted)
            share = F.coalesce(F.try_divide(acc["s"], total), F.lit(0.0))
            grown = F.when((share > 0) & (share < top), F.least(F.lit(top), share * (1 + F.col("growth")))).otherwise(share)
            signed = F.when(acc["u"] + acc["p"] == 0, left).otherwise(left * grown)
            rest = F.coalesce(F.try_divide(left - signed, acc["u"] + acc["p"]), F.lit(0.0))
            row = F.struct(t.alias("target_month"), predicted.alias("predicted"))
            return F.struct(
                F.concat(acc["h"], F.array(predicted)).alias("h"), signed.alias("s"), (acc["u"] * rest).alias("u"), (acc["p"] * rest).alias("p"),
                F.concat(acc["rows"], F.array(row)).alias("rows"),
            )

        return _using(_using(values(acc, t), lambda v: F.coalesce(score(v), total / (F.lit(13) - t))), advance)

    none = F.expr("cast(array() as array<struct<target_month: int, predicted: double>>)")
    start = F.struct("h", F.col(S).alias("s"), F.col(U).alias("u"), F.col(P).alias("p"), none.alias("rows"))
    path = F.aggregate(F.sequence(F.col("m"), F.lit(12)), start, step, lambda acc: acc["rows"])
    out = x.select("model_name", "series_id", "version", F.col("sit_year").alias("year"), F.col("m").alias("sitting_month"), F.inline(path))
    act = df.select("series_id", "year", F.col("month_num").alias("target_month"), F.col("actual_revenue").alias("actual"))
    out = out.join(act, ["series_id", "year", "target_month"], "left")
    err = F.col("actual") - F.col("predicted")
    return out.select(
        "model_name", "series_id", "version", F.col("year").cast("int"), "sitting_month", F.col("target_month").cast("int"),
        (F.col("target_month") - F.col("sitting_month")).cast("int").alias("step"),
        "predicted", "actual", F.col("actual").isNotNull().alias("has_actual"),
        err.alias("error"), F.abs(err).alias("abs_error"),
        F.when(F.col("actual") != 0, F.lit(100.0) * err / F.col("actual")).alias("error_pct"),
    )


def year_end_from_path(forecast: DataFrame, ms: DataFrame, keys=("model_name", "series_id"), year_col="year") -> DataFrame:
    """Year-end per forecast run: actuals before the sitting month (0 if none) plus its predictions."""
    df = series_rows(ms)
    f = forecast.groupBy(*keys, year_col, "sitting_month").agg(F.sum("predicted").alias("predicted_rest"), F.count(F.lit(1)).alias("n_steps"))
    a = df.select("series_id", F.col("year").alias(year_col), "month_num", "actual_revenue")
    j = f.join(a, ["series_id", year_col], "left").groupBy(*keys, year_col, "sitting_month", "predicted_rest", "n_steps").agg(
        F.coalesce(F.sum(F.when(F.col("month_num") < F.col("sitting_month"), F.col("actual_revenue"))), F.lit(0.0)).alias("ytd_actual")
    )
    return j.withColumn("year_end", F.col("ytd_actual") + F.col("predicted_rest"))


def forecast_long(ms: DataFrame, year: int = 2025, month: int = 3) -> DataFrame:
    """Actual and run-rate forecast of each month from the sitting month on, as separate rows for a chart."""
    df = _twelve_months(ms, year, month).filter(F.col("month_num") >= month)
    kinds = F.array(
        F.struct(F.lit("actual_revenue").alias("revenue_type"), F.col("actual_revenue").alias("revenue")),
        F.struct(F.lit("predicted_revenue").alias("revenue_type"), F.col("rate").alias("revenue")),
    )
    return df.select("series_id", "month_num", month_name("month_num").alias("month"), F.inline(kinds))


def customer_year_end_forecast(ms: DataFrame, year: int = 2025, month: int = 7, min_rows: int = 8, alpha: float = 10.0) -> DataFrame:
    """Year-end revenue of every customer: actuals before the sitting month plus a forecast of the rest.

    A customer with ``min_rows`` earlier actuals has its own ridge model of
    monthly revenue on the run rate (penalty ``alpha`` on the standardized
    rate).  A shorter history takes the run rate itself, and a customer without
    a row in the sitting month is inactive and adds nothing.
    """
    df = series_rows(ms).withColumn("rate", stand_in_forecast())
    y, x = F.col("actual_revenue"), F.col("rate")
    before = (F.col("year") < year) | ((F.col("year") == year) & (F.col("month_num") < month))
    sitting = (F.col("year") == year) & (F.col("month_num") == month)
    train = before & y.isNotNull()
    g = df.groupBy("series_id").agg(
        F.coalesce(F.sum(F.when(train & (F.col("year") == year), y)), F.lit(0.0)).alias("ytd_actual"),
        F.count_if(train).alias("n_train"),
        F.max(F.when(sitting, x)).alias("sitting_rate"),
        F.avg(F.when(train, y)).alias("mean_y"),
        F.avg(F.when(train, x)).alias("mean_x"),
        F.covar_pop(F.when(train, y), F.when(train, x)).alias("cov"),
        F.var_pop(F.when(train, x)).alias("var"),
    )
    n = F.col("n_train")
    slope = F.coalesce(F.try_divide(F.col("cov"), F.col("var")), F.lit(0.0)) * n / (n + alpha)
    monthly = F.col("mean_y") + slope * (F.col("sitting_rate") - F.col("mean_x"))
    method = F.when(F.col("sitting_rate").isNull(), "inactive").when(n >= min_rows, "model").otherwise("run_rate")
    rest = F.when(F.col("method") == "inactive", 0.0).when(F.col("method") == "model", monthly).otherwise(F.col("sitting_rate"))
    g = g.withColumn("method", method).withColumn("predicted_rest", rest * (13 - month))
    return g.select("series_id", "ytd_actual", "n_train", "method", "predicted_rest", (F.col("ytd_actual") + F.col("predicted_rest")).alias("year_end"))


def _rate_models(months: DataFrame, keys, year: int, month: int, min_rows: int, alpha: float) -> DataFrame:
    """A forecast of one month, its error variance and the later actuals for every group of ``keys``.

    ``months`` has one row per group and month: ``actual``, ``rate`` (run rate)
    and ``matched``, the run rate of those that have an actual.
    """
    now = F.col("year") * 12 + F.col("month_num") - (year * 12 + month)
    train = (now < 0) & F.col("actual").isNotNull()
    y, x = F.when(train, F.col("actual")), F.when(train, F.col("matched"))
    g = months.groupBy(*keys).agg(
        F.count(y).alias("n"), F.avg(y).alias("mean_y"), F.avg(x).alias("mean_x"), F.var_pop(y).alias("var_y"), F.var_pop(x).alias("var_x"),
        F.covar_pop(y, x).alias("cov"), F.max(F.when(now == 0, F.col("rate"))).alias("rate"),
        F.array(*[F.sum(F.when(now == t - month, F.col("actual"))) for t in range(month, 13)]).alias("actuals"),
    )
    slope = F.coalesce(F.try_divide("cov", "var_x"), F.lit(0.0)) * F.col("n") / (F.col("n") + alpha)
    fitted = F.col("mean_y") + slope * (F.col("rate") - F.col("mean_x"))
    spread = F.col("var_y") - 2 * slope * F.col("cov") + slope * slope * F.col("var_x")
    long_enough = F.col("n") >= min_rows
    return g.select(
        *keys, F.when(long_enough, fitted).otherwise(F.col("rate")).alias("own"),
        F.greatest(F.when(long_enough, spread).otherwise(F.col("rate") * F.col("rate")), F.lit(1.0)).alias("variance"), "actuals",
    )


def coherent_forecast(ms: DataFrame, year: int = 2025, month: int = 7, min_rows: int = 8, alpha: float = 10.0) -> DataFrame:
    """Revenue forecasts of every series, segment and the whole company that add up in each month.

    Each level has models of its own history.  On the way up, a group's forecast is
    averaged with the sum of its members', each weighted by how exact it has been.
    On the way down, what members lack to their group's figure is dealt out by
    their error variances, so the least certain ones move most.  Together this is
    the weighted least-squares reconciliation of all forecasts.  Only series with
    a row in the sitting month count, in that row's segment.
    """
    rows = series_rows(ms).withColumn("rate", stand_in_forecast())
    members = rows.filter((F.col("year") == year) & (F.col("month_num") == month)).select("series_id", "segment")
    series = rows.drop("segment").join(members, "series_id").select(
        "segment", "series_id", "year", "month_num", F.col("actual_revenue").alias("actual"), "rate",
        F.when(F.col("actual_revenue").isNotNull(), F.col("rate")).alias("matched"),
    )

    def summed(months, *keys):
        return months.groupBy(*keys, "year", "month_num").agg(*[F.sum(c).alias(c) for c in ("actual", "rate", "matched")])

    def upward(groups, parts, *keys):
        below = parts.groupBy(*keys).agg(F.sum("own").alias("below"), F.sum("variance").alias("below_variance"))
        both = F.col("variance") + F.col("below_variance")
        return groups.join(below, list(keys)).withColumns({
            "own": (F.col("own") * F.col("below_variance") + F.col("below") * F.col("variance")) / both,
            "variance": F.col("variance") * F.col("below_variance") / both,
        })

    def downward(parts, groups, *keys):
        given = groups.select(*keys, ((F.col("final") - F.col("below")) / F.col("below_variance")).alias("missing"))
        return parts.join(given, list(keys)).withColumn("final", F.col("own") + F.col("variance") * F.col("missing"))

    by_segment = summed(series, "segment")
    whole = summed(by_segment).withColumn("all", F.lit(0))
    leaves = _rate_models(series, ["segment", "series_id"], year, month, min_rows, alpha)
    segments = upward(_rate_models(by_segment, ["segment"], year, month, min_rows, alpha), leaves, "segment").withColumn("all", F.lit(0))
    company = upward(_rate_models(whole, ["all"], year, month, min_rows, alpha), segments, "all").withColumn("final", F.col("own"))
    segments = downward(segments, company, "all")
    leaves = downward(leaves, segments, "segment")

    def published(level, nodes, segment, series_id):
        return nodes.select(
            F.lit(level).alias("level"), segment.cast("string").alias("segment"), series_id.cast("bigint").alias("series_id"),
            F.col("final").alias("predicted"), F.posexplode("actuals").alias("step", "actual"),
        )

    none = F.lit(None)
    out = published("series", leaves, F.col("segment"), F.col("series_id")).unionByName(published("segment", segments, F.col("segment"), none))
    out = out.unionByName(published("company", company, none, none))
    return out.select("level", "segment", "series_id", (F.col("step") + month).alias("month_num"), "predicted", "actual")


def roll_forward_core_features(ms: DataFrame, year: int = 2025, month: int = 3, burn: float = 0.9, top: float = 0.95) -> DataFrame:
    """The core features of each month from the sitting month to December, with each prediction.

    A month's prediction is the mean of the last revenue and the run rate of
    what is left; it joins the history, from which the features are built
    again, and ``burn`` of it leaves the rest-of-year amounts.  The signed and
    unsigned shares grow by the middle of the series' trend band each month, up
    to ``top``; pipeline quality grows alike without a limit.
    """
    df = series_rows(ms)
    before = (F.col("year") < year) | ((F.col("year") == year) & (F.col("month_num") < month))
    history = df.filter(before & F.col("actual_revenue").isNotNull())
    last = history.groupBy("series_id").agg(F.max_by("actual_revenue", F.struct("year", "month_num")).alias("last"))
    sit = df.filter((F.col("year") == year) & (F.col("month_num") == month)).select("series_id", *[nz(c).alias(c) for c in (S, U, P)])
    sit = sit.join(last, "series_id", "left").withColumn("total", F.col(S) + F.col(U) + F.col(P))

    def step(acc, t):
        rate = acc["total"] / (F.lit(13) - t)
        predicted = F.when(acc["last"].isNull(), rate).otherwise((acc["last"] + rate) / 2)
        row = F.struct(t.alias("month_num"), acc["total"].alias("total_rem"), predicted.alias("predicted"))
        left = F.greatest(F.lit(0.0), acc["total"] - burn * predicted)
        return F.struct(predicted.alias("last"), left.alias("total"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    start = F.struct("last", "total", F.expr("cast(array() as array<struct<month_num: int, total_rem: double, predicted: double>>)").alias("rows"))
    path = F.aggregate(F.sequence(F.lit(month), F.lit(12)), start, step, lambda acc: acc["rows"])
    path = sit.select("series_id", S, U, P, "total", F.inline(path))
    share = F.coalesce(F.try_divide(F.col("total_rem"), F.col("total")), F.lit(0.0))
    future = path.select(
        "series_id", F.lit(year).alias("year"), "month_num", F.col("predicted").alias("actual_revenue"),
        *[(F.col(c) * share).alias(c) for c in (S, U, P)], "total_rem",
    )
    feats = add_core_features(with_position(history.unionByName(future, allowMissingColumns=True)))
    in_year = Window.partitionBy("series_id", "year").orderBy("month_num").rowsBetween(Window.unboundedPreceding, -1)
    feats = feats.withColumn("ytd_revenue", F.sum("actual_revenue").over(in_year))
    feats = feats.withColumn("ytd_avg", F.col("ytd_revenue") / F.greatest(F.col("month_num") - 1, F.lit(1)))
    feats = feats.withColumn("perf_vs_ytd", clip(ratio_eps(F.col("revenue_lag_1") - F.col("ytd_avg"), "ytd_avg"), -0.5, 0.5))
    feats = feats.filter(F.col("total_rem").isNotNull())

    growth = F.pow(1 + (F.col("lo") + F.col("hi")) / 2, F.col("month_num") - month)
    starts = {"committed_ratio": F.col(S), "unsigned_ratio": F.col(U), "pipeline_quality": F.col(S) + 0.7 * F.col(U) + 0.3 * F.col(P)}
    starts = sit.select("series_id", *[F.try_divide(v, F.col("total")).alias(k) for k, v in starts.items()])
    feats = feats.drop("committed_ratio", "unsigned_ratio", "pipeline_quality").join(starts, "series_id").join(trend_band(ms, (year - 2, year - 1)), "series_id")
    moves = (F.col("month_num") > month)

    def drifted(c, limit=None):
        grown = F.col(c) * growth
        grown = grown if limit is None else F.least(F.lit(limit), grown)
        return F.when(moves & (F.col(c) > 0), grown).otherwise(F.col(c))

    feats = feats.withColumns(
        {"committed_ratio": drifted("committed_ratio", top), "unsigned_ratio": drifted("unsigned_ratio", top), "pipeline_quality": drifted("pipeline_quality")}
    )
    return feats.select("series_id", "month_num", *CORE_FEATURES, "total_rem", F.col("actual_revenue").alias("predicted"))


# Reference SQL (DuckDB dialect) over the raw ``monthly_series`` table.
FORECAST_LONG_SQL = """
WITH rows AS (SELECT * FROM monthly_series QUALIFY ROW_NUMBER() OVER (PARTITION BY series_id, year, month_num ORDER BY row_index) = 1),
sitting AS (
  SELECT series_id, (COALESCE(committed_sign_revenue, 0) + COALESCE(committed_unsig_revenue, 0) + COALESCE(wtd_pipeline_revenue, 0)) / 10 AS forecast
  FROM rows WHERE year = 2025 AND month_num = 3),
months AS (
  SELECT s.series_id, CAST(t AS INTEGER) AS month_num, strftime(make_date(2025, CAST(t AS INTEGER), 1), '%b') AS month, forecast, actual_revenue
  FROM sitting s, range(3, 13) r(t) LEFT JOIN rows a ON a.series_id = s.series_id AND a.year = 2025 AND a.month_num = t)
SELECT series_id, month_num, month, 'actual_revenue' AS revenue_type, actual_revenue AS revenue FROM months
UNION ALL SELECT series_id, month_num, month, 'predicted_revenue', forecast FROM months
"""
