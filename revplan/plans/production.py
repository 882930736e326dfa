"""End-to-end planning flows built from the operators.

* ``vintage_quality_report`` — every check on every landed file, with its score;
* ``vintage_features`` — the stored feature row of each refined vintage;
* ``train_models`` — select inputs and fit a tuned ridge per series, for the registry;
* ``recursive_forecast_publish`` — recursive monthly path, year-end and the
  published yearly row per series;
* ``model_search_backtest`` — impute, engineer, screen, grid-search and
  backtest from every sitting month;
* ``projected_feature_forecast`` — project inputs, score with an elastic net,
  attach actuals and metrics;
* ``forecast_direct`` — direct-strategy backtest on horizon features;
* ``forecast_output`` — published yearly forecast per business unit;
* ``explanation_report`` — one explanation record per series model;
* ``monthly_production_run`` — newest file → check → features → forecast → publish.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions import linear
from revplan.functions.columns import month_index, nz, prob_percent
from revplan.operators import evaluate, explain, features, forecast, impute, ledger, models, quality, selection, series, vintages
from revplan.operators.scaling import fill_with_medians, long_inputs, training_medians
from revplan.session import ensure_checkpoint_dir, ship_by_value
from revplan.sources import landing, registry, snapshots

ship_by_value(sys.modules["revplan"])

Z95 = 1.959964


# --- quality ---------------------------------------------------------------------------------------


def vintage_quality_report(ledger_df: DataFrame, gate: float = 50.0) -> DataFrame:
    """The twenty checks of every file beside its health score and gate decision; the ledger may be as delivered."""
    return quality.quality_report(ledger_df, gate)


# --- vintage feature row -------------------------------------------------------------------------


def vintage_history(vint: DataFrame, closed: DataFrame) -> DataFrame:
    """Closed revenue before each vintage, as it was booked when the vintage's file landed.

    ``vint`` has vintage_year, vintage_month and the file's landing time.  Every
    posting is put behind the files that landed before it, and summed per month
    and that place: two small numbers, whatever the number of postings.  A
    vintage then adds up what lies before its own file.
    """
    files = F.broadcast(vint.agg(F.sort_array(F.collect_set("file_modified_at")).alias("landed")))
    postings = closed.dropDuplicates(["posting_id"]).join(files, F.lit(True))
    booked = postings.groupBy(
        month_index("fiscal_year", "fiscal_month").alias("t"), F.size(F.filter("landed", lambda c: c < F.col("posted_at"))).alias("behind")
    ).agg(F.sum("amount").alias("amount"))
    v = vint.join(files, F.lit(True)).select(
        *vintages.VINTAGE, (F.array_position("landed", F.col("file_modified_at")) - 1).alias("place"), month_index(*vintages.VINTAGE).alias("t0")
    )
    # Two full calendar years lie at most 35 months back.
    v = v.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(35))))
    known = (F.col("t0") - F.col("k") == F.col("t")) & (F.col("behind") <= F.col("place"))
    months = v.join(booked, known, "left").groupBy(*vintages.VINTAGE, "t0", "k").agg(F.sum("amount").alias("revenue"))
    x, k = F.col("revenue"), F.col("k")

    def at(n):
        return F.max(F.when(k == n, x))

    def year_before(n):
        return F.sum(F.when((k >= F.col("vintage_month") + 12 * (n - 1)) & (k < F.col("vintage_month") + 12 * n), x))

    g = months.groupBy(*vintages.VINTAGE).agg(
        at(1).alias("lm1"), at(2).alias("lm2"), at(3).alias("lm3"), at(12).alias("ly1cm"), at(24).alias("ly2cm"),
        F.coalesce(F.sum(F.when(k < F.col("vintage_month"), x)), F.lit(0.0)).alias("ytd_closed"),
        F.stddev_samp(F.when(k <= 3, x)).alias("std_3"),
        F.stddev_samp(F.when(k <= 6, x)).alias("std_6"),
        F.regr_slope(F.when(k <= 6, x), (F.col("t0") - k).cast("double")).alias("slope_6"),
        year_before(1).alias("ly1"), year_before(2).alias("ly2"),
    )
    return g.withColumns(
        {
            "delta_1": F.col("lm1") - F.col("lm2"),
            "delta_2": F.col("lm2") - F.col("lm3"),
            "ly_growth": F.try_divide(F.col("ly1"), F.col("ly2")) - 1,
            "cm_growth": F.try_divide(F.col("ly1cm"), F.col("ly2cm")) - 1,
        }
    )


def vintage_features(ledger_df: DataFrame, closed: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """One stored feature row per refined vintage: amounts, mix, probability, year-end projection, history, keys.

    History is what finance had booked when the vintage's file landed, so later postings change no feature.
    """
    kept = ledger.kept_revenue_rows(ledger_df, root)
    cat = F.col("category")
    rest = ledger._rest_of_year()
    ytd = ledger._year_to_date()
    prob = F.when((cat == "Wtd. Pipeline") & F.col("probability_per").isNotNull() & ~F.isnan("probability_per"), prob_percent("probability_per"))
    g = kept.groupBy("vintage_year", "vintage_month").agg(
        F.first("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("client_code").alias("n_clients"),
        F.coalesce(F.sum(F.when(cat == "Committed-Signed", rest)), F.lit(0.0)).alias("signed"),
        F.coalesce(F.sum(F.when(cat == "Committed-Unsigned", rest)), F.lit(0.0)).alias("unsigned"),
        F.coalesce(F.sum(F.when(cat == "Wtd. Pipeline", rest)), F.lit(0.0)).alias("pipeline"),
        F.coalesce(F.sum(ytd), F.lit(0.0)).alias("actuals_ytd"),
        F.avg(prob).alias("prob_mean"),
        F.median(prob).alias("prob_median"),
        F.mode(prob, deterministic=True).alias("prob_mode"),
    )
    total = F.col("signed") + F.col("unsigned") + F.col("pipeline")
    g = g.withColumns(
        {
            "rest_of_year": total,
            "analyst_year_end": F.col("actuals_ytd") + total,
            "signed_share": F.try_divide(F.col("signed"), total),
            "unsigned_share": F.try_divide(F.col("unsigned"), total),
            "pipeline_share": F.try_divide(F.col("pipeline"), total),
            "signed_per_month": F.col("signed") / (13 - F.col("vintage_month")),
            "month_id": F.format_string("%04d-%02d", F.col("vintage_year"), F.col("vintage_month")),
            "period_start": F.make_date("vintage_year", "vintage_month", F.lit(1)),
        }
    )
    files = vintages.with_file_times(g.select(*vintages.VINTAGE, "source_file"), ledger_df)
    return g.join(vintage_history(files, closed), vintages.VINTAGE, "left")


# --- bundles fitted on Spark-prepared inputs ------------------------------------------------------


def _ridge_bundle_group(candidates, alphas, k, min_rows):
    def run(key, pdf):
        pdf = pdf.sort_values(["year", "month_num"])
        mask = list(pdf["_kept"].iloc[0])
        feats = [c for c, keep in zip(candidates, mask) if keep]
        cols = ["series_id", "features", "alpha", "intercept", "coefficients", "mae", "rmse", "mape", "r2"]
        y = pdf["actual_revenue"].to_numpy(dtype=float)
        if len(y) < min_rows or not feats:
            return pd.DataFrame(columns=cols)
        X = pdf[feats].to_numpy(dtype=float)
        folds = models.expanding_folds(len(y), k)
        best, best_score = alphas[0], -np.inf
        for a in alphas:
            sc = [linear.r2_score(y[te], c + X[te] @ b) for tr, te in folds for c, b in [linear.ridge_fit(X[tr], y[tr], a)]]
            m = float(np.mean(sc)) if sc else 0.0
            if m > best_score:
                best, best_score = a, m
        c, b = linear.ridge_fit(X, y, best)
        pred = c + X @ b
        err = y - pred
        nzm = y != 0
        mape = float(np.mean(np.abs(err[nzm] / y[nzm])) * 100) if nzm.any() else None
        return pd.DataFrame(
            [{"series_id": key[0], "features": feats, "alpha": best, "intercept": c, "coefficients": b.tolist(),
              "mae": float(np.mean(np.abs(err))), "rmse": float(np.sqrt(np.mean(err**2))), "mape": mape, "r2": linear.r2_score(y, pred)}],
            columns=cols,
        )

    return run


def fit_ridge_bundles(train: DataFrame, candidates, kept: DataFrame, alphas=models.RIDGE_ALPHAS, k: int = 3, min_rows: int = 8) -> DataFrame:
    """Ridge bundles per series on its kept candidates: (series_id, features, coefficients, medians, centers, scales, ...).

    Medians, centres and scales are learned on the training rows in Spark;
    the grouped task sees scaled inputs only and returns coefficients.
    """
    cand = list(candidates)
    med = training_medians(train, cand)
    filled = fill_with_medians(train, med, cand)
    lf = long_inputs(filled, cand, ["series_id", "year", "month_num"])
    sc = lf.groupBy("series_id", "feature").agg(F.avg("value").alias("center"), F.stddev_pop("value").alias("sd"))
    sc = sc.withColumn("scale", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))).join(med, ["series_id", "feature"])
    scmap = sc.groupBy("series_id").agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("center", "scale", "median")))).alias("_sc"))
    z = filled.join(scmap, "series_id").withColumns(
        {c: F.coalesce((F.col(c) - F.col("_sc")[c]["center"]) / F.col("_sc")[c]["scale"], F.lit(0.0)) for c in cand}
    )
    keep_set = kept.groupBy("series_id").agg(F.collect_set("feature").alias("_ks"))
    z = z.join(keep_set, "series_id").withColumn("_kept", F.array(*[F.array_contains("_ks", F.lit(c)) for c in cand]))
    z = z.select("series_id", "year", "month_num", "actual_revenue", "_kept", *cand)
    schema = "series_id bigint, features array<string>, alpha double, intercept double, coefficients array<double>, mae double, rmse double, mape double, r2 double"
    fits = series.grouped_for_fits(z, "series_id").applyInPandas(_ridge_bundle_group(cand, list(alphas), k, min_rows), schema)
    fits = fits.join(scmap, "series_id")

    def arr(fld):
        return F.transform("features", lambda f: F.col("_sc")[f][fld])

    return fits.select(
        "series_id", "features", "alpha", "intercept", "coefficients",
        arr("median").alias("medians"), arr("center").alias("centers"), arr("scale").alias("scales"),
        F.struct("mae", "rmse", "mape", "r2").alias("metrics"),
    )


REGISTRY_CANDIDATES = [
    "committed_sign_revenue", "committed_unsig_revenue", "wtd_pipeline_revenue", "avg_prob_pct", "remaining_months",
    "quarter", "revenue_lag_1", "revenue_lag_2", "revenue_lag_3", "signed_per_month", "ly_same_month_revenue", "revenue_3mo_avg",
]


def registry_feature_frame(ms: DataFrame) -> DataFrame:
    """Deduplicated series rows with every registry input as its own column."""
    v = models.registry_feature_values(ms)
    return v.select("series_id", "segment", "year", "month_num", "actual_revenue", *[F.col("values")[c].alias(c) for c in REGISTRY_CANDIDATES])


def screened_bundles(train: DataFrame, min_rows: int = 8) -> DataFrame:
    """A tuned ridge bundle per series on the inputs that pass the null-rate and correlation screens."""
    nr = selection.select_by_null_rate(train, REGISTRY_CANDIDATES).filter("kept").select("series_id", "feature")
    med = training_medians(train, REGISTRY_CANDIDATES)
    filled = fill_with_medians(train, med, REGISTRY_CANDIDATES)
    pc = selection.prune_correlated(filled, REGISTRY_CANDIDATES, 0.85).filter("kept").select("series_id", "feature")
    kept = nr.join(pc, ["series_id", "feature"])
    return fit_ridge_bundles(train, REGISTRY_CANDIDATES, kept, min_rows=min_rows)


def train_models(ms: DataFrame, config: DataFrame) -> DataFrame:
    """A bundle per series, ready to register: inputs screened by null rate and correlation, ridge tuned by expanding folds.

    The run settings in force give the last training year and the test year;
    training rows are months up to that year with a target.  The one-row
    settings table is joined, not collected.  A series without enough rows or
    inputs gets a model with algorithm ``run_rate``.
    """
    settings = registry.current_run_settings(config).select(F.col("trained_year").alias("_ty"), F.col("test_year").alias("_tsy"))
    feats = registry_feature_frame(ms).join(F.broadcast(settings), F.lit(True))
    train = feats.filter((F.col("year") <= F.col("_ty")) & F.col("actual_revenue").isNotNull())
    bundles = screened_bundles(train)
    every = feats.groupBy("series_id", "_ty", "_tsy").agg(F.coalesce(F.median("signed_per_month"), F.lit(0.0)).alias("_rate"))
    # A model that repeats the signed run rate, for series that are too short to fit one.
    plain = {
        "alpha": F.lit(0.0), "intercept": F.lit(0.0), "features": F.array(F.lit("signed_per_month")), "coefficients": F.array(F.lit(1.0)),
        "medians": F.array("_rate"), "centers": F.array(F.lit(0.0)), "scales": F.array(F.lit(1.0)),
    }
    return every.join(bundles, "series_id", "left").select(
        F.concat(F.lit("revenue_ridge_"), F.col("series_id").cast("string")).alias("model_name"),
        "series_id", F.when(F.col("alpha").isNull(), "run_rate").otherwise("ridge").alias("algorithm"), F.lit(None).cast("double").alias("l1_ratio"),
        *[F.coalesce(F.col(c), v).alias(c) for c, v in plain.items()],
        F.coalesce("metrics", F.struct(*[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "mape", "r2")])).alias("metrics"),
        F.col("_ty").alias("trained_year"), F.col("_tsy").alias("test_year"), F.lit("READY").alias("status"),
    )


def challengers(ms: DataFrame, reg: DataFrame, year: int = 2026, month: int = 7, min_rows: int = 8) -> DataFrame:
    """The next version of every registered model, fitted to its series' actuals before ``month`` of ``year`` alone."""
    closed = (F.col("year") < year) | ((F.col("year") == year) & (F.col("month_num") < month))
    rows = registry_feature_frame(ms).filter(closed & F.col("actual_revenue").isNotNull())
    names = registry.latest_bundles(reg).select("model_name", "series_id", (F.col("version") + 1).alias("version"))
    # A series with too few actuals gets no bundle.
    return names.join(screened_bundles(rows, min_rows), "series_id").withColumns({
        "algorithm": F.lit("ridge"), "l1_ratio": F.lit(None).cast("double"),
        "trained_year": F.lit(year), "test_year": F.lit(year), "status": F.lit("READY"),
    })


def compare_with_challengers(ms: DataFrame, reg: DataFrame, fresh: DataFrame, year: int = 2026, month: int = 7) -> DataFrame:
    """Each registered model beside its challenger in ``fresh``, on the actuals from ``month`` to December of ``year``.

    The challenger hasn't seen these months.  It is promoted if its mean absolute
    error is smaller, or if the registered model can't score them.
    """
    known = series.series_rows(ms).filter(F.col("actual_revenue").isNotNull())
    tested = (F.col("year") == year) & (F.col("month_num") >= month)
    counts = known.groupBy("series_id").agg(
        F.count_if((F.col("year") < year) | ((F.col("year") == year) & (F.col("month_num") < month))).alias("n_train"), F.count_if(tested).alias("n_test")
    )
    actuals = known.filter(tested).select("series_id", "month_num", "actual_revenue")

    def error(bundles, name):
        scored = models.predict(ms, bundles, year).join(actuals, ["series_id", "month_num"])
        return scored.groupBy("model_name").agg(F.avg(F.abs(F.col("actual_revenue") - F.col("predicted"))).alias(name))

    both = registry.latest_bundles(reg).select("model_name", "series_id", "version").join(counts, "series_id", "left")
    both = both.join(error(registry.scoring_bundles(reg), "champion_mae"), "model_name", "left").join(error(fresh, "challenger_mae"), "model_name", "left")
    better = F.col("challenger_mae").isNotNull() & (F.col("champion_mae").isNull() | (F.col("champion_mae") > F.col("challenger_mae")))
    both = both.withColumns({"n_train": F.coalesce("n_train", F.lit(0)), "n_test": F.coalesce("n_test", F.lit(0)), "promoted": better})
    return both.select(
        "model_name", "series_id", "version", "n_train", "n_test", "champion_mae", "challenger_mae", "promoted",
        F.when(F.col("promoted"), F.col("version") + 1).alias("new_version"),
    )


# --- recursive forecast and publication ---------------------------------------------------------------


def run_rate_errors(ms: DataFrame) -> DataFrame:
    """Each series' latest segment and the root mean square error of its run rate."""
    rows = series.series_rows(ms).withColumn("miss", F.col("actual_revenue") - series.stand_in_forecast())
    return rows.groupBy("series_id").agg(
        F.max_by("segment", F.struct("year", "month_num")).alias("segment"), F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("run_rate_rmse")
    )


def recursive_forecast_publish(ms: DataFrame, reg: DataFrame, year: int = 2026, month: int | None = None) -> DataFrame:
    """Yearly published row per series, with the monthly recursive path as an array of structs.

    A series without a usable model is forecast by its run rate, under the name ``run_rate_<series>``.
    """
    bundles = registry.scoring_bundles(reg)
    path = forecast.forecast_recursive(ms, bundles, year, month, every_series=True)
    path = path.withColumn("model_name", F.coalesce("model_name", F.concat(F.lit("run_rate_"), F.col("series_id").cast("string"))))
    ye = forecast.year_end_from_path(path, ms)
    detail = path.groupBy("model_name", "series_id", "year", "sitting_month").agg(
        F.sort_array(F.collect_list(F.struct("target_month", "predicted", "actual"))).alias("monthly")
    )
    rmse = bundles.select("model_name", F.col("metrics.rmse").alias("rmse"))
    out = ye.join(detail, ["model_name", "series_id", "year", "sitting_month"]).join(run_rate_errors(ms), "series_id", "left").join(rmse, "model_name", "left")
    return out.select(
        "year", F.col("sitting_month").alias("month"), F.col("model_name").alias("identifier"), "series_id", "segment",
        "ytd_actual", "predicted_rest", F.col("year_end").alias("absolute_model_forecast"),
        (F.lit(Z95) * F.coalesce("rmse", "run_rate_rmse") * F.sqrt(F.col("n_steps").cast("double"))).alias("margin_of_error"),
        F.to_json("monthly").alias("feature_set"), "monthly",
    )


# --- model search and direct backtest -----------------------------------------------------------------


def horizon_rows(feats: DataFrame, year: int) -> DataFrame:
    """Run-rate feature rows of each sitting month of ``year`` copied to every target month, rem terms recomputed."""
    df = feats.filter(F.col("year") == year).withColumnRenamed("month_num", "sitting_month")
    df = df.withColumn("target_month", F.explode(F.sequence("sitting_month", F.lit(12))))
    s, u, p = nz("committed_sign_revenue"), nz("committed_unsig_revenue"), nz("wtd_pipeline_revenue")
    r = (F.lit(13) - F.col("target_month")).cast("double")
    total = s + u + p
    conv = s / (total + 1e-10)
    tp = F.lit(1.0) / (r + 0.5)
    from revplan.functions.columns import business_cycle_score

    return df.withColumns(
        {
            "remaining_months": r.cast("int"),
            "signed_monthly_run_rate": s / r, "unsigned_monthly_run_rate": u / r, "pipeline_monthly_run_rate": p / r,
            "total_monthly_run_rate": total / r, "signed_conversion_ratio": conv,
            "pipeline_conversion_ratio": p / (total + 1e-10), "time_pressure": tp,
            "business_cycle_score": business_cycle_score(F.col("target_month")), "pressure_efficiency": tp * conv,
            "time_adjusted_pipeline": p * F.exp(-0.1 * (r - 1)),
        }
    )


def _masked_search_group(candidates, grid):
    def run(key, pdf):
        mask = list(pdf["_kept"].iloc[0])
        feats = [c for c, k in zip(candidates, mask) if k]
        sub = pdf[["series_id", "year", "month_num", "actual_revenue", "_block", *feats]]
        out = models._search_group(feats, grid)(key, sub)
        out["features"] = [feats] * len(out)
        return out

    return run


def scaled_by(train: DataFrame, rows: DataFrame, cand, method: str = "robust"):
    """Robust (median / IQR) or standard scaling learned on ``train`` and applied to ``rows``; nulls become 0."""
    lf = long_inputs(train, cand, ["series_id", "year", "month_num"])
    if method == "robust":
        st = lf.groupBy("series_id", "feature").agg(F.median("value").alias("center"), (F.percentile("value", 0.75) - F.percentile("value", 0.25)).alias("s"))
    else:
        st = lf.groupBy("series_id", "feature").agg(F.avg("value").alias("center"), F.stddev_pop("value").alias("s"))
    st = st.withColumn("scale", F.when((F.col("s") == 0) | F.col("s").isNull(), F.lit(1.0)).otherwise(F.col("s")))
    m = st.groupBy("series_id").agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("center", "scale")))).alias("_sc"))
    z = {c: F.coalesce((F.col(c) - F.col("_sc")[c]["center"]) / F.col("_sc")[c]["scale"], F.lit(0.0)) for c in cand}
    return rows.join(m, "series_id").withColumns(z).drop("_sc")


def model_search_backtest(ms: DataFrame, test_year: int = 2025) -> DataFrame:
    """Engineer run-rate features, impute, screen, grid-search per series, then backtest every sitting month.

    Gaps take the last known value, growth terms zero, and what is left the
    training median, so no prediction depends on its own or a later month.
    Returns one row per (series, sitting month, target month) with the winning
    candidate's prediction and the actual.
    """
    base = series.series_rows(ms)
    feats = features.add_run_rate_features(series.with_position(base.repartition("series_id")))
    # One input is measured against the month's own revenue; the others look back only.
    cand = [c for c in features.RUN_RATE_CANDIDATES if c != "forecast_achievability"]
    upto = Window.partitionBy("series_id").orderBy("year", "month_num").rowsBetween(Window.unboundedPreceding, 0)
    past = {c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(upto)) for c in cand if impute.policy_for(c) != "zero"}
    feats = feats.withColumns({**past, **{c: nz(c) for c in cand if c not in past}})
    # Screens, scaling, search and scoring all read these rows: cut the lineage once
    # (reliable checkpoint in the shared folder) instead of recomputing it per branch.
    ensure_checkpoint_dir(ms.sparkSession)
    feats = feats.checkpoint()
    train = feats.filter((F.col("year") < test_year) & F.col("actual_revenue").isNotNull())
    leak = selection.leakage_screen(train, cand).filter(~F.col("dropped")).select("series_id", "feature")
    coll = selection.prune_collinear(train, cand, max_pairs=None).filter(~F.col("dropped")).select("series_id", "feature")
    kept = leak.join(coll, ["series_id", "feature"]).groupBy("series_id").agg(F.collect_set("feature").alias("_ks"))
    ztrain = scaled_by(train, train, cand).join(kept, "series_id")
    ztrain = ztrain.withColumn("_kept", F.array(*[F.array_contains("_ks", F.lit(c)) for c in cand]))
    ztrain = ztrain.select("series_id", "year", "month_num", "actual_revenue", "_kept", *cand)
    schema = models.SEARCH_SCHEMA + ", features array<string>"
    grid = models.search_grid()
    board = series.grouped_for_fits(models.with_search_blocks(ztrain, grid), "series_id", "_block").applyInPandas(_masked_search_group(cand, grid), schema)
    w = Window.partitionBy("series_id").orderBy(F.desc("converged"), F.col("cv_mae").asc_nulls_last(), "grid_order")
    best = board.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("series_id", "family", "alpha", "l1_ratio", "intercept", "features", "coefficients")
    hz = horizon_rows(feats, test_year)
    hz = scaled_by(train, hz, cand)
    vals = F.create_map(*[x for c in cand for x in (F.lit(c), F.col(c).cast("double"))])
    scored = hz.withColumn("_v", vals).join(best, "series_id")
    pred = F.col("intercept") + F.aggregate(
        F.zip_with("features", "coefficients", lambda f, c: c * F.coalesce(F.col("_v")[f], F.lit(0.0))), F.lit(0.0), lambda a, x: a + x
    )
    scored = scored.select("series_id", "sitting_month", "target_month", "family", "alpha", "l1_ratio", pred.alias("predicted"))
    act = base.filter(F.col("year") == test_year).select("series_id", F.col("month_num").alias("target_month"), F.col("actual_revenue").alias("actual"))
    out = scored.join(act, ["series_id", "target_month"], "left")
    e = evaluate.errors("actual", "predicted")
    return out.select("series_id", F.lit(test_year).alias("year"), "sitting_month", "target_month", "family", "alpha", "l1_ratio", "predicted", "actual", *[v.alias(k) for k, v in e.items()])


def forecast_direct(ms: DataFrame, test_year: int = 2025) -> DataFrame:
    """Direct backtest: a per-series ridge on horizon terms, scored from every sitting month to December.

    Series that are too short for a model are scored by their run rate, as ``method`` says.
    """
    hf = forecast.HORIZON_FEATURES
    base = series.series_rows(ms)
    own = base.select(
        "series_id", "year", "month_num", "actual_revenue",
        nz("committed_sign_revenue").alias("s"), nz("committed_unsig_revenue").alias("u"), nz("wtd_pipeline_revenue").alias("p"),
    )
    terms = forecast.horizon_terms("s", "u", "p", "month_num")
    own = own.withColumns({k: terms[k] for k in hf})
    train = own.filter((F.col("year") < test_year) & F.col("actual_revenue").isNotNull())
    every = train.select("series_id").distinct().select("series_id", F.explode(F.array(*[F.lit(c) for c in hf])).alias("feature"))
    bundles = fit_ridge_bundles(train, hf, every)
    hz = forecast.horizon_features(ms, test_year)
    vals = F.create_map(*[x for c in hf for x in (F.lit(c), F.col(c).cast("double"))])
    scored = hz.withColumn("values", vals).join(bundles, "series_id", "left")
    fitted = F.col("intercept").isNotNull()
    scored = scored.select(
        "series_id", "sitting_month", "target_month",
        F.when(fitted, "model").otherwise("run_rate").alias("method"),
        F.when(fitted, models.score_expr()).otherwise(F.col("total_run_rate")).alias("predicted"),
    )
    act = base.filter(F.col("year") == test_year).select("series_id", F.col("month_num").alias("target_month"), F.col("actual_revenue").alias("actual"))
    out = scored.join(act, ["series_id", "target_month"], "left")
    mape = F.when(F.col("actual") != 0, F.lit(100.0) * F.abs(F.col("actual") - F.col("predicted")) / F.abs("actual"))
    e = evaluate.errors("actual", "predicted")
    return out.select("series_id", F.lit(test_year).alias("year"), "sitting_month", "target_month", "method", "predicted", "actual", *[v.alias(k) for k, v in e.items()], mape.alias("mape"))


def projected_feature_forecast(ms: DataFrame, year: int = 2026, month: int = 6, alpha: float = 0.1, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net on standardized inputs scoring the sitting month and its projected months, with actuals and metrics."""
    from revplan.operators.scaling import scaled_training, scale_standard

    base = series.series_rows(ms)
    train = scaled_training(ms, series.INPUTS, "standard", before=year)
    fits = models.fit_on_scaled(train, series.INPUTS, "elastic_net", alpha, l1_ratio)
    med = training_medians(series.training_rows(ms, year), series.INPUTS)
    sc = scale_standard(ms, before=year).join(med, ["series_id", "feature"], "left")
    proj = forecast.project_features(ms, year, month).select("series_id", F.col("target_month").alias("month_num"), "feature", "value")
    sit = base.filter((F.col("year") == year) & (F.col("month_num") == month))
    sit_long = long_inputs(sit, series.INPUTS, ["series_id", "month_num"])
    rows = sit_long.withColumnRenamed("value", "v").unionByName(proj.withColumnRenamed("value", "v"))
    rows = rows.join(sc, ["series_id", "feature"]).withColumn("z", F.coalesce((F.coalesce("v", "median") - F.col("center")) / F.col("scale"), F.lit(0.0)))
    order = F.array_position(F.array(*[F.lit(c) for c in series.INPUTS]), F.col("feature"))
    zs = rows.groupBy("series_id", "month_num").agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), "z"))).alias("zs"))
    scored = zs.join(fits, "series_id").select(
        "series_id", "month_num",
        (F.col("intercept") + F.aggregate(F.zip_with("coefficients", F.transform("zs", lambda s: s["z"]), lambda c, v: c * v), F.lit(0.0), lambda a, v: a + v)).alias("predicted"),
    )
    act = base.filter(F.col("year") == year).select("series_id", "month_num", F.col("actual_revenue").alias("actual"))
    out = scored.join(act, ["series_id", "month_num"], "left")
    e = evaluate.errors("actual", "predicted")
    out = out.select("series_id", F.lit(year).alias("year"), F.lit(month).alias("sitting_month"), "month_num", "predicted", "actual", *[v.alias(k) for k, v in e.items()])
    metrics = evaluate.accuracy_metrics(out).select(
        "series_id", F.col("n").alias("n_scored_with_actual"), F.col("mape").alias("series_mape"), F.col("mae").alias("series_mae"), F.col("rmse").alias("series_rmse"), F.col("bias").alias("series_bias")
    )
    return out.join(metrics, "series_id", "left")


# --- published output ----------------------------------------------------------------------------------


def unit_year_ends(ms: DataFrame, reg: DataFrame, sitting: DataFrame) -> DataFrame:
    """Forecast of the whole year per sitting month and business unit, over all of the unit's series.

    A series adds its actuals before the sitting month and its recursive
    forecast from it; without a usable model it takes its run rate.  The
    margin combines the models' errors, or those of the run rate.
    """
    bundles = registry.scoring_bundles(reg)
    ye = forecast.year_end_from_path(forecast.forecast_recursive(ms, bundles, sitting=sitting, every_series=True), ms)
    ye = ye.join(run_rate_errors(ms).withColumnRenamed("segment", "identifier"), "series_id").join(bundles.select("series_id", F.col("metrics.rmse").alias("rmse")), "series_id", "left")
    return ye.groupBy("year", F.col("sitting_month").alias("month"), "identifier").agg(
        F.sum("year_end").alias("absolute_model_forecast"),
        (F.lit(Z95) * F.sqrt(F.sum(F.pow(F.coalesce("rmse", "run_rate_rmse"), 2) * F.col("n_steps")))).alias("margin_of_error"),
        F.to_json(F.struct(
            F.count(F.lit(1)).alias("n_series"), F.count("model_name").alias("n_models"), F.sum("ytd_actual").alias("ytd_actual"),
            F.sum("predicted_rest").alias("predicted_rest"),
        )).alias("feature_set"),
    )


def forecast_output(ledger_df: DataFrame, ms: DataFrame, reg: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Published yearly forecast per (vintage, business unit): analyst and model year-end, margin, delta, and as JSON what the unit's forecast is made of.

    The forecast of each series is a row of its own in ``recursive_forecast_publish``.

    Every vintage of the ledger is a sitting month for all series with a row in its year.
    """
    analyst = vintages.upsert_forecasts(ledger_df, root).select("year", "month", "identifier", F.col("analyst_forecast").alias("fpna_forecast"))
    vint = analyst.select("year", F.col("month").alias("m")).distinct()
    sitting = ms.select("series_id", "year").distinct().join(vint, "year").withColumnRenamed("year", "sit_year")
    out = analyst.join(unit_year_ends(ms, reg, sitting), ["year", "month", "identifier"], "left")
    return out.select(
        "year", "month", "identifier", "fpna_forecast", "absolute_model_forecast", "margin_of_error",
        (F.col("absolute_model_forecast") - F.col("fpna_forecast")).alias("delta_forecast"),
        "feature_set",
    )


# --- explanation report ---------------------------------------------------------------------------------


def explanation_report(reg: DataFrame, ms: DataFrame, samples: int = 5000) -> DataFrame:
    """One record per series model: metrics, top importances, attributions, local explanations and data profile."""
    bundles = registry.scoring_bundles(reg)
    contrib = explain.attribution_linear(ms, bundles)
    local = explain.local_surrogate(ms, bundles, samples=samples)
    return explain.forecast_briefing(reg, bundles, ms, series.target_profile(ms), contrib, local)


# --- monthly production run ---------------------------------------------------------------------------


def newest_ledger_file(landing_df: DataFrame, ledger_df: DataFrame, prefix: str = "monthly_data/") -> DataFrame:
    """The newest landed file that the ledger holds rows for, with its vintage (one row)."""
    files = landing.vintage_from_path(landing_df, prefix).filter(F.col("vintage_year").isNotNull())
    held = ledger_df.select(F.col("source_file").alias("path")).distinct()
    cand = landing.list_files(landing_df, prefix).join(held, "path", "left_semi").join(files, "path")
    return landing.latest_file(cand.select("path", "size_bytes", "modified_at"), prefix).join(files, "path")


def monthly_production_run(
    landing_df: DataFrame, ledger_df: DataFrame, ms: DataFrame, reg: DataFrame, config: DataFrame, tables_dir: str, gate: float = 50.0, prefix: str = "monthly_data/"
) -> DataFrame:
    """Newest file → quality gate → its stored feature row → recursive forecast from its vintage → stored and returned forecasts.

    Only the one-row choice of file and its score reach the driver; all data
    work stays in Spark.  A file scoring below ``gate`` stores and publishes
    nothing.  ``run_settings`` names the settings in force.
    """
    spark = ledger_df.sparkSession
    schema = (
        "year int, month int, identifier string, fpna_forecast double, absolute_model_forecast double, margin_of_error double, "
        "delta_forecast double, feature_set string, health_score double, may_run boolean, run_settings bigint"
    )
    pick = newest_ledger_file(landing_df, ledger_df, prefix).first()
    if not pick:
        return spark.createDataFrame([], schema)
    rows = vintages.file_rows(ledger_df.filter(F.col("source_file") == pick.path), prefix)
    score = quality.dq_health_score(ledger_df.filter(F.col("source_file") == pick.path), gate=gate, root=prefix).first()
    if not score.may_run:
        return spark.createDataFrame([], schema)
    vintages.FEATURES.apply(spark, tables_dir, rows, prefix)
    features_now = vintages.FEATURES.read(spark, tables_dir).filter((F.col("vintage_year") == pick.vintage_year) & (F.col("vintage_month") == pick.vintage_month))
    analyst = vintages.analyst_forecast_rows(rows, prefix).select("year", "month", "identifier", F.col("analyst_forecast").alias("fpna_forecast"))
    model = unit_year_ends(ms, reg, forecast.sitting_months(ms, pick.vintage_year, pick.vintage_month)).select("identifier", "absolute_model_forecast", "margin_of_error")
    fs = features_now.select(F.to_json(F.struct(*features_now.columns)).alias("feature_set"))
    settings = registry.current_run_settings(config).select(F.col("config_id").alias("run_settings"))
    out = analyst.join(model, "identifier", "left").join(F.broadcast(fs), F.lit(True)).join(F.broadcast(settings), F.lit(True), "left").select(
        "year", "month", "identifier", "fpna_forecast", "absolute_model_forecast", "margin_of_error",
        (F.col("absolute_model_forecast") - F.col("fpna_forecast")).alias("delta_forecast"),
        "feature_set", F.lit(score.health_score).alias("health_score"), F.lit(True).alias("may_run"), "run_settings",
    )
    snapshots.upsert(spark, f"{tables_dir}/model_forecasts", out, ["year", "month", "identifier"], part=["year", "month"])
    stored = snapshots.read_current(spark, f"{tables_dir}/model_forecasts")
    return stored.filter((F.col("year") == pick.vintage_year) & (F.col("month") == pick.vintage_month))
