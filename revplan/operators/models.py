"""Per-series linear revenue models fitted on the executors.

Spark prepares everything in parallel (training rows, median fill, scaling),
then groups by series and hands each series' few dozen scaled rows to a small
numpy solver through ``applyInPandas``; only coefficients come back.  Fitted
state is always a DataFrame, one row per series (or per series and
candidate), and scoring is a Spark join plus an ``aggregate`` over the
coefficient arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import sys

from revplan.functions import linear
from revplan.operators.scaling import scaled_training
from revplan.operators.series import INPUTS, grouped_for_fits, series_rows, with_position
from revplan.session import ship_by_value

ship_by_value(sys.modules["revplan"])

# Ridge penalties searched by cross-validation: 50 values spaced evenly in log10 from 0.1 to 10^4.
RIDGE_ALPHAS = [10 ** (-1 + 5 * i / 49) for i in range(50)]
# Grid of the model search: ridge and lasso penalties, and elastic-net penalties and mixes.
SEARCH_ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
ENET_ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0]
ENET_RATIOS = [0.1, 0.3, 0.5, 0.7, 0.9]


def search_grid():
    """(family, alpha, l1_ratio) candidates in grid order: ridge, lasso, then elastic net."""
    grid = [("ridge", a, None) for a in SEARCH_ALPHAS] + [("lasso", a, None) for a in SEARCH_ALPHAS]
    grid += [("elastic_net", a, r) for a in ENET_ALPHAS for r in ENET_RATIOS]
    return grid


def expanding_folds(n: int, k: int):
    """(train_idx, test_idx) of k expanding folds over n ordered rows; empty when n < k+1."""
    h = n // (k + 1)
    if h == 0:
        return []
    out = []
    for f in range(1, k + 1):
        lo = n - (k - f + 1) * h
        hi = n - (k - f) * h
        out.append((np.arange(0, lo), np.arange(lo, hi)))
    return out


def loo_or_expanding(n: int, max_rows: int = 30, k: int = 5):
    """Leave-one-out folds of fewer than ``max_rows`` rows, else expanding ones; a single row leaves nothing to train on."""
    if n < 2:
        return []
    if n < max_rows:
        idx = np.arange(n)
        return [(idx[idx != i], np.array([i])) for i in range(n)]
    return expanding_folds(n, k)


def _matrix(pdf: pd.DataFrame, features):
    pdf = pdf.sort_values(["year", "month_num"])
    X = pdf[list(features)].to_numpy(dtype=float)
    y = pdf["actual_revenue"].to_numpy(dtype=float)
    return X, y


def _ridge_cv_group(features, alphas, k, min_rows):
    def run(key, pdf):
        X, y = _matrix(pdf, features)
        n = len(y)
        if n < min_rows:
            return pd.DataFrame(columns=["series_id", "alpha", "intercept", "coefficients", "train_rmse"])
        folds = expanding_folds(n, k)
        best_alpha, best_score = alphas[0], -np.inf
        for a in alphas:
            scores = []
            for tr, te in folds:
                c, b = linear.ridge_fit(X[tr], y[tr], a)
                scores.append(linear.r2_score(y[te], c + X[te] @ b))
            score = float(np.mean(scores)) if scores else 0.0
            if score > best_score:
                best_alpha, best_score = a, score
        c, b = linear.ridge_fit(X, y, best_alpha)
        rmse = float(np.sqrt(np.mean((y - (c + X @ b)) ** 2)))
        return pd.DataFrame({"series_id": [key[0]], "alpha": [best_alpha], "intercept": [c], "coefficients": [b.tolist()], "train_rmse": [rmse]})

    return run


def ridge_cv(ms: DataFrame, inputs=INPUTS, alphas=RIDGE_ALPHAS, k: int = 3, min_rows: int = 8) -> DataFrame:
    """Ridge per series with the penalty chosen by mean R² over k expanding folds (ties to the smaller)."""
    train = scaled_training(ms, inputs, "standard").select("series_id", "year", "month_num", "actual_revenue", *inputs)
    schema = "series_id bigint, alpha double, intercept double, coefficients array<double>, train_rmse double"
    return grouped_for_fits(train, "series_id").applyInPandas(_ridge_cv_group(list(inputs), list(alphas), k, min_rows), schema)


def fit_on_scaled(train: DataFrame, features, family: str, alpha: float, l1_ratio: float | None, min_rows: int = 2) -> DataFrame:
    """One fit per series at a fixed penalty on already scaled inputs."""
    feats = list(features)

    def run(key, pdf):
        X, y = _matrix(pdf, feats)
        if len(y) < min_rows:
            return pd.DataFrame(columns=["series_id", "intercept", "coefficients"])
        c, b = linear.fit(X, y, family, alpha, l1_ratio)
        return pd.DataFrame({"series_id": [key[0]], "intercept": [c], "coefficients": [b.tolist()]})

    schema = "series_id bigint, intercept double, coefficients array<double>"
    rows = train.select("series_id", "year", "month_num", "actual_revenue", *feats)
    return grouped_for_fits(rows, "series_id").applyInPandas(run, schema)


def elastic_net(ms: DataFrame, inputs=INPUTS, alpha: float = 0.1, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net per series at a fixed penalty on standardized inputs."""
    train = scaled_training(ms, inputs, "standard")
    return fit_on_scaled(train, inputs, "elastic_net", alpha, l1_ratio)


def search_blocks(grid):
    """Grid entries split by solver: closed-form ridge, and one batched coordinate descent for the rest.

    Each block is one task per series; the descent block solves every lasso and
    elastic-net candidate, full data and every fold, in one vectorized batch.
    """
    ridge = [(order, family, a, r) for order, (family, a, r) in enumerate(grid) if family == "ridge"]
    descent = [(order, family, a, r) for order, (family, a, r) in enumerate(grid) if family != "ridge"]
    return [block for block in (ridge, descent) if block]


def _mix(family, ratio):
    return 1.0 if family == "lasso" else (0.5 if ratio is None else ratio)


def _grid_fits(X, y, entries, folds):
    """Full-data fit of every entry and its fit on every fold, each fold fitted from scratch."""
    if all(family == "ridge" for _, family, _, _ in entries):
        exact = lambda rows, a: (*linear.ridge_fit(X[rows], y[rows], a), True)
        return [exact(slice(None), a) for _, _, a, _ in entries], [[exact(tr, a) for tr, _ in folds] for _, _, a, _ in entries]
    rows = [np.arange(len(y))] + [tr for tr, _ in folds]
    flat = linear.enet_fit_many([(X[r], y[r], a, _mix(f, ratio)) for _, f, a, ratio in entries for r in rows])
    m = len(rows)
    per_entry = [flat[i * m:(i + 1) * m] for i in range(len(entries))]
    return [fits[0] for fits in per_entry], [fits[1:] for fits in per_entry]


def _search_group(features, grid):
    blocks = search_blocks(grid)

    def run(key, pdf):
        entries = blocks[int(key[1])]
        X, y = _matrix(pdf, features)
        folds = loo_or_expanding(len(y))
        full, fold_fits = _grid_fits(X, y, entries, folds)
        rows = []
        for (order, family, a, ratio), (c, b, reached), fits in zip(entries, full, fold_fits):
            maes = [float(np.mean(np.abs(y[te] - (cf + X[te] @ bf)))) for (_, te), (cf, bf, _) in zip(folds, fits)]
            pred = c + X @ b
            err = y - pred
            nz = y != 0
            mape = float(np.mean(np.abs(err[nz] / y[nz])) * 100) if nz.any() else None
            rows.append(
                {
                    "series_id": key[0], "grid_order": order, "family": family, "alpha": a, "l1_ratio": ratio,
                    "n_folds": len(folds), "cv_mae": float(np.mean(maes)) if maes else None,
                    "train_mae": float(np.mean(np.abs(err))), "train_rmse": float(np.sqrt(np.mean(err**2))),
                    "train_mape": mape, "train_r2": linear.r2_score(y, pred),
                    "intercept": c, "coefficients": b.tolist(), "converged": reached and all(f[2] for f in fits),
                }
            )
        return pd.DataFrame(rows)

    return run


def with_search_blocks(train: DataFrame, grid) -> DataFrame:
    """One copy of each training row per grid block, so a series' blocks are fitted in separate tasks.

    The copies are bounded by the fixed grid (a handful of blocks), never by
    the data; grouping on (series, block) then spreads one series' search over
    several tasks instead of serializing it in one.
    """
    return train.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(len(search_blocks(grid)) - 1))))


SEARCH_SCHEMA = (
    "series_id bigint, grid_order int, family string, alpha double, l1_ratio double, n_folds int, cv_mae double, "
    "train_mae double, train_rmse double, train_mape double, train_r2 double, intercept double, coefficients array<double>, converged boolean"
)


def model_search(ms: DataFrame, inputs=INPUTS, train: DataFrame | None = None) -> DataFrame:
    """Leaderboard of ridge, lasso and elastic-net candidates per series under leave-one-out validation.

    Inputs are robust-scaled.  Lowest mean fold MAE wins within each family and
    overall, ties going to the earlier grid entry.  ``converged`` says whether
    all fits of a candidate reached the solver's tolerance; those that didn't rank last.
    A series with a single training row can't be validated: it has no ``cv_mae``, and
    every candidate predicts that row's revenue.
    """
    from pyspark.sql import Window

    if train is None:
        train = scaled_training(ms, inputs, "robust")
    train = train.select("series_id", "year", "month_num", "actual_revenue", *inputs)
    grid = search_grid()
    board = grouped_for_fits(with_search_blocks(train, grid), "series_id", "_block").applyInPandas(_search_group(list(inputs), grid), SEARCH_SCHEMA)
    fam = Window.partitionBy("series_id", "family").orderBy(F.desc("converged"), F.col("cv_mae").asc_nulls_last(), "grid_order")
    allw = Window.partitionBy("series_id").orderBy(F.desc("converged"), F.col("cv_mae").asc_nulls_last(), "grid_order")
    board = board.withColumns({"family_rank": F.row_number().over(fam), "overall_rank": F.row_number().over(allw)})
    return board.withColumns({"is_family_best": F.col("family_rank") == 1, "is_winner": F.col("overall_rank") == 1})


def registry_feature_values(ms: DataFrame) -> DataFrame:
    """Deduplicated rows with every value a registry bundle can name, as a name → value map."""
    from revplan.functions.windows import series_window

    df = with_position(series_rows(ms))
    w = series_window()
    rem = (F.lit(13) - F.col("month_num")).cast("double")
    ly = F.lag("actual_revenue", 1).over(_month_window())
    ly_exact = F.first("actual_revenue").over(_calendar_window().rangeBetween(-12, -12))
    values = {
        "committed_sign_revenue": F.col("committed_sign_revenue"),
        "committed_unsig_revenue": F.col("committed_unsig_revenue"),
        "wtd_pipeline_revenue": F.col("wtd_pipeline_revenue"),
        "avg_prob_pct": F.col("avg_prob_pct"),
        "remaining_months": rem,
        "quarter": (F.floor((F.col("month_num") - 1) / 3) + 1).cast("double"),
        "revenue_lag_1": F.lag("actual_revenue", 1).over(w),
        "revenue_lag_2": F.lag("actual_revenue", 2).over(w),
        "revenue_lag_3": F.lag("actual_revenue", 3).over(w),
        "signed_per_month": F.col("committed_sign_revenue") / rem,
        "ly_same_month_revenue": ly_exact,
        "revenue_3mo_avg": F.avg("actual_revenue").over(w.rowsBetween(-3, -1)),
    }
    del ly
    pairs = [x for name, v in values.items() for x in (F.lit(name), v.cast("double"))]
    return df.withColumn("t", F.col("year") * 12 + F.col("month_num")).withColumn("values", F.create_map(*pairs))


def _month_window():
    from pyspark.sql import Window

    return Window.partitionBy("series_id", "month_num").orderBy("year")


def _calendar_window():
    from pyspark.sql import Window

    return Window.partitionBy("series_id").orderBy(F.col("year") * 12 + F.col("month_num"))


def score_expr(values: str = "values") -> F.Column:
    """intercept + Σ coef·(value or median − center)/scale over the bundle's features (scale 0 read as 1)."""
    def term(acc, i):
        v = F.coalesce(F.try_element_at(F.col(values), F.element_at("features", i)), F.element_at("medians", i))
        sc = F.element_at("scales", i)
        sc = F.when(sc == 0, F.lit(1.0)).otherwise(sc)
        return acc + F.element_at("coefficients", i) * (v - F.element_at("centers", i)) / sc

    return F.col("intercept") + F.aggregate(F.sequence(F.lit(1), F.size("features")), F.lit(0.0), term)


def predict(ms: DataFrame, bundles: DataFrame, year: int = 2026) -> DataFrame:
    """Score each series' rows of ``year`` with its latest valid registry bundle."""
    rows = registry_feature_values(ms).filter(F.col("year") == year)
    b = bundles.select("model_name", "series_id", "version", "intercept", "features", "coefficients", "medians", "centers", "scales")
    scored = rows.join(b, "series_id")
    return scored.select("model_name", "series_id", "year", "month_num", "version", score_expr().alias("predicted"))
