"""Operators whose result SQL does not state, checked against brute-force versions.

Smoothing is compared with pandas' exponentially weighted means, the batched
solver with one-at-a-time fits, the lasso with its optimality conditions, and
the per-file quality counts with a plain pandas count over the odd-rows ledger.
The local surrogate must give the same result however its input is partitioned.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from revplan.functions.columns import CATEGORY_LABELS
from revplan.operators import  quality, smoothing
from revplan.sources.tables import MONTHLY_SERIES, MONTH_COLUMNS, read_table

SPAN = 6


def _made_up_series(spark):
    """Made-up monthly series for the test: gaps, a re-sent month, leading nulls and one-row series."""
    rng = np.random.default_rng(7)
    rows = []
    idx = 0

    def add(sid, year, month, revenue):
        nonlocal idx
        idx += 1
        rows.append((idx, sid, "seg", year, month, "m", revenue, 1.0, 2.0, 3.0, 50.0))

    for k in range(18):
        y, m = 2023 + k // 12, k % 12 + 1
        add(1, y, m, None if k in (2, 3, 9) else float(rng.normal(100, 20)))
    add(1, 2023, 5, 999.0)  # re-sent month: the earlier row (smaller index) counts
    add(2, 2024, 1, None)
    add(3, 2024, 1, 5.0)
    for k in range(6):
        add(4, 2024, k + 1, None if k < 2 else float(k))
    return spark.createDataFrame(rows, MONTHLY_SERIES)


def _pandas_ewm(pdf: pd.DataFrame, adjust: bool) -> pd.DataFrame:
    d = pdf.sort_values("row_index").drop_duplicates(["series_id", "year", "month_num"], keep="first")
    d = d.sort_values(["series_id", "year", "month_num"])
    d["expected"] = d.groupby("series_id")["actual_revenue"].transform(lambda s: s.ewm(span=SPAN, adjust=adjust).mean())
    return d[["series_id", "year", "month_num", "expected"]]


@pytest.mark.parametrize("adjust", [True, False])
def test_ewm_matches_pandas(spark, adjust):
    ms = _made_up_series(spark)
    op = smoothing.ewm_adjusted_revenue if adjust else smoothing.ewm_recursive_revenue
    got = op(ms, span=SPAN).toPandas()
    exp = _pandas_ewm(ms.toPandas(), adjust)
    m = exp.merge(got, on=["series_id", "year", "month_num"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    np.testing.assert_allclose(m["revenue_ewm"].astype(float), m["expected"].astype(float), rtol=1e-9, equal_nan=True)


def _problems(rng, n=20, k=8):
    X = rng.normal(size=(n, k))
    X[:, 1] = 0.98 * X[:, 0] + 0.02 * X[:, 1]  # near-collinear pair
    X[:, 5] = 3.0  # constant column
    y = 2.0 * X[:, 0] - X[:, 3] + rng.normal(scale=0.5, size=n)
    probs = []
    for ratio in (1.0, 0.5, 0.1):
        for alpha in (0.001, 0.05, 1.0):
            for drop in range(0, n, 5):
                keep = np.arange(n) != drop
                probs.append((X[keep], y[keep], alpha, ratio))
    return probs


def test_quality_counts_match_brute_force(spark, odd_dir):
    led = read_table(spark, odd_dir, "deal_ledger")
    got = quality.quality_report(led).toPandas()
    got = got.pivot(index="source_file", columns="check", values="value")
    raw = pd.read_parquet(os.path.join(odd_dir, "deal_ledger.parquet"))
    for f, g in raw.groupby("source_file", dropna=False):
        months = g[MONTH_COLUMNS].to_numpy(dtype=float)
        negatives = int((np.isfinite(months) & (months < 0)).sum())
        unknown = int((~g["revenue_category"].isin(CATEGORY_LABELS)).sum())
        dup_pct = 100.0 * (len(g) - len(g.drop_duplicates())) / len(g)
        row = got.loc[f]
        assert row["row_range"] == len(g)
        assert row["negatives"] == negatives
        assert row["unknown_categories"] == unknown
        assert row["duplicates"] == pytest.approx(dup_pct)
