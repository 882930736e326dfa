"""Forecasts on small series made up for the tests, against figures worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from revplan.operators import forecast, series
from revplan.plans import production
from revplan.sources.tables import MODEL_CONFIG, MODEL_REGISTRY, MONTHLY_SERIES, read_table


def series_table(spark, rows):
    """Rows of (series, year, month, actual, signed, unsigned, pipeline)."""
    full = [(i, s, "Unit", y, m, "x", a, sg, un, pi, 50.0) for i, (s, y, m, a, sg, un, pi) in enumerate(rows)]
    return spark.createDataFrame(full, MONTHLY_SERIES)


def months(series, first, last, amount=lambda i: 100.0 + 7 * (i % 5)):
    """One row per month from first to last (year, month), with amounts that shrink through the year."""
    out = []
    for i, t in enumerate(range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])):
        y, m = t // 12, t % 12 + 1
        out.append((series, y, m, amount(i), 60.0 * (13 - m) + i, 20.0 * (13 - m), 30.0 * (13 - m)))
    return out


@pytest.fixture(scope="module")
def mixed(spark):
    """A long series (1), a short one (2) and one that starts in the forecast year (3)."""
    rows = months(1, (2022, 1), (2026, 6)) + months(2, (2024, 10), (2026, 6)) + months(3, (2026, 2), (2026, 6))
    return series_table(spark, rows).cache()


def model(series, features, coefficients, intercept):
    n = len(features)
    return (
        f"model_{series}", 1, series, "r", dt.datetime(2025, 1, 1), "ridge", 1.0, None, intercept, features, coefficients,
        [0.0] * n, [0.0] * n, [1.0] * n, (1.0, 2.0, 3.0, 0.5), 2024, None, "READY",
    )


def test_recursive_forecast_by_hand(spark):
    ms = series_table(spark, [(1, 2026, 8, 50.0, 0.0, 0.0, 0.0), (1, 2026, 9, 70.0, 0.0, 0.0, 0.0), (1, 2026, 10, None, 300.0, 60.0, 40.0)])
    reg = spark.createDataFrame([model(1, ["revenue_lag_1", "committed_sign_revenue"], [0.5, 0.1], 10.0)], MODEL_REGISTRY)
    got = [r.predicted for r in forecast.forecast_recursive(ms, reg, 2026, 10).orderBy("target_month").collect()]
    last, signed, total, expected = 70.0, 300.0, 400.0, []
    for _ in range(3):
        p = 10 + 0.5 * last + 0.1 * signed
        expected.append(p)
        # The signed share grows by 3.5 percent, the middle of the default trend band, up to 95 percent.
        share = min(0.95, signed / total * 1.035)
        total = max(0.0, total - 0.9 * p)
        last, signed = p, total * share
    assert got == pytest.approx(expected)


def test_every_series_is_forecast(spark, mixed):
    reg = spark.createDataFrame([model(1, ["revenue_lag_1"], [1.0], 0.0)], MODEL_REGISTRY)
    direct = production.forecast_direct(mixed, 2026).groupBy("series_id").agg(F.first("method"), F.count("predicted")).collect()
    assert {r[0]: r[1] for r in direct} == {1: "model", 2: "model", 3: "run_rate"} and all(r[2] for r in direct)
    config = spark.createDataFrame([(1, "ridge", 2024, 2025, "actual_revenue", "standard", "none", None, dt.datetime(2025, 1, 1))], MODEL_CONFIG)
    trained = {r.series_id: r.algorithm for r in production.train_models(mixed, config).collect()}
    assert trained == {1: "ridge", 2: "run_rate", 3: "run_rate"}
    unit = production.unit_year_ends(mixed, reg, forecast.sitting_months(mixed, 2026, 3)).first()
    assert {k: json.loads(unit.feature_set)[k] for k in ("n_series", "n_models")} == {"n_series": 3, "n_models": 1}
    published = production.recursive_forecast_publish(mixed, reg, 2026, 3).collect()
    assert {r.identifier for r in published} == {"model_1", "run_rate_2", "run_rate_3"} and all(r.margin_of_error is not None for r in published)
    assert unit.absolute_model_forecast == pytest.approx(sum(r.absolute_model_forecast for r in published))


def test_backtest_ignores_its_own_and_later_months(spark):
    rows = months(1, (2023, 1), (2025, 12), lambda i: 100.0 + 13 * (i % 7))
    changed = [(s, y, m, 1e6 if (y, m) == (2025, 6) else a, *rest) for s, y, m, a, *rest in rows]
    before, after = (
        {(r.sitting_month, r.target_month): r.predicted for r in production.model_search_backtest(series_table(spark, x)).collect()} for x in (rows, changed)
    )
    early = [k for k in before if k[0] <= 6]
    assert len(before) == 78 and [before[k] for k in early] == pytest.approx([after[k] for k in early])


def test_search_with_a_single_training_month(spark):
    ms = series_table(spark, months(1, (2023, 1), (2025, 3)) + months(2, (2024, 12), (2025, 3), lambda i: 100.0 + i))
    got = [r for r in production.model_search_backtest(ms).collect() if r.series_id == 2]
    assert len(got) == 12 + 11 + 10 and [r.predicted for r in got] == pytest.approx([100.0] * len(got))


def test_fits_of_small_groups_are_spread_over_tasks(spark):
    rows = spark.range(40).withColumnRenamed("id", "series_id")
    task = lambda pdf: pd.DataFrame({"task": [TaskContext.get().partitionId()]})
    assert series.grouped_for_fits(rows, "series_id").applyInPandas(task, "task int").distinct().count() > 4


def test_customers_with_any_history(spark):
    rows = months(1, (2024, 1), (2025, 7)) + months(2, (2025, 5), (2025, 7)) + months(3, (2024, 1), (2025, 6))
    got = {r.series_id: r for r in forecast.customer_year_end_forecast(series_table(spark, rows)).collect()}
    assert {k: (r.method, r.n_train) for k, r in got.items()} == {1: ("model", 18), 2: ("run_rate", 2), 3: ("inactive", 18)}
    assert got[2].predicted_rest == pytest.approx(60 * 6 + 2 + 20 * 6 + 30 * 6)
    assert got[2].ytd_actual == pytest.approx(207.0) and got[3].predicted_rest == 0
    train = [(a, (s + u + p) / (13 - m)) for _, y, m, a, s, u, p in months(1, (2024, 1), (2025, 6))]
    my, mx = (sum(v) / 18 for v in zip(*train))
    slope = sum((a - my) * (x - mx) for a, x in train) / sum((x - mx) ** 2 for _, x in train) * 18 / 28
    assert got[1].predicted_rest == pytest.approx(6 * (my + slope * (110 + 18 / 6 - mx)))


def test_core_features_roll_forward(spark):
    ms = series_table(spark, [(1, 2024, 12, 90.0, 1.0, 1.0, 1.0), (1, 2025, 1, 100.0, 1.0, 1.0, 1.0), (1, 2025, 3, None, 500.0, None, 500.0)])
    got = forecast.roll_forward_core_features(ms).orderBy("month_num").collect()
    history, total, ratio = [90.0, 100.0], 1000.0, 0.5
    for r, t in zip(got, range(3, 13), strict=True):
        lags = [*history[::-1], None, None][:3]
        known = [v for v in lags if v is not None]
        predicted = (history[-1] + total / (13 - t)) / 2
        assert (r.month_num, r.revenue_lag_1, r.revenue_lag_2, r.revenue_lag_3) == (t, *[v and pytest.approx(v) for v in lags])
        assert [r.revenue_3mo_avg, r.ytd_revenue, r.total_rem, r.committed_ratio, r.predicted] == pytest.approx(
            [sum(known) / len(known), sum(history[1:]), total, ratio, predicted]
        )
        history.append(predicted)
        total, ratio = max(0.0, total - 0.9 * predicted), min(0.95, ratio * 1.035)


def test_coherent_forecast_adds_up_and_ignores_the_future(spark, small_dir):
    ms = read_table(spark, small_dir, "monthly_series")
    got = forecast.coherent_forecast(ms).toPandas()
    assert got.predicted.notna().all()
    levels = {level: rows for level, rows in got.groupby("level")}
    series, segments, company = (levels[k] for k in ("series", "segment", "company"))
    by_segment = segments.set_index(["segment", "month_num"]).predicted
    assert series.groupby(["segment", "month_num"]).predicted.sum().to_dict() == pytest.approx(by_segment.to_dict())
    assert segments.groupby("month_num").predicted.sum().to_dict() == pytest.approx(company.set_index("month_num").predicted.to_dict())
    known = series.groupby("series_id").filter(lambda rows: rows.actual.notna().sum() == 6)
    assert abs(known.predicted.sum() / known.actual.sum() - 1) < 0.25

    later = (F.col("year") > 2025) | ((F.col("year") == 2025) & (F.col("month_num") >= 7))
    changed = ms.withColumn("actual_revenue", F.when(later, F.lit(1e12)).otherwise(F.col("actual_revenue"))).filter("year <= 2025")
    again = forecast.coherent_forecast(changed).toPandas()
    keys = ["level", "segment", "series_id", "month_num"]
    sides = [rows.fillna({"segment": "", "series_id": 0}).set_index(keys).predicted.to_dict() for rows in (got, again)]
    assert sides[0] == pytest.approx(sides[1])
