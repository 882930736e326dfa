"""Ledger quality checks and exact quantiles on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revplan.functions.quantiles import exact_quantiles
from revplan.operators import quality
from revplan.sources.tables import MONTH_COLUMNS, read_table


def test_quantiles_equal_sorting_all_values(spark):
    rng = np.random.default_rng(4)
    groups = {
        1: rng.normal(0, 1e6, 501), 2: np.repeat(5.0, 40), 3: np.array([-1e300, -2.5, -2.5, 0.0, 1e-9, 7.0]), 4: np.array([3.0]),
        5: np.round(rng.lognormal(3, 2, 400), 0),
    }
    rows = [(g, float(v), None if i % 3 else float(-v)) for g, values in groups.items() for i, v in enumerate(values)]
    rows += [(1, None, float("nan")), (6, float("inf"), None)]
    table = spark.createDataFrame(rows, "g int, a double, b double").repartition(5)
    wanted = {"low": 0.25, "mid": 0.5, "high": 0.9, "most": 1.0}
    found = {(r.g, r.column_name): r for r in exact_quantiles(table, ["g"], ["a", "b"], wanted).collect()}
    assert len(found) == 2 * len(groups)
    for g, values in groups.items():
        for name, own in (("a", values), ("b", -values[::3])):
            assert [found[g, name][q] for q in wanted] == pytest.approx(np.quantile(own, list(wanted.values())), rel=1e-12)


def sound(spark, file="good"):
    """A file of ledger rows, made up for the test, in which no check finds anything."""
    amounts = [((F.col("id") * (7 + k)) % 101 + 1.5).cast("double").alias(c) for k, c in enumerate(MONTH_COLUMNS)]
    text = ["client_code", "project_code", "client_name", "business_unit", "market", "delivery_location", "country", "contract_type", "remarks"]
    category = F.element_at(F.array(*map(F.lit, ("Committed-Signed", "Committed-Unsigned", "Wtd. Pipeline"))), (F.col("id") % 3 + 1).cast("int"))
    return spark.range(30).select(
        "id", F.lit(f"monthly_data/2025/Jan/{file}.csv").alias("source_file"), F.lit("2025-02-01").cast("timestamp_ntz").alias("file_modified_at"),
        *[F.concat(F.lit("x"), F.col("id")).alias(c) for c in text], category.alias("revenue_category"),
        (F.col("id") % 50 + 2).cast("double").alias("probability_per"), *amounts, F.lit("USD").alias("currency"),
    )


def test_finding_the_sample_does_not_shuffle_the_ledger(spark):
    ledger = sound(spark).drop("id").crossJoin(spark.range(20_000).select())
    sample = quality.dq_sample(ledger)
    assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
    assert 1 <= sample.count() <= 5


def statuses(ledger):
    found = {}
    for r in quality.quality_report(ledger).collect():
        found.setdefault(r.source_file.split("/")[-1][:-4], {})[r.check] = r.status
    return found


put = lambda column, value, where="true": lambda t: t.withColumn(column, F.expr(f"if({where}, {value}, {column})"))
FAULTS = {
    "nulls": (put("market", "null", "id < 20"), "warn"),
    "zero_rows": (lambda t: t.withColumns({c: F.expr(f"if(id = 3, 0, {c})") for c in MONTH_COLUMNS}), "warn"),
    "category_share": (put("revenue_category", "'Risk'"), "warn"),
    "statistics": (put("forecast_may", "null", "id > 0"), "warn"),
    "sample": (lambda t: t.where("id < 4"), "warn"),
    "duplicates": (lambda t: t.union(t), "fail"),
    "row_range": (lambda t: t.where("id < 2"), "warn"),
    "negatives": (lambda t: t.withColumns({c: -F.col(c) for c in MONTH_COLUMNS[:3]}), "warn"),
    "infinities": (put("forecast_may", "double('-Infinity')", "id = 3"), "warn"),
    "probability_range": (put("probability_per", "101.0", "id = 3"), "warn"),
    "unknown_categories": (put("revenue_category", "'TBD'", "id = 3"), "warn"),
    "whitespace": (put("market", "' m'", "id = 3"), "warn"),
    "dead_columns": (put("forecast_may", "double('NaN')"), "fail"),
    "outliers": (put("forecast_may", "1e9", "id = 3"), "warn"),
    "constant_columns": (put("forecast_may", "4.0"), "warn"),
}


def test_each_check_finds_its_fault(spark):
    table = sound(spark)
    for name, (spoil, _) in FAULTS.items():
        table = table.union(spoil(sound(spark, name)))
    found = statuses(table.drop("id"))
    assert len(found["good"]) == 20 and set(found["good"].values()) == {"pass"}, found["good"]
    assert {name: found[name][name] for name in FAULTS} == {name: status for name, (_, status) in FAULTS.items()}


def test_untidy_columns_are_reported(spark):
    table = sound(spark).drop("id", "forecast_may").withColumnRenamed("forecast_jun", " Forecast_Jun ").withColumn("extra", F.lit(1))
    table = table.withColumn("probability_per", F.expr("if(client_code = 'x3', 'n/a', string(probability_per))"))
    found = statuses(table)["good"]
    faulty = {"required_columns": "fail", "dead_columns": "fail", "types": "fail", "column_names": "warn", "shape": "warn"}
    assert {c: s for c, s in found.items() if c in faulty} == faulty
    assert {(r.status, r.may_run) for r in quality.quality_report(table, gate=80.0).where("check = 'health_score'").collect()} == {("fail", False)}


def test_constant_columns_print_plain_decimals(spark, small_dir):
    ledger = read_table(spark, small_dir, "deal_ledger").limit(3)
    values = [1e7, -1.5e7, 123456789.12, 1e-5, -1.25e-7, -0.0, 123.5, 1e22]
    table = ledger.withColumns({c: F.lit(v) for c, v in zip(MONTH_COLUMNS, values)})
    found = {r.column_name: r.value for r in quality.dq_constant_columns(table.withColumn("source_file", F.lit("a"))).collect()}
    expected = ["10000000.0", "-15000000.0", "123456789.12", "0.00001", "-0.000000125", "0.0", "123.5", "1" + "0" * 22 + ".0"]
    assert [found[c] for c in MONTH_COLUMNS[: len(values)]] == expected


def test_quartiles_of_many_columns_run_as_compiled_code(spark):
    # The JVM only interprets methods of more than 8000 bytes of code.
    columns = ", ".join(f"{c} double" for c in quality.NUMERIC_COLUMNS)
    rows = spark.createDataFrame([("a", *[float(i * k) for k in range(13)]) for i in range(9)], f"source_file string, {columns}")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = exact_quantiles(rows, ["source_file"], quality.NUMERIC_COLUMNS, {"median": 0.5})
        stages = found._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
        assert {r.column_name: r.median for r in found.collect()} == {c: 4.0 * k for k, c in enumerate(quality.NUMERIC_COLUMNS)}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(sizes) <= 8000
