"""Stored vintage tables, month ranges and training years, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revplan.operators import quality, series, vintages
from revplan.plans import production
from revplan.sources.tables import read_table
from revplan.streaming import ingest


def test_a_file_counts_whole_at_its_latest_time(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "deal_ledger")
    name = ledger.where("source_file like '%/2024/%'").groupBy("source_file").count().orderBy(F.desc("count")).first().source_file
    file = ledger.where(F.col("source_file") == name)
    one_time = file.withColumn("file_modified_at", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"))
    # The same file with a stray later time on its first client's rows.
    client = file.agg(F.min("client_code")).first()[0]
    stray = F.when(F.col("client_code") == client, F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("file_modified_at"))
    columns = ["vintage_year", "vintage_month", "signed", "unsigned", "pipeline", "actuals_ytd"]
    plain, mixed = (vintages.upsert_features(x).select(columns).collect() for x in (one_time, one_time.withColumn("file_modified_at", stray)))
    assert len(plain) == len(mixed) == 1
    assert list(plain[0]) == pytest.approx(list(mixed[0]))


def test_history_is_what_was_booked_when_the_file_landed(spark, odd_dir):
    ledger, closed = read_table(spark, odd_dir, "deal_ledger"), read_table(spark, odd_dir, "closed_actuals")
    landed = dt.datetime(2025, 6, 3)
    ledger = ledger.where("source_file like '%/2025/Jun/%' and source_file not like '%v2%'").withColumn("file_modified_at", F.lit(landed).cast("timestamp_ntz"))
    posting = lambda i, year, month, amount, day: (i, "C1", "unit", year, month, amount, "ledger", day)
    rows = [posting(1, 2025, 5, 10.0, landed), posting(1, 2025, 5, 10.0, landed), posting(2, 2025, 5, 5.0, dt.datetime(2025, 6, 4)),
            posting(3, 2025, 4, 7.0, dt.datetime(2025, 5, 2)), posting(4, 2024, 5, 3.0, dt.datetime(2024, 6, 2)), posting(5, 2023, 1, 2.0, dt.datetime(2023, 2, 2)),
            posting(6, 2025, 6, 99.0, dt.datetime(2025, 6, 1))]
    booked = spark.createDataFrame(rows, closed.schema)
    r = production.vintage_features(ledger, booked).first()
    assert (r.lm1, r.lm2, r.lm3, r.ly1cm, r.ytd_closed, r.ly1, r.ly2, r.delta_1) == (10.0, 7.0, None, None, 17.0, 3.0, 2.0, 3.0)


def test_training_reaches_the_year_before(spark, small_dir):
    ms = read_table(spark, small_dir, "monthly_series")
    assert series.training_rows(ms, 2026).agg(F.max("year")).first()[0] == 2025


def test_ingest_stops_restarts_and_replays(spark, odd_dir, tmp_path):
    ledger = read_table(spark, odd_dir, "deal_ledger").filter("source_file like '%/2024/%' or source_file like '%/2025/%'")
    landing, tables = str(tmp_path / "ledger"), str(tmp_path / "tables")
    names = ["quality", "vintage_clients", "vintage_features", "published_forecasts"]

    def land(year):
        ledger.filter(F.col("source_file").contains(f"/{year}/")).coalesce(1).write.mode("append").parquet(landing)

    def stored():
        return {n: sorted(map(repr, ingest.stored_table(spark, tables, n).collect())) for n in names}

    def run(checkpoint="one"):
        ingest.run_ingest(spark, ingest.table_stream(spark, landing), tables, str(tmp_path / checkpoint), gate=None, root="monthly_data/")

    land(2025)
    run()
    land(2024)  # older files that land after newer ones
    run()
    got = stored()
    whole = vintages.ingest_vintages(ledger)
    rows = ingest.stored_table(spark, tables, "vintage_clients").select(whole.columns)
    rounded = lambda df: df.withColumns({c: F.round(c, 2) for c in ("signed", "unsigned", "pipeline")})
    assert rows.count() == whole.count() and rounded(rows).exceptAll(rounded(whole)).count() == 0
    run()  # nothing new
    assert stored() == got
    run("two")  # a new checkpoint reads every file again
    assert {n: len(r) for n, r in stored().items()} == {n: len(r) for n, r in got.items()}
    assert rounded(ingest.stored_table(spark, tables, "vintage_clients").select(whole.columns)).exceptAll(rounded(whole)).count() == 0


def test_vintage_is_not_worked_out_inside_the_aggregation(spark, small_dir):
    months = vintages.file_rows(read_table(spark, small_dir, "deal_ledger")).select("vintage_month")
    plan = months._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert steps and not any("split(" in line for line in steps)


def test_gate_holds_files_back_but_keeps_their_scores(spark, odd_dir, tmp_path):
    ledger = read_table(spark, odd_dir, "deal_ledger")
    scores = {r.source_file: r.health_score for r in quality.dq_health_score(ledger).collect()}
    gate = sorted(scores.values())[len(scores) // 2]
    ingest.apply_batch(spark, ledger, str(tmp_path), gate, "monthly_data/")
    assert {r.source_file: r.health_score for r in ingest.stored_table(spark, str(tmp_path), "quality").collect()} == pytest.approx(scores)
    passed = vintages.ingest_vintages(ledger.filter(F.col("source_file").isin([f for f, score in scores.items() if score >= gate])))
    assert min(scores.values()) < gate and passed.count() > 0
    rounded = lambda df: df.select("client_code", "vintage_year", "vintage_month", "source_file", *[F.round(c, 2) for c in ("signed", "unsigned", "pipeline")])
    got = rounded(ingest.stored_table(spark, str(tmp_path), "vintage_clients"))
    assert got.exceptAll(rounded(passed)).count() == rounded(passed).exceptAll(got).count() == 0
