"""Ledger files of several formats and layouts in one folder, made up for the test."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from revplan.sources.landed_ledger import _type_rank, file_layout_changes, read_landed_files
from revplan.sources.tables import MONTH_COLUMNS, MissingColumnError


def _file(root, name: str, probability: str, header=str, leave_out: str = "") -> None:
    """A CSV file with one line whose amounts are 1 to 12."""
    values = {"client_code": name, "revenue_category": "-", "probability_per": probability, **{c: str(k + 1) for k, c in enumerate(MONTH_COLUMNS)}}
    values.pop(leave_out, None)
    path = os.path.join(root, name)
    with open(path, "w") as f:
        f.write(",".join(map(header, values)) + "\n" + ",".join(values.values()) + "\n")
    day = 86_400 * int(name[0])
    os.utime(path, (day, day))


def test_reads_by_suffix_and_name(spark, tmp_path):
    _file(tmp_path, "1.csv", "0.5")
    _file(tmp_path, "2.CSV", '""', str.upper)
    row = {"Revenue_Category": ["-"], "client_code": ["3.parquet"], "probability_per": [1], **{c: [float("nan")] for c in MONTH_COLUMNS}}
    pd.DataFrame(row).to_parquet(tmp_path / "3.parquet")
    (tmp_path / "readme.txt").write_text("not a ledger")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_landed_files(spark, str(tmp_path)).collect()
    _file(tmp_path, "2.CSV", "", str.upper)
    got = {r.client_code: r for r in read_landed_files(spark, str(tmp_path)).collect()}
    assert {k: (r.format, r.probability_per) for k, r in got.items()} == {"1.csv": ("csv", 0.5), "2.CSV": ("csv", None), "3.parquet": ("parquet", 1.0)}
    assert got["2.CSV"].forecast_dec == 12.0 and got["1.csv"].source_file.endswith("1.csv")


def test_fails_on_a_file_without_an_amount(spark, tmp_path):
    _file(tmp_path, "1.csv", "0.5")
    _file(tmp_path, "2.csv", "0.5", leave_out="forecast_may")
    with pytest.raises(MissingColumnError, match="forecast_may"):
        read_landed_files(spark, str(tmp_path))


def test_no_files(spark, tmp_path):
    (tmp_path / "readme.txt").write_text("not a ledger")
    assert read_landed_files(spark, str(tmp_path)).count() == file_layout_changes(spark, str(tmp_path)).count() == 0


def test_layout_changes(spark, tmp_path):
    for name, value in {"1.csv": "5.0", "2.csv": "1e3", "3.csv": "0.5", "4.csv": "5%", "5.csv": "", "6.csv": "5d", "7.csv": "-inf"}.items():
        _file(tmp_path, name, value)
    _file(tmp_path, "8.csv", "NaN", lambda c: c.title() if c == "forecast_may" else c)
    got = file_layout_changes(spark, str(tmp_path)).collect()
    types = sorted((r.source_file[-5:], r.previous_file[-5:], r.previous_type, r.type) for r in got if r.column_name == "probability_per")
    assert types == [
        ("3.csv", "2.csv", "integer", "decimal"), ("4.csv", "3.csv", "decimal", "text"), ("5.csv", "4.csv", "text", "empty"),
        ("6.csv", "5.csv", "empty", "text"), ("7.csv", "6.csv", "text", "decimal"),
    ]
    assert [(r.previous_name, r.name) for r in got if r.column_name == "forecast_may"] == [("forecast_may", "Forecast_May")]


def test_each_text_is_parsed_once(spark):
    texts = spark.range(9).selectExpr("string(id) as c")
    assert texts.select(_type_rank("c").alias("rank"))._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
