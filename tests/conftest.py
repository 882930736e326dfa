"""Shared fixtures: one local Spark session and the folders of the stored test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("revplan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str, sql: str, tables=("deal_ledger", "closed_actuals", "monthly_series")) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table registered as a view under its name."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def assert_same_rows(spark_df, expected: pd.DataFrame, key, rtol: float = 1e-9):
    """Same key set and equal values column by column (floats to ``rtol``, nulls equal nulls)."""
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (got.columns, expected.columns)
    got = got.sort_values(list(key)).reset_index(drop=True)
    exp = expected[got.columns].sort_values(list(key)).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            pd.testing.assert_series_equal(a.astype(float), b.astype(float), check_names=False, rtol=rtol, atol=1e-6)
        else:
            assert list(a.astype(object).where(a.notna(), None)) == list(b.astype(object).where(b.notna(), None)), c
