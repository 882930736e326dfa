"""Declared schemas of the input tables and readers that enforce them.

Schemas are declared, never inferred: a reader fails when a declared column is
missing instead of silently producing nulls, and casts every column to its
declared type so downstream expressions see stable types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_COLUMNS = [
    "forecast_jan", "forecast_feb", "forecast_mar", "forecast_apr", "forecast_may", "forecast_jun",
    "forecast_jul", "forecast_aug", "forecast_sep", "forecast_oct", "forecast_nov", "forecast_dec",
]

LEDGER_TEXT_COLUMNS = [
    "client_code", "project_code", "client_name", "business_unit", "market",
    "delivery_location", "country", "contract_type", "revenue_category", "currency",
]

DEAL_LEDGER = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("file_modified_at", T.TimestampNTZType(), False),
        T.StructField("client_code", T.StringType(), False),
        T.StructField("project_code", T.StringType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("delivery_location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("revenue_category", T.StringType()),
        T.StructField("probability_per", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MONTH_COLUMNS]
    + [T.StructField("currency", T.StringType()), T.StructField("remarks", T.StringType())]
)

CLOSED_ACTUALS = T.StructType(
    [
        T.StructField("posting_id", T.LongType(), False),
        T.StructField("client_code", T.StringType(), False),
        T.StructField("business_unit", T.StringType(), False),
        T.StructField("fiscal_year", T.IntegerType(), False),
        T.StructField("fiscal_month", T.IntegerType(), False),
        T.StructField("amount", T.DoubleType()),
        T.StructField("posting_source", T.StringType(), False),
        T.StructField("posted_at", T.TimestampNTZType(), False),
    ]
)

MONTHLY_SERIES = T.StructType(
    [
        T.StructField("row_index", T.LongType(), False),
        T.StructField("series_id", T.LongType(), False),
        T.StructField("segment", T.StringType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month_num", T.IntegerType(), False),
        T.StructField("month", T.StringType(), False),
        T.StructField("actual_revenue", T.DoubleType()),
        T.StructField("committed_sign_revenue", T.DoubleType()),
        T.StructField("committed_unsig_revenue", T.DoubleType()),
        T.StructField("wtd_pipeline_revenue", T.DoubleType()),
        T.StructField("avg_prob_pct", T.DoubleType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("series_id", T.LongType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("algorithm", T.StringType(), False),
        T.StructField("alpha", T.DoubleType(), False),
        T.StructField("l1_ratio", T.DoubleType()),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("features", T.ArrayType(T.StringType()), False),
        T.StructField("coefficients", T.ArrayType(T.DoubleType()), False),
        T.StructField("medians", T.ArrayType(T.DoubleType()), False),
        T.StructField("centers", T.ArrayType(T.DoubleType()), False),
        T.StructField("scales", T.ArrayType(T.DoubleType()), False),
        T.StructField(
            "metrics",
            T.StructType([T.StructField(n, T.DoubleType()) for n in ("mae", "rmse", "mape", "r2")]),
            False,
        ),
        T.StructField("trained_year", T.IntegerType(), False),
        T.StructField("test_year", T.IntegerType()),
        T.StructField("status", T.StringType(), False),
    ]
)

MODEL_CONFIG = T.StructType(
    [
        T.StructField("config_id", T.LongType(), False),
        T.StructField("model_family", T.StringType(), False),
        T.StructField("trained_year", T.IntegerType(), False),
        T.StructField("test_year", T.IntegerType()),
        T.StructField("target_col", T.StringType(), False),
        T.StructField("scaling_method", T.StringType(), False),
        T.StructField("feature_selection", T.StringType(), False),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampNTZType(), False),
    ]
)

SCHEMAS = {
    "deal_ledger": DEAL_LEDGER,
    "closed_actuals": CLOSED_ACTUALS,
    "monthly_series": MONTHLY_SERIES,
    "customer_series": MONTHLY_SERIES,
    "model_registry": MODEL_REGISTRY,
    "model_config": MODEL_CONFIG,
    "landing_files": LANDING_FILES,
}


class MissingColumnError(ValueError):
    """A declared column is absent from the stored table."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order and types; fail on a missing one."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing declared column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` conformed to its declared schema."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return conform(df, SCHEMAS[name], name)


def read_ledger_csv(spark: SparkSession, paths, root: str | None = None) -> DataFrame:
    """Read ledger CSV files with the declared schema.

    ``source_file`` and ``file_modified_at`` come from the file metadata, so a
    CSV needs only the business columns.  ``root`` is stripped from the front
    of the path, which keeps ``source_file`` relative to the landing area.
    """
    business = T.StructType([f for f in DEAL_LEDGER.fields if f.name not in ("source_file", "file_modified_at")])
    df = spark.read.schema(business).option("header", True).option("mode", "PERMISSIVE").csv(paths)
    path = F.col("_metadata.file_path")
    if root:
        path = F.regexp_replace(path, "^.*?" + _regex_quote(root.rstrip("/") + "/"), "")
    df = df.select(
        path.alias("source_file"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("file_modified_at"),
        *business.fieldNames(),
    )
    return conform(df, DEAL_LEDGER, "deal_ledger")


def read_monthly_csv(spark: SparkSession, paths) -> DataFrame:
    """Read a monthly-series CSV extract whose first column is a throwaway index."""
    df = spark.read.schema(MONTHLY_SERIES).option("header", True).csv(paths)
    return conform(df, MONTHLY_SERIES, "monthly_series")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)
