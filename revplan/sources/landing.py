"""The landing area: listing, latest-file resolution, vintage parsing and reader choice.

A listing is a DataFrame of (path, size_bytes, modified_at).  ``scan_landing``
builds one from a real folder with Spark's ``binaryFile`` source without
reading file contents; the other operators take any listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revplan.functions.columns import path_vintage

DEFAULT_PREFIX = "monthly_data/"


def scan_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` (any depth) as (path relative to root, size_bytes, modified_at)."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^.*?" + _quote(base.split("://")[-1].lstrip("/")), "")
    return df.select(
        rel.alias("path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").cast(T.TimestampNTZType()).alias("modified_at"),
    )


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def list_files(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Files whose path starts with ``prefix`` (case-sensitive, any depth), clutter included."""
    return landing.filter(F.col("path").startswith(prefix)).select("path", "size_bytes", "modified_at")


def latest_file(landing: DataFrame, prefix: str = DEFAULT_PREFIX, path: str | None = None) -> DataFrame:
    """The file a run should process: newest under the prefix (ties to the greater path), or ``path``."""
    if path is not None:
        wanted = landing.sparkSession.createDataFrame([(path,)], "path string")
        return wanted.join(landing.select("path", "modified_at"), "path", "left")
    under = list_files(landing, prefix)
    best = under.groupBy().agg(F.max(F.struct("modified_at", "path")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(F.col("b.path").alias("path"), F.col("b.modified_at").alias("modified_at"))


def vintage_from_path(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Vintage year and month read from ``<prefix><yyyy>/<Mon...>/`` for every file under the prefix."""
    vy, vm = path_vintage("path", prefix)
    return list_files(landing, prefix).select("path", vy, vm)


def file_suffix(path="path") -> F.Column:
    """Lower-cased text after the last '.' of the file name; null when the name has none."""
    name = F.substring_index(F.col(path), "/", -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def reader_format(landing: DataFrame) -> DataFrame:
    """Reader per file from its suffix: csv, parquet or excel; anything else is read as CSV."""
    sfx = file_suffix()
    fmt = (
        F.when(sfx == "parquet", F.lit("parquet"))
        .when(sfx.isin("xlsx", "xls"), F.lit("excel"))
        .otherwise(F.lit("csv"))
    )
    return landing.select("path", sfx.alias("suffix"), fmt.alias("format"))
