"""Read a landing folder of ledger files in several formats and layouts as one table.

Every file's header is read on its own, several at a time.  Files of equal
layout are then read together, so the number of scans is the number of layouts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revplan.sources.landing import file_suffix, scan_landing
from revplan.sources.ledger_csv import NUMBERS, match_headers, read_text_rows
from revplan.sources.tables import DEAL_LEDGER, conform

READERS = {"csv": read_text_rows, "parquet": lambda spark, paths: spark.read.parquet(*paths)}


def landed_layouts(spark: SparkSession, root: str, formats=("csv", "parquet")) -> list[tuple[str, dict[str, str], DataFrame]]:
    """(format, ledger column → header, rows) of each layout among the files below ``root``.

    Rows have the ledger's column names; a file's name and time stand in for
    ``source_file`` and ``file_modified_at`` where it lacks these.  Suffixes are
    compared without case; files with others are left out.  Fails on a file
    without one of the required columns.
    """
    files = scan_landing(spark, root).select("path", file_suffix().alias("format")).filter(F.col("format").isin(*formats)).orderBy("path").collect()

    def layout(file):
        path = f"{root.rstrip('/')}/{file.path}"
        return (file.format, tuple(READERS[file.format](spark, [path]).columns)), path

    layouts: dict[tuple, list[str]] = {}
    with ThreadPoolExecutor(8) as pool:
        for found, path in pool.map(layout, files):
            layouts.setdefault(found, []).append(path)
    out = []
    for (kind, names), paths in layouts.items():
        headers = match_headers(names)
        own = {"source_file": F.col("_metadata.file_path"), "file_modified_at": F.col("_metadata.file_modification_time")}
        columns = {f.name: F.col(f"`{headers[f.name]}`") if f.name in headers else own.get(f.name, F.lit(None)) for f in DEAL_LEDGER.fields}
        out.append((kind, headers, READERS[kind](spark, paths).select(*[c.alias(name) for name, c in columns.items()])))
    return out


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """All ledger files below ``root`` as one table of the declared types, with the ``format`` that each row came from.

    A text that isn't a number in a number column fails the read;
    ``load_ledger_csv`` sets such rows aside instead.
    """
    tables = [conform(rows, DEAL_LEDGER, "deal_ledger").withColumn("format", F.lit(kind)) for kind, _, rows in landed_layouts(spark, root)]
    if not tables:
        return spark.createDataFrame([], DEAL_LEDGER).withColumn("format", F.lit(None).cast("string"))
    return reduce(DataFrame.unionByName, tables)


#: Types from narrow to wide: a column has the widest that one of its values needs.
TYPES = ["empty", "integer", "decimal", "text"]


def _type_rank(c: str) -> F.Column:
    """Place in ``TYPES`` of the narrowest type that holds a text."""
    number = F.when(~F.col(c).rlike("(?i)[0-9.][df]\\s*$|x"), F.col(c).try_cast("double"))
    # The number stands here once, since every further use in a condition would parse the text again.
    return F.when(F.col(c).isNull(), 0).otherwise(F.coalesce(F.lit(2) - (number % 1 == 0).cast("int"), F.lit(3)))


def file_layout_changes(spark: SparkSession, root: str) -> DataFrame:
    """Number columns whose header or type of values differs from the CSV file delivered before.

    Files follow one another by their latest ``file_modified_at``, ties by name.
    """
    def profile(headers, rows):
        columns = [F.struct(F.lit(c).alias("column_name"), F.lit(headers[c]).alias("name"), F.max(_type_rank(c)).alias("rank")) for c in NUMBERS]
        landed = F.max(F.col("file_modified_at").cast("timestamp_ntz")).alias("landed_at")
        return rows.groupBy("source_file").agg(landed, F.array(*columns).alias("columns"))

    files = [profile(headers, rows) for _, headers, rows in landed_layouts(spark, root, ("csv",))]
    if not files:
        return spark.createDataFrame([], "source_file string, column_name string, previous_file string, previous_name string, name string, previous_type string, type string")
    columns = reduce(DataFrame.unionByName, files).select("source_file", "landed_at", F.inline("columns"))
    columns = columns.withColumn("type", F.element_at(F.array(*map(F.lit, TYPES)), F.col("rank") + 1))
    before = Window.partitionBy("column_name").orderBy("landed_at", "source_file")
    columns = columns.withColumns({f"previous_{new}": F.lag(c).over(before) for new, c in (("file", "source_file"), ("name", "name"), ("type", "type"))})
    changed = (F.col("name") != F.col("previous_name")) | (F.col("type") != F.col("previous_type"))
    return columns.filter(changed).select("source_file", "column_name", "previous_file", "previous_name", "name", "previous_type", "type")
