"""Load ledger CSV files with untidy headers, and set rows with unreadable numbers aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revplan.functions.columns import finite, nz
from revplan.sources.tables import DEAL_LEDGER, MONTH_COLUMNS, MissingColumnError, conform

NUMBERS = ["probability_per", *MONTH_COLUMNS]
REQUIRED = ["revenue_category", *NUMBERS]


def match_headers(names) -> dict[str, str]:
    """Ledger column → header name, ignoring case and outer white space; fails on missing and repeated columns."""
    found: dict[str, str] = {}
    for name in names:
        column = name.strip().lower()
        if column in found:
            raise ValueError(f"headers {found[column]!r} and {name!r} both name {column}")
        found[column] = name
    missing = [c for c in REQUIRED if c not in found]
    if missing:
        raise MissingColumnError(f"ledger file: no column for {missing}")
    return {f.name: found[f.name] for f in DEAL_LEDGER.fields if f.name in found}


def read_text_rows(spark: SparkSession, path) -> DataFrame:
    """All fields as text under their own header names; quoted fields may hold line breaks.

    Files read together must have the same header line.
    """
    return (
        spark.read.option("header", True).option("enforceSchema", False).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("maxCharsPerColumn", -1)
        # Fields without any text are null; with the default null value, quoted empty text would be null as well.
        .option("nullValue", "\u0000").csv(path)
    )


def load_ledger_csv(spark: SparkSession, path, tables_dir: str) -> DataFrame:
    """Load CSV files into typed tables under ``tables_dir`` and count each file's rows.

    Writes ``ledger`` (typed rows), ``rejected`` (rows with a text that isn't a
    number in a number column, as they were read, and the columns at fault),
    ``unreadable_values`` (their count per file and column), ``renamed_headers``
    and ``first_rows`` (five of each file).  An empty number is null; NaN and
    infinities are numbers.  A file's name and time come from the files
    themselves where no column holds them.
    """
    raw = read_text_rows(spark, path)
    headers = match_headers(raw.columns)
    own = {"source_file": F.col("_metadata.file_path"), "file_modified_at": F.col("_metadata.file_modification_time").cast("string")}
    fields = {f.name: F.col(f"`{headers[f.name]}`") if f.name in headers else own.get(f.name, F.lit(None).cast("string")) for f in DEAL_LEDGER.fields}
    text = raw.select(*[c.alias(name) for name, c in fields.items()])
    faults = F.array_compact(F.array(*[F.when((F.trim(c) != "") & F.col(c).try_cast("double").isNull(), F.lit(c)) for c in NUMBERS]))
    text = text.withColumn("faults", faults)

    good = text.filter(F.size("faults") == 0).withColumns({c: F.col(c).try_cast("double") for c in NUMBERS})
    conform(good, DEAL_LEDGER, "deal_ledger").write.parquet(f"{tables_dir}/ledger")
    text.filter(F.size("faults") > 0).write.parquet(f"{tables_dir}/rejected")
    ledger = spark.read.parquet(f"{tables_dir}/ledger")
    rejected = spark.read.parquet(f"{tables_dir}/rejected")

    renamed = [(name, header) for name, header in headers.items() if name != header]
    spark.createDataFrame(renamed, "column_name string, header string").write.parquet(f"{tables_dir}/renamed_headers")
    rejected.select("source_file", F.explode("faults").alias("column_name")).groupBy("source_file", "column_name").count().write.parquet(
        f"{tables_dir}/unreadable_values"
    )
    in_file = Window.partitionBy("source_file").orderBy("place")
    first = text.withColumn("place", F.monotonically_increasing_id()).withColumn("place", F.row_number().over(in_file)).filter("place <= 5")
    first.write.parquet(f"{tables_dir}/first_rows")

    loaded = ledger.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded"), F.sum(sum(nz(finite(c)) for c in MONTH_COLUMNS)).alias("total"))
    bad = rejected.groupBy("source_file").agg(F.count(F.lit(1)).alias("bad"))
    n_loaded, n_bad = F.coalesce("loaded", F.lit(0)), F.coalesce("bad", F.lit(0))
    return loaded.join(bad, "source_file", "full").select(
        "source_file", (n_loaded + n_bad).alias("rows_read"), n_loaded.alias("rows_loaded"), n_bad.alias("rows_quarantined"), nz("total").alias("loaded_total")
    )
