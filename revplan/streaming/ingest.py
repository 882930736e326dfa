"""Ingest ledger files as they land and keep the stored vintage tables current.

Landed CSV files, or a ledger table in Parquet, are read as a file stream with
the declared ledger schema.  Each micro-batch (one or more newly landed files) is

1. checked: each file's health score is kept in ``<tables>/quality``;
2. gated: files scoring below ``gate`` are held back (optional);
3. transformed into per-file client rows, the vintage feature row and the
   analysts' forecasts per business unit;
4. merged into the stored tables by update-or-insert, where for each key the
   row of the latest-landed file wins (ties: greater file name).

The stream's checkpoint records which files were processed, so a restart
neither loses nor repeats a file, and because the merge keeps the latest row
per key, replaying a file leaves the tables unchanged.  A corrected file must
land under a new name; the file source skips names it has seen.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revplan.operators import quality, vintages
from revplan.operators.ledger import VINTAGE
from revplan.sources import snapshots
from revplan.sources.tables import DEAL_LEDGER, conform

BUSINESS = T.StructType([f for f in DEAL_LEDGER.fields if f.name not in ("source_file", "file_modified_at")])


def ledger_stream(spark: SparkSession, landing_root: str, pattern: str = "*.csv", max_files: int | None = None) -> DataFrame:
    """Streaming DataFrame of ledger rows with source_file relative to the landing root."""
    reader = (
        spark.readStream.schema(BUSINESS)
        .option("header", True)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.csv(landing_root)
    local = re.sub("^file:/*(?=/)", "", landing_root)
    root = (local if "://" in local else os.path.abspath(local)).rstrip("/") + "/"
    rel = F.regexp_replace(F.regexp_replace(F.col("_metadata.file_path"), "^file:/*(?=/)", ""), "^" + _quote(root), "")
    df = df.select(
        rel.alias("source_file"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("file_modified_at"),
        *BUSINESS.fieldNames(),
    )
    return df


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming DataFrame over a Parquet file or folder of ledger rows, which name their source file and its time.

    All rows of a source file must arrive together, so files aren't split into several triggers.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    # A single file can be streamed only by a pattern, which this is with its braces.
    stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{folder}/{{{name}}}")
    return conform(stream, DEAL_LEDGER, "deal_ledger")


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def apply_batch(spark: SparkSession, batch: DataFrame, tables_dir: str, gate: float | None = 50.0, root: str = "") -> None:
    """Check, gate, transform and merge one batch of landed files into the stored tables."""
    # A stream plans without adaptive execution; the work on a batch is ordinary and fares better with it.
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    batch = conform(batch, DEAL_LEDGER, "deal_ledger")
    # Both the check for repeated rows and the tables need the distinct rows.
    distinct = vintages.file_rows(batch, root).select(vintages.TABLE_COLUMNS).persist()
    try:
        scores = quality.dq_health_score(batch, root=root, distinct=distinct)
        snapshots.upsert(spark, f"{tables_dir}/quality", scores, ["source_file"], part=VINTAGE)
        rows = distinct
        if gate is not None:
            scores = snapshots.read_current(spark, f"{tables_dir}/quality")
            rows = quality.gate_files(distinct, scores.withColumn("may_run", F.col("health_score") >= gate))
        for table in vintages.TABLES:
            table.apply(spark, tables_dir, rows, root)
    finally:
        distinct.unpersist()


def run_ingest(spark: SparkSession, stream: DataFrame, tables_dir: str, checkpoint: str | None = None, gate: float | None = 50.0, root: str = ""):
    """Process every file landed since the last run (``availableNow``) and stop.

    ``root`` is the prefix that precedes the ``<year>/<Mon>/`` folders in the
    relative file name (empty when the landing root is the vintage tree
    itself).  The checkpoint defaults to a folder beside the tables.
    """
    q = (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_batch(spark, df, tables_dir, gate, root))
        .option("checkpointLocation", checkpoint or f"{tables_dir}/_ingest_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    return snapshots.read_current(spark, f"{tables_dir}/{name}")
