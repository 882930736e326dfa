"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is
written to the shared folder and read again as the next stage's documents.  All
stages but the last return the columns of ``documents``.  Null and empty texts
pass the filters and take one end-of-document token in the packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm import decontaminate, packing, personal_data, quality, shingle_join
from revplan.llm.texts import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't resemble the labelled good ones."""
    return quality.accepted_documents(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return shingle_join.distinct_documents(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters again."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens; TOKENIZER_DIR names the folder of the vocabulary."""
    return packing.pack(packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("similar documents", keep_distinct_documents),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
