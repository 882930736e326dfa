"""Compare the members of groups of any size, in pairs of bounded blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deal each group of two or more members into blocks of about ``size`` and list all pairs of its blocks.

    Returns the columns of ``members`` with ``task``, equal for the members of
    two blocks that meet, and ``side``: 0 and 1 for members to be compared
    across, null for a block that is compared within itself.
    """
    counts = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    dealt = (
        members.join(counts, group)
        .withColumn("_blocks", F.ceil(F.col("_n") / size).cast("int"))
        .withColumn("_own", F.pmod(F.xxhash64(member, F.lit(1)), "_blocks").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(F.col("_own") == F.col("_other"), None).otherwise((F.col("_own") > F.col("_other")).cast("int"))
    return dealt.select(*members.columns, F.xxhash64(group, low, high).alias("task"), side.alias("side"))


def tasks(batches, column: str = "task"):
    """The rows of each task as one record batch, from batches sorted by ``column``."""
    waiting: list = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.asarray(batch.column(batch.schema.get_field_index(column)))
        edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
        if waiting and waiting[-1][0] != key[0]:
            yield pa.concat_batches([b for _, b in waiting])
            waiting = []
        for a, b in zip(edges[:-1], edges[1:]):
            waiting.append((key[a], batch.slice(a, b - a)))
            if b < len(key):
                yield pa.concat_batches([b for _, b in waiting])
                waiting = []
    if waiting:
        yield pa.concat_batches([b for _, b in waiting])


def roots(links: np.ndarray) -> np.ndarray:
    """The smallest index connected with each index, for a symmetric matrix of links."""
    root = np.arange(len(links))
    while True:
        least = np.minimum(root, np.where(links, root[None, :], len(links)).min(axis=1, initial=len(links)))
        least = np.minimum(least, least[least])
        if (least == root).all():
            return root
        root = least
