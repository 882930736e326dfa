"""Connected components of a link table, by joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.llm.texts import written


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has integer columns ``a`` and ``b``, in any order and direction;
    nulls and self-links are ignored.  Returns (id, component_id) for ids that
    have a link and aren't the smallest of their component.  Links are rewired
    to ever smaller neighbours (large star, then small star) until nothing
    changes, which takes a number of passes logarithmic in the longest path.
    """
    now = written(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a <> b").distinct(), "links"
    )
    seal = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seal or not mark[0]:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        seal = mark
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.expr("if(v = m, u, v)").alias("u"), F.col("m").alias("v"))
        now = written(small.where("u <> v").distinct(), "links")
