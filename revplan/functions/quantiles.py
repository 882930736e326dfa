"""Exact quantiles of groups of any size, by distributed selection.

The values of a group are first counted in coarse ranges, which leaves a small
table of counts.  It shows which range holds each wanted rank.  Only the values
in those ranges are then looked at, again as counts of distinct values.  No task
ever holds all values of a group.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.columns import is_finite
from revplan.session import written

#: Ranges for every factor of e: the largest value of a range is about five percent above its smallest.
FINENESS = 20


def coarse_range(value: F.Column) -> F.Column:
    """A number that never falls as the value rises, equal for values that lie close together."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * FINENESS)


def exact_quantiles(rows: DataFrame, keys, columns, wanted: dict[str, float]) -> DataFrame:
    """The keys, ``column_name`` and one column for each quantile in ``wanted`` (name to probability).

    Quantile p lies at position p·(n−1) of a column's n sorted values, between two
    of them by linear interpolation.  Only finite values count; a column without
    any has no row in its group.
    """
    keys = list(keys)
    group = [*keys, "column_name"]

    def pairs(table, *more):
        """The finite values of all columns as rows of (keys, column_name, v, r), with columns of ``more`` named after theirs."""
        # Conditions follow once the columns are rows: for all columns at once their code is too long to be compiled.
        each = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"), *[F.col(f"{c}__{m}").alias(m) for m in more]) for c in columns]
        return table.select(*keys, F.inline(F.array(*each))).where(is_finite("v")).withColumn("r", coarse_range(F.col("v")))

    before = Window.partitionBy(*group).orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = pairs(rows).groupBy(*group, "r").agg(F.count(F.lit(1)).alias("c")).withColumns(
        {"below": F.coalesce(F.sum("c").over(before), F.lit(0)), "n": F.sum("c").over(Window.partitionBy(*group))}
    )
    # Positions (from 0) of the sorted values on both sides of each quantile.
    place = {q: (F.col("n") - 1) * p for q, p in enumerate(wanted.values())}
    sides = [(q, side(x).cast("bigint"), x) for q, x in place.items() for side in (F.floor, F.ceil)]
    holds = [(at >= F.col("below")) & (at < F.col("below") + F.col("c")) for _, at, _ in sides]
    here = F.array(*[F.when(h, F.struct(F.lit(q).alias("q"), at.alias("at"), x.alias("exact"))) for h, (q, at, x) in zip(holds, sides)])
    # Written, so that its size is known: small tables are broadcast to the rows, and large ones are joined by key.
    ranges = ranges.where(functools.reduce(operator.or_, holds)).select(*group, "r", "below", F.array_compact(here).alias("sides"))
    hit = written(ranges, "quantile-ranges")
    watched = hit.groupBy(*keys).agg(*[F.collect_set(F.when(F.col("column_name") == c, F.col("r"))).alias(f"{c}__ranges") for c in columns])
    close = pairs(rows.select(*keys, *columns).join(written(watched, "watched-ranges"), keys), "ranges").where(F.array_contains("ranges", F.col("r")))
    upto = Window.partitionBy(*group, "r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    counts = close.groupBy(*group, "r", "v").agg(F.count(F.lit(1)).alias("c")).withColumn("to", F.sum("c").over(upto))
    found = counts.join(hit, [*group, "r"]).select(*group, "v", "c", (F.col("below") + F.col("to")).alias("to"), F.explode("sides").alias("s"))
    found = found.where((F.col("s.at") < F.col("to")) & (F.col("s.at") >= F.col("to") - F.col("c")))
    # A quantile that falls on a value meets it from both sides.
    whole = F.col("s.exact") == F.col("s.at")
    part = F.when(whole, F.col("v") / 2).otherwise(F.col("v") * (F.lit(1.0) - F.abs(F.col("s.exact") - F.col("s.at"))))
    return found.groupBy(*group).agg(*[F.sum(F.when(F.col("s.q") == q, part)).alias(name) for q, name in enumerate(wanted)])
