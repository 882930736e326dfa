"""Closed monthly actuals from finance postings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.functions.columns import div, finite, month_index, nz

KEYS = ["client_code", "business_unit", "fiscal_year", "fiscal_month"]


def closed_actuals_monthly(postings: DataFrame, as_of: datetime | None = None, late_days: int = 30) -> DataFrame:
    """Booked revenue per client, business unit and month as known at ``as_of``.

    A posting counts once per ``posting_id``; reversal pairs net out in the sum.
    ``late_postings`` counts postings booked more than ``late_days`` after the
    month's last day.
    """
    df = postings if as_of is None else postings.filter(F.col("posted_at") <= F.lit(as_of))
    df = df.dropDuplicates(["posting_id"])
    month_end = F.last_day(F.make_date("fiscal_year", "fiscal_month", F.lit(1)))
    late = F.col("posted_at") > F.date_add(month_end, late_days).cast("timestamp_ntz")
    return df.groupBy(*KEYS).agg(
        F.sum("amount").alias("actual"),
        F.count("posting_id").alias("n_postings"),
        F.count_if(late).alias("late_postings"),
        F.max("posted_at").alias("last_posted_at"),
    )


def flash_actuals(postings: DataFrame, as_of: datetime = datetime(2026, 10, 5)) -> DataFrame:
    """What the last twelve months' revenue will come to once late postings are in, per business unit.

    In older months a certain share of the unit's revenue had been posted as long
    after the month's end as ``as_of`` lies after the open month's.  The amount
    booked so far is divided by that share.  A unit without older months has no
    estimate.
    """
    known = postings.filter(F.col("posted_at") <= F.lit(as_of)).dropDuplicates(["posting_id"]).withColumn("amount", finite("amount"))
    now = as_of.year * 12 + as_of.month
    age = F.lit(now) - month_index("fiscal_year", "fiscal_month")
    month_end = F.add_months(F.make_date("fiscal_year", "fiscal_month", F.lit(1)), 1).cast("timestamp_ntz")
    known = known.select("business_unit", "amount", age.alias("age"), (F.col("posted_at") - month_end).alias("delay"))

    def month(back: int) -> F.Column:
        year, before = divmod(now - back - 1, 12)
        own = F.col("age") == back
        waited = as_of - datetime(year + (before + 1) // 12, (before + 1) % 12 + 1, 1)
        usual = F.sum(F.when((F.col("age") > 12) & (F.col("delay") <= F.lit(timedelta(seconds=waited.total_seconds()))), F.col("amount")))
        return F.struct(
            F.lit(year).alias("fiscal_year"), F.lit(before + 1).alias("fiscal_month"), F.count_if(own).alias("n"),
            nz(F.sum(F.when(own, F.col("amount")))).alias("booked"), usual.alias("usual"),
        )

    units = known.groupBy("business_unit").agg(
        F.array(*[month(back) for back in range(1, 13)]).alias("months"), F.sum(F.when(F.col("age") > 12, F.col("amount"))).alias("all")
    )
    rows = units.select("business_unit", "all", F.inline("months")).filter("n > 0").withColumn("usual_share", div("usual", "all"))
    rows = rows.withColumn("estimated", div("booked", "usual_share"))
    return rows.select(
        "business_unit", "fiscal_year", "fiscal_month", "booked", "usual_share", "estimated", (F.col("estimated") - F.col("booked")).alias("still_to_come")
    )


# Reference SQL (DuckDB dialect) for ``closed_actuals_monthly`` with no cut-off.
CLOSED_MONTHLY_ACTUALS_SQL = """
WITH postings AS (SELECT * FROM closed_actuals QUALIFY ROW_NUMBER() OVER (PARTITION BY posting_id) = 1)
SELECT client_code, business_unit, fiscal_year, fiscal_month,
       SUM(amount) AS actual,
       COUNT(DISTINCT posting_id) AS n_postings,
       COUNT(*) FILTER (WHERE posted_at > CAST(last_day(make_date(fiscal_year, fiscal_month, 1)) + INTERVAL 30 DAY AS TIMESTAMP)) AS late_postings,
       MAX(posted_at) AS last_posted_at
FROM postings
GROUP BY client_code, business_unit, fiscal_year, fiscal_month
"""

# The same for ``flash_actuals`` as of 5 October 2026.
FLASH_ACTUALS_SQL = """
WITH postings AS (
  SELECT business_unit, fiscal_year, fiscal_month, CASE WHEN isfinite(amount) THEN amount END AS amount,
         make_date(fiscal_year, fiscal_month, 1) + INTERVAL 1 MONTH AS month_end, epoch_us(posted_at) - epoch_us(month_end) AS delay
  FROM (SELECT * FROM closed_actuals WHERE posted_at <= TIMESTAMP '2026-10-05' QUALIFY ROW_NUMBER() OVER (PARTITION BY posting_id) = 1)),
open_months AS (
  SELECT business_unit, fiscal_year, fiscal_month, epoch_us(TIMESTAMP '2026-10-05') - epoch_us(month_end) AS waited, COALESCE(SUM(amount), 0) AS booked
  FROM postings WHERE month_end > DATE '2025-10-01' AND month_end <= DATE '2026-10-01' GROUP BY ALL),
shares AS (
  SELECT o.business_unit, o.fiscal_year, o.fiscal_month, SUM(amount) FILTER (WHERE delay <= waited) / NULLIF(SUM(amount), 0) AS usual_share
  FROM open_months o JOIN postings p ON p.business_unit = o.business_unit AND p.month_end <= DATE '2025-10-01' GROUP BY ALL)
SELECT business_unit, fiscal_year, fiscal_month, booked, usual_share, booked / NULLIF(usual_share, 0) AS estimated, estimated - booked AS still_to_come
FROM open_months LEFT JOIN shares USING (business_unit, fiscal_year, fiscal_month)
"""
