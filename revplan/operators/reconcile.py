"""Compare the planning ledger with what came later: actuals, bookings, re-deliveries and newer vintages.

All comparisons start from sums per key and vintage, which Spark aggregates on
each partition first, so a client with a large share of the rows is a small
group after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.columns import SIGNED, UNSIGNED, finite, nz
from revplan.functions.windows import with_rank
from revplan.operators.evaluate import accuracy_metrics
from revplan.operators.ledger import KEPT_ROWS_SQL, VINTAGE, client_vintage_totals, kept_revenue_rows, with_vintage
from revplan.sources.tables import MONTH_COLUMNS


def _with_latest_vintage(totals: DataFrame, key: str) -> DataFrame:
    """Add the month totals of the key's latest vintage of the same year."""
    latest = F.max_by(F.struct("vintage_month", "months"), "vintage_month").over(Window.partitionBy(key, "vintage_year"))
    return totals.withColumn("latest", latest)


def analyst_accuracy_by_lead(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Error of the analysts' monthly forecasts per business unit and number of months ahead.

    A month's actual is its amount in the unit's latest vintage of the year, if
    that is later than the month; other months aren't judged.
    """
    kept = kept_revenue_rows(ledger, root).filter(F.col("business_unit").isNotNull())
    units = _with_latest_vintage(client_vintage_totals(kept, ["business_unit"]).select("business_unit", *VINTAGE, "months"), "business_unit")
    units = units.filter(F.col("latest.vintage_month") > F.col("vintage_month"))
    cases = units.withColumn("t", F.explode(F.sequence("vintage_month", F.col("latest.vintage_month") - 1))).select(
        "business_unit",
        (F.col("t") - F.col("vintage_month")).cast("int").alias("lead"),
        F.element_at("months", F.col("t")).alias("predicted"),
        F.element_at("latest.months", F.col("t")).alias("actual"),
    )
    return accuracy_metrics(cases, ["business_unit", "lead"]).select("business_unit", "lead", "n", "mae", "mape", "bias")


def vintage_forecast_drift(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """How each client's whole-year amount moved since its previous vintage of the year, largest revisions first."""
    clients = kept_revenue_rows(ledger, root).groupBy("client_code", *VINTAGE).agg(
        F.sum(sum(nz(c) for c in MONTH_COLUMNS)).alias("year_end")
    )
    w = Window.partitionBy("client_code", "vintage_year").orderBy("vintage_month")
    change = F.col("year_end") - F.col("previous_year_end")
    moved = clients.withColumns(
        {"previous_month": F.lag("vintage_month").over(w), "previous_year_end": F.lag("year_end").over(w)}
    ).filter(F.col("previous_month").isNotNull())
    moved = moved.withColumns({"change": change, "change_pct": F.try_divide(100.0 * change, F.col("previous_year_end"))})
    ranked = with_rank(moved, "revision_rank", F.round(F.abs("change"), 2).desc(), F.asc("client_code"), *[F.asc(c) for c in VINTAGE])
    return ranked.select(
        "revision_rank", "client_code", *VINTAGE, "previous_month", "previous_year_end", "year_end", "change", "change_pct"
    ).orderBy("revision_rank")


def reconcile_actuals(ledger: DataFrame, postings: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Each client's committed revenue per closed month in the ledger beside what finance booked.

    The ledger's figure comes from the client's latest vintage of the year.  A
    month that stands on one side only is kept, with null on the other.
    """
    kept = kept_revenue_rows(ledger, root).filter(F.col("category").isin(SIGNED, UNSIGNED))
    totals = client_vintage_totals(kept).groupBy("client_code", F.col("vintage_year").alias("year")).agg(
        F.max_by(F.struct("vintage_month", "months"), "vintage_month").alias("latest")
    )
    planned = totals.select("client_code", "year", F.col("latest.vintage_month").alias("m"), F.posexplode("latest.months"))
    planned = planned.filter(F.col("pos") + 1 < F.col("m")).select(
        "client_code", "year", (F.col("pos") + 1).alias("month_num"), F.col("col").alias("ledger_actual")
    )
    booked = postings.dropDuplicates(["posting_id"]).groupBy(
        "client_code", F.col("fiscal_year").alias("year"), F.col("fiscal_month").alias("month_num")
    ).agg(F.sum(finite("amount")).alias("booked_actual"))
    both = planned.join(booked, ["client_code", "year", "month_num"], "full")
    return both.withColumn("difference", F.col("booked_actual") - F.col("ledger_actual"))


def resend_changes(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """What the last re-delivery of a vintage changed: each client's distinct lines and money before and after."""
    rows = with_vintage(ledger, root).filter(F.col("vintage_year").isNotNull())
    landed = rows.groupBy(*VINTAGE, "source_file").agg(F.max("file_modified_at").alias("landed_at"))
    order = Window.partitionBy(*VINTAGE).orderBy(F.desc("landed_at"), F.desc("source_file"))
    landed = landed.withColumns(
        {"age": F.row_number().over(order), "files": F.count(F.lit(1)).over(Window.partitionBy(*VINTAGE))}
    ).filter("age <= 2 and files >= 2")
    line = [c for c in rows.columns if c not in ("source_file", "file_modified_at")]
    lines = rows.join(landed.select("source_file", "age"), "source_file").groupBy(*line).agg(
        F.bool_or(F.col("age") == 2).alias("before"), F.bool_or(F.col("age") == 1).alias("after")
    )
    amount = sum(nz(finite(c)) for c in MONTH_COLUMNS)

    def total(side):
        return F.sum(F.when(F.col(side), amount).otherwise(0.0))

    return lines.groupBy(*VINTAGE, "client_code").agg(
        F.count_if("before").alias("lines_before"),
        F.count_if("after").alias("lines_after"),
        F.count_if(F.col("before") & ~F.col("after")).alias("lines_removed"),
        F.count_if(F.col("after") & ~F.col("before")).alias("lines_added"),
        total("before").alias("total_before"),
        total("after").alias("total_after"),
    ).withColumn("change", F.col("total_after") - F.col("total_before"))


def year_end_bridge(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Why each business unit's year-end amount changed since the year's vintage before.

    Clients with lines in one of both vintages only were won or lost.  The others'
    changes are split by month: restated before the earlier vintage, closed from
    there to the later one, reforecast from it on.  The parts add up to
    ``closing - opening``.
    """
    months = Window.partitionBy("vintage_year").orderBy("vintage_month")
    vintages = with_vintage(ledger, root).filter(F.col("vintage_year").isNotNull()).select(*VINTAGE).distinct().withColumns(
        {"before": F.lag("vintage_month").over(months), "after": F.lead("vintage_month").over(months)}
    )
    totals = client_vintage_totals(kept_revenue_rows(ledger, root), ["business_unit", "client_code"]).join(vintages, VINTAGE)
    # A vintage's amounts close its own bridge and open the next one.
    bridges = F.array(
        F.struct(F.col("vintage_month").alias("m"), F.col("before").alias("p"), F.col("months").alias("now"), F.lit(None).alias("then")),
        F.struct(F.col("after").alias("m"), F.col("vintage_month").alias("p"), F.lit(None).alias("now"), F.col("months").alias("then")),
    )
    sides = totals.select("business_unit", "client_code", F.col("vintage_year").alias("year"), F.inline(bridges)).filter("m is not null and p is not null")
    clients = sides.groupBy("year", "m", "p", "business_unit", "client_code").agg(F.max("now").alias("now"), F.max("then").alias("then"))

    def total(amounts):
        return F.aggregate(amounts, F.lit(0.0), lambda a, v: a + v)

    def change(first, length):
        moved = F.zip_with("now", "then", lambda a, b: a - b)
        return F.sum(F.when(F.col("now").isNotNull() & F.col("then").isNotNull(), total(F.slice(moved, first, length))))

    parts = {
        "opening": F.sum(total("then")),
        "won": F.sum(F.when(F.col("then").isNull(), total("now"))),
        "lost": F.sum(F.when(F.col("now").isNull(), -total("then"))),
        "restated": change(F.lit(1), F.col("p") - 1),
        "closed": change(F.col("p"), F.col("m") - F.col("p")),
        "reforecast": change(F.col("m"), 13 - F.col("m")),
        "closing": F.sum(total("now")),
    }
    return clients.groupBy("year", F.col("m").alias("vintage_month"), F.col("p").alias("previous_month"), "business_unit").agg(
        *[nz(part).alias(name) for name, part in parts.items()]
    )


# Reference SQL (DuckDB dialect) over the raw tables.

_AMOUNTS = " + ".join(f"CASE WHEN isfinite({c}) THEN {c} ELSE 0 END" for c in MONTH_COLUMNS)

ANALYST_ACCURACY_BY_LEAD_SQL = KEPT_ROWS_SQL + """,
sums AS (SELECT business_unit, vintage_year, vintage_month, month_num, SUM(amount) AS amount
         FROM long WHERE business_unit IS NOT NULL GROUP BY ALL),
latest AS (SELECT business_unit, vintage_year, MAX(vintage_month) AS last_month FROM sums GROUP BY ALL),
cases AS (
  SELECT f.business_unit, f.month_num - f.vintage_month AS lead, f.amount AS forecast, a.amount AS actual
  FROM sums f JOIN latest l USING (business_unit, vintage_year)
  JOIN sums a ON a.business_unit = f.business_unit AND a.vintage_year = f.vintage_year
             AND a.vintage_month = l.last_month AND a.month_num = f.month_num
  WHERE f.month_num >= f.vintage_month AND f.month_num < l.last_month)
SELECT business_unit, CAST(lead AS INTEGER) AS lead, COUNT(*) AS n, AVG(abs(actual - forecast)) AS mae,
       AVG(100 * abs(actual - forecast) / abs(actual)) FILTER (WHERE actual <> 0) AS mape,
       AVG(100 * (actual - forecast) / actual) FILTER (WHERE actual <> 0) AS bias
FROM cases GROUP BY ALL
"""

VINTAGE_FORECAST_DRIFT_SQL = KEPT_ROWS_SQL + """,
clients AS (SELECT client_code, vintage_year, vintage_month, SUM(amount) AS year_end FROM long GROUP BY ALL),
moved AS (
  SELECT *, LAG(vintage_month) OVER w AS previous_month, LAG(year_end) OVER w AS previous_year_end
  FROM clients WINDOW w AS (PARTITION BY client_code, vintage_year ORDER BY vintage_month))
SELECT ROW_NUMBER() OVER (ORDER BY round(abs(year_end - previous_year_end), 2) DESC, client_code, vintage_year, vintage_month) AS revision_rank,
       client_code, vintage_year, vintage_month, previous_month, previous_year_end, year_end,
       year_end - previous_year_end AS change,
       CASE WHEN previous_year_end <> 0 THEN 100 * (year_end - previous_year_end) / previous_year_end END AS change_pct
FROM moved WHERE previous_month IS NOT NULL
"""

RECONCILE_ACTUALS_SQL = KEPT_ROWS_SQL + """,
sums AS (SELECT client_code, vintage_year AS year, vintage_month, month_num, SUM(amount) AS ledger_actual
         FROM long WHERE category IN ('committed-signed', 'committed-unsigned') GROUP BY ALL),
planned AS (SELECT * FROM sums QUALIFY vintage_month = MAX(vintage_month) OVER (PARTITION BY client_code, year)),
booked AS (
  SELECT client_code, fiscal_year AS year, fiscal_month AS month_num, SUM(amount) FILTER (WHERE isfinite(amount)) AS booked_actual
  FROM (SELECT * FROM closed_actuals QUALIFY ROW_NUMBER() OVER (PARTITION BY posting_id) = 1) GROUP BY ALL)
SELECT client_code, year, CAST(month_num AS INTEGER) AS month_num, ledger_actual, booked_actual, booked_actual - ledger_actual AS difference
FROM (SELECT * FROM planned WHERE month_num < vintage_month) FULL JOIN booked USING (client_code, year, month_num)
"""

RESEND_CHANGES_SQL = KEPT_ROWS_SQL + f""",
lines AS (
  SELECT DISTINCT age, d.* EXCLUDE (source_file, file_modified_at)
  FROM dated d JOIN landed l ON d.source_file = l.source_file AND l.age <= 2 AND l.files >= 2),
sides AS (
  SELECT * EXCLUDE (age), bool_or(age = 2) AS before, bool_or(age = 1) AS after, {_AMOUNTS} AS amount
  FROM lines GROUP BY ALL)
SELECT vintage_year, vintage_month, client_code,
       COUNT(*) FILTER (WHERE before) AS lines_before, COUNT(*) FILTER (WHERE after) AS lines_after,
       COUNT(*) FILTER (WHERE before AND NOT after) AS lines_removed, COUNT(*) FILTER (WHERE after AND NOT before) AS lines_added,
       COALESCE(SUM(amount) FILTER (WHERE before), 0) AS total_before, COALESCE(SUM(amount) FILTER (WHERE after), 0) AS total_after,
       total_after - total_before AS change
FROM sides GROUP BY ALL
"""

YEAR_END_BRIDGE_SQL = KEPT_ROWS_SQL + """,
vintages AS (
  SELECT vintage_year, vintage_month, LAG(vintage_month) OVER (PARTITION BY vintage_year ORDER BY vintage_month) AS previous_month
  FROM (SELECT DISTINCT vintage_year, vintage_month FROM landed)),
sums AS (SELECT vintage_year, vintage_month, business_unit, client_code, month_num, SUM(amount) AS amount FROM long GROUP BY ALL),
sides AS (
  SELECT v.*, business_unit, client_code, month_num, amount AS now, NULL AS earlier FROM vintages v JOIN sums USING (vintage_year, vintage_month)
  UNION ALL
  SELECT v.*, business_unit, client_code, month_num, NULL, amount
  FROM vintages v JOIN sums s ON s.vintage_year = v.vintage_year AND s.vintage_month = v.previous_month),
cells AS (
  SELECT vintage_year, vintage_month, previous_month, business_unit, client_code, month_num, SUM(now) AS now, SUM(earlier) AS earlier
  FROM sides WHERE previous_month IS NOT NULL GROUP BY ALL)
SELECT vintage_year AS year, vintage_month, previous_month, business_unit,
       COALESCE(SUM(earlier), 0) AS opening,
       COALESCE(SUM(now) FILTER (WHERE earlier IS NULL), 0) AS won,
       COALESCE(-SUM(earlier) FILTER (WHERE now IS NULL), 0) AS lost,
       COALESCE(SUM(now - earlier) FILTER (WHERE month_num < previous_month), 0) AS restated,
       COALESCE(SUM(now - earlier) FILTER (WHERE month_num >= previous_month AND month_num < vintage_month), 0) AS closed,
       COALESCE(SUM(now - earlier) FILTER (WHERE month_num >= vintage_month), 0) AS reforecast,
       COALESCE(SUM(now), 0) AS closing
FROM cells GROUP BY ALL
"""
