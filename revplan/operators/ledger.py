"""Deal-ledger operators: vintage resolution, refinement, unpivot and roll-ups.

A ledger row is one deal line of one monthly snapshot file (a *vintage*).  In
vintage M the amounts of months before M are actuals and those of M..December
are forecasts; signed, unsigned and pipeline amounts already include their
probability, so roll-ups never multiply by it.

All roll-ups are plain grouped aggregations: Spark aggregates partially on
each partition before the shuffle, so a client that holds a large share of
the rows adds map-side work but never a large group after the exchange.  The
set of files (one row per landed file) is tiny compared with the ledger; joins
against it are left to adaptive execution, which broadcasts it after measuring
its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.columns import (
    CATEGORY_LABELS,
    ACTUALS_MARK,
    EXCLUDED_CATEGORIES,
    PIPELINE,
    REVENUE_CATEGORIES,
    SIGNED,
    UNSIGNED,
    canonical_category,
    div,
    finite,
    is_finite,
    nz,
    path_vintage,
    prob_percent,
)
from revplan.sources.tables import MONTH_COLUMNS

VINTAGE = ["vintage_year", "vintage_month"]


def with_vintage(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Add vintage_year and vintage_month read from ``source_file``'s folders."""
    vy, vm = path_vintage("source_file", root)
    return ledger.withColumns({"vintage_year": vy, "vintage_month": vm})


def latest_files(ledger: DataFrame) -> DataFrame:
    """The file that counts for each vintage: latest ``file_modified_at``, ties to the greater name."""
    files = ledger.select(*VINTAGE, "source_file", "file_modified_at").distinct()
    return files.groupBy(*VINTAGE).agg(
        F.max_by("source_file", F.struct("file_modified_at", "source_file")).alias("source_file")
    )


def latest_vintage_rows(ledger: DataFrame) -> DataFrame:
    """Only the rows of each vintage's latest-landed file (ledger must carry vintage columns)."""
    return ledger.join(latest_files(ledger).select("source_file"), "source_file", "left_semi")


def distinct_rows(ledger: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact repeated rows count once (every column equal; null equals null, NaN equals NaN).

    ``columns`` names those to compare if the others follow from them.
    """
    return ledger.dropDuplicates(columns)


def kept_revenue_rows(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Latest file per vintage, repeats once, revenue categories only, non-finite amounts as null."""
    rows = distinct_rows(latest_vintage_rows(with_vintage(ledger, root)))
    return clean_revenue_rows(rows)


def clean_revenue_rows(rows: DataFrame) -> DataFrame:
    """Canonical category, keep the four revenue categories, finite amounts only."""
    rows = rows.withColumn("category", canonical_category("revenue_category"))
    rows = rows.filter(F.col("category").isin(*REVENUE_CATEGORIES))
    return rows.withColumns({c: finite(c) for c in MONTH_COLUMNS})


def _rest_of_year(vm="vintage_month"):
    """Row sum of amounts of months vm..12 (nulls add nothing)."""
    return sum(F.when(F.lit(k + 1) >= F.col(vm), nz(c)).otherwise(0.0) for k, c in enumerate(MONTH_COLUMNS))


def _year_to_date(vm="vintage_month"):
    """Row sum of amounts of months before vm."""
    return sum(F.when(F.lit(k + 1) < F.col(vm), nz(c)).otherwise(0.0) for k, c in enumerate(MONTH_COLUMNS))


def client_vintage_totals(kept: DataFrame, keys=("client_code",)) -> DataFrame:
    """One row per key and vintage with the twelve month totals and the rest-of-year sums by kind.

    ``months`` is an array of twelve sums over all kept categories; ``signed``,
    ``unsigned`` and ``pipeline`` are sums of months vintage_month..12 of the
    matching category; ``prob_pct`` is the mean pipeline probability in percent.
    """
    rest = _rest_of_year()
    cat = F.col("category")
    prob = F.when(is_finite("probability_per") & (cat == PIPELINE), prob_percent("probability_per"))
    return kept.groupBy(*keys, *VINTAGE).agg(
        F.array(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in MONTH_COLUMNS]).alias("months"),
        F.coalesce(F.sum(F.when(cat == SIGNED, rest)), F.lit(0.0)).alias("signed"),
        F.coalesce(F.sum(F.when(cat == UNSIGNED, rest)), F.lit(0.0)).alias("unsigned"),
        F.coalesce(F.sum(F.when(cat == PIPELINE, rest)), F.lit(0.0)).alias("pipeline"),
        F.avg(prob).alias("prob_pct"),
    )


def refine_ledger(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Refined ledger rows of every file.

    Drops Risk, Opportunity and Un-id rows and '-' rows whose twelve amounts are
    all zero (null counts as zero), relabels the remaining '-' rows 'Actuals',
    puts probability in percent and turns NaN and ±inf amounts into null.
    Unknown and null categories are kept; repeated rows stay repeated.
    """
    df = with_vintage(ledger, root).withColumn("category", canonical_category("revenue_category"))
    all_zero = F.lit(True)
    for c in MONTH_COLUMNS:
        all_zero = all_zero & (F.coalesce(F.col(c), F.lit(0.0)) == 0.0)
    cat = F.col("category")
    drop = cat.isin(*EXCLUDED_CATEGORIES) | ((cat == ACTUALS_MARK) & all_zero)
    df = df.filter(cat.isNull() | ~drop)
    df = df.withColumns(
        {
            "category": F.when(cat == ACTUALS_MARK, F.lit("Actuals")).otherwise(cat),
            "prob_pct": prob_percent("probability_per"),
            **{c: finite(c) for c in MONTH_COLUMNS},
        }
    )
    return df.select(
        "source_file", *VINTAGE, "client_code", "project_code", "business_unit", "category", "prob_pct", *MONTH_COLUMNS
    )


def ledger_long(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Twelve rows per ledger row, one per target month, flagging months that are actuals."""
    df = with_vintage(ledger, root).withColumn("category", F.trim("revenue_category"))
    amounts = F.array(*[F.struct(F.lit(k + 1).alias("target_month"), finite(c).alias("amount")) for k, c in enumerate(MONTH_COLUMNS)])
    df = df.select("source_file", *VINTAGE, "client_code", "business_unit", "category", F.inline(amounts))
    return df.withColumn("is_actual", F.col("target_month") < F.col("vintage_month"))


def monthly_rollup(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Monthly series per client from the ledger.

    One row per (client, year, month) where the client appears in that month's
    vintage: signed, unsigned and pipeline rest-of-year totals of the vintage,
    mean pipeline probability, and the month's actual revenue taken from the
    latest vintage of the same year after that month (null for December, whose
    actual is never inside its own year's files).
    """
    totals = client_vintage_totals(kept_revenue_rows(ledger, root))
    per_year = Window.partitionBy("client_code", "vintage_year")
    latest = F.max_by(F.struct("vintage_month", "months"), "vintage_month").over(per_year)
    actual = F.when(latest["vintage_month"] > F.col("vintage_month"), F.element_at(latest["months"], F.col("vintage_month")))
    return totals.select(
        "client_code",
        F.col("vintage_year").alias("year"),
        F.col("vintage_month").alias("month_num"),
        actual.alias("actual_revenue"),
        "signed",
        "unsigned",
        "pipeline",
        "prob_pct",
    )


def category_mix(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Share of rows and of revenue held by each category in each vintage's latest file."""
    df = latest_vintage_rows(with_vintage(ledger, root)).withColumn("category", canonical_category("revenue_category"))
    row_rev = sum(nz(finite(c)) for c in MONTH_COLUMNS)
    g = df.groupBy(*VINTAGE, "category").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row_rev).alias("revenue"))
    per_vintage = Window.partitionBy(*VINTAGE)
    return g.select(
        *VINTAGE,
        "category",
        "n_rows",
        div("n_rows", F.sum("n_rows").over(per_vintage)).alias("row_share"),
        "revenue",
        div("revenue", F.sum("revenue").over(per_vintage)).alias("revenue_share"),
    )


def probability_summary(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Mean, exact median and smallest most-frequent pipeline probability per vintage, in percent."""
    rows = distinct_rows(latest_vintage_rows(with_vintage(ledger, root)))
    rows = rows.filter(
        (canonical_category("revenue_category") == PIPELINE)
        & F.col("probability_per").isNotNull()
        & ~F.isnan("probability_per")
    )
    p = prob_percent("probability_per")
    return rows.withColumn("p", p).groupBy(*VINTAGE).agg(
        F.count("p").alias("n_values"),
        F.avg("p").alias("mean_prob_pct"),
        F.median("p").alias("median_prob_pct"),
        F.mode("p", deterministic=True).alias("mode_prob_pct"),
    )


def analyst_outlook(ledger: DataFrame, root: str = "monthly_data/", keys=("client_code",)) -> DataFrame:
    """Analysts' year-end per key and vintage: actuals before the vintage month plus the rest-of-year forecast."""
    kept = kept_revenue_rows(ledger, root)
    g = kept.groupBy(*keys, *VINTAGE).agg(
        F.sum(_year_to_date()).alias("ytd_actual"), F.sum(_rest_of_year()).alias("rest_of_year")
    )
    return g.withColumn("year_end", F.col("ytd_actual") + F.col("rest_of_year"))


def _consecutive_vintages(ledger: DataFrame, root: str) -> DataFrame:
    """Client totals of vintage M beside those of vintage M-1 of the same year, when both exist."""
    totals = client_vintage_totals(kept_revenue_rows(ledger, root)).select("client_code", *VINTAGE, "months")
    prev = totals.select(
        "client_code",
        "vintage_year",
        (F.col("vintage_month") + 1).alias("vintage_month"),
        F.col("months").alias("prev_months"),
    )
    return totals.join(prev, ["client_code", *VINTAGE], "inner")


def forecast_achievement(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Last month's actual (vintage M) against what vintage M-1 forecast for it."""
    df = _consecutive_vintages(ledger, root)
    last = F.col("vintage_month") - 1
    actual = F.element_at("months", last)
    forecast = F.element_at("prev_months", last)
    return df.select(
        "client_code",
        F.col("vintage_year").alias("year"),
        "vintage_month",
        actual.alias("actual"),
        forecast.alias("forecast"),
        (actual - forecast).alias("gap"),
        (F.lit(100.0) * div(actual, forecast)).alias("achievement_pct"),
    )


def vintage_revision(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """How each target month's amount moved from vintage M-1 to M, flagging moved actuals."""
    df = _consecutive_vintages(ledger, root)
    pairs = F.arrays_zip(F.sequence(F.lit(1), F.lit(12)).alias("t"), F.col("prev_months").alias("p"), F.col("months").alias("c"))
    df = df.select("client_code", F.col("vintage_year").alias("year"), "vintage_month", F.inline(pairs))
    was_actual = F.col("t") < F.col("vintage_month") - 1
    change = F.col("c") - F.col("p")
    return df.select(
        "client_code",
        "year",
        F.col("t").alias("target_month"),
        "vintage_month",
        F.col("p").alias("previous"),
        F.col("c").alias("current"),
        change.alias("change"),
        was_actual.alias("was_actual"),
        (was_actual & (F.abs(change) > 0.005)).alias("actual_moved"),
    )


# Reference SQL (DuckDB dialect) over the raw ``deal_ledger`` table.

KEPT_ROWS_SQL = f"""
WITH dated AS (
  SELECT *, CAST(split_part(source_file, '/', 2) AS INTEGER) AS vintage_year,
         CAST((position(lower(left(split_part(source_file, '/', 3), 3)) IN 'janfebmaraprmayjunjulaugsepoctnovdec') + 2) // 3 AS INTEGER) AS vintage_month
  FROM deal_ledger),
landed AS (
  SELECT vintage_year, vintage_month, source_file, MAX(file_modified_at) AS landed_at,
         ROW_NUMBER() OVER (PARTITION BY vintage_year, vintage_month ORDER BY MAX(file_modified_at) DESC, source_file DESC) AS age,
         COUNT(*) OVER (PARTITION BY vintage_year, vintage_month) AS files
  FROM dated GROUP BY vintage_year, vintage_month, source_file),
kept AS (
  SELECT DISTINCT d.*, lower(trim(revenue_category)) AS category
  FROM dated d JOIN landed l ON d.source_file = l.source_file AND l.age = 1
  WHERE lower(trim(revenue_category)) IN ('committed-signed', 'committed-unsigned', 'wtd. pipeline', '-')),
long AS (
  SELECT k.*, t AS month_num, CASE WHEN isfinite(amounts[t]) THEN amounts[t] ELSE 0 END AS amount
  FROM (SELECT *, [{", ".join(MONTH_COLUMNS)}] AS amounts FROM kept) k, range(1, 13) r(t))
"""

CATEGORY_MIX_SQL = KEPT_ROWS_SQL + f""",
rows AS (
  SELECT d.vintage_year, d.vintage_month,
         CASE lower(trim(revenue_category)) {" ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in CATEGORY_LABELS)} ELSE trim(revenue_category) END AS category,
         {" + ".join(f"CASE WHEN isfinite({c}) THEN {c} ELSE 0 END" for c in MONTH_COLUMNS)} AS amount
  FROM dated d JOIN landed l ON d.source_file = l.source_file AND l.age = 1)
SELECT *, n_rows / SUM(n_rows) OVER w AS row_share, revenue / NULLIF(SUM(revenue) OVER w, 0) AS revenue_share
FROM (SELECT vintage_year, vintage_month, category, COUNT(*) AS n_rows, SUM(amount) AS revenue FROM rows GROUP BY ALL)
WINDOW w AS (PARTITION BY vintage_year, vintage_month)
"""

PROBABILITY_SUMMARY_SQL = KEPT_ROWS_SQL + """,
percents AS (
  SELECT vintage_year, vintage_month, CASE WHEN probability_per <= 1 THEN 100 * probability_per ELSE probability_per END AS p
  FROM kept WHERE category = 'wtd. pipeline' AND NOT isnan(probability_per)),
modes AS (
  SELECT vintage_year, vintage_month, p FROM percents GROUP BY vintage_year, vintage_month, p
  QUALIFY ROW_NUMBER() OVER (PARTITION BY vintage_year, vintage_month ORDER BY COUNT(*) DESC, p) = 1)
SELECT vintage_year, vintage_month, COUNT(*) AS n_values, AVG(s.p) AS mean_prob_pct, MEDIAN(s.p) AS median_prob_pct, any_value(m.p) AS mode_prob_pct
FROM percents s JOIN modes m USING (vintage_year, vintage_month) GROUP BY ALL
"""

ANALYST_OUTLOOK_SQL = KEPT_ROWS_SQL + """
SELECT client_code, vintage_year, vintage_month, COALESCE(SUM(amount) FILTER (WHERE month_num < vintage_month), 0) AS ytd_actual,
       SUM(amount) FILTER (WHERE month_num >= vintage_month) AS rest_of_year, SUM(amount) AS year_end
FROM long GROUP BY ALL
"""

VINTAGE_REVISION_SQL = KEPT_ROWS_SQL + """,
sums AS (SELECT client_code, vintage_year AS year, vintage_month, CAST(month_num AS INTEGER) AS target_month, SUM(amount) AS amount FROM long GROUP BY ALL)
SELECT c.client_code, c.year, c.target_month, c.vintage_month, p.amount AS previous, c.amount AS current, c.amount - p.amount AS change,
       c.target_month < p.vintage_month AS was_actual, was_actual AND abs(c.amount - p.amount) > 0.005 AS actual_moved
FROM sums c JOIN sums p ON p.client_code = c.client_code AND p.year = c.year AND p.target_month = c.target_month AND p.vintage_month = c.vintage_month - 1
"""

FORECAST_ACHIEVEMENT_SQL = f"""
SELECT client_code, year, vintage_month, current AS actual, previous AS forecast, change AS gap, 100 * current / NULLIF(previous, 0) AS achievement_pct
FROM ({VINTAGE_REVISION_SQL}) WHERE target_month = vintage_month - 1
"""
