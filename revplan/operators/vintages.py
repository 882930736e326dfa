"""Per-file vintage tables kept by update-or-insert: client rows, the feature row and analyst forecasts.

Each landed file yields rows keyed by vintage (and client or business unit).
Files apply in landing order, ties broken by file name, and a later file
replaces the rows of the keys it contains; keys it lacks keep their earlier
rows.  Applying all files at once is therefore a grouped ``max_by`` on
(file_modified_at, source_file) per key, which is also how the streaming
ingest merges each micro-batch into the stored table: the result does not
depend on arrival order, and replaying a file changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.functions.columns import PIPELINE, REVENUE_CATEGORIES, SIGNED, UNSIGNED, finite, is_finite, nz, prob_percent
from revplan.operators.ledger import VINTAGE, _rest_of_year, _year_to_date, canonical_category, distinct_rows, with_vintage
from revplan.sources import snapshots
from revplan.sources.tables import MONTH_COLUMNS

ORDER = ["file_modified_at", "source_file"]
#: What the stored tables below read of the rows that ``file_rows`` returns.
TABLE_COLUMNS = [*ORDER, *VINTAGE, "client_code", "business_unit", "category", "probability_per", *MONTH_COLUMNS]


def file_rows(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Every file's distinct rows with vintage, canonical category and finite amounts.

    Rows that have been through here stay as they are, so several tables can share them.
    """
    if "category" in ledger.columns:
        return ledger
    # The vintage comes first: as part of the aggregation's result, its path would be split again for every use.
    df = distinct_rows(with_vintage(ledger, root), ledger.columns).withColumn("category", canonical_category("revenue_category"))
    return df.withColumns({c: finite(c) for c in MONTH_COLUMNS})


def with_file_times(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """``rows`` with the landing time of their file: the latest that any of its ledger rows carries."""
    return rows.join(ledger.groupBy("source_file").agg(F.max("file_modified_at").alias("file_modified_at")), "source_file")


def client_file_totals(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Per file, client and vintage: signed, unsigned and pipeline sums of months vintage_month..12."""
    df = file_rows(ledger, root)
    cat = F.col("category")
    rest = _rest_of_year()
    totals = df.groupBy("client_code", *VINTAGE, "source_file").agg(
        F.coalesce(F.sum(F.when(cat == SIGNED, rest)), F.lit(0.0)).alias("signed"),
        F.coalesce(F.sum(F.when(cat == UNSIGNED, rest)), F.lit(0.0)).alias("unsigned"),
        F.coalesce(F.sum(F.when(cat == PIPELINE, rest)), F.lit(0.0)).alias("pipeline"),
    )
    return with_file_times(totals, ledger)


def latest_per_key(rows: DataFrame, keys) -> DataFrame:
    """For each key, the row of the latest-landed file (ties: greater source_file)."""
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*ORDER)).alias("r"))
    return g.select("r.*")


def ingest_vintages(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Stored client rows per vintage after applying every file in landing order."""
    rows = client_file_totals(ledger, root).filter(F.col("vintage_year").isNotNull())
    out = latest_per_key(rows, ["client_code", *VINTAGE])
    return out.select("client_code", *VINTAGE, "signed", "unsigned", "pipeline", "source_file")


def vintage_feature_rows(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Per file: rest-of-year sums by kind, actuals to date and mean pipeline probability of its vintage."""
    df = file_rows(ledger, root).filter(F.col("category").isin(*REVENUE_CATEGORIES))
    cat = F.col("category")
    rest = _rest_of_year()
    prob = F.when((cat == PIPELINE) & is_finite("probability_per"), prob_percent("probability_per"))
    totals = df.groupBy(*VINTAGE, "source_file").agg(
        F.coalesce(F.sum(F.when(cat == SIGNED, rest)), F.lit(0.0)).alias("signed"),
        F.coalesce(F.sum(F.when(cat == UNSIGNED, rest)), F.lit(0.0)).alias("unsigned"),
        F.coalesce(F.sum(F.when(cat == PIPELINE, rest)), F.lit(0.0)).alias("pipeline"),
        F.coalesce(F.sum(_year_to_date()), F.lit(0.0)).alias("actuals_ytd"),
        F.avg(prob).alias("prob_pct"),
    )
    return with_file_times(totals, ledger)


def upsert_features(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """The enterprise feature table keyed by vintage after applying every file in landing order."""
    rows = vintage_feature_rows(ledger, root).filter(F.col("vintage_year").isNotNull())
    out = latest_per_key(rows, VINTAGE)
    return out.select(*VINTAGE, "signed", "unsigned", "pipeline", "actuals_ytd", "prob_pct", "source_file")


def analyst_forecast_rows(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """Per file and business unit: the analysts' whole-year amount (all twelve months, revenue categories)."""
    df = file_rows(ledger, root).filter(F.col("category").isin(*REVENUE_CATEGORIES) & F.col("business_unit").isNotNull())
    total = sum(nz(c) for c in MONTH_COLUMNS)
    totals = df.groupBy(
        F.col("vintage_year").alias("year"), F.col("vintage_month").alias("month"), F.col("business_unit").alias("identifier"), "source_file"
    ).agg(F.sum(total).alias("analyst_forecast"))
    return with_file_times(totals, ledger)


def upsert_forecasts(ledger: DataFrame, root: str = "monthly_data/") -> DataFrame:
    """The published analyst forecast per (year, month, business unit) after applying every file."""
    rows = analyst_forecast_rows(ledger, root).filter(F.col("year").isNotNull())
    out = latest_per_key(rows, ["year", "month", "identifier"])
    return out.select("year", "month", "identifier", "analyst_forecast", "source_file")


@dataclass(frozen=True)
class VintageTable:
    """A stored table with one row per key, kept current file by file."""

    name: str
    rows: Callable[[DataFrame, str], DataFrame]
    keys: list[str]
    part: list[str]
    columns: list[str]

    def apply(self, spark: SparkSession, tables_dir: str, ledger: DataFrame, root: str = "monthly_data/") -> None:
        """Update or insert the rows of the ledger's files; only the vintages that they hold are written."""
        rows = self.rows(ledger, root).filter(F.col(self.part[0]).isNotNull())
        snapshots.upsert(spark, f"{tables_dir}/{self.name}", latest_per_key(rows, self.keys), self.keys, ORDER, self.part)

    def read(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        return snapshots.read_current(spark, f"{tables_dir}/{self.name}").select(self.columns)


CLIENTS = VintageTable(
    "vintage_clients", client_file_totals, ["client_code", *VINTAGE], VINTAGE,
    ["client_code", *VINTAGE, "signed", "unsigned", "pipeline", "source_file"],
)
FEATURES = VintageTable(
    "vintage_features", vintage_feature_rows, VINTAGE, VINTAGE,
    [*VINTAGE, "signed", "unsigned", "pipeline", "actuals_ytd", "prob_pct", "source_file"],
)
FORECASTS = VintageTable(
    "published_forecasts", analyst_forecast_rows, ["year", "month", "identifier"], ["year", "month"],
    ["year", "month", "identifier", "analyst_forecast", "source_file"],
)
TABLES = [CLIENTS, FEATURES, FORECASTS]
