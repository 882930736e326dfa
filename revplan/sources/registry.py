"""The model registry as a table: one row per (model_name, version) holding the whole bundle.

The latest version is always the highest version number, never the newest
timestamp.  Registering appends rows with ``version = highest + 1`` per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revplan.session import written
from revplan.sources.tables import MODEL_REGISTRY, conform


def model_versions(registry: DataFrame) -> DataFrame:
    """Every version of each model with its run, status and whether it is the latest."""
    top = F.max("version").over(Window.partitionBy("model_name"))
    return registry.select("model_name", "version", "run_id", "created_at", "status", (F.col("version") == top).alias("is_latest"))


def bundle_valid() -> F.Column:
    n = F.size("features")
    return (F.size("coefficients") == n) & (F.size("medians") == n) & (F.size("centers") == n) & (F.size("scales") == n)


def latest_bundles(registry: DataFrame, version: int | None = None) -> DataFrame:
    """One registry row per model: the highest version, or exactly ``version`` where it exists."""
    if version is not None:
        return registry.filter(F.col("version") == version).dropDuplicates(["model_name", "version"])
    g = registry.groupBy("model_name").agg(F.max_by(F.struct(*registry.columns), "version").alias("b"))
    return g.select("b.*")


def model_load_latest(registry: DataFrame, version: int | None = None) -> DataFrame:
    """The chosen bundle of each model with its feature count and whether it can score."""
    b = latest_bundles(registry, version)
    return b.select(
        "model_name", "series_id", "version", "run_id", "algorithm", "alpha", "intercept",
        F.size("features").cast("int").alias("n_features"), bundle_valid().alias("valid"),
    )


def scoring_bundles(registry: DataFrame) -> DataFrame:
    """Latest bundle per model, only when complete (all arrays as long as the features)."""
    return latest_bundles(registry).filter(bundle_valid())


def current_run_settings(config: DataFrame) -> DataFrame:
    """The settings row in force: latest ``updated_at``, ties to the larger ``config_id``."""
    g = config.groupBy().agg(F.max_by(F.struct(*config.columns), F.struct("updated_at", "config_id")).alias("c"))
    return g.filter(F.col("c").isNotNull()).select("c.*")


def register_models(registry: DataFrame, fitted: DataFrame, created_at=None) -> DataFrame:
    """New registry rows for freshly fitted bundles, numbered after each model's highest version.

    ``fitted`` carries the bundle columns of the registry except ``version``,
    ``run_id`` and ``created_at``; the result has exactly the registry schema
    and can be appended to the stored table.
    """
    top = registry.groupBy("model_name").agg(F.max("version").alias("top"))
    run = F.lower(F.regexp_replace(F.expr("uuid()"), "-", ""))
    ts = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else F.localtimestamp()
    out = fitted.join(top, "model_name", "left").withColumns(
        {"version": (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("int"), "run_id": run, "created_at": ts}
    )
    return conform(out, MODEL_REGISTRY, "model_registry")
