"""One job per published result, reading the stored tables under ``data_dir``.

Each function takes ``(spark, data_dir)``, reads the tables it needs with
their declared schemas and returns the result DataFrame lazily; nothing is
collected.  Jobs that keep stored tables write them before they return.  Parameters take their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revplan.operators import impute, ledger, quality, reconcile, series, smoothing
from revplan.operators import features as _features
from revplan.operators import models as _models
from revplan.operators import scaling as _scaling
from revplan.operators import evaluate as _evaluate
from revplan.operators import forecast as _forecast
from revplan.operators import selection as _selection
from revplan.operators import actuals as _actuals
from revplan.operators import vintages as _vintages
from revplan.operators import explain as _explain
from revplan.plans import production as _production
from revplan.session import lasting_dir, written
from revplan.sources import landing, registry
from revplan.sources.tables import read_table
from revplan.streaming import ingest


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- landing area and registry -------------------------------------------------------------

def list_files(spark, data_dir):
    return landing.list_files(_t(spark, data_dir, "landing_files"))


def latest_file(spark, data_dir):
    return landing.latest_file(_t(spark, data_dir, "landing_files"))


def vintage_from_path(spark, data_dir):
    return landing.vintage_from_path(_t(spark, data_dir, "landing_files"))


def reader_format(spark, data_dir):
    return landing.reader_format(_t(spark, data_dir, "landing_files"))


def model_versions(spark, data_dir):
    return registry.model_versions(_t(spark, data_dir, "model_registry"))


def model_load_latest(spark, data_dir):
    return registry.model_load_latest(_t(spark, data_dir, "model_registry"))


def current_run_settings(spark, data_dir):
    return registry.current_run_settings(_t(spark, data_dir, "model_config"))


# --- ledger ----------------------------------------------------------------------------------

def refine_ledger(spark, data_dir):
    return ledger.refine_ledger(_t(spark, data_dir, "deal_ledger"))


def ledger_long(spark, data_dir):
    return ledger.ledger_long(_t(spark, data_dir, "deal_ledger"))


def monthly_rollup(spark, data_dir):
    return ledger.monthly_rollup(_t(spark, data_dir, "deal_ledger"))


def category_mix(spark, data_dir):
    return ledger.category_mix(_t(spark, data_dir, "deal_ledger"))


def probability_summary(spark, data_dir):
    return ledger.probability_summary(_t(spark, data_dir, "deal_ledger"))


def analyst_outlook(spark, data_dir):
    return ledger.analyst_outlook(_t(spark, data_dir, "deal_ledger"))


def forecast_achievement(spark, data_dir):
    return ledger.forecast_achievement(_t(spark, data_dir, "deal_ledger"))


def vintage_revision(spark, data_dir):
    return ledger.vintage_revision(_t(spark, data_dir, "deal_ledger"))


def analyst_accuracy_by_lead(spark, data_dir):
    return reconcile.analyst_accuracy_by_lead(_t(spark, data_dir, "deal_ledger"))


def vintage_forecast_drift(spark, data_dir):
    return reconcile.vintage_forecast_drift(_t(spark, data_dir, "deal_ledger"))


def reconcile_actuals(spark, data_dir):
    return reconcile.reconcile_actuals(_t(spark, data_dir, "deal_ledger"), _t(spark, data_dir, "closed_actuals"))


def resend_changes(spark, data_dir):
    return reconcile.resend_changes(_t(spark, data_dir, "deal_ledger"))


# --- ledger quality --------------------------------------------------------------------------

def dq_row_count(spark, data_dir):
    return quality.dq_row_count(_t(spark, data_dir, "deal_ledger"))


def dq_nulls(spark, data_dir):
    return quality.dq_nulls(_t(spark, data_dir, "deal_ledger"))


def dq_zero_rows(spark, data_dir):
    return quality.dq_zero_rows(_t(spark, data_dir, "deal_ledger"))


def dq_describe(spark, data_dir):
    return quality.dq_describe(_t(spark, data_dir, "deal_ledger"))


def dq_duplicates(spark, data_dir):
    return quality.dq_duplicates(_t(spark, data_dir, "deal_ledger"))


def dq_negatives(spark, data_dir):
    return quality.dq_negatives(_t(spark, data_dir, "deal_ledger"))


def dq_infinities(spark, data_dir):
    return quality.dq_infinities(_t(spark, data_dir, "deal_ledger"))


def dq_probability_range(spark, data_dir):
    return quality.dq_probability_range(_t(spark, data_dir, "deal_ledger"))


def dq_unknown_categories(spark, data_dir):
    return quality.dq_unknown_categories(_t(spark, data_dir, "deal_ledger"))


def dq_whitespace(spark, data_dir):
    return quality.dq_whitespace(_t(spark, data_dir, "deal_ledger"))


def dq_dead_columns(spark, data_dir):
    return quality.dq_dead_columns(_t(spark, data_dir, "deal_ledger"))


def dq_outliers(spark, data_dir):
    return quality.dq_outliers(_t(spark, data_dir, "deal_ledger"))


def dq_constant_columns(spark, data_dir):
    return quality.dq_constant_columns(_t(spark, data_dir, "deal_ledger"))


def dq_health_score(spark, data_dir):
    return quality.dq_health_score(_t(spark, data_dir, "deal_ledger"))


def ledger_quantiles_approx(spark, data_dir):
    return quality.ledger_quantiles_approx(_t(spark, data_dir, "deal_ledger"))


# --- monthly series ----------------------------------------------------------------------------

def load_monthly_series(spark, data_dir):
    return series.load_monthly_series(_t(spark, data_dir, "monthly_series"))


def missing_report(spark, data_dir):
    return series.missing_report(_t(spark, data_dir, "monthly_series"))


def period_coverage(spark, data_dir):
    return series.period_coverage(_t(spark, data_dir, "monthly_series"))


def target_profile(spark, data_dir):
    return series.target_profile(_t(spark, data_dir, "monthly_series"))


def missing_months(spark, data_dir):
    return series.missing_months(_t(spark, data_dir, "monthly_series"))


def calendar_lookup(spark, data_dir):
    return series.calendar_lookup(_t(spark, data_dir, "monthly_series"))


def vintage_vs_last_year(spark, data_dir):
    return series.vintage_vs_last_year(_t(spark, data_dir, "monthly_series"))


def recent_rows(spark, data_dir):
    return series.recent_rows(_t(spark, data_dir, "monthly_series"))


def train_test_split(spark, data_dir):
    return series.train_test_split(_t(spark, data_dir, "monthly_series"))


def background_explain_split(spark, data_dir):
    return series.background_explain_split(_t(spark, data_dir, "monthly_series"))


def horizon_grid(spark, data_dir):
    return series.horizon_grid(_t(spark, data_dir, "monthly_series"))


def ewm_adjusted(spark, data_dir):
    return smoothing.ewm_adjusted_revenue(_t(spark, data_dir, "monthly_series"))


def ewm_recursive(spark, data_dir):
    return smoothing.ewm_recursive_revenue(_t(spark, data_dir, "monthly_series"))


def period_to_date(spark, data_dir):
    return smoothing.period_to_date_revenue(_t(spark, data_dir, "monthly_series"))


def rolling_window_stats(spark, data_dir):
    return smoothing.rolling_window_stats(_t(spark, data_dir, "monthly_series"))


def trend_slope(spark, data_dir):
    return smoothing.trend_slope(_t(spark, data_dir, "monthly_series"))


def impute_decay(spark, data_dir):
    return impute.impute_decay(_t(spark, data_dir, "monthly_series"))


def impute_seasonal_median(spark, data_dir):
    return impute.impute_seasonal_median(_t(spark, data_dir, "monthly_series"))


def fill_interpolate(spark, data_dir):
    return impute.fill_interpolate(_t(spark, data_dir, "monthly_series"))


def future_placeholders(spark, data_dir):
    return impute.future_placeholders(_t(spark, data_dir, "monthly_series"))


def future_rows_ewm(spark, data_dir):
    return impute.future_rows_ewm(_t(spark, data_dir, "monthly_series"))


# --- features ----------------------------------------------------------------------------------



def features_core(spark, data_dir):
    return _features.features_core(_t(spark, data_dir, "monthly_series"))


def features_run_rate(spark, data_dir):
    return _features.features_run_rate(_t(spark, data_dir, "monthly_series"))


def features_basic(spark, data_dir):
    return _features.features_basic(_t(spark, data_dir, "monthly_series"))


def features_advanced(spark, data_dir):
    return _features.features_advanced(_t(spark, data_dir, "monthly_series"))


def features_signals(spark, data_dir):
    return _features.features_signals(_t(spark, data_dir, "monthly_series"))


def features_history(spark, data_dir):
    return _features.features_history(_t(spark, data_dir, "monthly_series"))


def calendar_features(spark, data_dir):
    return _features.calendar_features(_t(spark, data_dir, "monthly_series"))


def run_rate_features(spark, data_dir):
    return _features.run_rate_features(_t(spark, data_dir, "monthly_series"))


def tag_features(spark, data_dir):
    return _features.tag_features(_features.registry_feature_names(_t(spark, data_dir, "model_registry")))


def impute_by_policy(spark, data_dir):
    feats = _features.features_run_rate(_t(spark, data_dir, "monthly_series"))
    return impute.impute_by_policy(feats, _features.RUN_RATE_CANDIDATES)


# --- scaling, folds and models --------------------------------------------------------------------



def train_medians(spark, data_dir):
    return _scaling.train_medians(_t(spark, data_dir, "monthly_series"))


def scale_standard(spark, data_dir):
    return _scaling.scale_standard(_t(spark, data_dir, "monthly_series"))


def scale_robust(spark, data_dir):
    return _scaling.scale_robust(_t(spark, data_dir, "monthly_series"))


def folds_expanding(spark, data_dir):
    return _scaling.folds_expanding(_t(spark, data_dir, "monthly_series"))


def folds_leave_one_out(spark, data_dir):
    return _scaling.folds_leave_one_out(_t(spark, data_dir, "monthly_series"))


def ridge_cv(spark, data_dir):
    return _models.ridge_cv(_t(spark, data_dir, "monthly_series"))


def elastic_net(spark, data_dir):
    return _models.elastic_net(_t(spark, data_dir, "monthly_series"))


def model_search(spark, data_dir):
    return _models.model_search(_t(spark, data_dir, "monthly_series"))


def predict(spark, data_dir):
    bundles = registry.scoring_bundles(_t(spark, data_dir, "model_registry"))
    return _models.predict(_t(spark, data_dir, "monthly_series"), bundles)


# --- forecasts and evaluation ------------------------------------------------------------------



def trend_band(spark, data_dir):
    return _forecast.trend_band(_t(spark, data_dir, "monthly_series"))


def horizon_features(spark, data_dir):
    return _forecast.horizon_features(_t(spark, data_dir, "monthly_series"))


def project_features(spark, data_dir):
    return _forecast.project_features(_t(spark, data_dir, "monthly_series"))


def year_end_forecast(spark, data_dir):
    return _forecast.year_end_forecast(_t(spark, data_dir, "monthly_series"))


def prediction_intervals(spark, data_dir):
    return _forecast.prediction_intervals(_t(spark, data_dir, "monthly_series"))


def cumulative_path(spark, data_dir):
    return _forecast.cumulative_path(_t(spark, data_dir, "monthly_series"))


def sitting_month_view(spark, data_dir):
    return _forecast.sitting_month_view(_t(spark, data_dir, "monthly_series"))


def forecast_recursive(spark, data_dir):
    bundles = registry.scoring_bundles(_t(spark, data_dir, "model_registry"))
    return _forecast.forecast_recursive(_t(spark, data_dir, "monthly_series"), bundles)


def forecast_long(spark, data_dir):
    return _forecast.forecast_long(_t(spark, data_dir, "monthly_series"))


def customer_year_end_forecast(spark, data_dir):
    return _forecast.customer_year_end_forecast(_t(spark, data_dir, "customer_series"))


def roll_forward_core_features(spark, data_dir):
    rows = _forecast.roll_forward_core_features(_t(spark, data_dir, "monthly_series"))
    return rows.select(
        "series_id", "month_num", "revenue_lag_1", "revenue_lag_2", "revenue_lag_3", "revenue_3mo_avg",
        "ytd_revenue", "total_rem", "committed_ratio", "predicted",
    )


def interval_coverage(spark, data_dir):
    return _evaluate.interval_coverage(_t(spark, data_dir, "monthly_series"))


def year_end_bridge(spark, data_dir):
    return reconcile.year_end_bridge(_t(spark, data_dir, "deal_ledger"))


def flash_actuals(spark, data_dir):
    return _actuals.flash_actuals(_t(spark, data_dir, "closed_actuals"))


def coherent_forecast(spark, data_dir):
    return _forecast.coherent_forecast(_t(spark, data_dir, "monthly_series"))


def model_input_drift(spark, data_dir):
    bundles = registry.scoring_bundles(_t(spark, data_dir, "model_registry"))
    return _evaluate.model_input_drift(_t(spark, data_dir, "monthly_series"), bundles)


def model_live_accuracy(spark, data_dir):
    ms = _t(spark, data_dir, "monthly_series")
    bundles = registry.scoring_bundles(_t(spark, data_dir, "model_registry"))
    return _evaluate.model_live_accuracy(_models.predict(ms, bundles), ms, bundles)


def forecast_errors(spark, data_dir):
    return _evaluate.forecast_errors(_t(spark, data_dir, "monthly_series"))


def accuracy_metrics(spark, data_dir):
    return _evaluate.run_rate_accuracy(_t(spark, data_dir, "monthly_series"))


def extended_metrics(spark, data_dir):
    return _evaluate.run_rate_extended(_t(spark, data_dir, "monthly_series"))


def directional_accuracy(spark, data_dir):
    return _evaluate.run_rate_directional(_t(spark, data_dir, "monthly_series"))


def backtest_summary(spark, data_dir):
    return _evaluate.backtest_summary(_t(spark, data_dir, "monthly_series"))


def backtest_overall(spark, data_dir):
    return _evaluate.backtest_overall(_evaluate.backtest_summary(_t(spark, data_dir, "monthly_series")))


# --- screening and selection ---------------------------------------------------------------------



def select_by_null_rate(spark, data_dir):
    return _selection.select_by_null_rate(series.training_rows(_t(spark, data_dir, "monthly_series")))


def leakage_screen(spark, data_dir):
    return _selection.leakage_screen(series.training_rows(_t(spark, data_dir, "monthly_series")))


def prune_correlated(spark, data_dir):
    return _selection.prune_correlated(series.training_rows(_t(spark, data_dir, "monthly_series")))


def prune_collinear(spark, data_dir):
    return _selection.prune_collinear(series.training_rows(_t(spark, data_dir, "monthly_series")))


def select_by_lasso(spark, data_dir):
    feats = _features.features_core(_t(spark, data_dir, "monthly_series"))
    return _selection.select_by_lasso(feats, _features.CORE_FEATURES)


# --- vintage tables and closed actuals --------------------------------------------------------------



def closed_actuals_monthly(spark, data_dir):
    return _actuals.closed_actuals_monthly(_t(spark, data_dir, "closed_actuals"))


def _ledger_tables(spark, data_dir, name):
    """Where the tables fed from this ledger are kept; every call finds them again."""
    return lasting_dir(spark, name, f"{data_dir.rstrip('/')}/deal_ledger.parquet")


def ingest_vintages(spark, data_dir):
    """Take in the ledger files that landed since the last call and return the stored client rows."""
    tables = _ledger_tables(spark, data_dir, "ingest")
    stream = ingest.table_stream(spark, f"{data_dir.rstrip('/')}/deal_ledger.parquet")
    ingest.run_ingest(spark, stream, tables, gate=None, root="monthly_data/")
    return _vintages.CLIENTS.read(spark, tables)


def upsert_features(spark, data_dir):
    """Apply all files to the stored feature table and return it."""
    tables = _ledger_tables(spark, data_dir, "tables")
    _vintages.FEATURES.apply(spark, tables, _t(spark, data_dir, "deal_ledger"))
    return _vintages.FEATURES.read(spark, tables)


def upsert_forecasts(spark, data_dir):
    """Apply all files to the stored table of analyst forecasts and return it."""
    tables = _ledger_tables(spark, data_dir, "tables")
    _vintages.FORECASTS.apply(spark, tables, _t(spark, data_dir, "deal_ledger"))
    return _vintages.FORECASTS.read(spark, tables)


# --- explanations ----------------------------------------------------------------------------------



def _bundles(spark, data_dir):
    return registry.scoring_bundles(_t(spark, data_dir, "model_registry"))


def feature_importance(spark, data_dir):
    return _explain.feature_importance(_t(spark, data_dir, "model_registry"))


def importance_concentration(spark, data_dir):
    return _explain.importance_concentration(_t(spark, data_dir, "model_registry"))


def importance_by_group(spark, data_dir):
    return _explain.importance_by_group(_t(spark, data_dir, "model_registry"))


def attribution_linear(spark, data_dir):
    return _explain.attribution_linear(_t(spark, data_dir, "monthly_series"), _bundles(spark, data_dir))


def attribution_global(spark, data_dir):
    return _explain.attribution_global(attribution_linear(spark, data_dir))


def attribution_interactions(spark, data_dir):
    return _explain.attribution_interactions(attribution_linear(spark, data_dir))


def attribution_sampled(spark, data_dir):
    return _explain.attribution_sampled(_t(spark, data_dir, "monthly_series"), _bundles(spark, data_dir))


def local_surrogate(spark, data_dir):
    return _explain.local_surrogate(_t(spark, data_dir, "monthly_series"), _bundles(spark, data_dir))


def local_surrogate_summary(spark, data_dir):
    return _explain.local_surrogate_summary(local_surrogate(spark, data_dir))


def unscale_surrogate_bounds(spark, data_dir):
    return _explain.unscale_surrogate_bounds(_t(spark, data_dir, "monthly_series"), _bundles(spark, data_dir))


def forecast_briefing(spark, data_dir):
    ms = _t(spark, data_dir, "monthly_series")
    reg = _t(spark, data_dir, "model_registry")
    bundles = registry.scoring_bundles(reg)
    contrib = _explain.attribution_linear(ms, bundles)
    return _explain.forecast_briefing(reg, bundles, ms, series.target_profile(ms), contrib)


# --- end-to-end flows ---------------------------------------------------------------------------------



def vintage_quality_report(spark, data_dir):
    return _production.vintage_quality_report(spark.read.parquet(f"{data_dir.rstrip('/')}/deal_ledger.parquet"))


def vintage_features(spark, data_dir):
    return _production.vintage_features(_t(spark, data_dir, "deal_ledger"), _t(spark, data_dir, "closed_actuals"))


def train_and_register(spark, data_dir):
    """Train a model for every series, store it in the kept registry as a new version and return the new versions."""
    fitted = _production.train_models(_t(spark, data_dir, "monthly_series"), _t(spark, data_dir, "model_config"))
    table = lasting_dir(spark, "models", f"{data_dir.rstrip('/')}/model_registry.parquet")
    return registry.store_models(spark, table, fitted, _t(spark, data_dir, "model_registry"))


def retrain_and_promote(spark, data_dir):
    """Refit every registered model, store those that beat the version in use, and return the comparison."""
    ms, reg = _t(spark, data_dir, "monthly_series"), _t(spark, data_dir, "model_registry")
    fresh = written(_production.challengers(ms, reg), "challengers")
    report = written(_production.compare_with_challengers(ms, reg, fresh), "promotions")
    better = fresh.join(report.filter("promoted").select("model_name"), "model_name", "left_semi")
    registry.promote_models(spark, lasting_dir(spark, "promoted-models", f"{data_dir.rstrip('/')}/model_registry.parquet"), better, reg)
    return report


def recursive_forecast_publish(spark, data_dir):
    return _production.recursive_forecast_publish(_t(spark, data_dir, "monthly_series"), _t(spark, data_dir, "model_registry"))


def model_search_backtest(spark, data_dir):
    return _production.model_search_backtest(_t(spark, data_dir, "monthly_series"))


def forecast_direct(spark, data_dir):
    return _production.forecast_direct(_t(spark, data_dir, "monthly_series"))


def projected_feature_forecast(spark, data_dir):
    return _production.projected_feature_forecast(_t(spark, data_dir, "monthly_series"))


def forecast_output(spark, data_dir):
    return _production.forecast_output(
        _t(spark, data_dir, "deal_ledger"), _t(spark, data_dir, "monthly_series"), _t(spark, data_dir, "model_registry")
    )


def explanation_report(spark, data_dir):
    return _production.explanation_report(_t(spark, data_dir, "model_registry"), _t(spark, data_dir, "monthly_series"))


def monthly_production_run(spark, data_dir):
    return _production.monthly_production_run(
        _t(spark, data_dir, "landing_files"), _t(spark, data_dir, "deal_ledger"), _t(spark, data_dir, "monthly_series"),
        _t(spark, data_dir, "model_registry"), _t(spark, data_dir, "model_config"), _ledger_tables(spark, data_dir, "tables"),
    )
