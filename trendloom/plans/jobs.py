"""Batch jobs and table refreshes as functions of ``(spark, root)``.

Each call writes into a new store under the session's shared checkpoint
folder and returns what the job reports (its log entries or the rows of the
table it wrote), read back from the store.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import days_before
from trendloom.jobs import dashboard as DJ
from trendloom.jobs import pipelines as J
from trendloom.operators import anomalies as A
from trendloom.operators import dashboards as D
from trendloom.operators import deliveries as I
from trendloom.operators import forecast as FC
from trendloom.operators import monitoring as M
from trendloom.operators import selection as SE
from trendloom.operators import spellings as SP
from trendloom.operators.campaigns import rank_campaigns, regional_forecasts
from trendloom.operators.prepare import prepare_panel, select_terms
from trendloom.plans.defaults import AS_OF, FORECAST_HORIZON, SINCE
from trendloom.plans.forecasting import drift_forecast_of
from trendloom.plans.queries import panel, watchlist
from trendloom.session import fresh_store_root
from trendloom.sources.schemas import PANEL
from trendloom.sources.store import Store
from trendloom.sources.tables import read_table, read_term_interest, table_path


def complete_run(spark: SparkSession, root: str) -> DataFrame:
    store = fresh_store_root(spark, "complete-run")
    return J.run_complete_pipeline(spark, table_path(root, "term_interest"), store, since=SINCE.isoformat())


def simplified_run(spark: SparkSession, root: str) -> DataFrame:
    store = fresh_store_root(spark, "simplified-run")
    return J.run_simplified_pipeline(spark, table_path(root, "term_interest"), store, since=SINCE.isoformat())


def retrain_models(spark: SparkSession, root: str) -> DataFrame:
    return J.retrain(spark, panel(spark, root), fresh_store_root(spark, "retrain"))


def ensure_production_forecaster(spark: SparkSession, root: str) -> DataFrame:
    store = fresh_store_root(spark, "production")
    return J.ensure_forecaster(spark, panel(spark, root), store, watchlist=watchlist(spark, root))


def ensure_anomaly_table(spark: SparkSession, root: str) -> DataFrame:
    return J.ensure_anomalies(spark, panel(spark, root), fresh_store_root(spark, "anomalies"))


def refresh_monitoring_dashboard(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, fresh_store_root(spark, "monitoring"))
    store.replace("monitoring_dashboard", M.health_metrics(panel(spark, root), AS_OF))
    return store.read("monitoring_dashboard")


def generate_weekly_report(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, fresh_store_root(spark, "weekly-report"))
    store.replace("weekly_reports", M.weekly_report(panel(spark, root), AS_OF))
    return store.read("weekly_reports")


def publish_dashboard_views(spark: SparkSession, root: str) -> DataFrame:
    """Store the panel, its anomalies and forecasts, and publish views that read only those."""
    store = Store(spark, fresh_store_root(spark, "views"))
    store.write_panel(panel(spark, root), J.PANEL_TABLE)
    p = store.read(J.PANEL_TABLE, PANEL)
    store.replace(J.ANOMALY_TABLE, A.anomaly_table(p))
    anomalies = store.read(J.ANOMALY_TABLE)
    store.replace("forecasts", drift_forecast_of(p).drop("h", "model_name"))
    forecasts = store.read("forecasts")
    return D.publish_views(spark, DJ.dashboard_views(p, anomalies, forecasts, AS_OF)).orderBy(F.col("view_name"))


def refresh_dashboard_store(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all tables, the model and the views of the dashboard; what each object holds."""
    store = fresh_store_root(spark, "dashboard")
    return DJ.refresh_dashboard_store(spark, read_term_interest(spark, root), store, AS_OF, SINCE)


def ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Store current and invalid deliveries apart, and report per day what became of every row."""
    store = Store(spark, fresh_store_root(spark, "intake"))
    raw = read_table(spark, root, "term_interest")
    store.replace("quarantined_deliveries", I.invalid_deliveries(raw))
    store.replace("current_deliveries", I.current_deliveries(raw))
    return I.delivery_report(raw, store.read("current_deliveries"))


def retrain_and_close_run(spark: SparkSession, root: str) -> DataFrame:
    """Retrain as the next run of the stored retraining log; the state of every run in it."""
    store = Store(spark, fresh_store_root(spark, "retrain-live"))
    store.append(J.RETRAIN_LOG_NAME, read_table(spark, root, "retrain_log"))
    start = datetime(2027, 2, 1, tzinfo=timezone.utc)
    return J.retrain_live(store, panel(spark, root), iter((start, start + timedelta(minutes=10))).__next__)


def production_forecast_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Outlook of the production terms by the stored automatic forecaster."""
    store, rows = fresh_store_root(spark, "outlook"), panel(spark, root)
    J.ensure_forecaster(spark, rows, store)
    forecast = FC.forecast(Store(spark, store).load_model(J.PRODUCTION_MODEL), FORECAST_HORIZON)
    return FC.forecast_outlook(FC.forecast_range(forecast), select_terms(rows, forecast.select("term")))


def fallback_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the watchlist terms for when no production forecaster can be trained."""

    def unavailable(_: DataFrame) -> DataFrame:
        raise RuntimeError("the production forecaster is not available")

    store = fresh_store_root(spark, "fallback")
    J.ensure_forecaster(spark, panel(spark, root), store, watchlist=watchlist(spark, root), train=unavailable)
    forecast = FC.forecast(Store(spark, store).load_model(J.FALLBACK_MODEL))
    return forecast.select("model_name", "term", *FC.FORECAST_COLUMNS)


def unify_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Store the panel of merged terms and the spellings behind them; what merging changes per term."""
    store, raw = Store(spark, fresh_store_root(spark, "spellings")), read_term_interest(spark, root)
    store.replace("term_spellings", SP.term_spellings(raw))
    spellings = store.read("term_spellings")
    store.write_panel(prepare_panel(SP.with_unified_terms(raw, spellings), since=SINCE), "unified_terms_panel")
    return SP.merged_terms(spellings)


def promote_forecasters(spark: SparkSession, root: str) -> DataFrame:
    """Try every configuration on each term's last weeks; store the best one, trained on all weeks."""
    store = Store(spark, fresh_store_root(spark, "promotion"))
    store.replace("regular_series", FC.regularize(panel(spark, root)))
    series, configs = store.read("regular_series"), FC.configs_from_table(read_table(spark, root, "model_configs"))
    store.replace("forecaster_trials", SE.trial_errors(series, configs))
    trials = store.read("forecaster_trials")
    store.save_model("promoted_forecasters", SE.fit_chosen(series, trials, configs, FORECAST_HORIZON))
    return trials


def plan_regional_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every current term in every region, and rank each region's terms by expected growth."""
    store = Store(spark, fresh_store_root(spark, "campaigns"))
    store.replace("regional_forecasts", regional_forecasts(panel(spark, root), days_before(AS_OF, 56)))
    return rank_campaigns(store.read("regional_forecasts"))
