"""Standard reports as functions of ``(spark, root)``.

``root`` is a folder holding the input tables as ``<name>.parquet``
(``term_interest``, ``watchlist``, ``model_configs``, ``step_log``,
``retrain_log``). Each function reads what it needs, builds the panel with the
standard cutoff, and returns a DataFrame that is computed when it is used; small
aggregates, such as term counts, may run before. Jobs that write tables or models put them in a new store under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators import anomalies as A
from trendloom.operators import comparisons as C
from trendloom.operators import dashboards as D
from trendloom.operators import events as V
from trendloom.operators import explore as E
from trendloom.operators import forecast as FC
from trendloom.operators import insights as I
from trendloom.operators import monitoring as M
from trendloom.operators import prepare as P
from trendloom.operators import trends as W
from trendloom.operators.restatements import restated_reports as restated
from trendloom.plans.defaults import AS_OF, SINCE
from trendloom.session import fresh_store_root
from trendloom.sources.store import Store
from trendloom.sources.tables import read_table, read_term_interest


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The prepared panel of ``<root>/term_interest.parquet`` since the standard cutoff."""
    return P.prepare_panel(read_term_interest(spark, root), since=SINCE)


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def watch_terms(spark: SparkSession, root: str) -> DataFrame:
    return watchlist(spark, root).select("term")


# preparation -------------------------------------------------------------------
def prepare_panel(spark: SparkSession, root: str) -> DataFrame:
    """Build the panel, write it partitioned by week to a new store, and read it back."""
    from trendloom.session import fresh_store_root
    from trendloom.sources.schemas import PANEL
    from trendloom.sources.store import Store

    store = Store(spark, fresh_store_root(spark, "panel"))
    store.write_panel(panel(spark, root))
    return store.read("preprocessed_terms", PANEL)


def term_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.term_stats(read_term_interest(spark, root))


def term_history(spark: SparkSession, root: str) -> DataFrame:
    return P.term_history(panel(spark, root), watch_terms(spark, root))


# exploration -------------------------------------------------------------------
def top_series(spark: SparkSession, root: str) -> DataFrame:
    return E.top_series(panel(spark, root))


def region_ranking(spark: SparkSession, root: str) -> DataFrame:
    return E.region_ranking(panel(spark, root))


def approx_region_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_region_term_counts(panel(spark, root))


def region_skew(spark: SparkSession, root: str) -> DataFrame:
    return E.region_skew(panel(spark, root))


def list_terms(spark: SparkSession, root: str) -> DataFrame:
    return E.list_terms(panel(spark, root))


def watchlist_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.term_counts(panel(spark, root), watch_terms(spark, root))


def most_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    return E.most_frequent_terms(panel(spark, root))


def select_model_terms(spark: SparkSession, root: str) -> DataFrame:
    return E.select_model_terms(panel(spark, root), watch_terms(spark, root))


def forecastable_terms(spark: SparkSession, root: str) -> DataFrame:
    return E.forecastable_terms(panel(spark, root))


def watchlist_regions(spark: SparkSession, root: str) -> DataFrame:
    return E.watchlist_regions(panel(spark, root), watch_terms(spark, root))


def latest_actuals(spark: SparkSession, root: str) -> DataFrame:
    return E.latest_actuals(panel(spark, root))


# anomalies ---------------------------------------------------------------------
def score_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return A.score_anomalies(panel(spark, root))


def top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return A.top_anomalies(panel(spark, root))


def build_anomaly_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored anomaly table and return its rows."""
    store = Store(spark, fresh_store_root(spark, "anomalies"))
    store.replace("anomaly_detection_results", A.anomaly_table(panel(spark, root)))
    return store.read("anomaly_detection_results")


def severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.severity_counts(A.anomaly_table(panel(spark, root)))


# trends and insights -----------------------------------------------------------
def rolling_baseline(spark: SparkSession, root: str) -> DataFrame:
    return W.rolling_baseline(panel(spark, root), AS_OF)


def trending_terms(spark: SparkSession, root: str) -> DataFrame:
    return W.trending_terms(panel(spark, root), AS_OF)


def trending_terms_last(spark: SparkSession, root: str) -> DataFrame:
    return W.trending_terms_last(panel(spark, root), AS_OF)


def strong_series(spark: SparkSession, root: str) -> DataFrame:
    return I.strong_series(panel(spark, root))


def series_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return I.recommend(I.strong_pairs(panel(spark, root))).select(
        "term", "dma_name", "avg_score", "max_score", "trend", "recommendation"
    )


def growth_correlation(spark: SparkSession, root: str) -> DataFrame:
    return I.growth_for_strong_series(panel(spark, root), "month")


def growth_correlation_elapsed(spark: SparkSession, root: str) -> DataFrame:
    return I.growth_for_strong_series(panel(spark, root), "elapsed")


def strong_series_insights(spark: SparkSession, root: str) -> DataFrame:
    return I.strong_series_insights(panel(spark, root))


def pivot_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return I.pivot_watchlist(panel(spark, root), watchlist(spark, root))


def term_correlations(spark: SparkSession, root: str) -> DataFrame:
    return I.term_correlations(panel(spark, root), watchlist(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return I.correlation_matrix(term_correlations(spark, root), watchlist(spark, root))


# dashboards --------------------------------------------------------------------
def view_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return D.view_top_terms(panel(spark, root))


def view_recent_trends(spark: SparkSession, root: str) -> DataFrame:
    return D.view_recent_trends(panel(spark, root), AS_OF)


def dashboard_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return D.dashboard_top_terms(panel(spark, root))


def dashboard_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return D.dashboard_anomalies(A.anomaly_table(panel(spark, root)))


def dashboard_dma_analysis(spark: SparkSession, root: str) -> DataFrame:
    return D.dashboard_dma_analysis(panel(spark, root))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    return D.dashboard_summary(p, A.anomaly_table(p), AS_OF)


def preview_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return D.preview(D.dashboard_top_terms(panel(spark, root)), "avg_score", ["term", "dma_name"])


# monitoring --------------------------------------------------------------------
def readiness_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.readiness_metrics(panel(spark, root), AS_OF)


def step_durations(spark: SparkSession, root: str) -> DataFrame:
    return M.step_durations(read_table(spark, root, "step_log"))


def latest_step_status(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_step_status(read_table(spark, root, "step_log"))


def retrain_run_states(spark: SparkSession, root: str) -> DataFrame:
    return M.run_states(read_table(spark, root, "retrain_log"))


CLOSE_END_TIME = datetime(2027, 2, 1, tzinfo=timezone.utc)


def close_retrain_run(spark: SparkSession, root: str) -> DataFrame:
    """Close the latest ``simple_retrain_models`` run and persist the updated log."""
    from trendloom.jobs.pipelines import RETRAIN_LOG_NAME, close_retraining

    log = read_table(spark, root, "retrain_log")
    store = Store(spark, fresh_store_root(spark, "retrain-log"))
    store.append(RETRAIN_LOG_NAME, log)
    return close_retraining(
        store, "simple_retrain_models", CLOSE_END_TIME, "COMPLETED", "Models retrained successfully", log.schema
    )


# comparisons across series ------------------------------------------------------
def trend_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Trend alerts of every past week, and how often the growth lasted."""
    return W.trend_alert_history(panel(spark, root))


def leading_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten terms that best announce each watchlist term two to four weeks ahead."""
    return C.leading_terms(FC.regularize(panel(spark, root)), watch_terms(spark, root))


def region_similarity(spark: SparkSession, root: str) -> DataFrame:
    """How alike each two regions are in what they search for."""
    return C.region_similarity(panel(spark, root))


# events and restatements ---------------------------------------------------------
def anomaly_events(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies as events: when they began and ended, and how many regions saw them."""
    return V.anomaly_events(panel(spark, root))


def level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting changes of level in each term's history in each region."""
    pair = ("term", "dma_name")
    return V.level_shifts(FC.decompose(FC.regularize(panel(spark, root), pair), pair), pair)


def restated_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every past weekly report as published, beside the figures known today."""
    return restated(read_table(spark, root, "term_interest"), SINCE)
