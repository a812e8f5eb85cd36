"""One refresh of everything the dashboard reads: tables, model and views over them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs.pipelines import ANOMALY_TABLE, PRODUCTION_MODEL, save_fitted, train_production
from trendloom.operators import anomalies as A
from trendloom.operators import dashboards as D
from trendloom.operators import explore as E
from trendloom.operators import forecast as FC
from trendloom.operators import monitoring as M
from trendloom.operators import trends as W
from trendloom.operators.prepare import prepare_panel
from trendloom.sources.schemas import PANEL
from trendloom.sources.store import Store

DASHBOARD_PANEL = "preprocessed_terms_optimized"
MONITORING_TABLE, REPORT_TABLE = "monitoring_dashboard", "weekly_reports"


def dashboard_views(
    panel: DataFrame, anomalies: DataFrame, forecasts: DataFrame, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """The eight named dashboard views over a panel, its anomaly table and forecasts."""
    return {
        "view_top_terms": lambda: D.view_top_terms(panel),
        "view_recent_trends": lambda: D.view_recent_trends(panel, as_of),
        "dashboard_top_terms": lambda: D.dashboard_top_terms(panel),
        "dashboard_forecasts": lambda: D.dashboard_forecasts(forecasts, E.most_frequent_terms(panel)),
        "dashboard_anomalies": lambda: D.dashboard_anomalies(anomalies),
        "dashboard_dma_analysis": lambda: D.dashboard_dma_analysis(panel),
        "dashboard_summary": lambda: D.dashboard_summary(panel, anomalies, as_of),
        "dashboard_trending_terms": lambda: W.trending_terms(panel, as_of),
    }


def contents(objects: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct terms of each named object, null where it has no terms, in one job."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("term").alias("term_count"))
        if "term" in df.columns
        else df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("term_count", F.lit(None).cast("bigint"))
        for df in objects.values()
    ]
    named = [count.select(F.lit(name).alias("object_name"), "*") for name, count in zip(objects, counts)]
    return reduce(DataFrame.unionByName, named)


def refresh_dashboard_store(
    spark: SparkSession,
    raw: DataFrame,
    store_root: str,
    as_of: date,
    since: str | date,
    train: Callable[[DataFrame], DataFrame] = train_production,
) -> DataFrame:
    """Rebuild all that the dashboard reads, in the order of what depends on what.

    Only the panel reads raw rows; the model, the anomaly, monitoring and report
    tables follow from the stored panel, and the views from stored tables. Each
    replaces its predecessor when it is complete, so a failure leaves the old
    one readable. A view that cannot be made is logged and left out. Returns
    what each object holds.
    """
    store = Store(spark, store_root)
    store.write_panel(prepare_panel(raw, since), DASHBOARD_PANEL)
    panel = store.read(DASHBOARD_PANEL, PANEL)
    save_fitted(store, PRODUCTION_MODEL, train(panel))
    tables = {
        ANOMALY_TABLE: A.anomaly_table(panel),
        MONITORING_TABLE: M.health_metrics(panel, as_of),
        REPORT_TABLE: M.weekly_report(panel, as_of),
    }
    for name, rows in tables.items():
        store.replace(name, rows)
    stored = {name: store.read(name) for name in tables}
    model = store.load_model(PRODUCTION_MODEL)
    views = D.publish_views(spark, dashboard_views(panel, stored[ANOMALY_TABLE], FC.forecast(model), as_of))
    published = {name: spark.table(name) for (name,) in views.collect()}
    return contents({DASHBOARD_PANEL: panel, PRODUCTION_MODEL: model} | stored | published)
