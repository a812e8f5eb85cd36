"""Dashboard views over the panel, the anomaly table and forecasts.

Views are lazy DataFrames; ``publish_views`` registers them by name so that
SQL users and BI tools can query them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.columns import as_date, days_before, ladder
from trendloom.operators.explore import PAIR, pair_stats
from trendloom.operators.prepare import select_terms

log = logging.getLogger(__name__)

# Predicted interest level of a forecast value (not the panel's score ladder).
FORECAST_LEVELS = [(70, "VERY_HIGH"), (50, "HIGH"), (30, "MEDIUM")]
FORECAST_LEVEL_DEFAULT = "LOW"

# Action shown for each anomaly severity.
ANOMALY_ACTIONS = {
    "SEVERE": "Immediate attention needed - consider investigating the cause",
    "MODERATE": "Monitor closely - may indicate emerging trends",
}
ANOMALY_ACTION_DEFAULT = "Note for future reference"


def view_top_terms(panel: DataFrame, min_avg: float = 20) -> DataFrame:
    """Series with mean above ``min_avg``: ``avg_score, week_count``, highest first."""
    stats = pair_stats(panel, PAIR, "avg_score", None, "week_count")
    return stats.where(F.col("avg_score") > min_avg).orderBy(F.col("avg_score").desc(), *PAIR)


def view_recent_trends(
    panel: DataFrame, as_of: str | date, days: int = 90, min_points: int = 8
) -> DataFrame:
    """Terms active since ``as_of - days`` by their recent peak score."""
    recent = panel.where(F.col("week") >= days_before(as_of, days))
    stats = recent.groupBy("term").agg(
        F.max("score").alias("recent_score"),
        F.avg("score").alias("avg_score"),
        F.count(F.lit(1)).alias("data_points"),
    )
    return stats.where(F.col("data_points") > min_points).orderBy(
        F.col("recent_score").desc_nulls_last(), "term"
    )


def dashboard_top_terms(panel: DataFrame, min_avg: float = 20) -> DataFrame:
    """Series with mean above ``min_avg`` with peak and coverage."""
    stats = pair_stats(panel, PAIR, "avg_score", "max_score", "weeks_in_data")
    return stats.where(F.col("avg_score") > min_avg)


def dashboard_forecasts(forecast: DataFrame, terms=None) -> DataFrame:
    """Forecast rows of the given terms with a ``predicted_interest_level``."""
    rows = select_terms(forecast, terms)
    return rows.select(
        "term",
        "forecast_timestamp",
        "forecast_value",
        "confidence_interval_lower_bound",
        "confidence_interval_upper_bound",
        ladder(F.col("forecast_value"), FORECAST_LEVELS, FORECAST_LEVEL_DEFAULT).alias(
            "predicted_interest_level"
        ),
    )


def dashboard_anomalies(anomalies: DataFrame) -> DataFrame:
    """Severe and moderate anomalies with the action for their severity."""
    action = F.when(F.col("severity") == "SEVERE", ANOMALY_ACTIONS["SEVERE"]).when(
        F.col("severity") == "MODERATE", ANOMALY_ACTIONS["MODERATE"]
    ).otherwise(ANOMALY_ACTION_DEFAULT)
    rows = anomalies.where(F.col("severity").isin("SEVERE", "MODERATE"))
    return rows.select(
        "term", "week", "dma_name", "score", "anomaly_type", "severity", action.alias("recommendation")
    )


def dashboard_dma_analysis(panel: DataFrame, min_terms: int = 5, min_avg: float = 15) -> DataFrame:
    """Regions with more than ``min_terms`` terms and mean above ``min_avg``."""
    stats = panel.groupBy("dma_name").agg(
        F.count_distinct("term").alias("unique_terms"),
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
    )
    return stats.where((F.col("unique_terms") > min_terms) & (F.col("avg_score") > min_avg))


def dashboard_summary(panel: DataFrame, anomalies: DataFrame, as_of: str | date) -> DataFrame:
    """One row: terms, mean score, anomaly counts and regions with a score above 20.

    Panel and anomaly rows are unioned into one projection and reduced by a
    single global aggregate, so no join between the two is needed.
    """
    from_panel = panel.select(
        "term",
        F.col("score").cast("double").alias("score"),
        F.when(F.col("score") > 20, F.col("dma_name")).alias("active_dma"),
        F.lit(False).alias("is_anomaly"),
        F.lit(False).alias("is_severe"),
    )
    from_anomalies = anomalies.select(
        F.lit(None).cast("string").alias("term"),
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("active_dma"),
        F.lit(True).alias("is_anomaly"),
        (F.col("severity") == "SEVERE").alias("is_severe"),
    )
    both = from_panel.unionByName(from_anomalies)
    return both.agg(
        F.count_distinct("term").alias("total_terms"),
        F.avg("score").alias("overall_avg_score"),
        F.count_if(F.col("is_anomaly")).alias("total_anomalies"),
        F.count_if(F.col("is_severe")).alias("severe_anomalies"),
        F.count_distinct("active_dma").alias("total_dmas"),
    ).withColumn("last_updated", as_date(as_of))


def preview(view: DataFrame, order_by: str, keys: Sequence[str] = (), k: int = 5) -> DataFrame:
    """The top ``k`` rows of a view by ``order_by`` descending, ties by ``keys``."""
    return view.orderBy(F.col(order_by).desc_nulls_last(), *[F.col(c) for c in keys]).limit(k)


def publish_views(
    spark: SparkSession, views: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Register each view under its name; one failure does not stop the rest.

    Returns one row per view that was created, with its name; errors are logged.
    """
    created = []
    for name, build in views.items():
        try:
            build().createOrReplaceTempView(name)
            created.append((name,))
        except Exception:
            log.exception("view %s was not created", name)
    return spark.createDataFrame(created, "view_name string")
