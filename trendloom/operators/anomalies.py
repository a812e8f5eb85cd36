"""Anomaly detection: signed z-scores against each term's normal interest.

All four operators are projections and filters over the panel: the panel rows
already carry their term's mean and deviation, so nothing here shuffles
except the final ordering of a top-k or a per-severity count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import SEVERITIES, SEVERITY_DEFAULT, ladder, ratio


def z_score() -> Column:
    """``(score - avg_score) / score_stddev``; null for a null score or zero deviation."""
    return ratio(F.col("score") - F.col("avg_score"), F.col("score_stddev"))


def severity(z: Column, moderate: float = 2, severe: float = 3) -> Column:
    """``SEVERE`` above ``severe``, ``MODERATE`` above ``moderate``, else ``MILD``."""
    return ladder(F.abs(z), [(severe, SEVERITIES[0][1]), (moderate, SEVERITIES[1][1])], SEVERITY_DEFAULT)


def score_anomalies(panel: DataFrame, moderate: float = 2, severe: float = 3) -> DataFrame:
    """Every panel row with its signed ``z_score`` and ``severity``."""
    scored = panel.withColumn("z_score", z_score())
    return scored.select(
        "term",
        "week",
        "dma_name",
        "score",
        "avg_score",
        "score_stddev",
        "z_score",
        severity(F.col("z_score"), moderate, severe).alias("severity"),
    )


def top_anomalies(panel: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flagged outliers with the largest absolute z-score.

    Ties go by term, week and region. The plan is a filter and one
    ``TakeOrderedAndProject``: each partition keeps k rows.
    """
    flagged = panel.where(F.col("is_statistical_outlier"))
    scored = score_anomalies(flagged)
    return scored.orderBy(
        F.abs(F.col("z_score")).desc_nulls_last(), "term", "week", "dma_name"
    ).limit(k)


def anomaly_table(panel: DataFrame, threshold: float = 2) -> DataFrame:
    """All panel rows with ``abs(z_score) > threshold``, tagged ``STATISTICAL``."""
    scored = score_anomalies(panel)
    return scored.where(F.abs(F.col("z_score")) > F.lit(threshold)).withColumn(
        "anomaly_type", F.lit("STATISTICAL")
    )


def severity_counts(anomalies: DataFrame) -> DataFrame:
    """Rows per severity, most frequent first, ties by severity."""
    counts = anomalies.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("severity").asc())
