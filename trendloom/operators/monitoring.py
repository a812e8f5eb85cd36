"""Monitoring: health metrics of the panel, the weekly report and run-log views.

Each metric table comes from one global aggregate over the panel, turned into
tall ``(monitoring_date, metric_category, metric_name, metric_value, status)``
rows with ``inline``, so the panel is scanned once however many metrics there
are.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import as_date, days_before, ladder, one_decimal_text

# Status ladders of the metrics (strict comparisons, tested in order).
VOLUME_STATUS = [(1000, "OPTIMAL"), (100, "ACCEPTABLE")]
COVERAGE_STATUS = [(50, "OPTIMAL"), (10, "ACCEPTABLE")]
READINESS_DEFAULT = "NEEDS_ATTENTION"
MISSING_STATUS = [(100, "CRITICAL"), (10, "WARNING")]
# Model AIC status: lower is better, so these thresholds are upper bounds.
AIC_STATUS = [(100, "OPTIMAL"), (500, "ACCEPTABLE")]
AIC_DEFAULT = "NEEDS_ATTENTION"

METRIC_COLUMNS = ["monitoring_date", "metric_category", "metric_name", "metric_value", "status"]


def _metric(category: str, name: str, value: Column, status: Column) -> Column:
    return F.struct(
        F.lit(category).alias("metric_category"),
        F.lit(name).alias("metric_name"),
        value.cast("double").alias("metric_value"),
        status.alias("status"),
    )


def _tall(agg: DataFrame, metrics: list[Column], as_of) -> DataFrame:
    rows = agg.select(F.inline(F.array(*metrics)))
    return rows.select(as_date(as_of).alias("monitoring_date"), *METRIC_COLUMNS[1:])


def readiness_metrics(panel: DataFrame, as_of: str | date, recent_days: int = 30) -> DataFrame:
    """Volume, term coverage and rows of the last ``recent_days`` days, with a status."""
    agg = panel.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("term").alias("terms"),
        F.count_if(F.col("week") >= days_before(as_of, recent_days)).alias("recent"),
    )
    metrics = [
        _metric("DATA_QUALITY", "TOTAL_RECORDS", F.col("n"), ladder(F.col("n"), VOLUME_STATUS, READINESS_DEFAULT)),
        _metric(
            "DATA_COVERAGE", "UNIQUE_TERMS", F.col("terms"), ladder(F.col("terms"), COVERAGE_STATUS, READINESS_DEFAULT)
        ),
        _metric("DATA_FRESHNESS", "LATEST_DATE", F.col("recent"), F.lit("NORMAL")),
    ]
    return _tall(agg, metrics, as_of)


def health_metrics(panel: DataFrame, as_of: str | date) -> DataFrame:
    """Rows, distinct terms, distinct regions and null scores, with a status."""
    agg = panel.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("term").alias("terms"),
        F.count_distinct("dma_name").alias("dmas"),
        F.count_if(F.col("score").isNull()).alias("missing"),
    )
    metrics = [
        _metric("DATA_STATS", "TOTAL_RECORDS", F.col("n"), F.lit("NORMAL")),
        _metric("TERM_STATS", "UNIQUE_TERMS", F.col("terms"), F.lit("NORMAL")),
        _metric("DMA_STATS", "UNIQUE_DMAS", F.col("dmas"), F.lit("NORMAL")),
        _metric(
            "DATA_QUALITY", "MISSING_VALUES", F.col("missing"), ladder(F.col("missing"), MISSING_STATUS, "NORMAL")
        ),
    ]
    return _tall(agg, metrics, as_of)


def aic_status(aic: Column) -> Column:
    """``OPTIMAL`` below 100, ``ACCEPTABLE`` below 500, else ``NEEDS_ATTENTION``."""
    return (
        F.when(aic < AIC_STATUS[0][0], AIC_STATUS[0][1])
        .when(aic < AIC_STATUS[1][0], AIC_STATUS[1][1])
        .otherwise(AIC_DEFAULT)
    )


def model_health(panel: DataFrame, diagnostics: DataFrame, as_of: str | date) -> DataFrame:
    """Health metrics plus the model's mean AIC with its status."""
    mean_aic = diagnostics.agg(F.avg("AIC").alias("aic"))
    model_row = _tall(mean_aic, [_metric("MODEL_STATS", "MODEL_AIC", F.col("aic"), aic_status(F.col("aic")))], as_of)
    return health_metrics(panel, as_of).unionByName(model_row)


def weekly_report(panel: DataFrame, as_of: str | date, days: int = 7) -> DataFrame:
    """One row over weeks since ``as_of - days``: terms, regions, mean score and a sentence."""
    recent = panel.where(F.col("week") >= days_before(as_of, days))
    agg = recent.agg(
        F.count_distinct("term").alias("total_terms"),
        F.count_distinct("dma_name").alias("total_dmas"),
        F.avg("score").alias("avg_score"),
    )
    insight = F.concat(
        F.lit("Weekly analysis completed. "),
        F.col("total_terms").cast("string"),
        F.lit(" terms tracked across "),
        F.col("total_dmas").cast("string"),
        F.lit(" DMAs with average score of "),
        one_decimal_text(F.col("avg_score")),
        F.lit("."),
    )
    return agg.select(
        as_date(as_of).alias("report_date"),
        F.lit("WEEKLY").alias("report_period"),
        "total_terms",
        "total_dmas",
        "avg_score",
        insight.alias("generated_insight"),
    )


def step_durations(log: DataFrame, pipeline: str = "complete_pipeline") -> DataFrame:
    """Every entry of ``pipeline`` with its duration in whole seconds, by start time."""
    # Integral division truncates toward zero, so a negative span stays negative.
    seconds = F.expr("(unix_micros(end_time) - unix_micros(start_time)) div 1000000")
    rows = log.where(F.col("pipeline_name") == pipeline)
    return rows.select(
        "entry_id",
        "run_id",
        "step_name",
        "status",
        "message",
        "start_time",
        seconds.alias("duration_seconds"),
        "seq",
    ).orderBy("start_time", "seq").drop("seq")


def latest_step_status(log: DataFrame) -> DataFrame:
    """Per step name, the status of its latest entry (start time, then seq, then id)."""
    latest = F.max_by(F.struct("status", "entry_id"), F.struct("start_time", "seq", "entry_id"))
    return log.groupBy("step_name").agg(latest.alias("e")).select(
        "step_name", F.col("e.status").alias("status"), F.col("e.entry_id").alias("entry_id")
    )


def close_run(
    log: DataFrame, procedure: str, end_time: datetime, status: str, message: str | None
) -> DataFrame:
    """Set end time, status and message on the procedure's rows at its latest start time.

    The latest start time is a one-row aggregate joined back on the procedure
    name; every other row passes through unchanged.
    """
    latest = (
        log.where(F.col("procedure_name") == procedure)
        .agg(F.max("start_time").alias("latest_start"))
        .withColumn("procedure_name", F.lit(procedure))
    )
    marked = log.join(latest, "procedure_name", "left")
    hit = F.coalesce(F.col("start_time") == F.col("latest_start"), F.lit(False))
    updates = {"end_time": end_time, "status": status, "message": message}
    out = []
    for name, dtype in log.dtypes:
        if name in updates:
            out.append(F.when(hit, F.lit(updates[name]).cast(dtype)).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return marked.select(*out)


def run_states(log: DataFrame) -> DataFrame:
    """Current state of each run: its entry with the greatest ``entry_id``."""
    latest = F.max_by(
        F.struct("procedure_name", "start_time", "end_time", "status", "message"), F.col("entry_id")
    )
    return log.groupBy("run_id").agg(latest.alias("e")).select("run_id", "e.*")
