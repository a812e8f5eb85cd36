"""Choose for every term the forecaster that did best on weeks it had not seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.operators.forecast import ModelConfig, decompose, drift_forecast, fit_drift, fit_models, forecast

DRIFT = "drift_walk"


def _split(series: DataFrame, held_back: int, min_weeks: int) -> DataFrame:
    """``series`` with ``held`` weeks marked, and the last week that a trial may learn from.

    An interpolated week before the held-back ones was drawn towards them. Such
    weeks at the end of what remains are left out of training.
    """
    term = Window.partitionBy("term")
    place = F.row_number().over(term.orderBy(F.col("week").desc()))
    marked = series.withColumn("held", place <= held_back).withColumn("n", F.count(F.lit(1)).over(term))
    known = F.when(~F.col("held") & ~F.col("interpolated"), F.col("week"))
    return marked.where(F.col("n") >= min_weeks).withColumn("learned_until", F.max(known).over(term))


def trial_errors(series: DataFrame, configs: Sequence[ModelConfig], held_back: int = 12, min_weeks: int = 65) -> DataFrame:
    """Mean absolute error of every candidate on the last ``held_back`` weeks of each term, and which is ``chosen``.

    ``series`` is the output of ``regularize`` by term. Candidates are ``configs``
    and the random walk with drift; they are judged on observed weeks only. Terms
    with fewer than ``min_weeks`` weeks get the drift walk untried; a single week
    gives no row. ``min_weeks`` must exceed ``held_back``.
    """
    split = _split(series, held_back, min_weeks)
    train = split.where(F.col("week") <= F.col("learned_until"))
    last = F.max("learned_until")
    steps = split.groupBy("term").agg((F.datediff(F.max("week"), last) / 7).cast("int").alias("horizon"))
    searched, walks = (m.drop("horizon").join(steps, "term") for m in (fit_models(decompose(train), configs), fit_drift(train, DRIFT)))
    values = forecast(searched).unionByName(drift_forecast(walks)).withColumnRenamed("forecast_timestamp", "timestamp")
    judged = split.where(F.col("held") & ~F.col("interpolated")).join(values, ["term", "timestamp"])
    error = F.avg(F.abs(F.col("score") - F.col("forecast_value")))
    errors = judged.groupBy("term", "model_name").agg(F.nullif(error, F.lit(float("nan"))).alias("mean_absolute_error"))

    names = F.array(*[F.lit(name) for name in [*(c.model_name for c in configs), DRIFT]])
    weeks = series.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    tried = F.when(F.col("n") >= min_weeks, names).otherwise(F.array(F.lit(DRIFT)))
    candidates = weeks.select("term", F.explode(tried).alias("model_name"))
    best = Window.partitionBy("term").orderBy(F.col("mean_absolute_error").asc_nulls_last(), "model_name")
    return candidates.join(errors, ["term", "model_name"], "left").withColumn("chosen", F.row_number().over(best) == 1)


def fit_chosen(series: DataFrame, trials: DataFrame, configs: Sequence[ModelConfig], horizon: int = 12) -> DataFrame:
    """Fit to all weeks of each term the candidate that ``trials`` chose; ``configuration`` names it."""
    chosen = trials.where("chosen").select("term", F.col("model_name").alias("configuration"))
    rows = decompose(series).join(chosen, "term")
    searched = fit_models(rows.where(F.col("configuration") != DRIFT), configs, chosen="configuration")
    walks = fit_drift(rows.where(F.col("configuration") == DRIFT), DRIFT, horizon=horizon)
    return searched.unionByName(walks.select(*searched.columns)).withColumn("configuration", F.col("model_name"))
