"""Where interest is expected to grow: a forecast for every term in every region."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import as_date, week_timestamp
from trendloom.operators.forecast import fit_forecaster, forecast, regularize

PAIR = ["term", "dma_name"]


def regional_forecasts(panel: DataFrame, active_since: str | date, min_weeks: int = 52, horizon: int = 12) -> DataFrame:
    """Mean interest of each pair of term and region: of its last weeks, and as forecast.

    A pair takes part if it has scores in more than ``min_weeks`` weeks, one of them
    since ``active_since``. All forecasts cover the same weeks, the ``horizon`` weeks
    after the panel's last; a pair that ended earlier is forecast further ahead. A
    pair that cannot be fitted has a null ``expected_avg``.
    """
    known = panel.where("score is not null and dma_name is not null")
    cells = known.groupBy(*PAIR, "week").agg(F.avg("score").alias("score"))
    # A window deals the cells by pair, which the weekly series need anyway.
    whole = Window.partitionBy(*PAIR)
    current = (F.count(F.lit(1)).over(whole) > min_weeks) & (F.max("week").over(whole) >= as_date(active_since))
    rows = cells.withColumn("current", current).where("current").drop("current")
    model = fit_forecaster(rows, "regional", id_cols=PAIR, decompose_series=False)
    end = panel.agg(week_timestamp(F.max("week")).alias("end"))
    behind = (F.unix_seconds("end") - F.unix_seconds("last_timestamp")) / F.lit(7 * 86400)
    model = model.join(F.broadcast(end)).withColumn("horizon", F.ceil(behind).cast("int") + horizon)
    paths = forecast(model.drop("end")).join(F.broadcast(end)).where(F.col("forecast_timestamp") > F.col("end"))
    expected = paths.groupBy(*PAIR).agg(F.avg("forecast_value").alias("expected_avg"))
    latest = Window.partitionBy(*PAIR).orderBy(F.col("week").desc())
    recent = regularize(rows, PAIR).withColumn("place", F.row_number().over(latest)).where(F.col("place") <= horizon)
    recent = recent.groupBy(*PAIR).agg(F.avg("score").alias("recent_avg"))
    return recent.join(expected, PAIR, "left").select(*PAIR, "recent_avg", F.nullif("expected_avg", F.lit(float("nan"))).alias("expected_avg"))


def rank_campaigns(forecasts: DataFrame) -> DataFrame:
    """Rank the terms of each region by expected change, greatest first, unknown last.

    A large region is ranked in slices of nearly equal change, each after all rows
    of the slices above it, so that no task sorts a whole region.
    """
    change = F.col("expected_avg") - F.col("recent_avg")
    sliced = forecasts.withColumn("expected_change", change).withColumn("slice", F.floor(change * 10))
    above = Window.partitionBy("dma_name").orderBy(F.col("slice").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("dma_name", "slice").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select(F.col("dma_name").alias("region"), F.col("slice").alias("part"), F.coalesce(F.sum("rows").over(above), F.lit(0)).alias("before"))
    same = F.col("dma_name").eqNullSafe(F.col("region")) & F.col("slice").eqNullSafe(F.col("part"))
    order = Window.partitionBy("dma_name", "slice").orderBy(F.col("expected_change").desc_nulls_last(), "term")
    rank = (F.col("before") + F.row_number().over(order)).alias("region_rank")
    return sliced.join(sizes, same).select(*PAIR, "recent_avg", "expected_avg", "expected_change", rank)
