"""Replay of the drift forecast from every past week.

The random walk with drift has a closed form, so the forecasts of all origins
follow from running sums over a series: no model is fitted per origin, and
values after an origin cannot reach its forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import Z_95
from trendloom.operators.forecast import PERIOD

DRIFT, REPEAT = "drift_walk", "seasonal_repeat"
#: Actual values this close to a bound count as inside.
ROUNDING = 1e-9


def _errors(model: str, forecast: Column, covered: Column) -> Column:
    """One struct of error measures over all pairs of a group."""
    error = F.abs(F.col("actual") - forecast)
    relative = F.when(F.col("actual") != 0, error / F.col("actual"))
    return F.struct(
        F.lit(model).alias("model_name"),
        F.count(F.lit(1)).alias("pairs"),
        F.avg(error).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        F.avg(relative).alias("mean_absolute_percentage_error"),
        F.avg(covered).alias("interval_coverage"),
    )


def drift_backtest(series: DataFrame, horizon: int = 12, period: int = PERIOD) -> DataFrame:
    """Errors of the drift forecast by horizon, beside repeating the value of one ``period`` before.

    ``series`` is the output of ``regularize`` by term. Origins are the observed
    weeks from the ``period``-th on; a forecast is judged where its target week
    was observed. One row per model and horizon, over all terms together.
    ``horizon`` must be below ``period``.
    """
    order = Window.partitionBy("term").orderBy("timestamp")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = series.withColumn("change", F.col("score") - F.lag("score").over(order))
    origins = moved.select(
        "score",
        "interpolated",
        F.row_number().over(order).alias("i"),
        F.first("score").over(so_far).alias("first"),
        F.var_pop("change").over(so_far).alias("variance"),
        F.collect_list(F.struct("score", "interpolated")).over(order.rowsBetween(1, horizon)).alias("next"),
        F.collect_list("score").over(order.rowsBetween(1 - period, horizon - period)).alias("repeated"),
    ).where((F.col("i") >= period) & ~F.col("interpolated"))
    pairs = origins.select("*", F.posexplode("next").alias("step", "target")).where(~F.col("target.interpolated"))
    pairs = pairs.select(
        (F.col("step") + 1).cast("bigint").alias("horizon"),
        F.col("target.score").alias("actual"),
        (F.col("score") + (F.col("step") + 1) * (F.col("score") - F.col("first")) / (F.col("i") - 1)).alias("drift"),
        F.get("repeated", F.col("step")).alias("repeat"),
        (Z_95 * F.sqrt((F.col("step") + 1) * F.col("variance"))).alias("margin"),
    )
    inside = F.abs(F.col("actual") - F.col("drift")) <= F.col("margin") + ROUNDING
    both = F.array(
        _errors(DRIFT, F.col("drift"), inside.cast("int")), _errors(REPEAT, F.col("repeat"), F.lit(None).cast("int"))
    )
    judged = pairs.groupBy("horizon").agg(both.alias("models")).select("horizon", F.inline("models"))
    return judged.select("model_name", "horizon", *[c for c in judged.columns if c not in ("model_name", "horizon")])
