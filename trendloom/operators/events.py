"""Anomalies as events, and the times at which a series changed its level for good.

An anomaly in one region and week may be a slip of the data; the same anomaly in
most regions over several weeks is a surge of the market. And where a series stays
on its new level, nothing was anomalous at all: the market moved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import ratio
from trendloom.operators.anomalies import z_score
from trendloom.session import ship_package

#: Days between two weeks with an anomaly that still belong to one event.
GAP_DAYS = 7


def anomaly_events(panel: DataFrame, threshold: float = 2) -> DataFrame:
    """Runs of weeks in which a term departs from its normal interest in one direction.

    One row per term, direction and run. ``regions`` saw an anomaly, and
    ``active_regions`` had any score of the term in that time. Repeated rows are
    counted by region and week before anything else, so what is joined and
    numbered per term is bounded by regions and weeks.
    """
    z = z_score()
    cells = panel.groupBy("term", "dma_name", "week").agg(
        (F.count("score") > 0).alias("active"),
        F.struct(F.count_if(z > threshold).alias("anomalies"), F.max(z).alias("peak")).alias("UP"),
        F.struct(F.count_if(z < -threshold).alias("anomalies"), F.min(z).alias("peak")).alias("DOWN"),
    )
    directions = F.create_map(*[part for name in ("UP", "DOWN") for part in (F.lit(name), F.col(name))])
    found = cells.select("term", "week", F.explode(directions).alias("direction", "seen")).where("seen.anomalies > 0")
    order = Window.partitionBy("term", "direction").orderBy("week")
    since = F.datediff("week", F.lag("week").over(order))
    weeks = found.select("term", "direction", "week").distinct().withColumn("starts", F.coalesce(since > GAP_DAYS, F.lit(True)))
    runs = weeks.withColumn("run", F.count_if("starts").over(order)).groupBy("term", "direction", "run")
    runs = runs.agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    # No two weeks of a run are further apart than the gap, so its days are few and allow a plain join by week.
    days = runs.withColumn("week", F.explode(F.sequence("first_week", "last_week"))).drop("run")
    event = ["term", "direction", "first_week", "last_week"]
    met = cells.join(days, ["term", "week"]).withColumn("seen", directions[F.col("direction")])
    peak = F.when(F.col("seen.anomalies") > 0, F.col("seen.peak"))
    by_region = met.groupBy(*event, "dma_name").agg(
        F.max("active").alias("active"), F.sum("seen.anomalies").alias("anomalies"), F.max_by(peak, F.abs(peak)).alias("peak")
    )
    regions, active = (F.count(F.when(c, F.col("dma_name"))) for c in (F.col("anomalies") > 0, F.col("active")))
    return by_region.groupBy(*event).agg(
        F.sum("anomalies").alias("anomalies"),
        regions.alias("regions"),
        active.alias("active_regions"),
        ratio(regions, active).alias("region_share"),
        F.max_by("peak", F.abs("peak")).alias("peak_z_score"),
    )


#: Series that are split side by side; bounds the memory of a task.
BLOCK = 512


def split_levels(series: Sequence[np.ndarray], min_weeks: int, strength: float, min_variance: float) -> list[list[int]]:
    """Ends of the segments that fit each series best, with a penalty on every segment.

    The best split of the first t values extends the best split of fewer values by
    one segment, so all splits are covered in one pass. Series of any length go
    side by side: each is read off at its own end.
    """
    lengths = np.array([len(values) for values in series])
    rows, longest = np.arange(len(series)), int(lengths.max())
    sums, squares, penalty = np.zeros((len(series), longest + 1)), np.zeros((len(series), longest + 1)), np.zeros(len(series))
    for row, values in enumerate(series):
        centred = values - values.mean()
        sums[row, 1 : len(values) + 1], squares[row, 1 : len(values) + 1] = np.cumsum(centred), np.cumsum(centred**2)
        noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
        penalty[row] = strength * np.log(len(values)) * max(noise, min_variance)
    best = np.full((len(series), longest + 1), np.inf)
    best[:, 0], before = 0.0, np.zeros((len(series), longest + 1), int)
    for end in range(min_weeks, longest + 1):
        starts = np.arange(end - min_weeks + 1)
        inside = squares[:, end, None] - squares[:, starts] - (sums[:, end, None] - sums[:, starts]) ** 2 / (end - starts)
        total = best[:, starts] + inside
        before[:, end] = total.argmin(axis=1)
        best[:, end] = total[rows, before[:, end]] + penalty
    ends = []
    for row, end in enumerate(lengths):
        found = [int(end)]
        while end >= 2 * min_weeks and (end := before[row, end]):
            found.append(int(end))
        ends.append(found[::-1])
    return ends


def level_shifts(
    decomposed: DataFrame, ids: Sequence[str] = ("term", "dma_name"), min_weeks: int = 8, strength: float = 3, min_variance: float = 0.1
) -> DataFrame:
    """Segments of lasting level of each series, without its yearly season.

    ``decomposed`` is the output of ``decompose`` by ``ids``. A segment has at least
    ``min_weeks`` weeks. A further one must save more than ``strength`` times the
    series' noise and the logarithm of its length, so that spikes do not count.
    A series is one row of a few hundred numbers; only the search for its
    segments runs in Python, over many series at once.
    """
    ship_package(decomposed.sparkSession)

    @F.pandas_udf("array<int>")
    def segment_ends(values: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(values), BLOCK):
            found += split_levels(list(values[start : start + BLOCK]), min_weeks, strength, min_variance)
        return pd.Series(found, dtype=object)

    point = F.struct(F.to_date("timestamp").alias("week"), (F.col("score") - F.col("seasonal")).alias("x"))
    series = decomposed.groupBy(*ids).agg(F.sort_array(F.collect_list(point)).alias("points"))
    split = series.withColumn("ends", segment_ends(F.col("points.x")))
    segments = split.select(*ids, "points", "ends", F.posexplode("ends").alias("place", "end"))
    start = F.when(F.col("place") > 0, F.get("ends", F.col("place") - 1)).otherwise(0)
    parts = segments.select(*ids, "place", F.slice("points", start + 1, F.col("end") - start).alias("part"))
    level = F.aggregate("part.x", F.lit(0.0), lambda total, x: total + x) / F.size("part")
    levels = parts.select(
        *ids,
        F.col("part")[0]["week"].alias("first_week"),
        F.element_at("part", -1)["week"].alias("last_week"),
        F.size("part").cast("bigint").alias("weeks"),
        level.alias("level"),
    )
    change = F.col("level") - F.lag("level").over(Window.partitionBy(*ids).orderBy("first_week"))
    return levels.withColumn("change", change)
