"""Exploration: rankings of terms, regions and term-region series.

Each ranking is one grouped aggregate (partial aggregation before the
shuffle, so hot terms or regions cost one buffer per map task) followed by a
deterministic top-k with explicit tie-breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import top_k
from trendloom.functions.joins import DEFAULT_BROADCAST_ROWS, join_lookup
from trendloom.operators.prepare import select_terms

PAIR = ("term", "dma_name")


def pair_stats(
    panel: DataFrame,
    keys: Sequence[str] = PAIR,
    avg_name: str = "avg_score",
    max_name: str | None = "max_score",
    count_name: str = "weeks_in_data",
) -> DataFrame:
    """Per group: mean of non-null scores, greatest score and row count.

    The one aggregate behind the series rankings and the dashboard views; the
    row count includes null scores and repeats.
    """
    aggs = [F.avg("score").alias(avg_name)]
    if max_name:
        aggs.append(F.max("score").alias(max_name))
    aggs.append(F.count(F.lit(1)).alias(count_name))
    return panel.groupBy(*keys).agg(*aggs)


def top_series(panel: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` term-region series with the highest mean interest."""
    stats = pair_stats(panel, PAIR, "avg_popularity", "max_popularity", "weeks_in_data")
    ordered = stats.select("term", "dma_name", "avg_popularity", "weeks_in_data", "max_popularity")
    return top_k(ordered, "avg_popularity", PAIR, k)


def region_ranking(panel: DataFrame, min_terms: int = 50, k: int = 15) -> DataFrame:
    """Regions with more than ``min_terms`` distinct terms, by mean interest.

    The exact distinct count is planned as an aggregate on ``(dma_name, term)``
    first, so a region holding a large share of rows is spread over tasks.
    """
    stats = panel.groupBy("dma_name").agg(
        F.count_distinct("term").alias("unique_terms"),
        F.avg("score").alias("avg_popularity"),
    )
    return top_k(stats.where(F.col("unique_terms") > min_terms), "avg_popularity", ["dma_name"], k)


def approx_region_term_counts(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: HyperLogLog++ estimate of distinct terms and the exact mean score.

    The sketch merges map-side, so no per-term shuffle is needed; ``rsd`` is
    the relative standard deviation of the estimate.
    """
    return panel.groupBy("dma_name").agg(
        F.approx_count_distinct("term", rsd).cast("bigint").alias("approx_unique_terms"),
        F.avg("score").alias("avg_popularity"),
    )


def list_terms(panel: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` distinct terms in code-point order."""
    return panel.select("term").distinct().orderBy("term").limit(k)


def term_counts(panel: DataFrame, terms) -> DataFrame:
    """Rows per listed term; listed terms absent from the panel give no row."""
    return select_terms(panel, terms).groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def most_frequent_terms(panel: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` terms with most rows, ties by term."""
    counts = panel.groupBy("term").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), F.col("term").asc()).limit(k)


def select_model_terms(panel: DataFrame, preferred, fallback_k: int = 3) -> DataFrame:
    """The preferred terms present in the panel, else the ``fallback_k`` most frequent.

    Both candidate sets come from one count of rows per term, whose shuffle
    Spark reuses. They are unioned with a priority, and only rows of the best
    priority present survive, so the choice is made inside the plan rather
    than by a round trip to the Spark driver.
    """
    counts = panel.groupBy("term").agg(F.count(F.lit(1)).alias("row_count"))
    if not isinstance(preferred, DataFrame):
        preferred = panel.sparkSession.createDataFrame([(term,) for term in preferred], "term string")
    # An inner join, since Spark would push a semi join below the count and then count twice.
    present = counts.join(preferred.select("term").distinct(), "term").select("term", F.lit(0).alias("choice"))
    most = counts.orderBy(F.col("row_count").desc(), F.col("term").asc()).limit(fallback_k)
    fallback = most.select("term", F.lit(1).alias("choice"))
    both = present.unionByName(fallback)
    best = both.agg(F.min("choice").alias("choice"))
    return both.join(best, "choice").select("term")


def forecastable_terms(panel: DataFrame, min_points: int = 52, k: int = 10) -> DataFrame:
    """Terms with more than ``min_points`` rows, by mean score, with first and last week."""
    stats = panel.groupBy("term").agg(
        F.count(F.lit(1)).alias("data_points"),
        F.avg("score").alias("avg_score"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    return top_k(stats.where(F.col("data_points") > min_points), "avg_score", ["term"], k)


def watchlist_regions(
    panel: DataFrame, terms, min_avg: float = 10, min_rows: int = 5, k: int = 10
) -> DataFrame:
    """Regions where the listed terms draw the most interest."""
    rows = select_terms(panel, terms)
    stats = rows.groupBy("dma_name").agg(
        F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("weeks_in_data")
    )
    kept = stats.where((F.col("avg_score") > min_avg) & (F.col("weeks_in_data") > min_rows))
    return top_k(kept, "avg_score", ["dma_name"], k)


def latest_actuals(
    panel: DataFrame, terms=None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every panel row at its term's latest timestamp as ``term, timestamp, actual_score``.

    The per-term maximum is joined back on ``(term, timestamp)`` rather than
    computed with a window, so a term with many rows is never gathered into
    one task.
    """
    rows = select_terms(panel, terms).select("term", "timestamp", "score")
    latest = rows.groupBy("term").agg(F.max("timestamp").alias("timestamp"))
    joined = join_lookup(rows, latest, ["term", "timestamp"], max_broadcast_rows=max_broadcast_rows)
    return joined.select("term", "timestamp", F.col("score").alias("actual_score"))


def region_skew(panel: DataFrame) -> DataFrame:
    """Per region: its share of all rows and of all distinct terms, largest share first.

    One grouped aggregate and one global aggregate over the same panel; the
    global totals are a single row joined on a constant key, so no cross join.
    """
    per_region = panel.groupBy("dma_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("term").alias("terms")
    )
    totals = panel.agg(
        F.count(F.lit(1)).alias("all_rows"), F.count_distinct("term").alias("all_terms")
    ).withColumn("one", F.lit(1))
    joined = per_region.withColumn("one", F.lit(1)).join(F.broadcast(totals), "one")
    return joined.select(
        "dma_name",
        "rows",
        "terms",
        (F.col("rows") / F.col("all_rows")).alias("row_share"),
        (F.col("terms") / F.col("all_terms")).alias("term_share"),
    ).orderBy(F.col("row_share").desc(), "dma_name")
