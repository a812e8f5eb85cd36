"""Insights: strong series, advice labels, growth direction and term correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import ladder, pearson, ratio, top_k
from trendloom.operators.explore import PAIR, pair_stats

# Interest label of a series' mean score and the advice that goes with it.
TREND_LABELS = [(70, "very high"), (50, "high"), (30, "moderate")]
TREND_DEFAULT = "low"
RECOMMENDATIONS = [
    (70, "Consider creating content or products related to this term as it shows strong sustained interest."),
    (50, "This term has consistent interest; monitor for seasonal patterns."),
    (30, "This term shows steady interest; consider it for long-term strategies."),
]
RECOMMENDATION_DEFAULT = "This term has limited interest; monitor for potential growth."

# Direction of a growth correlation.
DIRECTION_CUTOFF = 0.3

# Columns of the standard pivot.
WATCH_PRIORITIES = (1, 2, 3, 4, 5)


def strong_pairs(panel: DataFrame, min_avg: float = 30, min_rows: int = 20) -> DataFrame:
    """Every term-region series with mean above ``min_avg`` and more than ``min_rows`` rows."""
    stats = pair_stats(panel, PAIR, "avg_score", "max_score", "weeks_in_data")
    return stats.where((F.col("avg_score") > min_avg) & (F.col("weeks_in_data") > min_rows))


def strong_series(panel: DataFrame, min_avg: float = 30, min_rows: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` strong series with the highest mean, ties by term and region."""
    return top_k(strong_pairs(panel, min_avg, min_rows), "avg_score", PAIR, k)


def recommend(series: DataFrame) -> DataFrame:
    """Adds ``trend`` and ``recommendation`` from each row's ``avg_score``."""
    avg = F.col("avg_score")
    return series.withColumn("trend", ladder(avg, TREND_LABELS, TREND_DEFAULT)).withColumn(
        "recommendation", ladder(avg, RECOMMENDATIONS, RECOMMENDATION_DEFAULT)
    )


def trend_direction(correlation: Column, cutoff: float = DIRECTION_CUTOFF) -> Column:
    """``Growing`` above ``cutoff``, ``Declining`` below ``-cutoff``, else ``Stable``."""
    return (
        F.when(correlation > cutoff, "Growing")
        .when(correlation < -cutoff, "Declining")
        .otherwise("Stable")
    )


def _monthly(panel: DataFrame) -> DataFrame:
    """Sum, counts and maximum of the scores per series and month, from which all series figures follow."""
    return panel.groupBy(*PAIR, F.year("week").alias("year"), F.month("week").alias("month")).agg(
        F.sum("score").alias("total"),
        F.count("score").alias("scores"),
        F.count(F.lit(1)).alias("rows"),
        F.max("score").alias("highest"),
    )


def _growth(time_index: str) -> Column:
    """Correlation of a series' monthly means with time; months without a score take no part."""
    if time_index == "month":
        x = F.col("month").cast("double")
    elif time_index == "elapsed":
        x = (F.col("year") * 12 + F.col("month")).cast("double")
    else:
        raise ValueError(f"time_index must be 'month' or 'elapsed', not {time_index!r}")
    return pearson(x, ratio(F.col("total"), F.col("scores")))


def growth_correlation(
    panel: DataFrame,
    pairs: DataFrame | None = None,
    time_index: str = "month",
    cutoff: float = DIRECTION_CUTOFF,
) -> DataFrame:
    """Per series: correlation of monthly mean interest with time, and its direction.

    ``time_index='month'`` correlates with the month of year (1 to 12), which
    mixes seasonality with growth; ``'elapsed'`` uses ``12 * year + month``.
    Both steps are grouped aggregates with map-side combining. Series without
    any score are left out.
    """
    monthly = _monthly(panel).where("scores > 0")
    # Monthly sums first (combined map-side), then the pair filter: the join
    # shuffles one row per series and month, never a hot series' raw rows.
    if pairs is not None:
        monthly = monthly.join(pairs.select(*PAIR), list(PAIR), "left_semi")
    corr = monthly.groupBy(*PAIR).agg(_growth(time_index).alias("correlation"))
    return corr.withColumn("trend_direction", trend_direction(F.col("correlation"), cutoff))


def growth_for_strong_series(panel: DataFrame, time_index: str = "month") -> DataFrame:
    """Growth correlation of every strong series."""
    return growth_correlation(panel, strong_pairs(panel), time_index)


def strong_series_insights(panel: DataFrame, min_avg: float = 30, min_rows: int = 20) -> DataFrame:
    """Strong series with averages, advice and growth direction in one row each.

    The panel is aggregated once, to months; averages and growth both follow
    from the months.
    """
    series = _monthly(panel).groupBy(*PAIR).agg(
        ratio(F.sum("total"), F.sum("scores")).alias("avg_score"),
        F.max("highest").alias("max_score"),
        F.sum("rows").alias("weeks_in_data"),
        _growth("month").alias("correlation"),
    )
    strong = series.where((F.col("avg_score") > min_avg) & (F.col("weeks_in_data") > min_rows))
    return recommend(strong).select(
        "term",
        "dma_name",
        "avg_score",
        "max_score",
        "weeks_in_data",
        "trend",
        "recommendation",
        "correlation",
        trend_direction(F.col("correlation")).alias("trend_direction"),
    )


def _watch_terms(watchlist: DataFrame, priorities: Sequence[int]) -> DataFrame:
    return watchlist.where(F.col("priority").isin(list(priorities))).select("term", "priority")


def pivot_watchlist(
    panel: DataFrame, watchlist: DataFrame, priorities: Sequence[int] = WATCH_PRIORITIES
) -> DataFrame:
    """Weekly scores of the watchlist terms side by side in the main region.

    The main region is the region of the priority-1 watchlist entry. One row
    per (week, region) with a column ``score_p<N>`` per priority: the
    greatest score of that term in the week, null if it has none. The pivot is
    one conditional aggregate, so only the watchlist rows of one region are
    shuffled.
    """
    rows = panel.join(_main_region(watchlist), "dma_name", "left_semi").join(
        _watch_terms(watchlist, priorities), "term"
    )
    cols = [
        F.max(F.when(F.col("priority") == p, F.col("score"))).alias(f"score_p{p}") for p in priorities
    ]
    return rows.groupBy("week", "dma_name").agg(*cols)


def _main_region(watchlist: DataFrame) -> DataFrame:
    return watchlist.where("priority = 1 and dma_name is not null").select("dma_name").distinct()


def _all_pairs(watchlist: DataFrame) -> DataFrame:
    """Each unordered pair of watchlist terms once; the watchlist is a short table."""
    terms = watchlist.where("term is not null").agg(F.collect_set("term").alias("terms"))
    first = terms.select("terms", F.explode("terms").alias("term_a"))
    return first.select("term_a", F.explode(F.filter("terms", lambda term: term > F.col("term_a"))).alias("term_b"))


def term_correlations(panel: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pearson correlation of each unordered pair of watchlist terms' weekly scores in the main region.

    A term's score in a week is the greatest of its rows. Each pair uses the
    weeks where both have one and is a group of its own, so the plan is the same
    for any length of the watchlist. Pairs without common weeks have no
    correlation. ``term_a`` precedes ``term_b``.
    """
    rows = panel.join(_main_region(watchlist), "dma_name", "left_semi").join(watchlist.select("term"), "term", "left_semi")
    scores = rows.groupBy("week", "dma_name", "term").agg(F.max("score").cast("double").alias("score")).where("score is not null")
    a, b = (scores.toDF("week", "dma_name", f"term_{side}", side) for side in "ab")
    met = a.join(b, ["week", "dma_name"]).where("term_a < term_b").groupBy("term_a", "term_b")
    return _all_pairs(watchlist).join(met.agg(pearson(F.col("a"), F.col("b")).alias("correlation")), ["term_a", "term_b"], "left")


def correlation_matrix(correlations: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Symmetric matrix: each pair, its mirror, and 1.0 on the diagonal of every term."""
    mirrored = correlations.select(F.col("term_b").alias("term_a"), F.col("term_a").alias("term_b"), "correlation")
    term = F.col("term")
    diagonal = watchlist.where("term is not null").select(term.alias("term_a"), term.alias("term_b"), F.lit(1.0).alias("correlation"))
    return correlations.unionByName(mirrored).unionByName(diagonal.distinct())
