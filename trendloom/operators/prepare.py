"""Preparation: term statistics, the prepared panel and term histories.

The panel is the raw rows of well-covered terms since a cutoff, each carrying
its term's mean and deviation, an interest level and an outlier flag. Term
statistics always cover the whole history of a term across every region and
repeat; the cutoff only selects which rows are output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import (
    INTEREST_LEVEL_DEFAULT,
    INTEREST_LEVELS,
    as_date,
    ladder,
    week_timestamp,
)
from trendloom.functions.joins import DEFAULT_BROADCAST_ROWS, join_lookup, join_weighted_lookup


def term_stats(raw: DataFrame, min_rows: int = 52, min_avg: float = 10) -> DataFrame:
    """Per term: ``frequency, avg_score, max_score, score_stddev`` over all rows.

    ``frequency`` counts rows including null scores; mean and sample deviation
    use the non-null scores. Keeps terms with more than ``min_rows`` rows and
    a mean above ``min_avg``. The aggregate is partial per input partition, so
    a term holding a large share of rows costs one buffer per map task.
    """
    stats = raw.groupBy("term").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.stddev_samp("score").alias("score_stddev"),
    )
    return stats.where((F.col("frequency") > min_rows) & (F.col("avg_score") > min_avg))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interest_level(score) -> Column:
    """``VERY_HIGH`` above 80, ``HIGH`` above 60, ``MEDIUM`` above 40, ``LOW`` above 20."""
    return ladder(_col(score), INTEREST_LEVELS, INTEREST_LEVEL_DEFAULT)


def statistical_outlier(score, avg, stddev, k: float = 2) -> Column:
    """``abs(score - avg) > k * stddev``, false when any side is null."""
    return F.coalesce(F.abs(_col(score) - _col(avg)) > F.lit(k) * _col(stddev), F.lit(False))


def prepare_panel(
    raw: DataFrame,
    since: str | date = "2022-01-01",
    min_rows: int = 52,
    min_avg: float = 10,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Build the panel from raw interest rows.

    The week filter sits directly on the scan (pushed to Parquet, and a
    partition filter when the raw table is partitioned by week). The kept-term
    statistics are joined by a size-checked broadcast so the raw rows are not
    shuffled when the vocabulary fits in memory; beyond that, terms with a
    large share of rows are salted across tasks using their known row counts.
    """
    stats = term_stats(raw, min_rows, min_avg).select("term", "avg_score", "score_stddev", "frequency")
    recent = raw.select("dma_name", "term", "week", "rank", "score").where(
        F.col("week") >= as_date(since)
    )
    joined = join_weighted_lookup(recent, stats, "term", "frequency", max_broadcast_rows=max_broadcast_rows)
    return joined.select(
        "dma_name",
        "term",
        "week",
        "rank",
        "score",
        week_timestamp(F.col("week")).alias("timestamp"),
        "avg_score",
        "score_stddev",
        interest_level("score").alias("interest_level"),
        statistical_outlier("score", "avg_score", "score_stddev").alias("is_statistical_outlier"),
    )


def select_terms(df: DataFrame, terms, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose term is in ``terms`` (a list or a DataFrame with ``term``).

    A DataFrame of terms becomes a left semi join, so a long term list is
    never pulled to the Spark driver. Its size is measured first: a short
    list (the usual case: a watchlist or a top-k) is broadcast and ``df`` is
    filtered where it lies, without a shuffle.
    """
    if terms is None:
        return df
    if isinstance(terms, DataFrame):
        return join_lookup(df, terms.select("term").distinct(), "term", "left_semi", max_broadcast_rows)
    return df.where(F.col("term").isin(list(terms)))


def term_history(panel: DataFrame, terms: Sequence[str] | DataFrame | None) -> DataFrame:
    """``term, timestamp, score`` of the given terms' panel rows, in time order."""
    rows = select_terms(panel, terms).select("term", "timestamp", "score")
    return rows.orderBy("timestamp")
