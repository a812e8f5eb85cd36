"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.tables import saved


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``v``) that each linked id (``u``) can reach, from links (u, v).

    Every round hangs each id's neighbours under the least of them, first the
    larger and then the smaller ones, until nothing moves; the number of rounds
    grows with the logarithm of the longest path. Only minima are gathered per
    id, so one with very many links is no burden to any task.
    """
    u, v = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    links = saved(links.where("u != v").select(u, v).distinct(), "links")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(state).first()[0]) != before:
        before = now
        links = saved(_small_star(_large_star(links)), "links")
    return links
