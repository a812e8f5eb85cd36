"""How terms announce each other, and how alike regions are.

Both compare many series with each other without bringing them together: terms
meet only the few watched ones, and regions meet in products of small matrices,
each over some of the terms, which are then added up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import ratio
from trendloom.functions.joins import join_lookup
from trendloom.session import ship_package

#: Squared deviations up to this size are rounding, not variance.
NO_VARIANCE = 1e-12


def leading_terms(
    series: DataFrame, watched: DataFrame, leads: Sequence[int] = (2, 3, 4), min_weeks: int = 52, k: int = 10
) -> DataFrame:
    """For each watched term, the ``k`` terms whose weekly changes best announce its own.

    ``series`` is the output of ``regularize`` by term. The changes of the
    watched terms are dated back by each lead and broadcast, behind a check of
    their size, to the changes of all terms; the correlations are aggregates by
    pair and lead. Each pair keeps its best lead, the shorter one in a tie.
    """
    order = Window.partitionBy("term").orderBy("week")
    change = (F.col("score") - F.lag("score").over(order)).alias("change")
    changes = series.select("term", "week", change).where("change is not null")
    ahead = join_lookup(changes, watched.select("term").distinct(), "term", "left_semi").select(
        F.col("term").alias("watched"),
        F.col("change").alias("later"),
        F.explode(F.array(*[F.lit(lead).cast("bigint") for lead in leads])).alias("lead_weeks"),
        "week",
    )
    ahead = ahead.withColumn("week", F.date_sub("week", (F.col("lead_weeks") * 7).cast("int")))
    met = join_lookup(changes, ahead, "week").where(F.col("term") != F.col("watched"))
    sums = met.groupBy("watched", "term", "lead_weeks").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.regr_sxy("later", "change").alias("both"),
        F.regr_sxx("later", "change").alias("x"),
        F.regr_syy("later", "change").alias("y"),
    )
    sound = (F.col("weeks") >= min_weeks) & (F.col("x") > NO_VARIANCE) & (F.col("y") > NO_VARIANCE)
    rated = sums.where(sound).withColumn("correlation", F.col("both") / F.sqrt(F.col("x") * F.col("y")))
    best = F.max(F.struct("correlation", (-F.col("lead_weeks")).alias("shorter"), "weeks")).alias("best")
    pairs = rated.groupBy("watched", "term").agg(best)
    place = F.row_number().over(Window.partitionBy("watched").orderBy(F.col("best.correlation").desc(), "term"))
    return pairs.withColumn("place", place).where(F.col("place") <= k).select(
        F.col("watched").alias("term"),
        F.col("term").alias("leading_term"),
        (-F.col("best.shorter")).alias("lead_weeks"),
        F.col("best.correlation").alias("correlation"),
        F.col("best.weeks").alias("weeks"),
    )


#: Cells of a matrix of terms and regions, and regions on each side of a product.
CELLS, SIDE = 1 << 21, 1024
#: Fixed types, since terms found in one region each give no pairs to infer them from.
PAIR_SUMS = pa.schema({"dma_a": pa.string(), "dma_b": pa.string(), "product": pa.float64(), "common_terms": pa.int64()})


def _products(term: np.ndarray, region: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the given terms of the products of each two regions' values, and how many terms both have."""
    names, column = np.unique(region, return_inverse=True)
    _, row = np.unique(term, return_inverse=True)
    height = row.max() + 1
    for left in range(0, len(names), SIDE):
        for right in range(left, len(names), SIDE):
            tiles = []
            for start in (left, right):
                tile = np.zeros((2, height, min(SIDE, len(names) - start)))
                own = (column >= start) & (column < start + SIDE)
                tile[0, row[own], column[own] - start] = value[own]
                tile[1, row[own], column[own] - start] = 1
                tiles.append(tile)
            product, common = (tiles[0][n].T @ tiles[1][n] for n in (0, 1))
            a, b = np.nonzero(common)
            upper = a + left < b + right
            a, b = a[upper], b[upper]
            columns = [names[a + left], names[b + right], product[a, b], common[a, b].astype(np.int64)]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, PAIR_SUMS.types)], schema=PAIR_SUMS)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of the rows of each few terms; rows come sorted by term."""
    waiting = pa.table({"term": pa.array([], pa.string()), "dma_name": pa.array([], pa.string()), "mean": pa.array([], pa.float64())})

    def products(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows):
            term, region, mean = (rows.column(c).to_numpy() for c in ("term", "dma_name", "mean"))
            yield from _products(term.astype(object), region.astype(object), mean)

    for batch in batches:
        waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch]).cast(waiting.schema)])
        if len(waiting) > CELLS // SIDE:
            term = waiting.column("term").to_numpy()
            whole = len(term) - int(np.argmax(term[::-1] != term[-1])) if term[0] != term[-1] else 0
            yield from products(waiting.slice(0, whole))
            waiting = waiting.slice(whole)
    yield from products(waiting)


def region_similarity(panel: DataFrame, min_terms: int = 5) -> DataFrame:
    """Cosine of the mean scores by term of each two regions that share a term.

    Only regions with more than ``min_terms`` terms take part. A term found in
    every region would give a row for each pair of regions in a join; here a
    batch of terms becomes a matrix, and its product with itself gives all pairs
    at once.
    """
    ship_package(panel.sparkSession)
    profiles = panel.groupBy("dma_name", "term").agg(F.avg("score").alias("mean")).where("mean is not null")
    regions = profiles.groupBy("dma_name").agg(
        F.count(F.lit(1)).alias("terms"), F.sqrt(F.sum(F.col("mean") * F.col("mean"))).alias("length")
    )
    regions = regions.where(F.col("terms") > min_terms).select("dma_name", "length")
    kept = join_lookup(profiles, regions, "dma_name", "left_semi").select("term", "dma_name", "mean")
    sorted_terms = kept.repartition("term").sortWithinPartitions("term")
    parts = sorted_terms.mapInArrow(_pair_sums, "dma_a string, dma_b string, product double, common_terms long")
    pairs = parts.groupBy("dma_a", "dma_b").agg(F.sum("common_terms").alias("common_terms"), F.sum("product").alias("product"))
    for side in ("a", "b"):
        pairs = join_lookup(pairs, regions.toDF(f"dma_{side}", f"length_{side}"), f"dma_{side}")
    similarity = ratio(F.col("product"), F.col("length_a") * F.col("length_b"))
    return pairs.select("dma_a", "dma_b", "common_terms", similarity.alias("similarity"))
