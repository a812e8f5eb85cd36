"""Streaming maintenance of the interest table and its weekly delivery health.

Both read raw interest deliveries as a file stream with the declared schema.

* ``stream_upsert`` keeps one current row per (term, region, week): the
  delivery with the greatest ``loaded_at``, then the greatest score (null
  lowest), then the greatest rank. Restatements and late rows replace their
  key whenever they arrive; exact repeats collapse.
* ``stream_weekly_health`` keeps per (week, term, region) row and null-score
  counts; per-week volume, distinct terms, distinct regions and missing
  scores are derived from them, so late rows update their own week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendloom.sources.schemas import TERM_INTEREST
from trendloom.streaming.keyed import KeyedTable

KEY = ["term", "dma_name", "week"]


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source treats a plain path as a folder to watch; a glob
    lets the same call stream a single Parquet file or a dataset folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_deliveries(spark: SparkSession, source: str, max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Raw deliveries of ``source`` (a Parquet file or folder) as a stream.

    Batches are bounded by size, not by number of files: every further batch
    has to be merged with the others when the table is read, and a history in
    many small files is one batch.
    """
    return (
        spark.readStream.schema(TERM_INTEREST)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(exact_glob(source))
    )


def _refresh(table: KeyedTable, source: str, snapshot_every: int) -> DataFrame:
    table.update(read_deliveries(table.spark, source))
    table.snapshot_if_due(snapshot_every)
    return table.current()


def interest_table(spark: SparkSession, state_root: str) -> KeyedTable:
    """The latest delivery of each (term, region, week), kept under ``state_root``."""
    # Struct order is the precedence: newest delivery, then score (null lowest), then rank.
    latest = F.max(F.struct("loaded_at", "score", "rank", "dma_id")).alias("latest")
    schema = T.StructType(
        [T.StructField(c, TERM_INTEREST[c].dataType) for c in KEY]
        + [T.StructField("latest", T.StructType([TERM_INTEREST[c] for c in ("loaded_at", "score", "rank", "dma_id")]))]
    )
    return KeyedTable(spark, state_root, KEY, [latest], {"latest": F.max}, schema)


def current_rows(latest: DataFrame) -> DataFrame:
    """Rows of ``interest_table`` in the form of the raw deliveries."""
    fields = [F.col(f"latest.{c}").alias(c) for c in ("rank", "score", "dma_id", "loaded_at")]
    return latest.select("dma_name", "term", "week", *fields)


def stream_upsert(spark: SparkSession, source: str, state_root: str, snapshot_every: int = 20) -> DataFrame:
    """Bring the current interest table up to date with ``source``; return it."""
    return current_rows(_refresh(interest_table(spark, state_root), source, snapshot_every))


def stream_weekly_health(
    spark: SparkSession, source: str, state_root: str, snapshot_every: int = 20
) -> DataFrame:
    """Bring per-week delivery health up to date with ``source``; return one row per week."""
    counts = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("score").isNull()).alias("missing"),
    ]
    schema = T.StructType(
        [T.StructField(c, TERM_INTEREST[c].dataType) for c in KEY]
        + [T.StructField("rows", T.LongType()), T.StructField("missing", T.LongType())]
    )
    table = KeyedTable(spark, state_root, KEY, counts, {"rows": F.sum, "missing": F.sum}, schema)
    cells = _refresh(table, source, snapshot_every)
    return cells.groupBy("week").agg(
        F.sum("rows").cast("bigint").alias("total_records"),
        F.count_distinct("term").alias("unique_terms"),
        F.count_distinct("dma_name").alias("unique_dmas"),
        F.sum("missing").cast("bigint").alias("missing_values"),
    )
