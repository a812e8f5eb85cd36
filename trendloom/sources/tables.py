"""Readers for the input tables.

Each table is a Parquet file or folder under one root. Reads use the declared
schema, so filters and column selections reach the Parquet scan
(``PushedFilters`` / ``ReadSchema`` in the plan) and no inference job runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.sources.schemas import INPUT_TABLES, TERM_INTEREST

RAW_COLUMNS = ("dma_name", "term", "week", "rank", "score")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = INPUT_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when files under ``path`` are added, removed or rewritten.

    Only names, sizes and times are read, not the files' contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{count}-{int(total or 0):x}"


def read_raw(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    keep_delivery: bool = False,
) -> DataFrame:
    """Scan raw weekly interest rows as ``dma_name, term, week, rank, score``.

    ``columns`` maps this library's column names onto differently named source
    columns, e.g. ``{"dma_name": "region"}``. Sources that already carry the
    standard names are read with the declared schema. ``keep_delivery`` keeps
    ``dma_id`` and ``loaded_at`` for delivery-aware operators.
    """
    if columns:
        src = spark.read.parquet(path)
        casts = {c: TERM_INTEREST[c].dataType for c in TERM_INTEREST.names}
        picked = [F.col(columns.get(c, c)).cast(casts[c]).alias(c) for c in RAW_COLUMNS]
        return src.select(*picked)
    df = spark.read.schema(TERM_INTEREST).parquet(path)
    wanted = list(RAW_COLUMNS) + (["dma_id", "loaded_at"] if keep_delivery else [])
    return df.select(*wanted)


def read_term_interest(spark: SparkSession, root: str) -> DataFrame:
    """Raw interest rows of ``<root>/term_interest.parquet``."""
    return read_raw(spark, table_path(root, "term_interest"))
