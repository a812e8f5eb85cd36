"""Join helpers that choose a broadcast only behind a measured size bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a per-key lookup (one string key and a few numbers)
# that is shipped to every executor; beyond it the join shuffles both sides.
DEFAULT_BROADCAST_ROWS = 500_000
# Largest size of its texts, for lookups of few but long keys.
BROADCAST_TEXT_BYTES = 256 << 20

# Lookups kept for reuse, oldest first. One that is dropped is computed again when needed.
KEPT_LOOKUPS = 32
_kept: list[DataFrame] = []


def _keep(lookup: DataFrame) -> DataFrame:
    """Persist ``lookup`` and release the oldest one, so that long sessions do not fill their storage."""
    _kept.append(lookup.persist(StorageLevel.MEMORY_AND_DISK))
    if len(_kept) > KEPT_LOOKUPS:
        oldest = _kept.pop(0)
        if oldest.sparkSession.sparkContext is lookup.sparkSession.sparkContext:
            oldest.unpersist()
    return lookup


def _is_small(lookup: DataFrame, max_rows: int) -> bool:
    texts = [F.coalesce(F.sum(F.octet_length(F.col(f"`{c}`"))), F.lit(0)) for c, kind in lookup.dtypes if kind == "string"]
    rows, size = lookup.agg(F.count(F.lit(1)), sum(texts, F.lit(0))).first()
    return rows <= max_rows and size <= BROADCAST_TEXT_BYTES


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with a per-key ``lookup`` that may or may not be small.

    The lookup is persisted (recomputable from its lineage if an executor is
    lost) and measured. Up to ``max_broadcast_rows`` rows of bounded size it is broadcast, so
    ``big`` is never shuffled and a hot key cannot overload one task. Beyond
    that the join is a shuffled sort-merge join, where adaptive execution
    splits skewed partitions of ``big``.
    """
    lookup = _keep(lookup)
    if _is_small(lookup, max_broadcast_rows):
        return big.join(F.broadcast(lookup), on, how)
    return big.join(lookup, on, how)


def join_weighted_lookup(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_share: float = 0.001,
    buckets: int = 64,
) -> DataFrame:
    """Inner join of ``big`` with a per-key ``lookup`` whose ``weight`` is the key's row count in ``big``.

    Small lookups are broadcast as in ``join_lookup``. Otherwise the join is
    shuffled, and keys holding more than ``hot_share`` of all rows are split
    explicitly: their rows in ``big`` get a salt in ``[0, buckets)`` and their
    lookup row is repeated once per salt, so a key holding a third of all rows
    is spread over ``buckets`` tasks. At most ``1 / hot_share`` keys can be hot,
    so the hot-key list is broadcast safely. ``weight`` is not part of the result.
    """
    lookup = _keep(lookup)
    if _is_small(lookup, max_broadcast_rows):
        return big.join(F.broadcast(lookup.drop(weight)), key)
    total = lookup.agg(F.sum(weight).alias("total")).first()["total"] or 0
    hot = lookup.where(F.col(weight) > F.lit(hot_share * total)).select(key, F.lit(True).alias("_hot"))
    salted = big.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.monotonically_increasing_id(), F.lit(buckets))).otherwise(F.lit(0)),
    )
    spread = lookup.drop(weight).join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted.join(spread.drop("_hot"), [key, "_salt"]).drop("_hot", "_salt")
