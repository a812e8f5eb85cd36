"""Intake of raw deliveries: what is wrong with a row, which rows count, and what became of all.

Every delivered row falls into one class: invalid rows break a rule; of rows that
are equal in all columns all but one are repeated; of the others with one term,
region and week, the latest delivery is current and the rest are superseded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.sources.schemas import TERM_INTEREST
from trendloom.streaming.interest import KEY, current_rows

#: White space as Unicode defines it, from start to end.
BLANK = r"(?U)^\s*$"


def _outside(name: str, low: int, high: int) -> Column:
    return (F.col(name) < low) | (F.col(name) > high)


def problems() -> Column:
    """All rules that a delivered row breaks, joined by semicolons; null for a valid row."""
    rules = {
        "no term": F.coalesce(F.col("term").rlike(BLANK), F.lit(True)),
        "no region": F.coalesce(F.col("dma_name").rlike(BLANK), F.lit(True)),
        "week does not start on a Sunday": F.coalesce(F.dayofweek("week") != 1, F.lit(True)),
        "rank outside 1 to 25": F.coalesce(_outside("rank", 1, 25), F.lit(True)),
        "score outside 0 to 100": F.coalesce(_outside("score", 0, 100), F.lit(False)),
        "no delivery time": F.col("loaded_at").isNull(),
    }
    return F.nullif(F.concat_ws("; ", *[F.when(broken, F.lit(name)) for name, broken in rules.items()]), F.lit(""))


def invalid_deliveries(raw: DataFrame) -> DataFrame:
    """Invalid rows, each with its ``reason``."""
    return raw.withColumn("reason", problems()).where("reason is not null")


def current_deliveries(raw: DataFrame) -> DataFrame:
    """The latest valid row of each term, region and week."""
    latest = F.max(F.struct("loaded_at", "score", "rank", "dma_id")).alias("latest")
    return current_rows(raw.where(problems().isNull()).groupBy(*KEY).agg(latest))


def _digest() -> list[Column]:
    """128 bits that tell deliveries apart by all their columns, null from any value."""
    columns = [F.struct(F.col(c).isNull(), F.col(c)) for c in TERM_INTEREST.names]
    return [F.xxhash64(F.lit(part), *columns).alias(f"digest_{part}") for part in (1, 2)]


def delivery_report(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Per day of delivery (UTC), the number of rows and how many fell into each class.

    ``current`` is what ``current_deliveries`` gave. Rows are only counted, by
    partial aggregates, so a row delivered many times costs no more than others.
    Repeated rows are known by a digest of 128 bits, so that no texts are shuffled;
    among a billion different rows, two share one with a chance below 1 in 10^20.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")).alias("delivery_date")
    valid = problems().isNull()
    all_rows = raw.groupBy(day).agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(~valid).alias("invalid"))
    different = raw.where(valid).select(day, *_digest()).distinct().groupBy("delivery_date").agg(F.count(F.lit(1)).alias("different"))
    winners = current.groupBy(day).agg(F.count(F.lit(1)).alias("current"))
    counts = all_rows.unionByName(different, allowMissingColumns=True).unionByName(winners, allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("deliveries", "invalid", "different", "current")}
    return counts.groupBy("delivery_date").agg(
        total["deliveries"].alias("deliveries"),
        total["invalid"].alias("invalid"),
        (total["deliveries"] - total["invalid"] - total["different"]).alias("repeated"),
        (total["different"] - total["current"]).alias("superseded"),
        total["current"].alias("current"),
    )
