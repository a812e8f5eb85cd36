"""Mix documents of several sources to target weights.

Every source gets a target in words. A low-discrepancy schedule decides the
order: slot k takes the source into whose share of the total the k-th van der
Corput point falls, so every stretch of the schedule follows the weights. The
slots of a source are ranked, its documents are shuffled and laid end to end,
and the r-th slot takes the r-th block of equally many words. A source that is
smaller than its target is passed over again, shuffled anew.

Defined results for odd rows: a null source is a source of its own and comes
last; texts that are null or have no words have size 0 and are never taken;
repeated rows are documents of their own; with no words at all every target is
0. The shuffle goes by a hash of a document's id, source and text, so that the mix
does not depend on how files are dealt to tasks; rows equal in all three are
interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.tables import count_words, named, running_total, saved

#: Documents, or slots, that are ordered together in one task.
CHUNK = 4096
#: The unit interval is cut into so many cells to find a point's source by an equality join.
CELLS = 1024
POINT_BITS = 52
#: Columns that ``mix_documents`` adds.
ADDED = ("size", "source_size", "target", "taken", "first_slot")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size, documents).

    Sources in ascending order, null last, take the weights in turn and share
    the total of all sizes. A target stops at ``max_repeat`` times its source's
    size and the excess is shared again by weight: with the sources sorted by
    cap over weight, the common level that is left for the uncapped ones is the
    highest level met on the way.
    """
    everything = Window.partitionBy()
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sizes.withColumn("source_no", F.row_number().over(in_order)).withColumns(
        {
            "weight": F.get(pattern, (F.col("source_no") - 1) % len(weights)),
            "cap": F.col("source_size") * float(max_repeat),
            "total": F.sum("source_size").over(everything),
        }
    )
    by_level = everything.orderBy(F.col("cap") / F.col("weight"), "source_no")
    earlier, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    return (
        numbered.withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .withColumn("amount", F.round("target").cast("long"))
        .withColumn("share_end", F.sum("target").over(everything.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("share_start", F.coalesce(F.lag("share_end").over(everything.orderBy("source_no")), F.lit(0.0)))
        .select("source", "source_no", "source_size", "documents", "target", "amount", "share_start", "share_end")
    )


def source_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """The schedule (slot, source_no, rank): which source's rank-th block each slot takes."""
    bits = F.lpad(F.bin("id"), POINT_BITS, "0")
    point = F.conv(F.reverse(bits), 2, 10).cast("double") / float(2**POINT_BITS)
    ends = sources.where("target > 0").withColumn("whole", F.max("share_end").over(Window.partitionBy()))
    cell = lambda at: F.least(F.floor(at / F.col("whole") * CELLS), F.lit(CELLS - 1))
    shares = ends.withColumn("cell", F.explode(F.sequence(cell(F.col("share_start")), cell(F.col("share_end")))))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(shares, "cell")
        .where("point * whole >= share_start and point * whole < share_end")
        .select("slot", "source_no", F.floor(F.col("slot") / CHUNK).alias("stretch"))
    )
    return running_total(placed, ["source_no"], "stretch", ["slot"], F.lit(1), "rank").drop("stretch")


def mix_rows(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3, block_words: int = 1024) -> DataFrame:
    """What the mix takes of each row of ``rows`` (row, key, source, size; a stored table).

    ``row`` tells rows apart and ``key`` decides their place in the shuffle.

    Returns row, source_size, target, taken and first_slot, the place in the
    schedule where the document first occurs (null if it is never taken).
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = saved(source_targets(sizes, weights, max_repeat), "mix-sources")
    words = sources.agg(F.coalesce(F.sum("amount"), F.lit(0))).first()[0]
    slots = -(-words // block_words)

    known = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop("source")
    passes = F.sequence(F.lit(0), F.floor((F.col("amount") - 1) / F.col("source_size")).cast("int"))
    shuffled = (
        known.where("size > 0 and amount > 0")
        .withColumn("pass", F.explode(passes))
        .withColumn("order", F.xxhash64("key", "pass"))
        .withColumn("chunk", F.pmod(F.xxhash64("order"), F.ceil(F.col("documents") / CHUNK)))
        .select("row", "source_no", "source_size", "amount", "size", "pass", "order", "chunk")
    )
    laid = running_total(shuffled, ["source_no", "pass"], "chunk", ["order", "row"], F.col("size"), "start")
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    spans = laid.withColumns({"begin": begin, "end": F.least(begin + F.col("size"), F.col("amount"))}).where("begin < end")
    block = lambda at: F.floor(at / block_words)
    pieces = spans.withColumn("rank", F.explode(F.sequence(block(F.col("begin")), block(F.col("end") - 1)))).select(
        "row",
        "source_no",
        "rank",
        (F.least(F.col("end"), (F.col("rank") + 1) * block_words) - F.greatest(F.col("begin"), F.col("rank") * block_words)).alias("words"),
    )
    # A source's last blocks may find no slot left; they follow at the end.
    slot = F.coalesce(F.col("slot"), F.lit(slots) + F.col("rank"))
    taken = (
        pieces.join(source_schedule(sources, slots), ["source_no", "rank"], "left")
        .groupBy("row")
        .agg(F.sum("words").alias("taken"), F.min(slot).alias("first_slot"))
    )
    return known.join(taken, "row", "left").select(
        "row", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3, block_words: int = 1024) -> DataFrame:
    """Every row of ``docs`` with what the mix takes of it.

    Adds size (words of the text), source_size, target, taken and first_slot
    in place of columns of these names.
    """
    keep = [named(c) for c in docs.columns if c.lower() not in ADDED]
    # The other columns travel in a struct, where their names cannot clash.
    carried = F.struct(*keep).alias("_carried")
    size = count_words(F.col("text")).alias("size")
    key = F.xxhash64("doc_id", "source", "text").alias("_key")
    stored = saved(docs.select(carried, size, key, F.monotonically_increasing_id().alias("_row")), "mix-documents")
    rows = stored.select(F.col("_row").alias("row"), F.col("_key").alias("key"), "_carried.source", "size")
    mix = mix_rows(rows, weights, max_repeat, block_words)
    return stored.join(mix, stored["_row"] == mix["row"]).select("_carried.*", *ADDED)
