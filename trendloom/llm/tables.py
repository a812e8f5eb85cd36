"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.session import fresh_store_root

#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def named(column: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col(f"`{column.replace('`', '``')}`")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The result has no lineage, so a lost executor costs no recomputation, and
    values such as generated row numbers stay what they were when written.
    """
    path = fresh_store_root(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def digest(*cols: Column) -> Column:
    """A 128-bit hash of the given columns as a pair of longs; nulls are allowed."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


def ascii_lower(col: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    only_ascii = F.octet_length(col) == F.char_length(col)
    return F.when(only_ascii, F.lower(col)).otherwise(F.translate(col, UPPER, UPPER.lower()))


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def walked(items: Column, spans: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` finds in each item of an array on a walk through it, as one array of type ``spans``.

    ``step`` takes the place reached and an item; it returns the next place and an
    array. Appending copies what was found before. So findings are gathered in blocks as
    long as there are blocks, which keeps arrays of very many items affordable.
    """
    none = F.array().cast(spans)

    def one(state: Column, item: Column) -> Column:
        place, found = step(state["at"], item)
        return F.struct(place.alias("at"), F.concat(state["found"], found).alias("found"))

    def block(state: Column, part: Column) -> Column:
        add = lambda inner: F.struct(inner["at"].alias("at"), F.concat(state["found"], F.array(inner["found"])).alias("found"))
        return F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("found")), one, add)

    def walk(array: Column) -> Column:
        length = F.greatest(F.ceil(F.sqrt(F.size(array))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), length)
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("found"))
        return F.aggregate(F.transform(starts, lambda at: F.slice(array, at, length)), start, block, lambda state: F.flatten(state["found"]))

    # The inner function is given the array, so that it is computed only once.
    return F.get(F.transform(F.array(items), walk), F.lit(0))


def running_total(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same keys.

    Rows are ordered by ``chunk`` and then ``order``. Only the rows of one
    chunk meet in a task; a key with many rows is spread by its chunks, whose
    sums are added up in a table of one row per key and chunk. Keys and chunk
    must not be null.
    """
    group = [*keys, chunk]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(*group).agg(F.sum(value).alias("_part"))
    over_chunks = before.partitionBy(*keys).orderBy(chunk)
    offsets = chunks.select(*group, F.coalesce(F.sum("_part").over(over_chunks), F.lit(0)).alias("_offset"))
    inside = before.partitionBy(*group).orderBy(*order)
    total = F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return df.join(offsets, group).withColumn(name, total).drop("_offset")


#: Slots of ``marked_likely``: its table has a 64th as many rows, whatever the data.
SLOTS = 1 << 24


def marked_likely(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``likely``: false only for rows whose ``key`` surely is not in ``keys``.

    A table of SLOTS bits, small enough to broadcast at any scale, has a bit set
    for the hash of each key. Rows that a join cannot match are told apart
    without moving their texts.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    one = F.lit(1).cast("long")
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    placed = rows.withColumn("_slot", slot).withColumn("_word", F.floor(F.col("_slot") / 64))
    hit = F.expr("shiftright(_bits, cast(_slot % 64 as int))").bitwiseAND(one) == 1
    return placed.join(F.broadcast(words), "_word", "left").withColumn("likely", F.coalesce(hit, F.lit(False))).drop("_word", "_slot", "_bits")
