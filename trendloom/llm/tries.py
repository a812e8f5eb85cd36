"""A trie over conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node. The trie is built by halving
its height again and again: sequences are cut at half depth, each distinct cut
prefix gets a name, and the trie above the cut and the forests below it, which
hang from those names, are built alike at half the height. All trees of one
height are handled in one pass, so a depth of d takes log2(d) passes. Totals go
the other way: trees of one height are grafted onto the trees above them, and
each root's total is added to the nodes between the cut and the upper root.

Only one of each group of equal conversations is followed; it stands for all of
them by their number. Rows hold hashes and counts, never texts.

Defined results for odd rows: a null role or text is empty; turns are ordered by
``turn``, null first, then by content; equal rows are separate turns; an empty
table gives no nodes. The turns of one conversation pass through one task, which
reads them in order and may spill; they are never held in memory together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.joins import join_weighted_lookup
from trendloom.llm.tables import count_words, digest, saved

#: Ids are listed in pieces of so many consecutive numbers, which bounds the longest list.
ID_RANGE = 4096


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth; depth 0, before the first turn, is there for all.

    ``a`` and ``b`` hash the turn with its depth, so that combining those of a
    sequence of turns by exclusive or names the sequence.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = turns.select("conv_id", "turn", digest(role, text).alias("content"), count_words(text).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")
    placed = content.withColumn("depth", F.row_number().over(order))
    name = digest("depth", "content")
    steps = placed.select("conv_id", "depth", name["a"].alias("a"), name["b"].alias("b"), "words")
    zero = F.lit(0).cast("long")
    start = conversations.select("conv_id", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("words"))
    return start.unionByName(steps)


def _named(steps: DataFrame, height: int) -> DataFrame:
    """Add ``node``, the name of the sequence up to each step, and ``parent``, that of the sequence before it.

    ``height`` is a power of two above the greatest depth.
    """
    zero = F.lit(0).cast("long")
    named = steps.withColumn("above_a", zero).withColumn("above_b", zero)
    while height > 1:
        below_cut = F.col("depth") % height >= height // 2
        tree = Window.partitionBy("conv_id", F.floor(F.col("depth") / height))

        def below(side: str, cut: Column = below_cut, tree=tree) -> Column:
            prefix = F.bit_xor(F.when(~cut, F.col(side))).over(tree)
            return F.when(cut, F.col(f"above_{side}").bitwiseXOR(prefix)).otherwise(F.col(f"above_{side}"))

        named = named.withColumns({"above_a": below("a"), "above_b": below("b")})
        height //= 2
    ends = [F.col(f"above_{side}").bitwiseXOR(F.col(side)).alias(side) for side in "ab"]
    parent = F.struct(F.col("above_a").alias("a"), F.col("above_b").alias("b"))
    return named.select("conv_id", "depth", "words", "copies", F.struct(*ends).alias("node"), parent.alias("parent"))


def _grafted(totals: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` over the subtree of each node."""
    half = 1
    while half < height:
        tree = F.floor(F.col("depth") / (2 * half)).alias("tree")
        lower = totals.where(F.col("depth") % (2 * half) == half).select("conv_id", tree, "n_leaves", "saved_tokens")
        upper = paths.where(F.col("depth") % (2 * half) < half).select("conv_id", tree, "node")
        grafts = upper.join(lower, ["conv_id", "tree"]).select("node", "n_leaves", "saved_tokens")
        added = totals.unionByName(grafts, allowMissingColumns=True).groupBy("node")
        totals = saved(
            added.agg(*[F.max(c).alias(c) for c in ("conv_id", "depth")], *[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]),
            "trie-totals",
        )
        half *= 2
    return totals


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which follow each other in order; one piece is in memory at a time."""
    node, state = None, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], names=["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, piece in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "piece"))):
            if (a, b) != node:
                if node:
                    yield row()
                node, state = (a, b), hashlib.sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
    if node:
        yield row()


def _ending_ids(ends: DataFrame) -> DataFrame:
    """For each node where conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(F.array_join(ids, ",").alias("piece"))
    in_order = pieces.select("node.a", "node.b", "part", "piece").repartition("a", "b").sortWithinPartitions("a", "b", "part")
    hashed = in_order.mapInArrow(_hash_lists, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists the ids
    where some may have no turns. Columns: conv_id, the smallest id that starts
    with the sequence; depth, its number of turns; parent_conv_id, conv_id of the
    sequence without its last turn; n_convs, conversations that start with it;
    n_children; n_leaves, childless nodes in its subtree; saved_tokens, words
    that need not be stored or computed again if each node is kept once, summed
    over its subtree; ends_sha256, a hash of the ids that end there.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    steps = saved(_steps(turns, conversations), "trie-steps")
    height = 1 << (steps.agg(F.max("depth")).first()[0] or 0).bit_length()
    whole = F.struct(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).alias("node")
    ends = saved(steps.groupBy("conv_id").agg(whole), "trie-ends")
    distinct = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")).drop("node")
    paths = saved(_named(steps.join(distinct, "conv_id"), height), "trie-paths")

    same = [F.any_value(c).alias(c) for c in ("depth", "words", "parent")]
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), *same)
    nodes = saved(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    own = nodes.select(
        "node",
        "conv_id",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = _grafted(saved(own, "trie-totals"), paths, height).select("node", "n_leaves", "saved_tokens")

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children"]
    linked = join_weighted_lookup(nodes.where("depth > 0"), parents, "parent", "n_children").select(*columns)
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    found = top.unionByName(linked).join(totals, "node").join(_ending_ids(ends), "node", "left")
    return found.select(
        "conv_id",
        F.col("depth").cast("long"),
        *columns[3:],
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
