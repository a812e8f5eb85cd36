"""Group documents whose word shingles are nearly the same.

Texts with equal shingle sets form a class and are handled once. For each class
a sketch is made by one-permutation hashing: the shingle hashes fall into equal
bins by their leading bits and each bin keeps its least hash. An empty bin
borrows from another one, found by a probe sequence that belongs to the bin
(optimal densification), so that sketches of short texts stay comparable.

Bands of a few bins give bucket keys. In each bucket only a star is drawn: every
member is a candidate for the bucket's hub, the member that shares the most
buckets with others, as an original does among its edited copies. A second star
per pair of neighbouring bands reaches members that are closer to each other
than to the hub. So a bucket of n members gives at most 2n candidates.
Candidates are confirmed on the full shingle sets. In a very large group of edited
copies, one that is barely similar enough to a single other copy, and to no hub,
can stay apart; finding it for certain would take all pairs of a bucket.

Defined results for odd rows: null texts and texts without words have an empty
set, are linked with nothing and are kept. A row is known by its id and text, so
different texts under one id, or without an id, are documents of their own; rows
that repeat both count as one document. Rows without an id come after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm import textbytes
from trendloom.llm.components import components
from trendloom.llm.tables import marked_likely, saved
from trendloom.session import ship_package

BINS = 128
ROWS = 4
BANDS = BINS // ROWS


def _probes() -> np.ndarray:
    """For each attempt and bin, the bin to borrow from; every bin's sequence visits all bins."""
    seeds = textbytes.mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
    start, stride = seeds[:BINS] % BINS, seeds[BINS:] % BINS | np.uint64(1)
    return ((start + np.arange(BINS, dtype=np.uint64)[:, None] * stride) % np.uint64(BINS)).astype(int)


def sketches(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Densified one-permutation sketches of texts from their sorted shingle hashes."""
    sketch, filled = np.zeros((texts, BINS), np.uint64), np.zeros((texts, BINS), bool)
    cell = text * BINS + (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(int)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    sketch.ravel()[cell[first]] = hashes[first]
    filled.ravel()[cell[first]] = True
    open_row, open_bin = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for lender in _probes():
        if not len(open_row):
            break
        source = lender[open_bin]
        found = filled[open_row, source]
        sketch[open_row[found], open_bin[found]] = sketch[open_row[found], source[found]]
        open_row, open_bin = open_row[~found], open_bin[~found]
    return sketch


def _sketch_batches(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textbytes.slices(batch.column("text")):
                n = len(offsets) - 1
                text, hashes = textbytes.shingles(data, offsets, size)
                counts = np.bincount(text, minlength=n)
                ends = np.concatenate([[0], np.cumsum(counts)])
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textbytes.mix(hashes + np.uint64(salt)), dtype=np.uint64)])
                    sums.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
                bins = sketches(text, hashes, n).reshape(n, BANDS, ROWS)
                keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
                for row in range(ROWS):
                    keys = textbytes.mix(keys + bins[:, :, row])
                some = np.where(counts > 0, BANDS, 0)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(some)]).astype(np.int32), pa.array(keys[counts > 0].ravel().view(np.int64))
                )
                known = [batch.column(name).slice(first, n) for name in ("doc_id", "copy")]
                yield pa.record_batch([*known, pa.array(counts), *map(pa.array, sums), lists], schema=schema)

    return run, "doc_id long, copy long, n_shingles long, set_a long, set_b long, bands array<long>"


def _set_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textbytes.slices(batch.column("text")):
                n = len(offsets) - 1
                text, hashes = textbytes.shingles(data, offsets, size)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column("id").slice(first, n), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))],
                    names=["id", "shingles"],
                )

    return run, "id long, shingles array<long>"


def _stars(classes: DataFrame) -> DataFrame:
    """Candidate pairs (u, v) of classes that share a bucket with its hub."""
    n = F.size("bands")
    exploded = classes.select("id", "bands", F.posexplode("bands").alias("band", "bucket")).select(
        "id", "bucket", F.get("bands", F.pmod(F.col("band") + 1, n)).alias("next")
    )
    shared = exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = saved(exploded.join(shared, "bucket"), "buckets")
    standing = members.groupBy("id").agg(F.sum("members").alias("standing"))
    buckets = F.array("bucket", F.xxhash64("bucket", "next"))
    ranked = members.join(standing, "id").select("id", "standing", F.explode(buckets).alias("bucket"))
    hubs = ranked.groupBy("bucket").agg(F.max_by("id", F.struct("standing", -F.col("id"))).alias("hub"))
    return ranked.join(hubs, "bucket").where("id != hub").select(F.greatest("id", "hub").alias("u"), F.least("id", "hub").alias("v")).distinct()


def _row() -> Column:
    """What a row is known by, in the order in which rows are preferred."""
    doc_id = F.coalesce("doc_id", F.lit(0).cast("long"))
    return F.struct(F.isnull("doc_id").alias("no_id"), doc_id.alias("doc_id"), F.col("copy").alias("copy"))


def _texts(docs: DataFrame, *others: Column) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("copy"), *others)


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: row, n_shingles and the first row of its group (null without words)."""
    ship_package(docs.sparkSession)
    texts = _texts(docs)
    sketched = saved(texts.mapInArrow(*_sketch_batches(shingle_words)).withColumn("row", _row()).drop("doc_id", "copy"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    # Numbered in the order of their first rows.
    classes = saved(
        sketched.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("row").alias("row"), F.first("bands").alias("bands"))
        .orderBy("row")
        .withColumn("id", F.monotonically_increasing_id()),
        "shingle-classes",
    )
    sizes = classes.select("id", "n_shingles", "row")
    pairs = (
        _stars(classes)
        .join(sizes.toDF("u", "u_size", "u_row"), "u")
        .join(sizes.toDF("v", "v_size", "v_row"), "v")
        .where(F.least("u_size", "v_size") * 100 >= F.greatest("u_size", "v_size") * percent)
    )
    pairs = saved(pairs, "near-candidates")
    ends = F.array(F.struct(F.col("u").alias("id"), F.col("u_row").alias("row")), F.struct(F.col("v").alias("id"), F.col("v_row").alias("row")))
    wanted = pairs.select(F.inline(ends)).distinct()
    likely = marked_likely(texts.select(_row().alias("row"), "text"), wanted, "row").where("likely")
    sets = likely.select("row", "text").dropDuplicates(["row"]).join(wanted, "row").select("id", "text").mapInArrow(*_set_batches(shingle_words))
    sets = saved(sets, "shingle-sets")
    common = F.size(F.array_intersect("u_set", "v_set"))
    links = (
        pairs.join(sets.toDF("u", "u_set"), "u")
        .join(sets.toDF("v", "v_set"), "v")
        .where(common * 100 >= (F.col("u_size") + F.col("v_size") - common) * percent)
        .select(F.col("u_row").alias("u"), F.col("v_row").alias("v"))
    )
    reached = components(links).toDF("row", "first")
    labelled = classes.join(reached, "row", "left").select(*same, F.coalesce("first", "row").alias("first"))
    return sketched.drop("bands").join(labelled, same, "left").select("row", "n_shingles", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets have at least ``percent`` per
    cent of their union in common. component_id is the smallest doc_id that can
    be reached over links, and ``kept`` marks the document that bears it. Groups
    whose smallest doc_id stands for different texts have the same component_id.
    """
    doc_id = lambda row: F.when(~F.col(f"{row}.no_id"), F.col(f"{row}.doc_id"))
    return (
        _grouped(docs, shingle_words, percent)
        .withColumn("first", F.coalesce("first", "row"))
        .select(doc_id("row").alias("doc_id"), "n_shingles", doc_id("first").alias("component_id"), (F.col("row") == F.col("first")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with a single row of each group of ``near_duplicates``, and all rows without words."""
    rows = _grouped(docs, shingle_words, percent).where("n_shingles > 0").groupBy("row")
    counted = rows.agg(F.count(F.lit(1)).alias("times"), F.max(F.col("row") == F.col("first")).alias("kept"))
    special = saved(counted.where("times > 1 or not kept"), "near-copies")
    keyed = _texts(docs, F.struct("*").alias("document")).select(_row().alias("row"), "document")
    repeated = special.where("kept").select("row")
    one = marked_likely(keyed, repeated, "row").where("likely").select("row", "document").dropDuplicates(["row"])
    return keyed.join(special, "row", "left_anti").union(one.join(repeated, "row", "left_semi")).select("document.*")
