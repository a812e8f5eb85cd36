"""Cut long byte strings that occur more than once in a corpus.

Every string of LENGTH bytes has an anchor, its gram with the least hash, so
equal strings have equal anchors at the same place. Successive strings with one
anchor form a run, and about one run per 150 bytes stands for all of them. Runs
are named by two hashes: the core, which all strings of the run contain, and the
outer string, which contains them all. Runs with equal outer strings repeat as a
whole; a core that occurs once cannot repeat at all. What is left between the
two are the ends of repeated passages. They are cut into shorter runs and named
again, down to single strings, so the result is exact.

Only counts and minima are gathered per name, which holds for names that a third
of all texts share. Sorting all suffixes would give the same result, but needs a
tuple of many bytes for each byte of text.

Defined results for odd rows: null texts are empty; texts shorter than LENGTH
lose nothing; rows that repeat a whole text lose all of it if it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm import textbytes
from trendloom.llm.tables import marked_likely, saved
from trendloom.session import ship_package

GRAM = 100
#: Strings per run in the successive cuts of undecided runs.
CUTS = (40, 6, 1)
_LOW = np.uint64(0xFFFFFFFF)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int = GRAM):
    """Group the strings of ``length`` bytes in a slice of texts by their anchor.

    The anchor of a string is the gram with the least hash in it, the rightmost
    on ties. Returns, per run of successive strings with one anchor, the text,
    the first start, the number of strings and the anchor's position, with the
    prefix sums for hashing; all positions are in the slice.
    """
    prefix = textbytes.prefix_hash(data)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, prefix
    at = np.arange(len(data) - gram + 1)
    least = textbytes.range_hash(prefix, at, at + gram) & ~_LOW | (_LOW - at.astype(np.uint64))
    width, window = 1, length - gram + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.arange(len(least))
    text = np.searchsorted(offsets, start, "right") - 1
    inside = start + length <= offsets[text + 1]
    start, text, anchor = start[inside], text[inside], (_LOW - (least[inside] & _LOW)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], start[first], np.diff(np.append(first, len(start))), anchor[first], prefix


def _run_batches(length: int):
    names = ["doc", "anchor", "nearest", "furthest", "core", "outer"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for row, data, offsets in textbytes.slices(batch.column("text")):
                text, start, count, anchor, prefix = anchored_runs(data, offsets, length)
                core = textbytes.range_hash(prefix, anchor, anchor + GRAM)
                furthest = anchor - start
                outer = textbytes.range_hash(prefix, start, start + count - 1 + length) + furthest.astype(np.uint64)
                columns = [ids[row + text], anchor - offsets[text], furthest - count + 1, furthest, core.view(np.int64), outer.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=names)

    return run, "doc long, anchor long, nearest long, furthest long, core long, outer long"


def _sort_out(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """What is decided about runs by their names: repeated spans, and runs to cut further.

    A run is the strings that start ``nearest`` to ``furthest`` bytes before
    ``anchor``. ``copies`` is 2 for a run that stands for several equal ones.
    """
    place = F.struct("doc", "anchor", "nearest", "furthest")
    named = runs.groupBy("core", "outer").agg(F.sum("copies").alias("total"), F.min(place).alias("run"))
    named = saved(named, "run-names")
    repeated = runs.where("copies = 1").join(named.where("total > 1").select("core", "outer"), ["core", "outer"], "left_semi")
    spans = repeated.select(
        "doc", (F.col("anchor") - F.col("furthest")).alias("start"), (F.col("anchor") - F.col("nearest") + length).alias("end")
    )
    undecided = named.groupBy("core").agg(F.count(F.lit(1)).alias("names"), F.min("total").alias("least")).where("names > 1 and least = 1")
    rest = named.join(undecided, "core", "left_semi").select("run.*", F.least("total", F.lit(2)).alias("copies"))
    return spans, rest


def _cut(runs: DataFrame, contexts: DataFrame, strings: int, length: int) -> DataFrame:
    """Runs of at most ``strings`` strings each, named from the stored text around their anchors."""
    cell = lambda distance: F.floor(distance / strings)
    cells = F.sequence(cell(F.col("nearest")), cell(F.col("furthest")))
    near, far = F.col("cell") * strings, F.col("cell") * strings + strings - 1
    cut = (
        runs.withColumn("cell", F.explode(cells))
        .withColumns({"nearest": F.greatest("nearest", near), "furthest": F.least("furthest", far)})
        .join(contexts, ["doc", "anchor"])
    )

    def part(first: Column, size: Column) -> Column:
        return F.substring("context", (F.col("before") - first + 1).cast("int"), size.cast("int"))

    core = F.xxhash64("cell", part(near, F.lit(length - strings + 1)))
    outer = F.xxhash64("nearest", "furthest", part(F.col("furthest"), length + F.col("furthest") - F.col("nearest")))
    return cut.select("doc", "anchor", "nearest", "furthest", core.alias("core"), outer.alias("outer"), "copies")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans (doc, start, end) in bytes that strings of ``length`` bytes with a second occurrence cover.

    ``texts`` has a key ``doc`` for each text. Spans may overlap and repeat.
    """
    runs = saved(texts.mapInArrow(*_run_batches(length)), "runs").withColumn("copies", F.lit(1))
    spans, rest = _sort_out(runs, length)
    rest = saved(rest, "open-runs")
    reach = F.struct("anchor", F.col("furthest").alias("before"), (F.col("furthest") - F.col("nearest") + length).alias("size"))
    wanted = rest.groupBy("doc").agg(F.collect_list(reach).alias("runs"))
    near = marked_likely(texts, wanted, "doc").where("likely").select("doc", F.col("text").cast("binary").alias("bytes"))
    around = lambda r: F.struct(
        r["anchor"].alias("anchor"),
        r["before"].alias("before"),
        F.substring(F.col("bytes"), (r["anchor"] - r["before"] + 1).cast("int"), r["size"].cast("int")).alias("context"),
    )
    contexts = near.join(wanted, "doc").select("doc", F.inline(F.transform("runs", around))).dropDuplicates(["doc", "anchor"])
    contexts = saved(contexts, "run-contexts")
    for strings in CUTS:
        runs = saved(_cut(rest, contexts, strings, length), "cut-runs")
        more, rest = _sort_out(runs, length)
        spans = spans.union(more)
    return spans


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        kept, removed, parts = [], [], []
        for text, spans in zip(batch.column("bytes"), batch.column("spans")):
            data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            if spans.is_valid and len(spans.values):
                starts, ends = (spans.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(edges, starts, 1)
                np.add.at(edges, ends, -1)
            cut = np.cumsum(edges)[:-1] > 0
            kept.append(data[~cut].tobytes())
            removed.append(int(cut.sum()))
            parts.append(int(np.count_nonzero(cut[1:] & ~cut[:-1]) + (len(cut) > 0 and cut[0])))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(parts, pa.int64())],
            names=["doc_id", "kept", "n_removed", "n_spans"],
        )


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, ``kept`` (the bytes that stay), n_removed and n_spans.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the corpus. All strings are judged on the input.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), text.alias("text"))
    spans = saved(repeated_spans(texts.select("doc", "text"), length).distinct(), "repeated-spans")
    marked = marked_likely(texts, spans, "doc").select("doc", "doc_id", F.col("text").cast("binary").alias("bytes"), "likely")
    grouped = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    zero = F.lit(0).cast("long")
    whole = marked.where("not likely").select("doc_id", F.col("bytes").alias("kept"), zero.alias("n_removed"), zero.alias("n_spans"))
    cut = marked.where("likely").join(grouped, "doc", "left").select("doc_id", "bytes", "spans")
    return whole.union(cut.mapInArrow(_cut_batches, "doc_id long, kept binary, n_removed long, n_spans long"))
