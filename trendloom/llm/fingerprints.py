"""Winnowing fingerprints of texts, and how alike neighbouring texts are.

All runs of GRAM characters of a text are hashed. Of every window of successive
hashes the least one is chosen, the rightmost on ties, and the chosen hashes
are kept with their positions. Two texts that share a run of at least
GRAM + WINDOW - 1 characters are sure to share a fingerprint there. Shorter texts
have a narrower window, whose choices include those of a wider one. Texts too
short to keep a run of GRAM characters through an edit have all their runs of
SHORT_GRAM characters as well, after the others.

Defined results for odd rows: null and empty texts have an empty fingerprint;
two empty fingerprints are alike (1), an empty one and another are not (0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm import textbytes
from trendloom.session import ship_package

GRAM = 12
WINDOW = 64
#: A short text gets a narrower window, so that it has about this many hashes too.
HASHES = 16
#: Texts of fewer than 2 * GRAM characters have runs of this length too.
SHORT_GRAM = 4
BLOCK = 1 << 18


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Chosen 32-bit hashes and their positions in code points."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = max(0, len(codes) - GRAM + 1)
    hashes, positions = _chosen(codes, GRAM, min(grams, max(4, min(WINDOW, grams // HASHES))))
    if 0 < len(codes) < 2 * GRAM:
        more, at = _chosen(codes, min(SHORT_GRAM, len(codes)), 1)
        hashes, positions = np.concatenate([hashes, more]), np.concatenate([positions, at])
    return hashes, positions


def _chosen(codes: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of each window of runs of ``gram`` characters, and its position."""
    grams = max(0, len(codes) - gram + 1)
    hashes, positions = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
    for begin in range(0, grams - window + 1 if grams else 0, BLOCK):
        part = codes[begin : begin + BLOCK + window + gram - 2]
        start = np.arange(len(part) - gram + 1)
        least, at, width = textbytes.range_hash(textbytes.prefix_hash(part), start, start + gram), start, 1
        while width < window:
            step = min(width, window - width)
            right = least[step:] <= least[:-step]
            least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
            width += step
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1]
        hashes.append((least[new] >> np.uint64(32)).astype(np.uint32))
        positions.append((at[new] + begin).astype(np.uint32))
    at, first = np.unique(np.concatenate(positions), return_index=True)
    return np.concatenate(hashes)[first], at


def fingerprint_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits for each hash and its position."""
    return np.stack([hashes, positions], axis=1).astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common, 0 to 1."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2.0 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def in_sequence(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in descending order of doc_id, each partition followed by the next document.

    Adds ``follower``: true on a partition's last row, which repeats the first
    row of the next partition (of the first one after the last). The ids are cut
    at quantiles, one range per shuffle partition, as a range sort does.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("place")
    )
    cuts = ordered.where("doc_id is not null").approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(ordered)
    # At most one row per partition.
    heads = sorted(ranged.groupBy("range").agg(F.max("place")).collect(), reverse=True)
    follows = [(place, heads[i - 1][0]) for i, (_, place) in enumerate(heads)]
    table = spark.createDataFrame(follows, "place double, before double")
    own = F.struct(F.col("range"), F.lit(False).alias("follower"))
    after = F.struct(F.col("before").alias("range"), F.lit(True).alias("follower"))
    targets = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, after))
    return (
        ranged.join(F.broadcast(table), "place", "left")
        .select("doc_id", "text", F.inline(targets))
        .repartitionById(len(splits) - 1, F.col("range").cast("int"))
        .sortWithinPartitions("follower", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
        .select("doc_id", "text", "follower")
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, edit it with the start of the next one, and compare."""
    held = None
    for batch in batches:
        rows = []
        for doc_id, text, follower in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("follower").to_pylist()):
            text = text.as_py()
            mine = winnow(text)
            if held is not None:
                held_id, held_text, held_print = held
                n = len(held_text)
                edited = held_text[: n - n // 3] + text[: n // 3]
                other = winnow(edited)
                rows.append(
                    {
                        "doc_id": held_id,
                        "n_chars": n,
                        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                        "fingerprint": fingerprint_text(*held_print),
                        "edited_fingerprint": fingerprint_text(*other),
                        "near_edited": likeness(held_print[0], other[0]),
                        "near_next": likeness(held_print[0], mine[0]),
                    }
                )
            if follower:
                held = None
                break
            held = doc_id, text, mine
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise an edited text and tell different texts apart.

    The edited text has its last third replaced by the start of the next
    document in descending order of doc_id; after the last comes the first.
    """
    ship_package(docs.sparkSession)
    rows = in_sequence(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    types = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(_compare, types)
