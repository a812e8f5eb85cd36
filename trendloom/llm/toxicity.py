"""Grade how toxic texts are, by ordinal regression on the words they contain.

The features of a text are which words and word stems of a vocabulary occur in
it; stems, the first few bytes of a word, hold for all its endings. One weight
per feature adds up to a position on a scale, and ordered thresholds cut the scale
into grades (a cumulative-link model): the chance of at least grade k is the
logistic function of position minus threshold k. The expected severity is the
sum of these chances.

The vocabulary is chosen by Spark among the words of the sample: those that
occur in graded texts far more often than chance would have it. The model is
fitted on a bounded sample of labelled rows and applied to all. Defined results
for odd rows: null and empty texts have no words and get the severity of such a
text; rows with null labels are not learned from; without labelled rows every
severity is that of an even chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm import textbytes
from trendloom.llm.tables import saved
from trendloom.session import ship_package

#: Labelled rows that are learned from at most; they are chosen by hash.
SAMPLE_ROWS = 20_000
VOCABULARY = 4096
#: A word counts if it occurs in so many texts, this many standard deviations above chance.
LEAST_TEXTS, LEAST_DEVIATIONS = 4, 4.0
STEPS, PENALTY = 600, 0.1
STEMS = (4, 5, 6, 7, 8, 10)

#: Words are runs of letters here, so that punctuation does not hide one.
NOT_LETTERS = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and stem in a slice, A to Z in lower case."""
    text, start, end = textbytes.words(data, offsets, NOT_LETTERS)
    prefix = textbytes.prefix_hash(textbytes.LOWER[data])
    rows, hashes = [text], [textbytes.range_hash(prefix, start, end)]
    for size in STEMS:
        longer = end - start > size
        rows.append(text[longer])
        hashes.append(textbytes.range_hash(prefix, start[longer], start[longer] + size))
    return np.concatenate(rows), np.concatenate(hashes)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class SeverityModel:
    """Weights of words (sorted hashes) and ordered thresholds."""

    def __init__(self, words: np.ndarray, grades: int):
        self.words = np.sort(words)
        self.weights = np.zeros(len(words))
        self.thresholds = np.arange(grades, dtype=float)

    def hits(self, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.words):
            return row[:0], row[:0]
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        row, hashes = textbytes.distinct(row[known], hashes[known])
        return row, np.searchsorted(self.words, hashes)

    def at_least(self, row: np.ndarray, word: np.ndarray, texts: int) -> np.ndarray:
        """Chance of each grade from 1 up, or a higher one, per text."""
        position = np.bincount(row, self.weights[word], texts)
        return _chance(position[:, None] - self.thresholds)

    def fit(self, row: np.ndarray, word: np.ndarray, grade: np.ndarray) -> None:
        """Climb the penalised likelihood; no step can overshoot, however many words a text has."""
        n, top = len(grade), len(self.thresholds)
        each = np.arange(n)
        scale = 0.25 * np.bincount(word, np.bincount(row, minlength=n)[row], len(self.words)) + PENALTY
        for _ in range(STEPS):
            chance = np.column_stack([np.ones(n), self.at_least(row, word, n), np.zeros(n)])
            upper, lower = chance[each, grade], chance[each, grade + 1]
            slope = 1 - upper - lower
            self.weights += (np.bincount(word, slope[row], len(self.words)) - PENALTY * self.weights) / scale
            share = np.maximum(upper - lower, 1e-9)
            bend = chance * (1 - chance)
            for k in range(1, top + 1):
                pull = (bend[:, k] / share)[grade == k - 1].sum() - (bend[:, k] / share)[grade == k].sum()
                self.thresholds[k - 1] += pull / (bend[:, k].sum() + 1) * 0.5
            self.thresholds = np.maximum.accumulate(self.thresholds + 1e-3 * np.arange(top)) if top > 1 else self.thresholds


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in textbytes.slices(batch.column("text")):
            n = len(offsets) - 1
            text, hashes = textbytes.distinct(*features(data, offsets))
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
            yield pa.record_batch([batch.column("grade").slice(first, n), lists], names=["grade", "words"])


def train(docs: DataFrame, labels: DataFrame, grades: int, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit a model to ``labels`` (doc_id, grade from 0 to ``grades``), of which at most ``sample_rows`` are used."""
    ship_package(docs.sparkSession)
    known = labels.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("grade", "text")
    # Copies would make chance words of one text look telling.
    rows = saved(texts.dropDuplicates(["text"]).mapInArrow(_word_batches, "grade int, words array<long>"), "labelled-words")
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("grade") > 0).cast("long")), F.lit(0))).first()
    share = toxic / total if total else 0.0
    spread = F.sqrt(F.col("texts") * F.lit(max(share * (1 - share), 1e-9)))
    vocabulary = (
        rows.select("grade", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum((F.col("grade") > 0).cast("long")).alias("toxic"))
        .withColumn("deviations", (F.col("toxic") - F.col("texts") * share) / spread)
        .where((F.col("texts") >= LEAST_TEXTS) & (F.col("deviations") >= LEAST_DEVIATIONS))
        .orderBy(F.col("deviations").desc(), "word")
        .limit(VOCABULARY)
    )
    chosen = [word for (word,) in vocabulary.select("word").collect()]
    model = SeverityModel(np.array(chosen, np.int64).view(np.uint64), grades)
    among = F.array(*[F.lit(w) for w in chosen]).cast("array<long>")
    found = rows.select("grade", F.array_sort(F.array_intersect("words", among)).alias("words")).orderBy("grade", "words").collect()
    row = np.repeat(np.arange(len(found)), [len(words) for _, words in found]) if found else np.zeros(0, int)
    hashes = np.array([w for _, words in found for w in words], np.int64).view(np.uint64)
    if found:
        model.fit(*model.hits(row, hashes), np.array([grade for grade, _ in found]))
    return model


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``at_least``, the chance of each grade or a higher one, and ``severity``, the expected grade."""
    ship_package(docs.sparkSession)

    def chances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for _, data, offsets in textbytes.slices(texts):
                found = model.hits(*features(data, offsets))
                parts += list(model.at_least(*found, len(offsets) - 1))
            yield pa.array(parts, pa.list_(pa.float64()))

    scored = docs.withColumn("at_least", F.arrow_udf(chances, "array<double>")(F.col("text").cast("string")))
    return scored.withColumn("severity", F.aggregate("at_least", F.lit(0.0), lambda total, chance: total + chance))
