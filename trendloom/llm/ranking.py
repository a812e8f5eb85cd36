"""Rank all documents for each of many queries by the words they share.

Each word of a query has a list of the documents that hold it, by falling gain:
what the word adds to their score. The lists are read in step from the top. What
a document has gained so far is the lower bound of its score; adding, for each
list it was not yet seen in, the gain at which reading stands gives the upper
bound. Reading goes on until every document that may still be among the best has
equal bounds, so that members, ties and scores are all exact. No document is
looked up out of order.

Documents are ranked in blocks where they lie and only the best of each block
move on, so that a word found everywhere makes no task larger. Queries are taken
in blocks of bounded size, each with one pass over the documents.

Defined results for odd rows: null and empty texts, and texts without a word,
are in no list and do not count as documents; rows that repeat a doc_id are
ranked each for themselves, those without one are left out; queries equal in id and text count once, those that
share only the id are ranked apart; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.tables import saved
from trendloom.session import ship_package

#: Letters, digits and everything beyond ASCII make words; A to Z become lower case.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Query bytes that are looked for in one pass over the documents.
QUERY_BYTES = 8 << 20
#: Bytes of text that are split into words at once.
SLICE = 1 << 20
#: Words of documents, without repeats, that are ranked at once.
BLOCK_WORDS = 4_000_000
#: Parts in which the best of each query are chosen before they meet.
PARTS = 64
FIRST_READ = 512


def word_counts(text: bytes) -> Counter[bytes]:
    """How often each word occurs in a text."""
    counts, start = Counter(), 0
    while start < len(text):
        part = text[start : start + SLICE].translate(FOLDED)
        if start + SLICE < len(text):
            if cut := part.rfind(b" ") + 1:
                part = part[:cut]
            else:  # a word longer than a slice
                part = text[start:].translate(FOLDED)
                part = part[: part.find(b" ") + 1 or len(part)]
        counts.update(part.split())
        start += len(part)
    return counts


@dataclass
class Queries:
    """A block of queries: for each, its id and how often it has each word of ``vocabulary``."""

    ids: list[int | None]
    words: list[dict[int, int]]
    vocabulary: dict[bytes, int]


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    ids, words, vocabulary, size = [], [], {}, 0
    for item_id, text in queries.select("item_id", "text").distinct().toLocalIterator():
        counts = word_counts((text or "").encode())
        ids.append(item_id)
        words.append({vocabulary.setdefault(w, len(vocabulary)): n for w, n in counts.items()})
        size += len(text or "")
        if size >= QUERY_BYTES:
            yield Queries(ids, words, vocabulary)
            ids, words, vocabulary, size = [], [], {}, 0
    if ids:
        yield Queries(ids, words, vocabulary)


POSTINGS = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("words", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with words: their number, and those of the vocabulary with how often they occur."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                counts = word_counts(text.as_py() or b"")
                if counts:
                    shared = sorted((known.value[w], n) for w, n in counts.items() if w in known.value)
                    rows.append((doc_id.as_py(), counts.total(), [w for w, _ in shared], [n for _, n in shared]))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, POSTINGS)], schema=POSTINGS)

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, length long, words array<int>, times array<int>")


@dataclass
class Weights:
    """What scores depend on besides a document's own words."""

    weight: np.ndarray
    documents: int
    length: int

    def gains(self, lengths: np.ndarray, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each word adds to the score of a document of the given length."""
        norm = 75 + (25 * lengths * self.documents) // self.length
        return self.weight[words] * (1_000_000_000 * times // (1000 * times + 12 * norm))


def _weights(postings: DataFrame, vocabulary: dict[bytes, int]) -> Weights:
    """Rare words weigh more: by the number of documents, over all of them, that hold each."""
    documents, length = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for word, found in postings.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        weight[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * found + 1)))
    return Weights(weight, documents, length)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents with one of the k highest scores of at least ``least``, and their scores.

    ``lists`` has document numbers below ``size`` and their gains, by falling
    gain. All documents that tie with the last are returned.
    """
    gained = np.zeros(size, np.int64)
    ahead = np.zeros(size, np.int64)  # of the lists a document was seen in, the gains where reading stands
    stand = np.array([gains[0] if len(gains) else 0 for _, gains in lists], np.int64)
    open_docs, read, step = np.arange(size), 0, FIRST_READ
    while True:
        for n, (docs, gains) in enumerate(lists):
            if read < len(docs):
                new = docs[read : read + step]
                gained[new] += gains[read : read + step]
                now = gains[read + step] if read + step < len(gains) else 0
                ahead[docs[:read]] += now - stand[n]
                ahead[new] += now
                stand[n] = now
        read += step
        step *= 4
        low = gained[open_docs]
        bound = max(least, int(np.partition(low, -k)[-k])) if len(low) >= k else least
        high = low + (stand.sum() - ahead[open_docs])
        still = high >= bound
        open_docs, low, high = open_docs[still], low[still], high[still]
        if (low == high).all():
            return open_docs, low


RANKED = "item long, item_id long, doc_id long, score long"


def _ranked(postings: DataFrame, queries: Queries, weights: Weights, k: int) -> DataFrame:
    """The k best documents of each task for each query."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def block(batch: pa.Table, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        queries, weights = shared.value
        batch = batch.sort_by("doc_id").combine_chunks()
        ids, lengths = (batch.column(c).to_numpy() for c in ("doc_id", "length"))
        lists = batch.column("words").combine_chunks()
        words, times = lists.flatten().to_numpy(), batch.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        gains = weights.gains(lengths[docs], words, times)
        order = np.lexsort((-gains, words))
        words, docs, gains = words[order], docs[order], gains[order]
        start = np.searchsorted(words, np.arange(len(weights.weight) + 1))
        for n, wanted in enumerate(queries.words):
            parts = [(slice(start[w], start[w + 1]), times) for w, times in wanted.items() if start[w] < start[w + 1]]
            old_ids, old_scores = best[n]
            least = int(old_scores[-1]) if len(old_scores) == k else 1
            found, scores = best_documents([(docs[p], gains[p] * times) for p, times in parts], len(ids), k, least)
            every, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
            first = np.lexsort((every, -scores))[:k]
            best[n] = every[first], scores[first]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value[0].ids
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("words").flatten())
            if size >= BLOCK_WORDS:
                block(pa.Table.from_batches(waiting), best)
                waiting, size = [], 0
        if waiting:
            block(pa.Table.from_batches(waiting), best)
        for n, (docs, scores) in enumerate(best):
            if len(docs):
                same = [pa.array([value] * len(docs), pa.int64()) for value in (n, ids[n])]
                yield pa.record_batch([*same, pa.array(docs), pa.array(scores)], names=["item", "item_id", "doc_id", "score"])

    return postings.mapInArrow(rank, RANKED)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of ``docs`` for each of ``queries``: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Equal scores are
    ordered by doc_id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    for block in _blocks(queries):
        postings = saved(_postings(docs, block.vocabulary), "postings")
        ranked = _ranked(postings, block, _weights(postings, block.vocabulary), k).withColumn("part", part)
        for keys in (["item", "part"], ["item"]):
            best = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            ranked = ranked.withColumn("rank", best).where(F.col("rank") <= k)
        found = found.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return found
