"""Ranked search against scoring every document for every query in memory."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from trendloom.llm import ranking
from trendloom.llm.ranking import best_documents, rank_documents, word_counts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text: str | None) -> Counter[str]:
    return Counter(w.translate({n: n + 32 for n in range(65, 91)}) for w in WORDS.findall(text or ""))


def _expected(docs: list[tuple[int, str | None]], queries: list[tuple[int, str | None]], k: int) -> set[tuple]:
    counts = [(i, c) for i, text in docs if (c := _words(text))]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    rows = set()
    for item_id, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 75 + (25 * c.total() * n_docs) // total
            score = 0
            for w, times in _words(text).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                score += times * weight * (10**9 * c[w] // (1000 * c[w] + 12 * m))
            scores.append((-score, doc_id))
        rows |= {(item_id, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score}
    return rows


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    draw = random.Random(11)
    words = ["the", "The", "of", "É", "straße", "x1", *[f"w{n}" for n in range(40)]]
    weights = [60, 20, 30, 9, 9, 5, *[40 / n for n in range(1, 41)]]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([1, 3, 8, 8, 40, 300]))) for _ in range(400)]
    docs = [(n, draw.choice(texts) if n % 3 else "the of w1") for n in range(1500)]
    docs += [(5000, None), (5001, ""), (5002, "-- !"), (5003, "the" * 5), (5004, "É-é\x7fÉ")]
    queries = [(n, ", ".join(draw.choices(words, weights, k=draw.choice([1, 2, 5, 30])))) for n in range(30)]
    queries += [(100, None), (101, "nowhere"), (102, "the the OF"), (102, "the the OF")]
    tables = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3), spark.createDataFrame(
        [(*q, 1) for q in queries], "item_id long, text string, doc_id int"
    )
    want = _expected(docs, queries, 20)
    assert {tuple(r) for r in rank_documents(*tables).collect()} == want
    monkeypatch.setattr(ranking, "QUERY_BYTES", 300)
    got = rank_documents(*tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_odd_rows(spark):
    none, query = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert rank_documents(none, query).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c"), (3, "c"), (None, "a c d")], none.schema)
    assert rank_documents(docs, query.limit(0)).count() == 0
    got = {tuple(r)[:3] for r in rank_documents(docs, query).collect()}
    assert got == {(1, 1, 1), (1, 2, 1), (None, 1, 1), (None, 2, 1)}


def test_bounds_hold_at_every_depth(monkeypatch):
    monkeypatch.setattr(ranking, "FIRST_READ", 1)
    draw = np.random.default_rng(2)
    for _ in range(300):
        size, k, lists, scores = int(draw.integers(1, 60)), int(draw.integers(1, 9)), [], np.zeros(60, np.int64)
        for _ in range(draw.integers(0, 7)):
            docs = draw.permutation(size)[: draw.integers(0, size + 1)]
            gains = -np.sort(-draw.integers(0, 6, len(docs)))
            scores[docs] += gains
            lists.append((docs, gains))
        found, got = best_documents(lists, size, k)
        bound = max(1, np.sort(scores)[-k])
        assert dict(zip(found, got)) == {d: s for d, s in enumerate(scores) if s >= bound}


def test_words_across_slices(monkeypatch):
    texts = ["one TWO three one", "é" * 50 + " a", "x" * 99, "a " * 40 + "b" * 30 + " a", ""]
    monkeypatch.setattr(ranking, "SLICE", 16)
    for text in texts:
        assert word_counts(text.encode()) == {w.encode(): n for w, n in _words(text).items()}
