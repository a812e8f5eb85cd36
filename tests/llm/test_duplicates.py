"""Near duplicates, repeated passages and fingerprints against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np

from trendloom.llm.fingerprints import GRAM, WINDOW, compare_with_edits, likeness, winnow
from trendloom.llm.neardup import near_duplicates, without_near_duplicates
from trendloom.llm.repeats import cut_repeats

DOCS = "doc_id long, text string"


def _shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_groups_of_nearly_equal_texts(spark):
    draw = random.Random(5)
    texts = {}
    for family in range(25):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([60, 150, 400]))]
        for _ in range(draw.randrange(1, 9)):
            words = list(base)
            for _ in range(draw.choice([0, 1, 1, 2])):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            texts[draw.randrange(10**6)] = " ".join(words)
    copy = max(texts, key=lambda i: len(texts[i]))
    texts |= {-1: texts[copy].upper(), -2: None, -3: "", -4: " \t\n", -5: "one two", -6: "One  two", -7: "one"}

    sets = {i: _shingles(text, 4) for i, text in texts.items()}
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    rows = [(i, text, "x") for i, text in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, DOCS + ", bands string"), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert len(got) == len(texts)


def test_a_large_group_of_edited_copies_loses_few_links(spark):
    draw, size = np.random.default_rng(8), 1500
    words = np.tile(np.arange(300), (size, 1))
    for row in words:
        at = draw.choice(300, draw.integers(1, 17), replace=False)
        row[at] = draw.integers(1000, 1_000_000, len(at))
    shingles = words[:, :-3] + 1_000_003 * words[:, 1:-2] + 1_000_003**2 * words[:, 2:-1] + 7 * words[:, 3:]
    _, number = np.unique(shingles, return_inverse=True)
    number = number.reshape(shingles.shape)
    often = np.flatnonzero(np.bincount(number.ravel()) > 1)
    held = np.zeros((size, number.max() + 1), np.float32)
    held[np.arange(size)[:, None], number] = 1
    common = held[:, often] @ held[:, often].T
    near = (100 * common >= 80 * (2 * shingles.shape[1] - common)) | np.eye(size, dtype=bool)
    label = np.arange(size)
    while (new := np.where(near, label, size).min(axis=1)).tolist() != label.tolist():
        label = new
    assert 1 < len(set(label.tolist())) < size / 2
    rows = [(n, " ".join(map(str, row))) for n, row in enumerate(words)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(8), shingle_words=4).collect()
    # Stars cannot find a copy that is near enough to a single other one, and to no hub.
    assert sum(r.component_id != label[r.doc_id] for r in got) <= size // 100


def test_groups_of_odd_rows(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    got = near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c"), (2, None)], DOCS)).collect()
    assert len(got) == 4 and all(r.kept for r in got)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    draw = random.Random(10)
    a, b, c, d = (" ".join(f"w{draw.randrange(5000)}" for _ in range(100)) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (2, b + " end"), (3, a + " end"), (None, c), (None, c), (None, c + " end"), (None, d), (4, d), (5, None), (5, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], DOCS + ", row string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    got = left.collect()
    assert Counter((r.text or "").removesuffix(" end") for r in got) == {a: 1, b: 1, c: 1, d: 1, "": 2}
    assert {r.doc_id for r in got if r.text in (a, b, d)} == {1, 4}
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (None, None), (None, 4), (4, 4), (5, 5)}


def _without_repeats(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        cut = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                cut[i : i + length] = b"\1" * length
        runs = sum(1 for run in bytes(cut).split(b"\0") if run)
        out.append((sum(cut), runs, bytes(b for b, c in zip(t, cut) if not c)))
    return out


def test_repeated_passages_are_cut(spark):
    draw = random.Random(6)
    noise = lambda n: "".join(draw.choice("abcdefgh äöß\n") for _ in range(n))
    passages = [noise(n) for n in (330, 360, 399, 400, 420, 900, 1500)] + ["x" * 399, "a" * 400, "ab" * 450]
    texts = ["".join(noise(draw.randrange(200)) + draw.choice(passages) for _ in range(draw.randrange(1, 5))) for _ in range(40)]
    texts += [texts[0], "", None, "z" * 399, "y" * 400, "q" * 401, "short", passages[5][100:800], passages[6]]
    got = cut_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    want = _without_repeats([(t or "").encode() for t in texts], 400)
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == dict(enumerate(want))
    assert cut_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_edited_texts_and_their_fingerprints(spark):
    draw = random.Random(7)
    noise = lambda n: "".join(draw.choice("abcdefgh äöß😀") for _ in range(n))
    texts = {i * 3: noise(draw.choice([0, 1, 5, 40, 900, 4000])) for i in range(30)} | {200: None, 201: noise(3000)}
    got = compare_with_edits(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    order = sorted(texts, reverse=True)
    follower = dict(zip(order, order[1:] + order[:1]))
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        mine, after = texts[r.doc_id] or "", texts[follower[r.doc_id]] or ""
        third = len(mine) // 3
        edited = mine[: len(mine) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(mine), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if len(mine) >= 900 and len(after) >= 900:
            assert r.near_edited > 0.4 > 0.2 > r.near_next


def test_fingerprints_of_odd_tables(spark):
    assert compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0
    (alone,) = compare_with_edits(spark.createDataFrame([(1, "one text " * 30)], DOCS)).collect()
    assert alone.near_next == 1
    twins = compare_with_edits(spark.createDataFrame([(1, "same text"), (1, "same text"), (2, "same text")], DOCS)).collect()
    assert len(twins) == 3 and len({r.fingerprint for r in twins}) == 1


def test_texts_that_share_a_long_run_share_a_fingerprint():
    draw = random.Random(8)
    noise = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    for _ in range(50):
        shared = noise(GRAM + WINDOW - 1)
        a, b = (winnow(noise(draw.randrange(1500, 3000)) + shared + noise(500)) for _ in range(2))
        assert set(a[0].tolist()) & set(b[0].tolist())


def test_short_texts_of_unequal_length_are_comparable(spark):
    draw = random.Random(9)
    noise = lambda n: "".join(draw.choice("abcdefghijklmnop") for _ in range(n))
    for n in range(5, 400):
        text = noise(n)
        start = text[: n - n // 3]
        assert likeness(winnow(text)[0], winnow(start)[0]) > 0
        assert likeness(winnow(text)[0], winnow(start + noise(n // 6))[0]) > 0
    long, short = noise(229), noise(12)
    rows = compare_with_edits(spark.createDataFrame([(2, long), (1, short), (0, long[:150])], DOCS)).collect()
    near = {r.doc_id: (r.near_edited, r.near_next) for r in rows}
    assert near[2][0] > 0.5 and near[0][1] > 0.5
