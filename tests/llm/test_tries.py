"""The trie of conversations against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from trendloom.llm.tries import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _expected(sequences: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)
        ended = ",".join(str(c) for c in sorted(ids) if len(sequences[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ended.encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return rows


def test_nodes_and_totals_equal_a_trie_in_memory(spark):
    draw = random.Random(7)
    sequences = {}
    for _ in range(120):  # made-up turns from few words, so that openings are shared
        length = draw.choice([0, 1, 2, 3, 5, 8, 9, 17])
        sequences[draw.randrange(-5000, 20000)] = [(draw.choice(["user", ""]), draw.choice(["a", "b c", ""])) for _ in range(length)]
    for conv_id in range(50000, 50040):
        sequences[conv_id] = [("user", "the same"), ("assistant", "in all of these")]
    rows = [(c, n, *turn) for c, turns in sequences.items() for n, turn in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    got = prefix_trie(spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", node int"), ids).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _expected(sequences)


def test_long_conversations(spark):
    turns = [("user", f"w{n % 7}") for n in range(300)]
    sequences = {1: turns, 2: turns[:200], 3: turns[:129] + [("user", "new")] * 40}
    rows = [(c, n, *turn) for c, t in sequences.items() for n, turn in enumerate(t)]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in got} == _expected(sequences) and len(got) == len(_expected(sequences))


def test_odd_rows(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (2, 2, "user", "b")]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    both = [("", ""), ("user", "b"), ("user", "b")]
    assert {tuple(r) for r in got} == _expected({1: both, 2: both})
