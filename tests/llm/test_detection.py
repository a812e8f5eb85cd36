"""Benchmark passages, credentials, learned scores and preference pairs on small made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from trendloom.llm import quality, toxicity
from trendloom.llm.decontamination import Items, _search, find_passages
from trendloom.llm.preferences import format_preferences
from trendloom.llm.secrets import find_secrets, span_list

DOCS = "doc_id long, text string"


def _words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9))) for _ in range(n))


def test_benchmark_passages_with_small_edits(spark):
    draw = random.Random(1)
    items = {i: _words(draw, 40) for i in range(20)} | {20: "tiny", 21: None, 22: ""}
    docs, want = {}, {}
    for i in range(60):
        item, edits = draw.randrange(20), i % 4
        passage = list(items[item])
        for at in draw.sample(range(10, len(passage) - 10, 12), edits):
            passage[at] = "#"
        before = _words(draw, 30) + " "
        docs[i] = before + "".join(passage).upper() + " " + _words(draw, 30)
        want[i] = (item, len(before), len(before) + len(passage), edits)
    docs |= {100 + i: _words(draw, 100) for i in range(30)} | {200: None, 201: "", 202: items[3][: len(items[3]) // 2]}
    found = find_passages(spark.createDataFrame(list(docs.items()), DOCS), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want


def test_close_repeats_of_a_short_passage_beside_a_long_one(spark):
    draw = random.Random(11)
    short, long = _words(draw, 8), _words(draw, 1500)
    edited = short[:20] + "#" + short[21:]
    text = "| ".join([short, short, edited, short, "=" * 40, short])
    items = spark.createDataFrame([(1, short), (2, long), (3, "=" * 30)], "item_id long, text string")
    found = find_passages(spark.createDataFrame([(1, text), (2, long)], DOCS), items).collect()
    want = {(1, 1, m.start(), m.end(), int(m[0] == edited)) for m in re.finditer(f"{re.escape(short)}|{re.escape(edited)}", text)}
    want |= {(1, 3, text.index("=") + i, text.index("=") + i + 30, 0) for i in range(11)}
    exact = {tuple(r) for r in found if r.item_id != 3 or r.edits == 0}
    assert exact == want | {(2, 2, 0, len(long), 0)}


def _fewest_edits(item: bytes, text: bytes) -> int:
    """Edits between the item and the part of the text nearest to it, by the full table."""
    row = [0] * (len(text) + 1)
    for n, symbol in enumerate(item, 1):
        above, row = row, [n] + [0] * len(text)
        for at in range(1, len(row)):
            row[at] = min(above[at] + 1, row[at - 1] + 1, above[at - 1] + (text[at - 1] != symbol))
    return min(row)


def test_found_texts_are_those_of_a_full_edit_search():
    draw = random.Random(12)
    for trial in range(40):
        alphabet = "ab" if trial % 2 else "abcdefgh "
        texts = ["".join(draw.choices(alphabet, k=draw.randrange(40, 130))) for _ in range(3)]
        items = Items([0, 1, 2], texts)
        for n, item in enumerate(texts):
            edited = list(item)
            for _ in range(draw.randrange(items.budget[n] + 3)):
                at = draw.randrange(len(edited))
                edited[at : at + 1] = draw.choice([[], ["#"], [edited[at], "b"]])
            text = "".join(draw.choices(alphabet, k=draw.randrange(60))) * (trial % 3) + "".join(edited) + "ab" * draw.randrange(9)
            edits = _fewest_edits(item.encode(), text.encode())
            batch = pa.record_batch([pa.array([7]), pa.array([text])], names=["doc_id", "text"])
            found = [row for part in _search(items)[0]([batch]) for row in part.to_pylist() if row["item_id"] == n]
            assert min((row["edits"] for row in found), default=None) == (edits if edits <= items.budget[n] else None)


def test_a_text_of_one_repeated_symbol_takes_little_memory():
    items, text = Items([1], ["-" * 400]), np.full(200_000, ord("-"), np.uint8)
    tracemalloc.start()
    found = items.candidates(text, np.array([0, len(text)]))
    assert tracemalloc.get_traced_memory()[1] < 500 << 20 and len(found) > 9000
    tracemalloc.stop()


def test_passages_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "some text of a document")], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).count() == 0
    assert find_passages(docs.limit(0), spark.createDataFrame([(1, "some text of a document")], "item_id long, text string")).count() == 0


def test_credentials_are_found_by_form_and_by_randomness(spark):
    # All credentials here are made up for the test.
    draw = random.Random(2)
    token = lambda symbols, n: "".join(draw.choice(symbols) for _ in range(n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [
        "ä😀 Password: hunter2x, api_key='abc.DEF-123' secret = short",
        "AKIA" + token("ABCDEFGH234567", 16) + " AKIASHORT",
        "commit " + token("0123456789abcdef", 40) + " and token=" + token("0123456789abcdef", 32),
        "",
        None,
        "A plain text with an internationalisation-of-telecommunications word and 12345678901234567890123.",
    ]
    texts += [f"blob {token(base64, 60)} end" for _ in range(5)] + [_words(draw, 50) for _ in range(20)]
    got = find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).select("doc_id", span_list("base").alias("base"), span_list("added").alias("added"))
    rows = {r.doc_id: r for r in got.collect()}
    assigned = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assigned, text or "") if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert rows[i].base == ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        assert rows[i].added == ("random:5:65" if (text or "").startswith("blob") else "")
    assert find_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_secrets_among_very_many_and_beside_long_tokens(spark):
    draw = random.Random(12)
    # Made-up digests and keys.
    digest = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    blob = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(60))
    many = " ".join(digest(draw.randrange(20, 40)) for _ in range(20_000))
    texts = [many, f"{blob} token={blob} {blob}", f"token={blob}/{blob}", f"{blob}:token: '{blob}", f"{blob}-{digest(30)} {blob}"]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r for r in find_secrets(rows).select("doc_id", "base", span_list("added").alias("added")).collect()}
    assert [(s.start, s.end) for s in got[0].base] == [m.span() for m in re.finditer("[0-9a-f]{24,}", many)]
    assert [got[i].added for i in range(1, 5)] == ["random:0:60,random:128:188", "", "random:0:60", "random:92:152"]


def test_quality_on_texts_held_out(spark):
    draw = random.Random(3)
    good = lambda: ". ".join(_words(draw, draw.randrange(5, 15)).capitalize() for _ in range(draw.randrange(2, 12))) + "."
    junk = lambda: draw.choice([(_words(draw, 3) + " ") * draw.randrange(5, 40), _words(draw, 40).upper().replace(" ", "!! ")])
    rows = [(i, good() if i % 2 else junk(), float(i % 2)) for i in range(800)]
    docs = spark.createDataFrame(rows + [(9000, None, None), (9001, "", None)], DOCS + ", label double")
    model = quality.train(docs, docs.where("doc_id < 500").select("doc_id", "label"))
    scored = docs.select("doc_id", "label", quality.score(docs["text"], model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 802
    held_out = [r for r in scored if 500 <= r.doc_id < 9000]
    assert sum((r.score >= 0.5) == (r.label == 1) for r in held_out) / len(held_out) > 0.95


def test_severity_on_texts_held_out(spark):
    draw = random.Random(4)
    # Made-up words stand for insults of two strengths.
    marks = {0: [""], 1: ["blargish", "snorvel"], 2: ["krumbold", "vexnarly"]}
    rows = [(i, f"{_words(draw, 20)} {draw.choice(marks[i % 3])} {_words(draw, 10)}", i % 3) for i in range(900)]
    docs = spark.createDataFrame(rows + [(9000, None, None), (9001, "", None)], DOCS + ", grade int")
    model = toxicity.train(docs, docs.where("doc_id < 600").select("doc_id", "grade"), grades=2)
    scored = toxicity.with_severity(docs, model).collect()
    assert all(r.at_least[0] >= r.at_least[1] for r in scored)
    held_out = [r for r in scored if 600 <= r.doc_id < 9000]
    assert sum(round(r.severity) == r.grade for r in held_out) / len(held_out) > 0.95
    assert len({r.severity for r in scored if r.doc_id >= 9000}) == 1


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], DOCS)
    none = spark.createDataFrame([], "doc_id long, label double, grade int")
    scores = docs.select(quality.score(docs["text"], quality.train(docs, none)).alias("score")).collect()
    assert [r.score for r in scores] == [0.5, 0.5]
    assert toxicity.with_severity(docs, toxicity.train(docs, none, grades=2)).count() == 2


def test_preference_pairs_share_their_prompt(spark):
    # Chat turns made up for the test.
    schema = "pair_id long, turn int, role string, text string"
    start = [(1, 0, "user", "Hi 😀"), (1, 1, "assistant", "Hello."), (1, 2, "user", "Why?")]
    chosen = [*start, (1, 3, "assistant", "Because."), (2, 0, "user", "Same"), (3, 0, None, None), (4, 0, "assistant", "Alone")]
    rejected = [*start, (1, 3, "assistant", "No."), (1, 4, "user", "Oh"), (2, 0, "user", "Same"), (3, 0, "user", "x")]
    got = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    rows = {r.pair_id: r for r in got.collect()}
    assert [rows[i].shared_turns for i in (1, 2, 3, 4)] == [3, 1, 0, 0]
    assert rows[1].prompt == "<|user|>\nHi 😀<|end|>\n<|assistant|>\nHello.<|end|>\n<|user|>\nWhy?<|end|>\n"
    trained = lambda text, mask: [text[start:end] for start, end in mask]
    assert trained(rows[1].chosen, rows[1].chosen_mask) == ["Because."]
    assert trained(rows[1].rejected, rows[1].rejected_mask) == ["No."]
    assert (rows[2].chosen, rows[2].rejected) == ("", "")
    assert (rows[4].prompt, trained(rows[4].chosen, rows[4].chosen_mask), rows[4].rejected) == ("", ["Alone"], "")
    empty = spark.createDataFrame([], schema)
    assert format_preferences(empty, empty).count() == 0
