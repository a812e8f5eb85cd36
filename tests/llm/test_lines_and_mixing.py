"""Line deduplication and source mixing against plain Python on small made-up rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from trendloom.llm.lines import drop_frequent_lines
from trendloom.llm.mixing import mix_documents

SPACE = " \t\n\x0b\f\r"


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def test_lines_of_many_documents_go(spark):
    texts = [f"own {i}\n{' ' * i}Shared LINE\t\nÄnd {i % 2}\n\n" for i in range(12)]
    texts += ["shared line", " shared line", None, "", "own 1\nown 1\nown 1", texts[0], "ä\nend\n"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 99)]
    got = drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string, count long"), min_documents=10)

    where = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            where[_key(line)].add(i)
    frequent = {key for key, docs in where.items() if len(docs) >= 10 and key}
    want = []
    for i, text, count in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if _key(line) not in frequent]
        want.append((i, count, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert frequent == {"shared line"}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_very_common_and_merely_frequent_lines_both_go(spark):
    """One line is in every document, another in ten of them, among enough lines that the two are matched apart."""
    texts = ["\n".join(["Everywhere", *[f"own {i} {k}" for k in range(10)], f"shared by ten {i // 10}"]) for i in range(1100)]
    got = drop_frequent_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.n_lines, r.n_dropped) for r in got.collect()} == {(12, 2)}
    assert {r.kept_text for r in got.collect()} == {"\n".join(t.split("\n")[1:-1]) for t in texts}


def test_lines_of_an_empty_table(spark):
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _targets(sizes: list[int], weights: list[float], repeat: int) -> list[float]:
    """Share the total by weight; whoever exceeds the cap gets the cap, and the rest share again."""
    target, rest, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while rest:
        level = left / sum(weights[i] for i in rest)
        over = {i for i in rest if weights[i] * level > repeat * sizes[i]}
        for i in over or rest:
            target[i] = repeat * sizes[i] if over else weights[i] * level
        left -= sum(target[i] for i in over)
        rest = rest - over if over else set()
    return target


def test_mix_meets_its_targets(spark):
    sizes = {"a": [7] * 40, "b": [900, 1, 0], "c": [50] * 30, "d": [3], None: [20] * 9}
    rows = [(n, source, "w " * n, 1.5) for source, words in sizes.items() for n in words]
    rows += [(0, "b", None, None), (0, "a", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, row double")
    got = mix_documents(docs, block_words=16).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_documents(docs, block_words=16).collect()), key=str)
    assert len(got) == len(rows)
    want = _targets([sum(words) for words in sizes.values()], [5, 2, 1, 5, 2], 3)
    for source, target in zip(sizes, want):
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sum(sizes[source])}
        assert all(r.target == pytest.approx(target) for r in mine)
        assert sum(r.taken for r in mine) == round(target)
        assert all(r.size == r.doc_id and 0 <= r.taken <= 3 * r.size for r in mine)


def test_mix_follows_the_weights_all_along(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * 8) for i in range(800)], "doc_id long, source string, text string")
    taken = sorted((r for r in mix_documents(docs, weights=(3, 1), block_words=8).collect() if r.taken), key=lambda r: r.first_slot)
    for stretch in range(0, 300, 50):
        # Documents that occur for the first time; source b never repeats.
        slots = [r for r in taken if stretch * 2 <= r.first_slot < stretch * 2 + 100]
        assert 20 <= sum(r.source == "b" for r in slots) <= 60


def test_mix_without_words(spark):
    schema = "doc_id long, source string, text string"
    assert mix_documents(spark.createDataFrame([], schema)).count() == 0
    (row,) = mix_documents(spark.createDataFrame([(1, None, None)], schema)).collect()
    assert (row.size, row.target, row.taken) == (0, 0.0, 0)


def test_the_mix_does_not_depend_on_how_rows_are_dealt_to_files(spark, scratch_dir):
    rows = [(n % 900, "x" if n % 3 else "y", "word " * (n % 40)) for n in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = []
    for files, split in ((1, "128m"), (8, "4k")):
        docs.repartition(files, "text").write.parquet(f"{scratch_dir}/{files}")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        taken.append(sorted((r.doc_id, r.size, r.taken) for r in mix_documents(spark.read.parquet(f"{scratch_dir}/{files}")).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert taken[0] == taken[1]
