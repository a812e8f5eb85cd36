"""The corpus pipeline on the smallest sample: every stage takes effect and keeps the table's form."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sample
from trendloom.llm.decontamination import find_passages


def test_stages_narrow_the_documents(spark):
    root = sample("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, root), "test-stage")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")).count() == 0


def test_stages_accept_an_empty_table(spark):
    root = sample("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_decisions_go_by_text_and_any_column_name_passes(spark):
    root = sample("sf0.001")
    (item,) = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 100").select("text").first()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    clean = "A clean text that nobody else has written, about boats, rivers and the people who live on them. " * 3
    rows = [(None, f"before {item} after", "leak"), (-5, f"other {item} words", "leak"), (-5, clean, "clean")]
    made = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").withColumns({"source": F.lit("made up"), "size": F.lit("large")})
    more = docs.withColumns({"a.b": F.lit("given"), "size": F.lit("large")}).unionByName(made, allowMissingColumns=True)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, more, root)
    assert [r["a.b"] for r in kept.where("`a.b` != 'given'").collect()] == ["clean"] and kept.columns == more.columns
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, more, root)
        assert left.columns[: len(more.columns)] == more.columns or set(more.columns) < set(left.columns)
        assert {r["size"] for r in left.select("size").distinct().collect()} == {"large"}, name
