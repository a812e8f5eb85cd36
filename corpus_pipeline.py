"""From raw documents to a training mix: the corpus operators, one after another.

Each stage takes the documents that the stage before it left, stored as a table,
and makes its decisions count: it returns only what stays, with the columns of
the documents table. The last stage adds how much of each document the mix takes.

Columns that a stage does not use are carried along untouched, whatever their
names; where the last stage adds a column of a name that is taken, the new one
is called ``mix_`` and that name. Decisions are made by text, so documents without
an id, or with one that others bear too, are treated like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.joins import join_lookup
from trendloom.llm import quality
from trendloom.llm.decontamination import find_passages
from trendloom.llm.lines import drop_frequent_lines
from trendloom.llm.mixing import ADDED, mix_documents
from trendloom.llm.neardup import without_near_duplicates
from trendloom.llm.reports import GOOD_SCORE, quality_model
from trendloom.llm.tables import named, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model(spark, root, docs)
    return docs.where(quality.score(F.col("text"), model) >= GOOD_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the lines that many documents share; a text may become shorter or empty, and a null text is empty."""
    carried = F.struct(*[named(c) for c in docs.columns if c != "text"]).alias("_carried")
    lines = drop_frequent_lines(docs.select("doc_id", "text", carried))
    changed = F.col("n_dropped") > 0
    columns: dict[str, Column] = {c: F.col("_carried").getField(c) for c in docs.columns if c != "text"}
    columns["text"] = F.col("kept_text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.char_length("kept_text").cast("long")).otherwise(columns["n_chars"])
    return lines.select(*[columns[c].alias(c) for c in docs.columns])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of nearly equal documents, keep the one with the smallest id."""
    return without_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    text = F.xxhash64(F.col("text").cast("string"))
    texts = docs.select(text.alias("doc_id"), "text")
    leaks = find_passages(texts, spark.read.parquet(f"{root}/benchmark.parquet")).select(F.col("doc_id").alias("_leak")).distinct()
    return join_lookup(docs.withColumn("_leak", text), leaks, "_leak", "left_anti").drop("_leak")


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix by source weights takes, with how many of their words."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in ADDED}
    mixed = mix_documents(docs.withColumnsRenamed(own)).where("taken > 0")
    new = {c.lower(): f"mix_{c.lower()}" for c in own}
    return mixed.withColumnsRenamed(new).withColumnsRenamed({renamed: c for c, renamed in own.items()})


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents table of ``root`` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
