"""The corpus operators applied to the stored tables of one folder.

Each function takes the Spark session and the folder that holds the tables as
``NAME.parquet`` and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import quality, toxicity
from trendloom.llm.decontamination import find_passages
from trendloom.llm.fingerprints import compare_with_edits
from trendloom.llm.lines import drop_frequent_lines
from trendloom.llm.mixing import mix_documents
from trendloom.llm.neardup import near_duplicates
from trendloom.llm.ranking import rank_documents
from trendloom.llm.repeats import cut_repeats
from trendloom.llm.secrets import count_kind, find_secrets, span_list
from trendloom.llm.warc import read_archives, with_revisits, write_archives
from trendloom.session import fresh_store_root


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", *columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_documents(_documents(spark, root, "source", "text")).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "first_slot"
    )


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many of them many documents share, and the hash of the rest."""
    kept = drop_frequent_lines(_documents(spark, root, "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials or strings that look like them."""
    found = find_secrets(_documents(spark, root, "text"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to, by four-word shingles."""
    return near_duplicates(_documents(spark, root, "text"), shingle_words=4)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with how alike they are."""
    return compare_with_edits(_documents(spark, root, "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document in passages of 400 bytes or more that occur again, and the hash of the rest."""
    cut = cut_repeats(_documents(spark, root, "text"))
    n_bytes = F.octet_length("kept") + F.col("n_removed")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Documents are dealt into this many parts by a hash of their id; one part is never learned from.
PARTS, HELD_OUT = 4, 2
GOOD_SCORE = 0.7


def held_out() -> Column:
    """Whether a document's label is kept for judging the model."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(PARTS)) == HELD_OUT


def quality_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.AdditiveModel:
    """The quality model learned from the labels that are not held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, and whether it is good enough to keep."""
    docs = _documents(spark, root, "text")
    scored = docs.withColumn("score", quality.score(F.col("text"), quality_model(spark, root, docs)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is: 0 is harmless, 1 toxic, 2 toxic and of no use besides."""
    docs = _documents(spark, root, "text")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out()).select("doc_id", grade.alias("grade"))
    scored = toxicity.with_severity(docs, toxicity.train(docs, labels, grades=2))
    chance = F.get("at_least", F.lit(0))
    return scored.select("doc_id", "severity", chance.alias("toxic_chance"), (chance >= 0.5).alias("toxic"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the benchmark in the documents, one row per occurrence."""
    return find_passages(_documents(spark, root, "text"), spark.read.parquet(f"{root}/benchmark.parquet"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, one row per item and rank."""
    return rank_documents(_documents(spark, root, "text"), spark.read.parquet(f"{root}/benchmark.parquet"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as WARC archives and report what the archives hold, one row per page."""
    path = fresh_store_root(spark, "archives")
    write_archives(with_revisits(spark.read.parquet(f"{root}/pages.parquet")), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^urn:page:(.+)$", 1).try_cast("long")

    read = read_archives(spark, path)
    return read.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
