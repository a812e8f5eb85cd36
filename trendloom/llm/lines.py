"""Drop lines that many documents share.

Lines are compared by a key: the line without ASCII white space at its ends and
with A to Z in lower case. The keys are exploded and hashed, documents are
counted per hash, and every line of a frequent key is dropped; the other lines
keep their order and their exact text.

Defined results for odd rows: a null or empty text is one empty line, which is
never dropped; a line that repeats inside a document counts once for it; rows
with the same id and the same text count as one document and get the same
result; a document may lose all its lines and then has an empty text. Extra
columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.tables import ASCII_SPACE, ascii_lower, digest, saved

#: A key with this share of all lines is matched by broadcast, so that its lines never
#: meet in one task. At most 1 / HOT_SHARE keys can have it.
HOT_SHARE = 0.001


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with the columns ``kept_text``, ``n_lines`` and ``n_dropped`` added.

    A key of at least ``min_chars`` code points that occurs in at least
    ``min_documents`` documents loses its lines everywhere.
    """
    document = digest(F.col("doc_id"), F.col("text"))
    keys = F.transform(_lines(F.col("text")), lambda line: ascii_lower(F.btrim(line, F.lit(ASCII_SPACE))))
    hashed = F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, digest(key)))
    lines = saved(
        docs.select(document.alias("_document"), F.posexplode(hashed).alias("_position", "_key")).where("_key is not null"),
        "line-keys",
    )
    heavy = lines.count() * HOT_SHARE
    counted = (
        lines.groupBy("_key", "_document")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("_key")
        .agg((F.count(F.lit(1)) >= min_documents).alias("frequent"), (F.sum("lines") >= heavy).alias("hot"))
    )
    keys = saved(counted.where("frequent or hot"), "frequent-keys")
    hot = lines.join(F.broadcast(keys.where("hot and frequent")), "_key", "left_semi")
    others = lines.join(F.broadcast(keys.where("hot")), "_key", "left_anti").join(keys.where("not hot"), "_key", "left_semi")
    dropped = hot.union(others).groupBy("_document").agg(F.collect_set("_position").alias("_dropped"))
    split = docs.withColumns({"_document": document, "_lines": _lines(F.col("text"))}).drop("text")
    joined = split.join(dropped, "_document", "left")
    all_positions = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(all_positions, F.col("_dropped")), lambda at: F.get(F.col("_lines"), at))
    return joined.withColumns(
        {
            "kept_text": F.array_join(F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(kept), "\n"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        }
    ).drop("_document", "_lines", "_dropped")
