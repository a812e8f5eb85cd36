"""Spellings of one search term, merged.

``DIY  Shelf`` and ``diy shelf`` are one search. Kept apart, each may have too few
rows to be modelled. Accents, punctuation and word order still tell terms apart.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.columns import ratio
from trendloom.functions.joins import join_weighted_lookup
from trendloom.session import ship_package

#: White space as Unicode defines it.
SPACES = re.compile(r"[\t-\r\x20\x85\xa0  -     　]+")


def unified(term: str) -> str:
    """``term`` in lower case, composed, with single spaces and none at the ends."""
    return SPACES.sub(" ", unicodedata.normalize("NFC", term.lower())).strip(" ")


def term_spellings(raw: DataFrame) -> DataFrame:
    """Each stored ``spelling`` with its unified ``term``, its rows and its scores.

    Spark has no function that composes characters, so Python does it, once for
    each different spelling and not for each row.
    """
    ship_package(raw.sparkSession)

    @F.pandas_udf("string")
    def unify(terms: pd.Series) -> pd.Series:
        return terms.map(unified, na_action="ignore")

    counts = raw.groupBy(F.col("term").alias("spelling")).agg(
        F.count(F.lit(1)).alias("frequency"), F.count("score").alias("scored"), F.coalesce(F.sum("score"), F.lit(0)).alias("total")
    )
    return counts.where("spelling is not null").select(unify("spelling").alias("term"), "*")


def with_unified_terms(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """``raw`` with every term replaced by its unified form; no rows are merged."""
    lookup = spellings.select("spelling", F.col("term").alias("unified"), "frequency")
    joined = join_weighted_lookup(raw.withColumnRenamed("term", "spelling"), lookup, "spelling", "frequency")
    return joined.withColumnRenamed("unified", "term").select(*raw.columns)


def merged_terms(spellings: DataFrame, min_rows: int = 52, min_avg: float = 10) -> DataFrame:
    """Per unified term, how many spellings it has and whether merging lets it pass the panel's limits."""

    def passes(rows: F.Column, mean: F.Column) -> F.Column:
        return F.coalesce((rows > min_rows) & (mean > min_avg), F.lit(False))

    alone = passes(F.col("frequency"), ratio(F.col("total"), F.col("scored")))
    terms = spellings.groupBy("term").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("frequency").alias("frequency"),
        ratio(F.sum("total"), F.sum("scored")).alias("avg_score"),
        F.count_if(alone).alias("kept_before"),
    )
    kept = passes(F.col("frequency"), F.col("avg_score"))
    return terms.select("term", "spellings", "frequency", "avg_score", kept.alias("kept"), "kept_before")
