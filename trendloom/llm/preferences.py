"""Format pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations start with are rendered once, as the prompt.
What follows is rendered apart for each side, with a mask: the spans of the
assistant's words, which alone are trained on.

Defined results for odd rows: turns are put in order of turn, role and text,
null first; a null role or text is rendered as empty; two equal conversations
have the whole text as prompt and empty completions; a pair that lacks one side
has an empty prompt there. A conversation is one training example, so it must
fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.tables import walked

TRAINED_ROLE = "assistant"


def _heading(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_heading(t), F.coalesce(t["text"], F.lit("")), F.lit("<|end|>\n"))), "")


def _mask(turns: Column) -> Column:
    """Spans (start, end) of the trained turns' text in the rendered turns, in code points."""
    spans = "array<struct<start:int,end:int>>"

    def step(at: Column, turn: Column) -> tuple[Column, Column]:
        start = at + F.char_length(_heading(turn))
        end = start + F.char_length(F.coalesce(turn["text"], F.lit("")))
        trained = F.when(turn["role"] == TRAINED_ROLE, F.array(F.struct(start.alias("start"), end.alias("end"))))
        return end + len("<|end|>\n"), F.coalesce(trained, F.array().cast(spans))

    return walked(turns, spans, step)


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per pair_id with its ordered turns as an array of (role, text)."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    content = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("pair_id").agg(content.alias(name))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair from two tables of turns (pair_id, turn, role, text).

    Returns pair_id, shared_turns, prompt, chosen, chosen_mask, rejected and
    rejected_mask.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    left, right = _conversations(chosen, "left").toDF("left_id", "left"), _conversations(rejected, "right").toDF("right_id", "right")
    pairs = left.join(right, F.col("left_id").eqNullSafe(F.col("right_id")), "full").select(
        F.coalesce("left_id", "right_id").alias("pair_id"),
        F.coalesce("left", none).alias("left"),
        F.coalesce("right", none).alias("right"),
    )
    same = F.zip_with("left", "right", lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(same, F.lit(False)).cast("int")
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size("left"))
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    split = pairs.withColumn("shared_turns", shared).select(
        "pair_id", "shared_turns", F.slice("left", F.lit(1), F.col("shared_turns")).alias("prompt"), rest("left").alias("left"), rest("right").alias("right")
    )
    return split.select(
        "pair_id",
        "shared_turns",
        _render(F.col("prompt")).alias("prompt"),
        _render(F.col("left")).alias("chosen"),
        _mask(F.col("left")).alias("chosen_mask"),
        _render(F.col("right")).alias("rejected"),
        _mask(F.col("right")).alias("rejected_mask"),
    )
