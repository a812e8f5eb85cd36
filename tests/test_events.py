"""Events, lasting levels, restated reports and merged spellings on made-up rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np

from tests.conftest import sample
from tests.frames import assert_same_rows, rows_of_spark
from trendloom.operators.events import anomaly_events, level_shifts, split_levels
from trendloom.operators.forecast import decompose, regularize
from trendloom.operators.restatements import restated_reports
from trendloom.operators.spellings import merged_terms, term_spellings, unified, with_unified_terms
from trendloom.plans.queries import panel
from trendloom.sources.schemas import PANEL, TERM_INTEREST

FIRST = date(2023, 1, 1)
PAIR = ("term", "dma_name")


def week(n: int) -> date:
    return FIRST + timedelta(weeks=n)


def test_events_by_direction_and_gap(spark):
    scores = [("a", 0, 90), ("b", 1, 95), ("b", 1, 95), ("a", 1, 50), ("c", 1, None), ("d", 2, 50), ("a", 3, 99), ("a", 3, 1), ("a", 4, 0)]
    rows = [(dma, "t", week(n), 1, score, None, 50.0, 10.0, None, None) for dma, n, score in scores]
    rows += [("a", "flat", week(0), 1, 50, None, 50.0, 0.0, None, None), ("a", "one", week(0), 1, 50, None, 50.0, None, None, None)]
    table = spark.createDataFrame(rows, PANEL)
    want = [
        ("t", "UP", week(0), week(1), 3, 2, 2, 1.0, 4.5),
        ("t", "UP", week(3), week(3), 1, 1, 1, 1.0, 4.9),
        ("t", "DOWN", week(3), week(4), 2, 1, 1, 1.0, -5.0),
    ]
    assert_same_rows(rows_of_spark(anomaly_events(table)), want)
    assert anomaly_events(table.limit(0)).count() == 0


def cost(values: np.ndarray, ends: list[int], penalty: float) -> float:
    parts = [values[a:b] for a, b in zip([0, *ends], ends)]
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in parts)


def all_splits(n: int, shortest: int):
    yield [n]
    for end in range(shortest, n - shortest + 1):
        for earlier in all_splits(end, shortest):
            yield [*earlier, n]


def test_split_is_the_best_of_all_splits():
    draw = np.random.default_rng(3)
    series = [np.repeat(draw.normal(0, 3, 6), 6)[: int(draw.integers(1, 36))] + draw.normal(0, 1, 36)[:1] for _ in range(30)]
    series = [values + draw.normal(0, 1, len(values)) for values in series] + [np.full(20, 7.0), np.array([5.0])]
    for values, ends in zip(series, split_levels(series, 4, 3, 0.1)):
        noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0
        penalty = 3 * math.log(len(values)) * max(noise, 0.1)
        best = min(cost(values, split, penalty) for split in all_splits(len(values), 4))
        assert math.isclose(cost(values, ends, penalty), best, abs_tol=1e-9)
        assert len(ends) == 1 or min(np.diff([0, *ends])) >= 4


def test_levels_cover_every_week_and_ignore_spikes(spark):
    rows = [("shift", "x", week(n), 20 if n < 30 else 60) for n in range(60)]
    rows += [("spike", "x", week(n), 99 if n == 30 else 20 + n % 2) for n in range(60)]
    rows += [("short", "x", week(n), 50 * (n > 7)) for n in range(15)] + [("none", "x", week(0), None)]
    table = spark.createDataFrame(rows, "term string, dma_name string, week date, score long")
    got = level_shifts(decompose(regularize(table, PAIR), PAIR)).where("term <> 'short'").orderBy("term", "first_week")
    shift = [("shift", "x", week(0), week(29), 30, 20.0, None), ("shift", "x", week(30), week(59), 30, 60.0, 40.0)]
    assert [tuple(r) for r in got.where("term = 'shift'").collect()] == shift
    assert got.where("term = 'spike'").count() == 1

    series = regularize(panel(spark, sample("sf0.01")), PAIR).persist()
    weeks = series.groupBy(*PAIR).count()
    covered = level_shifts(decompose(series, PAIR)).groupBy(*PAIR).agg({"weeks": "sum"})
    assert_same_rows(rows_of_spark(covered), rows_of_spark(weeks))
    series.unpersist()


def test_published_reports_do_not_change_later(spark):
    def row(term, dma, n, score, days):
        return dma, term, week(n), 1, score, 7, datetime(2023, 1, 1) + timedelta(weeks=n, days=days)

    rows = [row("a", f"r{r}", n, 20, 8) for n in range(4) for r in range(3)]
    late = [row("a", "r9", 1, 80, 30), row("a", "r0", 2, 50, 10), row("a", "r0", 2, 50, 10), row("a", "r1", 3, None, 9.9)]
    late += [row("b", "r0", 0, 90, 12)]
    known = restated_reports(spark.createDataFrame(rows, TERM_INTEREST), min_rows=3)
    both = restated_reports(spark.createDataFrame(rows + late, TERM_INTEREST), min_rows=3)
    want = [
        (week(0), 0, 0, 0, 0, None, None),
        (week(1), 1, 1, 3, 4, 20.0, 35.0),
        (week(2), 1, 1, 3, 3, 20.0, 30.0),
        (week(3), 1, 1, 3, 3, 20.0, 20.0),
    ]
    assert_same_rows(rows_of_spark(both), want)
    published = ["week", "published_terms", "published_dmas", "published_avg_score"]
    assert_same_rows(rows_of_spark(both.select(published)), rows_of_spark(known.select(published)))


def test_restated_reports_shuffle_each_delivery_twice(spark):
    plan = restated_reports(spark.createDataFrame([], TERM_INTEREST))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # By delivery and by term; the sums by region and week are small.
    assert len([line for line in shuffles if line.startswith("term#")]) == 2 and len(shuffles) == 4


def test_spellings_of_one_term_are_merged(spark):
    assert unified("　Café\x0b  DIY\x85") == unified("café diy") == "café diy"
    assert unified("cafe diy") != unified("café diy") and unified("  ") == ""
    terms = ["DIY shelf"] * 30 + ["diy  shelf "] * 30 + ["Cafe\u0301"] * 60 + ["café"] + ["other"]
    rows = [("x", term, week(n), 1, None if term == "other" else 20, 7, datetime(2023, 1, 1)) for n, term in enumerate(terms)]
    raw = spark.createDataFrame(rows, TERM_INTEREST)
    spellings = term_spellings(raw)
    want = [("diy shelf", 2, 60, 20.0, True, 0), ("café", 2, 61, 20.0, True, 1), ("other", 1, 1, None, False, 0)]
    assert_same_rows(rows_of_spark(merged_terms(spellings)), want)
    merged = with_unified_terms(raw, spellings)
    assert merged.columns == raw.columns and merged.count() == len(rows)
    assert {r.term for r in merged.select("term").distinct().collect()} == {"diy shelf", "café", "other"}
