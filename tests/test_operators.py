"""Hand-computed cases for the panel, anomaly, trend, insight and monitoring rules."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from trendloom.operators import anomalies as A
from trendloom.operators import explore as E
from trendloom.operators import insights as I
from trendloom.operators import monitoring as M
from trendloom.operators import prepare as P
from trendloom.operators import trends as W
from trendloom.sources.schemas import TERM_INTEREST

START = date(2021, 1, 3)


def raw(spark, rows):
    """Raw rows from (term, dma_name, week, score) tuples."""
    full = [(dma, term, week, 1, score, 1, None) for term, dma, week, score in rows]
    return spark.createDataFrame(full, TERM_INTEREST).select("dma_name", "term", "week", "rank", "score")


def weekly(term, dma, scores, start=START):
    return [(term, dma, start + timedelta(weeks=i), s) for i, s in enumerate(scores)]


def test_term_gate_keeps_only_terms_with_more_than_52_rows_and_mean_above_10(spark):
    rows = weekly("a", "X", [20] * 52) + weekly("b", "X", [20] * 53) + weekly("c", "X", [10] * 53)
    kept = {r.term for r in P.term_stats(raw(spark, rows)).collect()}
    assert kept == {"b"}


def test_cutoff_filters_rows_but_not_statistics(spark):
    before = weekly("t", "X", [20] * 40, start=date(2019, 1, 6))
    after = weekly("t", "X", [50] * 20, start=date(2022, 1, 2))
    panel = P.prepare_panel(raw(spark, before + after), since="2022-01-01").collect()
    assert len(panel) == 20
    assert all(r.avg_score == pytest.approx(30.0) for r in panel)


def test_interest_level_ladder_and_null_score(spark):
    df = spark.createDataFrame([(81,), (80,), (60,), (40,), (20,), (None,)], "score bigint")
    got = [r.level for r in df.select(P.interest_level("score").alias("level")).collect()]
    assert got == ["VERY_HIGH", "HIGH", "MEDIUM", "LOW", "VERY_LOW", "VERY_LOW"]


def test_single_spike_is_severe(spark):
    rows = weekly("spiky", "X", [20] * 59 + [100])
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    top = A.top_anomalies(panel).collect()
    assert len(top) == 1
    row = top[0]
    assert row.avg_score == pytest.approx(21.3333, abs=1e-4)
    assert row.score_stddev == pytest.approx(10.3280, abs=1e-4)
    assert row.z_score == pytest.approx(7.6169, abs=1e-4)
    assert row.severity == "SEVERE"


def test_constant_term_has_no_anomaly_and_null_correlation(spark):
    rows = weekly("flat", "X", [50] * 60)
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    assert A.anomaly_table(panel).count() == 0
    scored = A.score_anomalies(panel).collect()
    assert all(r.z_score is None and r.severity == "MILD" for r in scored)
    growth = I.growth_correlation(panel).collect()
    assert growth[0].correlation is None and growth[0].trend_direction == "Stable"


def test_quoted_term_is_an_ordinary_term(spark):
    rows = weekly("mother's day", "X", [30] * 60)
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    counts = E.term_counts(panel, ["mother's day"]).collect()
    assert counts[0]["count"] == 60


def test_growth_of_last_week_doubles(spark):
    rows = weekly("g", "X", [20] * 55 + [20, 20, 20, 20, 40])
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    as_of = START + timedelta(weeks=59)
    got = W.trending_terms(panel, as_of, days=28).collect()
    assert len(got) == 1
    assert got[0].growth_rate == pytest.approx(1.0)
    assert got[0].growth_category == "RAPID_GROWTH"


def test_past_spike_counts_for_peak_but_not_for_last_row(spark):
    rows = weekly("s", "X", [15] * 54 + [15, 15, 15, 15, 60, 15])
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    as_of = START + timedelta(weeks=59)
    peak = W.trending_terms(panel, as_of, days=35).collect()
    assert peak[0].latest_score == 60
    assert peak[0].previous_avg_score == pytest.approx(26.25)
    assert peak[0].growth_rate == pytest.approx(1.2857, abs=1e-4)
    assert W.trending_terms_last(panel, as_of, days=35).count() == 0


def test_baseline_frame_is_four_previous_rows_with_null_first(spark):
    rows = weekly("b", "X", [10, 20, 30, 40, 50, 60] + [None])
    df = raw(spark, rows).withColumn("timestamp", F.lit(None))
    got = sorted(W.rolling_baseline(df, START + timedelta(weeks=6), days=70).collect(), key=lambda r: r.week)
    assert got[0].prev_avg_score is None
    assert got[1].prev_avg_score == pytest.approx(10)
    assert got[5].prev_avg_score == pytest.approx(35)
    assert got[6].prev_avg_score == pytest.approx(45)


def test_month_of_year_and_elapsed_correlation(spark):
    # Monthly means 1..24 over two calendar years, one row per month.
    rows = [("m", "X", date(2021 + i // 12, i % 12 + 1, 1), i + 1) for i in range(24)]
    df = raw(spark, rows)
    by_month = I.growth_correlation(df, time_index="month").collect()[0]
    elapsed = I.growth_correlation(df, time_index="elapsed").collect()[0]
    assert by_month.correlation == pytest.approx(0.4987, abs=1e-4)
    assert by_month.trend_direction == "Growing"
    assert elapsed.correlation == pytest.approx(1.0)


def test_missing_value_status_thresholds(spark):
    expected = {10: "NORMAL", 11: "WARNING", 100: "WARNING", 101: "CRITICAL"}
    for nulls, status in expected.items():
        rows = weekly("n", "X", [None] * nulls + [30] * 5)
        df = raw(spark, rows)
        metrics = {r.metric_name: r for r in M.health_metrics(df, date(2026, 12, 31)).collect()}
        assert metrics["MISSING_VALUES"].metric_value == nulls
        assert metrics["MISSING_VALUES"].status == status


def test_empty_week_report_has_zero_counts_and_null_sentence(spark):
    rows = weekly("old", "X", [30] * 5, start=date(2020, 1, 5))
    report = M.weekly_report(raw(spark, rows), date(2026, 12, 31)).collect()
    assert len(report) == 1
    assert report[0].total_terms == 0 and report[0].total_dmas == 0
    assert report[0].avg_score is None and report[0].generated_insight is None


def test_weekly_report_rounds_half_away_from_zero(spark):
    rows = weekly("r", "X", [42, 43], start=date(2026, 12, 27)) + weekly("q", "Y", [42], start=date(2026, 12, 27))
    # Mean of 42, 42 and 43 is 42.333...; of 42 and 43 alone it is 42.5.
    two = raw(spark, weekly("r", "X", [42], start=date(2026, 12, 27)) + weekly("r", "Y", [43], start=date(2026, 12, 27)))
    report = M.weekly_report(two, date(2026, 12, 31)).collect()[0]
    assert report.generated_insight.endswith("average score of 42.5.")
    assert M.weekly_report(raw(spark, rows), date(2026, 12, 31)).collect()[0].generated_insight.endswith(
        "average score of 42.3."
    )


def test_select_model_terms_falls_back_to_most_frequent(spark):
    rows = weekly("a", "X", [30] * 60) + weekly("b", "X", [30] * 58) + weekly("c", "X", [30] * 57)
    rows += weekly("d", "X", [30] * 56)
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    present = {r.term for r in E.select_model_terms(panel, ["b", "zzz"]).collect()}
    assert present == {"b"}
    fallback = {r.term for r in E.select_model_terms(panel, ["zzz"]).collect()}
    assert fallback == {"a", "b", "c"}


def test_latest_actuals_keeps_every_region_and_repeat(spark):
    rows = weekly("t", "X", [30] * 60) + weekly("t", "Y", [40] * 60) + [("t", "Y", START + timedelta(weeks=59), 40)]
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    latest = E.latest_actuals(panel).collect()
    assert sorted(r.actual_score for r in latest) == [30, 40, 40]


def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark):
    wl = spark.createDataFrame(
        [("a", "X", 1, date(2025, 1, 1), None), ("b", None, 2, date(2025, 1, 1), None), ("c", None, 3, date(2025, 1, 1), None)],
        "term string, dma_name string, priority int, added_on date, note string",
    )
    rows = weekly("a", "X", [i % 7 + 20 for i in range(60)]) + weekly("b", "X", [(i * 3) % 11 + 20 for i in range(60)])
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    pairs = I.term_correlations(panel, wl)
    matrix = {(r.term_a, r.term_b): r.correlation for r in I.correlation_matrix(pairs, wl).collect()}
    assert len(matrix) == 9
    for (a, b), value in matrix.items():
        if a == b:
            assert value == 1.0
        else:
            assert value == matrix[(b, a)] or (value is None and matrix[(b, a)] is None)
    assert matrix[("a", "c")] is None
    assert not math.isnan(matrix[("a", "b")])


def test_step_durations_truncate_toward_zero(spark):
    from datetime import datetime

    log = spark.createDataFrame(
        [
            (1, 1, "complete_pipeline", "s", datetime(2026, 1, 1, 0, 0, 0), datetime(2026, 1, 1, 0, 0, 1, 900000), "SUCCESS", None, 1),
            (2, 1, "complete_pipeline", "s", datetime(2026, 1, 1, 0, 0, 5), datetime(2026, 1, 1, 0, 0, 3, 500000), "SUCCESS", None, 2),
            (3, 1, "complete_pipeline", "s", datetime(2026, 1, 1, 0, 0, 6), None, "RUNNING", None, 3),
            (4, 2, "simplified_pipeline", "s", datetime(2026, 1, 1), datetime(2026, 1, 1), "SUCCESS", None, 1),
        ],
        "entry_id bigint, run_id bigint, pipeline_name string, step_name string, start_time timestamp, "
        "end_time timestamp, status string, message string, seq bigint",
    )
    got = [r.duration_seconds for r in M.step_durations(log).collect()]
    assert got == [1, -1, None]


def row_window_baseline(panel, as_of, days):
    """The baseline as one plain window over every row: the brute-force form."""
    from pyspark.sql import Window

    order = Window.partitionBy("term", "dma_name").orderBy(F.col("week"), F.col("score").asc_nulls_first())
    recent = panel.where(F.col("week") >= F.date_sub(F.lit(as_of), days))
    return recent.select(
        "term", "dma_name", "week", "score",
        F.avg("score").over(order.rowsBetween(-4, -1)).alias("prev_avg_score"),
        F.row_number().over(order).alias("position"),
    )


def test_collapsed_copies_give_the_same_growth_as_the_row_window(spark):
    import random

    rng = random.Random(4)
    rows = []
    for term in ("p", "q", "r"):
        for i in range(60):
            week = START + timedelta(weeks=i)
            copies = rng.choice([1, 1, 2, 3, 6, 9]) if i >= 52 else 1
            score = rng.choice([None, 5, 12, 30, 45, 60]) if i >= 52 else 20
            rows += [(term, "X", week, score)] * copies
            if i >= 54 and rng.random() < 0.5:
                rows.append((term, "X", week, rng.choice([None, 25, 80])))
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    as_of = START + timedelta(weeks=59)
    base = row_window_baseline(panel, as_of, 56)
    brute_peak = {
        (r.term, r.dma_name): (r.latest_week, r.latest_score, r.previous_avg_score)
        for r in base.groupBy("term", "dma_name")
        .agg(F.max("week").alias("latest_week"), F.max("score").alias("latest_score"),
             F.max("prev_avg_score").alias("previous_avg_score"))
        .collect()
    }
    brute_last = {
        (r.term, r.dma_name): (r.last.week, r.last.score, r.last.prev_avg_score)
        for r in base.groupBy("term", "dma_name")
        .agg(F.max_by(F.struct("week", "score", "prev_avg_score"), "position").alias("last"))
        .collect()
    }
    runs = W.run_baselines(panel, as_of, days=56)
    peak = {
        (r.term, r.dma_name): (r.latest_week, r.latest_score, r.previous_avg_score)
        for r in runs.groupBy("term", "dma_name")
        .agg(F.max("week").alias("latest_week"), F.max("score").alias("latest_score"),
             F.max(F.greatest(*[F.col("heads")[j] for j in range(4)], F.col("bulk"))).alias("previous_avg_score"))
        .collect()
    }
    assert peak.keys() == brute_peak.keys()
    for key, (week, score, prev) in brute_peak.items():
        assert peak[key][:2] == (week, score)
        assert peak[key][2] == pytest.approx(prev)
    got_last = {(r.term, r.dma_name): r for r in W.trending_terms_last(panel, as_of, days=56, min_previous=-1, min_latest=-1, min_growth=-1e9).collect()}
    for key, (week, score, prev) in brute_last.items():
        if score is None or prev is None:
            assert key not in got_last
        else:
            assert got_last[key].latest_week == week and got_last[key].latest_score == score
            assert got_last[key].previous_avg_score == pytest.approx(prev)


def test_salted_statistics_join_matches_the_broadcast_join(spark):
    # One hot term with most rows, and many small ones.
    rows = weekly("hot", "X", [20 + i % 30 for i in range(400)]) * 3
    for k in range(30):
        rows += weekly(f"t{k}", "Y", [15 + (i * k) % 40 for i in range(60)])
    df = raw(spark, rows)
    broadcast = sorted(P.prepare_panel(df, since="2000-01-01").collect())
    salted = sorted(P.prepare_panel(df, since="2000-01-01", max_broadcast_rows=0).collect())
    assert len(salted) == len(broadcast) == 3 * 400 + 30 * 60
    assert salted == broadcast


@pytest.mark.parametrize("chunk", [3, 10_000])
def test_baseline_rows_match_the_row_window_with_heavy_copies(spark, monkeypatch, chunk):
    import random

    monkeypatch.setattr(W, "COPIES_PER_CHUNK", chunk)
    rng = random.Random(8)
    rows = []
    for term in ("p", "q"):
        for i in range(60):
            week = START + timedelta(weeks=i)
            copies = rng.choice([1, 2, 5, 11]) if i >= 52 else 1
            rows += [(term, "X", week, rng.choice([None, 10, 40, 70]) if i >= 52 else 20)] * copies
    panel = P.prepare_panel(raw(spark, rows), since="2000-01-01")
    as_of = START + timedelta(weeks=59)
    def key(r):
        return (r.term, r.week, r.score is None, r.score or 0, r.prev_avg_score is None, round(r.prev_avg_score or 0, 9))

    got = sorted((r for r in W.rolling_baseline(panel, as_of, days=56).collect()), key=key)
    want = sorted((r for r in row_window_baseline(panel, as_of, 56).drop("position").collect()), key=key)
    assert [key(r) for r in got] == [key(r) for r in want]
