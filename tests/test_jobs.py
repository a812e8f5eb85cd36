"""Batch jobs: step logs on success and on injected failures, reruns and ensure-if-absent."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trendloom.jobs import pipelines as J
from trendloom.sources.schemas import ANOMALIES, RETRAINING_LOG, TERM_INTEREST
from trendloom.sources.store import Store
from tests.conftest import sample


def clock():
    """A repeatable clock that ticks one second per reading."""
    state = {"t": datetime(2026, 6, 1, tzinfo=timezone.utc)}

    def tick():
        state["t"] += timedelta(seconds=1)
        return state["t"]

    return tick


def steps(entries):
    return [(r.step_name, r.status) for r in entries.collect()]


def raw_path():
    return os.path.join(sample("sf0.001"), "term_interest.parquet")


def test_complete_run_logs_every_step(spark, scratch_dir):
    entries = J.run_complete_pipeline(spark, raw_path(), scratch_dir, clock=clock())
    assert steps(entries) == [
        ("Pipeline Started", "RUNNING"),
        ("Data Preparation", "SUCCESS"),
        ("Model Training", "SUCCESS"),
        ("Anomaly Detection", "SUCCESS"),
        ("Pipeline Completed", "COMPLETED"),
    ]
    rows = entries.collect()
    assert [r.seq for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.end_time >= r.start_time for r in rows)
    store = Store(spark, scratch_dir)
    assert store.model_exists(J.PRODUCTION_MODEL)
    assert store.read(J.ANOMALY_TABLE).count() > 0


def test_failed_preparation_ends_the_log(spark, scratch_dir):
    entries = J.run_complete_pipeline(spark, scratch_dir + "/missing.parquet", scratch_dir, clock=clock())
    assert steps(entries) == [("Pipeline Started", "RUNNING"), ("Data Preparation", "FAILED")]
    assert entries.collect()[1].message


def test_failed_training_does_not_stop_the_run(spark, scratch_dir):
    def broken(panel):
        raise RuntimeError("injected training failure")

    entries = J.run_complete_pipeline(spark, raw_path(), scratch_dir, clock=clock(), train=broken)
    assert steps(entries) == [
        ("Pipeline Started", "RUNNING"),
        ("Data Preparation", "SUCCESS"),
        ("Model Training", "FAILED"),
        ("Anomaly Detection", "SUCCESS"),
        ("Pipeline Completed", "COMPLETED"),
    ]
    assert "injected training failure" in entries.collect()[2].message


def test_rerun_replaces_tables_without_duplicates(spark, scratch_dir):
    J.run_complete_pipeline(spark, raw_path(), scratch_dir, clock=clock())
    store = Store(spark, scratch_dir)
    first = store.read(J.ANOMALY_TABLE).count()
    panel_rows = store.read(J.PANEL_TABLE).count()
    J.run_complete_pipeline(spark, raw_path(), scratch_dir, clock=clock())
    assert store.read(J.ANOMALY_TABLE).count() == first
    assert store.read(J.PANEL_TABLE).count() == panel_rows
    assert store.load_model(J.PRODUCTION_MODEL).count() == 3


def test_simplified_run_continues_past_failures(spark, scratch_dir):
    entries = J.run_simplified_pipeline(spark, scratch_dir + "/missing.parquet", scratch_dir, clock=clock())
    assert steps(entries) == [
        ("Data Preparation", "FAILED"),
        ("Model Training", "FAILED"),
        ("Pipeline Complete", "COMPLETED"),
    ]


def test_retrain_logs_started_then_failed(spark, scratch_dir):
    panel = spark.createDataFrame([], "term string, week date, score bigint, dma_name string")

    def broken(p):
        raise ValueError("injected retrain failure")

    entries = J.retrain(spark, panel, scratch_dir, clock=clock(), train=broken).collect()
    assert [r.status for r in entries] == ["STARTED", "FAILED"]
    assert entries[0].end_time is None and entries[1].end_time >= entries[1].start_time
    assert entries[0].start_time == entries[1].start_time


def test_ensure_anomaly_table_leaves_an_existing_table(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    existing = spark.createDataFrame([], ANOMALIES)
    store.replace(J.ANOMALY_TABLE, existing)
    panel = spark.createDataFrame(
        [("X", "t", date(2024, 1, 7), 1, 90, None, 20.0, 5.0, "VERY_HIGH", True)],
        "dma_name string, term string, week date, rank bigint, score bigint, timestamp timestamp, "
        "avg_score double, score_stddev double, interest_level string, is_statistical_outlier boolean",
    )
    assert J.ensure_anomalies(spark, panel, scratch_dir).count() == 0


def test_ensure_forecaster_trains_once(spark, scratch_dir):
    rows = [
        ("X", term, date(2021, 1, 3) + timedelta(weeks=i), 1, 20 + (i * 7 + k) % 13, 1, None)
        for k, term in enumerate(["a", "b", "c", "d"])
        for i in range(60 + k)
    ]
    raw = spark.createDataFrame(rows, TERM_INTEREST)
    from trendloom.operators.prepare import prepare_panel

    panel = prepare_panel(raw.select("dma_name", "term", "week", "rank", "score"), since="2000-01-01")
    first = {r.term for r in J.ensure_forecaster(spark, panel, scratch_dir).collect()}
    assert first == {"b", "c", "d"}
    store = Store(spark, scratch_dir)
    versions = store._manifest().where(F.col("kind") == "model").count()
    J.ensure_forecaster(spark, panel, scratch_dir)
    assert store._manifest().where(F.col("kind") == "model").count() == versions


def test_ensure_forecaster_falls_back_to_the_watchlist(spark, scratch_dir):
    rows = [("X", term, date(2021, 1, 3) + timedelta(weeks=i), 1, 20 + (i * 7) % 13, 1, None) for term in "ab" for i in range(60)]
    from trendloom.operators.prepare import prepare_panel

    raw = spark.createDataFrame(rows, TERM_INTEREST).select("dma_name", "term", "week", "rank", "score")
    panel = prepare_panel(raw, since="2000-01-01")
    watchlist = spark.createDataFrame([("b",), ("never searched",)], "term string")

    def broken(_):
        raise ValueError("made-up failure for the test")

    got = J.ensure_forecaster(spark, panel, scratch_dir, watchlist=watchlist, train=broken).collect()
    assert [tuple(r) for r in got] == [("forecast_model", "b")]
    assert not Store(spark, scratch_dir).model_exists(J.PRODUCTION_MODEL)
    with pytest.raises(ValueError):
        J.ensure_forecaster(spark, panel, scratch_dir, train=broken)
    # The next call that can train builds the production model.
    assert {r.term for r in J.ensure_forecaster(spark, panel, scratch_dir, watchlist=watchlist).collect()} == {"a", "b"}


def test_ensure_forecaster_of_an_empty_panel_is_an_empty_model(spark, scratch_dir):
    from trendloom.operators.prepare import prepare_panel

    raw = spark.createDataFrame([], TERM_INTEREST).select("dma_name", "term", "week", "rank", "score")
    assert J.ensure_forecaster(spark, prepare_panel(raw), scratch_dir).count() == 0
    assert Store(spark, scratch_dir).model_exists(J.PRODUCTION_MODEL)


def test_failed_panel_build_leaves_the_previous_panel_readable(spark, scratch_dir):
    from trendloom.operators.prepare import prepare_panel
    from trendloom.sources.tables import read_raw

    store = Store(spark, scratch_dir)
    store.write_panel(prepare_panel(read_raw(spark, raw_path())))
    before = store.read(J.PANEL_TABLE).count()
    broken = read_raw(spark, raw_path()).withColumn("score", F.expr("raise_error('made-up failure for the test')"))
    try:
        store.write_panel(prepare_panel(broken))
    except Exception:
        pass
    assert store.read(J.PANEL_TABLE).count() == before


def test_a_failing_view_does_not_stop_the_others(spark):
    from trendloom.operators.dashboards import publish_views

    def broken():
        raise RuntimeError("made-up failure for the test")

    views = {"ok_view": lambda: spark.range(3), "broken_view": broken, "other_view": lambda: spark.range(1)}
    created = sorted(r.view_name for r in publish_views(spark, views).collect())
    assert created == ["ok_view", "other_view"]
    assert spark.table("ok_view").count() == 3


def test_append_aligns_rows_to_the_log_columns(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    store.append("events", spark.createDataFrame([(1, "a", 2.0)], "id bigint, name string, value double"))
    store.append("events", spark.createDataFrame([(2,)], "id bigint"))
    rows = sorted(spark.read.parquet(scratch_dir + "/logs/events").collect())
    assert [tuple(r) for r in rows] == [(1, "a", 2.0), (2, None, None)]

    with pytest.raises(ValueError):
        store.append("events", spark.createDataFrame([(3, 4)], "id bigint, other int"))


def test_command_line_runs_the_simplified_job(spark, scratch_dir, capsys):
    from trendloom.jobs.__main__ import main

    main(["simplified", "--input", raw_path(), "--store", scratch_dir])
    printed = capsys.readouterr().out
    assert "Pipeline Complete" in printed and "COMPLETED" in printed
    assert Store(spark, scratch_dir).model_exists(J.SIMPLE_MODEL)


def test_a_model_without_any_fit_is_refused_and_the_earlier_one_stays(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    schema = "term string, status string, message string"
    J.save_fitted(store, "m", spark.createDataFrame([("a", "SUCCESS", None), ("b", "FAILED", "too short")], schema))
    for rows, said in (([("a", "FAILED", "too short")], "too short"), ([], "no series")):
        with pytest.raises(RuntimeError, match=said):
            J.save_fitted(store, "m", spark.createDataFrame(rows, schema))
    assert {r.status for r in store.load_model("m").collect()} == {"SUCCESS", "FAILED"}


def test_closing_a_run_changes_the_log_that_later_runs_append_to(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    started = datetime(2026, 6, 1, tzinfo=timezone.utc)
    row = ("r1", "simple_retrain_models", started, None, "STARTED", None, 1)
    log = spark.createDataFrame([row], RETRAINING_LOG)
    store.append(J.RETRAIN_LOG_NAME, log)
    closed = J.close_retraining(store, "simple_retrain_models", started + timedelta(hours=1), "COMPLETED", "done")
    assert [r.status for r in closed.collect()] == ["COMPLETED"]
    store.append(J.RETRAIN_LOG_NAME, log)
    assert store.read_log(J.RETRAIN_LOG_NAME, RETRAINING_LOG).count() == 2


def test_live_retraining_numbers_its_run_on_and_closes_only_that(spark, scratch_dir):
    from trendloom.operators.forecast import fit_drift, regularize
    from trendloom.plans.queries import panel
    from trendloom.sources.schemas import RETRAIN_LOG

    store, rows = Store(spark, os.path.join(scratch_dir, "store")), panel(spark, sample("sf0.001"))
    start = datetime(2027, 2, 1, tzinfo=timezone.utc)
    old = [(1, 5, "simple_retrain_models", start, None, "STARTED", None)]
    store.append(J.RETRAIN_LOG_NAME, spark.createDataFrame(old, RETRAIN_LOG))

    def run(train):
        states = J.retrain_live(store, rows, iter((start, start + timedelta(minutes=1))).__next__, train)
        return {r.run_id: r.status for r in states.collect()}

    def broken(_):
        raise RuntimeError("made up for the test")

    assert run(lambda p: fit_drift(regularize(p), J.SIMPLE_MODEL)) == {5: "STARTED", 6: "COMPLETED"}
    model = store.load_model(J.SIMPLE_MODEL).count()
    assert run(broken) == {5: "STARTED", 6: "COMPLETED", 7: "FAILED"}
    assert store.load_model(J.SIMPLE_MODEL).count() == model > 0
    assert store.read_log(J.RETRAIN_LOG_NAME, RETRAIN_LOG).count() == 5


def test_stored_models_forecast_within_reach_of_their_series(spark):
    from trendloom.plans import jobs
    from trendloom.plans.forecasting import regularize_series

    root = sample("sf0.001")
    series = {}
    for row in regularize_series(spark, root).orderBy("timestamp").collect():
        series.setdefault(row.term, []).append((row.timestamp, row.score))
    steps = {}
    for row in jobs.fallback_forecast(spark, root).collect():
        scores = [score for _, score in series[row.term]]
        assert abs(row.forecast_value - scores[-1]) <= 3 * (max(scores) - min(scores))
        assert row.confidence_interval_lower_bound <= row.forecast_value <= row.confidence_interval_upper_bound
        steps.setdefault(row.term, []).append((row.forecast_timestamp - series[row.term][-1][0]).days)
    assert steps and all(sorted(days) == [7 * h for h in range(1, 9)] for days in steps.values())
    outlook = jobs.production_forecast_outlook(spark, root).collect()
    assert len(outlook) == 3 and all(r.min_forecast <= r.avg_forecast <= r.max_forecast for r in outlook)


def test_correlations_of_terms_with_equal_priority(spark):
    from trendloom.operators.insights import term_correlations

    weeks = [date(2026, 1, 4) + timedelta(weeks=k) for k in range(9)]
    scores = {"a": [1, 2, 3, 4, 5, 6, 7, 8, 9], "b": [2, 4, 6, 8, 10, 12, 14, 16, 18], "c": [5] * 9}
    rows = [("X", term, week, value) for term, values in scores.items() for week, value in zip(weeks, values)]
    panel = spark.createDataFrame(rows, "dma_name string, term string, week date, score long")
    listed = spark.createDataFrame([("a", "X", 1), ("b", None, 2), ("c", None, 2), ("d", None, 2)], "term string, dma_name string, priority int")
    got = {(r.term_a, r.term_b): r.correlation for r in term_correlations(panel, listed).collect()}
    assert len(got) == 6 and round(got.pop(("a", "b")), 9) == 1 and set(got.values()) == {None}
