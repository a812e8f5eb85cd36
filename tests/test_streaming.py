"""Streaming upsert and weekly health: restarts resume with no loss or double counting."""

from __future__ import annotations

import os
from datetime import date, datetime

from tests.conftest import sample
from trendloom.sources.schemas import TERM_INTEREST
from trendloom.streaming.interest import stream_upsert, stream_weekly_health


def deliver(spark, folder, name, rows):
    """Append one delivery of raw interest rows to the watched ``incoming`` folder."""
    spark.createDataFrame(rows, TERM_INTEREST).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "incoming")
    )


W1, W2 = date(2026, 1, 4), date(2026, 1, 11)


def test_upsert_latest_delivery_wins_across_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    state = os.path.join(scratch_dir, "state")
    deliver(spark, scratch_dir, "d1", [
        ("X", "t", W1, 3, 40, 7, datetime(2026, 1, 12, 1)),
        ("X", "t", W1, 3, 40, 7, datetime(2026, 1, 12, 1)),
        ("X", "u", W1, 5, None, 7, datetime(2026, 1, 12, 2)),
    ])
    first = {(r.term, r.week): r.score for r in stream_upsert(spark, source, state).collect()}
    assert first == {("t", W1): 40, ("u", W1): None}
    # A restatement, a late row for an old week and a tie on loaded_at.
    deliver(spark, scratch_dir, "d2", [
        ("X", "t", W1, 2, 55, 7, datetime(2026, 2, 1)),
        ("X", "u", W1, 4, 10, 7, datetime(2026, 1, 12, 2)),
        ("X", "t", W2, 1, 60, 7, datetime(2026, 1, 19)),
    ])
    current = {(r.term, r.week): (r.score, r.rank) for r in stream_upsert(spark, source, state).collect()}
    assert current == {("t", W1): (55, 2), ("u", W1): (10, 4), ("t", W2): (60, 1)}


def test_weekly_health_counts_late_rows_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    state = os.path.join(scratch_dir, "state")
    deliver(spark, scratch_dir, "d1", [
        ("X", "t", W1, 1, 40, 7, datetime(2026, 1, 12)),
        ("Y", "t", W1, 1, None, 8, datetime(2026, 1, 12)),
    ])
    stream_weekly_health(spark, source, state).collect()
    deliver(spark, scratch_dir, "d2", [
        ("X", "u", W1, 1, 30, 7, datetime(2026, 3, 1)),
        ("X", "t", W2, 1, 50, 7, datetime(2026, 1, 19)),
    ])
    health = {r.week: r for r in stream_weekly_health(spark, source, state).collect()}
    again = {r.week: r for r in stream_weekly_health(spark, source, state).collect()}
    assert health == again
    assert (health[W1].total_records, health[W1].unique_terms, health[W1].unique_dmas, health[W1].missing_values) == (
        3, 2, 2, 1,
    )
    assert health[W2].total_records == 1


def test_snapshots_give_the_same_state_as_the_full_change_log(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    with_snapshots = os.path.join(scratch_dir, "snap")
    without = os.path.join(scratch_dir, "plain")
    deliveries = [
        [("X", "t", W1, 3, 40, 7, datetime(2026, 1, 12, 1)), ("X", "u", W1, 5, None, 7, datetime(2026, 1, 12, 2))],
        [("X", "t", W1, 2, 55, 7, datetime(2026, 2, 1)), ("X", "t", W2, 1, 60, 7, datetime(2026, 1, 19))],
        [("X", "u", W1, 4, 10, 7, datetime(2026, 3, 1)), ("Y", "t", W2, 9, 70, 8, datetime(2026, 1, 20))],
    ]
    for k, rows in enumerate(deliveries):
        deliver(spark, scratch_dir, f"d{k}", rows)
        snap = sorted(stream_upsert(spark, source, with_snapshots, snapshot_every=1).collect())
        full = sorted(stream_upsert(spark, source, without, snapshot_every=10_000).collect())
        assert snap == full
    assert os.path.isdir(os.path.join(with_snapshots, "snapshots", "_committed"))
    assert not os.path.isdir(os.path.join(without, "snapshots"))


def test_a_batch_replayed_after_a_failure_counts_once(spark, scratch_dir):
    source, state = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "state")
    deliver(spark, scratch_dir, "d1", [("X", "t", W1, 1, 40, 7, datetime(2026, 1, 12))] * 3)
    first = stream_weekly_health(spark, source, state).collect()
    # The test makes the stream forget that the batch was committed, as if it had died just before.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(state, "checkpoint", "commits", name))
    again = stream_weekly_health(spark, source, state).collect()
    assert first == again and again[0].total_records == 3


def test_a_single_batch_is_read_without_merging(spark, scratch_dir):
    current = stream_upsert(spark, f"{sample('sf0.001')}/term_interest.parquet", scratch_dir)
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert current.count() == current.select("term", "dma_name", "week").distinct().count() > 0


def _in_many_files(spark, folder):
    """A made-up history of 140 rows in 70 files."""
    rows = [("X", f"t{k}", W1, 1, 40, 7, datetime(2026, 1, 12)) for k in range(140)]
    source = os.path.join(folder, "incoming")
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 70), TERM_INTEREST).write.parquet(source)
    assert len([name for name in os.listdir(source) if name.endswith(".parquet")]) == 70
    return source


def test_a_history_in_many_files_is_one_batch(spark, scratch_dir):
    source, state = _in_many_files(spark, scratch_dir), os.path.join(scratch_dir, "state")
    assert stream_upsert(spark, source, state).count() == 140
    assert os.listdir(os.path.join(state, "changes", "after=-1")) == ["batch_id=0"]


def test_health_of_a_history_in_many_files_is_read_from_one_batch(spark, scratch_dir):
    source, state = _in_many_files(spark, scratch_dir), os.path.join(scratch_dir, "state")
    assert [tuple(r) for r in stream_weekly_health(spark, source, state).collect()] == [(W1, 140, 140, 1, 0)]
    assert os.listdir(os.path.join(state, "changes", "after=-1")) == ["batch_id=0"]
