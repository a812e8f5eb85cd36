"""Tables derived from the interest stream: any split of the deliveries gives the rows of one full build."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta

import pytest

from tests.frames import assert_same_rows, rows_of_spark
from trendloom.operators.prepare import prepare_panel
from trendloom.sources.schemas import TERM_INTEREST
from trendloom.streaming.derived import DerivedTable, growth_alerts
from trendloom.streaming.interest import read_deliveries

FIRST_WEEK = date(2026, 1, 4)


def _deliveries(seed: int, n: int = 900) -> list[tuple]:
    """Made-up deliveries with late rows, restatements, repeats and withheld scores."""
    draw, rows = random.Random(seed), []
    for k in range(n):
        week = FIRST_WEEK + timedelta(weeks=draw.randrange(12))
        score = draw.choice([None, 5, 12, 30, 31, 45, 90])
        stamp = datetime(2026, 4, 1) + timedelta(hours=draw.randrange(40))
        rows.append((draw.choice("XYZ"), draw.choice(["a", "A", "b ", "c"]), week, draw.randrange(1, 26), score, 7, stamp))
        if not k % 9:
            rows.append(rows[-1])
    return rows


def _current(rows: list[tuple]) -> list[tuple]:
    latest = {}
    for row in rows:
        dma, term, week, rank, score, _, stamp = row
        order = (stamp, score is not None, score or 0, rank)
        latest[dma, term, week] = max(latest.get((dma, term, week), (order, row)), (order, row), key=lambda x: x[0])
    return [row for _, row in latest.values()]


def _alerts(rows: list[tuple]) -> list[tuple]:
    series, found = {}, []
    for dma, term, week, _, score, *_ in sorted(_current(rows), key=lambda r: r[2]):
        before = series.setdefault((term, dma), [])
        known = [s for s in before[-4:] if s is not None]
        before.append(score)
        if known and score is not None:
            mean = sum(known) / len(known)
            if mean > 10 and score > 20 and (growth := (score - mean) / mean) > 0.2:
                found.append((term, dma, week, score, mean, growth, "RAPID_GROWTH" if growth > 0.5 else "MODERATE_GROWTH"))
    return found


def _arrive(spark, folder: str, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, TERM_INTEREST).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_alerts_follow_late_and_restated_rows_in_any_order(spark, scratch_dir):
    rows, incoming, parts = _deliveries(3), os.path.join(scratch_dir, "incoming"), 3
    random.Random(4).shuffle(rows)
    table = DerivedTable(spark, f"{scratch_dir}/alerts", ["term", "dma_name"], growth_alerts, snapshot_every=2)
    for part in range(parts):
        _arrive(spark, incoming, rows[part::parts])
        table.refresh(read_deliveries(spark, incoming))
        arrived = [row for k in range(part + 1) for row in rows[k::parts]]
        assert_same_rows(rows_of_spark(table.rows().drop("build")), _alerts(arrived))
    assert table.refresh(read_deliveries(spark, incoming)) is None


def test_refreshed_panel_equals_a_full_build_and_leaves_other_terms_alone(spark, scratch_dir):
    def derive(rows):
        return prepare_panel(rows, since="2026-01-18", min_rows=28, min_avg=20)

    rows, incoming = _deliveries(8, 400), os.path.join(scratch_dir, "incoming")
    table = DerivedTable(spark, f"{scratch_dir}/panel", ["term"], derive)
    old = table.refresh(read_deliveries(spark, _arrive(spark, incoming, rows)), "history")
    later = [("X", "a", FIRST_WEEK + timedelta(weeks=k), 1, 0, 7, datetime(2026, 5, 1)) for k in range(12)]
    later += [(d, "new", FIRST_WEEK + timedelta(weeks=k), 1, 50, 7, datetime(2026, 5, 1)) for k in range(12) for d in "XYZ"]
    new = table.refresh(read_deliveries(spark, _arrive(spark, f"{scratch_dir}/live", later)))

    got = table.rows()
    full = derive(spark.createDataFrame(_current(rows + later), TERM_INTEREST))
    assert_same_rows(rows_of_spark(got.select(*full.columns)), rows_of_spark(full))
    builds = {(r.term, r.build) for r in got.select("term", "build").distinct().collect()}
    assert ("new", new) in builds and {b for t, b in builds if t not in ("a", "new")} == {old}


def test_only_rows_of_changed_groups_are_merged(spark, scratch_dir):
    table = DerivedTable(spark, f"{scratch_dir}/alerts", ["term", "dma_name"], growth_alerts)
    rows = _deliveries(6, 300)
    table.refresh(read_deliveries(spark, _arrive(spark, f"{scratch_dir}/old", rows)), "history")
    later = [("X", "a", FIRST_WEEK + timedelta(weeks=k), 1, 20 + 5 * k, 7, datetime(2026, 5, 1)) for k in range(12)]
    new = table.refresh(read_deliveries(spark, _arrive(spark, f"{scratch_dir}/live", later)))
    merged = spark.read.parquet(f"{table.root}/merged/build={new}")
    assert merged.count() == 12 and {tuple(r) for r in merged.select("term", "dma_name").collect()} == {("a", "X")}
    assert_same_rows(rows_of_spark(table.rows().drop("build")), _alerts(rows + later))


def test_a_failed_refresh_changes_nothing_and_is_made_up_for(spark, scratch_dir):
    rows, incoming = _deliveries(5, 200), os.path.join(scratch_dir, "incoming")
    table = DerivedTable(spark, f"{scratch_dir}/alerts", ["term", "dma_name"], growth_alerts)
    with pytest.raises(LookupError):
        table.rows()
    table.refresh(read_deliveries(spark, _arrive(spark, incoming, rows[:100])))
    before = rows_of_spark(table.rows())

    def fail(_):
        raise RuntimeError("made up for the test")

    _arrive(spark, incoming, rows[100:])
    with pytest.raises(RuntimeError):
        DerivedTable(spark, table.root, table.groups, fail).refresh(read_deliveries(spark, incoming))
    assert_same_rows(rows_of_spark(table.rows()), before)
    table.refresh(read_deliveries(spark, incoming))
    assert_same_rows(rows_of_spark(table.rows().drop("build")), _alerts(rows))
