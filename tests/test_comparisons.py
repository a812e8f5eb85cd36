"""Replays and comparisons across series, where the samples do not reach every case."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timedelta

import numpy as np

from tests.conftest import sample
from tests.frames import assert_same_rows, rows_of_spark
from trendloom.operators import comparisons
from trendloom.operators.backtest import drift_backtest
from trendloom.operators.comparisons import region_similarity
from trendloom.operators.deliveries import current_deliveries, delivery_report, invalid_deliveries
from trendloom.operators.trends import trend_alert_history, trending_terms
from trendloom.plans.queries import panel
from trendloom.sources.schemas import TERM_INTEREST

FIRST = date(2023, 1, 1)


def test_alert_history_equals_running_the_report_week_by_week(spark):
    rows = panel(spark, sample("sf0.001")).where("week >= '2026-06-01'").persist()
    got = {r.as_of: r for r in trend_alert_history(rows).collect()}
    for as_of in (date(2026, 7, 5), date(2026, 11, 1), date(2026, 12, 27)):
        alerts = trending_terms(rows.where(rows.week <= as_of), as_of).collect()
        judged = lasted = 0
        for alert in alerts:
            later = rows.where((rows.term == alert.term) & (rows.dma_name == alert.dma_name) & rows.score.isNotNull())
            later = [r.score for r in later.collect() if as_of < r.week <= as_of + timedelta(days=28)]
            judged += bool(later)
            lasted += bool(later) and sum(later) / len(later) > alert.previous_avg_score
        row = got.get(as_of)
        assert (row and (row.alerts, row.judged, row.lasted)) == ((len(alerts), judged, lasted) if alerts else None)
        assert not row or row.lasting_share == (lasted / judged if judged else None)
    rows.unpersist()


def test_alert_history_with_copies_and_missing_scores(spark):
    draw = np.random.default_rng(4)
    rows = []
    for pair in range(60):
        for n in np.flatnonzero(draw.random(30) < 0.6):
            for score in draw.choice([None, 11, 15, 22, 40], 2):
                rows += [(f"t{pair}", "r", date(2026, 1, 4) + timedelta(weeks=int(n)), score)] * int(draw.integers(1, 7))
    panel_rows = spark.createDataFrame(rows, "term string, dma_name string, week date, score long").persist()
    history = trend_alert_history(panel_rows)
    # Each row is repeated for many weeks, so nothing in it may be an array.
    assert "lambda" not in history._jdf.queryExecution().optimizedPlan().toString()
    got = {r.as_of: r.alerts for r in history.collect()}
    for as_of in (date(2026, 2, 1), date(2026, 4, 5), date(2026, 7, 5)):
        assert got.get(as_of, 0) == trending_terms(panel_rows.where(panel_rows.week <= as_of), as_of).count() > 0
    panel_rows.unpersist()


def test_backtest_equals_a_plain_loop(spark):
    draw, rows, expected = np.random.default_rng(4), [], {}
    for term in "abcdefghij":
        n = int(draw.integers(40, 90))
        y, gap = draw.integers(0, 4, n).astype(float) * 10, draw.random(n) < 0.2
        rows += [(term, datetime(2023, 1, 1) + timedelta(weeks=k), float(y[k]), bool(gap[k])) for k in range(n)]
        for i in range(52, n + 1):
            known = y[:i]
            drift, spread = (known[-1] - known[0]) / (i - 1), np.diff(known).std()
            for h in range(1, 13):
                if not gap[i - 1] and i + h <= n and not gap[i + h - 1]:
                    actual, forecast = y[i + h - 1], known[-1] + h * drift
                    inside = abs(actual - forecast) <= 1.959963984540054 * math.sqrt(h) * spread + 1e-9
                    expected.setdefault(("drift_walk", h), []).append((actual, forecast, inside))
                    expected.setdefault(("seasonal_repeat", h), []).append((actual, y[i + h - 53], None))
    want = []
    for (model, h), pairs in expected.items():
        errors = [abs(a - f) for a, f, _ in pairs]
        shares = [abs(a - f) / a for a, f, _ in pairs if a]
        covered = None if model == "seasonal_repeat" else sum(c for *_, c in pairs) / len(pairs)
        mean = sum(errors) / len(errors)
        root = math.sqrt(sum(e * e for e in errors) / len(errors))
        want.append((model, h, len(pairs), mean, root, sum(shares) / len(shares) if shares else None, covered))
    series = spark.createDataFrame(rows, "term string, timestamp timestamp, score double, interpolated boolean")
    assert_same_rows(rows_of_spark(drift_backtest(series)), want)


def test_similarity_of_many_regions_in_small_tiles(spark, monkeypatch):
    draw = np.random.default_rng(6)
    scores = {(f"r{r}", f"t{t}"): int(draw.integers(0, 4)) for r in range(23) for t in range(40) if draw.random() < 0.4}
    scores |= {(f"r{r}", "everywhere"): 9 for r in range(25)} | {("zero", f"t{t}"): 0 for t in range(9)}
    profiles = {}
    for (region, term), score in scores.items():
        profiles.setdefault(region, {})[term] = score
    wide = {r: p for r, p in profiles.items() if len(p) > 5}
    want = []
    for a, x in wide.items():
        for b, y in wide.items():
            if a < b and (common := x.keys() & y.keys()):
                length = math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
                want.append((a, b, len(common), sum(x[t] * y[t] for t in common) / length if length else None))
    rows = [(region, term, value) for (region, term), score in scores.items() for value in (score - 1, score + 1, None)]
    table = spark.createDataFrame(rows, "dma_name string, term string, score long")
    assert_same_rows(rows_of_spark(region_similarity(table)), want)
    assert region_similarity(table.limit(0)).count() == 0
    monkeypatch.setattr(comparisons, "SIDE", 4)
    batch = table.where("score is not null").groupBy("term", "dma_name").avg("score").toPandas().sort_values("term")
    sums = {}
    for part in comparisons._products(*(batch[c].to_numpy() for c in batch)):
        for a, b, product, common in zip(*part.to_pydict().values()):
            assert (a, b) not in sums
            sums[a, b] = (common, product)
    assert all(sums[a, b][0] == common for a, b, common, _ in want)


def test_similarity_with_terms_of_a_single_region_after_others(spark):
    rows = [(f"r{r:02}", f"t{t:03}", 3) for r in range(21) for t in range(100)] + [("r00", "z", 3)]
    table = spark.createDataFrame(rows, "dma_name string, term string, score long").coalesce(1)
    got = region_similarity(table).collect()
    assert len(got) == 21 * 20 / 2 and {r.common_terms for r in got} == {100}


def test_every_delivery_falls_into_one_class(spark):
    sunday, noon = FIRST, datetime(2023, 1, 10, 12)
    valid = ("X", "a", sunday, 1, 50, 7, noon)
    rows = [valid, valid, valid, ("X", "a", sunday, 1, None, 7, noon), ("X", "a", sunday, 1, 40, 7, noon + timedelta(days=1))]
    rows += [("X", "a ", sunday, 25, 100, 7, noon), ("  ", "a", sunday, 1, 1, 7, noon), ("X", "\t\n　", sunday, 1, 1, 7, noon)]
    rows += [("X", "", sunday, 0, 101, 7, noon), ("X", "b", sunday + timedelta(days=1), 1, 1, 7, noon), ("X", "b", sunday, 26, -1, 7, noon)]
    raw = spark.createDataFrame(rows, TERM_INTEREST)
    reasons = [r.reason for r in invalid_deliveries(raw).collect()]
    assert sorted(reasons) == [
        "no region",
        "no term",
        "no term; rank outside 1 to 25; score outside 0 to 100",
        "rank outside 1 to 25; score outside 0 to 100",
        "week does not start on a Sunday",
    ]
    current = current_deliveries(raw)
    assert sorted((r.term, r.score) for r in current.collect()) == [("a", 40), ("a ", 100)]
    days = {tuple(r) for r in delivery_report(raw, current).collect()}
    assert days == {(date(2023, 1, 10), 10, 5, 2, 2, 1), (date(2023, 1, 11), 1, 0, 0, 0, 1)}
    assert delivery_report(raw.limit(0), current.limit(0)).count() == 0


def test_delivery_report_tells_rows_apart_without_shuffling_texts(spark):
    noon = datetime(2023, 1, 10, 12)
    rows = [("X", "a", FIRST, 1, None, 7, noon), ("X", "a", FIRST, 1, 7, None, noon), ("X", "a", FIRST, 7, None, 1, noon)]
    raw = spark.createDataFrame(rows * 2, TERM_INTEREST)
    current = current_deliveries(raw)
    report = delivery_report(raw, spark.createDataFrame(current.collect(), current.schema))
    assert [tuple(r) for r in report.collect()] == [(date(2023, 1, 10), 6, 0, 3, 2, 1)]
    shuffles = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any("term#" in line for line in shuffles)


def test_dashboard_refresh_keeps_what_was_readable(spark, scratch_dir):
    from trendloom.jobs.dashboard import DASHBOARD_PANEL, refresh_dashboard_store
    from trendloom.operators.forecast import fit_drift, regularize
    from trendloom.plans import jobs as J
    from trendloom.plans.defaults import AS_OF, SINCE
    from trendloom.sources.store import Store
    from trendloom.sources.tables import read_term_interest

    root, store = sample("sf0.001"), os.path.join(scratch_dir, "store")
    raw = read_term_interest(spark, root)

    def train(rows):
        return fit_drift(regularize(rows), "production_forecast_model")

    got = refresh_dashboard_store(spark, raw, store, AS_OF, SINCE, train).collect()
    counts = {r.object_name: (r.row_count, r.term_count) for r in got}
    assert len(counts) == 13 and counts["dashboard_summary"] == (1, None)
    reports = {"anomaly_detection_results": J.ensure_anomaly_table, "monitoring_dashboard": J.refresh_monitoring_dashboard}
    for name, report in reports.items():
        assert_same_rows(rows_of_spark(Store(spark, store).read(name)), rows_of_spark(report(spark, root)))
    assert counts["dashboard_forecasts"] == (36, 3)

    broken = raw.withColumn("score", raw.score.cast("string")).selectExpr("* except (score)", "cast(concat('x', score) as long) as score")
    try:
        refresh_dashboard_store(spark, broken, store, AS_OF, SINCE, train)
        raise AssertionError("a panel was made of scores that are no numbers")
    except Exception as error:
        assert "CAST_INVALID_INPUT" in str(error)
    assert Store(spark, store).read(DASHBOARD_PANEL).count() == counts[DASHBOARD_PANEL][0]
