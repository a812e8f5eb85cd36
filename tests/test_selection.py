"""Choice of forecasters by held-back weeks, and regional forecasts, on made-up series."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from tests.frames import assert_same_rows, rows_of_spark
from trendloom.operators.campaigns import rank_campaigns, regional_forecasts
from trendloom.operators.forecast import ModelConfig, regularize
from trendloom.operators.selection import fit_chosen, trial_errors
from trendloom.sources.schemas import PANEL

FIRST = date(2023, 1, 1)
CONFIGS = [ModelConfig("searched", max_order=1, decompose=False), ModelConfig("failing", order=(90, 0, 0), auto_arima=False)]


def week(n: int) -> date:
    return FIRST + timedelta(weeks=n)


def test_trials_learn_nothing_from_held_back_weeks(spark):
    draw = np.random.default_rng(5)
    values = {"long": draw.integers(20, 60, 80), "gap": draw.integers(20, 60, 80), "short": [5] * 64, "two": [5, 6], "one": [5]}
    missing = {66, 67, 68, 72}
    rows = [(t, week(n), int(v)) for t, ys in values.items() for n, v in enumerate(ys) if t != "gap" or n not in missing]
    series = regularize(spark.createDataFrame(rows, "term string, week date, score long")).persist()
    got = trial_errors(series, CONFIGS).persist()
    errors = {(r.term, r.model_name): r.mean_absolute_error for r in got.collect()}
    walks = {key: errors.pop((key, "drift_walk")) for key in ("long", "gap", "short", "two")}
    assert set(errors) == {(t, c.model_name) for t in ("long", "gap") for c in CONFIGS}
    assert errors["long", "failing"] is None and errors["long", "searched"] > 0 and walks["short"] is walks["two"] is None
    for term, last in (("long", 67), ("gap", 65)):
        y = values[term]
        drift = (y[last] - y[0]) / last
        held = [n for n in range(68, 80) if term == "long" or n not in missing]
        want = np.mean([abs(y[n] - y[last] - drift * (n - last)) for n in held])
        assert abs(walks[term] - want) < 1e-9
    chosen = {r.term: r.model_name for r in got.where("chosen").collect()}
    assert chosen["short"] == chosen["two"] == "drift_walk" and got.where("chosen").count() == 4
    assert chosen["long"] == ("searched" if errors["long", "searched"] < walks["long"] else "drift_walk")

    models = {r.term: r for r in fit_chosen(series, got, CONFIGS).collect()}
    assert {t: m.configuration for t, m in models.items()} == chosen
    assert all(m.status == "SUCCESS" and m.n_obs == len(values[t]) for t, m in models.items())
    assert trial_errors(series.limit(0), CONFIGS).count() == 0
    for table in (series, got):
        table.unpersist()


def test_regional_forecasts_cover_the_same_weeks(spark):
    rows = [("flat", "x", week(n), 30) for n in range(60)] + [("ended", "x", week(n), 2 * n) for n in range(57)]
    rows += [("old", "x", week(n), 30) for n in range(54)] + [("rare", "x", week(n), 30) for n in range(8, 60)]
    rows += [("flat", "y", week(n), None if n % 2 else 30) for n in range(60)]
    table = spark.createDataFrame(rows, "term string, dma_name string, week date, score long")
    got = {(r.term, r.dma_name): r for r in regional_forecasts(table, week(55)).collect()}
    assert set(got) == {("flat", "x"), ("ended", "x")}
    assert abs(got["flat", "x"].expected_avg - 30) < 1e-6 and got["flat", "x"].recent_avg == 30
    assert got["ended", "x"].recent_avg == 2 * np.mean(range(45, 57))
    assert abs(got["ended", "x"].expected_avg - 2 * np.mean(range(60, 72))) < 1e-3


def test_ranks_equal_one_sort_by_region(spark):
    draw = np.random.default_rng(8)
    rows = [(f"t{n}", "xy"[n % 3 == 0], 10.0, None if n % 17 == 0 else 10 + round(float(draw.normal()), 2)) for n in range(300)]
    got = rank_campaigns(spark.createDataFrame(rows, "term string, dma_name string, recent_avg double, expected_avg double"))
    want = []
    for region in "xy":
        own = [(t, d, a, b, None if b is None else b - a) for t, d, a, b in rows if d == region]
        own.sort(key=lambda r: (r[4] is None, -(r[4] or 0), r[0]))
        want += [(*row, place) for place, row in enumerate(own, 1)]
    assert_same_rows(rows_of_spark(got), want)


def test_regional_forecasts_deal_the_panel_once_for_each_use(spark):
    forecasts = regional_forecasts(spark.createDataFrame([], PANEL), week(55))
    plan = forecasts._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(term#" in line]
    # The means by week are shuffled for the models and for the last weeks, not again to choose pairs.
    assert len([line for line in shuffles if ", week#" in line]) == 2 and len(shuffles) == 6
