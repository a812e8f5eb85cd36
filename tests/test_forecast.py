"""Forecasting: regular series, closed forms, coefficient recovery and failure isolation."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendloom.functions.arima import _slopes, fit_many, fit_series, forecast_paths, kpss_statistic, ma_filter
from trendloom.operators import forecast as FC
from trendloom.sources.store import Store

START = date(2021, 1, 3)


def panel_rows(spark, rows):
    """Panel-like rows from (term, week, score, dma_name) tuples."""
    return spark.createDataFrame(rows, "term string, week date, score bigint, dma_name string")


def series_of(spark, term, values, start=START):
    rows = [(term, datetime.combine(start + timedelta(weeks=i), datetime.min.time()), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "term string, timestamp timestamp, score double")


def test_regularize_merges_repeats_and_interpolates_gaps(spark):
    rows = [
        ("t", START, 10, "X"),
        ("t", START, 30, "Y"),
        ("t", START + timedelta(weeks=2), 40, "X"),
        ("t", START + timedelta(weeks=3), None, "X"),
    ]
    got = FC.regularize(panel_rows(spark, rows)).orderBy("week").collect()
    assert [r.score for r in got] == [20.0, 30.0, 40.0]
    assert [r.interpolated for r in got] == [False, True, False]


def test_straight_line_drift_has_zero_width_and_finite_aic(spark):
    series = series_of(spark, "line", [10 + t for t in range(60)])
    model = FC.fit_drift(series, "drift")
    fc = FC.drift_forecast(model).orderBy("h").collect()
    assert [r.forecast_value for r in fc[:3]] == [70.0, 71.0, 72.0]
    assert all(r.confidence_interval_upper_bound - r.confidence_interval_lower_bound == 0 for r in fc)
    aic = model.collect()[0].AIC
    assert np.isfinite(aic)


def test_generic_forecast_of_drift_model_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    series = series_of(spark, "walk", np.cumsum(rng.normal(size=80)) + 40)
    model = FC.fit_drift(series, "drift")
    native = {r.h: r for r in FC.drift_forecast(model).collect()}
    mapped = {r.h: r for r in FC.forecast(model).collect()}
    assert sorted(native) == sorted(mapped) == list(range(1, 13))
    for h in native:
        assert mapped[h].forecast_value == pytest.approx(native[h].forecast_value, rel=1e-12)
        assert mapped[h].confidence_interval_upper_bound == pytest.approx(
            native[h].confidence_interval_upper_bound, rel=1e-12
        )
        assert mapped[h].forecast_timestamp == native[h].forecast_timestamp


def test_forecast_bounds_contain_value_and_widen(spark):
    rng = np.random.default_rng(5)
    values = np.cumsum(rng.normal(size=150)) + 50
    model = FC.fit_models(series_of(spark, "w", values), [FC.ModelConfig("m", decompose=False)])
    fc = FC.forecast(model).orderBy("h").collect()
    widths = [r.confidence_interval_upper_bound - r.confidence_interval_lower_bound for r in fc]
    assert all(r.confidence_interval_lower_bound <= r.forecast_value <= r.confidence_interval_upper_bound for r in fc)
    assert all(b >= a for a, b in zip(widths, widths[1:]))


def test_pinned_ar1_recovers_coefficient(spark):
    rng = np.random.default_rng(11)
    y = np.zeros(500)
    e = rng.normal(size=500)
    for t in range(1, 500):
        y[t] = 0.7 * y[t - 1] + e[t]
    cfg = FC.ModelConfig("ar1", order=(1, 0, 0), decompose=False)
    model = FC.fit_models(series_of(spark, "ar", y + 50), [cfg]).collect()[0]
    assert model.status == "SUCCESS"
    assert model.ar[0] == pytest.approx(0.7, abs=0.1)


def test_order_search_recovers_arma11():
    rng = np.random.default_rng(2)
    e = rng.normal(size=600)
    y = np.zeros(600)
    for t in range(1, 600):
        y[t] = 0.5 * y[t - 1] + e[t] + 0.4 * e[t - 1]
    fit = fit_series(y, 0, 2)
    assert (fit.p, fit.d, fit.q) == (1, 0, 1)
    assert fit.ar[0] == pytest.approx(0.5, abs=0.1)
    assert fit.ma[0] == pytest.approx(0.4, abs=0.1)


def test_kpss_differences_a_random_walk_but_not_noise():
    rng = np.random.default_rng(9)
    assert kpss_statistic(rng.normal(size=300)) < 0.463
    assert kpss_statistic(np.cumsum(rng.normal(size=300))) > 0.463


def test_interval_coverage_of_random_walk():
    rng = np.random.default_rng(21)
    hits = 0
    trials = 200
    for _ in range(trials):
        y = np.cumsum(rng.normal(size=121))
        fit = fit_series(y[:120], order=(0, 1, 0), drift=False)
        values, half = forecast_paths([fit.d], [fit.constant], [fit.ar], [fit.ma], [fit.variance],
                                      [fit.tail_y], [fit.tail_w], [fit.resid_tail], 1)
        hits += abs(y[120] - values[0, 0]) <= half[0, 0]
    assert 0.9 <= hits / trials <= 0.99


def test_short_series_fails_alone_without_failing_the_job(spark):
    good = series_of(spark, "good", np.arange(80.0) % 9 + 20)
    bad = series_of(spark, "bad", [5.0, 6.0])
    models = {r.term: r for r in FC.fit_models(good.unionByName(bad), [FC.ModelConfig("m")]).collect()}
    assert models["good"].status == "SUCCESS"
    assert models["bad"].status == "FAILED" and models["bad"].message


def test_decompose_seasonal_sums_to_zero_and_needs_two_periods(spark):
    weeks = 156
    values = [20 + 10 * np.sin(2 * np.pi * i / 52) + 0.05 * i for i in range(weeks)]
    parts = FC.decompose(series_of(spark, "s", values)).orderBy("timestamp").collect()
    seasonal = [r.seasonal for r in parts[:52]]
    assert sum(seasonal) == pytest.approx(0.0, abs=1e-9)
    assert max(seasonal) > 5
    assert all(r.trend is None for r in parts[:26]) and parts[26].trend is not None
    short = FC.decompose(series_of(spark, "s", values[:100])).collect()
    assert all(r.seasonal == 0.0 for r in short)


def test_accuracy_example(spark):
    actuals = spark.createDataFrame([("t", 50), ("t", 40)], "term string, actual_score bigint")
    fc = spark.createDataFrame([("t", "m", 1, 45.0)], "term string, model_name string, h int, forecast_value double")
    row = FC.forecast_accuracy(actuals, fc).collect()[0]
    assert row.mean_absolute_error == pytest.approx(5)
    assert row.root_mean_squared_error == pytest.approx(5)
    assert row.mean_absolute_percentage_error == pytest.approx(0.1125)


def test_model_store_round_trip(spark, scratch_dir):
    store = Store(spark, scratch_dir + "/store")
    model = FC.fit_drift(series_of(spark, "t", [1.0, 2.0, 4.0, 7.0]), "drift")
    store.save_model("drift", model)
    store.save_model("drift", model)
    loaded = store.load_model("drift")
    assert loaded.count() == 1
    assert [r.model_name for r in store.list_models().collect()] == ["drift"]
    fc = FC.drift_forecast(loaded).where(F.col("h") == 1).collect()[0]
    assert fc.forecast_value == pytest.approx(7 + 2.0)


def test_held_out_weeks_are_compared_without_fitting_or_reading_anything_twice(spark):
    from trendloom.functions.columns import week_timestamp

    rows = [("up", START + timedelta(weeks=i), 10 + 2 * i + d, "XY"[d > 0]) for i in range(30) for d in (-1, 1)]
    panel = panel_rows(spark, rows).withColumn("timestamp", week_timestamp(F.col("week")))
    cfg = [FC.ModelConfig("searched", decompose=False)]
    got = FC.holdout_comparison(panel, cfg, "walk")
    walk = got.where("model_name = 'walk'").first()
    assert (walk.pairs, walk.mean_absolute_error, walk.weekly_mean_absolute_error) == pytest.approx((2, 1.0, 0.0))
    # One map fits the models and one forecasts.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 2

    covered = FC.interval_coverage(FC.regularize(panel), cfg, "walk")
    assert {(r.model_name, r.terms) for r in covered.collect()} == {("searched", 1), ("walk", 1)}
    assert covered._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_searched_model_beats_the_walk_on_held_out_stationary_series(spark):
    from trendloom.functions.columns import week_timestamp

    rng = np.random.default_rng(17)
    rows = []
    for k in range(24):
        y = np.zeros(200)
        e = rng.normal(scale=5, size=200)
        for t in range(1, 200):
            y[t] = 0.5 * y[t - 1] + e[t]
        rows += [(f"s{k}", START + timedelta(weeks=i), int(round(50 + v)), "X") for i, v in enumerate(y)]
    panel = panel_rows(spark, rows).withColumn("timestamp", week_timestamp(F.col("week")))
    cfg = [FC.ModelConfig("searched", decompose=False)]
    got = {r.model_name: r for r in FC.holdout_comparison(panel, cfg, "walk").collect()}
    assert got["searched"].pairs == got["walk"].pairs == 24
    assert got["searched"].weekly_mean_absolute_error < got["walk"].weekly_mean_absolute_error


def test_stored_searched_model_forecasts_like_the_fitted_one(spark, scratch_dir):
    rng = np.random.default_rng(23)
    values = 50 + np.cumsum(rng.normal(size=130)) * 0.5 + 3 * np.sin(np.arange(130) / 4)
    model = FC.fit_models(series_of(spark, "w", values), [FC.ModelConfig("m", decompose=False, max_order=3)])
    store = Store(spark, scratch_dir + "/store")
    store.save_model("m", model)
    before = {r.h: r.forecast_value for r in FC.forecast(model).collect()}
    after = {r.h: r.forecast_value for r in FC.forecast(store.load_model("m")).collect()}
    assert before == after and len(before) == 12


def test_model_health_adds_the_mean_aic_with_its_status(spark):
    from trendloom.operators.monitoring import model_health

    panel = panel_rows(spark, [("t", START, 30, "X"), ("t", START, None, "Y")])
    diag = spark.createDataFrame([("m", "a", 50.0), ("m", "b", 250.0)], "model_name string, term string, AIC double")
    rows = {r.metric_name: r for r in model_health(panel, diag, date(2026, 12, 31)).collect()}
    assert len(rows) == 5
    assert rows["MODEL_AIC"].metric_value == 150.0 and rows["MODEL_AIC"].status == "ACCEPTABLE"
    assert rows["MISSING_VALUES"].metric_value == 1.0 and rows["MISSING_VALUES"].status == "NORMAL"


def test_forecast_dates_do_not_depend_on_the_session_time_zone(spark):
    rng = np.random.default_rng(29)
    series = series_of(spark, "tz", 40 + np.cumsum(rng.normal(size=90)))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        model = FC.fit_models(series, [FC.ModelConfig("m", decompose=False)])
        fc = FC.forecast(model).withColumn("s", F.unix_seconds("forecast_timestamp")).collect()
        last = model.select(F.unix_seconds("last_timestamp").alias("s")).collect()[0].s
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert last % 86400 == 0
    assert sorted(r.s for r in fc) == [last + 7 * 86400 * h for h in range(1, 13)]


def test_the_order_search_tries_every_order_in_bounds():
    noise, tried = np.random.default_rng(9).normal(size=90), {}
    best = fit_series(noise[1:] + 0.6 * noise[:-1], max_order=6, cache=tried)
    fits = {key[1:3]: fit for key, fit in tried.items() if len(key) == 5}
    assert set(fits) == {(p, q) for p in range(7) for q in range(7 - p)}
    assert best.aic <= min(fit.aic for fit in fits.values() if fit is not None) + 1e-6


def test_the_filter_follows_its_recursion():
    rng = np.random.default_rng(3)
    theta = np.array([[0.5, 0.2, -0.1], [-1.6, 0.8, 0.0], [-0.99, 0.0, 0.0], [0.0, 0.0, 0.0]])
    u = rng.normal(size=(4, 2, 250))
    want = np.zeros((4, 2, 253))
    for t in range(250):
        want[:, :, t + 3] = u[:, :, t] - sum(theta[:, None, i] * want[:, :, t + 2 - i] for i in range(3))
    assert ma_filter(u, theta) == pytest.approx(want[:, :, 3:], abs=1e-9)


def test_slopes_are_the_derivatives_of_the_residuals():
    rng = np.random.default_rng(4)
    first, theta = np.array([0, 7]), np.array([[0.5, 0.2], [-0.4, 0.1]])
    values = rng.normal(size=(2, 63))
    x = np.stack([np.ones((2, 60)), *(values[:, 3 - i : 63 - i] for i in (1, 2, 3))], axis=1)
    x *= (np.arange(60) >= first[:, None])[:, None]
    r = ma_filter(x[:, 1:2] - 0.3 * x[:, 2:3], theta)[:, 0]
    lagged = np.stack([np.pad(r, ((0, 0), (i, 0)))[:, :60] for i in (1, 2)], axis=1)
    want = ma_filter(np.concatenate([x, lagged], axis=1), theta)
    assert _slopes(x, r, theta, first, 3) == pytest.approx(want, abs=1e-9)


def test_many_small_batches_are_fitted_together_without_splitting_a_series():
    rows = pd.DataFrame({"term": np.repeat(list("abcdef"), 10), "score": np.arange(60.0)})
    batches = [rows[i : i + 7] for i in range(0, 60, 7)]
    (together,) = FC.whole_series(batches, ["term"])
    assert together.equals(rows)
    parts = list(FC.whole_series(batches, ["term"], rows=25))
    assert len(parts) == 3 and pd.concat(parts, ignore_index=True).equals(rows)
    assert sum(part.term.nunique() for part in parts) == 6


def test_series_fitted_together_get_the_models_they_get_alone():
    rng = np.random.default_rng(6)
    series = [50 + rng.normal(size=n) for n in (40, 130, 75)] + [np.cumsum(rng.normal(size=n)) for n in (60, 200)]
    series += [np.full(50, 7.0), np.arange(90.0), np.array([1.0, 2.0]), np.array([1.0, np.nan] * 30)]
    together = fit_many(series, max_order=3)
    for y, fit in zip(series, together):
        if isinstance(fit, ValueError):
            with pytest.raises(ValueError, match=re.escape(str(fit))):
                fit_series(y, 0, 3)
        else:
            alone = fit_series(y, 0, 3)
            assert (alone.p, alone.d, alone.q, alone.n_used) == (fit.p, fit.d, fit.q, fit.n_used)
            assert fit.aic == pytest.approx(alone.aic, abs=1e-4)
            assert len(fit.tail_y) == fit.d and len(fit.resid_tail) == fit.q and len(fit.tail_w) == fit.p
    assert [isinstance(fit, ValueError) for fit in together] == [False] * 7 + [True] * 2


def test_a_search_without_any_order_in_its_bounds_is_refused(spark):
    series = series_of(spark, "noise", np.random.default_rng(1).normal(size=60))
    configs = [FC.ModelConfig("empty", min_order=3, max_order=1), FC.ModelConfig("open", min_order=3)]
    models = {r.model_name: r for r in FC.fit_models(series, configs).collect()}
    assert models["empty"].status == "FAILED" and "3 <= p + q <= 1" in models["empty"].message
    assert models["open"].non_seasonal_p + models["open"].non_seasonal_q == 3


def test_models_of_different_orders_forecast_together_as_worked_out_by_hand():
    d, constant = [0, 1, 2, 1], [1.0, 0.5, 0.0, 0.0]
    ar, ma = [[0.5], [], None, [0.2, 0.1]], [[], [0.4], [], []]
    tail_y, tail_w = [[], [10.0], [3.0, 5.0], [7.0]], [[4.0], [], [], [1.0, 2.0]]
    values, half = forecast_paths(d, constant, ar, ma, [1.0] * 4, tail_y, tail_w, [[], [2.0], [], []], 3, 0.95)
    assert values == pytest.approx(np.array([
        [3.0, 2.5, 2.25],
        [11.3, 11.8, 12.3],
        [7.0, 9.0, 11.0],
        [7.5, 7.8, 7.91],
    ]))
    spread = np.sqrt([[1, 1.25, 1.3125], [1, 1 + 1.4**2, 1 + 2 * 1.4**2], [1, 5, 14], [1, 1 + 1.2**2, 1 + 1.2**2 + 1.34**2]])
    assert half == pytest.approx(1.959963984540054 * spread)


def test_a_grid_gives_one_model_per_configuration_and_term_and_ranks_them_by_mean_aic(spark):
    rng = np.random.default_rng(4)
    series = series_of(spark, "noise", 50 + rng.normal(size=70)).union(series_of(spark, "walk", 50 + np.cumsum(rng.normal(size=70))))
    configs = [
        FC.ModelConfig(model_name="wide", horizon=12, decompose=False, max_order=2),
        FC.ModelConfig(model_name="narrow", horizon=12, decompose=False, max_order=0),
    ]
    columns = FC.prepare_series(
        series.select("term", F.to_date("timestamp").alias("week"), "timestamp", F.round("score").cast("long").alias("score")),
    )
    models = FC.fit_models(columns, configs).cache()
    rows = FC.evaluate(models).collect()
    assert sorted((r.model_name, r.term, r.status) for r in rows) == [
        (m, t, "SUCCESS") for m in ("narrow", "wide") for t in ("noise", "walk")
    ]
    bound = {c.model_name: c.max_order for c in configs}
    assert all(r.non_seasonal_p + r.non_seasonal_q <= bound[r.model_name] for r in rows)
    means = {m: np.mean([r.AIC for r in rows if r.model_name == m]) for m in bound}
    ranked = FC.compare_models(FC.diagnostics(models)).collect()
    assert [r.model_name for r in ranked] == sorted(means, key=lambda m: (means[m], m))
    assert [r.is_best for r in ranked] == [True, False]
    forecasts = FC.forecast(models).collect()
    assert sorted((r.model_name, r.term, r.h) for r in forecasts) == [
        (m, t, h) for m in ("narrow", "wide") for t in ("noise", "walk") for h in range(1, 13)
    ]
    assert all(r.confidence_interval_lower_bound < r.forecast_value < r.confidence_interval_upper_bound for r in forecasts)
