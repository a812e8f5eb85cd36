"""Reports over stored forecasters: trained when needed only, and scored as worked out from their own rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from trendloom.operators import explore as E
from trendloom.plans import forecasting as FQ
from trendloom.plans.queries import panel
from trendloom.sources.tables import files_state
from tests.conftest import sample


def test_the_stored_forecaster_is_trained_anew_only_for_new_deliveries(spark, scratch_dir, monkeypatch):
    trained = []
    train = FQ._auto_model
    monkeypatch.setattr(FQ, "_auto_model", lambda *args, **options: trained.append(args) or train(*args, **options))
    raw = spark.read.parquet(f"{sample('sf0.001')}/term_interest.parquet")
    path = f"{scratch_dir}/term_interest.parquet"
    late = F.col("week") >= "2026-10-01"
    raw.where(~late).write.parquet(path)
    assert files_state(spark, path) == files_state(spark, path)

    before = {r.term: r for r in FQ.evaluate_models(spark, scratch_dir).collect()}
    ahead = FQ.forecast_auto(spark, scratch_dir).collect()
    assert len(trained) == 1 and {r.model_name for r in before.values()} == {FQ.AUTO_MODEL}
    assert {r.term for r in ahead} == {t for t, r in before.items() if r.status == "SUCCESS"}
    assert len(ahead) == 12 * len({r.term for r in ahead})

    raw.where(late).write.mode("append").parquet(path)
    after = {r.term: r for r in FQ.evaluate_models(spark, scratch_dir).collect()}
    assert len(trained) == 2 and any(after[t].n_obs > before[t].n_obs for t in before)
    assert sorted(FQ.fit_forecaster(spark, scratch_dir).collect()) == sorted(after.values())
    assert len(trained) == 3


def test_the_best_configuration_forecasts_and_is_scored_like_in_the_grid(spark):
    root = sample("sf0.01")
    fits = FQ.fit_model_grid(spark, root).collect()
    aic = {m: [r.AIC for r in fits if r.model_name == m] for m in {r.model_name for r in fits}}
    best = min(aic, key=lambda m: (sum(aic[m]) / len(aic[m]), m))
    rows = FQ.best_model_forecast(spark, root).collect()
    assert {r.model_name for r in rows} == {best}
    terms = {r.term for r in fits if r.model_name == best}
    weeks = {t: sorted(r.forecast_timestamp for r in rows if r.term == t) for t in terms}
    assert len(rows) == len(terms) * FQ.FORECAST_HORIZON
    assert all(len(set(w)) == FQ.FORECAST_HORIZON for w in weeks.values())

    actual = [(r.term, r.actual_score) for r in E.latest_actuals(panel(spark, root)).collect() if r.actual_score is not None]
    first = {r.term: r.forecast_value for r in rows if r.forecast_timestamp == weeks[r.term][0]}
    off = [(a, a - first[t]) for t, a in actual if t in first]
    want = (
        sum(abs(e) for _, e in off) / len(off),
        math.sqrt(sum(e * e for _, e in off) / len(off)),
        sum(abs(e) / a for a, e in off if a) / sum(1 for a, _ in off if a),
    )
    scored = {r.model_name: tuple(r)[1:] for r in FQ.grid_accuracy(spark, root).collect()}
    assert set(scored) == set(aic)
    assert scored[best] == pytest.approx(want)
    assert {tuple(r)[-3:] for r in rows} == {scored[best]}


def test_a_model_list_names_every_configuration_that_fits(spark):
    root = sample("sf0.001")
    listed = [r.model_name for r in FQ.list_models(spark, root).collect()]
    assert sorted(listed) == sorted({r.model_name for r in FQ.fit_model_grid(spark, root).collect()})
