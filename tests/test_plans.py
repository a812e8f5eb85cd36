"""Physical plans: filters reach the scan, Python runs only in forecasting, results are order-free."""

from __future__ import annotations

import contextlib
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendloom.operators import explore as E
from trendloom.operators import prepare as P
from trendloom.plans import forecasting as FQ
from trendloom.plans import queries as Q
from trendloom.sources.tables import read_term_interest
from tests.conftest import sample

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["top_anomalies", "view_recent_trends", "readiness_metrics", "trending_terms"])
def test_week_filter_and_column_pruning_reach_the_scan(spark, name):
    plan = plan_of(getattr(Q, name)(spark, sample("sf0.01")))
    assert "GreaterThanOrEqual(week," in plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "term_interest" in line:
            assert "loaded_at" not in line.split("ReadSchema:")[1]
            assert "dma_id" not in line.split("ReadSchema:")[1]


@pytest.mark.parametrize(
    "name",
    ["top_series", "region_ranking", "strong_series_insights", "term_correlations", "dashboard_summary",
     "trending_terms_last", "latest_actuals", "score_anomalies"],
)
def test_reports_outside_forecasting_run_no_python(spark, name):
    plan = plan_of(getattr(Q, name)(spark, sample("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["forecast_drift", "drift_fit_diagnostics", "holdout_accuracy", "decompose_series"])
def test_closed_form_forecasts_run_no_python(spark, name):
    plan = plan_of(getattr(FQ, name)(spark, sample("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_statistics_join_is_a_broadcast(spark):
    plan = plan_of(Q.top_anomalies(spark, sample("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_approximate_distinct_terms_within_five_percent(spark):
    panel = Q.panel(spark, sample("sf0.01"))
    approx = {r.dma_name: r.approx_unique_terms for r in E.approx_region_term_counts(panel).collect()}
    exact = {r.dma_name: r.n for r in panel.groupBy("dma_name").agg(F.count_distinct("term").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=12), seed=st.integers(min_value=0, max_value=10_000))
def test_row_order_and_partitioning_do_not_change_results(spark, parts, seed):
    raw = read_term_interest(spark, sample("sf0.001"))
    shuffled = raw.repartition(parts).orderBy(F.rand(seed))
    base = P.prepare_panel(raw)
    moved = P.prepare_panel(shuffled)
    assert E.top_series(base).collect() == E.top_series(moved).collect()
    assert sorted(E.latest_actuals(base).collect()) == sorted(E.latest_actuals(moved).collect())
