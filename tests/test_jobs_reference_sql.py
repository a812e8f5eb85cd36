"""Job, table-refresh and stream reports return the rows their reference SQL states."""

from __future__ import annotations

import pytest

from trendloom.plans import jobs as JQ
from trendloom.plans import streams as SQ
from trendloom.plans.reference_sql import REFERENCE_SQL
from tests.conftest import sample
from tests.frames import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = [
    (module, name)
    for module in (JQ, SQ)
    for name in sorted(REFERENCE_SQL)
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_job_report_matches_reference_sql(spark, module, name, folder):
    root = sample(folder)
    got = rows_of_spark(getattr(module, name)(spark, root))
    want = rows_of_duck(duck(root), REFERENCE_SQL[name])
    assert_same_rows(got, want)
