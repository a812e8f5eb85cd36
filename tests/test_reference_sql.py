"""Every report with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from trendloom.plans import queries as Q
from trendloom.plans.reference_sql import REFERENCE_SQL
from tests.conftest import sample
from tests.frames import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = sorted(
    name for name in REFERENCE_SQL if getattr(getattr(Q, name, None), "__module__", None) == Q.__name__
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, folder):
    root = sample(folder)
    got = rows_of_spark(getattr(Q, name)(spark, root))
    want = rows_of_duck(duck(root), REFERENCE_SQL[name])
    assert_same_rows(got, want)
