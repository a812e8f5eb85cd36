"""Helpers to compare Spark results with pandas or DuckDB results as row multisets."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

INPUT_TABLES = ("term_interest", "watchlist", "model_configs", "step_log", "retrain_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) + 0.0
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"
