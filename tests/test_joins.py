"""Lookups are broadcast only within their bounds, and released in the end."""

from __future__ import annotations

from tests.frames import assert_same_rows, rows_of_spark
from trendloom.functions import joins


def test_old_lookups_are_released_and_still_usable(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEPT_LOOKUPS", 2)
    monkeypatch.setattr(joins, "_kept", [])
    big = spark.range(10).selectExpr("string(id % 3) as key", "id")
    lookups = [spark.range(3).selectExpr("string(id) as key", f"id + {n} as value") for n in range(4)]
    joined = [joins.join_lookup(big, lookup, "key") for lookup in lookups]
    assert [lookup.storageLevel.useMemory for lookup in lookups] == [False, False, True, True]
    for n, got in enumerate(joined):
        assert_same_rows(rows_of_spark(got), [(str(i % 3), i, i % 3 + n) for i in range(10)])


def test_long_texts_are_not_broadcast(spark, monkeypatch):
    big = spark.range(4).selectExpr("repeat(string(id), 50) as key", "id")
    lookup = big.selectExpr("key", "id * 2 as value", "1L as weight")
    want = [(str(i) * 50, i, i * 2) for i in range(4)]
    for limit in (joins.BROADCAST_TEXT_BYTES, 100):
        monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", limit)
        assert joins._is_small(lookup, 10) == (limit > 100)
        assert_same_rows(rows_of_spark(joins.join_weighted_lookup(big, lookup, "key", "weight")), want)
    assert not joins._is_small(lookup, 3) and joins._is_small(lookup.limit(0), 3)
