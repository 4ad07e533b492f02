"""Upserts, latest-wins merges, the change feed and its history, on handmade rows."""

from __future__ import annotations

import datetime as dt

from tidemark.functions.ordering import desc
from tidemark.operators.merge import apply_change_feed, merge_latest, upsert, version_history

T = dt.datetime
BASE = "id long, name string, price int"
CHANGES = "change_id long, op string, changed_at timestamp, id long, name string, price int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_and_adds_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", T(2026, 1, 1)), (2, "b", T(2026, 1, 1))], "k long, v string, ts timestamp")
    batch = spark.createDataFrame(
        [(2, "b2", T(2026, 2, 1)), (3, "c", T(2026, 2, 1)), (3, "c-old", T(2026, 1, 5))], "k long, v string, ts timestamp"
    )
    once = upsert(target, batch, ["k"], [desc("ts")])
    assert rows(once) == [(1, "a", T(2026, 1, 1)), (2, "b2", T(2026, 2, 1)), (3, "c", T(2026, 2, 1))]
    assert rows(upsert(once, batch, ["k"], [desc("ts")])) == rows(once)


def test_merge_latest_ignores_older_rows(spark):
    target = spark.createDataFrame([(1, "new", T(2026, 3, 1))], "k long, v string, ts timestamp")
    batch = spark.createDataFrame([(1, "old", T(2026, 1, 1)), (2, "x", None)], "k long, v string, ts timestamp")
    merged = merge_latest(target, batch, ["k"], [desc("ts")])
    assert rows(merged) == [(1, "new", T(2026, 3, 1)), (2, "x", None)]
    assert rows(merge_latest(merged, batch, ["k"], [desc("ts")])) == rows(merged)


def feed(spark):
    base = spark.createDataFrame([(1, "one", 10), (2, "two", 20), (3, "three", 30)], BASE)
    changes = spark.createDataFrame(
        [
            (10, "u", T(2026, 1, 1), 1, "one-b", 11),
            (11, "d", T(2026, 1, 2), 2, None, None),
            (12, "c", T(2026, 1, 3), 4, "four", 40),
            (13, "u", T(2026, 1, 3), 4, "four-b", 41),  # same time: change_id decides
            (14, "d", T(2026, 1, 4), 1, None, None),
            (15, "c", T(2026, 1, 5), 1, "one-again", 12),
            (15, "c", T(2026, 1, 5), 1, "one-again", 12),  # delivered twice
        ],
        CHANGES,
    )
    return base, changes


def test_change_feed_last_change_decides(spark):
    base, changes = feed(spark)
    out = apply_change_feed(base, changes.dropDuplicates(["change_id"]), "id")
    assert rows(out) == [(1, "one-again", 12), (3, "three", 30), (4, "four-b", 41)]
    again = apply_change_feed(out, changes.dropDuplicates(["change_id"]), "id")
    assert rows(again) == rows(out)


def test_history_versions_and_intervals(spark):
    base, changes = feed(spark)
    h = version_history(base, changes.dropDuplicates(["change_id"]), "id")
    got = {(r["id"], r["version"]): (r["change_id"], r["valid_from"], r["valid_to"], r["is_current"], r["name"]) for r in h.collect()}
    assert got[(1, 1)] == (None, None, T(2026, 1, 1), False, "one")
    assert got[(1, 2)] == (10, T(2026, 1, 1), T(2026, 1, 4), False, "one-b")
    assert got[(1, 3)] == (15, T(2026, 1, 5), None, True, "one-again")
    assert got[(2, 1)] == (None, None, T(2026, 1, 2), False, "two")
    assert got[(3, 1)] == (None, None, None, True, "three")
    assert got[(4, 1)] == (12, T(2026, 1, 3), T(2026, 1, 3), False, "four")
    assert got[(4, 2)] == (13, T(2026, 1, 3), None, True, "four-b")
    assert len(got) == 7
