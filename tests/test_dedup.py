"""Deduplication keeps the first row of each key under the stated ordering."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.functions.ordering import asc, desc
from tidemark.operators.dedup import deduplicate


def brute_force(rows, key_index, sort_key):
    best = {}
    for r in rows:
        k = r[key_index]
        if k not in best or sort_key(r) < sort_key(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


def nulls_last(v):
    return (v is None, v if v is not None else 0)


def test_latest_update_wins_nulls_oldest(spark):
    t = dt.datetime
    rows = [
        (1, "b", t(2026, 1, 1)),
        (1, "a", t(2026, 2, 1)),
        (1, "a", None),
        (2, None, None),
        (2, "z", None),
        (3, "x", t(2026, 1, 1)),
        (3, "x", t(2026, 1, 1)),  # exact repeat
        (None, "n", None),  # NULL is a key like any other
    ]
    df = spark.createDataFrame(rows, "id long, name string, updated_at timestamp")
    got = sorted(deduplicate(df, ["id"], [desc("updated_at"), asc("name")]).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted(
        [(1, "a", t(2026, 2, 1)), (2, "z", None), (3, "x", t(2026, 1, 1)), (None, "n", None)], key=repr
    )


def test_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    rows = [
        (rng.randint(0, 5), rng.choice(["a", "b", None, "B"]), rng.choice([None, 1, 2, 3]), rng.choice([True, False, None]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k long, s string, n long, b boolean")
    got = sorted((tuple(r) for r in deduplicate(df, ["k"]).collect()), key=repr)
    want = brute_force(rows, 0, lambda r: (nulls_last(r[1]), nulls_last(r[2]), nulls_last(r[3])))
    assert got == want


def test_one_hot_key_does_not_change_the_answer(spark):
    rows = [(0, i % 97, f"v{i % 13}") for i in range(5000)] + [(k, k, "x") for k in range(1, 50)]
    df = spark.createDataFrame(rows, "k long, n long, s string").repartition(16)
    got = sorted(tuple(r) for r in deduplicate(df, ["k"], [desc("n"), asc("s")]).collect())
    want = brute_force(rows, 0, lambda r: (-r[1], r[2]))
    assert got == sorted(want)
