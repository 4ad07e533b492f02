"""Skew-safe sessionisation against a direct per-customer scan."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.sessions import sessionize

GAP = 1800


def brute_force(events):
    by_key = {}
    for k, ts in events:
        if k is not None and ts is not None:
            by_key.setdefault(k, []).append(ts)
    out = []
    for k, times in by_key.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > GAP:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return sorted(out)


def run(spark, events, bucket_seconds=3600):
    df = spark.createDataFrame(events, "customer_id long, event_ts timestamp")
    s = sessionize(df, "customer_id", "event_ts", gap_seconds=GAP, bucket_seconds=bucket_seconds)
    return sorted(tuple(r) for r in s.collect())


def test_gap_of_exactly_thirty_minutes_stays_in_session(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 50)
    events = [(1, t0), (1, t0 + dt.timedelta(minutes=30)), (1, t0 + dt.timedelta(minutes=61)), (None, t0), (2, None)]
    assert run(spark, events) == brute_force(events)


def test_sessions_crossing_many_buckets_merge(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    # One customer active every 20 minutes for 10 hours: one session across ten buckets.
    events = [(1, t0 + dt.timedelta(minutes=20 * i)) for i in range(31)]
    assert run(spark, events) == brute_force(events) == [(1, events[0][1], events[-1][1], 31)]


def test_random_events_with_a_hot_customer(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 1)
    events = []
    for _ in range(2000):
        k = 0 if rng.random() < 0.4 else rng.randint(1, 30)
        events.append((k, t0 + dt.timedelta(seconds=rng.randint(0, 3 * 86400))))
    events += events[:20]  # repeated events at identical times
    assert run(spark, events) == brute_force(events)
    assert run(spark, events, bucket_seconds=1800) == brute_force(events)
