"""Sessionisation by inactivity gap that stays balanced when one key is hot.

A session of a key is a run of its events in time order in which each event
follows the previous one by at most ``gap``. A plain window partitioned by
the key would send all events of a very active customer to one task. Here the
events are first split into (key, time bucket) groups, sessions are found
inside each bucket with Spark's ``session_window`` (a new session after a
gap of more than ``gap``), and a second, much smaller pass merges those that
go on across a bucket edge. It holds few rows per key and bucket, as sessions
of one bucket lie more than ``gap`` apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _island_ids(df: DataFrame, partition: list[str], start: str, end: str, gap_us: int) -> DataFrame:
    """Number consecutive intervals of a partition; a new id starts after a gap above ``gap_us``."""
    w = Window.partitionBy(*partition).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col(start) - prev_end > gap_us), 1).otherwise(0)
    return df.withColumn("_new", new).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session: key, session_start, last_event_ts, events.

    Rows with a NULL key or timestamp are ignored. ``bucket_seconds`` sets the
    width of the first-pass groups (at least ``gap_seconds``).
    """
    gap_us = gap_seconds * 1_000_000
    bucket_us = max(bucket_seconds, gap_seconds) * 1_000_000
    e = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("k"), F.unix_micros(F.col(ts)).alias("t")
    )
    e = e.withColumn("b", F.floor(F.col("t") / bucket_us)).withColumn("ts", F.timestamp_micros("t"))
    # Pass 1: sessions inside each (key, bucket).
    local = e.groupBy("k", "b", F.session_window("ts", f"{gap_seconds} seconds")).agg(
        F.min("t").alias("s"), F.max("t").alias("l"), F.count(F.lit(1)).alias("n")
    )
    # Pass 2: merge a key's sessions across buckets.
    sessions = (
        _island_ids(local, ["k"], "s", "l", gap_us)
        .groupBy("k", "_island")
        .agg(F.min("s").alias("s"), F.max("l").alias("l"), F.sum("n").alias("n"))
    )
    return sessions.select(
        F.col("k").alias(key),
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("l").alias("last_event_ts"),
        F.col("n").cast("bigint").alias("events"),
    )
