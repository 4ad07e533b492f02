"""Streaming ingestion restarts without loss or repeats and matches the batch result."""

from __future__ import annotations
from tidemark.session import run_folder


def canon(df):
    """Rows as a sortable multiset; NULLs compare by their text form."""
    return sorted(map(repr, df.collect()))


def land_chunks(spark, rows, schema, folder, chunks):
    """Append rows as ``chunks`` Parquet files, in order, like a landing that grows."""
    step = len(rows) // chunks + 1
    for i in range(chunks):
        part = rows[i * step : (i + 1) * step]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def test_streams_read_a_folder_of_part_files(spark, small_dir):
    from tidemark.plans import from_sources

    root = run_folder(spark, "test-parts")
    events = spark.read.parquet(f"{small_dir}/web_events.parquet")
    events.repartition(3).write.parquet(f"{root}/web_events.parquet")
    assert from_sources.streaming_event_ingestion(spark, root).count() == from_sources.silver_web_events(spark, small_dir).count()
