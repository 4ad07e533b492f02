"""Streaming jobs over the web event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_type
from tidemark.operators.validate import validate
from tidemark.plans.behaviour import EVENT_COLUMNS
from tidemark.plans.specs import WEB_EVENTS
from tidemark.sources.lake import add_changes, manifest, read_table
from tidemark.streaming.ingest import StreamPaths, await_all, dedup_stream, keep_latest, start_file_sink


def valid_events(stream: DataFrame) -> DataFrame:
    """Rows of an event stream that pass the Silver validation, standardised."""
    return validate(WEB_EVENTS.clean(stream), WEB_EVENTS.rules())[0]


def deduplicated_event_stream(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, memory: str = "7 days"
) -> str:
    """Run the dedup stream of ``source`` (a raw event stream) to the sink 'events_dedup'.

    Valid events pass once per event_id: the first copy to arrive is kept and
    copies arriving within ``memory`` of it are dropped, however late their
    event time. The sink is exactly-once across restarts through its
    checkpoint. Returns the sink folder.
    """
    deduped = dedup_stream(valid_events(source), "event_id", memory)
    await_all(start_file_sink(deduped, paths, "events_dedup"))
    return paths.sink("events_dedup")


HOUR = ["window_start", "window_end", "event_type"]
# Sorts after every text, as NULLs do when repeated deliveries are compared.
LAST = "\U0010ffff"
# Hours still open are few, however many events they count.
OPEN_HOURS_PARTITIONS = 8


def _hourly_totals(events: DataFrame) -> DataFrame:
    """Events per UTC hour and event type."""
    return (
        events.groupBy(F.window("event_ts", "1 hour"), normalised_type("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_type",
            "events",
        )
    )


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current total of every hour and event type with events, from a table written by a counting stream."""
    return read_table(spark, target).where("events > 0")


def _rank() -> Column:
    """One text per event row whose order is that of ``deduplicated_events``: the least copy of an event is kept."""

    def part(name: str, kind: str) -> Column:
        value = F.col(name)
        if kind != "string":
            # Shifted to be positive and padded, numbers sort as text.
            whole = F.unix_micros(value) if kind == "timestamp" else value
            value = F.lpad((whole.cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
        return F.coalesce(value, F.lit(LAST))

    kinds = {"event_ts": "timestamp", "customer_id": "long", "order_id": "long", "product_id": "long"}
    return F.concat_ws("\0", *[part(c, kinds.get(c, "string")) for c in EVENT_COLUMNS if c != "event_id"])


def event_count_changes(source: DataFrame) -> DataFrame:
    """(window_start, event_type, change) for a raw event stream: +1 where an event counts from now on, -1 where it no longer does.

    Of the copies of an event the one that ``deduplicated_events`` keeps
    counts, whichever arrives first. The state holds each distinct copy with
    the time of its batch, so the copy that counted before this batch is known.
    Spark logs batch times, and repeats them when it replays a batch; the
    clock must not run backwards from one batch to the next.
    """
    copy = F.struct(_rank().alias("rank"), F.date_trunc("hour", "event_ts").alias("window_start"),
                    normalised_type("event_type").alias("event_type"), F.col("_arrival").alias("batch"))
    copies = (valid_events(source).withColumn("_arrival", F.current_timestamp())
              .groupBy("event_id").agg(F.collect_set(copy).alias("copies")))
    batch = F.array_max(F.transform("copies", lambda c: c["batch"]))
    counted = copies.select(F.array_min("copies").alias("new"), F.array_min(F.filter("copies", lambda c: c["batch"] < batch)).alias("old"))
    hour = [F.col(f"{side}.{c}") for side in ("new", "old") for c in HOUR[::2]]
    moved = counted.where(F.col("old").isNull() | (hour[0] != hour[2]) | ~hour[1].eqNullSafe(hour[3]))
    change = F.array(F.struct("new.window_start", "new.event_type", F.lit(1).alias("change")),
                     F.when(F.col("old").isNotNull(), F.struct("old.window_start", "old.event_type", F.lit(-1).alias("change"))))
    return moved.select(F.inline(F.array_compact(change)))


def _add_to_totals(changes: DataFrame, batch_id: int, target: str) -> None:
    """Apply one batch of count changes to the totals at ``target``; a batch that was applied before does nothing."""
    spark = changes.sparkSession
    before = manifest(spark, target)
    if before and before.marks["batch"] >= batch_id:
        return
    end = F.expr("window_start + INTERVAL 1 HOUR").alias("window_end")
    changed = changes.groupBy("window_start", end, "event_type").agg(F.sum("change").alias("events"))
    if before:
        both = changed.withColumn("changed", F.lit(True)).unionByName(read_table(spark, target).withColumn("changed", F.lit(False)))
        changed = both.groupBy(*HOUR).agg(F.sum("events").alias("events"), F.max("changed").alias("changed")).where("changed").drop("changed")
    add_changes(changed, target, HOUR, marks={"batch": batch_id})


def hourly_event_counts_stream(source: DataFrame, paths: StreamPaths) -> str:
    """Count distinct valid events of a raw event stream per UTC hour and event type, late events included.

    The state store keeps the copies of each event. A copy that takes
    precedence later moves the event to its own hour and type, so the totals
    don't depend on the order of arrival. Each batch stores the totals it
    changed in the table 'hourly_event_counts' together with its number,
    which makes restarts safe. Returns the table's folder, for ``read_totals``.
    """
    target = paths.sink("hourly_event_counts")
    await_all(
        event_count_changes(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("hourly_event_counts"))
        .foreachBatch(lambda changes, batch_id: _add_to_totals(changes, batch_id, target))
        .trigger(availableNow=True)
        .start()
    )
    return target


def hourly_counts_with_lateness_limit(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, lateness: str = "2 hours"
) -> str:
    """Hourly event counts that drop events later than ``lateness`` behind the stream.

    The watermark trails the latest event time seen in earlier batches by
    ``lateness``; an event whose hour ended before the watermark in force when
    its batch starts is dropped. Totals are kept as they change, so hours still
    open when the stream stops are there as well. Rows are counted as
    delivered: a second stateful step (such as dropping repeated deliveries)
    would hold the watermark back by its own delay. Returns the folder, for
    ``read_totals``.
    """
    events = valid_events(source).withWatermark("event_ts", lateness)
    target = paths.sink("hourly_counts_late_drop")
    keep_latest(_hourly_totals(events), target, HOUR, paths.checkpoint("hourly_counts_late_drop"), OPEN_HOURS_PARTITIONS)
    return target
