"""Streaming matches of purchases on the site with their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_type
from tidemark.operators.validate import validate
from tidemark.plans.fulfilment import FAILED, PAID
from tidemark.plans.gold import GOLD_CTES
from tidemark.plans.specs import PAYMENTS
from tidemark.sources.lake import read_table
from tidemark.streaming.events import valid_events
from tidemark.streaming.ingest import StreamPaths, keep_latest


def purchase_payments(events: DataFrame, payments: DataFrame) -> DataFrame:
    """What is known of each order from a raw event stream and a raw payment stream.

    Both streams feed one state per order: the earliest purchase, the earliest
    successful payment and the hashes of the distinct failed payments. All
    three take rows in any order and repeated rows without change, and nothing
    is ever too late, so the state lives as long as the stream.
    """
    purchases = valid_events(events).where((normalised_type("event_type") == "purchase") & F.col("order_id").isNotNull())
    valid = validate(PAYMENTS.clean(payments), PAYMENTS.rules())[0]
    whole_row = F.md5(F.to_json(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in valid.columns])))
    moments = purchases.select("order_id", F.col("event_ts").alias("purchase_ts"), F.lit(None).cast("timestamp").alias("paid_ts"),
                               F.lit(None).cast("string").alias("failed")).union(
        valid.where(F.col("payment_status").isin(PAID, FAILED)).select(
            "order_id", F.lit(None).cast("timestamp"), F.when(F.col("payment_status") == PAID, F.col("payment_ts")),
            F.when(F.col("payment_status") == FAILED, whole_row)))
    return moments.groupBy("order_id").agg(
        F.min("purchase_ts").alias("purchase_ts"),
        F.min("paid_ts").alias("paid_ts"),
        F.size(F.collect_set("failed")).cast("long").alias("failed_attempts"),
    )


def match_purchases(events: DataFrame, payments: DataFrame, paths: StreamPaths) -> str:
    """Keep the state of every order in the table 'purchase_payments' as both streams arrive; returns its folder."""
    target = paths.sink("purchase_payments")
    keep_latest(purchase_payments(events, payments), target, ["order_id"], paths.checkpoint("purchase_payments"))
    return target


def read_purchases(spark: SparkSession, target: str) -> DataFrame:
    """One row per order with a purchase; an order whose payment hasn't arrived yet has no ``paid_ts``."""
    return read_table(spark, target).where("purchase_ts IS NOT NULL")


# Reference SQL (DuckDB) over the raw extracts.
PURCHASE_PAYMENTS_SQL = f"""
WITH {GOLD_CTES},
bought AS (
  SELECT order_id, min(event_ts) AS purchase_ts FROM s_web_events
  WHERE order_id IS NOT NULL AND lower(event_type) = 'purchase' GROUP BY order_id),
tried AS (
  SELECT order_id, min(payment_ts) FILTER (payment_status = 'PAID') AS paid_ts,
         count(*) FILTER (payment_status = 'FAILED') AS failed
  FROM (SELECT DISTINCT * FROM s_payments) p GROUP BY order_id)
SELECT order_id, purchase_ts, paid_ts, coalesce(failed, 0) AS failed_attempts FROM bought LEFT JOIN tried USING (order_id)
"""
