"""What customers have left in their carts, kept up to date from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_type
from tidemark.plans.gold import GOLD_CTES
from tidemark.sources.lake import read_table
from tidemark.streaming.events import valid_events
from tidemark.streaming.ingest import StreamPaths, keep_latest

ADDED = "add_to_cart"
CART_EVENTS = (ADDED, "remove_from_cart", "purchase")
CART_KEY = ["customer_id", "product_id"]


def cart_states(events: DataFrame) -> DataFrame:
    """The latest cart event of each customer and product in a raw event stream.

    The greatest event by time, id and type decides, so neither the order of
    arrival nor repeated deliveries matter. Nothing is ever too late: the state
    holds one event per customer and product for as long as the stream lives.
    """
    kind = normalised_type("event_type")
    latest = F.max(F.struct("event_ts", "event_id", kind.alias("event_type"))).alias("latest")
    return valid_events(events).where(kind.isin(*CART_EVENTS)).groupBy(*CART_KEY).agg(latest).select(*CART_KEY, "latest.event_ts", "latest.event_type")


def follow_carts(events: DataFrame, paths: StreamPaths) -> str:
    """Keep the table 'cart_states' up to date with the stream; returns its folder, for ``read_open_carts``."""
    target = paths.sink("cart_states")
    keep_latest(cart_states(events), target, CART_KEY, paths.checkpoint("cart_states"))
    return target


def read_open_carts(spark: SparkSession, target: str) -> DataFrame:
    """Products now in a customer's cart, with the time they were last added."""
    return read_table(spark, target).where(F.col("event_type") == ADDED).select(*CART_KEY, F.col("event_ts").alias("added_ts"))


# Reference SQL (DuckDB) over the raw extracts.
OPEN_CARTS_SQL = f"""
WITH {GOLD_CTES},
l AS (SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY event_ts DESC, event_id DESC, lower(event_type) DESC) AS rn
      FROM s_web_events WHERE lower(event_type) IN ('add_to_cart', 'remove_from_cart', 'purchase'))
SELECT customer_id, product_id, event_ts AS added_ts FROM l WHERE rn = 1 AND lower(event_type) = 'add_to_cart'
"""
