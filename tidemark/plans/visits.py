"""How visits to the site lead to orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_type
from tidemark.operators.following import with_next
from tidemark.plans.gold import GOLD_CTES


def path_to_purchase(orders: DataFrame, order_items: DataFrame, events: DataFrame) -> DataFrame:
    """Every order with what its customer did on the site since their previous order.

    ``events`` are deduplicated. Each one but purchases belongs to the
    customer's next order. Events are counted per order, session and viewed
    product first, so the lines of the order meet few rows. The first row of
    each session and of each product is marked, so distinct ones are plain
    counts of marks and no row is multiplied.
    """

    def first_of(column: str) -> Column:
        same = Window.partitionBy("order_id", column).orderBy("event_ts")
        return F.col(column).isNotNull() & (F.row_number().over(same) == 1)

    kind = normalised_type("event_type")
    seen = events.where(kind.isNull() | (kind != "purchase")).select(
        "customer_id", "event_ts", "session_id", F.when(kind == "view", F.col("product_id")).alias("product_id"))
    led = with_next(seen, orders, "customer_id", "event_ts", "order_ts", "order_id").where("order_id IS NOT NULL")
    steps = led.groupBy("order_id", "session_id", "product_id").agg(F.count("*").alias("events"), F.min("event_ts").alias("event_ts"))
    bought = order_items.select("order_id", "product_id", F.col("product_id").alias("bought")).distinct()
    marked = (steps.join(bought, ["order_id", "product_id"], "left").withColumn("new_product", first_of("product_id"))
              .withColumn("new_session", first_of("session_id")))
    counted = marked.groupBy("order_id").agg(
        F.sum("events").alias("events"),
        F.count_if("new_session").alias("sessions"),
        F.min("event_ts").alias("first_event_ts"),
        F.count_if("new_product").alias("viewed_products"),
        F.count_if(F.col("new_product") & F.col("bought").isNotNull()).alias("viewed_and_bought"),
    )
    return orders.select("order_id", "customer_id", "order_ts").join(counted, "order_id", "left").fillna(
        0, ["events", "sessions", "viewed_products", "viewed_and_bought"])


# Reference SQL (DuckDB) over the raw extracts.
PATH_TO_PURCHASE_SQL = f"""
WITH {GOLD_CTES},
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_ts, event_type, customer_id, order_id,
                                                  product_id, device, session_id) AS rn FROM s_web_events) t WHERE rn = 1),
led AS (
  SELECT e.event_id, e.session_id, e.event_ts, CASE WHEN lower(event_type) = 'view' THEN product_id END AS viewed, o.order_id,
         row_number() OVER (PARTITION BY event_id ORDER BY o.order_ts, o.order_id) AS nth
  FROM e JOIN s_orders o ON o.customer_id = e.customer_id AND o.order_ts >= e.event_ts
  WHERE lower(event_type) IS DISTINCT FROM 'purchase')
SELECT o.order_id, o.customer_id, o.order_ts, count(event_id) AS events, count(DISTINCT session_id) AS sessions,
       min(event_ts) AS first_event_ts, count(DISTINCT viewed) AS viewed_products,
       count(DISTINCT viewed) FILTER ((o.order_id, viewed) IN (SELECT order_id, product_id FROM s_order_items)) AS viewed_and_bought
FROM s_orders o LEFT JOIN led ON led.order_id = o.order_id AND nth = 1 GROUP BY ALL
"""
