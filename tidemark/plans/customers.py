"""What is known of each customer: a summary row over all sources, and scores for whom to address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranks import rank_score, score_limits
from tidemark.plans.behaviour import deduplicated_events
from tidemark.plans.fulfilment import FAILED, PAID
from tidemark.plans.gold import GOLD_CTES, Gold


def customer_rfm_scores(fact_sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary score of every customer with a sales line, from 1 (worst) to 5 (best).

    Customers are ranked by their latest order time, their distinct orders and
    their revenue. Equal values get equal scores, and a missing value ranks lowest.
    """
    customers = fact_sales.groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order_ts"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_total").cast("decimal(33,2)").alias("revenue"),
    )
    measures = {"recency_score": F.unix_micros("last_order_ts"), "frequency_score": F.col("orders"), "monetary_score": F.col("revenue")}
    limits = score_limits(customers, measures, 5)
    return customers.select("*", *[rank_score(value, limits[name]).alias(name) for name, value in measures.items()])


def customer_360(gold: Gold) -> DataFrame:
    """One row per customer of the dimension: orders, returns, revenue, payments, visits and favourite category.

    Each source is first reduced to one row per customer, and these rows are
    merged by one aggregation, so no source multiplies another's figures.
    Repeated payment rows and repeated deliveries of an event count once.
    """
    silver = gold.silver
    orders = silver.orders.groupBy("customer_id").agg(F.count("*").alias("orders"), F.count_if(F.col("status") == "RETURNED").alias("returned_orders"))
    revenue = gold.fact_sales.groupBy("customer_id").agg(F.sum("line_total").cast("decimal(33,2)").alias("revenue"))
    paid, failed = F.col("payment_status") == PAID, F.col("payment_status") == FAILED
    payments = silver.payments.where(paid | failed).distinct().groupBy("customer_id").agg(
        F.sum(F.when(paid, F.col("amount"))).alias("paid_amount"), F.count_if(failed).alias("failed_payments"))
    visits = deduplicated_events(silver.web_events).groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("sessions"), F.max("event_ts").alias("last_seen_ts"))
    # Units are added up per product before its category is looked up.
    units = gold.fact_sales.where("quantity IS NOT NULL").groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("units"))
    categories = gold.dim_product.where("category IS NOT NULL").select("product_id", F.upper("category").alias("category"))
    favourite = (units.join(categories, "product_id").groupBy("customer_id", "category").agg(F.sum("units").alias("units"))
                 .groupBy("customer_id").agg(F.min_by("category", F.struct(-F.col("units"), F.col("category"))).alias("favourite_category")))
    known = gold.dim_customer.select("customer_id", F.lit(True).alias("known"))
    parts = known
    for part in (orders, revenue, payments, visits, favourite):
        parts = parts.unionByName(part, allowMissingColumns=True)
    columns = [c for c in parts.columns if c not in ("customer_id", "known")]
    merged = parts.groupBy("customer_id").agg(F.max("known").alias("known"), *[F.max(c).alias(c) for c in columns]).where("known")
    counts = ("orders", "returned_orders", "failed_payments", "sessions")
    return merged.select("customer_id", *[F.coalesce(c, F.lit(0)).alias(c) if c in counts else F.col(c) for c in columns])


# Reference SQL (DuckDB) over the raw extracts.

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {GOLD_CTES},
c AS (SELECT customer_id, max(order_ts) AS last_order_ts, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue
      FROM fact_sales GROUP BY customer_id)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_order_ts NULLS FIRST) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

CUSTOMER_360_SQL = f"""
WITH {GOLD_CTES},
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_ts, event_type, customer_id, order_id,
                                                  product_id, device, session_id) AS rn FROM s_web_events) t WHERE rn = 1),
f AS (SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, category) AS rn
      FROM (SELECT customer_id, upper(p.category) AS category, sum(quantity) AS units
            FROM fact_sales s JOIN dim_product p USING (product_id)
            WHERE p.category IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2) u),
p AS (SELECT DISTINCT * FROM s_payments)
SELECT customer_id,
       (SELECT count(*) FROM s_orders o WHERE o.customer_id = d.customer_id) AS orders,
       (SELECT count(*) FROM s_orders o WHERE o.customer_id = d.customer_id AND status = 'RETURNED') AS returned_orders,
       (SELECT sum(line_total) FROM fact_sales s WHERE s.customer_id = d.customer_id) AS revenue,
       (SELECT sum(amount) FROM p WHERE p.customer_id = d.customer_id AND payment_status = 'PAID') AS paid_amount,
       (SELECT count(*) FROM p WHERE p.customer_id = d.customer_id AND payment_status = 'FAILED') AS failed_payments,
       (SELECT count(DISTINCT session_id) FROM e WHERE e.customer_id = d.customer_id) AS sessions,
       (SELECT max(event_ts) FROM e WHERE e.customer_id = d.customer_id) AS last_seen_ts,
       (SELECT category FROM f WHERE f.customer_id = d.customer_id AND rn = 1) AS favourite_category
FROM dim_customer d
"""
