"""Web behaviour reports over the event log.

Most reports start from valid events with repeated deliveries removed
(``deduplicated_events``) and compare event types after stripping spaces and
lower-casing, so 'VIEW', ' view ' and 'view' are one type. Days are UTC dates
of event_ts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import asc
from tidemark.functions.text import normalised_type
from tidemark.operators.dedup import deduplicate
from tidemark.operators.sessions import sessionize
from tidemark.operators.topk import top_n
from tidemark.plans.gold import GOLD_CTES

EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "event_type",
    "customer_id",
    "order_id",
    "product_id",
    "device",
    "session_id",
)


def deduplicated_events(web_events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest event_ts, then the smallest other columns."""
    order = [asc(c) for c in EVENT_COLUMNS[1:]]
    return deduplicate(web_events, ["event_id"], order)


def duplicate_event_report(web_events: DataFrame) -> DataFrame:
    """Event ids held by two or more rows, with the number of copies and whether all are equal.

    Rows are first counted per distinct whole row (grouping treats NULLs as
    equal), then per event_id: all copies are identical exactly when an id
    has one distinct row. Both steps are hash aggregates with partial
    aggregation before their shuffles.
    """
    variants = web_events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("event_id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
        .select("event_id", "copies", (F.col("variants") == 1).alias("identical"))
    )


def _typed(events: DataFrame) -> DataFrame:
    return events.withColumn("event_type", normalised_type("event_type")).withColumn(
        "date", F.to_date("event_ts")
    )


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per date: sessions, sessions that viewed, added to cart and purchased, and customers.

    Sessions are first reduced to one row per (date, session) with three
    flags, so the per-date counts are plain sums instead of several distinct
    counts over the raw events.
    """
    e = _typed(events)
    t = F.col("event_type")
    per_session = e.groupBy("date", "session_id").agg(
        F.max((t == "view").cast("int")).alias("v"),
        F.max((t == "add_to_cart").cast("int")).alias("c"),
        F.max((t == "purchase").cast("int")).alias("p"),
    )
    sessions = per_session.groupBy("date").agg(
        F.count("session_id").alias("sessions"),
        F.sum(F.when(F.col("session_id").isNotNull(), F.col("v"))).cast("bigint").alias("view_sessions"),
        F.sum(F.when(F.col("session_id").isNotNull(), F.col("c"))).cast("bigint").alias("cart_sessions"),
        F.sum(F.when(F.col("session_id").isNotNull(), F.col("p"))).cast("bigint").alias("purchase_sessions"),
    )
    customers = e.groupBy("date").agg(F.count_distinct("customer_id").alias("customers"))
    return sessions.join(customers, "date").select(
        "date",
        "sessions",
        F.coalesce("view_sessions", F.lit(0)).alias("view_sessions"),
        F.coalesce("cart_sessions", F.lit(0)).alias("cart_sessions"),
        F.coalesce("purchase_sessions", F.lit(0)).alias("purchase_sessions"),
        "customers",
    )


def cart_abandonment_daily(events: DataFrame) -> DataFrame:
    """Per date of a session's first event: sessions with a cart addition and those never purchased."""
    e = _typed(events)
    t = F.col("event_type")
    per_session = e.groupBy("session_id").agg(
        F.min("event_ts").alias("first_ts"),
        F.max((t == "add_to_cart").cast("int")).alias("c"),
        F.max((t == "purchase").cast("int")).alias("p"),
    )
    carts = per_session.where(F.col("c") == 1)
    return (
        carts.groupBy(F.to_date("first_ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.count_if(F.col("p") == 0).alias("abandoned"),
        )
        .withColumn("abandonment_rate", (F.col("abandoned") / F.col("cart_sessions")).cast("double"))
    )


def product_view_to_purchase(events: DataFrame) -> DataFrame:
    """Views, cart additions, purchases and purchases per view for each product."""
    e = _typed(events).where(F.col("event_type").isin("view", "add_to_cart", "purchase"))
    t = F.col("event_type")
    agg = e.groupBy("product_id").agg(
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "add_to_cart").alias("carts"),
        F.count_if(t == "purchase").alias("purchases"),
    )
    return agg.withColumn(
        "conversion", F.when(F.col("views") > 0, F.col("purchases") / F.col("views")).cast("double")
    )


def device_mix_daily(events: DataFrame) -> DataFrame:
    """Events and distinct customers per date and device (trimmed, lower-cased)."""
    return (
        events.groupBy(F.to_date("event_ts").alias("date"), normalised_type("device").alias("device"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"))
    )


def event_type_daily_counts(events: DataFrame) -> DataFrame:
    """Events, distinct customers and distinct products per date and event type."""
    e = _typed(events)
    return e.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session_id: customer, first and last event, duration, events, purchase flag."""
    t = normalised_type("event_type")
    agg = events.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max(t == "purchase").alias("purchased"),
    )
    duration = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1_000_000).cast("bigint")
    return agg.select(
        "session_id",
        "customer_id",
        "first_ts",
        "last_ts",
        duration.alias("duration_seconds"),
        "events",
        F.coalesce("purchased", F.lit(False)).alias("purchased"),
    )


def top_customers_by_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most events and their share of all events."""
    total = events.agg(F.count(F.lit(1))).scalar()
    per_customer = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    top = top_n(per_customer, n, [F.desc("events"), F.asc("customer_id")])
    return top.select("rank", "customer_id", "events", F.try_divide(F.col("events").cast("double"), total).alias("share"))


def approx_daily_unique_visitors(web_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact events and a HyperLogLog++ count of distinct customers."""
    return web_events.groupBy(F.to_date("event_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", rsd).alias("visitors"),
    )


def customer_session_windows(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's activity sessions split by more than ``gap_minutes`` of inactivity.

    session_end is the last event plus the gap, as a session window would
    report it.
    """
    s = sessionize(events, "customer_id", "event_ts", gap_seconds=gap_minutes * 60, bucket_seconds=3600)
    return s.select(
        "customer_id",
        "session_start",
        (F.col("last_event_ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        "events",
    )


# Reference SQL (DuckDB) for the web behaviour reports.

DEDUPLICATED_EVENTS_SQL_BODY = """
SELECT event_id, event_ts, event_type, customer_id, order_id, product_id, device, session_id FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_ts NULLS LAST, event_type NULLS LAST,
         customer_id NULLS LAST, order_id NULLS LAST, product_id NULLS LAST, device NULLS LAST,
         session_id NULLS LAST) AS rn
  FROM s_web_events) t
WHERE rn = 1
"""

EVENT_CTES = f"""{GOLD_CTES},
d_events AS ({DEDUPLICATED_EVENTS_SQL_BODY}),
t_events AS (
  SELECT *, lower(trim(event_type, ' ')) AS etype, CAST(event_ts AS DATE) AS date FROM d_events)
"""

DEDUPLICATED_EVENTS_SQL = f"WITH {EVENT_CTES} SELECT * FROM d_events"

DUPLICATE_EVENT_REPORT_SQL = f"""
WITH {GOLD_CTES}
SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_ts, event_type, customer_id, order_id, product_id, device, session_id)) = 1 AS identical
FROM s_web_events GROUP BY event_id HAVING count(*) > 1
"""

CONVERSION_FUNNEL_DAILY_SQL = f"""
WITH {EVENT_CTES}
SELECT date, count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN etype = 'view' THEN session_id END) AS view_sessions,
       count(DISTINCT CASE WHEN etype = 'add_to_cart' THEN session_id END) AS cart_sessions,
       count(DISTINCT CASE WHEN etype = 'purchase' THEN session_id END) AS purchase_sessions,
       count(DISTINCT customer_id) AS customers
FROM t_events GROUP BY date
"""

CART_ABANDONMENT_DAILY_SQL = f"""
WITH {EVENT_CTES},
per AS (
  SELECT session_id, CAST(min(event_ts) AS DATE) AS date, bool_or(etype = 'add_to_cart') AS c,
         bool_or(etype = 'purchase') AS p
  FROM t_events GROUP BY session_id)
SELECT date, count(*) AS cart_sessions, count(*) FILTER (WHERE NOT p) AS abandoned,
       CAST(count(*) FILTER (WHERE NOT p) AS DOUBLE) / count(*) AS abandonment_rate
FROM per WHERE c GROUP BY date
"""

PRODUCT_VIEW_TO_PURCHASE_SQL = f"""
WITH {EVENT_CTES}
SELECT product_id, count(*) FILTER (WHERE etype = 'view') AS views,
       count(*) FILTER (WHERE etype = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE etype = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE etype = 'view') > 0
            THEN CAST(count(*) FILTER (WHERE etype = 'purchase') AS DOUBLE) / count(*) FILTER (WHERE etype = 'view')
       END AS conversion
FROM t_events WHERE etype IN ('view', 'add_to_cart', 'purchase') GROUP BY product_id
"""

DEVICE_MIX_DAILY_SQL = f"""
WITH {EVENT_CTES}
SELECT date, lower(trim(device, ' ')) AS device, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM t_events GROUP BY 1, 2
"""

EVENT_TYPE_DAILY_COUNTS_SQL = f"""
WITH {EVENT_CTES}
SELECT date, etype AS event_type, count(*) AS events, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products
FROM t_events GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
WITH {EVENT_CTES}
SELECT session_id, min(customer_id) AS customer_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CAST(floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000) AS BIGINT) AS duration_seconds,
       count(*) AS events, coalesce(bool_or(etype = 'purchase'), false) AS purchased
FROM t_events GROUP BY session_id
"""

TOP_CUSTOMERS_BY_EVENTS_SQL = f"""
WITH {EVENT_CTES},
per AS (SELECT customer_id, count(*) AS events FROM d_events GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, customer_id) AS INTEGER) AS rank, customer_id, events,
       CAST(events AS DOUBLE) / (SELECT count(*) FROM d_events) AS share
FROM per ORDER BY events DESC, customer_id LIMIT 10
"""

CUSTOMER_SESSION_WINDOWS_SQL = f"""
WITH {EVENT_CTES},
ordered AS (
  SELECT customer_id, event_ts,
         CASE WHEN lag(event_ts) OVER w IS NULL
                OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM d_events WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY event_ts, new DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM ordered)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events
FROM numbered GROUP BY customer_id, s
"""

STREAMING_HOURLY_EVENT_COUNTS_SQL = f"""
WITH {EVENT_CTES}
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end,
       etype AS event_type, count(*) AS events
FROM t_events GROUP BY 1, 2, 3
"""
