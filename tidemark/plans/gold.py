"""Gold: the star schema of four dimensions and four facts.

``Gold`` derives every table from a ``Silver`` lazily, or reads the written
tables of a lake. Reports take Gold frames, so they run the same over a
fresh in-memory plan or over the published warehouse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.ordering import asc, desc
from tidemark.operators.dates import build_date_dimension, observed_dates
from tidemark.operators.dedup import deduplicate
from tidemark.operators.facts import build_sales_fact, with_date_key
from tidemark.plans.silver import Silver
from tidemark.sources.lake import Lake

GOLD_TABLES = (
    "dim_customer",
    "dim_supplier",
    "dim_product",
    "dim_date",
    "fact_sales",
    "fact_payments",
    "fact_shipments",
    "fact_events",
)

DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_supplier": "supplier_id",
    "dim_product": "product_id",
    "dim_date": "date",
}

# Order of the customer dimension: the latest update wins, a missing
# updated_at counts as oldest, remaining ties go to the smallest attributes.
CUSTOMER_ORDER = [
    desc("updated_at"),
    asc("full_name"),
    asc("email"),
    asc("country"),
    asc("city"),
    asc("created_at"),
]


def dim_customer(customers: DataFrame) -> DataFrame:
    """One current row per customer_id."""
    return deduplicate(customers, ["customer_id"], CUSTOMER_ORDER)


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """One row per supplier_id: the smallest (supplier_name, country, created_at)."""
    return deduplicate(suppliers, ["supplier_id"])


def dim_product(products: DataFrame) -> DataFrame:
    """One row per product_id, inactive products included: the smallest attributes."""
    return deduplicate(products, ["product_id"])


def activity_dates(silver: Silver) -> DataFrame:
    """Observed dates of the four activity sources: orders, payments, shipments, events."""
    return observed_dates(
        [
            ("orders", silver.orders, "order_ts"),
            ("payments", silver.payments, "payment_ts"),
            ("shipments", silver.shipments, "shipped_ts"),
            ("web_events", silver.web_events, "event_ts"),
        ]
    )


class Gold:
    """Lazy Gold frames: derived from Silver, or read from a lake."""

    def __init__(self, silver: Silver | None = None, lake: Lake | None = None, spark: SparkSession | None = None):
        if silver is None and lake is None:
            raise ValueError("give a Silver to derive from or a lake to read")
        self.silver = silver
        self.lake = lake
        self.spark = spark or (silver.spark if silver else None)

    @staticmethod
    def at(spark: SparkSession, root: str) -> Gold:
        """Gold derived from the raw extracts below ``root``."""
        return Gold(Silver.at(spark, root))

    def _get(self, name: str, derive) -> DataFrame:
        """The written table when reading a lake, else the derived plan."""
        if self.silver is None:
            return self.lake.read(self.spark, "gold", name)
        return derive()

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dim_customer(self.silver.customers))

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self._get("dim_supplier", lambda: dim_supplier(self.silver.suppliers))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product(self.silver.products))

    @cached_property
    def observed_dates(self) -> DataFrame:
        if self.silver is None:
            raise ValueError("observed dates are derived from Silver; the lake keeps only dim_date")
        return activity_dates(self.silver)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_date_dimension(self.observed_dates))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._get(
            "fact_sales",
            lambda: build_sales_fact(self.silver.order_items, self.silver.orders, self.dim_product),
        )

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._get("fact_payments", lambda: with_date_key(self.silver.payments, "payment_ts"))

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return self._get("fact_shipments", lambda: with_date_key(self.silver.shipments, "shipped_ts"))

    @cached_property
    def fact_events(self) -> DataFrame:
        return self._get("fact_events", lambda: with_date_key(self.silver.web_events, "event_ts"))


# Reference SQL (DuckDB) for the Gold tables, restating the rules above over
# the raw extracts (see ``tidemark.plans.silver.SILVER_CTES``).


def _sql_date_key(ts: str) -> str:
    d = f"CAST({ts} AS DATE)"
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


DIM_CUSTOMER_SQL = """
SELECT customer_id, full_name, email, country, city, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
         full_name NULLS LAST, email NULLS LAST, country NULLS LAST, city NULLS LAST, created_at NULLS LAST) AS rn
  FROM s_customers) t
WHERE rn = 1
"""

DIM_SUPPLIER_SQL = """
SELECT supplier_id, supplier_name, country, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY supplier_name NULLS LAST,
         country NULLS LAST, created_at NULLS LAST) AS rn
  FROM s_suppliers) t
WHERE rn = 1
"""

DIM_PRODUCT_SQL = """
SELECT product_id, supplier_id, sku, product_name, category, unit_price, unit_cost, active FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY supplier_id NULLS LAST, sku NULLS LAST,
         product_name NULLS LAST, category NULLS LAST, unit_price NULLS LAST, unit_cost NULLS LAST,
         active NULLS LAST) AS rn
  FROM s_products) t
WHERE rn = 1
"""

OBSERVED_DATES_SQL = """
SELECT 'orders' AS source, CAST(order_ts AS DATE) AS date, count(*) AS rows
FROM s_orders WHERE order_ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'payments', CAST(payment_ts AS DATE), count(*) FROM s_payments WHERE payment_ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'shipments', CAST(shipped_ts AS DATE), count(*) FROM s_shipments WHERE shipped_ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'web_events', CAST(event_ts AS DATE), count(*) FROM s_web_events WHERE event_ts IS NOT NULL GROUP BY 2
"""

DIM_DATE_SQL = f"""
SELECT date, {_sql_date_key('date')} AS date_key, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT date FROM observed_dates) d
"""

FACT_SALES_SQL = f"""
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, p.supplier_id,
       {_sql_date_key('o.order_ts')} AS date_key, o.order_ts, i.quantity, i.unit_price,
       CAST(CAST(i.quantity AS DECIMAL(10, 0)) * i.unit_price AS DECIMAL(23, 2)) AS line_total,
       o.status AS order_status, o.currency
FROM s_order_items i
JOIN s_orders o ON i.order_id = o.order_id
LEFT JOIN dim_product p ON i.product_id = p.product_id
"""

FACT_PAYMENTS_SQL = f"SELECT *, {_sql_date_key('payment_ts')} AS date_key FROM s_payments"
FACT_SHIPMENTS_SQL = f"SELECT *, {_sql_date_key('shipped_ts')} AS date_key FROM s_shipments"
FACT_EVENTS_SQL = f"SELECT *, {_sql_date_key('event_ts')} AS date_key FROM s_web_events"


def _gold_ctes() -> str:
    from tidemark.plans.silver import SILVER_CTES

    return f"""{SILVER_CTES},
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_supplier AS ({DIM_SUPPLIER_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
observed_dates AS ({OBSERVED_DATES_SQL}),
dim_date AS ({DIM_DATE_SQL}),
fact_sales AS ({FACT_SALES_SQL}),
fact_payments AS ({FACT_PAYMENTS_SQL}),
fact_shipments AS ({FACT_SHIPMENTS_SQL}),
fact_events AS ({FACT_EVENTS_SQL})
"""


# Common table expressions naming every Silver and Gold table.
GOLD_CTES = _gold_ctes()

BUILD_GOLD_SQL = f"""
WITH {GOLD_CTES}
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS rows
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM dim_supplier)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM fact_payments)
UNION ALL SELECT 'fact_shipments', (SELECT count(*) FROM fact_shipments)
UNION ALL SELECT 'fact_events', (SELECT count(*) FROM fact_events)
"""


def select_from(table: str) -> str:
    """Reference SQL returning one Silver or Gold table whole."""
    return f"WITH {GOLD_CTES} SELECT * FROM {table}"
