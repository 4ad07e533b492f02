"""Silver: the shop's raw datasets cleaned, typed and validated.

``Silver`` builds every Silver and rejected frame lazily from ``Sources``;
nothing runs until an action or a write. The database datasets are never
validated (nothing is removed); the three file datasets are split into valid
rows and rejected rows carrying ``reject_reasons``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.validate import validate
from tidemark.plans.sources import Sources
from tidemark.plans.specs import SPECS, DatasetSpec


class Silver:
    """Lazy Silver frames over one set of sources.

    ``split_reads`` reads the two large database tables in their key ranges
    when they come over JDBC (the extraction path). Parquet extracts are read
    in one scan either way: Spark already splits a file scan by size.
    """

    def __init__(self, spark: SparkSession, sources: Sources, split_reads: bool = False):
        self.spark = spark
        self.sources = sources
        self.split_reads = split_reads
        self._frames: dict[str, DataFrame] = {}

    @staticmethod
    def at(spark: SparkSession, root: str, split_reads: bool = False) -> Silver:
        """Silver over the Parquet extracts below ``root``."""
        return Silver(spark, Sources.extracts(root), split_reads)

    def raw(self, name: str) -> DataFrame:
        """A raw dataset by Silver name, read as it lies."""
        spec = SPECS[name]
        if self.split_reads and spec.range_key:
            return self.sources.read(self.spark, spec.source, spec.range_key, spec.ranges)
        return self.sources.read(self.spark, spec.source)

    def cleaned(self, name: str) -> DataFrame:
        """Standardised rows of a dataset, before validation."""
        return SPECS[name].clean(self.raw(name))

    def split(self, name: str) -> tuple[DataFrame, DataFrame]:
        """(valid rows, rejected rows with reasons) of a dataset."""
        key = f"split:{name}"
        if key not in self._frames:
            self._frames[key] = validate(self.cleaned(name), SPECS[name].rules())
        return self._frames[key]

    def table(self, name: str) -> DataFrame:
        """The Silver table: every row for database datasets, valid rows for files."""
        spec: DatasetSpec = SPECS[name]
        if not spec.validated:
            return self.cleaned(name)
        return self.split(name)[0]

    def rejected(self, name: str) -> DataFrame:
        """Rows that failed validation, cleaned like Silver, with their reasons."""
        return self.split(name)[1]

    # Named accessors for readability in the reports.
    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @cached_property
    def web_events(self) -> DataFrame:
        return self.table("web_events")


class WrittenSilver(Silver):
    """Silver tables as written to a lake's 'silver' and 'rejected' zones."""

    def __init__(self, spark: SparkSession, lake):
        super().__init__(spark, Sources({}))
        self.lake = lake

    def table(self, name: str) -> DataFrame:
        return self.lake.read(self.spark, "silver", name)

    def rejected(self, name: str) -> DataFrame:
        return self.lake.read(self.spark, "rejected", name)


# Reference SQL (DuckDB) for the Silver and rejected tables, over the raw
# extracts registered as views under their own names, in a UTC session. It
# restates the cleaning rules independently of the DataFrame code above, so
# tests can compare the two.


def _sql_long(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?[0-9]+$') THEN try_cast(trim({c}, ' ') AS BIGINT) END"


def _sql_double(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN try_cast(trim({c}, ' ') AS DOUBLE) END"
    )


def sql_timestamp(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        f"( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}|T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}}))$') THEN try_cast({c} AS TIMESTAMPTZ) END"
    )


def _sql_code(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def _sql_reasons(checks: list[tuple[str, str]]) -> str:
    parts = [f"CASE WHEN {cond} THEN ['{name}'] ELSE []::VARCHAR[] END" for name, cond in checks]
    out = parts[0]
    for p in parts[1:]:
        out = f"list_concat({out}, {p})"
    return out


SILVER_CUSTOMERS_SQL = """
SELECT customer_id, trim(full_name, ' ') AS full_name, trim(email, ' ') AS email,
       trim(country, ' ') AS country, trim(city, ' ') AS city, created_at, updated_at
FROM customers
"""

SILVER_SUPPLIERS_SQL = """
SELECT supplier_id, trim(supplier_name, ' ') AS supplier_name, trim(country, ' ') AS country, created_at
FROM suppliers
"""

SILVER_PRODUCTS_SQL = """
SELECT product_id, supplier_id, trim(sku, ' ') AS sku, trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category, unit_price, unit_cost, active
FROM products
"""

SILVER_ORDERS_SQL = """
SELECT order_id, customer_id, order_ts, upper(trim(status, ' ')) AS status,
       upper(trim(currency, ' ')) AS currency, updated_at
FROM customer_orders
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_items
"""

PAYMENTS_TYPED_SQL = f"""
SELECT payment_id, {_sql_long('order_id')} AS order_id, {_sql_long('customer_id')} AS customer_id,
       {sql_timestamp('payment_ts')} AS payment_ts, {_sql_double('amount')} AS amount,
       currency, payment_method, payment_status, transaction_ref
FROM payments
"""

TAGGED_PAYMENTS_SQL = f"""
SELECT *, {_sql_reasons([
    ('payment_id', 'payment_id IS NULL'),
    ('order_id', 'order_id IS NULL'),
    ('customer_id', 'customer_id IS NULL'),
    ('payment_ts', 'payment_ts IS NULL'),
    ('amount', 'amount IS NULL OR amount <= 0'),
])} AS reject_reasons
FROM (
  SELECT payment_id, order_id, customer_id, payment_ts, amount,
         {_sql_code('currency')} AS currency, {_sql_code('payment_method')} AS payment_method,
         {_sql_code('payment_status')} AS payment_status, transaction_ref
  FROM ({PAYMENTS_TYPED_SQL}) typed
) cleaned
"""

TAGGED_SHIPMENTS_SQL = f"""
SELECT *, {_sql_reasons([
    ('shipment_id', 'shipment_id IS NULL'),
    ('order_id', 'order_id IS NULL'),
    ('customer_id', 'customer_id IS NULL'),
    ('shipped_ts', 'shipped_ts IS NULL'),
])} AS reject_reasons
FROM (
  SELECT shipment_id, {_sql_long('order_id')} AS order_id, {_sql_long('customer_id')} AS customer_id,
         {_sql_code('carrier')} AS carrier, tracking_number,
         {sql_timestamp('shipped_ts')} AS shipped_ts, {sql_timestamp('delivered_ts')} AS delivered_ts,
         {_sql_code('shipment_status')} AS shipment_status
  FROM shipments
) cleaned
"""

TAGGED_WEB_EVENTS_SQL = f"""
SELECT *, {_sql_reasons([
    ('event_id', 'event_id IS NULL'),
    ('customer_id', 'customer_id IS NULL'),
    ('product_id', 'product_id IS NULL'),
    ('event_ts', 'event_ts IS NULL'),
])} AS reject_reasons
FROM (
  SELECT event_id, {sql_timestamp('event_ts')} AS event_ts, trim(event_type, ' ') AS event_type,
         customer_id, order_id, product_id, trim(device, ' ') AS device, session_id
  FROM web_events
) cleaned
"""

SILVER_PAYMENTS_SQL = f"SELECT * EXCLUDE (reject_reasons) FROM ({TAGGED_PAYMENTS_SQL}) t WHERE len(reject_reasons) = 0"
SILVER_SHIPMENTS_SQL = f"SELECT * EXCLUDE (reject_reasons) FROM ({TAGGED_SHIPMENTS_SQL}) t WHERE len(reject_reasons) = 0"
SILVER_WEB_EVENTS_SQL = f"SELECT * EXCLUDE (reject_reasons) FROM ({TAGGED_WEB_EVENTS_SQL}) t WHERE len(reject_reasons) = 0"
REJECTED_PAYMENTS_SQL = f"SELECT * FROM ({TAGGED_PAYMENTS_SQL}) t WHERE len(reject_reasons) > 0"
REJECTED_SHIPMENTS_SQL = f"SELECT * FROM ({TAGGED_SHIPMENTS_SQL}) t WHERE len(reject_reasons) > 0"
REJECTED_WEB_EVENTS_SQL = f"SELECT * FROM ({TAGGED_WEB_EVENTS_SQL}) t WHERE len(reject_reasons) > 0"

# Common table expressions naming every Silver table, for reports' SQL.
SILVER_CTES = f"""
s_customers AS ({SILVER_CUSTOMERS_SQL}),
s_suppliers AS ({SILVER_SUPPLIERS_SQL}),
s_products AS ({SILVER_PRODUCTS_SQL}),
s_orders AS ({SILVER_ORDERS_SQL}),
s_order_items AS ({SILVER_ORDER_ITEMS_SQL}),
s_payments AS ({SILVER_PAYMENTS_SQL}),
s_shipments AS ({SILVER_SHIPMENTS_SQL}),
s_web_events AS ({SILVER_WEB_EVENTS_SQL}),
r_payments AS ({REJECTED_PAYMENTS_SQL}),
r_shipments AS ({REJECTED_SHIPMENTS_SQL}),
r_web_events AS ({REJECTED_WEB_EVENTS_SQL})
"""

INGEST_FILE_SOURCES_SQL = f"""
WITH {SILVER_CTES}
SELECT 'payments' AS dataset, (SELECT count(*) FROM payments) AS raw_rows,
       (SELECT count(*) FROM s_payments) AS valid_rows, (SELECT count(*) FROM r_payments) AS rejected_rows
UNION ALL
SELECT 'shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM s_shipments), (SELECT count(*) FROM r_shipments)
UNION ALL
SELECT 'web_events', (SELECT count(*) FROM web_events), (SELECT count(*) FROM s_web_events), (SELECT count(*) FROM r_web_events)
"""

INGEST_DATABASE_SOURCES_SQL = """
SELECT 'customers' AS dataset, count(*) AS rows FROM customers
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM customer_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""
