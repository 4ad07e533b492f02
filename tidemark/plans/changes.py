"""Incremental loads, dimension merges and the product change feed.

Each run adds only its changed rows to the target (see ``tidemark.sources.lake``),
and whoever reads the table gets them merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import asc, desc
from tidemark.functions.text import strip_spaces
from tidemark.operators.dedup import deduplicate
from tidemark.operators.facts import line_total
from tidemark.operators.merge import apply_change_feed, version_history
from tidemark.operators.versions import at_version
from tidemark.plans.gold import CUSTOMER_ORDER, GOLD_CTES, dim_customer
from tidemark.plans.specs import ORDERS
from tidemark.sources.lake import add_changes, manifest, read_table, write_table

UTC = dt.timezone.utc


def _ts(value: dt.datetime) -> F.Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value.astimezone(UTC).replace(tzinfo=None)).cast("timestamp")


class HighWaterMarkLoad:
    """Incremental load of a source keyed by ``key`` with a change time ``mark_column``.

    Each run reads only source rows changed after the stored mark and adds them
    to the target together with the new mark, in one commit. A run that failed
    before is simply done again, and one that finds no newer rows writes
    nothing. Any reader of the table sees the merged rows.
    """

    def __init__(self, spark: SparkSession, target_path: str, key: str, mark_column: str):
        self.spark = spark
        self.target_path = target_path
        self.key = key
        self.mark_column = mark_column

    def stored_mark(self) -> int | None:
        """The latest change time loaded, in microseconds since 1970, or None before the first run."""
        current = manifest(self.spark, self.target_path)
        return current.marks.get("mark") if current else None

    def run(self, source: DataFrame, upper: dt.datetime | None = None) -> bool:
        """Load rows above the stored mark (and up to ``upper``, if given); tells whether there were any."""
        mark = self.stored_mark()
        batch = source
        if mark is not None:
            batch = batch.where(F.col(self.mark_column) > F.timestamp_micros(F.lit(mark)))
        if upper is not None:
            batch = batch.where(F.col(self.mark_column) <= _ts(upper))
        new_mark = batch.agg(F.max(F.unix_micros(self.mark_column))).first()[0]
        if new_mark is None:
            return False
        others = [asc(c) for c in source.columns if c not in (self.key, self.mark_column)]
        changed = deduplicate(batch, [self.key], [desc(self.mark_column), *others])
        add_changes(changed, self.target_path, [self.key], marks={"mark": new_mark})
        return True


def incremental_orders_load(
    spark: SparkSession, raw_orders: DataFrame, target_path: str, first_mark: dt.datetime
) -> DataFrame:
    """Two incremental runs of the orders load: up to ``first_mark``, then everything newer.

    Returns the target after the second run; it equals a full load of the
    standardised orders. A third run finds no newer rows and changes nothing.
    """
    cleaned = ORDERS.clean(raw_orders)
    load = HighWaterMarkLoad(spark, target_path, "order_id", "updated_at")
    load.run(cleaned, upper=first_mark)
    load.run(cleaned)
    return read_table(spark, target_path)


def customer_incremental_merge(
    spark: SparkSession, customers: DataFrame, target_path: str, cutoff: dt.datetime
) -> DataFrame:
    """Build the customer dimension from rows before ``cutoff``, then merge the later batch.

    The second step stores only its own customers. Readers keep, per customer,
    the row that the dimension's ordering prefers (latest updated_at first),
    so the result equals a full rebuild, and merging the same batch again
    changes nothing.
    """
    c = _ts(cutoff)
    early = customers.where(F.col("updated_at").isNull() | (F.col("updated_at") < c))
    write_table(dim_customer(early), target_path)
    merge_customers(customers.where(F.col("updated_at") >= c), target_path)
    return read_table(spark, target_path)


def merge_customers(batch: DataFrame, target_path: str) -> None:
    """Add newly changed customer rows to the customer dimension at ``target_path``."""
    add_changes(dim_customer(batch), target_path, ["customer_id"], CUSTOMER_ORDER)


def cleaned_product_changes(changes: DataFrame) -> DataFrame:
    """The product change feed with text trimmed and op normalised, one row per change_id."""
    cleaned = changes.withColumns(
        {
            "op": F.lower(strip_spaces("op")),
            "sku": strip_spaces("sku"),
            "product_name": strip_spaces("product_name"),
            "category": strip_spaces("category"),
        }
    )
    return deduplicate(cleaned, ["change_id"])


def apply_product_changes(dim_product: DataFrame, changes: DataFrame) -> DataFrame:
    """Current products after the change feed: creates and updates upserted, deletes removed."""
    return apply_change_feed(dim_product, cleaned_product_changes(changes), "product_id")


def product_history(dim_product: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every product with valid_from, valid_to and is_current."""
    return version_history(dim_product, cleaned_product_changes(changes), "product_id")


def sales_at_product_version(fact_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Every sales line with the product version in force when it was ordered, its cost and the margin.

    Version, cost and margin are NULL where no version was in force: the
    product is unknown, was deleted or not yet created, or the line has no order time.
    """
    versions = history.select("product_id", "valid_from", "valid_to", "version", "category", "unit_cost")
    lines = fact_sales.select("order_item_id", "product_id", "order_ts", "quantity", "line_total")
    line_cost = line_total("quantity", "unit_cost")
    return at_version(lines, versions, "product_id", "order_ts").select(
        "order_item_id", "product_id", "order_ts", "version", "category", "unit_cost", line_cost.alias("line_cost"),
        (F.col("line_total") - line_cost).cast("decimal(24,2)").alias("margin"))


# Reference SQL (DuckDB) for the change-feed tables.

PRODUCT_CHANGES_CTE = """
p_changes AS (
  SELECT change_id, op, changed_at, product_id, supplier_id, sku, product_name, category, unit_price,
         unit_cost, active FROM (
    SELECT change_id, lower(trim(op, ' ')) AS op, changed_at, product_id, supplier_id, trim(sku, ' ') AS sku,
           trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, unit_price, unit_cost,
           active, row_number() OVER (PARTITION BY change_id ORDER BY op, changed_at, product_id) AS rn
    FROM product_changes) t
  WHERE rn = 1)
"""

SILVER_PRODUCT_CHANGES_SQL = f"WITH {GOLD_CTES}, {PRODUCT_CHANGES_CTE} SELECT * FROM p_changes"

APPLY_PRODUCT_CHANGES_SQL = f"""
WITH {GOLD_CTES}, {PRODUCT_CHANGES_CTE},
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM p_changes) t
  WHERE rn = 1)
SELECT * FROM dim_product d WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.product_id = d.product_id)
UNION ALL
SELECT product_id, supplier_id, sku, product_name, category, unit_price, unit_cost, active
FROM last WHERE op IN ('c', 'u')
"""

PRODUCT_HISTORY_SQL = f"""
WITH {GOLD_CTES}, {PRODUCT_CHANGES_CTE},
ev AS (
  SELECT product_id, 0 AS kind, CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS TIMESTAMPTZ) AS changed_at,
         CAST(NULL AS VARCHAR) AS op, supplier_id, sku, product_name, category, unit_price, unit_cost, active
  FROM dim_product
  UNION ALL
  SELECT product_id, 1, change_id, changed_at, op, supplier_id, sku, product_name, category, unit_price,
         unit_cost, active
  FROM p_changes),
ends AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY product_id ORDER BY kind, changed_at, change_id) AS valid_to
  FROM ev)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY kind, changed_at, change_id) AS INTEGER) AS version,
       change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       supplier_id, sku, product_name, category, unit_price, unit_cost, active
FROM ends WHERE kind = 0 OR op IN ('c', 'u')
"""

SALES_AT_PRODUCT_VERSION_SQL = f"""
WITH h AS ({PRODUCT_HISTORY_SQL}), {GOLD_CTES}
SELECT f.order_item_id, f.product_id, f.order_ts, h.version, h.category, h.unit_cost,
       CAST(f.quantity * h.unit_cost AS DECIMAL(23,2)) AS line_cost,
       CAST(f.line_total - CAST(f.quantity * h.unit_cost AS DECIMAL(23,2)) AS DECIMAL(24,2)) AS margin
FROM fact_sales f LEFT JOIN h ON h.product_id = f.product_id AND (h.valid_from IS NULL OR h.valid_from <= f.order_ts)
  AND (h.valid_to IS NULL OR f.order_ts < h.valid_to) AND f.order_ts IS NOT NULL
"""
