"""Upkeep of the whole warehouse from newly arrived source rows only."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import Order, asc
from tidemark.operators.dates import build_date_dimension
from tidemark.operators.facts import build_sales_fact, with_date_key
from tidemark.plans.gold import BUILD_GOLD_SQL, CUSTOMER_ORDER, DIMENSION_KEYS, GOLD_CTES, GOLD_TABLES, activity_dates, dim_customer, dim_product, dim_supplier
from tidemark.plans.jobs import run_concurrently
from tidemark.plans.silver import Silver, sql_timestamp
from tidemark.plans.specs import ALL_SPECS, FILE_SPECS
from tidemark.sources.lake import Lake, Manifest, add_changes, append_rows, manifest, read_table, read_version

# The time at which a row of each dataset arrives.
ARRIVAL = {"customers": "updated_at", "orders": "updated_at", "payments": "payment_ts", "shipments": "shipped_ts", "web_events": "event_ts"}
FACT_TIMES = {"fact_payments": ("payments", "payment_ts"), "fact_shipments": ("shipments", "shipped_ts"), "fact_events": ("web_events", "event_ts")}


class ArrivedSilver(Silver):
    """The part of a Silver that arrives up to the time ``limit``, or with ``later`` the rest.

    Rows without a readable time, suppliers and products come first. Order
    lines come with their order, and first if they have none.
    """

    def __init__(self, whole: Silver, limit: dt.datetime, later: bool = False):
        super().__init__(whole.spark, whole.sources, whole.split_reads)
        self.limit = limit
        self.later = later

    def cleaned(self, name: str) -> DataFrame:
        rows = super().cleaned(name)
        if name == "order_items":
            late_orders = super().cleaned("orders").where(F.col(ARRIVAL["orders"]) > F.lit(self.limit)).select("order_id")
            return rows.join(late_orders, "order_id", "left_semi" if self.later else "left_anti").select(*rows.columns)
        late = F.coalesce(F.col(ARRIVAL[name]) > F.lit(self.limit), F.lit(False)) if name in ARRIVAL else F.lit(False)
        return rows.where(late if self.later else ~late)


class StoredSilver(Silver):
    """A batch with the Silver tables in ``stored`` read back from the lake instead of cleaned again from the sources."""

    def __init__(self, batch: Silver, stored: dict[str, DataFrame]):
        super().__init__(batch.spark, batch.sources, batch.split_reads)
        self.batch = batch
        self.stored = stored

    def table(self, name: str) -> DataFrame:
        return self.stored[name] if name in self.stored else self.batch.table(name)


def _whole_order(df: DataFrame, key: str) -> list[Order]:
    return [asc(c) for c in df.columns if c != key]


class WarehouseIncrements:
    """A lake whose Silver, rejected and Gold tables grow by numbered batches of source rows.

    After each batch all tables read as after one full load of all rows given
    so far. Every table stores the number of its last batch in the same commit
    as the rows, so a batch that stopped part way is finished by giving it
    again, and one that is complete changes nothing.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    def _once(self, zone: str, name: str, number: int, write: Callable[[str, dict], Manifest]) -> Callable[[], Manifest | None]:
        """A task that writes one table unless it already holds batch ``number``, and returns the new manifest if it does."""

        def task() -> Manifest | None:
            path = self.lake.path(zone, name)
            before = manifest(self.spark, path)
            if before is None or before.marks["batch"] < number:
                return write(path, {"batch": number})
            return None

        return task

    def load(self, batch: Silver, number: int) -> None:
        """Take in the rows of ``batch``; batches are numbered upwards from 1."""
        self._load_gold(self._load_silver(batch, number), number)

    def _load_silver(self, batch: Silver, number: int) -> Silver:
        """Write the Silver and rejected rows of ``batch``; returns it with the Silver rows as just stored.

        Tables that held the batch before may have been folded since, so
        their rows still come from the sources.
        """
        tasks = {}
        for zone, specs, rows in (("silver", ALL_SPECS, batch.table), ("rejected", FILE_SPECS, batch.rejected)):
            for spec in specs:
                tasks[f"{zone}.{spec.name}"] = self._once(zone, spec.name, number, lambda path, marks, df=rows(spec.name): append_rows(df, path, marks))
        written = run_concurrently(tasks)
        return StoredSilver(batch, {
            spec.name: read_version(self.spark, self.lake.path("silver", spec.name), new.versions[-1])
            for spec in ALL_SPECS if (new := written[f"silver.{spec.name}"]) is not None
        })

    def _load_gold(self, batch: Silver, number: int) -> None:
        products, suppliers = dim_product(batch.products), dim_supplier(batch.suppliers)
        merged = {
            "dim_customer": (dim_customer(batch.customers), CUSTOMER_ORDER),
            "dim_supplier": (suppliers, _whole_order(suppliers, "supplier_id")),
            "dim_product": (products, _whole_order(products, "product_id")),
            "dim_date": (build_date_dimension(activity_dates(batch)), None),
        }
        tasks = {
            name: self._once("gold", name, number, lambda path, marks, df=df, key=DIMENSION_KEYS[name], order=order: add_changes(df, path, [key], order, marks))
            for name, (df, order) in merged.items()
        }
        for name, (source, time) in FACT_TIMES.items():
            tasks[name] = self._once("gold", name, number, lambda path, marks, df=with_date_key(batch.table(source), time): append_rows(df, path, marks))
        run_concurrently(tasks)
        # Sales lines take their supplier from the product dimension as it is now.
        self._once("gold", "fact_sales", number, lambda path, marks: add_changes(self._touched_sales(batch, path), path, ["order_id"], marks=marks))()

    def _touched_sales(self, batch: Silver, path: str) -> DataFrame:
        """All sales lines of the orders that the batch touches by an order, a line or a product."""
        lines, orders = (self.lake.read(self.spark, "silver", name) for name in ("order_items", "orders"))
        if manifest(self.spark, path) is not None:
            touched = [batch.orders.select("order_id"), batch.order_items.select("order_id")]
            if not batch.products.isEmpty():
                touched.append(lines.join(batch.products, "product_id", "left_semi").select("order_id"))
            ids = reduce(DataFrame.union, touched).distinct()
            lines, orders = lines.join(ids, "order_id", "left_semi"), orders.join(ids, "order_id", "left_semi")
        return build_sales_fact(lines, orders, self.lake.read(self.spark, "gold", "dim_product"))

    def states(self) -> dict[str, int]:
        """The present state of each Gold table, for ``growth``."""
        return {name: manifest(self.spark, self.lake.path("gold", name)).number for name in GOLD_TABLES}

    def growth(self, since: dict[str, int]) -> DataFrame:
        """Per Gold table its rows in the state ``since`` and now, and the dimension keys in both whose values differ."""
        parts = []
        for name in GOLD_TABLES:
            path = self.lake.path("gold", name)
            before, after = read_table(self.spark, path, since[name]), read_table(self.spark, path)
            counts = ["rows_before", "rows_after", "changed_rows"]
            marked = [before.select(F.lit(counts[0]).alias("counted")), after.select(F.lit(counts[1]).alias("counted"))]
            if name in DIMENSION_KEYS:
                key = DIMENSION_KEYS[name]
                old, new = (df.select(key, F.struct(*df.columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
                marked.append(old.join(new, key).where(~F.col("old").eqNullSafe(F.col("new"))).select(F.lit(counts[2]).alias("counted")))
            parts.append(reduce(DataFrame.union, marked).agg(F.lit(name).alias("table_name"), *[F.count_if(F.col("counted") == c).alias(c) for c in counts]))
        return reduce(DataFrame.union, parts)


# Reference SQL (DuckDB) over the raw extracts, for a first batch up to June 2026.

_LIMIT = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_FIRST_ROWS = ",\n".join(
    [f"{table} AS (SELECT * FROM main.{table} WHERE coalesce({time} <= {_LIMIT}, true))" for table, time in (
        ("customers", "updated_at"), ("customer_orders", "updated_at"), ("payments", sql_timestamp("payment_ts")),
        ("shipments", sql_timestamp("shipped_ts")), ("web_events", sql_timestamp("event_ts")))]
    + [f"order_items AS (SELECT * FROM main.order_items WHERE order_id NOT IN (SELECT order_id FROM main.customer_orders WHERE updated_at > {_LIMIT}))"])

WAREHOUSE_GROWTH_SQL = f"""
SELECT a.table_name, b.rows AS rows_before, a.rows AS rows_after, CASE WHEN a.table_name = 'dim_customer' THEN (
  SELECT count(*) FROM (WITH {_FIRST_ROWS}, {GOLD_CTES} SELECT customer_id, d AS old FROM dim_customer d) o
  JOIN (WITH {GOLD_CTES} SELECT customer_id, d AS new FROM dim_customer d) n USING (customer_id)
  WHERE old IS DISTINCT FROM new) ELSE 0 END AS changed_rows
FROM ({BUILD_GOLD_SQL}) a JOIN ({BUILD_GOLD_SQL.replace("WITH ", f"WITH {_FIRST_ROWS}, ", 1)}) b USING (table_name)
"""
