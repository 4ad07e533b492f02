"""Second looks at a finished load: rejected rows that can be saved, and an account of every source row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import deduplicate
from tidemark.plans.gold import DIMENSION_KEYS, GOLD_CTES
from tidemark.plans.silver import Silver
from tidemark.plans.specs import SPECS
from tidemark.sources.lake import Lake

RECOVERABLE = {"payments": "payment_id", "shipments": "shipment_id"}
# The Silver table that each Gold table with a source of its own is made from.
GOLD_SOURCES = {
    "dim_customer": "customers", "dim_supplier": "suppliers", "dim_product": "products", "fact_sales": "order_items",
    "fact_payments": "payments", "fact_shipments": "shipments", "fact_events": "web_events",
}


def recover_rejected_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Give rejected payments and shipments that lack only their customer the customer of their order.

    Reads the tables of the ingestion and leaves them as they are. Writes
    'corrected_payments' and 'corrected_shipments' to Silver, with the
    recovered rows added, and the rows that stay rejected, with their reasons,
    under the same names to the rejected zone. Every run replaces them, so a
    repeated run recovers no row twice. Returns the recovered rows.
    """
    orders = deduplicate(lake.read(spark, "silver", "orders").select("order_id", F.col("customer_id").alias("order_customer")), ["order_id"])
    recovered = []
    for name, key in RECOVERABLE.items():
        valid, rejected = lake.read(spark, "silver", name), lake.read(spark, "rejected", name)
        owned = rejected.join(orders, "order_id", "left")
        saved = (F.col("reject_reasons") == F.array(F.lit("customer_id"))) & F.col("order_customer").isNotNull()
        found = owned.where(saved).withColumn("customer_id", F.col("order_customer"))
        lake.write(valid.unionByName(found.select(*valid.columns)), "silver", f"corrected_{name}")
        lake.write(owned.where(~saved).select(*rejected.columns), "rejected", f"corrected_{name}")
        before = valid.count() + rejected.count()
        after = lake.read(spark, "silver", f"corrected_{name}").count() + lake.read(spark, "rejected", f"corrected_{name}").count()
        if before != after:
            raise RuntimeError(f"{name}: {before} rows before and {after} after the recovery")
        recovered.append(found.select(F.lit(name).alias("dataset"), F.col(key).alias("record_id"), "order_id", "customer_id"))
    return reduce(DataFrame.union, recovered)


def warehouse_load_audit(spark: SparkSession, silver: Silver, lake: Lake, database: str) -> DataFrame:
    """Account for every source row of the published Gold tables; ``balanced`` is false where one was lost or doubled.

    Source rows are counted in the raw sources, rejected rows in the rejected
    zone, merged rows (further rows of a dimension's key) and lines without an
    order in Silver, and Gold rows in the tables registered in ``database``.
    """

    def count(df: DataFrame, what: str) -> DataFrame:
        return df.agg(F.count("*").alias("n")).withColumn("what", F.lit(what))

    parts = []
    for table, source in GOLD_SOURCES.items():
        counts = [count(silver.raw(source), "source_rows"), count(spark.table(f"{database}.{table}"), "gold_rows")]
        if SPECS[source].validated:
            counts.append(count(lake.read(spark, "rejected", source), "rejected_rows"))
        rows = lake.read(spark, "silver", source)
        if table in DIMENSION_KEYS:
            per_key = rows.groupBy(DIMENSION_KEYS[table]).agg(F.count("*").alias("held"))
            counts.append(per_key.agg(F.sum(F.col("held") - 1).alias("n")).withColumn("what", F.lit("merged_rows")))
        if table == "fact_sales":
            counts.append(count(rows.join(lake.read(spark, "silver", "orders"), "order_id", "left_anti"), "unmatched_rows"))
        parts += [c.withColumn("gold_table", F.lit(table)) for c in counts]
    columns = ("source_rows", "rejected_rows", "merged_rows", "unmatched_rows", "gold_rows")
    found = reduce(DataFrame.unionByName, parts).groupBy("gold_table").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == c, F.col("n"))), F.lit(0)).alias(c) for c in columns])
    return found.withColumn("balanced", F.col("source_rows") == sum((F.col(c) for c in columns[1:]), F.lit(0)))


# Reference SQL (DuckDB) over the raw extracts.

RECOVERED_ROWS_SQL = f"""
WITH {GOLD_CTES}
SELECT 'payments' AS dataset, payment_id AS record_id, order_id, o.customer_id FROM r_payments r JOIN s_orders o USING (order_id)
WHERE reject_reasons = ['customer_id']
UNION ALL
SELECT 'shipments', shipment_id, order_id, o.customer_id FROM r_shipments r JOIN s_orders o USING (order_id)
WHERE reject_reasons = ['customer_id']
"""

WAREHOUSE_LOAD_AUDIT_SQL = f"""
WITH {GOLD_CTES}
SELECT *, true AS balanced FROM (
  SELECT 'dim_customer' AS gold_table, (SELECT count(*) FROM customers) AS source_rows, 0 AS rejected_rows,
         (SELECT count(*) - count(DISTINCT customer_id) FROM customers) AS merged_rows, 0 AS unmatched_rows,
         (SELECT count(*) FROM dim_customer) AS gold_rows
  UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM suppliers), 0, (SELECT count(*) - count(DISTINCT supplier_id) FROM suppliers), 0,
         (SELECT count(*) FROM dim_supplier)
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products), 0, (SELECT count(*) - count(DISTINCT product_id) FROM products), 0,
         (SELECT count(*) FROM dim_product)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM order_items), 0, 0,
         (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = i.order_id)),
         (SELECT count(*) FROM fact_sales)
  UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM r_payments), 0, 0, (SELECT count(*) FROM s_payments)
  UNION ALL SELECT 'fact_shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM r_shipments), 0, 0, (SELECT count(*) FROM s_shipments)
  UNION ALL SELECT 'fact_events', (SELECT count(*) FROM web_events), (SELECT count(*) FROM r_web_events), 0, 0, (SELECT count(*) FROM s_web_events)
) t
"""
