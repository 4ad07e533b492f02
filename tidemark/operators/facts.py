"""Fact-building operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import date_key


def with_date_key(df: DataFrame, ts: str, name: str = "date_key") -> DataFrame:
    """Append the integer yyyymmdd key of ``ts``'s UTC date; NULL gives NULL."""
    return df.withColumn(name, date_key(ts))


def line_total(quantity: str = "quantity", price: str = "unit_price"):
    """quantity * price as an exact decimal; NULL when either is NULL.

    An INT quantity times a DECIMAL(12,2) price is DECIMAL(23,2).
    """
    return (F.col(quantity) * F.col(price)).cast("decimal(23,2)")


def build_sales_fact(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line whose order exists, with order and product attributes.

    ``lines`` inner-joins ``orders`` on order_id (lines without an order drop
    out); the product lookup is a left join on product_id against a frame
    with one row per product, so a product listed twice never multiplies
    lines. The product side holds two columns; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    o = orders.select(
        "order_id",
        "customer_id",
        "order_ts",
        F.col("status").alias("order_status"),
        "currency",
    )
    # Grouping tells Spark that products are unique, so a plan that needs no supplier skips the lookup.
    p = products.groupBy("product_id").agg(F.max("supplier_id").alias("supplier_id"))
    joined = lines.join(o, "order_id", "inner").join(p, "product_id", "left")
    return joined.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "supplier_id",
        date_key("order_ts").alias("date_key"),
        "order_ts",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
        "order_status",
        "currency",
    )
