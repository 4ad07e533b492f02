"""Exact top-k co-occurring pairs without enumerating every pair of every basket.

A pair is found together in at most as many baskets as its rarer item. A first
count among the most frequent items gives the k-th best pair there, and with it
a bound: an item in fewer baskets than that pair can't be part of the answer.
The second count covers every item that reaches the bound, so it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _count_pairs(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets per pair of ``items`` (a < b)."""
    restricted = lines.join(items.select("item"), "item")
    a = restricted.select("basket", F.col("item").alias("product_a"))
    b = restricted.select("basket", F.col("item").alias("product_b"))
    return (
        a.join(b, "basket")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def top_pairs(baskets: DataFrame, basket: str, item: str, k: int = 20, first_candidates: int = 512) -> DataFrame:
    """The ``k`` item pairs (a < b) found together in the most baskets.

    Returns rank (1..k), product_a, product_b, orders, ordered by orders
    descending, then a, then b. ``baskets`` holds one row per basket line;
    repeated items of a basket count once. NULL baskets and items are ignored.
    With fewer than ``k`` pairs among the first candidates, every item is counted.
    """
    # Both counts read the distinct (basket, item) pairs; the checkpoint spares
    # recomputing the input's plan.
    lines = (
        baskets.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .select(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .distinct()
        .checkpoint()
    )
    freq = lines.groupBy("item").agg(F.count(F.lit(1)).alias("freq")).checkpoint()
    head = freq.orderBy(F.desc("freq"), F.asc("item")).limit(first_candidates)
    order = [F.desc("orders"), F.asc("product_a"), F.asc("product_b")]
    first = _count_pairs(lines, head).orderBy(*order).limit(k).collect()
    bound = first[-1]["orders"] if len(first) == k else 1
    top = _count_pairs(lines, freq.where(F.col("freq") >= bound)).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_a", "product_b", "orders"
    )
