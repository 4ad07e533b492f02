"""Deduplication that keeps one whole row per key, chosen by a total ordering.

The row is the first of its key under the ordering (``row_number() = 1``).
Spark plans this filter as a group limit applied twice: once inside each map
task before the shuffle, so every task sends at most one row per key, and
once after it. A key holding a third of the table therefore costs no more
shuffle than any other key, and NULL keys form one group like any other
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import Order, asc, sort_columns


def deduplicate(df: DataFrame, keys: list[str], order: list[Order] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the first row under ``order``.

    Without ``order`` the remaining columns are compared ascending, NULLs
    last, which makes the choice deterministic. Exact repeated rows collapse
    to one. Column order and types are kept.
    """
    others = [c for c in df.columns if c not in keys]
    if order is None:
        order = [asc(c) for c in others]
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
