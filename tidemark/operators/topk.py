"""Top-k reports: a global ordering cut to its first rows, numbered from 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``, with a 1-based ``rank`` column.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of at most n rows per partition, so no full sort is shuffled. The
    numbering window then sees only those n rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
