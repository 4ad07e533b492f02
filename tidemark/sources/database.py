"""Database extraction, serial or split into key ranges read in parallel.

A large table is read as ``n`` ranges of an integer key. The ranges only split
the work: the first is open below and the last open above, and NULL keys go
with the first, so every row is read exactly once whatever the bounds. Without
bounds they come from the table's minimum and maximum key.

The predicates drive a JDBC table as one query and one task per range,
through ``DataFrameReader.jdbc(predicates=...)``. A table already extracted
to Parquet needs no ranges: Spark splits a file scan into tasks by size. On
request (``split_extract``) an extract is still read as one filtered scan per
range; each filter reaches the Parquet reader, which skips row groups outside
the range, so an extract written in key order is read about once in total.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DatabaseTable:
    """A source table: either a JDBC connection and table name, or an extract path.

    ``url`` and ``properties`` (user, password, driver, fetchsize) are supplied
    by the caller; none is stored in code. ``path`` names a Parquet extract of
    the table instead.
    """

    table: str
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    fetch_size: int = 10_000


def key_range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``n`` ranges that cover every value.

    The stride is (upper - lower) / n. The first range also takes values below
    ``lower`` and NULL keys, the last everything from its start upward, so the
    union of the ranges is the whole table and the ranges are disjoint.
    """
    if n < 1:
        raise ValueError("need at least one range")
    q = f'"{column}"' if not column.isidentifier() else column
    if n == 1 or upper <= lower:
        return ["1 = 1"]
    stride = max((upper - lower) // n, 1)
    cuts = [lower + stride * i for i in range(1, n)]
    cuts = sorted(set(c for c in cuts if c <= upper))
    preds = [f"{q} < {cuts[0]} OR {q} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{q} >= {a} AND {q} < {b}")
    preds.append(f"{q} >= {cuts[-1]}")
    return preds


def _key_bounds_jdbc(spark: SparkSession, source: DatabaseTable, column: str) -> tuple[int, int] | None:
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source.table}) b"
    row = spark.read.jdbc(source.url, bounds_query, properties=source.properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def _key_bounds_frame(df: DataFrame, column: str) -> tuple[int, int] | None:
    # Parquet keeps min and max per row group; this is one small aggregate.
    row = df.agg(F.min(column), F.max(column)).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_database_table(
    spark: SparkSession,
    source: DatabaseTable,
    partition_column: str | None = None,
    num_partitions: int = 1,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    split_extract: bool = False,
) -> DataFrame:
    """Read a whole source table, split into key ranges when asked.

    Returns the rows with the source's own schema. With ``partition_column``
    and ``num_partitions`` > 1 a JDBC read is split into ranges of that key;
    missing bounds are taken from the table. A Parquet extract is read in one
    scan unless ``split_extract`` asks for the ranges too.
    """
    if source.url is not None:
        props = {"fetchsize": str(source.fetch_size), **source.properties}
        if not partition_column or num_partitions <= 1:
            return spark.read.jdbc(source.url, source.table, properties=props)
        if lower_bound is None or upper_bound is None:
            found = _key_bounds_jdbc(spark, source, partition_column)
            if found is None:
                return spark.read.jdbc(source.url, source.table, properties=props)
            lower_bound = found[0] if lower_bound is None else lower_bound
            upper_bound = found[1] if upper_bound is None else upper_bound
        preds = key_range_predicates(partition_column, lower_bound, upper_bound, num_partitions)
        return spark.read.jdbc(source.url, source.table, predicates=preds, properties=props)

    if source.path is None:
        raise ValueError(f"{source.table}: give a JDBC url or an extract path")
    full = spark.read.parquet(source.path)
    if not partition_column or num_partitions <= 1 or not split_extract:
        return full
    if lower_bound is None or upper_bound is None:
        found = _key_bounds_frame(full, partition_column)
        if found is None:
            return full
        lower_bound = found[0] if lower_bound is None else lower_bound
        upper_bound = found[1] if upper_bound is None else upper_bound
    preds = key_range_predicates(partition_column, lower_bound, upper_bound, num_partitions)
    parts = [spark.read.parquet(source.path).where(p) for p in preds]
    return reduce(DataFrame.unionByName, parts)
