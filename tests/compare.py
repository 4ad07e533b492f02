"""Comparing a Spark result with a DuckDB reference result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "customers",
    "suppliers",
    "products",
    "customer_orders",
    "order_items",
    "payments",
    "shipments",
    "web_events",
    "product_changes",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        # Sums of doubles depend on the order of their terms in the last digits.
        if isinstance(v, float) and math.isclose(f, round(f), rel_tol=1e-11):
            f = float(round(f))
        if f == int(f) and abs(f) < 1e15:
            return int(f)
        return f"{f:.10g}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    if ordered:
        assert got == expected
        return
    g, e = Counter(got), Counter(expected)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
