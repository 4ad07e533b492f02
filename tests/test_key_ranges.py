"""Key-range reads cover every row exactly once, whatever the bounds."""

from __future__ import annotations

import random

from tidemark.plans.silver import Silver
from tidemark.plans.sources import Sources
from tidemark.sources.database import DatabaseTable, key_range_predicates, read_database_table


def test_predicates_partition_every_value(spark):
    rng = random.Random(5)
    values = [None] + list(range(-20, 140))
    df = spark.createDataFrame([(v,) for v in values], "id long")
    for _ in range(8):
        lo, hi = sorted(rng.sample(range(-10, 130), 2))
        n = rng.randint(1, 12)
        preds = key_range_predicates("id", lo, hi, n)
        hits = sum(df.where(p).count() for p in preds)
        assert hits == len(values), (lo, hi, n)


def test_extract_read_in_ranges_equals_full_read(spark, small_dir):
    source = DatabaseTable("customer_orders", path=f"{small_dir}/customer_orders.parquet")
    full = read_database_table(spark, source)
    for n, lo, hi in ((8, None, None), (3, 50_000_100, 50_000_200), (12, 0, 10)):
        parts = read_database_table(spark, source, "order_id", n, lo, hi, split_extract=True)
        assert parts.rdd.getNumPartitions() >= min(n, 2)
        assert sorted(parts.collect()) == sorted(full.collect())


class StandInReader:
    """Takes the place of a session and its reader, and notes each JDBC read instead of making it."""

    def __init__(self, bounds):
        self.read = self
        self.bounds = bounds
        self.calls = []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append((url, table, predicates, properties))
        return self

    def first(self):
        return self.bounds


# A made-up address and login.
SHOP = {"url": "jdbc:postgresql://db.example/shop", "properties": {"user": "reader", "password": "made-up"}}
LOGIN = {"fetchsize": "10000", **SHOP["properties"]}


def test_a_whole_table_is_one_read():
    reader = StandInReader(None)
    read_database_table(reader, DatabaseTable("public.customers", **SHOP))
    assert reader.calls == [(SHOP["url"], "public.customers", None, LOGIN)]


def test_order_lines_are_read_in_ranges_between_their_own_bounds():
    reader = StandInReader((1, 1200))
    sources = Sources({"order_items": DatabaseTable("public.order_items", fetch_size=500, **SHOP)})
    Silver(reader, sources, split_reads=True).raw("order_items")
    bounds, rows = reader.calls
    assert "MIN(order_item_id)" in bounds[1] and "FROM public.order_items" in bounds[1]
    assert rows[:2] == (SHOP["url"], "public.order_items") and rows[3] == LOGIN | {"fetchsize": "500"}
    assert rows[2] == key_range_predicates("order_item_id", 1, 1200, 12) and len(rows[2]) == 12


def test_given_bounds_are_not_looked_up_and_an_empty_table_is_one_read():
    reader = StandInReader((None, None))
    source = DatabaseTable("public.orders", **SHOP)
    read_database_table(reader, source, "order_id", 8, 1, 5_000_000)
    assert [c[2] for c in reader.calls] == [key_range_predicates("order_id", 1, 5_000_000, 8)]
    read_database_table(reader, source, "order_id", 8)
    assert [c[2] for c in reader.calls[1:]] == [None, None]
