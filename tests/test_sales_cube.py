"""How the sales cube counts customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.plans.sales_cube import sales_cube


def test_customers_are_counted_once_without_a_row_each_in_every_subset(spark):
    day = dt.datetime(2026, 1, 5)
    lines = [(1, 7, 10, day, "EUR"), (1, 7, 11, day, "EUR"), (2, 7, 10, dt.datetime(2026, 2, 1), "USD"), (3, 8, 10, day, "EUR"), (4, None, 10, day, None)]
    facts = spark.createDataFrame([(*line, Decimal("2.50"), 1) for line in lines],
                                  "order_id long, customer_id long, product_id long, order_ts timestamp, currency string, line_total decimal(12,2), quantity int")
    products = spark.createDataFrame([(10, "toys"), (11, "books")], "product_id long, category string")
    customers = spark.createDataFrame([(7, "fr"), (8, None)], "customer_id long, country string")
    cube = sales_cube(facts, products, customers)
    got = {(r.grouped_by, r.month, r.currency, r.category, r.country): (r.units, r.orders, r.customers) for r in cube.collect()}
    january = dt.date(2026, 1, 1)
    assert got["", None, None, None, None] == (5, 4, 2)
    assert got["month", january, None, None, None] == (4, 3, 2)
    assert got["category", None, None, "TOYS", None] == (4, 4, 2)
    assert got["country", None, None, None, None] == (2, 2, 1)
    assert got["month,country", january, None, None, "FR"] == (2, 1, 1)
    assert got["month,currency,category,country", january, None, "TOYS", None] == (1, 1, 0)
    expand = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expand and not any("customer_id" in line for line in expand)
