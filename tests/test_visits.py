"""What customers did on the site before an order."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.visits import path_to_purchase


def test_visits_are_counted_without_multiplying_rows(spark):
    def at(hour):
        return dt.datetime(2026, 1, 5, hour)

    orders = spark.createDataFrame([(1, 7, at(9)), (2, 7, at(20))], "order_id long, customer_id long, order_ts timestamp")
    items = spark.createDataFrame([(1, 10), (1, 10), (1, 12)], "order_id long, product_id long")
    seen = [("view", 1, 10, "a"), ("view", 2, 10, "b"), ("view", 3, 11, "b"), ("cart", 4, 12, None), ("view", 5, None, "b"), ("purchase", 6, 12, "c")]
    events = spark.createDataFrame([(kind, 7, at(hour), product, session) for kind, hour, product, session in seen],
                                   "event_type string, customer_id long, event_ts timestamp, product_id long, session_id string")
    paths = path_to_purchase(orders, items, events)
    assert {tuple(r)[0]: tuple(r)[3:] for r in paths.collect()} == {1: (5, 2, at(1), 2, 1), 2: (0, 0, None, 0, 0)}
    assert "Expand" not in paths._jdf.queryExecution().optimizedPlan().toString()
