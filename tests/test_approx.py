"""Approximate reports stay within their stated error on every row."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tidemark.plans import behaviour, from_sources, sales
from tidemark.plans.gold import Gold


def test_monthly_sales_approx_within_five_percent(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        exact = {(r.year, r.month): r for r in from_sources.monthly_sales(spark, folder).collect()}
        approx = {(r.year, r.month): r for r in from_sources.monthly_sales_approx(spark, folder).collect()}
        assert exact.keys() == approx.keys()
        for k, e in exact.items():
            a = approx[k]
            assert (a.total_revenue, a.units_sold) == (e.total_revenue, e.units_sold)
            assert abs(a.orders_count - e.orders_count) <= 0.05 * e.orders_count


def test_daily_visitors_within_five_percent(spark, small_dir):
    g = Gold.at(spark, small_dir)
    exact = {
        r.date: r.n
        for r in g.silver.web_events.groupBy(F.to_date("event_ts").alias("date"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    for r in behaviour.approx_daily_unique_visitors(g.silver.web_events).collect():
        assert abs(r.visitors - exact[r.date]) <= 0.05 * exact[r.date]


def test_order_value_quantiles_rank_error(spark, small_dir):
    g = Gold.at(spark, small_dir)
    lines = g.fact_sales.where(F.col("date_key").isNotNull() & F.col("line_total").isNotNull())
    orders = lines.groupBy("order_id").agg(
        F.min("order_ts").alias("ts"), F.sum("line_total").cast("double").alias("v")
    )
    values = {}
    for r in orders.select(F.year("ts").alias("y"), F.month("ts").alias("m"), "v").collect():
        values.setdefault((r.y, r.m), []).append(r.v)
    for r in sales.order_value_quantiles(g.fact_sales).collect():
        vs = sorted(values[(r.year, r.month)])
        n = len(vs)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got)
            assert got in vs
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
