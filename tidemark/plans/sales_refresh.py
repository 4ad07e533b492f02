"""Upkeep of the sales fact and the monthly report from changed orders only."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.facts import build_sales_fact
from tidemark.plans.gold import GOLD_CTES
from tidemark.sources.lake import add_changes, manifest, read_table, read_version

MONTH = ["year", "month"]


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.where("order_ts IS NOT NULL").withColumns({"year": F.year("order_ts"), "month": F.month("order_ts")})


class SalesRefresh:
    """A sales fact at ``fact_path`` and its monthly report at ``report_path``, kept up to date together.

    The fact stores the latest ``updated_at`` it holds, the report the state of
    the fact it was made from. A job that stops between the two writes is
    finished by the next run.
    """

    def __init__(self, spark: SparkSession, fact_path: str, report_path: str):
        self.spark = spark
        self.fact_path = fact_path
        self.report_path = report_path

    def load(self, orders: DataFrame, lines: DataFrame, products: DataFrame, upper: dt.datetime | None = None) -> None:
        """Take the orders changed since the last load, up to ``upper`` if given, and correct the months they touch."""
        self.load_fact(orders, lines, products, upper)
        self.correct_report()

    def load_fact(self, orders: DataFrame, lines: DataFrame, products: DataFrame, upper: dt.datetime | None = None) -> None:
        """Replace the fact's lines of all orders changed since the last load."""
        before = manifest(self.spark, self.fact_path)
        if before is not None:
            orders = orders.where(F.col("updated_at") > F.timestamp_micros(F.lit(before.marks["mark"])))
        if upper is not None:
            orders = orders.where(F.col("updated_at") <= F.lit(upper))
        mark = orders.agg(F.max(F.unix_micros("updated_at"))).first()[0]
        if mark is not None:
            add_changes(build_sales_fact(lines, orders, products), self.fact_path, ["order_id"], marks={"mark": mark})

    def _changed_lines(self, since: int) -> DataFrame | None:
        """Lines that the fact has taken in since its state ``since``."""
        known = manifest(self.spark, self.fact_path, since).versions
        new = [v for v in manifest(self.spark, self.fact_path).versions if v not in known]
        return reduce(DataFrame.unionByName, [read_version(self.spark, self.fact_path, v) for v in new]) if new else None

    def correct_report(self) -> None:
        """Add up again the months in which orders have changed since the report was made."""
        fact, report = manifest(self.spark, self.fact_path), manifest(self.spark, self.report_path)
        if fact is None or report is not None and report.marks["fact"] == fact.number:
            return
        lines = _with_month(read_table(self.spark, self.fact_path))
        if report is not None:
            changed = self._changed_lines(report.marks["fact"])
            old = read_table(self.spark, self.fact_path, report.marks["fact"]).join(changed.select("order_id").distinct(), "order_id", "left_semi")
            # There are only as many months as the calendar has.
            months = _with_month(old.unionByName(changed)).select(*MONTH).distinct()
            lines = lines.join(months, MONTH, "right")
        totals = lines.groupBy(*MONTH).agg(
            F.round(F.sum("line_total"), 2).cast("decimal(34,2)").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.count_distinct("order_id").alias("orders_count"),
        )
        add_changes(totals, self.report_path, MONTH, marks={"fact": fact.number})

    def report(self, state: int | None = None) -> DataFrame:
        """The monthly report, now or in an earlier state; a month whose lines have all moved away isn't in it."""
        return read_table(self.spark, self.report_path, state).where("orders_count > 0")

    def movement(self, since: int = 1) -> DataFrame:
        """The report beside each month's revenue in its state ``since``, with the orders changed from then on."""
        before = self.report(since).select(*MONTH, F.col("total_revenue").alias("revenue_before"))
        moved = self.report().join(before, MONTH, "left")
        changed = self._changed_lines(manifest(self.spark, self.report_path, since).marks["fact"])
        if changed is None:
            return moved.withColumn("changed_orders", F.lit(0).cast("long"))
        orders = _with_month(changed).groupBy(*MONTH).agg(F.count_distinct("order_id").alias("changed_orders"))
        return moved.join(orders, MONTH, "left").fillna(0, ["changed_orders"])


# Reference SQL (DuckDB) over the raw extracts, for a first load up to June 2026.
SALES_MOVEMENT_SQL = f"""
WITH {GOLD_CTES},
f AS (SELECT s.*, o.updated_at > TIMESTAMPTZ '2026-06-01 00:00:00+00' AS later FROM fact_sales s JOIN s_orders o USING (order_id)
      WHERE s.order_ts IS NOT NULL)
SELECT CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month, sum(line_total) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT order_id) AS orders_count,
       sum(line_total) FILTER (NOT later) AS revenue_before, count(DISTINCT order_id) FILTER (later) AS changed_orders
FROM f GROUP BY 1, 2
"""
