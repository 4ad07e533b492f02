"""Sales reports over the sales fact and the dimensions.

Every report adds all order statuses and all currencies together unless it
says otherwise: revenue is the sum of line totals at the price charged on the
line, with no currency conversion. Distinct order counts are exact unless the
report is explicitly approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import code
from tidemark.operators.topk import top_n
from tidemark.plans.gold import GOLD_CTES

REVENUE = "decimal(33,2)"


def _revenue(c: str = "line_total"):
    return F.sum(c).cast(REVENUE)


def fact_sales_rows(fact_sales: DataFrame) -> DataFrame:
    """One row: the number of sales fact rows."""
    return fact_sales.agg(F.count(F.lit(1)).alias("fact_sales_rows"))


def _calendar_join(fact_sales: DataFrame, dim_date: DataFrame, *attrs: str) -> DataFrame:
    """Fact lines joined to their date; lines without a date key drop out.

    The dimension has one row per calendar date, so Spark broadcasts it once
    its measured size is known to be small and shuffles otherwise.
    """
    dates = dim_date.select("date_key", *attrs)
    return fact_sales.where(F.col("date_key").isNotNull()).join(dates, "date_key", "inner")


def monthly_sales(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue (rounded half up to cents), units and distinct orders per year and month."""
    joined = _calendar_join(fact_sales, dim_date, "year", "month")
    return (
        joined.groupBy("year", "month")
        .agg(
            F.round(F.sum("line_total"), 2).cast("decimal(34,2)").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.count_distinct("order_id").alias("orders_count"),
        )
        .orderBy("year", "month")
    )


def monthly_sales_approx(fact_sales: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``monthly_sales`` with a HyperLogLog++ distinct order count.

    Revenue and units stay exact. The sketch merges per partition, so the
    distinct count needs one shuffle of small sketches instead of a shuffle
    on (month, order_id). With ``rsd`` 0.01 the typical error is about 1%.
    """
    joined = _calendar_join(fact_sales, dim_date, "year", "month")
    return (
        joined.groupBy("year", "month")
        .agg(
            F.round(F.sum("line_total"), 2).cast("decimal(34,2)").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.approx_count_distinct("order_id", rsd).alias("orders_count"),
        )
        .orderBy("year", "month")
    )


def quarterly_sales(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue (rounded half up), units and distinct orders per year and quarter."""
    joined = _calendar_join(fact_sales, dim_date, "year", "quarter")
    return (
        joined.groupBy("year", "quarter")
        .agg(
            F.round(F.sum("line_total"), 2).cast("decimal(34,2)").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.count_distinct("order_id").alias("orders_count"),
        )
        .orderBy("year", "quarter")
    )


def sales_by_weekday(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, distinct orders and active days per day of week (1 Sunday .. 7 Saturday)."""
    joined = _calendar_join(fact_sales, dim_date, "date", "day_of_week", "is_weekend")
    return (
        joined.groupBy("day_of_week", "is_weekend")
        .agg(
            _revenue().alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("date").alias("days"),
        )
        .select("day_of_week", "is_weekend", "revenue", "orders", "days")
        .orderBy("day_of_week")
    )


def daily_sales(fact_sales: DataFrame) -> DataFrame:
    """Revenue, units, distinct orders and lines per date key."""
    return (
        fact_sales.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(
            _revenue().alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_sales_by_currency(fact_sales: DataFrame) -> DataFrame:
    """Revenue and distinct orders per month and currency, never converted or mixed."""
    return (
        fact_sales.where(F.col("date_key").isNotNull())
        .groupBy(
            F.year("order_ts").alias("year"),
            F.month("order_ts").alias("month"),
            code("currency").alias("currency"),
        )
        .agg(_revenue().alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def _with_product(fact_sales: DataFrame, dim_product: DataFrame, *attrs: str) -> DataFrame:
    """Fact lines with product attributes; unknown products get NULLs."""
    return fact_sales.join(dim_product.select("product_id", *attrs), "product_id", "left")


def revenue_by_category(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, units, distinct orders and distinct products per category (case kept)."""
    return (
        _with_product(fact_sales, dim_product, "category")
        .groupBy("category")
        .agg(
            _revenue().alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def returns_by_category(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units sold and units in returned orders per category, and their ratio.

    Lines are summed per product first, so the join to the product dimension
    sees one row per product however many lines a best-selling product has.
    """
    returned = F.col("order_status") == "RETURNED"
    per_product = fact_sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.when(returned, F.col("quantity"))).alias("returned_units"),
    )
    agg = (
        _with_product(per_product, dim_product, "category")
        .groupBy("category")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum("returned_units"), F.lit(0)).cast("bigint").alias("returned_units"),
        )
    )
    rate = F.when(F.col("units") != 0, F.col("returned_units") / F.col("units"))
    return agg.withColumn(
        "returned_units", F.when(F.col("units").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("returned_units"))
    ).withColumn("return_rate", rate.cast("double"))


def supplier_margin(fact_sales: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Revenue, cost at product unit cost, and gross margin per supplier of the fact.

    A product's unit cost is one value, so the cost of its lines is that cost
    times their summed quantity: lines are summed per product first and the
    product dimension is joined to one row per product, exactly.
    """
    priced = F.col("line_total").isNotNull()
    per_product = fact_sales.groupBy("product_id", "supplier_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(priced, F.col("quantity"))).alias("priced_units"),
    )
    lines = _with_product(per_product, dim_product, "unit_cost")
    has_cost = F.col("unit_cost").isNotNull()
    cost = (F.col("units") * F.col("unit_cost")).cast("decimal(33,2)")
    priced_cost = (F.col("priced_units") * F.col("unit_cost")).cast("decimal(33,2)")
    agg = lines.groupBy("supplier_id").agg(
        _revenue("revenue").alias("revenue"),
        F.sum(F.when(has_cost, cost)).cast(REVENUE).alias("cost"),
        F.sum(F.when(has_cost & F.col("revenue").isNotNull(), F.col("revenue") - priced_cost))
        .cast("decimal(34,2)")
        .alias("margin"),
    )
    names = dim_supplier.select("supplier_id", "supplier_name")
    return agg.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "revenue", "cost", "margin"
    )


def revenue_by_country(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, distinct orders and buying customers per customer country (case kept).

    Lines are first reduced to one row per customer (each order belongs to
    one customer, so distinct orders add up across customers). The join to
    the dimension then matches one row per customer, however many lines a
    large customer has.
    """
    per_customer = fact_sales.groupBy("customer_id").agg(
        F.sum("line_total").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    return (
        per_customer.join(dim_customer.select("customer_id", "country"), "customer_id", "left")
        .groupBy("country")
        .agg(
            _revenue("revenue").alias("revenue"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.count("customer_id").alias("customers"),
        )
    )


def top_products_by_revenue(fact_sales: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ties to the smaller product_id."""
    per_product = (
        fact_sales.groupBy("product_id")
        .agg(_revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
        .where(F.col("revenue").isNotNull())
    )
    top = top_n(per_product, n, [F.desc("revenue"), F.asc("product_id")])
    names = dim_product.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "revenue", "units"
    )


def top_customers_by_revenue(fact_sales: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue and their share of all revenue."""
    per_customer = (
        fact_sales.groupBy("customer_id")
        .agg(_revenue().alias("revenue"), F.count_distinct("order_id").alias("orders"))
        .where(F.col("revenue").isNotNull())
    )
    # The grand total is a scalar subquery: Spark computes it once and uses the value.
    total = fact_sales.agg(F.sum("line_total").cast("double")).scalar()
    top = top_n(per_customer, n, [F.desc("revenue"), F.asc("customer_id")])
    names = dim_customer.select("customer_id", "full_name")
    return top.join(names, "customer_id", "left").select(
        "rank",
        "customer_id",
        "full_name",
        "revenue",
        "orders",
        F.try_divide(F.col("revenue").cast("double"), total).alias("share"),
    )


def customer_order_summary(fact_sales: DataFrame) -> DataFrame:
    """Lifetime orders, revenue, first and last order time and mean order value per customer.

    Lines are first reduced to one row per (customer, order); each order
    belongs to one customer, so the per-customer figures are plain sums and
    counts over those rows, with no distinct aggregate that would expand the
    lines.
    """
    per_order = fact_sales.groupBy("customer_id", "order_id").agg(
        F.sum("line_total").alias("order_total"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        _revenue("order_total").alias("revenue"),
        F.min("first_ts").alias("first_order_ts"),
        F.max("last_ts").alias("last_order_ts"),
        F.try_divide(F.sum("order_total").cast("double"), F.count("order_total")).alias("avg_order_value"),
    )


def inactive_product_sales(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, units, revenue and last order time of products flagged inactive.

    Lines are summed per product before the semi join with the inactive
    products, so the join matches one row per product.
    """
    inactive = dim_product.where(~F.col("active")).select("product_id")
    per_product = fact_sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _revenue().alias("revenue"),
        F.max("order_ts").alias("last_order_ts"),
    )
    return per_product.join(inactive, "product_id", "left_semi")


def basket_size_distribution(fact_sales: DataFrame) -> DataFrame:
    """Orders per number of lines, with the mean units of those orders."""
    per_order = fact_sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    return per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("units").cast("double").alias("avg_units")
    )


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders per year, month and status; NULL times and NULL statuses are their own groups."""
    return orders.groupBy(
        F.year("order_ts").alias("year"), F.month("order_ts").alias("month"), "status"
    ).agg(F.count(F.lit(1)).alias("orders"))


def monthly_active_buyers(fact_sales: DataFrame) -> DataFrame:
    """Distinct buyers, first-time buyers and revenue per month.

    Lines are reduced to one row per customer and month before a buyer's
    first month is joined back on customer_id, so a customer with very many
    lines still brings at most one row per month to the join.
    """
    per_month = (
        fact_sales.where(F.col("order_ts").isNotNull())
        .groupBy("customer_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
    )
    first = per_month.groupBy("customer_id").agg(F.min(F.struct("year", "month")).alias("first"))
    is_new = (F.col("first.year") == F.col("year")) & (F.col("first.month") == F.col("month"))
    return (
        per_month.join(first, "customer_id", "left")
        .groupBy("year", "month")
        .agg(
            F.count("customer_id").alias("buyers"),
            F.count_if(is_new & F.col("customer_id").isNotNull()).alias("new_buyers"),
            _revenue("revenue").alias("revenue"),
        )
    )


def customer_cohort_retention(fact_sales: DataFrame) -> DataFrame:
    """Customers active per cohort month and months since their first order."""
    dated = fact_sales.where(F.col("order_ts").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("order_ts"), "month").alias("month")
    )
    active = dated.distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort").cast("int")
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, "cohort")
        .select("cohort", "months_since", "customers", "cohort_size")
    )


def order_value_quantiles(fact_sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` keeps a mergeable summary per group, so each month
    costs a bounded sketch rather than a sort of its orders; the rank error is
    at most 1/``accuracy`` of the orders.
    """
    lines = fact_sales.where(F.col("date_key").isNotNull() & F.col("line_total").isNotNull())
    orders = lines.groupBy("order_id").agg(
        F.min("order_ts").alias("order_ts"), F.sum("line_total").cast("double").alias("value")
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "year",
            "month",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# Reference SQL (DuckDB) for the sales reports, over the raw extracts; the
# Silver and Gold tables come from ``GOLD_CTES``.

FACT_SALES_ROWS_SQL = f"WITH {GOLD_CTES} SELECT count(*) AS fact_sales_rows FROM fact_sales"

MONTHLY_SALES_SQL = f"""
WITH {GOLD_CTES}
SELECT d.year, d.month, CAST(round(sum(f.line_total), 2) AS DECIMAL(34, 2)) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold, count(DISTINCT f.order_id) AS orders_count
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month ORDER BY d.year, d.month
"""

QUARTERLY_SALES_SQL = f"""
WITH {GOLD_CTES}
SELECT d.year, d.quarter, CAST(round(sum(f.line_total), 2) AS DECIMAL(34, 2)) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold, count(DISTINCT f.order_id) AS orders_count
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.quarter
"""

SALES_BY_WEEKDAY_SQL = f"""
WITH {GOLD_CTES}
SELECT d.day_of_week, d.day_of_week IN (1, 7) AS is_weekend, sum(f.line_total) AS revenue,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT d.date) AS days
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.day_of_week
"""

DAILY_SALES_SQL = f"""
WITH {GOLD_CTES}
SELECT date_key, sum(line_total) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM fact_sales WHERE date_key IS NOT NULL GROUP BY date_key
"""

MONTHLY_SALES_BY_CURRENCY_SQL = f"""
WITH {GOLD_CTES}
SELECT CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month,
       upper(trim(currency, ' ')) AS currency, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1, 2, 3
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {GOLD_CTES}
SELECT p.category, sum(f.line_total) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.product_id) AS products
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category
"""

RETURNS_BY_CATEGORY_SQL = f"""
WITH {GOLD_CTES}
SELECT category, units, returned_units,
       CASE WHEN units <> 0 THEN CAST(returned_units AS DOUBLE) / units END AS return_rate
FROM (
  SELECT p.category, CAST(sum(f.quantity) AS BIGINT) AS units,
         CASE WHEN sum(f.quantity) IS NULL THEN NULL
              ELSE CAST(coalesce(sum(CASE WHEN f.order_status = 'RETURNED' THEN f.quantity END), 0) AS BIGINT)
         END AS returned_units
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.category) t
"""

SUPPLIER_MARGIN_SQL = f"""
WITH {GOLD_CTES}
SELECT t.supplier_id, s.supplier_name, t.revenue, t.cost, t.margin
FROM (
  SELECT f.supplier_id, sum(f.line_total) AS revenue,
         sum(CAST(CAST(f.quantity AS DECIMAL(10, 0)) * p.unit_cost AS DECIMAL(23, 2))) AS cost,
         sum(CASE WHEN f.line_total IS NOT NULL AND p.unit_cost IS NOT NULL
                  THEN f.line_total - CAST(CAST(f.quantity AS DECIMAL(10, 0)) * p.unit_cost AS DECIMAL(23, 2)) END) AS margin
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY f.supplier_id) t
LEFT JOIN dim_supplier s ON t.supplier_id = s.supplier_id
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH {GOLD_CTES}
SELECT c.country, sum(f.line_total) AS revenue, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_id) AS customers
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.country
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {GOLD_CTES},
per AS (
  SELECT product_id, sum(line_total) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
  FROM fact_sales GROUP BY product_id HAVING sum(line_total) IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM per)
SELECT r.rank, r.product_id, p.product_name, r.revenue, r.units
FROM ranked r LEFT JOIN dim_product p ON r.product_id = p.product_id
WHERE r.rank <= 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {GOLD_CTES},
per AS (
  SELECT customer_id, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
  FROM fact_sales GROUP BY customer_id HAVING sum(line_total) IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank FROM per)
SELECT r.rank, r.customer_id, c.full_name, r.revenue, r.orders,
       CAST(r.revenue AS DOUBLE) / (SELECT CAST(sum(line_total) AS DOUBLE) FROM fact_sales) AS share
FROM ranked r LEFT JOIN dim_customer c ON r.customer_id = c.customer_id
WHERE r.rank <= 10
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {GOLD_CTES}
SELECT customer_id, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       CAST(sum(line_total) AS DOUBLE)
         / nullif(count(DISTINCT CASE WHEN line_total IS NOT NULL THEN order_id END), 0) AS avg_order_value
FROM fact_sales GROUP BY customer_id
"""

INACTIVE_PRODUCT_SALES_SQL = f"""
WITH {GOLD_CTES}
SELECT f.product_id, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       sum(f.line_total) AS revenue, max(f.order_ts) AS last_order_ts
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE NOT p.active GROUP BY f.product_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {GOLD_CTES}
SELECT lines, count(*) AS orders, avg(units) AS avg_units
FROM (SELECT order_id, count(*) AS lines, sum(quantity) AS units FROM fact_sales GROUP BY order_id) t
GROUP BY lines
"""

PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH {GOLD_CTES},
lines AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, orders
FROM pairs ORDER BY orders DESC, product_a, product_b LIMIT 20
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {GOLD_CTES},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(order_ts AS DATE)) AS DATE) AS month
  FROM fact_sales WHERE order_ts IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, s.cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, months_since, s.cohort_size
"""

MONTHLY_ACTIVE_BUYERS_SQL = f"""
WITH {GOLD_CTES},
dated AS (SELECT * FROM fact_sales WHERE order_ts IS NOT NULL),
firsts AS (SELECT customer_id, min(order_ts) AS first_ts FROM dated GROUP BY customer_id)
SELECT CAST(year(d.order_ts) AS INTEGER) AS year, CAST(month(d.order_ts) AS INTEGER) AS month,
       count(DISTINCT d.customer_id) AS buyers,
       count(DISTINCT CASE WHEN year(f.first_ts) = year(d.order_ts) AND month(f.first_ts) = month(d.order_ts)
                           THEN d.customer_id END) AS new_buyers,
       sum(d.line_total) AS revenue
FROM dated d LEFT JOIN firsts f ON d.customer_id = f.customer_id
GROUP BY 1, 2
"""

ORDER_STATUS_BREAKDOWN_SQL = f"""
WITH {GOLD_CTES}
SELECT CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month, status,
       count(*) AS orders
FROM s_orders GROUP BY 1, 2, 3
"""
