"""Sales totals for every combination of month, currency, category and country, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.gold import GOLD_CTES

DIMENSIONS = ("month", "currency", "category", "country")
# Sortings of a customer's rows whose first columns make up every subset of month, currency and category once,
# from the given number of columns on. Rows dealt by customer for the first one suit all.
SORTINGS = ((("month", "currency", "category"), 0), (("currency", "category"), 1), (("category", "month"), 1))


def sales_cube(fact_sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, units, orders and customers per combination of values, for each of the 16 subsets of the dimensions.

    An order has one month, currency and customer, but may hold several
    categories. Its first line, and its first line of each category, are
    marked, so that distinct orders are plain sums of marks. The lines are then
    added up per customer, and the first row of each customer within every
    subset of month, currency and category is marked likewise; a customer has
    one country. So no row per customer is left to be multiplied by 16 and kept
    apart when the totals are added up.
    """
    categories = dim_product.select("product_id", F.upper("category").alias("category"))
    countries = dim_customer.select("customer_id", F.upper("country").alias("country"))
    lines = fact_sales.join(categories, "product_id", "left").join(countries, "customer_id", "left")
    order = Window.partitionBy("order_id").orderBy("category")
    first = F.row_number().over(order) == 1
    marked = lines.select(
        F.trunc("order_ts", "month").alias("month"), "currency", "category", "country", "customer_id", "line_total", "quantity",
        first.cast("int").alias("in_order"), (first | ~F.lag("category").over(order).eqNullSafe(F.col("category"))).cast("int").alias("in_category"))
    sums = [F.sum(c).alias(c) for c in ("line_total", "quantity", "in_order", "in_category")]
    per_customer = marked.groupBy(*DIMENSIONS, "customer_id").agg(*sums)
    subsets = []
    for sorting, known in SORTINGS:
        own = Window.partitionBy("customer_id").orderBy(*sorting)
        for size in range(known, len(sorting) + 1):
            values = F.struct(F.lit(size).alias("size"), *sorting[:size])
            first = F.col("customer_id").isNotNull() & ~F.lag(values).over(own).eqNullSafe(values)
            per_customer = per_customer.withColumn(f"first_{len(subsets)}", first.cast("int"))
            subsets.append(",".join(d for d in DIMENSIONS if d in sorting[:size]))
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]).alias("grouped_by")
    cubed = per_customer.cube(*DIMENSIONS).agg(names, *sums, *[F.sum(f"first_{k}").alias(f"first_{k}") for k in range(len(subsets))])
    without_country = F.regexp_replace("grouped_by", ",?country$", "")
    return cubed.select(
        "grouped_by", *DIMENSIONS,
        F.col("line_total").cast("decimal(33,2)").alias("revenue"),
        F.col("quantity").cast("bigint").alias("units"),
        F.when(F.col("grouped_by").contains("category"), F.col("in_category")).otherwise(F.col("in_order")).alias("orders"),
        F.coalesce(*[F.when(without_country == name, F.col(f"first_{k}")) for k, name in enumerate(subsets)]).alias("customers"),
    )


# Reference SQL (DuckDB) over the raw extracts.
SALES_CUBE_SQL = f"""
WITH {GOLD_CTES},
l AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, currency, upper(p.category) AS category, upper(c.country) AS country,
             f.order_id, f.customer_id, line_total, quantity
      FROM fact_sales f LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_customer c ON c.customer_id = f.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(currency) = 0 THEN 'currency' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(country) = 0 THEN 'country' END) AS grouped_by,
       month, currency, category, country, sum(line_total) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM l GROUP BY CUBE (month, currency, category, country)
"""
