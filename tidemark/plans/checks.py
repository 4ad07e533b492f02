"""Data-quality checks over Silver and Gold: keys, orphans, reasons, coverage, changes.

Every check aggregates before it joins: child values are counted per value
first, so a join sees each distinct value once however skewed the child is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.validate import reason_counts, row_counts
from tidemark.plans.gold import GOLD_CTES, GOLD_TABLES
from tidemark.plans.silver import Silver

NATURAL_KEYS = (
    ("customers", "customer_id"),
    ("suppliers", "supplier_id"),
    ("products", "product_id"),
    ("orders", "order_id"),
    ("order_items", "order_item_id"),
    ("payments", "payment_id"),
    ("shipments", "shipment_id"),
    ("web_events", "event_id"),
)

FOREIGN_KEYS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("shipments", "order_id", "orders", "order_id"),
    ("web_events", "customer_id", "customers", "customer_id"),
    ("web_events", "product_id", "products", "product_id"),
    ("web_events", "order_id", "orders", "order_id"),
)


def source_row_counts(silver: Silver, tables: tuple[str, ...]) -> DataFrame:
    """Rows of each raw source as read, before any cleaning, one row per source table."""
    return row_counts({t: silver.sources.read(silver.spark, t) for t in tables})


def key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, NULL keys, distinct keys and keys held more than once, for one table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    present = F.col(key).isNotNull()
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(present).alias("distinct_keys"),
        F.count_if(present & (F.col("n") > 1)).alias("duplicated_keys"),
    )


def key_uniqueness_check(silver: Silver) -> DataFrame:
    """Key profile of each Silver table (valid rows for the file sources)."""
    parts = [key_profile(silver.table(t), t, k) for t, k in NATURAL_KEYS]
    return reduce(DataFrame.unionByName, parts)


def orphan_check(silver: Silver) -> DataFrame:
    """Orphan counts for every foreign key of the Silver model.

    Each child table is read once: its foreign-key columns are unpivoted to
    (relation, parent, value) and counted per value. Each parent table is
    read once and reduced to its distinct keys. One join on (parent, value)
    then answers every relation, and it sees each distinct value once however
    skewed the child is.
    """
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, column, parent, key in FOREIGN_KEYS:
        by_child.setdefault(child, []).append((column, parent, f"{child}.{column}->{parent}"))
    values = []
    for child, fks in by_child.items():
        pairs = F.array(
            *[
                F.struct(F.lit(rel).alias("relation"), F.lit(parent).alias("parent"), F.col(col).cast("bigint").alias("v"))
                for col, parent, rel in fks
            ]
        )
        values.append(silver.table(child).select(F.explode(pairs).alias("fk")).select("fk.*"))
    counted = (
        reduce(DataFrame.unionByName, values)
        .where(F.col("v").isNotNull())
        .groupBy("relation", "parent", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parent_keys = {parent: key for _, _, parent, key in FOREIGN_KEYS}
    keys = reduce(
        DataFrame.unionByName,
        [
            silver.table(parent).select(F.lit(parent).alias("parent"), F.col(key).cast("bigint").alias("v")).distinct()
            for parent, key in parent_keys.items()
        ],
    ).withColumn("found", F.lit(True))
    joined = counted.join(keys, ["parent", "v"], "left")
    per_relation = joined.groupBy("relation").agg(
        F.sum("n").cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
    # Relations whose child column is always NULL still get a row, with zeros.
    every = silver.spark.createDataFrame(
        [(f"{c}.{col}->{p}",) for c, col, p, _ in FOREIGN_KEYS], "relation string"
    )
    return every.join(per_relation, "relation", "left").select(
        "relation",
        F.coalesce("checked_rows", F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def reject_reason_summary(silver: Silver) -> DataFrame:
    """Rejected rows per dataset and failed rule."""
    parts = [reason_counts(silver.rejected(n), n) for n in ("payments", "shipments", "web_events")]
    return reduce(DataFrame.unionByName, parts)


REJECT_TIMESTAMPS = (("payments", "payment_ts"), ("shipments", "shipped_ts"), ("web_events", "event_ts"))


def rejected_rows_daily(silver: Silver) -> DataFrame:
    """Rejected rows per dataset, UTC date of the row's own timestamp, and failed rule.

    The date is NULL when the timestamp itself is missing or unreadable, so
    those rows form their own group. A row failing two rules counts under both.
    """
    parts = [
        silver.rejected(name)
        .select(F.to_date(ts).alias("date"), F.explode("reject_reasons").alias("reason"))
        .groupBy("date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), "date", "reason", "rows")
        for name, ts in REJECT_TIMESTAMPS
    ]
    return reduce(DataFrame.unionByName, parts)


def fact_date_coverage_check(gold) -> DataFrame:
    """Date-key coverage of the four facts against the date dimension.

    Each fact is reduced to a count per date key; the four small results are
    joined to the dimension's keys in a single join.
    """
    facts = ("fact_sales", "fact_payments", "fact_shipments", "fact_events")
    per_key = reduce(
        DataFrame.unionByName,
        [
            gold.table(f).groupBy("date_key").agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(f).alias("fact"), "date_key", "n"
            )
            for f in facts
        ],
    )
    keys = gold.dim_date.select("date_key").distinct().withColumn("found", F.lit(True))
    joined = per_key.join(keys, "date_key", "left")
    counts = joined.groupBy("fact").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("date_key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(
            F.sum(F.when(F.col("date_key").isNotNull() & F.col("found").isNull(), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("missing_keys"),
    )
    every = gold.spark.createDataFrame([(f,) for f in facts], "fact string")
    return every.join(counts, "fact", "left").select(
        "fact",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce("missing_keys", F.lit(0)).cast("bigint").alias("missing_keys"),
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULL count of every column of ``df``, one output row per column.

    One aggregate computes all counts in a single pass; ``stack`` turns the
    wide result into rows.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)"),
        F.col("_rows").alias("rows"),
    ).select("table_name", "column_name", "rows", "null_count")


def gold_table_profile(gold) -> DataFrame:
    """Rows and NULL counts per column of the eight Gold tables."""
    return reduce(DataFrame.unionByName, [column_profile(gold.table(t), t) for t in GOLD_TABLES])


def customer_changes_report(customers: DataFrame) -> DataFrame:
    """Customers with two or more distinct extracted rows and which attributes differ.

    A column changed when it takes more than one value among the versions,
    NULL counting as a value: its least and greatest values differ, or it is
    NULL in some versions and set in others.
    """
    versions = customers.distinct()

    def changed(c: str):
        set_rows = F.count(c)
        return (F.min(c) != F.max(c)) | ((set_rows > 0) & (set_rows < F.count(F.lit(1))))

    return (
        versions.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.coalesce(changed("full_name"), F.lit(False)).alias("name_changed"),
            F.coalesce(changed("email"), F.lit(False)).alias("email_changed"),
            F.coalesce(changed("country"), F.lit(False)).alias("country_changed"),
            F.coalesce(changed("city"), F.lit(False)).alias("city_changed"),
            F.max("updated_at").alias("latest_updated_at"),
        )
        .where(F.col("versions") >= 2)
    )


# Reference SQL (DuckDB) for the checks.


def _key_profile_sql(table: str, silver_cte: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, coalesce(sum(n), 0) AS rows,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL) AS distinct_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicated_keys
FROM (SELECT {key} AS k, count(*) AS n FROM {silver_cte} GROUP BY {key}) t
"""


def _orphan_sql(child: str, column: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}.{column}->{parent}' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_{parent} p WHERE p.{key} = c.{column})) AS orphan_rows
FROM s_{child} c WHERE c.{column} IS NOT NULL
"""


SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in (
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
)

KEY_UNIQUENESS_CHECK_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(
    _key_profile_sql(t, f"s_{t}", k) for t, k in NATURAL_KEYS
)

ORPHAN_CHECK_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(_orphan_sql(*fk) for fk in FOREIGN_KEYS)

def _profile_sql(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {table}"
        for c in columns
    )


GOLD_COLUMNS = {
    "dim_customer": ("customer_id", "full_name", "email", "country", "city", "created_at", "updated_at"),
    "dim_supplier": ("supplier_id", "supplier_name", "country", "created_at"),
    "dim_product": ("product_id", "supplier_id", "sku", "product_name", "category", "unit_price", "unit_cost", "active"),
    "dim_date": ("date", "date_key", "year", "quarter", "month", "day", "day_of_week", "is_weekend"),
    "fact_sales": (
        "order_item_id", "order_id", "customer_id", "product_id", "supplier_id", "date_key", "order_ts",
        "quantity", "unit_price", "line_total", "order_status", "currency",
    ),
    "fact_payments": (
        "payment_id", "order_id", "customer_id", "payment_ts", "amount", "currency", "payment_method",
        "payment_status", "transaction_ref", "date_key",
    ),
    "fact_shipments": (
        "shipment_id", "order_id", "customer_id", "carrier", "tracking_number", "shipped_ts", "delivered_ts",
        "shipment_status", "date_key",
    ),
    "fact_events": (
        "event_id", "event_ts", "event_type", "customer_id", "order_id", "product_id", "device", "session_id",
        "date_key",
    ),
}

GOLD_TABLE_PROFILE_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(
    _profile_sql(t, cols) for t, cols in GOLD_COLUMNS.items()
)

REJECT_REASON_SUMMARY_SQL = f"""
WITH {GOLD_CTES}
SELECT dataset, reason, count(*) AS rows FROM (
  SELECT 'payments' AS dataset, unnest(reject_reasons) AS reason FROM r_payments
  UNION ALL SELECT 'shipments', unnest(reject_reasons) FROM r_shipments
  UNION ALL SELECT 'web_events', unnest(reject_reasons) FROM r_web_events) t
GROUP BY dataset, reason
"""


REJECTED_ROWS_DAILY_SQL = f"""
WITH {GOLD_CTES}
SELECT dataset, date, reason, count(*) AS rows FROM (
  SELECT 'payments' AS dataset, CAST(payment_ts AS DATE) AS date, unnest(reject_reasons) AS reason FROM r_payments
  UNION ALL SELECT 'shipments', CAST(shipped_ts AS DATE), unnest(reject_reasons) FROM r_shipments
  UNION ALL SELECT 'web_events', CAST(event_ts AS DATE), unnest(reject_reasons) FROM r_web_events) t
GROUP BY dataset, date, reason
"""


def _coverage_sql(fact: str) -> str:
    return f"""
SELECT '{fact}' AS fact, count(*) AS rows, count(*) FILTER (WHERE date_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE date_key IS NOT NULL
                        AND date_key NOT IN (SELECT date_key FROM dim_date)) AS missing_keys
FROM {fact}
"""


FACT_DATE_COVERAGE_CHECK_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(
    _coverage_sql(f) for f in ("fact_sales", "fact_payments", "fact_shipments", "fact_events")
)

CUSTOMER_CHANGES_REPORT_SQL = f"""
WITH {GOLD_CTES},
v AS (SELECT DISTINCT * FROM s_customers)
SELECT customer_id, count(*) AS versions,
       count(DISTINCT coalesce(full_name, chr(0) || 'null')) > 1 AS name_changed,
       count(DISTINCT coalesce(email, chr(0) || 'null')) > 1 AS email_changed,
       count(DISTINCT coalesce(country, chr(0) || 'null')) > 1 AS country_changed,
       count(DISTINCT coalesce(city, chr(0) || 'null')) > 1 AS city_changed,
       max(updated_at) AS latest_updated_at
FROM v GROUP BY customer_id HAVING count(*) >= 2
"""
