"""Each query against its DuckDB reference SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from tidemark.plans import (
    behaviour,
    changes,
    checks,
    customers,
    from_sources,
    gold,
    increments,
    jobs,
    recovery,
    sales,
    sales_cube,
    sales_refresh,
    silver,
    visits,
)
from tidemark.streaming import carts, orders

REFERENCE_SQL = [
    ("ingest_file_sources", silver.INGEST_FILE_SOURCES_SQL),
    ("ingest_database_sources", silver.INGEST_DATABASE_SOURCES_SQL),
    ("build_gold", gold.BUILD_GOLD_SQL),
    ("publish_gold", jobs.PUBLISHED_TABLES_SQL),
    ("warehouse_refresh", sales.MONTHLY_SALES_SQL),
    ("extract_orders_by_key_range", silver.SILVER_ORDERS_SQL),
    ("fact_sales_rows", sales.FACT_SALES_ROWS_SQL),
    ("monthly_sales", sales.MONTHLY_SALES_SQL),
    ("silver_payments", silver.SILVER_PAYMENTS_SQL),
    ("rejected_payments", silver.REJECTED_PAYMENTS_SQL),
    ("silver_shipments", silver.SILVER_SHIPMENTS_SQL),
    ("rejected_shipments", silver.REJECTED_SHIPMENTS_SQL),
    ("silver_web_events", silver.SILVER_WEB_EVENTS_SQL),
    ("rejected_web_events", silver.REJECTED_WEB_EVENTS_SQL),
    ("silver_customers", silver.SILVER_CUSTOMERS_SQL),
    ("silver_suppliers", silver.SILVER_SUPPLIERS_SQL),
    ("silver_products", silver.SILVER_PRODUCTS_SQL),
    ("silver_order_items", silver.SILVER_ORDER_ITEMS_SQL),
    ("silver_orders", silver.SILVER_ORDERS_SQL),
    ("payments_typed", silver.PAYMENTS_TYPED_SQL),
    ("dim_customer", gold.select_from("dim_customer")),
    ("dim_supplier", gold.select_from("dim_supplier")),
    ("dim_product", gold.select_from("dim_product")),
    ("observed_dates", gold.select_from("observed_dates")),
    ("dim_date", gold.select_from("dim_date")),
    ("fact_sales", gold.select_from("fact_sales")),
    ("fact_payments", gold.select_from("fact_payments")),
    ("fact_shipments", gold.select_from("fact_shipments")),
    ("fact_events", gold.select_from("fact_events")),
    ("reject_reason_summary", checks.REJECT_REASON_SUMMARY_SQL),
    ("key_uniqueness_check", checks.KEY_UNIQUENESS_CHECK_SQL),
    ("orphan_check", checks.ORPHAN_CHECK_SQL),
    ("duplicate_event_report", behaviour.DUPLICATE_EVENT_REPORT_SQL),
    ("deduplicated_events", behaviour.DEDUPLICATED_EVENTS_SQL),
    ("partitioned_fact_sales_write", jobs.PARTITIONED_FACT_SALES_COUNTS_SQL),
    ("compact_gold_tables", gold.BUILD_GOLD_SQL),
    ("incremental_orders_load", silver.SILVER_ORDERS_SQL),
    ("customer_incremental_merge", gold.select_from("dim_customer")),
    ("apply_product_changes", changes.APPLY_PRODUCT_CHANGES_SQL),
    ("product_history", changes.PRODUCT_HISTORY_SQL),
    ("streaming_event_ingestion", silver.SILVER_WEB_EVENTS_SQL),
    ("streaming_hourly_event_counts", behaviour.STREAMING_HOURLY_EVENT_COUNTS_SQL),
    ("customer_session_windows", behaviour.CUSTOMER_SESSION_WINDOWS_SQL),
    ("streaming_payment_ingestion", silver.SILVER_PAYMENTS_SQL),
    ("daily_sales", sales.DAILY_SALES_SQL),
    ("quarterly_sales", sales.QUARTERLY_SALES_SQL),
    ("sales_by_weekday", sales.SALES_BY_WEEKDAY_SQL),
    ("monthly_sales_by_currency", sales.MONTHLY_SALES_BY_CURRENCY_SQL),
    ("revenue_by_category", sales.REVENUE_BY_CATEGORY_SQL),
    ("supplier_margin", sales.SUPPLIER_MARGIN_SQL),
    ("revenue_by_country", sales.REVENUE_BY_COUNTRY_SQL),
    ("top_products_by_revenue", sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_customers_by_revenue", sales.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("customer_order_summary", sales.CUSTOMER_ORDER_SUMMARY_SQL),
    ("order_status_breakdown", sales.ORDER_STATUS_BREAKDOWN_SQL),
    ("conversion_funnel_daily", behaviour.CONVERSION_FUNNEL_DAILY_SQL),
    ("product_view_to_purchase", behaviour.PRODUCT_VIEW_TO_PURCHASE_SQL),
    ("device_mix_daily", behaviour.DEVICE_MIX_DAILY_SQL),
    ("session_summary", behaviour.SESSION_SUMMARY_SQL),
    ("top_customers_by_events", behaviour.TOP_CUSTOMERS_BY_EVENTS_SQL),
    ("inactive_product_sales", sales.INACTIVE_PRODUCT_SALES_SQL),
    ("basket_size_distribution", sales.BASKET_SIZE_DISTRIBUTION_SQL),
    ("product_pair_affinity", sales.PRODUCT_PAIR_AFFINITY_SQL),
    ("customer_cohort_retention", sales.CUSTOMER_COHORT_RETENTION_SQL),
    ("event_type_daily_counts", behaviour.EVENT_TYPE_DAILY_COUNTS_SQL),
    ("fact_date_coverage_check", checks.FACT_DATE_COVERAGE_CHECK_SQL),
    ("cart_abandonment_daily", behaviour.CART_ABANDONMENT_DAILY_SQL),
    ("returns_by_category", sales.RETURNS_BY_CATEGORY_SQL),
    ("monthly_active_buyers", sales.MONTHLY_ACTIVE_BUYERS_SQL),
    ("customer_changes_report", checks.CUSTOMER_CHANGES_REPORT_SQL),
    ("silver_product_changes", changes.SILVER_PRODUCT_CHANGES_SQL),
    ("rejected_rows_daily", checks.REJECTED_ROWS_DAILY_SQL),
    ("source_row_counts", checks.SOURCE_ROW_COUNTS_SQL),
    ("gold_table_profile", checks.GOLD_TABLE_PROFILE_SQL),
    ("streaming_purchase_payment_match", orders.PURCHASE_PAYMENTS_SQL),
    ("sales_at_product_version", changes.SALES_AT_PRODUCT_VERSION_SQL),
    ("customer_rfm_scores", customers.CUSTOMER_RFM_SCORES_SQL),
    ("customer_360", customers.CUSTOMER_360_SQL),
    ("incremental_sales_refresh", sales_refresh.SALES_MOVEMENT_SQL),
    ("incremental_warehouse_refresh", increments.WAREHOUSE_GROWTH_SQL),
    ("recover_rejected_rows", recovery.RECOVERED_ROWS_SQL),
    ("warehouse_load_audit", recovery.WAREHOUSE_LOAD_AUDIT_SQL),
    ("sales_cube", sales_cube.SALES_CUBE_SQL),
    ("path_to_purchase", visits.PATH_TO_PURCHASE_SQL),
    ("streaming_open_carts", carts.OPEN_CARTS_SQL),
    ("ad_hoc_sql_over_gold", from_sources.AD_HOC_SQL_OVER_GOLD_SQL),
]

ORDERED = {"monthly_sales", "warehouse_refresh"}


@pytest.mark.parametrize("name,sql", REFERENCE_SQL, ids=[n for n, _ in REFERENCE_SQL])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, name, sql, which):
    folder = small_dir if which == "small" else odd_dir
    df = getattr(from_sources, name)(spark, folder)
    con = duck(folder)
    assert_same_rows(df, con, sql, ordered=name in ORDERED)
