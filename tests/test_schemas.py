"""Every query's output columns and types, on the smallest tables."""

from __future__ import annotations

import pytest

from tidemark.plans import from_sources

EXPECTED = {
    "apply_product_changes": [("product_id", "bigint"), ("supplier_id", "bigint"), ("sku", "string"), ("product_name", "string"), ("category", "string"), ("unit_price", "decimal(12,2)"), ("unit_cost", "decimal(12,2)"), ("active", "boolean")],
    "approx_daily_unique_visitors": [("date", "date"), ("events", "bigint"), ("visitors", "bigint")],
    "basket_size_distribution": [("lines", "bigint"), ("orders", "bigint"), ("avg_units", "double")],
    "build_gold": [("table_name", "string"), ("rows", "bigint")],
    "cart_abandonment_daily": [("date", "date"), ("cart_sessions", "bigint"), ("abandoned", "bigint"), ("abandonment_rate", "double")],
    "compact_gold_tables": [("table_name", "string"), ("rows", "bigint")],
    "conversion_funnel_daily": [("date", "date"), ("sessions", "bigint"), ("view_sessions", "bigint"), ("cart_sessions", "bigint"), ("purchase_sessions", "bigint"), ("customers", "bigint")],
    "customer_changes_report": [("customer_id", "bigint"), ("versions", "bigint"), ("name_changed", "boolean"), ("email_changed", "boolean"), ("country_changed", "boolean"), ("city_changed", "boolean"), ("latest_updated_at", "timestamp")],
    "customer_cohort_retention": [("cohort", "date"), ("months_since", "int"), ("customers", "bigint"), ("cohort_size", "bigint")],
    "customer_incremental_merge": [("customer_id", "bigint"), ("full_name", "string"), ("email", "string"), ("country", "string"), ("city", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp")],
    "customer_order_summary": [("customer_id", "bigint"), ("orders", "bigint"), ("revenue", "decimal(33,2)"), ("first_order_ts", "timestamp"), ("last_order_ts", "timestamp"), ("avg_order_value", "double")],
    "customer_session_windows": [("customer_id", "bigint"), ("session_start", "timestamp"), ("session_end", "timestamp"), ("events", "bigint")],
    "daily_sales": [("date_key", "int"), ("revenue", "decimal(33,2)"), ("units", "bigint"), ("orders", "bigint"), ("lines", "bigint")],
    "deduplicated_events": [("event_id", "string"), ("event_ts", "timestamp"), ("event_type", "string"), ("customer_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("device", "string"), ("session_id", "string")],
    "delivery_times_by_carrier": [("carrier", "string"), ("shipments", "bigint"), ("delivered", "bigint"), ("avg_hours", "double"), ("min_hours", "double"), ("max_hours", "double"), ("impossible", "bigint")],
    "device_mix_daily": [("date", "date"), ("device", "string"), ("events", "bigint"), ("customers", "bigint")],
    "dim_customer": [("customer_id", "bigint"), ("full_name", "string"), ("email", "string"), ("country", "string"), ("city", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp")],
    "dim_date": [("date", "date"), ("date_key", "int"), ("year", "int"), ("quarter", "int"), ("month", "int"), ("day", "int"), ("day_of_week", "int"), ("is_weekend", "boolean")],
    "dim_product": [("product_id", "bigint"), ("supplier_id", "bigint"), ("sku", "string"), ("product_name", "string"), ("category", "string"), ("unit_price", "decimal(12,2)"), ("unit_cost", "decimal(12,2)"), ("active", "boolean")],
    "dim_supplier": [("supplier_id", "bigint"), ("supplier_name", "string"), ("country", "string"), ("created_at", "timestamp")],
    "duplicate_event_report": [("event_id", "string"), ("copies", "bigint"), ("identical", "boolean")],
    "event_type_daily_counts": [("date", "date"), ("event_type", "string"), ("events", "bigint"), ("customers", "bigint"), ("products", "bigint")],
    "extract_orders_by_key_range": [("order_id", "bigint"), ("customer_id", "bigint"), ("order_ts", "timestamp"), ("status", "string"), ("currency", "string"), ("updated_at", "timestamp")],
    "fact_date_coverage_check": [("fact", "string"), ("rows", "bigint"), ("null_keys", "bigint"), ("missing_keys", "bigint")],
    "fact_events": [("event_id", "string"), ("event_ts", "timestamp"), ("event_type", "string"), ("customer_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("device", "string"), ("session_id", "string"), ("date_key", "int")],
    "fact_payments": [("payment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("payment_ts", "timestamp"), ("amount", "double"), ("currency", "string"), ("payment_method", "string"), ("payment_status", "string"), ("transaction_ref", "string"), ("date_key", "int")],
    "fact_sales": [("order_item_id", "bigint"), ("order_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"), ("supplier_id", "bigint"), ("date_key", "int"), ("order_ts", "timestamp"), ("quantity", "int"), ("unit_price", "decimal(12,2)"), ("line_total", "decimal(23,2)"), ("order_status", "string"), ("currency", "string")],
    "fact_sales_rows": [("fact_sales_rows", "bigint")],
    "fact_shipments": [("shipment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("carrier", "string"), ("tracking_number", "string"), ("shipped_ts", "timestamp"), ("delivered_ts", "timestamp"), ("shipment_status", "string"), ("date_key", "int")],
    "inactive_product_sales": [("product_id", "bigint"), ("lines", "bigint"), ("units", "bigint"), ("revenue", "decimal(33,2)"), ("last_order_ts", "timestamp")],
    "incremental_orders_load": [("order_id", "bigint"), ("customer_id", "bigint"), ("order_ts", "timestamp"), ("status", "string"), ("currency", "string"), ("updated_at", "timestamp")],
    "ingest_database_sources": [("dataset", "string"), ("rows", "bigint")],
    "ingest_file_sources": [("dataset", "string"), ("raw_rows", "bigint"), ("valid_rows", "bigint"), ("rejected_rows", "bigint")],
    "key_uniqueness_check": [("table_name", "string"), ("key_column", "string"), ("rows", "bigint"), ("null_keys", "bigint"), ("distinct_keys", "bigint"), ("duplicated_keys", "bigint")],
    "late_deliveries": [("shipment_id", "string"), ("order_id", "bigint"), ("carrier", "string"), ("shipped_ts", "timestamp"), ("delivered_ts", "timestamp"), ("days_in_transit", "double")],
    "monthly_active_buyers": [("year", "int"), ("month", "int"), ("buyers", "bigint"), ("new_buyers", "bigint"), ("revenue", "decimal(33,2)")],
    "monthly_sales": [("year", "int"), ("month", "int"), ("total_revenue", "decimal(34,2)"), ("units_sold", "bigint"), ("orders_count", "bigint")],
    "monthly_sales_approx": [("year", "int"), ("month", "int"), ("total_revenue", "decimal(34,2)"), ("units_sold", "bigint"), ("orders_count", "bigint")],
    "monthly_sales_by_currency": [("year", "int"), ("month", "int"), ("currency", "string"), ("revenue", "decimal(33,2)"), ("orders", "bigint")],
    "observed_dates": [("source", "string"), ("date", "date"), ("rows", "bigint")],
    "order_fulfilment_times": [("year", "int"), ("month", "int"), ("shipments", "bigint"), ("avg_hours_to_ship", "double"), ("delivered", "bigint"), ("avg_hours_to_deliver", "double")],
    "order_status_breakdown": [("year", "int"), ("month", "int"), ("status", "string"), ("orders", "bigint")],
    "order_value_quantiles": [("year", "int"), ("month", "int"), ("orders", "bigint"), ("p50", "double"), ("p90", "double"), ("p99", "double")],
    "orders_without_shipment": [("order_id", "bigint"), ("customer_id", "bigint"), ("order_ts", "timestamp"), ("status", "string")],
    "orphan_check": [("relation", "string"), ("checked_rows", "bigint"), ("orphan_rows", "bigint")],
    "partitioned_fact_sales_write": [("year", "int"), ("month", "int"), ("rows", "bigint")],
    "payment_failure_rate_by_method": [("payment_method", "string"), ("attempts", "bigint"), ("failed", "bigint"), ("failure_rate", "double")],
    "payment_latency_by_method": [("payment_method", "string"), ("orders", "bigint"), ("avg_minutes", "double"), ("max_minutes", "double")],
    "payment_method_mix_monthly": [("year", "int"), ("month", "int"), ("payment_method", "string"), ("payments", "bigint"), ("amount", "double")],
    "payment_reconciliation": [("order_id", "bigint"), ("order_total", "decimal(33,2)"), ("paid_amount", "double"), ("paid_payments", "bigint"), ("status", "string")],
    "payments_typed": [("payment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("payment_ts", "timestamp"), ("amount", "double"), ("currency", "string"), ("payment_method", "string"), ("payment_status", "string"), ("transaction_ref", "string")],
    "product_history": [("product_id", "bigint"), ("version", "int"), ("change_id", "bigint"), ("valid_from", "timestamp"), ("valid_to", "timestamp"), ("is_current", "boolean"), ("supplier_id", "bigint"), ("sku", "string"), ("product_name", "string"), ("category", "string"), ("unit_price", "decimal(12,2)"), ("unit_cost", "decimal(12,2)"), ("active", "boolean")],
    "product_pair_affinity": [("rank", "int"), ("product_a", "bigint"), ("product_b", "bigint"), ("orders", "bigint")],
    "product_view_to_purchase": [("product_id", "bigint"), ("views", "bigint"), ("carts", "bigint"), ("purchases", "bigint"), ("conversion", "double")],
    "publish_gold": [("table_name", "string"), ("column_count", "int")],
    "quarterly_sales": [("year", "int"), ("quarter", "int"), ("total_revenue", "decimal(34,2)"), ("units_sold", "bigint"), ("orders_count", "bigint")],
    "reject_reason_summary": [("dataset", "string"), ("reason", "string"), ("rows", "bigint")],
    "rejected_payments": [("payment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("payment_ts", "timestamp"), ("amount", "double"), ("currency", "string"), ("payment_method", "string"), ("payment_status", "string"), ("transaction_ref", "string"), ("reject_reasons", "array<string>")],
    "rejected_shipments": [("shipment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("carrier", "string"), ("tracking_number", "string"), ("shipped_ts", "timestamp"), ("delivered_ts", "timestamp"), ("shipment_status", "string"), ("reject_reasons", "array<string>")],
    "rejected_web_events": [("event_id", "string"), ("event_ts", "timestamp"), ("event_type", "string"), ("customer_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("device", "string"), ("session_id", "string"), ("reject_reasons", "array<string>")],
    "returns_by_category": [("category", "string"), ("units", "bigint"), ("returned_units", "bigint"), ("return_rate", "double")],
    "revenue_by_category": [("category", "string"), ("revenue", "decimal(33,2)"), ("units", "bigint"), ("orders", "bigint"), ("products", "bigint")],
    "revenue_by_country": [("country", "string"), ("revenue", "decimal(33,2)"), ("orders", "bigint"), ("customers", "bigint")],
    "sales_by_weekday": [("day_of_week", "int"), ("is_weekend", "boolean"), ("revenue", "decimal(33,2)"), ("orders", "bigint"), ("days", "bigint")],
    "session_summary": [("session_id", "string"), ("customer_id", "bigint"), ("first_ts", "timestamp"), ("last_ts", "timestamp"), ("duration_seconds", "bigint"), ("events", "bigint"), ("purchased", "boolean")],
    "silver_customers": [("customer_id", "bigint"), ("full_name", "string"), ("email", "string"), ("country", "string"), ("city", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp")],
    "silver_order_items": [("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"), ("unit_price", "decimal(12,2)")],
    "silver_orders": [("order_id", "bigint"), ("customer_id", "bigint"), ("order_ts", "timestamp"), ("status", "string"), ("currency", "string"), ("updated_at", "timestamp")],
    "silver_payments": [("payment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("payment_ts", "timestamp"), ("amount", "double"), ("currency", "string"), ("payment_method", "string"), ("payment_status", "string"), ("transaction_ref", "string")],
    "silver_products": [("product_id", "bigint"), ("supplier_id", "bigint"), ("sku", "string"), ("product_name", "string"), ("category", "string"), ("unit_price", "decimal(12,2)"), ("unit_cost", "decimal(12,2)"), ("active", "boolean")],
    "silver_shipments": [("shipment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("carrier", "string"), ("tracking_number", "string"), ("shipped_ts", "timestamp"), ("delivered_ts", "timestamp"), ("shipment_status", "string")],
    "silver_suppliers": [("supplier_id", "bigint"), ("supplier_name", "string"), ("country", "string"), ("created_at", "timestamp")],
    "silver_web_events": [("event_id", "string"), ("event_ts", "timestamp"), ("event_type", "string"), ("customer_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("device", "string"), ("session_id", "string")],
    "source_preview": [("event_id", "string"), ("event_ts", "string"), ("event_type", "string"), ("customer_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("device", "string"), ("session_id", "string")],
    "source_schema": [("dataset", "string"), ("position", "int"), ("column_name", "string"), ("data_type", "string")],
    "streaming_event_dedup": [("event_id", "string"), ("event_ts", "timestamp"), ("event_type", "string"), ("customer_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("device", "string"), ("session_id", "string")],
    "streaming_event_ingestion": [("event_id", "string"), ("event_ts", "timestamp"), ("event_type", "string"), ("customer_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("device", "string"), ("session_id", "string")],
    "streaming_hourly_event_counts": [("window_start", "timestamp"), ("window_end", "timestamp"), ("event_type", "string"), ("events", "bigint")],
    "streaming_payment_ingestion": [("payment_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("payment_ts", "timestamp"), ("amount", "double"), ("currency", "string"), ("payment_method", "string"), ("payment_status", "string"), ("transaction_ref", "string")],
    "supplier_margin": [("supplier_id", "bigint"), ("supplier_name", "string"), ("revenue", "decimal(33,2)"), ("cost", "decimal(33,2)"), ("margin", "decimal(34,2)")],
    "top_customers_by_events": [("rank", "int"), ("customer_id", "bigint"), ("events", "bigint"), ("share", "double")],
    "top_customers_by_revenue": [("rank", "int"), ("customer_id", "bigint"), ("full_name", "string"), ("revenue", "decimal(33,2)"), ("orders", "bigint"), ("share", "double")],
    "top_products_by_revenue": [("rank", "int"), ("product_id", "bigint"), ("product_name", "string"), ("revenue", "decimal(33,2)"), ("units", "bigint")],
    "unpaid_orders": [("order_id", "bigint"), ("customer_id", "bigint"), ("order_ts", "timestamp"), ("status", "string"), ("failed_attempts", "bigint")],
    "warehouse_refresh": [("year", "int"), ("month", "int"), ("total_revenue", "decimal(34,2)"), ("units_sold", "bigint"), ("orders_count", "bigint")],
}


@pytest.mark.parametrize("name", sorted(n for n in EXPECTED if hasattr(from_sources, n)))
def test_output_schema(spark, small_dir, name):
    df = getattr(from_sources, name)(spark, small_dir)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == EXPECTED[name]
