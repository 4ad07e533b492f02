"""Plan checks: reports stay JVM-side, never pair every row with every row, and prune columns."""

from __future__ import annotations

import pytest

from tidemark.plans import from_sources

REPORTS = [
    "monthly_sales",
    "quarterly_sales",
    "sales_by_weekday",
    "daily_sales",
    "monthly_sales_by_currency",
    "revenue_by_category",
    "returns_by_category",
    "supplier_margin",
    "revenue_by_country",
    "top_products_by_revenue",
    "top_customers_by_revenue",
    "customer_order_summary",
    "inactive_product_sales",
    "basket_size_distribution",
    "customer_cohort_retention",
    "monthly_active_buyers",
    "order_value_quantiles",
    "order_status_breakdown",
    "payment_reconciliation",
    "unpaid_orders",
    "payment_failure_rate_by_method",
    "payment_method_mix_monthly",
    "payment_latency_by_method",
    "delivery_times_by_carrier",
    "late_deliveries",
    "orders_without_shipment",
    "order_fulfilment_times",
    "deduplicated_events",
    "duplicate_event_report",
    "conversion_funnel_daily",
    "cart_abandonment_daily",
    "product_view_to_purchase",
    "device_mix_daily",
    "event_type_daily_counts",
    "session_summary",
    "top_customers_by_events",
    "approx_daily_unique_visitors",
    "customer_session_windows",
    "key_uniqueness_check",
    "orphan_check",
    "reject_reason_summary",
    "fact_date_coverage_check",
    "customer_changes_report",
    "apply_product_changes",
    "product_history",
    "observed_dates",
    "payments_typed",
    "duplicate_payment_report",
    "rejected_rows_daily",
    "gold_table_profile",
    "source_row_counts",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_or_cartesian_steps(spark, small_dir, name):
    plan = plan_text(getattr(from_sources, name)(spark, small_dir))
    for step in FORBIDDEN:
        assert step not in plan, f"{name} plans {step}"


def test_monthly_sales_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(from_sources.monthly_sales(spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint,quantity:int,unit_price:decimal(12,2)>" in plan
    assert "ReadSchema: struct<order_id:bigint,order_ts:timestamp>" in plan


def test_product_dimension_join_is_broadcast_when_small(spark, small_dir):
    plan = plan_text(from_sources.revenue_by_category(spark, small_dir))
    assert "BroadcastHashJoin" in plan
