"""Every warehouse job and report as a function of (spark, source root).

``root`` is a folder holding one Parquet extract per raw dataset
(``customers.parquet``, ``payments.parquet``, ...). Reports build Silver and
Gold lazily from it, so Spark plans each report end to end and reads only the
columns it needs. Jobs that write keep their tables in a fresh folder below
the session's ``spark.checkpoint.dir`` and return what they wrote, read back
from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.pairs import top_pairs
from tidemark.operators.standardize import standardize
from tidemark.plans import behaviour, changes, checks, customers, delivery, forecast, fulfilment, jobs, recovery, sales, visits
from tidemark.plans.gold import GOLD_CTES, Gold
from tidemark.plans.sales_cube import sales_cube as cube_of_sales
from tidemark.plans.sales_refresh import SalesRefresh
from tidemark.plans.increments import ArrivedSilver, WarehouseIncrements
from tidemark.plans.silver import Silver
from tidemark.plans.sources import RAW_TABLES, Sources
from tidemark.plans.specs import PAYMENTS, SPECS, WEB_EVENTS
from tidemark.session import configure, configure_streaming, run_folder
from tidemark.sources.files import describe, preview, text_schema
from tidemark.sources.lake import Lake
from tidemark.streaming.carts import follow_carts, read_open_carts
from tidemark.streaming.events import (
    deduplicated_event_stream,
    hourly_event_counts_stream,
    read_totals,
)
from tidemark.streaming.ingest import StreamPaths, await_all, ingest_stream, read_stream
from tidemark.streaming.orders import match_purchases, read_purchases

WAREHOUSE_DB = "tidemark_gold"


def _silver(spark: SparkSession, root: str, split_reads: bool = False) -> Silver:
    configure(spark)
    return Silver(spark, Sources.extracts(root), split_reads)


def _gold(spark: SparkSession, root: str) -> Gold:
    return Gold(_silver(spark, root))


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(run_folder(spark, label))


def _written(spark: SparkSession, df: DataFrame, zone: str, name: str) -> DataFrame:
    """Write ``df`` as a table of a fresh lake and return it read back."""
    lake = _lake(spark, name)
    return spark.read.parquet(lake.write(df, zone, name))


# Sources ---------------------------------------------------------------


def source_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column positions, names and types of the three raw file sources."""
    silver = _silver(spark, root)
    parts = [describe(silver.raw(n), n) for n in ("payments", "shipments", "web_events")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five raw web event rows, untruncated."""
    return preview(_silver(spark, root).raw("web_events"), 5)


def payments_typed(spark: SparkSession, root: str) -> DataFrame:
    """The payments landing with declared types and no other cleaning."""
    raw = _silver(spark, root).raw("payments").select(*PAYMENTS.columns)
    return standardize(raw, longs=PAYMENTS.longs, doubles=PAYMENTS.doubles, timestamps=PAYMENTS.timestamps)


# Silver and rejected ---------------------------------------------------


def _silver_table(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        split = SPECS[name].range_key is not None
        return _written(spark, _silver(spark, root, split).table(name), "silver", name)

    run.__name__ = f"silver_{name}"
    run.__doc__ = f"Silver {name}, written to a fresh lake and read back."
    return run


def _rejected_table(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return _written(spark, _silver(spark, root).rejected(name), "rejected", name)

    run.__name__ = f"rejected_{name}"
    run.__doc__ = f"Rejected {name} rows with their reasons, written and read back."
    return run


silver_customers = _silver_table("customers")
silver_suppliers = _silver_table("suppliers")
silver_products = _silver_table("products")
silver_orders = _silver_table("orders")
silver_order_items = _silver_table("order_items")
silver_payments = _silver_table("payments")
silver_shipments = _silver_table("shipments")
silver_web_events = _silver_table("web_events")
rejected_payments = _rejected_table("payments")
rejected_shipments = _rejected_table("shipments")
rejected_web_events = _rejected_table("web_events")


# Gold ------------------------------------------------------------------


def _gold_table(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return _written(spark, _gold(spark, root).table(name), "gold", name)

    run.__name__ = name
    run.__doc__ = f"Gold {name}, written to a fresh lake and read back."
    return run


dim_customer = _gold_table("dim_customer")
dim_supplier = _gold_table("dim_supplier")
dim_product = _gold_table("dim_product")
dim_date = _gold_table("dim_date")
fact_sales = _gold_table("fact_sales")
fact_payments = _gold_table("fact_payments")
fact_shipments = _gold_table("fact_shipments")
fact_events = _gold_table("fact_events")


def observed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rows per activity source and UTC date."""
    return _gold(spark, root).observed_dates


# Jobs ------------------------------------------------------------------


def ingest_file_sources(spark: SparkSession, root: str) -> DataFrame:
    """Raw, valid and rejected counts of the file ingestion."""
    return jobs.ingest_file_sources(spark, _silver(spark, root), _lake(spark, "ingest-files"))


def ingest_database_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per database dataset."""
    return jobs.ingest_database_sources(spark, _silver(spark, root, split_reads=True), _lake(spark, "ingest-db"))


def extract_orders_by_key_range(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders read in eight order_id ranges."""
    return jobs.extract_orders_by_key_range(spark, _silver(spark, root), _lake(spark, "orders-by-range"))


def _ingested_lake(spark: SparkSession, root: str, label: str) -> Lake:
    lake = _lake(spark, label)
    jobs.ingest_all(spark, _silver(spark, root, split_reads=True), lake)
    return lake


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rows per Gold table after ingesting the sources and building the star schema."""
    return jobs.build_gold(spark, _ingested_lake(spark, root, "build-gold"))


def publish_gold(spark: SparkSession, root: str) -> DataFrame:
    """The registered Gold tables and their column counts."""
    lake = _ingested_lake(spark, root, "publish-gold")
    jobs.build_gold(spark, lake)
    return jobs.publish_gold(spark, lake, WAREHOUSE_DB)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The monthly sales report after a full refresh from the raw sources."""
    return jobs.warehouse_refresh(spark, _silver(spark, root, split_reads=True), _lake(spark, "refresh"), WAREHOUSE_DB)


def recover_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected payments and shipments that got their customer back from their order."""
    lake, silver = _lake(spark, "recover"), _silver(spark, root)
    jobs.ingest_file_sources(spark, silver, lake)
    lake.write(silver.orders, "silver", "orders")
    return recovery.recover_rejected_rows(spark, lake)


def warehouse_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every source row accounted for after a full load, per published Gold table."""
    lake, silver = _ingested_lake(spark, root, "audit"), _silver(spark, root)
    jobs.build_gold(spark, lake)
    jobs.publish_gold(spark, lake, WAREHOUSE_DB)
    return recovery.warehouse_load_audit(spark, silver, lake, WAREHOUSE_DB)


def partitioned_fact_sales_write(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (year, month) partition of the partitioned sales fact."""
    path = _lake(spark, "fact-sales-by-month").path("gold", "fact_sales_by_month")
    return jobs.write_partitioned_fact_sales(spark, _gold(spark, root).fact_sales, path)


def compact_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows per Gold table after rewriting each into fewer files."""
    lake = _ingested_lake(spark, root, "compact")
    jobs.build_gold(spark, lake)
    return jobs.compact_gold_tables(spark, lake)


# An analyst's question over the Gold tables: revenue and orders by year and product category.
REVENUE_BY_YEAR_AND_CATEGORY_SQL = (
    "SELECT d.year, p.category, SUM(f.line_total) AS revenue, COUNT(DISTINCT f.order_id) AS orders "
    "FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key "
    "LEFT JOIN dim_product p ON f.product_id = p.product_id "
    "GROUP BY d.year, p.category"
)

# The same question for DuckDB, with the Gold tables derived from the raw extracts.
AD_HOC_SQL_OVER_GOLD_SQL = f"WITH {GOLD_CTES} {REVENUE_BY_YEAR_AND_CATEGORY_SQL}"


def ad_hoc_sql_over_gold(spark: SparkSession, root: str, sql: str | None = None) -> DataFrame:
    """Analyst SQL over the registered Gold tables; by default revenue by year and category."""
    publish_gold(spark, root)
    return jobs.query_gold(spark, WAREHOUSE_DB, sql or REVENUE_BY_YEAR_AND_CATEGORY_SQL)


# Sales reports -----------------------------------------------------------


def fact_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row: the number of sales fact rows."""
    return sales.fact_sales_rows(_gold(spark, root).fact_sales)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue (rounded half up to cents), units and distinct orders per year and month."""
    g = _gold(spark, root)
    return sales.monthly_sales(g.fact_sales, g.dim_date)


def monthly_sales_approx(spark: SparkSession, root: str) -> DataFrame:
    """``monthly_sales`` with a HyperLogLog++ distinct order count."""
    g = _gold(spark, root)
    return sales.monthly_sales_approx(g.fact_sales, g.dim_date)


def quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue (rounded half up), units and distinct orders per year and quarter."""
    g = _gold(spark, root)
    return sales.quarterly_sales(g.fact_sales, g.dim_date)


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, distinct orders and active days per day of week (1 Sunday .. 7 Saturday)."""
    g = _gold(spark, root)
    return sales.sales_by_weekday(g.fact_sales, g.dim_date)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, distinct orders and lines per date key."""
    return sales.daily_sales(_gold(spark, root).fact_sales)


def monthly_sales_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct orders per month and currency, never converted or mixed."""
    return sales.monthly_sales_by_currency(_gold(spark, root).fact_sales)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, distinct orders and distinct products per category (case kept)."""
    g = _gold(spark, root)
    return sales.revenue_by_category(g.fact_sales, g.dim_product)


def returns_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and units in returned orders per category, and their ratio."""
    g = _gold(spark, root)
    return sales.returns_by_category(g.fact_sales, g.dim_product)


def supplier_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost at product unit cost, and gross margin per supplier of the fact."""
    g = _gold(spark, root)
    return sales.supplier_margin(g.fact_sales, g.dim_product, g.dim_supplier)


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, distinct orders and buying customers per customer country (case kept)."""
    g = _gold(spark, root)
    return sales.revenue_by_country(g.fact_sales, g.dim_customer)


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` products with the highest revenue, ties to the smaller product_id."""
    g = _gold(spark, root)
    return sales.top_products_by_revenue(g.fact_sales, g.dim_product)


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` customers with the highest revenue and their share of all revenue."""
    g = _gold(spark, root)
    return sales.top_customers_by_revenue(g.fact_sales, g.dim_customer)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime orders, revenue, first and last order time and mean order value per customer."""
    return sales.customer_order_summary(_gold(spark, root).fact_sales)


def inactive_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, revenue and last order time of products flagged inactive."""
    g = _gold(spark, root)
    return sales.inactive_product_sales(g.fact_sales, g.dim_product)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per number of lines, with the mean units of those orders."""
    return sales.basket_size_distribution(_gold(spark, root).fact_sales)


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """The twenty product pairs found together in the most orders, counted exactly."""
    return top_pairs(_gold(spark, root).fact_sales, "order_id", "product_id", k=20)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers active per cohort month and months since their first order."""
    return sales.customer_cohort_retention(_gold(spark, root).fact_sales)


def monthly_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers, first-time buyers and revenue per month."""
    return sales.monthly_active_buyers(_gold(spark, root).fact_sales)


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return sales.order_value_quantiles(_gold(spark, root).fact_sales)


def order_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Orders per year, month and status; NULL times and NULL statuses are their own groups."""
    return sales.order_status_breakdown(_silver(spark, root).orders)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 of every buying customer."""
    return customers.customer_rfm_scores(_gold(spark, root).fact_sales)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer over all sources, written as a Gold table and read back."""
    return _written(spark, customers.customer_360(_gold(spark, root)), "gold", "customer_360")


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per product category: the last four weeks beside their forecast, and the next four."""
    g = _gold(spark, root)
    return forecast.category_demand_forecast(g.fact_sales, g.dim_product)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales per combination of month, currency, category and country with all subtotals, written as a Gold table."""
    g = _gold(spark, root)
    return _written(spark, cube_of_sales(g.fact_sales, g.dim_product, g.dim_customer), "gold", "sales_cube")


# Payments and shipments ----------------------------------------------------


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's line total against what was paid, classified."""
    g = _gold(spark, root)
    return fulfilment.payment_reconciliation(g.silver.orders, g.fact_sales, g.silver.payments)


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders not cancelled with no successful payment, and their failed attempts."""
    s = _silver(spark, root)
    return fulfilment.unpaid_orders(s.orders, s.payments)


def duplicate_payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids held by two or more valid rows, with the copies and whether all are equal."""
    return fulfilment.duplicate_payment_report(_silver(spark, root).payments)


def payment_failure_rate_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failed attempts and their ratio per payment method (distinct rows)."""
    return fulfilment.payment_failure_rate_by_method(_silver(spark, root).payments)


def payment_method_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Successful payments and their amount per month and method (distinct rows)."""
    return fulfilment.payment_method_mix_monthly(_silver(spark, root).payments)


def payment_latency_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from order to its first successful payment, per method of that payment."""
    s = _silver(spark, root)
    return fulfilment.payment_latency_by_method(s.orders, s.payments)


def delivery_times_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: shipments, deliveries, delivery hours (mean, least, greatest), impossible times."""
    return fulfilment.delivery_times_by_carrier(_silver(spark, root).shipments)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shipments delivered more than ``days`` days after dispatch."""
    return fulfilment.late_deliveries(_silver(spark, root).shipments)


def orders_without_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Orders marked shipped or delivered with no valid shipment row."""
    s = _silver(spark, root)
    return fulfilment.orders_without_shipment(s.orders, s.shipments)


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """Per month of order: shipments, mean hours to dispatch, deliveries, mean hours to delivery."""
    s = _silver(spark, root)
    return fulfilment.order_fulfilment_times(s.orders, s.shipments)


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Every order from placement to delivery in one row, written as a Gold table."""
    s = _silver(spark, root)
    return _written(spark, delivery.order_lifecycle(s.orders, s.payments, s.shipments), "gold", "order_lifecycle")


def order_status_vs_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status disagrees with that of their latest shipment."""
    s = _silver(spark, root)
    return delivery.order_status_vs_shipment(s.orders, s.shipments)


def supplier_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: shipped and delivered sales lines, hours to delivery and the share that came late."""
    g = _gold(spark, root)
    return delivery.supplier_delivery_performance(g.fact_sales, g.silver.shipments, g.dim_supplier)


# Web behaviour -----------------------------------------------------------


def _events(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.deduplicated_events(_silver(spark, root).web_events)


def deduplicated_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid web events with repeated deliveries removed, one row per event_id."""
    return _events(spark, root)


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids held by two or more rows, with the number of copies and whether all are equal."""
    return behaviour.duplicate_event_report(_silver(spark, root).web_events)


def conversion_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date: sessions, sessions that viewed, added to cart and purchased, and customers."""
    return behaviour.conversion_funnel_daily(_events(spark, root))


def cart_abandonment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date of a session's first event: sessions with a cart addition and those never purchased."""
    return behaviour.cart_abandonment_daily(_events(spark, root))


def product_view_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Views, cart additions, purchases and purchases per view for each product."""
    return behaviour.product_view_to_purchase(_events(spark, root))


def device_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct customers per date and device (trimmed, lower-cased)."""
    return behaviour.device_mix_daily(_events(spark, root))


def event_type_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct customers and distinct products per date and event type."""
    return behaviour.event_type_daily_counts(_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session_id: customer, first and last event, duration, events, purchase flag."""
    return behaviour.session_summary(_events(spark, root))


def top_customers_by_events(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` customers with the most events and their share of all events."""
    return behaviour.top_customers_by_events(_events(spark, root))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per date: exact events and a HyperLogLog++ count of distinct customers."""
    return behaviour.approx_daily_unique_visitors(_silver(spark, root).web_events)


def customer_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's activity sessions split by more than ``gap_minutes`` of inactivity."""
    return behaviour.customer_session_windows(_events(spark, root))


def path_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Every order with what its customer did on the site since their previous order."""
    s = _silver(spark, root)
    return visits.path_to_purchase(s.orders, s.order_items, behaviour.deduplicated_events(s.web_events))


# Checks --------------------------------------------------------------------


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the nine raw sources as extracted."""
    return checks.source_row_counts(_silver(spark, root), RAW_TABLES)


def key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Key profile of each Silver table (valid rows for the file sources)."""
    return checks.key_uniqueness_check(_silver(spark, root))


def orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Orphan counts for every foreign key of the Silver model."""
    return checks.orphan_check(_silver(spark, root))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per dataset and failed rule."""
    return checks.reject_reason_summary(_silver(spark, root))


def rejected_rows_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per dataset, UTC date of the row's own timestamp, and failed rule."""
    return checks.rejected_rows_daily(_silver(spark, root))


def fact_date_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Date-key coverage of the four facts against the date dimension."""
    return checks.fact_date_coverage_check(_gold(spark, root))


def gold_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULL counts per column of every Gold table built from the extracts."""
    return checks.gold_table_profile(_gold(spark, root))


def customer_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Customers with two or more distinct extracted rows and which attributes differ."""
    return checks.customer_changes_report(_silver(spark, root).customers)


# Incremental loads and change feeds ----------------------------------------

ORDERS_FIRST_MARK = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
CUSTOMER_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def incremental_orders_load(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders after two high-water-mark runs (first mark 2026-06-01 UTC)."""
    s = _silver(spark, root)
    target = _lake(spark, "orders-incremental").path("silver", "orders")
    return changes.incremental_orders_load(spark, s.raw("orders"), target, ORDERS_FIRST_MARK)


def customer_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension built before 2026-04-01 UTC and merged with later rows."""
    target = _lake(spark, "customers-merge").path("gold", "dim_customer")
    return changes.customer_incremental_merge(spark, _silver(spark, root).customers, target, CUSTOMER_CUTOFF)


def incremental_sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report after a second load of changed orders only, beside each month's revenue before it."""
    g, lake = _gold(spark, root), _lake(spark, "sales-refresh")
    refresh = SalesRefresh(spark, lake.path("gold", "fact_sales"), lake.path("gold", "monthly_sales"))
    for upper in (ORDERS_FIRST_MARK, None):
        refresh.load(g.silver.orders, g.silver.order_items, g.dim_product, upper)
    return refresh.movement()


def incremental_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rows and changed keys of each Gold table after a second load that takes only rows from June 2026 on."""
    whole, lake = _silver(spark, root), _lake(spark, "warehouse-increments")
    warehouse = WarehouseIncrements(spark, lake)
    warehouse.load(ArrivedSilver(whole, ORDERS_FIRST_MARK), 1)
    first = warehouse.states()
    warehouse.load(ArrivedSilver(whole, ORDERS_FIRST_MARK, later=True), 2)
    jobs.publish_gold(spark, lake, WAREHOUSE_DB)
    return warehouse.growth(first)


def silver_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """The product change feed cleaned like Silver, one row per change_id, written and read back."""
    feed = changes.cleaned_product_changes(_silver(spark, root).sources.read(spark, "product_changes"))
    return _written(spark, feed, "silver", "product_changes")


def apply_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current products after the change feed: creates and updates upserted, deletes removed."""
    g = _gold(spark, root)
    return changes.apply_product_changes(g.dim_product, g.silver.sources.read(spark, "product_changes"))


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every product with valid_from, valid_to and is_current."""
    g = _gold(spark, root)
    return changes.product_history(g.dim_product, g.silver.sources.read(spark, "product_changes"))


def sales_at_product_version(spark: SparkSession, root: str) -> DataFrame:
    """Margin of every sales line by the product cost in force when it was ordered."""
    return changes.sales_at_product_version(_gold(spark, root).fact_sales, product_history(spark, root))


# Streaming -------------------------------------------------------------------


def _raw_stream(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """A stream over the raw extract ``{root}/{table}.parquet``, one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_stream(spark, str(path), schema=schema)
    return read_stream(spark, root, schema=schema, file_pattern=f"{table}.parquet")


def streaming_event_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """The Silver sink of the streaming event ingestion after the whole log."""
    configure_streaming(spark)
    paths = StreamPaths(run_folder(spark, "stream-events"))
    await_all(*ingest_stream(_raw_stream(spark, root, "web_events"), WEB_EVENTS, paths))
    return spark.read.parquet(paths.sink("web_events"))


def streaming_payment_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """The Silver sink of the streaming payment ingestion after the whole landing."""
    configure_streaming(spark)
    paths = StreamPaths(run_folder(spark, "stream-payments"))
    declared = text_schema(list(PAYMENTS.columns))
    await_all(*ingest_stream(_raw_stream(spark, root, "payments", declared), PAYMENTS, paths))
    return spark.read.parquet(paths.sink("payments"))


def streaming_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Valid events after the streaming dedup, one row per event_id."""
    configure_streaming(spark)
    paths = StreamPaths(run_folder(spark, "stream-dedup"))
    return spark.read.parquet(deduplicated_event_stream(spark, _raw_stream(spark, root, "web_events"), paths))


def streaming_hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid events per hour and event type, counted from the event stream."""
    configure_streaming(spark)
    paths = StreamPaths(run_folder(spark, "stream-hourly"))
    return read_totals(spark, hourly_event_counts_stream(_raw_stream(spark, root, "web_events"), paths))


def streaming_purchase_payment_match(spark: SparkSession, root: str) -> DataFrame:
    """Orders bought on the site with their first payment and failed attempts, from both streams."""
    configure_streaming(spark)
    paths = StreamPaths(run_folder(spark, "stream-purchases"))
    declared = text_schema(list(PAYMENTS.columns))
    events, payments = _raw_stream(spark, root, "web_events"), _raw_stream(spark, root, "payments", declared)
    return read_purchases(spark, match_purchases(events, payments, paths))


def streaming_open_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products left in each customer's cart after the whole event stream."""
    configure_streaming(spark)
    paths = StreamPaths(run_folder(spark, "stream-carts"))
    return read_open_carts(spark, follow_carts(_raw_stream(spark, root, "web_events"), paths))
