"""As-of joins, rank scores, the forecast, and jobs that keep or check a loaded warehouse, on made-up rows and small tables."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators.following import US_PER_DAY, with_next
from tidemark.operators.ranks import rank_score, score_limits
from tidemark.operators.versions import at_version
from tidemark.plans import forecast, jobs, recovery
from tidemark.plans.gold import Gold
from tidemark.plans.sales_refresh import SalesRefresh
from tidemark.plans.silver import Silver
from tidemark.session import run_folder
from tidemark.sources.lake import Lake, manifest, write_table


def canon(df):
    """Rows as a sortable multiset; NULLs compare by their text form."""
    return sorted(map(repr, df.collect()))


def day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_each_row_meets_the_version_of_its_time(spark):
    rng = random.Random(5)
    versions = []
    for key in range(6):
        edges = sorted(rng.sample(range(40), 5))
        bounds = [None, *map(day, edges), None]
        # The third interval is a gap, as after a deletion.
        versions += [(key, a, b, f"{key}.{n}") for n, (a, b) in enumerate(zip(bounds, bounds[1:])) if n != 2]
    rows = [(n, rng.choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 9, None]), rng.choice([day(rng.randrange(45)), None, day(rng.randrange(45))])) for n in range(500)]
    got = at_version(spark.createDataFrame(rows, "id long, key long, at timestamp"),
                     spark.createDataFrame(versions, "key long, valid_from timestamp, valid_to timestamp, name string"), "key", "at")
    assert got.columns == ["id", "key", "at", "name"]

    def in_force(key, at):
        return next((n for k, a, b, n in versions if k == key and at and (a is None or a <= at) and (b is None or at < b)), None)

    assert {r["id"]: r["name"] for r in got.collect()} == {n: in_force(k, at) for n, k, at in rows}
    assert got.count() == len(rows)


@pytest.mark.parametrize("bucket_days", [1, 7, 1000])
def test_each_row_meets_the_next_moment_of_its_key(spark, bucket_days):
    rng = random.Random(bucket_days)
    moments = [(n, rng.choice([0, 0, 0, 1, 2, None]), rng.choice([None, *[day(rng.randrange(40)) for _ in range(9)]])) for n in range(60)]
    rows = [(n, rng.choice([0, 0, 0, 1, 2, 3, None]), rng.choice([None, *[day(rng.randrange(45)) for _ in range(9)]])) for n in range(400)]
    got = with_next(spark.createDataFrame(rows, "id long, key long, at timestamp"), spark.createDataFrame(moments, "next long, key long, due timestamp"),
                    "key", "at", "due", "next", bucket_us=bucket_days * US_PER_DAY)
    assert got.columns == ["id", "key", "at", "next"]

    def following(key, at):
        return min(((due, n) for n, k, due in moments if k == key and due and due >= at), default=(None, None))[1]

    assert sorted(map(tuple, got.select("id", "next").collect())) == [(n, following(k, at)) for n, k, at in rows if k is not None and at]


@pytest.mark.parametrize("count", [0, 1, 7, 400])
def test_rank_scores_equal_a_plain_ranking(spark, count):
    rng = random.Random(count)
    rows = [(rng.choice([None, 1, 1, 1, 2, rng.randrange(100)]), rng.randrange(5)) for _ in range(count)]
    df = spark.createDataFrame(rows, "a long, b long")
    measures = {"a": F.col("a"), "b": F.col("b")}
    limits = score_limits(df, measures, 5)
    got = df.select("a", "b", *[rank_score(value, limits[name]).alias(f"{name}_score") for name, value in measures.items()])

    def scores(column):
        low = [-1 if r[column] is None else r[column] for r in rows]
        return [1 + 5 * sum(other < value for other in low) // count for value in low]

    assert canon(got.select("a", "b", "a_score", "b_score")) == sorted(
        f"Row(a={a}, b={b}, a_score={x}, b_score={y})" for (a, b), x, y in zip(rows, scores(0), scores(1)))


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    silver = Silver.at(spark, small_dir)
    lake = Lake(run_folder(spark, "test-upkeep"))
    jobs.ingest_all(spark, silver, lake)
    jobs.build_gold(spark, lake)
    return silver, lake


def test_a_refresh_that_stopped_half_way_is_finished_and_repeats_change_nothing(spark, small_dir):
    gold = Gold.at(spark, small_dir)
    silver, lake = gold.silver, Lake(run_folder(spark, "test-refresh"))
    refresh = SalesRefresh(spark, lake.path("gold", "fact_sales"), lake.path("gold", "monthly_sales"))
    source = silver.orders, silver.order_items, gold.dim_product
    refresh.load(*source, dt.datetime(2026, 6, 1))
    # The second load stops after the fact; the next run has no new orders and corrects the report.
    refresh.load_fact(*source)
    refresh.load(*source)
    assert canon(lake.read(spark, "gold", "fact_sales").select(*gold.fact_sales.columns)) == canon(gold.fact_sales)
    moved = canon(refresh.movement())
    rewritten = spark.read.parquet(f"{refresh.report_path}/version=2").count()
    assert rewritten == refresh.movement().where("changed_orders > 0").count()
    states = manifest(spark, refresh.fact_path), manifest(spark, refresh.report_path)
    refresh.load(*source)
    assert (manifest(spark, refresh.fact_path), manifest(spark, refresh.report_path)) == states
    assert canon(refresh.movement()) == moved


def test_an_order_that_moves_leaves_its_old_month(spark):
    orders = "order_id long, customer_id long, order_ts timestamp, status string, currency string, updated_at timestamp"
    lines = spark.createDataFrame([(1, 1, 5, 2), (2, 1, 6, 1), (3, 2, 5, 4)], "order_item_id long, order_id long, product_id long, quantity int")
    lines = lines.withColumn("unit_price", F.lit(10).cast("decimal(12,2)"))
    products = spark.createDataFrame([(5, 50)], "product_id long, supplier_id long")
    root = run_folder(spark, "test-moved")
    refresh = SalesRefresh(spark, f"{root}/fact", f"{root}/report")
    first = [(1, 1, day(0), "PAID", "EUR", day(1)), (2, 1, day(40), "PAID", "EUR", day(41))]
    refresh.load(spark.createDataFrame(first, orders), lines, products)
    refresh.load(spark.createDataFrame([(1, 1, day(41), "PAID", "EUR", day(50)), first[1]], orders), lines, products)
    assert [tuple(r) for r in refresh.movement().select("month", "units_sold", "orders_count", "revenue_before", "changed_orders").collect()] == [
        (2, 7, 2, 40, 1)]


def test_recovery_repeats_without_recovering_twice(spark, loaded):
    _, lake = loaded
    runs = []
    for _ in range(2):
        found = canon(recovery.recover_rejected_rows(spark, lake))
        runs.append([found] + [canon(lake.read(spark, zone, f"corrected_{name}")) for zone in ("silver", "rejected") for name in recovery.RECOVERABLE])
    assert runs[0] == runs[1] and runs[0][0]
    assert lake.read(spark, "silver", "corrected_payments").where("customer_id IS NULL").count() == 0


def test_the_audit_notices_lost_and_doubled_rows(spark, loaded):
    silver, lake = loaded
    db = f"test_{uuid.uuid4().hex[:8]}"
    kept = {name: lake.read(spark, "gold", name) for name in ("fact_sales", "dim_customer")}
    write_table(kept["fact_sales"].where("order_item_id % 2 = 0"), lake.path("gold", "fact_sales"))
    write_table(kept["dim_customer"].union(kept["dim_customer"].limit(1)), lake.path("gold", "dim_customer"))
    jobs.publish_gold(spark, lake, db)
    wrong = {r.gold_table for r in recovery.warehouse_load_audit(spark, silver, lake, db).where("NOT balanced").collect()}
    assert wrong == {"fact_sales", "dim_customer"}


def test_forecasts_follow_weekdays_and_ignore_the_future(spark):
    # Made-up sales: category A sells ten times as much on the first day of each week, B only in the last week.
    rows = [(1, day(n), 100 if n % 7 == 0 else 10) for n in range(140)] + [(2, day(n), 500) for n in range(134, 140)]
    products = spark.createDataFrame([(1, "a"), (2, "B")], "product_id long, category string")
    found = {}
    for factor in (1, 9):
        changed = [(p, at, units * (factor if at >= day(112) else 1)) for p, at, units in rows]
        got = forecast.category_demand_forecast(spark.createDataFrame(changed, "product_id long, order_ts timestamp, quantity int"), products)
        found[factor] = {(r.category, (r.date - day(0).date()).days): (r.actual_units, r.forecast_units) for r in got.collect()}
    assert set(found[1]) == {(c, n) for c in "AB" for n in range(112, 168)}
    assert all(found[1][k][1] == found[9][k][1] for k in found[1] if k[1] < 140)
    assert found[1]["A", 112][0] == 100 and found[1]["A", 112][1] > 3 * found[1]["A", 113][1]
    assert found[1]["B", 120] == (0, 0.0) and found[1]["B", 150][0] is None and found[1]["B", 150][1] > 0


def test_forecasts_without_sales_are_empty(spark):
    sales = spark.createDataFrame([(1, None, 3)], "product_id long, order_ts timestamp, quantity int")
    assert forecast.category_demand_forecast(sales, spark.createDataFrame([(1, "a")], "product_id long, category string")).count() == 0


def test_forecast_error_is_close_to_the_plain_mean_or_better(spark, small_dir):
    gold = Gold.at(spark, small_dir)
    rows = forecast.category_demand_forecast(gold.fact_sales, gold.dim_product).collect()
    daily, last = forecast.daily_units(gold.fact_sales, gold.dim_product)
    plain = {r.category: sum(r.units[56:84]) / 28 for r in daily.collect()}
    past = [r for r in rows if r.date <= last]
    assert sum((r.forecast_units - r.actual_units) ** 2 for r in past) <= 1.2**2 * sum((plain[r.category] - r.actual_units) ** 2 for r in past)
    assert 0.5 < sum(r.forecast_units for r in rows if r.date > last) / sum(r.actual_units for r in past) < 2
