"""Jobs that write: reruns, restarts, catalog registration, partitioning and compaction."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.plans import changes, jobs
from tidemark.plans.catalog import register_table
from tidemark.plans.gold import DIMENSION_KEYS, GOLD_TABLES
from tidemark.plans.silver import Silver
from tidemark.plans.specs import ALL_SPECS, FILE_SPECS
from tidemark.session import run_folder
from tidemark.functions.ordering import desc
from tidemark.sources.lake import Lake, add_changes, fold, manifest, read_table, read_version, write_table


@pytest.fixture(scope="module")
def built(spark, small_dir):
    lake = Lake(run_folder(spark, "test-build"))
    silver = Silver.at(spark, small_dir, split_reads=True)
    audit = {r["dataset"]: tuple(r)[1:] for r in jobs.ingest_file_sources(spark, silver, lake).collect()}
    jobs.ingest_database_sources(spark, silver, lake)
    counts = {r["table_name"]: r["rows"] for r in jobs.build_gold(spark, lake).collect()}
    return lake, silver, audit, counts


def canon(df):
    """Rows as a sortable multiset; NULLs compare by their text form."""
    return sorted(map(repr, df.collect()))


def table_rows(spark, path):
    return canon(read_table(spark, path))


def test_raw_equals_valid_plus_rejected(built):
    _, _, audit, _ = built
    for raw, valid, rejected in audit.values():
        assert raw == valid + rejected


def test_gold_invariants(spark, built):
    lake, _, _, counts = built
    for name, key in DIMENSION_KEYS.items():
        dim = lake.read(spark, "gold", name)
        assert dim.count() == dim.select(key).distinct().count() == counts[name]
    keys = lake.read(spark, "gold", "dim_date").select("date_key")
    for fact in ("fact_sales", "fact_payments", "fact_shipments", "fact_events"):
        f = lake.read(spark, "gold", fact).where(F.col("date_key").isNotNull())
        assert f.join(keys, "date_key", "left_anti").count() == 0


def test_rebuild_gives_the_same_tables(spark, built):
    lake, _, _, counts = built
    before = {t: table_rows(spark, lake.path("gold", t)) for t in ("dim_customer", "dim_date", "fact_sales")}
    again = {r["table_name"]: r["rows"] for r in jobs.build_gold(spark, lake).collect()}
    assert again == counts
    for t, rows in before.items():
        assert table_rows(spark, lake.path("gold", t)) == rows


def test_publish_registers_replaces_and_keeps_files(spark, built):
    lake, _, _, _ = built
    db = f"test_{uuid.uuid4().hex[:8]}"
    listed = {r["table_name"]: r["column_count"] for r in jobs.publish_gold(spark, lake, db).collect()}
    assert listed == {
        "dim_customer": 7, "dim_supplier": 4, "dim_product": 8, "dim_date": 8,
        "fact_sales": 12, "fact_payments": 10, "fact_shipments": 9, "fact_events": 9,
    }
    dates = lake.read(spark, "gold", "dim_date")
    assert register_table(spark, db, "dim_date", fold(spark, lake.path("gold", "dim_date"))) == "refreshed"
    other = Lake(run_folder(spark, "test-other"))
    fewer = other.write(dates.where("year = 2026"), "gold", "dim_date")
    assert register_table(spark, db, "dim_date", fewer) == "moved"
    assert canon(jobs.query_gold(spark, db, "SELECT DISTINCT year FROM dim_date")) == ["Row(year=2026)"]
    assert spark.catalog.currentDatabase() == "default"
    wider = other.write(dates.withColumn("more", F.lit(1)), "gold", "dim_date")
    assert register_table(spark, db, "dim_date", wider) == "replaced"
    assert jobs.monthly_sales_from_catalog(spark, db).count() > 0
    spark.sql(f"DROP TABLE {db}.dim_date")
    assert not spark.catalog.tableExists(f"{db}.dim_date")
    assert other.read(spark, "gold", "dim_date").count() > 0


def test_a_failed_write_keeps_the_old_table(spark):
    lake = Lake(run_folder(spark, "test-failed"))
    lake.write(spark.range(10), "silver", "numbers")
    # The second task fails after the first has written its rows.
    broken = spark.range(0, 20, 1, 2).select(F.when(F.col("id") < 15, F.col("id")).otherwise(
        F.raise_error(F.lit("unreadable row")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="unreadable row"):
        lake.write(broken, "silver", "numbers")
    assert lake.read(spark, "silver", "numbers").count() == 10
    lake.write(lake.read(spark, "silver", "numbers").where("id < 4"), "silver", "numbers")
    assert lake.read(spark, "silver", "numbers").count() == 4


def test_partitioned_fact_sales_prunes_partitions(spark, built):
    lake, _, _, counts = built
    fact = lake.read(spark, "gold", "fact_sales")
    path = Lake(run_folder(spark, "test-part")).path("gold", "fact_sales_by_month")
    per = jobs.write_partitioned_fact_sales(spark, fact, path)
    assert per.agg(F.sum("rows")).first()[0] == counts["fact_sales"]
    one = read_table(spark, path).where((F.col("year") == 2025) & (F.col("month") == 11))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    assert one.count() == fact.where((F.year("order_ts") == 2025) & (F.month("order_ts") == 11)).count()
    back = read_table(spark, path).drop("year", "month").select(*fact.columns)
    assert canon(back) == canon(fact)


def test_compaction_keeps_rows_and_cuts_files(spark, built):
    lake, _, _, counts = built
    scattered = Lake(run_folder(spark, "test-scattered"))
    for t in GOLD_TABLES:
        scattered.write(lake.read(spark, "gold", t).repartition(6), "gold", t)
    result = {r["table_name"]: r["rows"] for r in jobs.compact_gold_tables(spark, scattered).collect()}
    assert result == counts
    for t in GOLD_TABLES:
        assert len(scattered.read(spark, "gold", t).inputFiles()) == 1
        assert table_rows(spark, scattered.path("gold", t)) == table_rows(spark, lake.path("gold", t))


def test_compaction_keeps_partitions(spark):
    path = Lake(run_folder(spark, "test-compact-parts")).path("gold", "numbers")
    rows = spark.range(0, 3000, 1, 6).select("id", (F.col("id") % 3).cast("int").alias("part"))
    write_table(rows, path, partition_by=["part"])
    assert len(read_table(spark, path).inputFiles()) == 18
    assert jobs.compact_table(spark, path) == 3000
    folder = fold(spark, path)
    assert jobs.partition_columns(spark, folder) == ["part"]
    assert len(spark.read.parquet(folder).inputFiles()) == 3
    assert canon(spark.read.parquet(folder)) == canon(rows)


def test_incremental_orders_load_reruns_are_no_ops(spark, small_dir):
    silver = Silver.at(spark, small_dir)
    target = Lake(run_folder(spark, "test-orders-hwm")).path("silver", "orders")
    result = changes.incremental_orders_load(spark, silver.raw("orders"), target, dt.datetime(2026, 6, 1))
    assert canon(result) == canon(silver.orders)
    load = changes.HighWaterMarkLoad(spark, target, "order_id", "updated_at")
    before = manifest(spark, target)
    assert not load.run(silver.cleaned("orders"))
    assert manifest(spark, target) == before


def test_incremental_load_stores_only_changed_rows(spark):
    target = Lake(run_folder(spark, "test-hwm")).path("silver", "numbers")
    load = changes.HighWaterMarkLoad(spark, target, "id", "at")
    first = spark.range(100).select("id", F.lit("old").alias("v"), F.lit(dt.datetime(2026, 1, 1)).alias("at"))
    later = spark.createDataFrame([(7, "new", dt.datetime(2026, 1, 2)), (200, "new", dt.datetime(2026, 1, 3))], first.schema)
    assert load.run(first) and load.run(first.union(later))
    assert read_version(spark, target, 2).count() == 2
    expected = canon(first.where("id <> 7").union(later))
    assert canon(read_table(spark, target)) == expected
    # Rows of a run that stopped before its commit aren't seen.
    later.withColumn("v", F.lit("unfinished")).write.parquet(f"{target}/version=3")
    assert canon(read_table(spark, target)) == expected
    assert canon(spark.read.parquet(fold(spark, target))) == canon(read_table(spark, target)) == expected
    assert fold(spark, target) == fold(spark, target)
    assert not load.run(first.union(later))


def test_changed_rows_replace_all_older_rows_of_their_key(spark):
    path = f"{run_folder(spark, 'test-changes')}/lines"
    schema = "k long, v string"
    add_changes(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], schema), path, ["k"])
    add_changes(spark.createDataFrame([(1, "e"), (3, "f"), (3, "g")], schema), path, ["k"])
    add_changes(spark.createDataFrame([(3, "h"), (None, "i")], schema), path, ["k"])
    assert {tuple(r) for r in read_table(spark, path).collect()} == {(1, "e"), (2, "c"), (3, "h"), (None, "i")}
    assert {tuple(r) for r in read_table(spark, path, 1).collect()} == {(1, "a"), (1, "b"), (2, "c"), (None, "d")}
    ordered = f"{run_folder(spark, 'test-ordered')}/rows"
    for rows in ([(1, "m"), (2, "m")], [(1, "a"), (2, "z")], [(2, "b"), (4, "q")]):
        add_changes(spark.createDataFrame(rows, schema), ordered, ["k"], [desc("v")])
    assert {tuple(r) for r in read_table(spark, ordered).collect()} == {(1, "m"), (2, "z"), (4, "q")}


def test_every_reader_sees_whole_tables_after_incremental_loads(spark, small_dir):
    silver = Silver.at(spark, small_dir)
    lake = Lake(run_folder(spark, "test-whole"))
    jobs.ingest_all(spark, silver, lake)
    orders = lake.path("silver", "orders")
    before = lake.read(spark, "silver", "orders").where("updated_at <= '2026-06-01'")
    write_table(before, orders, marks={"mark": int(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)})
    assert changes.HighWaterMarkLoad(spark, orders, "order_id", "updated_at").run(silver.cleaned("orders"))
    assert canon(lake.read(spark, "silver", "orders")) == canon(silver.orders)
    counts = {r["table_name"]: r["rows"] for r in jobs.build_gold(spark, lake).collect()}
    assert lake.read(spark, "gold", "fact_sales").select("order_id").distinct().count() == silver.order_items.join(
        silver.orders, "order_id").select("order_id").distinct().count()
    changes.customer_incremental_merge(spark, silver.customers, lake.path("gold", "dim_customer"), dt.datetime(2026, 4, 1))
    assert lake.read(spark, "gold", "dim_customer").count() == counts["dim_customer"]
    db = f"test_{uuid.uuid4().hex[:8]}"
    jobs.publish_gold(spark, lake, db)
    assert spark.table(f"{db}.dim_customer").count() == counts["dim_customer"]


def test_customer_merge_equals_rebuild_and_remerge_is_no_op(spark, small_dir):
    from tidemark.operators.merge import merge_latest
    from tidemark.plans.gold import CUSTOMER_ORDER, dim_customer

    silver = Silver.at(spark, small_dir)
    target = Lake(run_folder(spark, "test-customers")).path("gold", "dim_customer")
    merged = changes.customer_incremental_merge(spark, silver.customers, target, dt.datetime(2026, 4, 1))
    assert canon(merged) == canon(dim_customer(silver.customers))
    batch = silver.customers.where(F.col("updated_at") >= F.lit(dt.datetime(2026, 4, 1)))
    assert canon(merge_latest(merged, batch, ["customer_id"], CUSTOMER_ORDER)) == canon(merged)


def content(df):
    """Columns, number of rows and sum of the rows' hashes: equal for equal multisets of rows."""
    text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.columns, *df.agg(F.count("*"), F.sum(F.xxhash64(text).cast("decimal(20,0)"))).first()


def test_batches_add_up_to_a_full_load_in_either_order(spark, odd_dir, monkeypatch):
    from tidemark.plans import increments

    whole, full = Silver.at(spark, odd_dir), Lake(run_folder(spark, "test-full"))
    jobs.ingest_all(spark, whole, full)
    jobs.build_gold(spark, full)
    limit = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    early, late = (increments.ArrivedSilver(whole, limit, later) for later in (False, True))
    tables = [(zone, s.name) for zone, specs in (("silver", ALL_SPECS), ("rejected", FILE_SPECS)) for s in specs] + [("gold", t) for t in GOLD_TABLES]
    expected = {(zone, name): content(full.read(spark, zone, name)) for zone, name in tables}
    for batches in ((early, late), (late, early)):
        lake = Lake(run_folder(spark, "test-batches"))
        warehouse = increments.WarehouseIncrements(spark, lake)
        warehouse.load(batches[0], 1)
        # The second batch stops before it reaches the sales fact.
        monkeypatch.setattr(warehouse, "_touched_sales", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.load(batches[1], 2)
        monkeypatch.undo()
        warehouse.load(batches[1], 2)
        done = warehouse.states()
        warehouse.load(batches[1], 2)
        assert warehouse.states() == done
        for zone, name in tables:
            assert content(lake.read(spark, zone, name)) == expected[zone, name], (zone, name)


def test_gold_takes_a_batch_from_silver_as_stored(spark, small_dir):
    from tidemark.plans import increments

    batch, lake = Silver.at(spark, small_dir), Lake(run_folder(spark, "test-stored"))
    warehouse = increments.WarehouseIncrements(spark, lake)
    first, again = warehouse._load_silver(batch, 1), warehouse._load_silver(batch, 1)
    for name in ("payments", "order_items"):
        assert all("/silver/" in file for file in first.table(name).inputFiles())
        # Nothing was stored the second time, so the rows come from the sources.
        assert not any("/silver/" in file for file in again.table(name).inputFiles())
        assert content(first.table(name)) == content(again.table(name)) == content(batch.table(name))
