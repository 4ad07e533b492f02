"""The warehouse jobs: ingestion, Gold build, publication, refresh and maintenance.

Each job reads only what the previous one wrote and replaces its outputs in
full, so rerunning a job, or the whole chain from any stage, gives the same
tables. Row counts come from ``observe`` on the writes themselves, with no
extra pass over the data.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from typing import Any
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.facts import build_sales_fact
from tidemark.operators.validate import passes, tag_rejects
from tidemark.plans import sales
from tidemark.plans.catalog import ensure_database, list_tables, register_table
from tidemark.plans.gold import GOLD_CTES, GOLD_TABLES, Gold
from tidemark.plans.silver import Silver, WrittenSilver
from tidemark.plans.specs import DATABASE_SPECS, FILE_SPECS, ORDERS
from tidemark.sources.lake import Lake, file_system, fold, manifest, write_table


def _write_counted(df: DataFrame, path: str, name: str, **kwargs) -> int:
    """Write ``df`` to ``path`` and return the number of rows written."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, **kwargs)
    return int(obs.get["rows"])


def run_concurrently(tasks: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run independent write jobs at the same time and return their results by name.

    Spark schedules jobs submitted from several driver threads side by side,
    so tables that do not depend on each other share the executors instead
    of waiting in line. The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def ingest_file_sources(spark: SparkSession, silver: Silver, lake: Lake) -> DataFrame:
    """Land payments, shipments and web events as Silver and rejected tables, with counts.

    Returns dataset, raw_rows, valid_rows, rejected_rows. The raw and valid
    counts are observed on the valid-side write, before its filter, and the
    rejected count on the rejected-side write, so raw = valid + rejected is a
    real check across two jobs rather than a sum; the job fails if it does
    not hold. Both sides are replaced, the rejected one even when empty. The
    six writes are independent and run concurrently.
    """
    observed = {}
    tasks = {}
    for spec in FILE_SPECS:
        cleaned = silver.cleaned(spec.name)
        rules = spec.rules()
        ok = passes(rules)
        obs = Observation(f"raw_{spec.name}_{uuid.uuid4().hex[:8]}")
        observed[spec.name] = obs
        valid = cleaned.observe(obs, F.count(F.lit(1)).alias("raw"), F.count_if(ok).alias("valid")).where(ok)
        rejected = tag_rejects(cleaned.where(~ok), rules)
        tasks[f"valid:{spec.name}"] = (
            lambda df=valid, path=lake.path("silver", spec.name): write_table(df, path)
        )
        tasks[f"rejected:{spec.name}"] = (
            lambda df=rejected, path=lake.path("rejected", spec.name), name=f"rejected_{spec.name}": (
                _write_counted(df, path, name)
            )
        )
    counts = run_concurrently(tasks)
    rows = []
    for spec in FILE_SPECS:
        metrics = observed[spec.name].get
        raw, valid, rejected = int(metrics["raw"]), int(metrics["valid"]), counts[f"rejected:{spec.name}"]
        if raw != valid + rejected:
            raise RuntimeError(f"{spec.name}: {raw} raw rows but {valid} valid and {rejected} rejected")
        rows.append((spec.name, raw, valid, rejected))
    return spark.createDataFrame(rows, "dataset string, raw_rows bigint, valid_rows bigint, rejected_rows bigint")


def ingest_database_sources(spark: SparkSession, silver: Silver, lake: Lake) -> DataFrame:
    """Extract the five database tables to Silver and report the rows written.

    ``silver`` should read with ``split_reads`` so that orders and order
    lines held in a database come in parallel key ranges.
    """
    tasks = {
        spec.name: (
            lambda df=silver.table(spec.name), path=lake.path("silver", spec.name), name=f"silver_{spec.name}": (
                _write_counted(df, path, name)
            )
        )
        for spec in DATABASE_SPECS
    }
    counts = run_concurrently(tasks)
    return spark.createDataFrame([(s.name, counts[s.name]) for s in DATABASE_SPECS], "dataset string, rows bigint")


def extract_orders_by_key_range(
    spark: SparkSession,
    silver: Silver,
    lake: Lake,
    ranges: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Read orders in ``ranges`` key ranges of order_id, standardise, and replace Silver orders.

    The ranges are applied to a Parquet extract too, each as its own scan,
    so the range logic is exercised whatever the source.
    """
    raw = silver.sources.read(spark, ORDERS.source, "order_id", ranges, lower_bound, upper_bound, split_extract=True)
    return spark.read.parquet(lake.write(ORDERS.clean(raw), "silver", "orders"))


def build_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build the eight Gold tables from the lake's Silver tables; returns rows per table.

    Tables are written concurrently. The sales fact waits for the product
    dimension and joins its written files, so Spark sees their true size when
    it chooses between a broadcast and a shuffle.
    """
    derived = Gold(WrittenSilver(spark, lake))
    written = Gold(lake=lake, spark=spark)
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> int:
        return _write_counted(df, lake.path("gold", name), name)

    def products_then_sales() -> int:
        counts["dim_product"] = write("dim_product", derived.dim_product)
        fact = build_sales_fact(derived.silver.order_items, derived.silver.orders, written.dim_product)
        return write("fact_sales", fact)

    tasks = {
        name: (lambda name=name: write(name, derived.table(name)))
        for name in GOLD_TABLES
        if name not in ("dim_product", "fact_sales")
    }
    tasks["fact_sales"] = products_then_sales
    counts.update(run_concurrently(tasks))
    rows = [(t, counts[t]) for t in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def publish_gold(spark: SparkSession, lake: Lake, database: str) -> DataFrame:
    """Register the eight Gold tables in ``database`` and list them with column counts.

    A new database gets its folder beside the lake's zones; the tables are
    external and stay where the Gold build wrote them. Changes added to a table
    since are merged into one version first, so SQL users see all of its rows.
    """
    ensure_database(spark, database, f"{lake.root.rstrip('/')}/catalog/{database}.db")
    for name in GOLD_TABLES:
        register_table(spark, database, name, fold(spark, lake.path("gold", name)))
    return list_tables(spark, database, list(GOLD_TABLES))


def query_gold(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """The answer to analyst SQL that names the tables registered in ``database`` without qualifying them."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)


def monthly_sales_from_catalog(spark: SparkSession, database: str) -> DataFrame:
    """The monthly sales report over the registered Gold tables."""
    return sales.monthly_sales(spark.table(f"{database}.fact_sales"), spark.table(f"{database}.dim_date"))


def ingest_all(spark: SparkSession, silver: Silver, lake: Lake) -> None:
    """Run the file ingestion and the database extraction side by side (they share no table)."""
    run_concurrently(
        {
            "files": lambda: ingest_file_sources(spark, silver, lake).count(),
            "database": lambda: ingest_database_sources(spark, silver, lake).count(),
        }
    )


def warehouse_refresh(spark: SparkSession, silver: Silver, lake: Lake, database: str) -> DataFrame:
    """Raw sources to the monthly report: ingest and extract, build Gold, publish, report.

    Each stage reads only what the previous one wrote, so a restart from any
    stage gives the same tables and report.
    """
    ingest_all(spark, silver, lake)
    build_gold(spark, lake)
    publish_gold(spark, lake, database)
    return monthly_sales_from_catalog(spark, database)


def write_partitioned_fact_sales(spark: SparkSession, fact_sales: DataFrame, path: str) -> DataFrame:
    """Write the sales fact partitioned by UTC year and month of order_ts; rows per partition.

    Lines without order_ts land in the partition with NULL year and month. A
    filter on year and month then reads only that partition's folder. Rows
    are range-partitioned on (year, month, order_item_id) first: Spark samples
    the keys, so a large month is spread over many tasks while each task
    holds one month or a few, and writes few files.
    """
    by_month = fact_sales.withColumns({"year": F.year("order_ts"), "month": F.month("order_ts")})
    clustered = by_month.repartitionByRange("year", "month", "order_item_id")
    back = spark.read.parquet(write_table(clustered, path, partition_by=["year", "month"]))
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Columns that the files below ``folder`` are partitioned by, from the outside in."""
    fs, path = file_system(spark, folder)
    columns = []
    while True:
        below = [s.getPath() for s in fs.listStatus(path) if s.isDirectory() and "=" in s.getPath().getName()]
        if not below:
            return columns
        path = below[0]
        columns.append(path.getName().split("=")[0])


def compact_table(spark: SparkSession, path: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite the table at ``path`` into about size / ``target_bytes`` files; returns its rows.

    The files form a new version, so readers keep the old ones until all are
    written. A partitioned table stays so, with at most one more file per
    partition: rows are dealt in ranges of its partition columns, and a large
    partition spreads over several ranges.
    """
    folder = fold(spark, path)
    df = spark.read.parquet(folder)
    fs, hadoop_path = file_system(spark, folder)
    files = max(1, math.ceil(fs.getContentSummary(hadoop_path).getLength() / target_bytes))
    by = partition_columns(spark, folder)
    if by:
        rows = df.repartitionByRange(files, *by, F.xxhash64(*[c for c in df.columns if c not in by]))
    else:
        rows = df.coalesce(files)
    return _write_counted(rows, path, f"compact_{files}", partition_by=by, marks=manifest(spark, path).marks)


def compact_gold_tables(
    spark: SparkSession, lake: Lake, database: str | None = None, target_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Compact every Gold table of ``lake`` in place; rows per table.

    With ``database`` each registration moves to the compacted files as well.
    """
    rows = []
    for name in GOLD_TABLES:
        path = lake.path("gold", name)
        rows.append((name, compact_table(spark, path, target_bytes)))
        if database is not None:
            register_table(spark, database, name, fold(spark, path))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# Reference SQL (DuckDB) for the jobs' reports.

PARTITIONED_FACT_SALES_COUNTS_SQL = f"""
WITH {GOLD_CTES}
SELECT CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month, count(*) AS rows
FROM fact_sales GROUP BY 1, 2
"""

PUBLISHED_TABLES_SQL = """
SELECT * FROM (VALUES ('dim_customer', 7), ('dim_supplier', 4), ('dim_product', 8), ('dim_date', 8),
                      ('fact_sales', 12), ('fact_payments', 10), ('fact_shipments', 9), ('fact_events', 9))
  AS t(table_name, column_count)
"""
