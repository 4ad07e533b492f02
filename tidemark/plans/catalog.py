"""The warehouse catalog: Gold tables registered by name over their files.

Tables are external (``USING PARQUET LOCATION``): dropping a registration
keeps the files, and registering never copies data. A registration whose
files moved is pointed at the new ones in one step, so readers always find the
table. Only a changed schema makes it be dropped and created again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, with its folder at ``location`` when given."""
    where = "" if location is None else " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def _location(spark: SparkSession, qualified: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def _normal_path(p: str) -> str:
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p.rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and _normal_path(a) == _normal_path(b)


def register_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Register Parquet files at ``path`` as ``database.name``; returns what was done.

    'created' for a new name, 'refreshed' when the registration already
    matches, 'moved' when only its location differed, 'replaced' when its
    schema did.
    """
    qualified = f"{_quote(database)}.{_quote(name)}"
    files_schema = spark.read.parquet(path).schema
    location = path.replace("'", "\\'")
    action = "created"
    if spark.catalog.tableExists(f"{database}.{name}"):
        same_schema = spark.table(qualified).schema == files_schema
        if same_schema:
            moved = not _same_path(_location(spark, qualified), path)
            if moved:
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {qualified}")
            return "moved" if moved else "refreshed"
        spark.sql(f"DROP TABLE {qualified}")
        action = "replaced"
    spark.sql(f"CREATE TABLE {qualified} USING PARQUET LOCATION '{location}'")
    return action


def list_tables(spark: SparkSession, database: str, names: list[str] | None = None) -> DataFrame:
    """Registered tables of a database with their column counts."""
    tables = [t.name for t in spark.catalog.listTables(database)]
    if names is not None:
        tables = [t for t in names if t in tables]
    rows = [(t, len(spark.table(f"{_quote(database)}.{_quote(t)}").columns)) for t in tables]
    return spark.createDataFrame(rows, "table_name string, column_count int")
