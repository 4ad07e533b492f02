"""Where the shop's raw datasets are read from.

``Sources`` maps each raw dataset to a file source or a database table. The
default layout, ``Sources.extracts(root)``, reads one Parquet extract per
dataset at ``{root}/{name}.parquet``: the database tables as extracted, the
CSV landings as text columns, the event log with its embedded schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.database import DatabaseTable, read_database_table
from tidemark.sources.files import FileSource, read_source

RAW_TABLES = (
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


@dataclass(frozen=True)
class Sources:
    """The location and format of every raw dataset."""

    tables: dict[str, FileSource | DatabaseTable] = field(default_factory=dict)

    @staticmethod
    def extracts(root: str) -> Sources:
        root = root.rstrip("/")
        return Sources({t: FileSource(f"{root}/{t}.parquet", "parquet") for t in RAW_TABLES})

    def with_source(self, name: str, source: FileSource | DatabaseTable) -> Sources:
        tables = dict(self.tables)
        tables[name] = source
        return Sources(tables)

    def read(
        self,
        spark: SparkSession,
        name: str,
        range_key: str | None = None,
        ranges: int = 1,
        lower_bound: int | None = None,
        upper_bound: int | None = None,
        split_extract: bool = False,
    ) -> DataFrame:
        """Read a raw dataset as it lies.

        Database tables are read in ``ranges`` ranges of ``range_key``; a
        Parquet extract only when ``split_extract`` asks for it.
        """
        source = self.tables[name]
        if isinstance(source, DatabaseTable):
            return read_database_table(spark, source, range_key, ranges, lower_bound, upper_bound, split_extract)
        if split_extract and range_key and ranges > 1 and source.format == "parquet":
            extract = DatabaseTable(name, path=source.path)
            return read_database_table(spark, extract, range_key, ranges, lower_bound, upper_bound, True)
        return read_source(spark, source)
