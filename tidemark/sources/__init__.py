"""Readers and writers: landed files, database tables and the lake's zones."""

from tidemark.sources.database import (
    DatabaseTable,
    key_range_predicates,
    read_database_table,
)
from tidemark.sources.files import (
    FileSource,
    describe,
    preview,
    read_avro,
    read_csv,
    read_source,
)
from tidemark.sources.lake import Lake, write_table

__all__ = [
    "DatabaseTable",
    "FileSource",
    "Lake",
    "describe",
    "key_range_predicates",
    "preview",
    "read_avro",
    "read_csv",
    "read_database_table",
    "read_source",
    "write_table",
]
