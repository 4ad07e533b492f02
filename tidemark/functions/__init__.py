"""Column expressions shared by the operators; all are built-in Spark functions."""

from tidemark.functions.dates import date_key, utc_date
from tidemark.functions.ordering import Order, asc, desc, sort_columns
from tidemark.functions.parse import to_decimal_double, to_long, to_utc_timestamp
from tidemark.functions.text import code, strip_spaces

__all__ = [
    "Order",
    "asc",
    "code",
    "date_key",
    "desc",
    "sort_columns",
    "strip_spaces",
    "to_decimal_double",
    "to_long",
    "to_utc_timestamp",
    "utc_date",
]
