"""Calendar helpers. All dates are UTC calendar dates (the session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(ts))


def date_key(ts_or_date: str | Column) -> Column:
    """The integer key yyyymmdd of a timestamp's or date's calendar date; NULL gives NULL.

    Arithmetic on year, month and day keeps the expression numeric, with no
    string formatting in the hot path.
    """
    d = F.to_date(_col(ts_or_date))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
