"""Lenient typed parsing of text columns.

A bad value becomes NULL and never fails the job, so validation rules can
reject the row instead. Each parser accepts exactly the shapes documented on
it; anything else is NULL, whatever Spark's casts would otherwise accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_spaces

# An optional sign followed by digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Plain decimal notation: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# 'yyyy-MM-dd HH:mm:ss', or the same with 'T' and a 'Z' or an offset. The
# patterns end at the true end of the text, so a trailing line break is no match.
TIMESTAMP_TEXT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2}))\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: str | Column) -> Column:
    """Text to a 64-bit integer after stripping U+0020; NULL unless sign and digits."""
    text = strip_spaces(_col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def to_decimal_double(c: str | Column) -> Column:
    """Decimal text ('-12.50') to a double; other text ('n/a') is NULL."""
    text = strip_spaces(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def to_utc_timestamp(c: str | Column) -> Column:
    """Timestamp text to a UTC timestamp.

    'yyyy-MM-dd HH:mm:ss' is read as UTC; ISO-8601 text with 'T' and 'Z' or an
    offset is converted to UTC. Anything else is NULL. The session time zone
    must be UTC (see ``tidemark.session``) for zone-less text to mean UTC.
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp"))
