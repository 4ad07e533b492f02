"""Text cleaning.

Only the ASCII space U+0020 counts as padding: tabs, no-break spaces and other
white space are data and stay. A value of spaces only becomes ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; case is kept, NULL stays NULL."""
    return F.trim(_col(c), F.lit(" "))


def code(c: str | Column) -> Column:
    """A code value (currency, status, method): stripped of spaces, then upper-cased."""
    return F.upper(strip_spaces(c))


def normalised_type(c: str | Column) -> Column:
    """An event type or device label: stripped of spaces, then lower-cased."""
    return F.lower(strip_spaces(c))
