"""Standardisation: trim text, normalise codes and type text columns in place."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from tidemark.functions.parse import to_decimal_double, to_long, to_utc_timestamp
from tidemark.functions.text import code, normalised_type, strip_spaces


def standardize(
    df: DataFrame,
    trim: Iterable[str] = (),
    codes: Iterable[str] = (),
    lower: Iterable[str] = (),
    longs: Iterable[str] = (),
    doubles: Iterable[str] = (),
    timestamps: Iterable[str] = (),
) -> DataFrame:
    """Clean columns in place, keeping every other column and the column order.

    * ``trim``: strip U+0020 padding, keep case
    * ``codes``: strip, then upper-case
    * ``lower``: strip, then lower-case
    * ``longs``: strip, then read as a 64-bit integer (sign and digits only)
    * ``doubles``: read decimal text as a double
    * ``timestamps``: read timestamp text as UTC; columns already typed as
      timestamps are left alone

    Bad values become NULL rather than failing. One ``withColumns`` keeps the
    whole standardisation in a single projection.
    """
    types = dict(df.dtypes)
    changes: dict[str, Column] = {}
    for c in trim:
        changes[c] = strip_spaces(c)
    for c in codes:
        changes[c] = code(c)
    for c in lower:
        changes[c] = normalised_type(c)
    for c in longs:
        changes[c] = to_long(c) if types[c] == "string" else df[c].cast("bigint")
    for c in doubles:
        changes[c] = to_decimal_double(c) if types[c] == "string" else df[c].cast("double")
    for c in timestamps:
        if types[c] == "string":
            changes[c] = to_utc_timestamp(c)
        elif types[c] != "timestamp":
            changes[c] = df[c].cast("timestamp")
    return df.withColumns(changes) if changes else df
