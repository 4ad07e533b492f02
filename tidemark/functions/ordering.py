"""Orderings over several columns, each ascending or descending, NULLs first or last."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One component of an ordering."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def sort_columns(orders: list[Order]) -> list[Column]:
    """Sort expressions for ``orders``, in order."""
    out = []
    for o in orders:
        c = F.col(o.column)
        if o.descending:
            out.append(c.desc_nulls_last() if o.nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if o.nulls_last else c.asc_nulls_first())
    return out
