"""As-of joins: the version of a record that was in force at a row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def at_version(rows: DataFrame, versions: DataFrame, key: str, at: str, *, start: str = "valid_from", end: str = "valid_to",
               spread: int = 16) -> DataFrame:
    """``rows`` with the columns of the version of ``key`` in force at time ``at``, NULL where there is none.

    A version is in force from ``start`` on and before ``end``; NULL means
    since ever and until now. Versions of a key must not overlap, so no row is
    lost or doubled. A key may hold a large share of the rows: they are dealt
    over ``spread`` copies of its versions, and so over as many tasks.
    """
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(spread)).cast("int")
    dealt = rows.withColumn("_part", part)
    copies = versions.withColumnsRenamed({key: "_key", start: "_start", end: "_end"}).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    in_force = F.col(at).isNotNull() & (F.col("_start").isNull() | (F.col("_start") <= F.col(at))) & (F.col("_end").isNull() | (F.col(at) < F.col("_end")))
    same = (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy"))
    return dealt.join(copies, same & in_force, "left").drop("_part", "_copy", "_key", "_start", "_end")
