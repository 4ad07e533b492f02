"""Exact rank scores over a whole table without sorting it in one task."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder


def score_limits(df: DataFrame, measures: dict[str, Column], levels: int) -> dict[str, list]:
    """Per measure the values at which scores 2 to ``levels`` begin.

    A row's score is 1 plus the whole part of levels * b / n, where b of the n
    rows have a strictly lower value; NULL is lower than any value. Equal
    values are counted first. The counts are dealt out by ranges of the value,
    added up within each range and offset by the ranges before it, so no task
    sees them all. A limit that no value reaches is None. Measures must fit
    decimal(38,2).
    """
    n = df.count()
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("decimal(38,2)").alias("value")) for name, value in measures.items()])
    counts = df.select(F.inline(pairs)).groupBy("measure", "value").agg(F.count("*").alias("held"))
    # The ranges come from a sample, so they are written once and not drawn again.
    path = run_folder(df.sparkSession, f"ranges-{uuid.uuid4().hex[:6]}")
    counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    before = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("measure", "range").agg(F.sum("held").alias("held")).select(
        "measure", "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = ranged.withColumn("lower", F.coalesce(F.sum("held").over(inside), F.lit(0))).join(offsets, ["measure", "range"])
    lower = lower.withColumn("lower", F.col("lower") + F.col("offset"))
    starts = [F.min(F.when(F.col("lower") >= math.ceil(n * k / levels), F.col("value"))).alias(f"from_{k + 1}") for k in range(1, levels)]
    limits = {r["measure"]: list(r)[1:] for r in lower.groupBy("measure").agg(*starts).collect()}
    return {name: limits.get(name, [None] * (levels - 1)) for name in measures}


def rank_score(value: Column, limits: list) -> Column:
    """The score of ``value`` under the limits of its measure."""
    reached = [F.when(value.cast("decimal(38,2)") >= F.lit(limit), 1).otherwise(0) for limit in limits if limit is not None]
    return sum(reached, F.lit(1)).cast("int")
