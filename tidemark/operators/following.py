"""Forward searches in time: the next moment of the same key at or after a row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

US_PER_DAY = 86_400_000_000


def with_next(rows: DataFrame, moments: DataFrame, key: str, at: str, moment_at: str, moment_id: str, bucket_us: int = US_PER_DAY) -> DataFrame:
    """``rows`` with the id of the earliest moment of their ``key`` at or after ``at``, as a new column ``moment_id``.

    Equal moments go to the smallest id; the id is NULL where no moment
    follows. Rows without a key or time are dropped. A window per key would
    send all rows of a very active key to one task, so keys are cut into time
    buckets. Each bucket first gets the next moment that lies beyond it, from a
    table of one row per key and bucket, and is then searched alone.
    """
    time = F.unix_micros(at)
    kept = [F.col(c).alias(c) for c in rows.columns]
    own = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("_key"), time.alias("_at"), F.struct(*kept).alias("_row"))
    found = F.struct(F.unix_micros(moment_at).alias("at"), F.col(moment_id).alias("id"))
    goals = moments.where(F.col(key).isNotNull() & F.col(moment_at).isNotNull()).select(F.col(key).alias("_key"), found.alias("_next"))
    bucket = F.floor(F.col("_at") / bucket_us).alias("_bucket")
    goal_bucket = F.floor(F.col("_next.at") / bucket_us).alias("_bucket")

    visited = own.select("_key", bucket).distinct().withColumn("_next", F.lit(None).cast(goals.schema["_next"].dataType))
    firsts = visited.unionByName(goals.select("_key", goal_bucket, "_next")).groupBy("_key", "_bucket").agg(F.min("_next").alias("_next"))
    beyond = Window.partitionBy("_key").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select("_key", "_bucket", F.min("_next").over(beyond).alias("_next")).where("_next IS NOT NULL")

    # A range up to the current row takes in all moments of the same microsecond.
    since = Window.partitionBy("_key", "_bucket").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    together = own.select("_key", bucket, "_at", "_row").unionByName(
        goals.select("_key", goal_bucket, F.col("_next.at").alias("_at"), "_next").unionByName(
            carried.select("_key", "_bucket", F.col("_next.at").alias("_at"), "_next")), allowMissingColumns=True)
    return together.withColumn("_next", F.min("_next").over(since)).where("_row IS NOT NULL").select("_row.*", F.col("_next.id").alias(moment_id))
