"""Connected components of a link table, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component): every linked id with the smallest id it can reach.

    Each pass gives every id the smallest label among its neighbours' and then
    follows that label's own label, so chains shorten by half. A hub with very
    many links costs one row per map task in the aggregate. Links are two
    long columns; repeated links and links to itself do no harm. Without
    links the result is empty.
    """
    both = links.select(F.col(a).alias("id"), F.col(b).alias("near"))
    both = stored(both.union(both.select("near", "id")).where("id <> near").distinct(), "links")
    labels = stored(both.groupBy("id").agg(F.min("near").alias("near"))
                    .select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        reached = (both.join(labels.withColumnRenamed("id", "near"), "near")
                   .groupBy("id").agg(F.min("component").alias("reached")))
        spread = labels.join(reached, "id").select("id", F.least("component", "reached").alias("next"), "component")
        roots = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        after = stored(spread.join(roots, "next")
                       .select("id", F.least("next", "root").alias("component"),
                               (F.least("next", "root") < F.col("component")).alias("moved")), "labels")
        labels = after.select("id", "component")
        if after.where("moved").isEmpty():
            return labels
