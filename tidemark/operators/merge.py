"""Merging changed rows into a keyed table: upserts, latest-wins merges, change feeds.

All three are set operations on the key (anti join, union, one-row-per-key
aggregate), so they shuffle on the key once and stay balanced for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import Order, asc, desc
from tidemark.operators.dedup import deduplicate


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """Incoming rows replace target rows with the same key; new keys are added.

    When the incoming batch holds a key more than once, the first row under
    ``order`` is kept. Applying the same batch twice gives the same table.
    """
    latest = deduplicate(incoming.select(*target.columns), keys, order)
    kept = target.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest)


def merge_latest(target: DataFrame, incoming: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """One row per key over target and incoming together: the first under ``order``.

    Unlike ``upsert`` an incoming row wins only if the ordering prefers it, so
    merging a batch again, or an older batch, changes nothing.
    """
    return deduplicate(target.unionByName(incoming.select(*target.columns)), keys, order)


def apply_change_feed(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    op: str = "op",
    changed_at: str = "changed_at",
    change_id: str = "change_id",
    upserts: tuple[str, ...] = ("c", "u"),
) -> DataFrame:
    """The table after applying a change feed: each key's last change decides.

    ``changes`` carries the row after the change plus ``op``, ``changed_at``
    and ``change_id``. The last change per key (by changed_at, then change_id)
    replaces the row when its op is in ``upserts`` and otherwise deletes the
    key. Repeated deliveries of one change act once; keys never changed keep
    their base row.
    """
    attrs = base.columns
    last = deduplicate(
        changes.select(key, op, changed_at, change_id, *[c for c in attrs if c != key]),
        [key],
        [desc(changed_at), desc(change_id)] + [asc(c) for c in attrs if c != key] + [asc(op)],
    )
    untouched = base.join(last.select(key), key, "left_anti")
    return untouched.unionByName(last.where(F.col(op).isin(*upserts)).select(*attrs))


def version_history(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    op: str = "op",
    changed_at: str = "changed_at",
    change_id: str = "change_id",
    upserts: tuple[str, ...] = ("c", "u"),
) -> DataFrame:
    """Every version of every key with its validity interval (a type-2 history).

    The base row, if any, is the first version (change_id and valid_from
    NULL); each create or update change is a further version, in changed_at
    then change_id order. A version is valid until the key's next change of
    any kind; a delete ends a version without starting one. The window runs
    per key over that key's changes only.
    """
    attrs = [c for c in base.columns if c != key]
    b = base.select(
        key,
        F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias(change_id),
        F.lit(None).cast("timestamp").alias(changed_at),
        F.lit(None).cast("string").alias(op),
        *attrs,
    )
    c = changes.select(key, F.lit(1).alias("_kind"), change_id, changed_at, op, *attrs)
    events = b.unionByName(c)
    w = Window.partitionBy(key).orderBy("_kind", changed_at, change_id)
    with_end = events.withColumn("valid_to", F.lead(changed_at).over(w))
    versions = with_end.where((F.col("_kind") == 0) | F.col(op).isin(*upserts))
    wv = Window.partitionBy(key).orderBy("_kind", changed_at, change_id)
    return versions.select(
        key,
        F.row_number().over(wv).cast("int").alias("version"),
        change_id,
        F.col(changed_at).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *attrs,
    )
