"""Validation: tag each row with the rules it fails, then split and count.

Rules are named boolean columns. A rule whose result is NULL counts as failed,
so a row is never lost between the valid and the rejected side: for every
input, rows = valid + rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = "reject_reasons"


@dataclass(frozen=True)
class Rule:
    """A named condition a valid row satisfies."""

    name: str
    condition: Column


def required(*columns: str) -> list[Rule]:
    """Each column must be non-NULL; a blank string counts as present."""
    return [Rule(c, F.col(c).isNotNull()) for c in columns]


def positive(column: str) -> Rule:
    """The value must be present and above zero."""
    return Rule(column, F.col(column) > 0)


def _unique_names(rules: list[Rule]) -> list[str]:
    names: list[str] = []
    for r in rules:
        if r.name not in names:
            names.append(r.name)
    return names


def _holds(rules: list[Rule], name: str) -> Column:
    """All rules called ``name`` hold; a NULL result counts as not holding."""
    ok = F.lit(True)
    for r in rules:
        if r.name == name:
            ok = ok & F.coalesce(r.condition, F.lit(False))
    return ok


def passes(rules: list[Rule]) -> Column:
    """True when a row meets every rule; never NULL."""
    ok = F.lit(True)
    for r in rules:
        ok = ok & F.coalesce(r.condition, F.lit(False))
    return ok


def reasons(rules: list[Rule]) -> Column:
    """The names of the failed rules, in rule order, each once.

    ``array_except`` with a NULL drops the passing slots; unlike a lambda
    filter it keeps the expression inside whole-stage code generation.
    """
    if not rules:
        return F.array().cast("array<string>")
    slots = [F.when(~_holds(rules, n), F.lit(n)) for n in _unique_names(rules)]
    return F.array_except(F.array(*slots), F.array(F.lit(None).cast("string")))


def tag_rejects(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Append ``reject_reasons``: the names of the failed rules (empty when valid)."""
    return df.withColumn(REASONS, reasons(rules))


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows of a tagged frame that fail no rule, without the tag."""
    return tagged.where(F.size(REASONS) == 0).drop(REASONS)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Rows of a tagged frame that fail at least one rule, with their reasons."""
    return tagged.where(F.size(REASONS) > 0)


def validate(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split cleaned rows into (valid, rejected with ``reject_reasons``).

    The valid side is a plain boolean filter; reasons are built only for the
    rejected side. Every row lands on exactly one side.
    """
    ok = passes(rules)
    return df.where(ok), tag_rejects(df.where(~ok), rules)


def audit(tagged: DataFrame, dataset: str) -> DataFrame:
    """One row: dataset, raw_rows, valid_rows, rejected_rows, from a single pass."""
    return tagged.agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.size(REASONS) == 0).alias("valid_rows"),
        F.count_if(F.size(REASONS) > 0).alias("rejected_rows"),
    )


def reason_counts(rejected: DataFrame, dataset: str) -> DataFrame:
    """Rejected rows per failed rule; a row failing two rules counts under both."""
    return (
        rejected.select(F.explode(REASONS).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(dataset).alias("dataset"), "reason", "rows")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, from one aggregate per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
