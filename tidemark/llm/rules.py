"""Quality rules: text statistics, and an ordered list of reject rules learned from labelled documents.

The list is learned by sequential covering. A rule is a conjunction of
thresholds. It grows on two thirds of the labelled documents that no earlier
rule covers, condition by condition, and is then cut back to the conditions
that hold up on the other third. Each step asks Spark for one small table of
counts per statistic and value range, so all labelled rows take part and none
reach the driver. The result is a Spark conditional expression that names the
first matching rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored

SPACE = r"[ \t-\r]+"
# Shares that rules may test, as SQL over the statistics.
SHARES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}
CUTS = 24
MIN_PRECISION = 0.95
MIN_COVERED = 5


def repeated_words(words: Column, width: int = 8) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = F.element_at(F.transform(F.array(hashes), lambda h: F.when(F.size(h) >= width, F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))), 1)

    def covered(all_windows: Column) -> Column:
        placed = F.array_sort(F.transform(all_windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                            | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        starts = F.element_at(F.transform(F.array(placed), repeats), 1)
        return F.element_at(F.transform(F.array(starts), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width)))),
            F.lit(0), lambda n, m: n + m)), 1)

    return F.coalesce(F.element_at(F.transform(F.array(windows), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)), 1), F.lit(0))


def text_statistics(docs: DataFrame, keep: Column, text_col: str = "text") -> DataFrame:
    """``keep`` and the statistics of every whole text; a NULL text has no words, and all its counts are 0."""
    text = F.coalesce(text_col, F.lit(""))
    split = docs.select(keep, text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    return split.select(split.columns[0], *[c.cast("long").alias(name) for name, c in {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_marks": F.octet_length("text") - F.octet_length(F.replace("text", F.lit("!"), F.lit(""))),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }.items()])


def base_failed() -> Column:
    """Fixed limits that hold before any learned rule: under 20 words, or over 30 % repeated words."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


@dataclass(frozen=True)
class Condition:
    """``share > limit`` or, if not ``above``, ``share <= limit``."""

    share: str
    above: bool
    limit: float

    def sql(self) -> str:
        return f"({SHARES[self.share]}) {'>' if self.above else '<='} {self.limit!r}D"


def _holds(rule: tuple[tuple[str, bool, int], ...]) -> Column:
    found = F.lit(True)
    for share, above, k in rule:
        found = found & ((F.col(share) > k) if above else (F.col(share) <= k))
    return found


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3) -> list[tuple[Condition, ...]]:
    """Ordered reject rules from rows of ``text_statistics`` with a column ``bad``.

    Rows whose label is NULL are ignored. Without labelled rows of both kinds
    there is no rule.
    """
    labelled = labelled.where("bad IS NOT NULL").select(
        F.col("bad").cast("boolean").alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"),
        *[F.expr(sql).alias(name) for name, sql in SHARES.items()])
    labelled = stored(labelled, "labelled")
    limits = labelled.agg(*[F.percentile_approx(F.when(F.col("bad") == kind, F.col(name)), [k / CUTS for k in range(CUTS + 1)], 1000)
                            for name in SHARES for kind in (True, False)]).first()
    if any(x is None for x in limits):
        return []
    seen = {name: sorted({*limits[2 * k], *limits[2 * k + 1]}) for k, name in enumerate(SHARES)}
    # Limits lie midway between values, so a document barely above what good ones show is not rejected.
    cuts = {name: [(a + b) / 2 for a, b in zip(values, values[1:])] for name, values in seen.items()}
    # A share becomes the number of limits below it, so a test of a limit is a test of that number.
    steps = stored(labelled.select("bad", "grow", *[
        F.expr(" + ".join(["0", *(f"cast({name} > {c!r}D as int)" for c in cuts[name])])).alias(name) for name in SHARES])
        .groupBy("bad", "grow", *SHARES).count(), "steps")
    rules: list[tuple[Condition, ...]] = []
    left = steps
    while len(rules) < max_rules:
        rule: tuple[tuple[str, bool, int], ...] = ()
        while len(rule) < max_conditions:
            inside = left.where(F.col("grow") & _holds(rule))
            table = inside.select("bad", "count", F.inline(F.array(*[
                F.struct(F.lit(name).alias("share"), F.col(name).alias("step")) for name in SHARES])))
            counts = {(r.share, r.step): (r.bad, r.good) for r in table.groupBy("share", "step").agg(
                F.sum(F.when(F.col("bad"), F.col("count")).otherwise(0)).alias("bad"),
                F.sum(F.when(F.col("bad"), 0).otherwise(F.col("count"))).alias("good")).collect()}
            best = _best_condition(counts, cuts)
            if best is None:
                break
            rule += (best,)
        if not rule:
            break
        prefixes = range(1, len(rule) + 1)
        row = left.where(~F.col("grow")).agg(*[F.coalesce(F.sum(F.when(_holds(rule[:n]) & (F.col("bad") == kind), F.col("count"))), F.lit(0))
                                               for n in prefixes for kind in (True, False)]).first()
        worth = [((row[2 * n - 2] - row[2 * n - 1]) / max(1, row[2 * n - 2] + row[2 * n - 1]), row[2 * n - 2], -n) for n in prefixes]
        kept = -max(worth)[2]
        bad, good = row[2 * kept - 2], row[2 * kept - 1]
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(tuple(Condition(share, above, cuts[share][k]) for share, above, k in rule[:kept]))
        left = left.where(~_holds(rule[:kept]))
    return rules


def _best_condition(counts: dict[tuple[str, int], tuple[int, int]], cuts: dict[str, list[float]]) -> tuple[str, bool, int] | None:
    """The threshold with the greatest gain of information about bad documents, if any gains."""
    first = next(iter(cuts))
    bad = sum(b for (share, _), (b, _) in counts.items() if share == first)
    good = sum(g for (share, _), (_, g) in counts.items() if share == first)
    if not bad or not good:
        return None
    best, most = None, 1e-9
    for share, limits in cuts.items():
        below_bad = below_good = 0
        for k in range(len(limits)):
            b, g = counts.get((share, k), (0, 0))
            below_bad, below_good = below_bad + b, below_good + g
            for above, p, n in ((True, bad - below_bad, good - below_good), (False, below_bad, below_good)):
                gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0
                if gain > most:
                    best, most = (share, above, k), gain
    return best


def first_rule(rules: list[tuple[Condition, ...]]) -> Column:
    """The number of the first rule a document matches, from 1; NULL if it matches none."""
    found = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(F.expr(" AND ".join(c.sql() for c in rule)), F.lit(k)).otherwise(found)
    return found


def _learned(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[tuple[Condition, ...]]]:
    """The statistics of all documents and the rules that their labels teach."""
    statistics = stored(text_statistics(docs, F.col("doc_id")).withColumn("base_failed", base_failed()), "statistics")
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 0).alias("bad"))
    return statistics, learn_rules(statistics.where("NOT base_failed").join(marks, "doc_id"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, ``base_failed``, the first learned reject ``rule`` and ``kept``.

    ``labels`` holds doc_id and quality, 1 for good. A document labelled more
    than once counts as good if any label says so.
    """
    statistics, rules = _learned(docs, labels)
    return statistics.withColumn("rule", first_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that neither the fixed limits nor a learned rule rejects."""
    _, rules = _learned(docs, labels)
    judged = text_statistics(docs.select(F.struct("*").alias("row"), "text"), F.col("row"))
    return judged.where(~base_failed() & first_rule(rules).isNull()).select("row.*")
