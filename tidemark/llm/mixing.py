"""Mixes sources to target weights over a tree of groups, such as domain, language and source.

A token budget runs down the tree by the weights of each node's children. A
node that holds too little passes its shortage to its siblings first, and what
they can't take either goes to the siblings of its parent. Each leaf then
gives whole passes over its documents and a prefix of one more pass, every
pass in its own seeded order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

# A leaf's seeded order is cut into slices, and only the one in which the prefix ends is sorted. There are at
# least 2 to the power of LEAST_BITS, and in a large leaf so many that each holds about SLICE_TOKENS.
LEAST_BITS, SLICE_TOKENS = 12, 1 << 22
# Leaves whose budgets one plan may hold; a tree is configuration, not data.
MAX_LEAVES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")).cast("long")


def share_out(budget: float, weights: Sequence[float], room: Sequence[float]) -> list[float]:
    """``budget`` split by ``weights``, no part above its ``room``; the others take over what a full one can't."""
    parts = [0.0] * len(weights)
    open_parts = [k for k, w in enumerate(weights) if w > 0 and room[k] > 0]
    while open_parts and budget > 0:
        total = sum(weights[k] for k in open_parts)
        full = [k for k in open_parts if budget * weights[k] / total >= room[k]]
        if not full:
            for k in open_parts:
                parts[k] = budget * weights[k] / total
            break
        for k in full:
            parts[k] = room[k]
        budget -= sum(room[k] for k in full)
        open_parts = [k for k in open_parts if k not in full]
    return parts


def leaf_budgets(sizes: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float | None,
                 max_epochs: float) -> dict[tuple, float]:
    """Tokens to take from each leaf, given its path and size.

    ``weights`` maps the path of any node to its weight among its siblings,
    1 where it isn't named; a node of weight 0 gives nothing, and its siblings take its share. Without a ``budget`` it is the smallest at which
    every leaf gives at least one whole pass, as far as ``max_epochs`` allows.
    """
    children: dict[tuple, list[tuple]] = defaultdict(list)
    held: dict[tuple, float] = defaultdict(float)
    open_leaves = {leaf for leaf in sizes if all(weights.get(leaf[:depth], 1.0) > 0 for depth in range(1, len(leaf) + 1))}
    for leaf, size in sizes.items():
        for depth in range(len(leaf) + 1):
            held[leaf[:depth]] += size if leaf in open_leaves else 0
    for node in held:
        if node:
            children[node[:-1]].append(node)

    def spread(total: float) -> dict[tuple, float]:
        found, todo = {}, [((), min(total, held[()] * max_epochs))]
        while todo:
            node, own = todo.pop()
            if node in sizes:
                found[node] = own
                continue
            below = children[node]
            todo += zip(below, share_out(own, [weights.get(c, 1.0) for c in below], [held[c] * max_epochs for c in below]))
        return found

    if budget is not None:
        return spread(budget)
    low, high = held[()], held[()] * max_epochs
    for _ in range(40):
        middle = (low + high) / 2
        whole = all(part >= sizes[leaf] for leaf, part in spread(middle).items() if sizes[leaf] and leaf in open_leaves)
        low, high = (low, middle) if whole else (middle, high)
    return spread(high)


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], *, budget: float | None = None,
        max_epochs: float = 4.0, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Rows of ``docs``, repeated per pass, so that each leaf gives its budget of tokens.

    ``levels`` names the tree's levels from the top and the value each row has
    there; NULL is a value of its own. The last pass stops with the document
    that reaches the budget. Repeated rows count each, a document without tokens
    is taken where it stands in the order, and columns of ``docs`` may have any name.
    A leaf below a weight of 0 gives no document. The budgets are worked out in
    one place, for ``MAX_LEAVES`` leaves at most; a larger tree is refused.
    """
    tokens = word_count(F.col("text")) if tokens is None else tokens
    rows = docs.select(F.struct(*levels.values()).alias("at"), tokens.alias("tokens"), F.struct("*").alias("row"))
    rows = rows.select(F.xxhash64(*[F.coalesce(F.col("at")[k].cast("string"), F.lit("\0")) for k in rows.schema["at"].dataType.names]
                                  ).alias("leaf"), "at", "tokens", "row")
    found = rows.groupBy("leaf").agg(F.first("at").alias("at"), F.sum("tokens").alias("size")).limit(MAX_LEAVES + 1).collect()
    if len(found) > MAX_LEAVES:
        raise ValueError(f"the tree has more than {MAX_LEAVES} leaves; group them into fewer")
    if not found:
        return docs
    paths = {tuple(r["at"]): r for r in found}
    plan = []
    for path, tokens_due in leaf_budgets({p: r["size"] for p, r in paths.items()}, weights, budget, max_epochs).items():
        size = paths[path]["size"]
        passes = int(tokens_due / size + 1e-9) if size else 1
        plan.append((paths[path]["leaf"], passes, max(0, round(tokens_due - passes * size)) if size else 0, max(LEAST_BITS, (size // SLICE_TOKENS).bit_length())))
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "leaf long, passes int, rest long, slice_bits int"))
    rows = rows.join(plan, "leaf")
    whole = rows.where("passes > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), "passes")))

    place = rows.where("rest > 0").withColumn("place", F.xxhash64(F.lit(seed), "passes", F.to_json("row")))
    place = place.withColumn("slice", F.expr("shiftrightunsigned(place, 64 - slice_bits)"))
    before = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (place.groupBy("leaf", "slice").agg(F.sum("tokens").alias("held"), F.first("rest").alias("due"))
            .withColumn("earlier", F.coalesce(F.sum("held").over(before), F.lit(0))).where("earlier < due")
            .groupBy("leaf").agg(F.max_by(F.struct("slice", "earlier"), "slice").alias("end")).select("leaf", "end.*"))
    ends = F.broadcast(stored(ends.withColumnRenamed("slice", "end_slice"), "ends"))
    partial = place.join(ends, "leaf").where("slice <= end_slice")
    running = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (partial.where("slice = end_slice").withColumn("so_far", F.col("earlier") + F.coalesce(F.sum("tokens").over(running), F.lit(0)))
            .where("so_far < rest"))
    chosen = whole.select("row").union(partial.where("slice < end_slice").select("row")).union(last.select("row"))
    return chosen.select("row.*")


# Share of the crawl against the curated sources, and of languages within both.
DOMAIN_WEIGHTS = {("crawl",): 0.35, ("curated",): 0.65}
LANGUAGE_WEIGHTS = {"en": 0.58, "de": 0.16, "fr": 0.15, "es": 0.11}
WEIGHTS = DOMAIN_WEIGHTS | {(*d, lang): w for d in DOMAIN_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()}
CRAWLS = ("src0",)


def mix_by_domain(docs: DataFrame, crawls: Sequence[str] = CRAWLS, weights: Mapping[tuple, float] = WEIGHTS, *,
                  budget: float | None = None, max_epochs: float = 4.0) -> DataFrame:
    """``docs`` mixed over domain, language and source to ``weights``.

    The domain is ``crawl`` for the sources in ``crawls``, else ``curated``.
    Without a ``budget`` every document is taken at least once, so a domain
    that holds far more or less than its weight reaches it only as far as
    ``max_epochs`` passes over the other sources allow.
    """
    domain = F.when(F.col("source").isin(*crawls), "crawl").otherwise("curated")
    return mix(docs, {"domain": domain.alias("domain"), "lang": F.col("lang"), "source": F.col("source")}, weights,
               budget=budget, max_epochs=max_epochs)
