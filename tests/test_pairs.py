"""Exact top pairs against brute-force pair counting."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from tidemark.operators.pairs import top_pairs


def brute_force(lines, k):
    baskets = {}
    for b, i in lines:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    counts = Counter()
    for items in baskets.values():
        for a, c in itertools.combinations(sorted(items), 2):
            counts[(a, c)] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:k]
    return [(r + 1, a, c, n) for r, ((a, c), n) in enumerate(ranked)]


def run(spark, lines, k, first):
    df = spark.createDataFrame(lines, "order_id long, product_id long")
    pairs = top_pairs(df, "order_id", "product_id", k=k, first_candidates=first)
    return [tuple(r) for r in pairs.orderBy("rank").collect()]


def test_skewed_items_and_growing_candidate_set(spark):
    rng = random.Random(3)
    lines = []
    for order in range(400):
        size = rng.choice([1, 2, 3, 5, 8])
        for _ in range(size):
            item = int(rng.paretovariate(1.2)) % 60
            lines.append((order, item))
    lines.append((None, 1))
    lines.append((5, None))
    for first in (2, 8, 512):
        assert run(spark, lines, 20, first) == brute_force(lines, 20)


def test_ties_resolved_by_smaller_ids(spark):
    # Every pair appears once; the answer is ordered purely by ids.
    lines = [(1, 5), (1, 3), (1, 9), (2, 7), (2, 1), (2, 1)]
    assert run(spark, lines, 3, 2) == brute_force(lines, 3)
