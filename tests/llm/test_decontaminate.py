"""Benchmark passages in documents against a plain search, on made-up words."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import decontaminate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items):
    windows = []
    for item, text in items:
        said = words(text)
        size = min(10, len(said))
        windows += [(str(item) if item is not None else None, said[k:k + size]) for k in range(len(said) - size + 1) if size]
    for doc, text in docs:
        said, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(said) - len(window) + 1):
                if said[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        yield doc, len(said), len(hit), sorted(found - {None})


@pytest.mark.parametrize("seed", range(3))
def test_passages_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "é", "c3", "ß-x", "中文", "the"]

    def text(low, high):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(rng.randrange(low, high)))

    items = [(k, text(0, 16)) for k in range(12)] + [(3, "the the the"), (None, "c3 c3 c3 c3"), (90, None), (91, "?!")]
    docs = [(k, text(0, 30) + rng.choice(items)[1 if k % 2 else 0].__str__() + " " + text(0, 30)) for k in range(60)]
    docs += [(0, "the the the the"), (None, "the the the"), (70, None), (71, ""), (72, "the " * 30_000)]
    got = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS places"),
                                      spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS window"))
    key = repr
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(plain_search(docs, items), key=key)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontaminate.contamination(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]
    row = decontaminate.contamination_digest(docs, items).first()
    assert (row.n_hit, row.n_items, row.contaminated) == (2, 1, True)
