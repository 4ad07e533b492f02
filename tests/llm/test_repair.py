"""Repair of conversations against a search over whole edit strings, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

from tidemark.llm import repair

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(rows):
    """(cost, audit, repaired hash) by a search that orders whole strings."""
    faults, seen = [], set()
    for row in rows:
        said = row[1].strip("\t\n\v\f\r ")
        faults.append((not said or row in seen, said[-1:] not in ".!?"))
        seen.add(row)
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, k, last, turns = heapq.heappop(waiting)
        if k == len(rows) and last in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest()
        if (k, last) in done:
            continue
        done.add((k, last))
        role = NEXT[last]
        heapq.heappush(waiting, (cost + 2, audit + "I", k, role[0], (*turns, f"{role}:")))
        if k < len(rows):
            (own, text), (must_go, cut) = rows[k], faults[k]
            heapq.heappush(waiting, (cost + 3, audit + "D", k + 1, last, turns))
            if not must_go:
                heapq.heappush(waiting, (cost + 2 + cut, audit + "R", k + 1, role[0], (*turns, f"{role}:{text}")))
                if own[:1] == role[0] or (last == "" and own[:1] == "s"):
                    heapq.heappush(waiting, (cost + cut, audit + "K", k + 1, own[0], (*turns, f"{own}:{text}")))


def test_cheapest_repair_equals_a_search_over_strings():
    rng = random.Random(3)
    for _ in range(3000):
        rows = [(rng.choice(["user", "assistant", "user", "assistant", "system", " "]), rng.choice(["a.", "b", "c.", "", "d!", "\t", "f?"]))
                for _ in range(rng.randrange(12))]
        conversation = repair.Repair()
        for k, row in enumerate(rows):
            conversation.add(k, *row)
        assert conversation.report()[5:] == cheapest(rows)


def test_equal_hashes_of_different_edits_are_told_apart(monkeypatch):
    monkeypatch.setattr(repair, "MODULUS", 1)
    rng = random.Random(4)
    edits = repair.Edits()
    nodes = {"": 0}
    for _ in range(400):
        text = rng.choice(list(nodes))
        letter = rng.choice("DIKR")
        if text + letter not in nodes:
            nodes[text + letter] = edits.add(nodes[text], letter)
    texts = list(nodes)
    for _ in range(5000):
        a, b = rng.choice(texts), rng.choice(texts)
        assert edits.less(nodes[a], nodes[b]) == (a < b)
    assert all(edits.text(node) == text for text, node in nodes.items())


def test_faults_are_counted_once_per_turn(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "cut off"), (1, 5, None, "Odd."), (1, 6, "user", None),
            (None, None, "user", "Who?"), (2, 4, "assistant", "Yes. " * 50_000)]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS present")
    lost = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, lost).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    # The assistant comes first in turn 3, so only the pairs with the NULL role aren't legal.
    assert got[1][:5] == (3, 1, 1, 1, 2)
    assert got[3] == (0, 0, 0, 0, 0, 0, "", empty)
    assert got[None][:7] == (0, 0, 0, 0, 0, 2, "KI")
    assert got[2] == (0, 0, 0, 0, 0, 2, "IK", hashlib.sha256(("user:\nassistant:" + "Yes. " * 50_000).encode()).hexdigest())


def test_an_empty_table_gives_no_report(spark):
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_a_long_conversation_is_repaired():
    conversation = repair.Repair()
    for k in range(20_000):
        conversation.add(k, "user", f"{k}.")
    assert conversation.report()[5:7] == (20_000, "KR" * 10_000)
