"""Repairs the structure of conversations with the fewest, cheapest edits.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn. Turns are read in order, once, and the
cheapest way to each state (nothing yet, after a system, user or assistant
turn) is carried along, as in an edit distance. The edits of a way form a
chain of linked nodes that ways with a common beginning share. Every node
knows its rolling hash and one ancestor, as many steps up as the lowest set
bit of its depth, so two equally cheap ways are ordered by a search for their
longest common prefix instead of a walk. A hash of the repaired text is
carried per state as well, so no text is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn whose role starts with the letter, from each state that allows it.
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
WHITE_SPACE = "\t\n\v\f\r "
MODULUS, BASE = (1 << 61) - 1, 1_000_003

REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Edits:
    """Edit sequences that share their beginnings; a sequence is named by its last node, the empty one by 0."""

    def __init__(self) -> None:
        self.letter, self.parent, self.jump, self.depth, self.hash = [""], [0], [0], [0], [0]

    def add(self, node: int, letter: str) -> int:
        depth = self.depth[node] + 1
        self.letter.append(letter)
        self.parent.append(node)
        self.depth.append(depth)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % MODULUS)
        self.jump.append(self.up(node, depth - (depth & -depth)))
        return len(self.letter) - 1

    def drop(self) -> None:
        """Forget the node added last."""
        for column in (self.letter, self.parent, self.jump, self.depth, self.hash):
            column.pop()

    def up(self, node: int, depth: int) -> int:
        """The ancestor at ``depth``."""
        while self.depth[node] > depth:
            far = self.jump[node]
            node = far if self.depth[far] >= depth else self.parent[node]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two sequences of one length are equal; equal hashes are verified letter by letter."""
        if a != b and self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.parent[a], self.parent[b]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in the order of its letters."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.up(a, depth), self.up(b, depth)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        while not self.same(self.parent[x], self.parent[y]):
            far = self.jump[x], self.jump[y]
            x, y = (self.parent[x], self.parent[y]) if self.same(*far) else far
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(letters))


class Repair:
    """One conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.edits = Edits()
        self.best = {NOTHING: (0, 0, None)}
        self.seen: set[bytes] = set()
        self.turns: list[int] = []
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, letter: str, origin: tuple, said: str | None) -> None:
        """Take the edit ``letter`` after ``origin`` as the way to ``state`` if it is the cheapest, or the first of the cheapest."""
        _, node, digest = origin
        held = best.get(state)
        if held is not None and held[0] < cost:
            return
        added = self.edits.add(node, letter)
        if held is not None and held[0] == cost and not self.edits.less(added, held[1]):
            self.edits.drop()
            return
        best[state] = cost, added, (digest, said) if said is not None else digest

    def _insert(self) -> None:
        """Let each state also be reached by inserting a turn; two in a row are the most that can pay."""
        for state in (NOTHING, SYSTEM, ASSISTANT, USER):
            if state in self.best:
                to = NEEDED[state]
                self._offer(self.best, to, self.best[state][0] + 2, INSERT, self.best[state], f"{ROLE[to]}:")

    def _hash(self) -> None:
        """Hash what the ways taken say; ways that lost were never hashed."""
        self.best = {state: (cost, node, _hashed(digest)) for state, (cost, node, digest) in self.best.items()}

    def add(self, turn: int | None, role: str, text: str) -> None:
        said = text.strip(WHITE_SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        cut = bool(said) and not repeated and said[-1] not in ".!?"
        self.blank += not said
        self.duplicate += bool(said) and repeated
        self.truncated += cut
        if self.before is not None:
            self.illegal += self.before + role[:1] not in LEGAL
        self.before = role[:1]
        if turn is not None:
            self.distinct += not self.turns or turn != self.turns[1]
            self.turns = [self.turns[0] if self.turns else turn, turn]
        best: dict = {}
        for state, origin in self.best.items():
            cost = origin[0]
            self._offer(best, state, cost + 3, DELETE, origin, None)
            if said and not repeated:
                kept = FOLLOWS.get((state, role[:1]))
                if kept is not None:
                    self._offer(best, kept, cost + cut, KEEP, origin, f"{role}:{text}")
                to = NEEDED[state]
                self._offer(best, to, cost + 2 + cut, REROLE, origin, f"{ROLE[to]}:{text}")
        self.best = best
        self._hash()
        self._insert()
        self._hash()

    def report(self) -> tuple:
        """gaps to repaired_sha256, as in ``REPORT``."""
        cost, node, digest = self.best[NOTHING]
        paired = self.best.get(ASSISTANT)
        if paired and (paired[0] < cost or paired[0] == cost and self.edits.less(paired[1], node)):
            cost, node, digest = paired
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        digest = _hashed(digest) or hashlib.sha256()
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, self.edits.text(node), digest.hexdigest())


def _hashed(digest):
    """The running hash of a repaired text, with what was said since then added."""
    if not isinstance(digest, tuple):
        return digest
    before, said = digest
    before = _hashed(before)
    after = before.copy() if before else hashlib.sha256()
    after.update(("\n" + said if before else said).encode())
    return after


def _reports(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(conv_id, *report) for rows (conv_id, present, turn, role, text) that come sorted."""
    current, repair = None, None
    for conv, present, turn, role, text in rows:
        if repair is None or conv != current:
            if repair is not None:
                yield current, *repair.report()
            current, repair = conv, Repair()
        if present:
            repair.add(turn, role, text)
    if repair is not None:
        yield current, *repair.report()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, the cheapest repair and the hash of the repaired text, one row per conversation.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` may name
    further conversations, by conv_id, that have lost all their turns. Turns
    are taken in order, NULL first; of equal turns the order of role and text
    counts. A turn's first fault is counted: blank, duplicate (role and text
    came before) or truncated (doesn't end a sentence). Keeping a turn is free,
    another role costs 2, a deletion 3, an inserted empty turn 2, and a
    truncated turn that stays 1. Blank turns and duplicates must go. ``audit``
    has one letter per edit (K, R, D, I); of equally cheap audits the first
    in ASCII order is taken. NULL roles and texts count as one space, and turns
    without conv_id form one conversation.

    The order of turns ties a conversation to one task. It is read as a sorted
    stream there: per turn a few numbers are kept, never its text.
    """
    rows = turns.select("conv_id", F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("present", F.lit(False)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        reports = _reports(read)
        while found := list(islice(reports, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    id_type = rows.schema["conv_id"].dataType
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [to_arrow_type(id_type), *[pa.int64()] * 6, pa.string(), pa.string()]
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "present", "turn", "role", "text")
            .mapInArrow(run, REPORT.format(id=id_type.simpleString())))
