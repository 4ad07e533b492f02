"""Chat conversations as training examples, one for each assistant turn.

A turn is written as ``### Role: text</turn>`` and a line break. Control
strings inside a text are escaped, so they never end a turn and can be read
back exactly. An example holds all turns up to one assistant turn; only that
reply counts for the loss. Turns after the last reply would be in no example,
so a conversation that has some gets a final example without a target.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "### ", "</turn>"
ESCAPES = {"\\": "\\\\", START: "\\h", END: "\\t"}
# A role ends at the first colon and space, so one inside it is escaped too.
ROLE_END, ROLE_ESCAPE = ": ", "\\c"
_PLAIN = {v: k for k, v in ESCAPES.items()} | {ROLE_ESCAPE: ROLE_END}
_ESCAPE = re.compile("|".join(map(re.escape, ESCAPES)))
_UNESCAPE = re.compile(r"\\[\\htc]")
# Characters of examples that are handed on at once.
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: _PLAIN[m[0]], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted example."""
    turns = (turn.removeprefix(START).partition(ROLE_END) for turn in formatted.split(f"{END}\n")[:-1])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def format_examples(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, text, loss_start, loss_end) for rows (conv_id, turn, role, text).

    ``loss_start`` and ``loss_end`` are the code points of ``text`` that are
    trained on. A final example without a target has equal bounds. NULL roles
    and texts count as empty. Rows that repeat a turn number stand in the order of
    role and text; rows without a conv_id form one conversation. Columns
    beyond the four are ignored.
    """
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "text", "loss_start", "loss_end"]
        out: list[tuple] = []
        written: list[str] = []
        current, last, held, size, closed = None, None, 0, 0, True

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for conv, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
                if not written or conv != current:
                    if not closed:
                        out.append((current, last, "".join(written), held, held))
                        size += held
                    current, written, held = conv, [], 0
                head, body = f"{START}{escape(role or '').replace(ROLE_END, ROLE_ESCAPE)}{ROLE_END}", escape(text or "")
                written.append(f"{head}{body}{END}\n")
                start = held + len(head)
                held += len(written[-1])
                last, closed = turn, role == "assistant"
                if closed:
                    out.append((conv, turn, "".join(written), start, start + len(body)))
                    size += held
                if size > BATCH_CHARS:
                    yield batch_of(out)
                    out, size = [], 0
        if not closed:
            out.append((current, last, "".join(written), held, held))
        if out:
            yield batch_of(out)

    return rows.mapInArrow(run, "conv_id long, turn long, text string, loss_start long, loss_end long")


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under
    the loss mask, each reply once and in order. ``formatted_chars`` is the
    length of all its examples.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, start, end in zip(*(batch.column(c).to_pylist() for c in ("text", "loss_start", "loss_end")), strict=True):
                turns = read_turns(text)
                whole = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                rows.append((len(turns), whole, unescape(text[start:end]), len(text)))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns],
                                                 names=["conv_id", "n_turns", "turns_sha256", "reply", "chars"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, state = [], None, None
        for batch in batches:
            for conv, n_turns, whole, reply, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    if state:
                        out.append(state)
                    current, state = conv, [conv, 0, "", 0, hashlib.sha256(), 0]
                state[1:3] = n_turns, whole
                state[3] += len(reply)
                state[4].update(reply.encode())
                state[5] += chars
        if state:
            out.append(state)
        if out:
            rows = [(*s[:4], s[4].hexdigest(), s[5]) for s in out]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    replies = examples.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, reply string, chars long")
    return replies.repartition("conv_id").sortWithinPartitions("conv_id", "n_turns").mapInArrow(
        add_up, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
