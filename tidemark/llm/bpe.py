"""Byte-level BPE in linear time: longest vocabulary matches, taken back where merges would not leave them.

A text is split into words by the tokenizer's pattern. In a word, an
Aho-Corasick automaton finds the longest vocabulary entry at every byte. The
encoder takes the longest one that is compatible with the entry before it,
tries shorter ones otherwise, and steps back when none fits. Two entries are
compatible if merging their joined bytes gives just these two again, which a
table of pairs remembers. Sequences whose neighbours are all compatible are
exactly what the merges produce.

Token ids are packed as little-endian unsigned 32-bit integers. Decoding
copies each token's bytes from one buffer through an offset table.
"""

from __future__ import annotations

import json
import struct
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import starmap

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The published split pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words and pairs remembered by one worker before it starts anew.
REMEMBERED = 200_000
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next free one."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Words(dict[str, bytes]):
    """Packed token ids by word. When full, it starts anew but takes over the words that are still met."""

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = struct.pack(f"<{len(tokens := self.encoder.word(word))}I", *tokens)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encoder and decoder for the contents of one tokenizer JSON file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = byte_letters()
        self.words = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items()
                      if all(c in letters for c in word)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        vocab = spec["model"]["vocab"]
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocab[left], vocab[right]
            self.merge_rank[pair] = rank
            self.parts.setdefault(vocab[left + right], (*pair, rank))
        self.length = {i: len(word) for word, i in self.words.items()}
        self.find = ahocorasick.Automaton()
        for word, i in self.words.items():
            self.find.add_word(word[::-1].decode("latin-1"), i)
        self.find.make_automaton()
        self.text_of = {i: word for word, i in self.words.items()} | {i: s.encode() for s, i in self.special.items()}
        size = max(self.text_of) + 1
        self.offsets = np.concatenate(([0], np.cumsum([len(self.text_of.get(i, b"")) for i in range(size)])))
        self.bytes = np.frombuffer(b"".join(self.text_of.get(i, b"") for i in range(size)), np.uint8)
        self.split = regex.compile(PATTERN).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.known = _Words(self)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves the two as they are.

        Their merges are undone from the last one back. If the tokens that then
        stand side by side have a merge that comes before the one just undone,
        it would have joined them. Of equal merges the leftmost comes first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        limit, whole = NEVER, (-1, -1, -1)
        while self.merge_rank.get((left, right), NEVER) >= limit:
            (_, inner, left_rank), (outer, _, right_rank) = self.parts.get(left, whole), self.parts.get(right, whole)
            if left_rank > right_rank:
                limit, left = left_rank, inner
            elif right_rank >= 0:
                limit, right = right_rank + 1, outer
            else:
                return True
        return False

    def _next_shorter(self, token: int) -> int | None:
        """The longest vocabulary entry that starts ``token`` and is shorter."""
        if token not in self.shorter:
            word = self.text_of[token]
            self.shorter[token] = next((self.words[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in self.words), None)
        return self.shorter[token]

    def word(self, word: str) -> list[int]:
        """Token ids of one word of the split."""
        data = word.encode("utf-8", "surrogatepass")
        last, length, pairs = len(data) - 1, self.length, self.pairs
        # Read backwards, entries end where they start in the word; of those at one byte the longest comes first.
        longest: dict[int, int] = {}
        deque(starmap(longest.setdefault, self.find.iter(data[::-1].decode("latin-1"))), maxlen=0)
        tokens: list[int] = []
        closed: set[int] = set()  # ends from which no way leads on
        at, token, before = 0, longest.get(last), None
        while at <= last:
            while token is not None and (closed and at + length[token] in closed or before is not None and not (
                    fits if (fits := pairs.get((before, token))) is not None else self.compatible(before, token))):
                token = self._next_shorter(token)
            if token is None:
                closed.add(at)
                token = tokens.pop()
                at -= length[token]
                before = tokens[-1] if tokens else None
                token = self._next_shorter(token)
            else:
                tokens.append(token)
                at += length[token]
                before, token = token, longest.get(last - at)
        return tokens

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text; strings of special tokens become those tokens."""
        packed: list[bytes] = []
        for k, part in enumerate(self.cut(text) if self.cut else [text]):
            if k % 2:
                packed.append(self.special[part].to_bytes(4, "little"))
            else:
                packed.extend(map(self.known.__getitem__, self.split(part)))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The contents of a tokenizer JSON file, which jobs carry to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _with_column(df: DataFrame, source: str, target: str, kind: pa.DataType, spark_type: T.DataType, name: str,
                 definition: str) -> DataFrame:
    rest = [c for c in df.columns if c != target]
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = getattr(encoder(shared.value), name)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                empty = "" if name == "encode" else b""
                made = pa.array([change(v.as_py() or empty) for v in part.column(source)], kind)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), made], names=[*rest, target])

    fields = [df.schema[c] for c in rest]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(target, spark_type)]))


def encode(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of every whole text in ``ids_col``.

    A NULL or empty text gives no ids. An existing column ``ids_col`` is
    replaced; all other columns and repeated rows stay.
    """
    return _with_column(docs, text_col, ids_col, pa.binary(), T.BinaryType(), "encode", definition)


def decode(docs: DataFrame, definition: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of its packed token ids in ``text_col``; NULL ids give an empty text."""
    return _with_column(docs, ids_col, text_col, pa.string(), T.StringType(), "decode", definition)


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Per document: token count and SHA-256 of its packed ids and of the text decoded from them."""
    ids = encode(docs.select("doc_id", "text"), definition).select("doc_id", "token_ids")
    return decode(ids, definition, text_col="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
