"""Scores texts with a unigram model over subwords, summed over all segmentations.

An existing subword vocabulary gives the pieces and, by their scores, the first
weights. A forward recursion in log space adds up the probability of every
way to cut a word into pieces. Passes of expectation-maximisation over the
word counts of the training texts set the weights to how often each piece is
expected. A word that the training texts hold is one more way through its
lattice, whole: its discounted count is its weight, and what the discounts set
free goes to the pieces. Pieces never cross white space, so a text's
probability is the product over its words and its end, and each distinct word
is worked out once.

Words that make up at least 1/65536 of all tokens are at most 65536; they
travel to the executors as a table. All others are joined to their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored
from tidemark.llm.wordhash import mix

FREQUENT = 1 << 16
WORD_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Words are worked on in groups of similar length, of up to about this many characters.
GROUP_CHARS = 1 << 18
PASSES = 2
# Texts are split into words in parts of about this many bytes, as the words take many times the memory of their text.
PART_BYTES = 1 << 22


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Running hashes of rows of characters: column j covers the first j."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * _BASE + codes[:, j] + np.uint64(1)
    return out


@dataclass
class Lattice:
    """Pieces by hash, the log weight of each, and that of one byte of a character no piece covers."""

    keys: np.ndarray
    slots: np.ndarray
    longest: int
    weights: np.ndarray
    byte_weight: float

    @classmethod
    def from_scores(cls, pieces: list[tuple[str, float]]) -> Lattice:
        """From (piece, score); scores only rank the pieces, and weights fall off as one over the rank."""
        pieces = sorted(dict(pieces).items(), key=lambda p: (-p[1], p[0]))
        keys = np.array([_hashes(_codes(p)[None])[0, -1] for p, _ in pieces], np.uint64)
        weights = -np.log(np.arange(len(pieces)) + 10.0)
        weights -= np.log(np.exp(weights).sum())
        slots = np.full(1 << 20, -1, np.int32)
        for k, at in enumerate((mix(keys) >> np.uint64(44)).astype(np.int64).tolist()):
            while slots[at] >= 0:
                at = (at + 1) % len(slots)
            slots[at] = k
        return cls(keys, slots, max(len(p) for p, _ in pieces), weights, float(weights.min()) - math.log(256))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        at = (mix(hashes) >> np.uint64(44)).astype(np.int64)
        found = self.slots[at]
        look = np.flatnonzero((found >= 0) & (self.keys[found] != hashes))
        while len(look):
            at[look] = (at[look] + 1) % len(self.slots)
            found[look] = self.slots[at[look]]
            look = look[(found[look] >= 0) & (self.keys[found[look]] != hashes[look])]
        return found

    def groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word numbers, characters padded with 0, lengths) of words of similar length, each with its start mark."""
        lengths = np.array([len(w) + 1 for w in words])
        order, first = np.argsort(lengths, kind="stable"), 0
        while first < len(order):
            width = max(int(lengths[order[first]] * 1.25), lengths[order[first]] + 1)
            end = min(int(np.searchsorted(lengths[order], width, side="right")), first + max(1, GROUP_CHARS // width))
            part = order[first:end]
            width = int(lengths[part[-1]])
            codes = _codes("".join((WORD_START + words[k]).ljust(width, "\0") for k in part)).reshape(len(part), width)
            yield part, codes, lengths[part]
            first = end

    def edges(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, piece or -1, log weight) for every stretch that some word covers with a piece, by end."""
        running = _hashes(codes)
        powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(self.longest, _BASE))), dtype=np.uint64)
        size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        for end in range(1, codes.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.find(running[:, end] - running[:, start] * powers[end - start])
                if end - start == 1:
                    yield start, end, piece, np.where(piece >= 0, self.weights[piece], size[:, start] * self.byte_weight)
                elif (piece >= 0).any():
                    yield start, end, piece, np.where(piece >= 0, self.weights[piece], -np.inf)

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        out = np.zeros(len(words))
        for part, codes, lengths in self.groups(words):
            forward = np.full((codes.shape[1] + 1, len(part)), -np.inf)
            forward[0] = 0
            for start, end, _, weight in self.edges(codes):
                forward[end] = np.logaddexp(forward[end], forward[start] + weight)
            out[part] = forward[lengths, np.arange(len(part))]
        return out

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words with these counts; the last entry counts uncovered bytes."""
        out = np.zeros(len(self.keys) + 1)
        for part, codes, lengths in self.groups(words):
            rows, edges = np.arange(len(part)), list(self.edges(codes))
            forward, backward = np.full((2, codes.shape[1] + 1, len(part)), -np.inf)
            forward[0], backward[lengths, rows] = 0, 0
            for start, end, _, weight in edges:
                forward[end] = np.logaddexp(forward[end], forward[start] + weight)
            # All edges into an end come together, and edges out of a place must be done before those into it.
            for start, end, _, weight in sorted(edges, key=lambda e: -e[0]):
                backward[start] = np.logaddexp(backward[start], backward[end] + weight)
            whole = forward[lengths, rows]
            for start, end, piece, weight in edges:
                share = np.exp(forward[start] + weight + backward[end] - whole) * counts[part]
                out += np.bincount(np.where(piece >= 0, piece, len(self.keys)), share, len(out))
        return out

    def reweighted(self, expected: np.ndarray, ends: int) -> tuple[Lattice, float]:
        """This lattice with weights from expected counts, and the log probability of a text's end."""
        smooth = expected + 0.1
        total = smooth.sum() + ends + 0.1
        weights = np.log(smooth / total)
        return (Lattice(self.keys, self.slots, self.longest, weights[:-1], float(weights[-1]) - math.log(256)),
                math.log((ends + 0.1) / total))


def read_pieces(model_path: str) -> list[tuple[str, float]]:
    """(piece, score) of the plain pieces of a SentencePiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def held_out() -> Column:
    """Documents the model never learns from: a tenth, by the checksum of their id; rows without an id are learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column with A-Z in lower case, and the row of each."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("").cast(pa.large_string())))
    words, rows = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), rows.filter(real).to_numpy()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``PART_BYTES`` of text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
            # Copied, since Arrow's ascii_lower gives wrong offsets for a slice.
            yield batch.take(pa.array(np.arange(first, end)))
            first = end


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count): every distinct word with its count in rows that are not ``held_out``, and (word, seen) in all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words, rows = _words(batch.column("text"))
            coded = words.dictionary_encode()
            at, size = coded.indices.to_numpy(), len(coded.dictionary)
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)[rows]
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.cast(pa.string()), pa.array(np.bincount(at[learned], minlength=size)), pa.array(np.bincount(at, minlength=size))],
                names=["word", "count", "seen"])

    return (docs.select("text", held_out().alias("held_out")).mapInArrow(run, "word string, count long, seen long")
            .groupBy("word").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen")))


def _expected(words: DataFrame, lattice: Lattice) -> np.ndarray:
    """Expected counts of all pieces in the training words; the table has one entry per piece, whatever the corpus."""
    start = words.sparkSession.sparkContext.broadcast(lattice)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(start.value.keys) + 1)
        for b in batches:
            found += start.value.expected_pieces(b.column("word").to_pylist(), b.column("count").to_numpy())
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["piece", "expected"])

    expected = np.zeros(len(lattice.keys) + 1)
    learned = words.where("count > 0").select("word", "count")
    for piece, value in learned.mapInArrow(run, "piece long, expected double").groupBy("piece").sum("expected").collect():
        expected[piece] = value
    return expected


def score_texts(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Scores of every row (doc_id, text) under the subword model and under plain word counts, in log10.

    A text is its words and one end, and all of these count as tokens. A NULL
    or empty text is an end alone. Repeated rows are each returned.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs), "words")
    ends = docs.where(~held_out()).count()
    counted, kinds, seen = words.agg(F.sum("count"), F.sum((F.col("count") > 0).cast("long")), F.sum("seen")).first()
    total, kinds = (counted or 0) + ends, (kinds or 0) + (ends > 0)
    once, twice = words.agg(F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    discount = once / (once + 2 * twice) if once else 0.5
    freed = discount * kinds / total if total else 1.0
    lattice, end_weight = Lattice.from_scores(pieces), math.log(0.5)
    for _ in range(PASSES):
        lattice, end_weight = lattice.reweighted(_expected(words, lattice), ends)
    model = spark.sparkContext.broadcast(lattice)
    end_known = ends > 0
    scale = math.log10(total + 0.1 * (kinds + 1))
    end_base = math.log10(ends + 0.1) - scale
    end_score = math.log10(max(ends - discount, 0) / max(total, 1) + freed * math.exp(end_weight))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pieced = model.value.log_probability(b.column("word").to_pylist()) + math.log(freed)
            whole = np.maximum(b.column("count").to_numpy() - discount, 0) / max(total, 1)
            scores = np.logaddexp(pieced, np.log(whole, where=whole > 0, out=np.full(len(whole), -np.inf))) / math.log(10)
            bases = np.log10(b.column("count").to_numpy() + 0.1) - scale
            known = pc.cast(pc.greater(b.column("count"), 0), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("word"), b.column("seen"), known, pa.array(bases), pa.array(scores)],
                                             names=["word", "seen", "known", "base", "score"])

    weighed = stored(words.mapInArrow(weigh, "word string, seen long, known long, base double, score double"), "weighed")
    frequent = weighed.where(F.col("seen") * FREQUENT >= F.lit(seen or 0)).orderBy("word").toArrow()
    table = spark.sparkContext.broadcast(frequent.combine_chunks())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = table.value.column("word").combine_chunks().cast(pa.large_string())
        values = [np.append(table.value.column(c).to_numpy(), 0) for c in ("known", "base", "score")]
        for batch in _parts(batches):
            words, rows = _words(batch.column("text"))
            coded = words.dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, value_set=known_words), -1).to_numpy()[coded.indices.to_numpy()]
            n = batch.num_rows
            sums = [np.bincount(rows, v[place], n) for v in values]
            rare = place < 0
            pairs, times = np.unique(rows[rare].astype(np.int64) << 32 | coded.indices.to_numpy()[rare], return_counts=True)
            ids, keys = batch.column("doc_id"), batch.column("key")
            # The row for the frequent words and the end has a space in its word, which no real word has.
            own = pc.binary_join_element_wise("", pc.cast(keys, pa.string()), " ")
            yield pa.RecordBatch.from_arrays(
                [ids, keys, own, pa.array(np.bincount(rows, minlength=n) + 1), pa.array(sums[0].astype(np.int64) + end_known),
                 pa.array(sums[1] + end_base), pa.array(sums[2] + end_score), pa.array(np.ones(n, np.int64))],
                names=names)
            at = pa.array(pairs >> 32)
            none = np.zeros(len(pairs))
            yield pa.RecordBatch.from_arrays(
                [ids.take(at), keys.take(at), coded.dictionary.take(pa.array(pairs & 0xFFFFFFFF)).cast(pa.string()),
                 pa.array(none.astype(np.int64)), pa.array(none.astype(np.int64)), pa.array(none), pa.array(none),
                 pa.array(times)], names=names)

    names = ["doc_id", "key", "word", "n_tokens", "own_known", "own_base", "own_score", "times"]
    parts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(
        add_up, "doc_id long, key long, word string, n_tokens long, own_known long, own_base double, own_score double, times long")
    rare = weighed.where(F.col("seen") * FREQUENT < F.lit(seen or 0)).select("word", "known", "base", "score")

    def sum_of(name: str) -> Column:
        return F.sum(F.col(f"own_{name}") + F.col("times") * F.coalesce(F.col(name), F.lit(0)))

    # Repeated rows add up under one key, so their sums are divided by their number again.
    summed = parts.join(rare, "word", "left").groupBy("doc_id", "key").agg(
        F.sum((F.col("n_tokens") > 0).cast("int")).alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        *[sum_of(c).alias(c) for c in ("known", "base", "score")])
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", held_out().alias("held_out"), F.expr("n_tokens div copies").alias("n_tokens"), F.expr("known div copies").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"))
