"""Text quality by a small convolutional network over bytes, written in numpy.

A document's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters run over each chunk, and the strongest answer of every filter
stands for the chunk. The document is described by the greatest and the mean
of its chunks' answers, which a logistic layer turns into one probability. A
filter is a table of weights per position and byte, so running it is a lookup
and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordhash import text_buffers

FILTERS, WIDTH, STEP = 12, 6, 2
# Chunks start every CHUNK places and share WIDTH - STEP bytes with the next one.
CHUNK = 256
BLOCK = 1 << 17
# Documents per class to learn from, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARS = 1500, 50_000


@dataclass
class Network:
    """Filter tables (position, byte, filter), their offsets, and the weights of the last layer."""

    tables: np.ndarray
    offsets: np.ndarray
    last: np.ndarray
    bias: float

    def answers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's greatest answer per filter (at least 0), and the place where it was found."""
        places = max(1, -(-(len(data) - WIDTH + STEP) // STEP))
        padded = np.zeros((places - 1) * STEP + WIDTH, np.uint8)
        padded[: len(data)] = data[: len(padded)]
        chunks = -(-places // CHUNK)
        values = np.full((chunks * CHUNK, FILTERS), -np.inf, np.float32)
        sums = self.tables[0][padded[: (places - 1) * STEP + 1: STEP]]
        for k in range(1, WIDTH):
            sums += self.tables[k][padded[k: k + (places - 1) * STEP + 1: STEP]]
        values[:places] = sums + self.offsets
        values = values.reshape(chunks, CHUNK, FILTERS)
        at = values.argmax(axis=1)
        return np.maximum(np.take_along_axis(values, at[:, None], 1)[:, 0], 0), at + np.arange(chunks)[:, None] * CHUNK

    def score(self, data: np.ndarray) -> float:
        """The probability that a whole text is good; long texts are read in blocks of whole chunks."""
        top, total, count = np.zeros(FILTERS, np.float32), np.zeros(FILTERS), 0
        for start in range(0, max(1, len(data) - WIDTH + STEP), BLOCK):
            found, _ = self.answers(data[start: start + BLOCK + WIDTH - STEP])
            top, total, count = np.maximum(top, found.max(0)), total + found.sum(0), count + len(found)
        z = self.last @ np.concatenate([top, total / count]) + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(texts: list[bytes], good: list[bool], good_share: float, *, passes: int = 4, batch: int = 16, seed: int = 0) -> Network:
    """Fits a network by Adam on whole texts.

    ``good_share`` is the true share of good texts, to which the score is set
    after learning from a sample with other shares.
    """
    random = np.random.default_rng(seed)
    net = Network(random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  random.normal(0, 0.1, 2 * FILTERS), 0.0)
    values = [net.tables, net.offsets, net.last, np.zeros(1)]
    moments = [(np.zeros_like(v, float), np.zeros_like(v, float)) for v in values]
    data, step = [np.frombuffer(t, np.uint8) for t in texts], 0
    for _ in range(passes):
        order = random.permutation(len(data))
        for first in range(0, len(order), batch):
            slopes = [np.zeros_like(v, float) for v in values]
            for k in order[first: first + batch]:
                found, at = net.answers(data[k])
                features = np.concatenate([found.max(0), found.mean(0)])
                error = 1 / (1 + np.exp(-np.clip(net.last @ features + values[3][0], -30, 30))) - good[k]
                slopes[2] += error * features
                slopes[3] += error
                back = np.repeat(error * net.last[None, FILTERS:] / len(found), len(found), axis=0)
                back[found.argmax(0), np.arange(FILTERS)] += error * net.last[:FILTERS]
                back *= found > 0
                slopes[1] += back.sum(0)
                padded = np.concatenate([data[k], np.zeros(WIDTH, np.uint8)])
                for j in range(WIDTH):
                    np.add.at(slopes[0][j], (padded[np.minimum(at * STEP + j, len(data[k]))], np.arange(FILTERS)), back)
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments, strict=True):
                mean += 0.1 * (slope / batch - mean)
                square += 0.01 * ((slope / batch) ** 2 - square)
                value -= (0.01 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(value.dtype)
    shown = min(max(float(np.mean(good)), 1e-3), 1 - 1e-3)
    net.bias = float(values[3][0] + np.log(good_share / (1 - good_share)) - np.log(shown / (1 - shown)))
    return net


def held_out() -> Column:
    """Documents never learned from: a fifth, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Network | None:
    """A network for ``labels.quality``, from up to ``SAMPLE_ROWS`` documents of each class; None without both classes."""
    marks = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    marks = marks.where(~held_out())
    counts = dict(marks.groupBy("quality").count().collect())
    if not {0, 1} <= counts.keys():
        return None
    share = counts[1] / (counts[0] + counts[1])
    # A few more ids than needed are drawn first, as some texts may be too long or missing.
    drawn = [marks.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS) for q in (0, 1)]
    texts = docs.where(F.char_length("text").between(1, SAMPLE_CHARS)).select("doc_id", F.encode("text", "utf-8").alias("text"))
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").orderBy("doc_id", "text").limit(2 * SAMPLE_ROWS).collect()
    if len({r["quality"] for r in rows}) < 2:
        return None
    return train([bytes(r["text"]) for r in rows], [r["quality"] == 1 for r in rows], share)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    A NULL text is scored as an empty one, and repeated rows are scored each.
    Without labels of both classes every score is 0.5.
    """
    net = docs.sparkSession.sparkContext.broadcast(train_on_labels(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffers(batch.column("text"))
            scores = [net.value.score(data[a:b]) if net.value else 0.5 for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
