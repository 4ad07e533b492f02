"""Finds benchmark passages in documents by a prefix-filtered join of shingles.

Every ten words in a row of a benchmark item are a window, and a document
word inside any occurrence of a window is hit. An occurrence holds all of the
window's shingles, so it is enough to look for one of them: windows order
their shingles by rarity among the documents, and only the rarest is joined
(the necessary prefix for full containment). Where it occurs, the window can
only start at one place; it must fit into the document there, and its words
are compared exactly.

Documents are read twice: once to count the benchmark's shingles, once to emit
the places of the rarest ones with the words around them. Both times a bitmap
of fixed size tells the tasks which shingles matter, so neither the benchmark
nor the documents have to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored
from tidemark.llm.wordhash import mix, slices, text_buffers, word_bounds, word_hashes

# Words of a window; a shorter item is one window.
WINDOW = 10
# Words of a shingle; a window of fewer words is one shingle.
SHINGLE = 3
# Bits of the table that marks shingles, 4 MB in all.
MARK_BITS = 25

PLACES = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("around", pa.list_(pa.string()))]))

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
_CODE = np.arange(256, dtype=np.uint8)
_UPPER = (_CODE >= 65) & (_CODE <= 90)
_IN_WORD = _UPPER | ((_CODE >= 48) & (_CODE <= 57)) | ((_CODE >= 97) & (_CODE <= 122)) | (_CODE >= 128)
PLAIN = np.where(_UPPER, _CODE + 32, np.where(_IN_WORD, _CODE, 32)).astype(np.uint8)


def shingles(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` words in a row, and their first words; none crosses from one text into the next."""
    count = max(len(words) - width + 1, 0)
    joined = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        joined = mix(joined + words[k: k + count])
    text_end = np.repeat(at[1:], np.diff(at))[:count]
    first = np.flatnonzero(np.arange(count) + width <= text_end)
    return joined[first].view(np.int64), first


def _marks(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(item, window, n_words, shingle, ahead) for each window's shingles; ``ahead`` words of the window come before one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("item")
            data, offsets = text_buffers(batch.column("text"))
            for first_row, _, part, starts in slices(data, offsets):
                part = PLAIN[part]
                hashes, at = word_hashes(part, starts)
                found = []
                for row, (low, high) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                    size = min(WINDOW, high - low)
                    if not size:
                        continue
                    words = part[starts[row]: starts[row + 1]].tobytes().decode().split(" ")
                    words = [w for w in words if w]
                    keys, _ = shingles(hashes[low:high], np.array([0, high - low]), min(SHINGLE, size))
                    inside = size - min(SHINGLE, size) + 1
                    for start in range(high - low - size + 1):
                        text = " ".join(words[start: start + size])
                        found += [(first_row + row, text, size, int(keys[start + k]), k) for k in range(inside)]
                if found:
                    rows, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(rows)), *map(pa.array, columns)],
                                                     names=["item", "window", "n_words", "shingle", "ahead"])

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInArrow(run, f"item {kind}, window string, n_words long, shingle long, ahead long")


def marked(shingle_rows: DataFrame) -> np.ndarray:
    """One bit per range of shingle hashes, set where a row has one; the driver gets at most the table's size."""
    place = F.shiftrightunsigned("shingle", 64 - MARK_BITS) + 1
    parts = (shingle_rows.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    table = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits): part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = _marks(keys)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def shingle_counts(docs: DataFrame, table: np.ndarray, widths: list[int]) -> DataFrame:
    """(shingle, found): how often each marked shingle occurs in the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for _, _, part, starts in slices(data, offsets):
                hashes, at = word_hashes(PLAIN[part], starts)
                for width in widths:
                    keys, _ = shingles(hashes, at, width)
                    held, counts = np.unique(keys[_is_marked(table, keys)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], names=["shingle", "found"])

    return docs.select("text").mapInArrow(run, "shingle long, found long").groupBy("shingle").agg(F.sum("found").alias("found"))


def marked_places(docs: DataFrame, table: np.ndarray, widths: list[int]) -> DataFrame:
    """Each document's words, and the marked shingles in it with up to ``WINDOW`` words on either side.

    Rows are (row, doc_id, n_words, places); ``row`` tells repeated ids apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for first_row, end_row, part, starts in slices(data, offsets):
                part = PLAIN[part]
                hashes, at = word_hashes(part, starts)
                word_starts, word_ends = word_bounds(part, starts)
                places: list[list[dict]] = [[] for _ in range(end_row - first_row)]
                for width in widths:
                    keys, first = shingles(hashes, at, width)
                    hit = _is_marked(table, keys)
                    for key, word in zip(keys[hit].tolist(), first[hit].tolist(), strict=True):
                        row = int(np.searchsorted(at, word, side="right")) - 1
                        low, high = max(at[row], word - WINDOW), min(at[row + 1], word + WINDOW)
                        around = part[word_starts[low]: word_ends[high - 1]].tobytes().decode().split(" ")
                        places[row].append({"shingle": key, "at": word - int(at[row]), "before": word - int(low),
                                            "around": [w for w in around if w]})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first_row, end_row - first_row), pa.array(np.diff(at)), pa.array(places, PLACES)],
                    names=["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, places array<struct<shingle:long,at:long,before:long,around:array<string>>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema).select(F.monotonically_increasing_id().alias("row"), "*")


def contamination(docs: DataFrame, items: DataFrame, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Benchmark passages in every document, one row per row of ``docs``.

    ``n_hit`` counts the document's words inside occurrences of windows,
    ``items`` lists the items with such windows as text, in the order of
    strings. A NULL or empty text has no words, and an item without words no
    windows. Repeated rows are each returned, items that repeat an id count
    once, and items without an id hit words but aren't listed.
    """
    docs = docs.select(F.col(doc_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    windows = stored(benchmark_windows(items), "windows")
    widths = [r[0] for r in windows.select(F.least("n_words", F.lit(SHINGLE))).distinct().collect()]
    counts = shingle_counts(docs, marked(windows), widths)
    # Equal windows of several items are looked for once.
    distinct = windows.groupBy("window", "n_words", "shingle").agg(F.min("ahead").alias("ahead"))
    # A window with a shingle that no document holds can't occur.
    rarest = stored(distinct.join(counts, "shingle", "left").groupBy("window", "n_words")
                    .agg(F.every(F.col("found").isNotNull()).alias("possible"),
                         F.min_by(F.struct("shingle", "ahead"), F.struct("found", "shingle")).alias("rarest"))
                    .where("possible").select("window", "n_words", "rarest.*"), "rarest")
    places = stored(marked_places(docs, marked(rarest), widths), "places")
    start = F.col("at") - F.col("ahead")
    around = F.slice("around", (F.col("before") - F.col("ahead") + 1).cast("int"), F.col("size").cast("int"))
    fits = (F.col("before") >= F.col("ahead")) & (start + F.col("size") <= F.col("n_words"))
    found = (places.select("row", "n_words", F.inline("places"))
             .join(rarest.withColumnRenamed("n_words", "size"), "shingle")
             .where(F.when(fits, F.array_join(around, " ") == F.col("window")))
             .select("row", "window", start.alias("start"), (start + F.col("size")).alias("end")))
    found = stored(found, "found")
    named = (found.select("row", "window").distinct().join(windows.select("window", "item").distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    # Occurrences are joined into one stretch while they overlap.
    spans = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                                 (done["hit"] + F.greatest(s["end"] - F.greatest(done["end"], s["start"]), F.lit(0))).alias("hit")),
        lambda done: done["hit"])
    hits = found.groupBy("row").agg(spans.alias("n_hit"))
    return (places.select("row", "doc_id", "n_words").join(hits.join(named, "row", "left"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination_digest(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` with the items as a count and a hash."""
    found = contamination(docs, items)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
