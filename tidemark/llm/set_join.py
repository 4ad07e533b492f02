"""Exact Jaccard self-join of documents on word shingles, by partitioning the token universe.

Two sets that reach the similarity differ in at most ``H`` tokens, where ``H``
follows from their sizes. Documents are banded by set size, and each band cuts
the hash space into segments. A document's tokens in one segment are a subset
that hashes to one signature. If the segments carry tolerances that add up to
more than ``H``, two linked documents agree in some segment within its
tolerance (pigeonhole): identical subsets for tolerance 1, at most one token
apart for tolerance 2. The first segment of each band has tolerance 2, so a
document also gives the signatures of its subset there with any one token left
out. The tolerances exceed need by about a tenth, and each document spends that
surplus on its costliest segments: those with the fewest tokens, whose
signatures unrelated documents share, don't start a comparison.

Documents under one signature are all compared exactly with one of them, the
hub. What is left are links between two documents of which at least one is not
linked to the hub. In a small group, a document's partners are found by
sketches: one bit for each of ``SKETCH_BITS`` parts of the hash space, which
tells whether it holds an odd number of the document's tokens. Two sets differ
in at least as many tokens as their sketches in bits, so only pairs whose
sketches are close enough are compared exactly, and no link is lost.

In a large group, such a pair must share part of its differences from the hub,
so the members are grouped again by a short prefix of those differences, tokens
that the hub lacks first. These groups are searched by sketches too, or get a
next hub if they are still large. Documents that links already connect aren't
compared again. A group of a million edited copies of one text so costs about a
million comparisons, and no two groups with a link stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.store import stored
from tidemark.llm.wordhash import mix, shingle_sets, slices, text_buffers

# Largest set of a size band relative to its smallest.
BAND_RATIO = 1.4
# One segment more than needed for each so many tokens in which the largest sets of a band may differ.
SURPLUS_EVERY = 10
# Comparisons with one hub that share a copy of its text.
HUB_SHARE = 256
# Rows of a group whose sketches are compared pair by pair.
PAIRED = 1000
# Bits of a document's sketch, a power of two.
SKETCH_BITS = 1024
# Buckets of the table that tells rare tokens from frequent ones.
BUCKETS = 1 << 16
BUCKET_SHIFT = np.uint64(64 - 16)
NO_KEYS = (np.empty(0, np.uint64), np.empty(0, bool))


def most_apart(a: int, b: int, percent: int) -> int:
    """The most tokens in which two sets of these sizes differ at the similarity."""
    return (a + b) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def bands_of(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(band, largest size in it) of every band where a set of ``size`` can have a partner at least as large."""
    found, low, band = [], 1, 0
    while low <= size * 100 // percent:
        high = max(low, int(low * BAND_RATIO))
        if high >= size and most_apart(high, high, percent):
            found.append((band, high))
        low, band = high + 1, band + 1
    return tuple(found)


@lru_cache(maxsize=None)
def _cuts(segments: int) -> np.ndarray:
    """Bounds of the segments; the first, of tolerance 2, is twice as wide as the others."""
    return np.array([0] + [((k + 1) << 64) // (segments + 1) for k in range(1, segments)] + [(1 << 64) - 1], dtype=np.uint64)


def signatures(tokens: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signature keys of a sorted set, and which of them start comparisons."""
    keys, probes = [], []
    values = mix(tokens ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    for band, high in bands_of(len(tokens), percent):
        # The tolerances add up to segments + 1, and those that start comparisons must exceed the differences.
        most = most_apart(high, high, percent)
        surplus = 2 + most // SURPLUS_EVERY
        segments = most + surplus
        at = np.searchsorted(tokens, _cuts(segments))
        at[-1] = len(tokens)
        held = np.diff(at)
        spare = segments - most_apart(len(tokens), len(tokens), percent)
        probe = np.ones(segments, dtype=bool)
        if held[0] <= 2 and spare >= 2:
            probe[0], spare = False, spare - 2
        probe[np.argsort(held[1:], kind="stable")[:spare] + 1] = False
        seeds = mix(np.arange(segments, dtype=np.uint64) + np.uint64((band + 1) << 32))
        subset = np.diff(sums[at])
        keys += [mix(subset + seeds), mix(subset[0] - values[: held[0]] + seeds[0])]
        probes += [probe, np.full(held[0], probe[0])]
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, bool)
    return np.concatenate(keys), np.concatenate(probes)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    data, offsets = text_buffers(texts)
    for _, _, part, at in slices(data, offsets):
        yield from shingle_sets(part, at, width)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """The parity of the tokens in each part of the hash space, as 64-bit words."""
    held = np.bincount((tokens & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether two sketches, ``sketch`` and ``other_sketch``, leave room for a link between sets of their sizes."""
    apart = " + ".join(f"bit_count(sketch[{k}] ^ other_sketch[{k}])" for k in range(SKETCH_BITS // 64))
    return F.expr(f"{apart} <= (size + other_size) * {100 - percent} div {100 + percent}")


def _packed(texts: DataFrame, width: int) -> DataFrame:
    """(id, text, size, sketch) with compressed texts, which are moved once per comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=9).compress
        for batch in batches:
            packed = [pack((t.as_py() or "").encode()) for t in batch.column("text")]
            sizes, sketches = zip(*[(len(s), sketch(s)) for s in _sets(batch.column("text"), width)], strict=True) if packed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                names=["id", "text", "size", "sketch"])

    return texts.select("id", "text").mapInArrow(run, "id long, text binary, size long, sketch array<long>")


def _unpacked(texts: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(t.as_py()) for t in texts], pa.large_binary()).cast(pa.large_string())


def _set_key(tokens: np.ndarray) -> int:
    """One 64-bit key for a whole set."""
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def difference_keys(hub: np.ndarray, doc: np.ndarray, linked: bool, percent: int,
                    frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a document meets every partner that the hub did not settle.

    Two such documents share most of their differences from the hub, so short
    prefixes of them meet if both follow one order. Rare differences come
    first: a token that the hub lacks is as rare as its documents, one that
    only the hub holds is as rare as the documents without it, and comes after
    the others of its rank, as unrelated documents all lack it. How many must
    be shared depends on both numbers of differences. A document is filed
    under the class of its own number and looks into each class of smaller
    numbers that can hold a partner. The second array marks those looks.
    """
    added = np.setdiff1d(doc, hub, assume_unique=True)
    missing = np.setdiff1d(hub, doc, assume_unique=True)
    apart = len(added) + len(missing)
    if not apart:
        return added, np.empty(0, bool)
    held = frequency[(hub >> BUCKET_SHIFT).astype(np.int64)].max() if len(hub) else 0
    rank = np.concatenate((frequency[(added >> BUCKET_SHIFT).astype(np.int64)],
                           held - frequency[(missing >> BUCKET_SHIFT).astype(np.int64)]))
    differences = np.concatenate((added, missing))
    differences = differences[np.lexsort((differences, np.arange(apart) >= len(added), rank))]
    most = most_apart(len(doc), len(doc) * 100 // percent, percent)
    step = max(1, most_apart(len(hub), len(hub), percent) // 4)
    # A linked document's partner is not linked, and then shares this part of the differences.
    least = -(-apart * percent // (100 + percent)) if linked else 1
    keys, looks = [], []
    for level in range(max(0, apart - most) // step, apart // step + 1):
        shared = max(least, -(-(apart + max(level * step, apart - most) - most) // 2))
        prefix = differences[: max(0, apart - shared + 1)]
        keys.append(mix(prefix + np.uint64(level + 1)))
        looks.append(np.ones(len(prefix), bool))
    shared = max(least, -(-(2 * apart - most) // 2))
    prefix = differences[: max(0, apart - shared + 1)]
    keys.append(mix(prefix + np.uint64(apart // step + 1)))
    looks.append(np.zeros(len(prefix), bool))
    return np.concatenate(keys), np.concatenate(looks)


def token_frequency(texts: DataFrame, width: int) -> np.ndarray:
    """Documents per bucket of the hash space: a table of fixed size that only orders tokens.

    Each bucket holds many rare tokens, so only what exceeds twice the usual count is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for tokens in _sets(_unpacked(batch.column("text")), width):
                counts += np.bincount((tokens >> BUCKET_SHIFT).astype(np.int64), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "docs"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, docs in texts.select("text").mapInArrow(run, "bucket long, docs long").groupBy("bucket").sum("docs").collect():
        counts[bucket] = docs
    return np.maximum(counts - 2 * int(np.median(counts)), 0)


def _signed_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, n_shingles, set_key, signed, starts, others) for (id, text), from one pass over the texts.

    Equal sets have equal ``set_key``, an empty set has none. ``starts`` and
    ``others`` are the signature keys that do and don't start comparisons. Of
    equal sets within one task only the first with an id is ``signed``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            known = batch.column("id").is_valid().to_pylist()
            data, offsets = text_buffers(batch.column("text"))
            for first, end, part, at in slices(data, offsets):
                sizes, owns, signed, starts, others = [], [], [], [], []
                for k, tokens in enumerate(shingle_sets(part, at, width), first):
                    own = _set_key(tokens) if len(tokens) else None
                    new = known[k] and own is not None and own not in seen
                    if new:
                        seen.add(own)
                    keys, probes = signatures(tokens, percent) if new else NO_KEYS
                    sizes.append(len(tokens))
                    owns.append(own)
                    signed.append(new)
                    starts.append(keys[probes].view(np.int64))
                    others.append(keys[~probes].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, end - first), pa.array(sizes, pa.int64()), pa.array(owns, pa.int64()), pa.array(signed, pa.bool_()),
                     pa.array(starts, pa.list_(pa.int64())), pa.array(others, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_key", "signed", "starts", "others"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_key long, signed boolean, starts array<long>, others array<long>")


def _with_first(sets: DataFrame) -> DataFrame:
    """(id, n_shingles, first) for every row of ``sets``: ``first`` is the smallest signed id with an equal set."""
    # Copies are counted before they are joined, so only sets held twice travel; a set held very often is spread.
    spread = 32
    copies = (sets.where("set_key IS NOT NULL").groupBy("set_key")
              .agg(F.min(F.when(F.col("signed"), F.col("id"))).alias("first"), F.count("id").alias("held"))
              .where("held > 1").select("set_key", "first")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    return (sets.select("id", "n_shingles", "set_key", F.pmod(F.xxhash64("id"), F.lit(spread)).cast("int").alias("part"))
            .join(copies, ["set_key", "part"], "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first")))


def _compare(pairs: DataFrame, texts: DataFrame, width: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """Each (hub, id, open, last) with its exact verdict.

    ``paired`` marks rows of a small group, whose documents are still to be
    searched for partners; those of a large one get the keys under which they
    are grouped next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first, back = np.unique(batch.column("hub").to_numpy(), return_index=True, return_inverse=True)
            hubs = list(_sets(_unpacked(batch.column("hub_text").take(pa.array(first))), width))
            links, keys, looks = [], [], []
            rows = zip(_sets(_unpacked(batch.column("text")), width), back, batch.column("hub").to_numpy(),
                       batch.column("more").to_pylist(), strict=True)
            for doc, k, hub_id, more in rows:
                hub = hubs[k]
                both = len(np.intersect1d(hub, doc, assume_unique=True))
                linked = 100 * both >= percent * (len(hub) + len(doc) - both)
                links.append(linked)
                seed = mix(np.array([hub_id], np.int64).view(np.uint64))
                key, look = difference_keys(hub, doc, linked, percent, frequency) if more else NO_KEYS
                keys.append(mix(key[look] + seed).view(np.int64))
                looks.append(mix(key[~look] + seed).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hub"), batch.column("id"), batch.column("open"), batch.column("paired"), pa.array(links, pa.bool_()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(looks, pa.list_(pa.int64()))],
                names=["hub", "id", "open", "paired", "linked", "looks", "filed"])

    # A hub of very many documents is copied once per HUB_SHARE of them, so no task gets them all.
    shares = pairs.groupBy("hub").agg(F.expr(f"count(*) div {HUB_SHARE} + 1").alias("shares"), F.count("*").alias("held"))
    hubs = (shares.join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub").drop("held")
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares").cast("int") - 1))))
    rows = (pairs.join(shares, "hub")
            .withColumn("share", F.pmod(F.xxhash64("id"), "shares").cast("int")).drop("shares")
            .join(texts.select("id", "text").hint("merge"), "id").join(hubs.drop("shares").hint("merge"), ["hub", "share"]))
    paired = F.expr(f"held BETWEEN 2 AND {PAIRED} AND NOT last").alias("paired")
    more = F.expr(f"held > {PAIRED} AND NOT last").alias("more")
    return rows.select("hub", "id", "open", paired, more, "text", "hub_text").mapInArrow(
        run, "hub long, id long, open boolean, paired boolean, linked boolean, looks array<long>, filed array<long>")


def _unsettled(done: DataFrame, connected: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The comparisons (hub, id, open, last) that the finished ones leave to be made.

    ``connected`` holds (id, component) for the links found so far; a group
    within one component is finished. Another group of up to ``PAIRED`` rows
    ends with comparisons of all its pairs across components whose sketches
    are close enough. A larger one gets its next hub: the first of its
    documents after the old hub that some hub has not settled.
    """
    by_key = Window.partitionBy("key")
    sketches = texts.select("id", "size", "sketch").hint("merge")
    member = done.join(connected.hint("merge"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    keys = F.expr("concat(transform(looks, k -> named_struct('key', k, 'look', true)), "
                  "transform(filed, k -> named_struct('key', k, 'look', false)))")
    filed = member.where("NOT paired").select("hub", "id", "component", (F.col("open") | ~F.col("linked")).alias("open"), F.inline(keys))
    groups = stored(
        filed.select("*", F.count("*").over(by_key).alias("held"), F.min("component").over(by_key).alias("low"), F.max("component").over(by_key).alias("high"),
                     F.max("look").over(by_key).alias("any_look"), F.min("look").over(by_key).alias("all_look"),
                     F.min(F.when(F.col("open") & (F.col("id") > F.col("hub")), F.col("id"))).over(by_key).alias("next"))
        .where("low < high AND any_look AND NOT all_look").select("key", "id", "component", "open", "look", "held", "next"), "groups")

    def close(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
        others = others.select(key, *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "sketch")])
        return (rows.join(others.hint("merge"), key).where(F.expr("component <> other_component") & _may_link(percent))
                .select(F.least("id", "other_id").alias("hub"), F.greatest("id", "other_id").alias("id")))

    whole = member.where("paired").select("hub", "id", "component").join(sketches, "id")
    small = groups.where(F.col("held") <= PAIRED).select("key", "id", "component", "look").join(sketches, "id")
    pairs = close(whole, whole, "hub").union(close(small.where("look"), small.where("NOT look"), "key")).distinct()
    starred = (groups.where((F.col("held") > PAIRED) & (F.col("next") != F.col("id")))
               .groupBy(F.col("next").alias("hub"), "id").agg(F.max("open").alias("open")).withColumn("last", F.lit(False)))
    return pairs.select("hub", "id", F.lit(False).alias("open"), F.lit(True).alias("last")).union(starred)


def _plain(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def _sets_and_firsts(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    sets = stored(_signed_sets(docs, width, percent), "sets")
    return sets, stored(_with_first(sets), "copies")


def _links(docs: DataFrame, sets: DataFrame, known: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between different sets, and from each set's first document to its copies.

    Only first documents are compared, so copies cost no comparison.
    """
    by_key = Window.partitionBy("key")
    keys = F.expr("concat(transform(starts, k -> named_struct('key', k, 'probe', true)), "
                  "transform(others, k -> named_struct('key', k, 'probe', false)))")
    grouped = (sets.where("signed").select("id", F.inline(keys))
               .select("id", F.min("id").over(by_key).alias("hub"), F.max("probe").over(by_key).alias("probe")))
    # Equal sets share all keys, so the smallest id under a key is always a first document.
    # The ids grow with the collection, so they are joined by sorting at every size and never broadcast.
    firsts = known.where("id = first").select("id").hint("merge")
    pairs = stored(grouped.where("probe AND id <> hub").select("hub", "id").distinct().join(firsts, "id", "left_semi")
                   .select("hub", "id", F.lit(False).alias("open"), F.lit(False).alias("last")), "pairs")
    wanted = pairs.select("id").union(pairs.select("hub")).distinct()
    texts = stored(docs.join(wanted.hint("merge"), "id", "left_semi").dropDuplicates(["id"]).transform(_packed, width), "texts")
    frequency = token_frequency(texts, width)
    links = known.where("first <> id").select(F.col("first").alias("a"), F.col("id").alias("b"))
    while not pairs.isEmpty():
        done = stored(_compare(pairs, texts, width, percent, frequency), "compared")
        links = links.union(done.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b")))
        grouped_next = done.where("paired OR size(looks) > 0 OR size(filed) > 0")
        if grouped_next.isEmpty():
            break
        pairs = stored(_unsettled(grouped_next, components(links), texts, percent), "pairs")
    return links


def jaccard_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 3,
                  percent: int = 90) -> DataFrame:
    """Links (a, b) that connect any two documents whose sets reach the similarity.

    Every row is an exact link, and any two documents of that similarity are
    joined by a path of rows. Sets that are equal are linked through one of
    them. Rows without an id are left out.
    """
    docs = _plain(docs, id_col, text_col)
    return _links(docs, *_sets_and_firsts(docs, width, percent), width, percent)


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 3,
                   percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that links lead to. A document without
    words has an empty set and no links, so it is its own component; so is a
    document whose text is NULL. Rows that repeat an id are each returned, and
    rows with a NULL id get a NULL component.
    """
    docs = _plain(docs, id_col, text_col)
    sets, known = _sets_and_firsts(docs, width, percent)
    return (known.join(components(_links(docs, sets, known, width, percent)), "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def one_per_group(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest id stays.

    Of rows that repeat an id one stays, and rows without an id all stay.
    """
    groups = stored(jaccard_groups(docs, width=width, percent=percent), "groups")
    # Copies and repeated ids are few beside the documents, so only their ids are joined.
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, "repeated")
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    rest = docs.join(copies, "doc_id", "left_anti")
    once = rest.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))
