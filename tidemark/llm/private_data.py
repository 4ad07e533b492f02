"""Finds personal data by letting simple labelers vote and learning how far to trust each.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; those spans always count. Wider patterns propose further spans:
credentials and phone numbers without a country code. Labelers (strict
patterns, announcing words, the text before a span, the look of its characters
and lists of known values) vote on every span or abstain. Expectation-maximisation estimates from the counts of
all vote patterns in the collection how reliable each labeler is. Its
probabilities then train a logistic classifier on the span's features, which
decides on the proposed spans.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.gazetteer import listed
from tidemark.llm.store import stored

KINDS = ("email", "ip", "card", "phone", "secret")
# An e-mail address is such letters, an @ and a host.
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Proposals beyond the fixed patterns.
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}(?![A-Za-z0-9])")
KNOWN_SECRET = re.compile(r"AKIA[A-Z0-9]{16}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}")
# Words that announce a kind of data, as they stand before a span.
ANNOUNCE = {
    "email": re.compile(r"\b(e-?mail|contact|write)\b", re.I), "ip": re.compile(r"\b(ip|host|server|address)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|payment)\b", re.I), "phone": re.compile(r"\b(tel|phone|call|mobile|fax)\b", re.I),
    "secret": re.compile(r"\b(token|password|passwd|secret|key|credential)\b", re.I),
}
DENY = re.compile(r"\b(version|isbn|issn|doi|commit|checksum|order|invoice)\W*$", re.I)
CONTEXT = 24
LABELERS = 5
YES, NO, ABSTAIN = 1, 2, 0


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, found from one @ to the next, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def is_ip(address: str) -> bool:
    """Whether no part is above 255, however many digits it has."""
    parts = [p.lstrip("0") for p in address.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by the fixed patterns: leftmost, not overlapping within a kind, end exclusive."""
    found = [(0, *span) for span in email_spans(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if is_ip(m[0])]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def votes(text: str, kind: int, start: int, end: int, fixed: bool) -> tuple[int, ...]:
    """What each labeler says about a span: strict pattern, announcing words, text before it, variety of characters, lists of values."""
    span, before = text[start:end], text[max(0, start - CONTEXT): start]
    strict = YES if fixed or kind == 4 and KNOWN_SECRET.fullmatch(span) else ABSTAIN
    named = YES if ANNOUNCE[KINDS[kind]].search(before) else ABSTAIN
    denied = NO if DENY.search(before) else YES if before.rstrip(" \"'")[-1:] in ("=", ":") else ABSTAIN
    varied = YES if len(set(span)) >= min(8, len(span) // 2) and any(c.isdigit() for c in span) else NO
    known = {True: YES, False: NO, None: ABSTAIN}[listed(KINDS[kind], span)]
    return strict, named, denied, varied, known


def _propose(text: str) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, pattern) of all spans; ``pattern`` holds kind, votes and whether the span is fixed."""
    if not any(c in text for c in "0123456789@"):
        return []
    fixed = fixed_spans(text)
    taken = sorted((s, e) for _, s, e in fixed)
    wider = [(3, *m.span()) for m in LOCAL_PHONE.finditer(text)]
    wider += [(4, *m.span()) for m in SECRET.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    starts = np.array([s for s, _ in taken] + [len(text) + 1])
    reach = np.maximum.accumulate(np.array([0, *(e for _, e in taken)]))
    wider = [w for w in wider if reach[np.searchsorted(starts, w[2])] <= w[1]]
    out = []
    for group, always in ((fixed, 1), (wider, 0)):
        for kind, start, end in group:
            pattern = always
            for vote in (kind, *votes(text, kind, start, end, bool(always))):
                pattern = pattern * 8 + vote
            out.append((kind, start, end, pattern))
    return sorted(out)


def _features(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes (patterns x labelers) and classifier features of packed patterns."""
    digits = [(patterns >> (3 * k)) & 7 for k in range(LABELERS, -1, -1)]
    said = np.stack(digits[1:], axis=1)
    columns = [digits[0] == k for k in range(len(KINDS))] + [said[:, j] == v for j in range(LABELERS) for v in (YES, NO)]
    return said, np.stack(columns, axis=1).astype(float)


def estimate_reliability(said: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that a span with each vote pattern is personal data.

    Starts from the share of yes votes. Each labeler has a table of how often
    it says yes, no or nothing about true and about false spans; one count of
    each is assumed beforehand, with true spans more often getting a yes.
    """
    yes, no = (said == YES).sum(1), (said == NO).sum(1)
    true = (yes + 1) / (yes + no + 1.5)
    prior = np.array([[1.0, 2.0, 0.5], [1.0, 0.5, 2.0]])  # true, false spans: abstain, yes, no
    for _ in range(rounds):
        log = np.log([(true @ counts + 1) / (counts.sum() + 2), ((1 - true) @ counts + 1) / (counts.sum() + 2)])
        log = np.repeat(log[:, None], len(said), axis=1)
        for j in range(said.shape[1]):
            for k, weight in enumerate((true * counts, (1 - true) * counts)):
                table = np.bincount(said[:, j], weight, 3) + prior[k]
                log[k] += np.log(table / table.sum())[said[:, j]]
        true = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return true


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Weights of a logistic model, the last one constant, fitted to probabilities."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += 2.0 * (x.T @ (share * (target - p)) - 1e-4 * weights)
    return weights


def find_spans(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (the columns ``keep``, else all) with ``spans``: an array of (kind, start, end, fixed).

    Positions are code points, end exclusive, in the order of kind and start. A NULL or
    empty text has no spans. Repeated rows are each returned. An existing column ``spans`` is replaced.
    """
    keep = [c for c in keep or docs.columns if c != "spans"]
    fields = docs.select(*keep).schema
    rows = docs.select(F.struct(*keep).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.int32())])
        names = [f.name for f in span]
        for batch in batches:
            found = [[dict(zip(names, s)) for s in _propose(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(span))], names=["row", "found"])

    kind = f"row {fields.simpleString()}, found array<struct<kind:int,start:int,end:int,pattern:int>>"
    proposed = stored(rows.mapInArrow(run, kind), "spans")
    # There are at most a few thousand vote patterns, whatever the size of the collection.
    seen = proposed.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count().collect()
    accepted = []
    if seen:
        patterns, counts = np.array([r[0] for r in seen]), np.array([r[1] for r in seen], float)
        said, features = _features(patterns)
        weights = train_classifier(features, estimate_reliability(said, counts), counts)
        accepted = patterns[features @ weights[:-1] + weights[-1] >= 0].tolist()
    fixed = F.lit(1 << (3 * (LABELERS + 1)))
    spans = F.transform(F.filter("found", lambda s: (s["pattern"] >= fixed) | s["pattern"].isin(accepted)), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        (s["pattern"] >= fixed).alias("fixed")))
    return proposed.select("row.*", spans.alias("spans"))


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the fixed kinds, a digest of their spans, and all spans as text."""
    found = find_spans(docs, ["doc_id"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["fixed"])
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.fixed AND s.kind = '{kind}')) as long)").alias(f"n_{kind}")
                    for kind in KINDS[:4]],
        F.sha2(joined(fixed).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in angle brackets.

    Spans that overlap are replaced as one, by the kind of the first of them.
    A NULL text stays NULL. A column ``n_chars`` is set to the new length, and
    all others stay as they are, whatever their names.
    """
    columns = docs.columns
    others = {f"column{k}": c for k, c in enumerate(columns) if c != "text"}
    found = find_spans(docs.select("text", *[F.col(c).alias(name) for name, c in others.items()]))
    # From the start of the text to its end; 'upto' is where the text not yet copied begins.
    step = ("aggregate(array_sort(spans, (a, b) -> if(a.start = b.start, b.end - a.end, a.start - b.start)), "
            "named_struct('text', '', 'upto', 0), (t, s) -> named_struct('text', if(s.start < t.upto, t.text, "
            "concat(t.text, substring(text, t.upto + 1, s.start - t.upto), '<', s.kind, '>')), 'upto', greatest(t.upto, s.end)), "
            "t -> concat(t.text, substring(text, t.upto + 1)))")
    masked = found.withColumn("text", F.expr(step)).drop("spans").withColumnsRenamed(others).select(*columns)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else masked
