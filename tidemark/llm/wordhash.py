"""64-bit hashes of the words and shingles of whole texts, computed on Arrow's UTF-8 bytes.

A word is a run of bytes other than U+0020 and U+0009 to U+000D; the letters
A-Z count as a-z. Every word hashes to a polynomial in a random odd base over
random byte values, so a whole batch is hashed with a few array operations
and no string is built. Bytes of multi-byte characters never look like white
space, so words of any language come out whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the memory
# of the working arrays (a single longer text is hashed in one slice).
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.arange(256, dtype=np.uint64)
_IS_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + np.uint64(32), _BYTE)
_VALUE = np.where(_IS_SPACE, np.uint64(0), mix((_LOWER + np.uint64(1)) * np.uint64(_BASE)))

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``SLICE_BYTES``: first row, end row, bytes, offsets."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end, data[offsets[start]: offsets[end]], offsets[start: end + 1] - offsets[start]
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every word; a word never crosses from one text into the next."""
    n = len(data)
    letter = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = letter[:-1]
    starts = np.flatnonzero(letter & (~before | edge[:n]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = letter[1:]
    ends = np.flatnonzero(letter & (~after | edge[1:])) + 1
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 positions at which each text's words start."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(data, offsets)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    words = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts]
    return mix(words + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is ``width`` words in a row; a text with fewer words is one
    shingle of all its words, and a text without words has none.
    """
    words, at = word_hashes(data, offsets)
    joined = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        joined += mix(words[k: k + len(joined)] + np.uint64(k + 1)) * np.uint64(2 * k + 1)
    joined = mix(joined)
    for first, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - first >= width:
            s = np.sort(joined[first: end - width + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif end > first:
            short = words[first:end] * np.arange(3, 2 * (end - first) + 3, 2, dtype=np.uint64)
            yield mix(np.array([short.sum(dtype=np.uint64) + np.uint64(end - first)], dtype=np.uint64))
        else:
            yield np.empty(0, np.uint64)
