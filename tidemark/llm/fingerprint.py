"""One-permutation MinHash fingerprints of texts, built from Spark expressions alone.

Every shingle is hashed once. Its top bits name a bin, and a bin keeps its
smallest hash. An empty bin borrows from the filled bin that comes first in
the empty bin's own fixed order of bins (optimal densification), so two texts
that agree borrow alike. Only the low bits of each bin are kept, packed into
longs; the chance that such bits agree by accident is taken out of the
likeness again. A borrowed hash is hashed again with the number of the empty
bin, so accidents in several bins stay independent of each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
LOW_BITS = 4
PER_LONG = 64 // LOW_BITS


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """Hashes of all runs of ``width`` lower-case words; a shorter text is one shingle of its words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), "")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.when(
        F.size(w) >= width,
        F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])),
    ).otherwise(F.array(F.xxhash64(w))))


def fingerprint(text: Column, width: int = 5) -> Column:
    """The fingerprint as an array of longs.

    Equal texts give equal fingerprints. A NULL or empty text, or one without
    words, has the fingerprint of the empty word sequence.
    """
    def fill(first: Column) -> Column:
        bins = F.transform(first, _bin)

        def low_bits(b: Column, bins: Column) -> Column:
            own = F.array_position(bins, b)
            # The order of the filled bins for this empty one, with their places in the last bits.
            order = F.transform(bins, lambda other, i: F.xxhash64(b, other).bitwiseAND(F.lit(-BINS)).bitwiseOR(i.cast("long")))
            borrowed = F.get(first, F.array_min(order).bitwiseAND(F.lit(BINS - 1)).cast("int"))
            value = F.when(own > 0, F.get(first, own.cast("int") - 1)).otherwise(F.xxhash64(borrowed, b))
            return value.bitwiseAND(F.lit((1 << LOW_BITS) - 1))

        return _let(bins, lambda held: F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
                                                   lambda b: low_bits(b, held)))

    smallest = _let(F.sort_array(shingle_hashes(text, width)), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))
    return _let(_let(smallest, fill), lambda low: F.transform(
        F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)),
        lambda k: F.aggregate(F.slice(low, k * PER_LONG + 1, PER_LONG), F.lit(0).cast("long"),
                              lambda packed, bits: F.shiftleft(packed, LOW_BITS).bitwiseOR(bits))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1, freed of accidental matches."""
    ones = F.lit(int("1" * PER_LONG, 16))

    def equal(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        for step in (2, 1):
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, step))
        return F.lit(PER_LONG) - F.bit_count(differ.bitwiseAND(ones))

    matches = F.aggregate(F.zip_with(a, b, equal), F.lit(0), lambda n, m: n + m) / F.lit(BINS)
    chance = 1 / (1 << LOW_BITS)
    return F.greatest(F.lit(0.0), (matches - chance) / (1 - chance))


def as_text(value: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
