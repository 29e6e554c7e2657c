"""Document fingerprints: bottom-k sketches of word shingles, as Spark column expressions.

A fingerprint is the sorted array of the k smallest different hashes of a text's shingles. Those of
the parts of a text merge into that of the whole, and two fingerprints tell how alike their texts
are, how much of one lies in the other, and how many different shingles there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 128
#: Hashes are signed 64-bit numbers.
LOWEST, SPAN = float(-(2**63)), float(2**64)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value worked out once per row, not at each place where it stands."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, k: int = K, size: int = 5) -> Column:
    """The k smallest different hashes of runs of size words; fewer words than that make one run.

    Case and the amount of white space do not matter. Null, empty and blank texts have an empty one.
    """
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))
    words = F.transform(F.split(trimmed, r"[ \t-\r]+"), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        last = F.greatest(F.size(h) - size, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(size))))

    whole = _let(words, lambda h: F.slice(F.sort_array(F.array_distinct(runs(h))), 1, k))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(whole)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty ones."""
    return _let(merge(a, b, k), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of different shingles; exact below k."""
    share = (F.element_at(a, k).cast("double") - LOWEST) / SPAN
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a is empty."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The fingerprint as hexadecimal numbers joined by commas."""
    return F.array_join(F.transform(a, lambda x: F.hex(x)), ",")
