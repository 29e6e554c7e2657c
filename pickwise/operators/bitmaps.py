"""Counts of many itemsets at once, with one bit for every basket and item.

A task lays its baskets out as one bitmap per item. The baskets that hold an itemset are the common
bits of its items' bitmaps, so an itemset costs a few machine words per 64 baskets, however wide
they are, and no combination of a basket's items is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the bitmaps that a task holds at a time, and machine words of common bits, which should fit its cache.
BITS, WORDS = 1 << 26, 1 << 16
# Candidates counted in one pass over the baskets, and pairs of itemsets joined at a time.
PASS, JOINED = 1_000_000, 4_000_000


def _known(batches: Iterator[pa.RecordBatch], items: pa.Array) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        baskets = batch.column(0)
        row = np.repeat(np.arange(len(baskets)), pc.list_value_length(baskets).to_numpy(zero_copy_only=False))
        number = pc.index_in(baskets.flatten(), value_set=items)
        row, number = row[number.is_valid().to_numpy(zero_copy_only=False)], number.drop_null()
        size = np.bincount(row, minlength=len(baskets))
        many = size > 1
        ends = np.append(0, np.cumsum(size[many])).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, number.filter(pa.array(many[row])))], ["items"])


def numbered_baskets(baskets: DataFrame, items: pa.Array) -> DataFrame:
    """The baskets as places in the sorted ``items``, without other items; baskets left with fewer than two go."""
    return baskets.select("items").mapInArrow(partial(_known, items=items), "items array<int>")


def _counted(batches: Iterator[pa.RecordBatch], itemsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    used, places = np.unique(itemsets, return_inverse=True)
    places, total = places.reshape(itemsets.shape), np.zeros(len(itemsets), np.int64)
    rows = max(64, BITS // len(used))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            baskets = batch.column(0).slice(at, rows)
            row = np.repeat(np.arange(len(baskets)), pc.list_value_length(baskets).to_numpy())
            item = baskets.flatten().to_numpy()
            place = np.minimum(np.searchsorted(used, item), len(used) - 1)
            held = used[place] == item
            bits = np.zeros((len(used), -(-len(baskets) // 64) * 64), bool)
            bits[place[held], row[held]] = True
            words = np.packbits(bits, axis=1).view(np.uint64)
            step = max(1, WORDS // words.shape[1])
            for i in range(0, len(places), step):
                common = words[places[i : i + step, 0]]
                for k in range(1, places.shape[1]):
                    common &= words[places[i : i + step, k]]
                total[i : i + step] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["itemset", "n"])


def frequent_among(baskets: DataFrame, itemsets: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``itemsets`` that at least ``min_count`` numbered baskets hold, and how many do."""
    parts = baskets.mapInArrow(partial(_counted, itemsets=itemsets), "itemset long, n long")
    found = parts.groupBy("itemset").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).toArrow().sort_by("itemset")
    return itemsets[found["itemset"].to_numpy()], found["n"].to_numpy()


def _keys(itemsets: np.ndarray) -> np.ndarray:
    """A number per itemset. Equal numbers of different sets only leave a candidate that counting removes."""
    factors = np.random.default_rng(1).integers(1, 2**63, itemsets.shape[1], dtype=np.uint64) | np.uint64(1)
    return (itemsets.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)


def grown(frequent: np.ndarray) -> Iterator[np.ndarray]:
    """Itemsets with one item more whose every subset is frequent, in blocks. The rows must be in order."""
    n, k = frequent.shape
    known = np.unique(_keys(frequent))
    new_prefix = np.any(frequent[1:, :-1] != frequent[:-1, :-1], axis=1)
    ends = np.append(np.flatnonzero(new_prefix) + 1, n)
    partners = ends[np.searchsorted(ends, np.arange(n), "right")] - np.arange(n) - 1
    before, at, block, size = np.append(0, np.cumsum(partners)), 0, [], 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(before, before[at] + JOINED, "right")) - 1)
        left = np.repeat(np.arange(at, to), partners[at:to])
        right = left + 1 + np.arange(len(left)) - (before[left] - before[at])
        sets = np.column_stack([frequent[left], frequent[right, -1]])
        for gone in range(k - 1):
            sets = sets[np.isin(_keys(np.delete(sets, gone, axis=1)), known)]
        block, size, at = [*block, sets], size + len(sets), to
        if size >= PASS or at == n and size:
            yield np.concatenate(block)
            block, size = [], 0
