"""What each filter removes from a corpus, alone and after others, in every order.

Each filter has sorted lists of the ids it rejects, cut into ranges of ids within a part of the
corpus. Which documents some filters reject together is the union of their lists, merged range by
range; how many of them are labelled good or toxic comes from the same merges. An order of filters
is a chain of such unions, so the sizes of all unions answer every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.components import stored
from pickwise.llm.tables import read
from pickwise.llm.words import find_words, mix, portions

#: Failure conditions of a text: few words, few different words, many capitals, signs, copy of a text with a smaller id.
FILTERS = "ABCDE"
#: Further lists beside those of the filters: all documents, and those labelled good or toxic.
DOCUMENTS, GOOD, TOXIC = "documents", "good", "toxic"
#: Rows of sorted ids that are merged at a time, at least.
RANGE = 20_000


def text_flags(texts: pa.Array) -> dict[str, np.ndarray]:
    """Which texts fail the conditions A to D; words are case-sensitive and end at ASCII white space."""
    words = find_words(texts)
    n = words.counts
    _, first = np.unique(mix(words.text.astype(np.uint64)) ^ words.hashes(fold_case=False), return_index=True)
    different = np.bincount(words.text[first], minlength=len(n))

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(chosen))[words.offsets])

    data = words.data
    capitals, points = count((data >= ord("A")) & (data <= ord("Z"))), count(data & 0xC0 != 0x80)
    signs = count(np.isin(data, np.frombuffer(b"#$%&*|", np.uint8)))
    return {"A": n < 200, "B": 100 * different < 50 * n, "C": 100 * capitals > 2 * points, "D": signs > 0}


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        flags = text_flags(batch.column(2))
        lists = [[DOCUMENTS, *(k for k, x in flags.items() if x[i])] for i in range(batch.num_rows)]
        digests = [sha256(text.as_py().encode()).digest() for text in batch.column(2)]
        columns = [batch.column(0), batch.column(1), pa.array(lists, pa.list_(pa.string())), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "part", "lists", "digest"])


def text_failures(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Rows (part, id, list) for documents (id, part, text): each is in the list of all, and in those of the filters it fails."""
    judged = stored(spark, documents.mapInArrow(_failures, "id long, part string, lists array<string>, digest binary"), "failures")
    firsts = judged.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = judged.join(stored(spark, firsts.select("digest", "first"), "firsts"), "digest").where("id > first")
    return judged.select("part", "id", F.explode("lists").alias("list")).union(copies.select("part", "id", F.lit("E")))


def absent(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ids of the sorted list a that the sorted list b lacks. Each is sought by halving, which skips runs of b."""
    at = np.searchsorted(b, a)
    found = at < len(b)
    found[found] = b[at[found]] == a[found]
    return a[~found]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists, at the cost of the shorter one's searches."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    new = absent(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def union_sizes(lists: dict[str, np.ndarray], filters: str) -> list[tuple[int, int, int, int]]:
    """For every set of filters, as a bit mask: documents, rejected by any of them, and the good and toxic ones among these."""
    none = np.empty(0, np.int64)
    good, toxic, n = lists.get(GOOD, none), lists.get(TOXIC, none), len(lists.get(DOCUMENTS, none))
    unions = [none]
    for k in filters:
        unions += [merged(x, lists.get(k, none)) for x in unions]
    return [(n, len(x), len(good) - len(absent(good, x)), len(toxic) - len(absent(toxic, x))) for x in unions]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in slices of at least RANGE rows; a document's rows stay together."""
    rest: pa.Table | None = None
    for batch in batches:
        rest = pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])])
        if rest.num_rows >= RANGE:
            part, ids = rest["part"].to_numpy(), rest["id"].to_numpy()
            ends = np.flatnonzero((ids[1:] != ids[:-1]) | (part[1:] != part[:-1]))
            if len(ends):
                yield rest.slice(0, cut := int(ends[-1]) + 1)
                rest = rest.slice(cut)
    if rest:
        yield rest


def _sizes(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    names = ["part", "filters", "documents", "rejected", "good", "toxic"]
    for rows in _ranges(batches):
        ids, lists = rows["id"].to_numpy(), rows["list"].to_numpy()
        parts, first = np.unique(rows["part"].to_numpy(), return_index=True)
        order = np.argsort(first)
        bounds = [*first[order].tolist(), len(ids)]
        for part, at, to in zip(parts[order], bounds, bounds[1:], strict=False):
            own = {k: np.unique(ids[at:to][lists[at:to] == k]) for k in np.unique(lists[at:to])}
            sizes = [(part, mask, *x) for mask, x in enumerate(union_sizes(own, filters))]
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in sizes])


def sizes_by_part(rows: DataFrame, filters: str) -> DataFrame:
    """Sizes of all unions of filters in each part, from rows (part, id, list)."""
    ranges = rows.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    counts = ["documents", "rejected", "good", "toxic"]
    each = ranges.mapInArrow(partial(_sizes, filters=filters), "part string, filters long, " + ", ".join(f"{c} long" for c in counts))
    return each.groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in counts))


def all_orders(filters: str) -> Column:
    """An array with every step of every order: the filter's bit, and those of the filters before it."""
    steps = []
    for order in permutations(filters):
        before = 0
        for step, k in enumerate(order, 1):
            bit = 1 << filters.index(k)
            steps.append(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(step).alias("step"), F.lit(bit).alias("bit"), F.lit(before).alias("before")))
            before |= bit
    return F.array(*steps)


def audit(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from rows (part, id, list).

    The list of a row is a filter's letter, documents, good or toxic. An id counts once in a list.
    """
    sizes = sizes_by_part(rows, filters).groupBy("part").agg(F.array_sort(F.collect_list(F.struct("filters", "documents", "rejected", "good", "toxic"))).alias("union"))
    steps = sizes.select("part", "union", F.explode(all_orders(filters)).alias("at")).select("part", "union", "at.*")
    union, everything = F.col("union"), (1 << len(filters)) - 1
    before, after, alone = union[F.col("before")], union[F.col("before") + F.col("bit")], union[F.col("bit")]
    removed = after["rejected"] - before["rejected"]
    return steps.select(
        "part",
        "filter_order",
        "step",
        (after["documents"] - after["rejected"]).alias("kept"),
        removed.alias("removed"),
        (alone["rejected"] - removed).alias("redundant"),
        (union[everything]["rejected"] - union[F.lit(everything) - F.col("bit")]["rejected"]).alias("unique_fails"),
        (after["good"] - before["good"]).alias("good_lost"),
        (after["toxic"] - before["toxic"]).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "bit")).alias("shapley"),
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents, by source: what each removes at each step of each of their 120 orders.

    A null text counts as empty and a null source as an empty one. Rows repeated under one id count
    once, and fail what any of them fails; rows without an id are left out.
    """
    columns = F.col("doc_id").cast("long").alias("id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    rows = text_failures(spark, read(spark, folder, "documents").where("doc_id is not null").select(*columns))
    labels = read(spark, folder, "labels").withColumnRenamed("doc_id", "id")
    marks = F.array_compact(F.array(F.when(F.col("quality") == 1, GOOD), F.when(F.col("toxic") == 1, TOXIC)))
    labelled = rows.where(F.col("list") == DOCUMENTS).select("part", "id").join(labels.select("id", F.explode(marks).alias("list")), "id")
    return audit(rows.union(labelled.select("part", "id", "list")))
