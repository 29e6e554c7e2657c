"""Frequent-itemset mining, pair counting and association rules over basket tables.

A basket table has an ``items`` column: a sorted array of distinct items (ints or strings).
N counts every non-null basket, empty ones included, and an itemset is frequent when it occurs
in at least ``ceil(min_support * N)`` baskets.

Mining is level-wise (Apriori). Items are counted first, and baskets are cut to the frequent ones.
Pairs are generated inside each row and counted with a map-side partial aggregate, so a champion
present in a third of all baskets costs no more than any other key. Larger itemsets grow only from
frequent ones and are counted by bitmaps, without shuffling or expanding a basket. The frequent
sets of a level are at most ``C(width, k) / min_support``, however many baskets there are; only they
pass through the driver.

Beyond a million frequent sets in one level, mining goes on with MLlib's FP-Growth in its parallel
form (PFP), which keeps them distributed and gives identical itemsets. ``method="fpgrowth"`` asks for
it from the start.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.config import BROADCAST_ROW_LIMIT
from pickwise.functions.baskets import PLACED_WIDTH, basket, subsets
from pickwise.operators.bitmaps import frequent_among, grown, numbered_baskets
from pickwise.sources.tables import SIDES, SLOTS, pick_columns


def min_count(n: int, min_support: float) -> int:
    """``ceil(min_support * n)`` in exact decimal arithmetic, never below 1."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


class Mined(NamedTuple):
    itemsets: DataFrame  # items, freq
    n: int               # baskets counted
    min_count: int


def _baskets(baskets: DataFrame, items_col: str) -> DataFrame:
    return baskets.select(F.col(items_col).alias("items")).where(F.col("items").isNotNull())


def mine_itemsets(baskets: DataFrame, min_support: float = 0.001, max_size: int | None = None,
                  items_col: str = "items", method: str = "apriori") -> Mined:
    """Frequent itemsets of every size (or up to ``max_size``) with their counts."""
    if method not in ("apriori", "fpgrowth"):
        raise ValueError(f"unknown mining method {method!r}")
    b = _baskets(baskets, items_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = b.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("items")).alias("w")).first()
        n, width = int(stats["n"]), int(stats["w"] or 0)
        mc = min_count(n, min_support)
        largest = width if max_size is None else min(width, max_size)
        mined = _apriori(b, mc, largest) if method == "apriori" else None
        return Mined(_fpgrowth(b, n, mc, largest) if mined is None else mined, n, mc)
    finally:
        b.unpersist()


def _apriori(b: DataFrame, mc: int, largest: int) -> DataFrame | None:
    """Frequent itemsets of up to ``largest`` items, or None if a level has too many for the driver."""
    counts = b.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    singles = counts.where(F.col("freq") >= mc).limit(BROADCAST_ROW_LIMIT + 1).toArrow().sort_by("item")
    if len(singles) > BROADCAST_ROW_LIMIT:
        return None
    items = singles["item"].combine_chunks()
    levels = [(np.arange(len(items))[:, None], singles["freq"].to_numpy())]
    if largest > 1 and len(items) > 1:
        cut = numbered_baskets(b, items).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            found = pair_counts(cut).where(F.col("freq") >= mc).limit(BROADCAST_ROW_LIMIT + 1).toArrow()
            found = found.sort_by([("item_a", "ascending"), ("item_b", "ascending")])
            level = np.column_stack([found["item_a"], found["item_b"]]), found["freq"].to_numpy()
            while len(level[0]):
                if len(level[0]) > BROADCAST_ROW_LIMIT:
                    return None
                levels.append(level)
                if len(levels) == largest:
                    break
                blocks = [frequent_among(cut, sets, mc) for sets in grown(level[0])]
                level = tuple(map(np.concatenate, zip(*blocks))) if blocks else ([], [])
        finally:
            cut.unpersist()
    tables = [pa.table({
        "items": pa.ListArray.from_arrays(
            pa.array(np.arange(len(sets) + 1) * sets.shape[1], pa.int32()), items.take(pa.array(sets.ravel()))),
        "freq": pa.array(freq, pa.int64())}) for sets, freq in levels]
    kind = b.schema["items"].dataType.simpleString()
    return b.sparkSession.createDataFrame(pa.concat_tables(tables)).select(F.col("items").cast(kind), "freq")


def _fpgrowth(b: DataFrame, n: int, mc: int, width: int) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    support = (mc - 0.5) / n if n else 1.0  # MLlib takes a fraction; this lands on ceil = mc
    parallelism = b.sparkSession.sparkContext.defaultParallelism
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0,
                     numPartitions=parallelism).fit(b)
    out = (
        model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
        .where(F.size("items") <= width)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    out.count()  # materialize while the baskets are still cached
    return out


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.001, max_size: int | None = None,
                      items_col: str = "items", method: str = "apriori") -> DataFrame:
    return mine_itemsets(baskets, min_support, max_size, items_col, method).itemsets


def pair_counts(baskets: DataFrame, items_col: str = "items", keys: tuple[str, ...] = (),
                count_name: str = "freq") -> DataFrame:
    """Baskets holding each unordered pair (``item_a < item_b``), per optional ``keys``.

    A basket is exploded once for each place of a pair, which Spark compiles to plain loops; no array of
    its pairs is built.
    """
    first = baskets.select(*keys, F.col(items_col).alias("others"), F.explode(items_col).alias("item_a"))
    found = first.select(*keys, "item_a", F.explode("others").alias("item_b")).where("item_a < item_b")
    return found.groupBy(*keys, "item_a", "item_b").agg(F.count(F.lit(1)).alias(count_name))


def frequent_pairs(baskets: DataFrame, min_support: float = 0.001, freq_above: int | None = None,
                   items_col: str = "items") -> DataFrame:
    """Frequent pairs counted directly (equal to the size-2 itemsets), with an optional
    strict count cutoff."""
    b = _baskets(baskets, items_col)
    mc = min_count(b.count(), min_support)
    out = pair_counts(b).where(F.col("freq") >= mc)
    if freq_above is not None:
        out = out.where(F.col("freq") > freq_above)
    return out


def frequent_cross_pairs(games: DataFrame, min_support: float = 0.001, freq_above: int | None = None) -> DataFrame:
    """Frequent pairs of one champion on each side, ``side1_id`` and ``side2_id``; every row counts as a basket."""
    places = [F.struct(F.get("side1", F.lit(i)).alias("side1_id"), F.get("side2", F.lit(j)).alias("side2_id"))
              for i in range(len(SLOTS)) for j in range(len(SLOTS))]
    least = max(min_count(games.count(), min_support), 0 if freq_above is None else freq_above + 1)
    return (
        games.select(*(basket(*pick_columns(s)).alias(f"side{s}") for s in SIDES)).select(F.inline(F.array(*places)))
        .where("side1_id is not null and side2_id is not null")
        .groupBy("side1_id", "side2_id").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least)
    )


def filter_itemsets(itemsets: DataFrame, size: int = 2, freq_above: int | None = None) -> DataFrame:
    out = itemsets.where(F.size("items") == size)
    return out if freq_above is None else out.where(F.col("freq") > freq_above)


def association_rules(itemsets: DataFrame, n: int, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y from frequent itemsets: one per frequent Z (|Z| >= 2) and y in Z.

    confidence = freq(Z)/freq(X), support = freq(Z)/N, lift = confidence/(freq(y)/N).
    Both joins are equi-joins against the itemsets themselves, whose size is bounded by the
    support; AQE broadcasts them when small.
    """
    z = (
        itemsets.where(F.size("items") >= 2)
        .select(F.col("items").alias("z"), F.col("freq").alias("fz"), F.explode("items").alias("y"))
        .select("fz", "y", F.array_remove("z", F.col("y")).alias("x"))
    )
    fx = itemsets.select(F.col("items").alias("x"), F.col("freq").alias("fx"))
    fy = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("y"), F.col("freq").alias("fy")
    )
    conf = F.col("fz") / F.col("fx")
    return (
        z.join(fx, "x").join(fy, "y")
        .select(
            F.col("x").alias("antecedent"),
            F.col("y").alias("consequent"),
            conf.alias("confidence"),
            (conf / (F.col("fy") / F.lit(n))).alias("lift"),
            (F.col("fz") / F.lit(n)).alias("support"),
        )
        .where(F.col("confidence") >= min_confidence)
    )


def _numbered_subsets(baskets: DataFrame, max_size: int, width: int, low: int, high: int) -> DataFrame:
    """Counts of all subsets of sorted arrays of up to ``width`` integers from ``low`` to ``high``.

    A subset is one long: each item less ``low`` plus 1, its first item in the highest bits.
    """
    bits = (high - low + 1).bit_length()
    kind = baskets.schema["items"].dataType.elementType
    places = baskets.select(*((F.get("items", F.lit(i)).cast("long") - F.lit(low - 1)).alias(f"p{i}") for i in range(width)))
    chosen = [c for size in range(1, max_size + 1) for c in combinations(range(width), size)]
    # a place that a basket does not fill is null, and so is every subset with it
    numbers = [reduce(lambda n, i: F.shiftleft(n, bits).bitwiseOR(F.col(f"p{i}")), c[1:], F.col(f"p{c[0]}")) for c in chosen]
    counts = places.select(F.explode(F.array(*numbers)).alias("n")).where("n is not null").groupBy("n").agg(F.count(F.lit(1)).alias("freq"))
    none = F.lit(low - 1)
    items = [(F.shiftright("n", bits * i).bitwiseAND(F.lit((1 << bits) - 1)) + none).cast(kind) for i in reversed(range(max_size))]
    return counts.select(F.array_remove(F.array(*items), none.cast(kind)).alias("items"), "freq")


def all_itemsets(baskets: DataFrame, max_size: int | None = None, items_col: str = "items") -> DataFrame:
    """Every itemset occurring in at least one basket, up to ``max_size`` items, with counts.

    Each basket emits its non-empty subsets in the JVM; a partial aggregate merges them per
    task before the shuffle. Where a whole basket of numbers fits a long, subsets are counted as
    longs. Give ``max_size`` for wide baskets: a basket of width w has 2^w - 1 subsets.
    """
    b = _baskets(baskets, items_col)
    width, low, high = b.agg(
        F.max(F.size("items")), F.min(F.get("items", F.lit(0))), F.max(F.element_at(F.when(F.size("items") > 0, F.col("items")), -1))).first()
    width = width or 0
    k = width if max_size is None else min(width, max_size)
    if k == 0:
        return b.sparkSession.createDataFrame([], "items array<int>, freq bigint")
    whole = b.schema["items"].dataType.simpleString() in ("array<int>", "array<bigint>")
    if whole and width <= PLACED_WIDTH and low > -(1 << 31) and width * (high - low + 1).bit_length() < 64:
        return _numbered_subsets(b, k, width, low, high)
    return (
        b.select(F.explode(subsets("items", k, width)).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
    )


def itemset_order() -> list[Column]:
    """Size ascending, frequency descending, then items element by element."""
    return [F.size("items").asc(), F.col("freq").desc(), F.col("items").asc()]


def rule_order() -> list[Column]:
    """Antecedent size descending, confidence descending, then antecedent and consequent."""
    return [F.size("antecedent").desc(), F.col("confidence").desc(),
            F.col("antecedent").asc(), F.col("consequent").asc()]


def top_k(df: DataFrame, order: list[Column], k: int = 20) -> DataFrame:
    """The first ``k`` rows of a total ordering, numbered from 1.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject), so no full sort runs; the
    numbering then sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_itemsets(itemsets: DataFrame, k: int = 20) -> DataFrame:
    return top_k(itemsets, itemset_order(), k).select("rank", "items", "freq")


def top_rules(rules: DataFrame, k: int = 20) -> DataFrame:
    return top_k(rules, rule_order(), k).select("rank", "antecedent", "consequent", "confidence")
