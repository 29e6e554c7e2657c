"""Itemset mining on made-up baskets, against plain counting."""

import time
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest

from pickwise.functions.baskets import pairs, subsets
from pickwise.operators import bitmaps, mining
from pickwise.sources.tables import ALL_PICKS


def counted(baskets, least):
    counts = Counter(s for b in baskets if b is not None for k in range(1, len(b) + 1) for s in combinations(b, k))
    return {s: n for s, n in counts.items() if n >= least}


def mined(spark, baskets, kind, **options):
    table = spark.createDataFrame([(b,) for b in baskets], f"items array<{kind}>").repartition(3)
    out = mining.mine_itemsets(table, **options)
    rows = out.itemsets.collect()
    assert len({tuple(r["items"]) for r in rows}) == len(rows)
    return {tuple(r["items"]): r.freq for r in rows}


@pytest.mark.parametrize("kind", ["int", "string"])
def test_equals_plain_counts(spark, kind):
    rng = np.random.default_rng(2)
    draw = lambda: sorted({int(x) for x in rng.geometric(0.12, rng.integers(0, 9))})
    baskets = [draw() for _ in range(700)] + [None, []]
    if kind == "string":
        baskets = [b and sorted(f"{x}*é" for x in b) for b in baskets]
    want = counted(baskets, 8)  # 0.01 of 701 baskets, rounded up
    assert max(map(len, want)) >= 4
    assert mined(spark, baskets, kind, min_support=0.01) == want
    assert mined(spark, baskets, kind, min_support=0.01, max_size=2) == {s: n for s, n in want.items() if len(s) < 3}


def test_too_many_for_the_driver_stay_distributed(spark, monkeypatch):
    baskets = [[1, 2, 3], [1, 2, 3, 4], [2, 3], [4]] * 5
    for limit in (2, 4):  # items, then pairs go beyond it
        monkeypatch.setattr(mining, "BROADCAST_ROW_LIMIT", limit)
        assert mined(spark, baskets, "int", min_support=0.2) == counted(baskets, 4)


def test_blocks_of_candidates_add_up(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "PASS", 5)
    monkeypatch.setattr(bitmaps, "JOINED", 3)
    baskets = [list(range(i % 3, 7)) for i in range(30)]
    assert mined(spark, baskets, "int", min_support=0.5) == counted(baskets, 15)


def test_wide_baskets(spark):
    """Few frequent sets in baskets of 34 items, which have 2^34 subsets each."""
    rng = np.random.default_rng(4)
    baskets = [[1, 2, 3, 4] * (i % 2) + sorted(int(x) for x in rng.choice(np.arange(10, 10**6), 30, replace=False)) for i in range(200)]
    mined(spark, baskets[:5], "int", min_support=0.9)
    began = time.monotonic()
    assert len(mined(spark, baskets, "int", min_support=0.4)) == 15
    assert time.monotonic() - began < 5


def test_no_baskets(spark):
    assert mined(spark, [], "string") == {} and mined(spark, [None, []], "string") == {}


def test_combinations_of_narrow_and_wide_baskets(spark):
    baskets = [list(range(1, n + 1)) for n in range(8)]
    rows = spark.createDataFrame([(b,) for b in baskets], "items array<int>").select(
        "items", subsets("items", 3).alias("sets"), pairs("items").alias("pairs"), pairs("items", own=True).alias("own")).collect()
    for r in rows:
        assert sorted(map(tuple, r.sets)) == sorted(c for k in (1, 2, 3) for c in combinations(r["items"], k))
        assert sorted(map(tuple, r.pairs)) == sorted(combinations(r["items"], 2))
        assert sorted(map(tuple, r.own)) == sorted(combinations_with_replacement(r["items"], 2))


def test_pairs_are_counted_without_arrays_of_them(spark, capsys):
    rows = [(1, [1, 2, 3]), (1, [2, 3]), (None, list(range(9))), (None, [2, 3]), (2, [5]), (2, []), (2, None)]
    found = mining.pair_counts(spark.createDataFrame(rows, "season int, items array<int>"), keys=("season",))
    want = Counter((season, *pair) for season, items in rows for pair in combinations(items or [], 2))
    assert {(r.season, r.item_a, r.item_b): r.freq for r in found.collect()} == want
    found.explain(True)
    assert "lambda" not in capsys.readouterr().out  # such functions are not compiled


def test_opponents_are_counted_as_plain_numbers(spark, capsys):
    sides = [([1, 2, None, 2, 3], [1, 4, None, None, None]), ([2, 1, 5, 6, 7], [4, 2, 8, 9, 10]), ([None] * 5, [1] * 5)]
    games = spark.createDataFrame([(*a, *b) for a, b in sides], ", ".join(f"{c} int" for c in ALL_PICKS))
    found = mining.frequent_cross_pairs(games, 0.001)
    want = Counter((x, y) for a, b in sides for x in set(a) - {None} for y in set(b) - {None})
    assert {(r.side1_id, r.side2_id): r.freq for r in found.collect()} == want
    assert [tuple(r) for r in mining.frequent_cross_pairs(games, 0.001, freq_above=1).collect()] == [(1, 4, 2), (2, 4, 2)]
    found.explain(True)
    assert "lambda" not in capsys.readouterr().out  # such functions are not compiled


@pytest.mark.parametrize("kind, far", [("int", 7), ("bigint", 7), ("bigint", 1 << 40)])
@pytest.mark.parametrize("max_size", [None, 2])
def test_subsets_of_small_numbers_are_counted_as_longs(spark, kind, far, max_size):
    baskets = [[-3, 0, 2, 5, far], [0, far], [-3, 0, far], [], [5], None]
    found = mining.all_itemsets(spark.createDataFrame([(b,) for b in baskets], f"items array<{kind}>"), max_size)
    expected = Counter(c for b in baskets if b for k in range(1, (max_size or 5) + 1) for c in combinations(b, k))
    assert {tuple(r["items"]): r["freq"] for r in found.collect()} == expected
    assert found.schema["items"].dataType.simpleString() == f"array<{kind}>"
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("Aggregate [items" in plan) == (far > 7)
