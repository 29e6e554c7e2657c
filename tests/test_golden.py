"""Small hand-built inputs with known answers: four matches, tiny baskets, three training rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pickwise.functions.baskets import basket
from pickwise.operators import lineups as L
from pickwise.operators import mining as M
from pickwise.operators import outcomes as O
from pickwise.sources.tables import FEED_COLUMNS

FOUR_MATCHES = [
    (1, 1, [1, 2, 3, 4, 5], [6, 7, 8, 9, 10]),
    (2, 2, [6, 7, 3, 4, 11], [1, 2, 8, 9, 12]),
    (3, 1, [1, 2, 6, 9, 11], [3, 4, 7, 10, 12]),
    (4, 2, [1, 3, 5, 8, 10], [2, 4, 6, 7, 9]),
]


def games_frame(spark, matches):
    """A games table holding only the given ids, winners and picks (other columns null)."""
    rows = []
    for gid, winner, s1, s2 in matches:
        row = {c: None for c in FEED_COLUMNS}
        row.update(gameId=gid, creationTime=1_767_571_200_000 + gid, gameDuration=1800, winner=winner)
        for r in range(5):
            row[f"t1_champ{r + 1}id"] = s1[r]
            row[f"t2_champ{r + 1}id"] = s2[r]
        rows.append(tuple(row[c] for c in FEED_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c in ('gameId', 'creationTime') else 'int'}" for c in FEED_COLUMNS)
    return spark.createDataFrame(rows, schema).withColumn("ingested_at", F.timestamp_millis("creationTime"))


@pytest.fixture(scope="module")
def four(spark):
    return games_frame(spark, FOUR_MATCHES)


def test_item_win_rates(four):
    rates = {r["champion_id"]: (r["wins"], r["games"])
             for r in O.item_win_rates(L.team_lineups(four)).collect()}
    assert rates == {1: (3, 4), 2: (4, 4), 3: (1, 4), 4: (2, 4), 5: (1, 2), 6: (2, 4), 7: (1, 4),
                     8: (1, 3), 9: (3, 4), 10: (0, 3), 11: (1, 2), 12: (1, 2)}


def test_pair_counts_and_synergy(four):
    lu = L.team_lineups(four)
    pairs = O.pair_win_rates(lu)
    assert pairs.count() == 53
    top = {(r["item_a"], r["item_b"]): (r["wins"], r["games"]) for r in pairs.where("picks > 2").collect()}
    assert top == {(1, 2): (3, 3), (2, 9): (3, 3), (3, 4): (1, 3), (4, 7): (1, 3),
                   (6, 7): (1, 3), (6, 9): (2, 3)}
    syn = O.pair_synergy(pairs.where("picks >= 2"), O.item_win_rates(lu))
    assert [(r["item_a"], r["item_b"]) for r in syn.where("beats_both").collect()] == [(1, 9)]


def test_match_basket_pairs_at_half_support(four):
    pairs = M.frequent_pairs(L.match_baskets(four), 0.5)
    assert pairs.count() == 32
    tagged = pairs.where(F.col("item_a").endswith("*") != F.col("item_b").endswith("*"))
    assert tagged.count() == 19
    best = sorted(((r["item_a"], r["item_b"]) for r in tagged.where("freq = 3").collect()))
    assert best == [("1", "7*"), ("3", "9*")]


@pytest.mark.parametrize("method", ["fpgrowth", "apriori"])
def test_rules_at_three_eighths(four, method):
    mined = M.mine_itemsets(L.team_lineups(four), 0.375, method=method)
    rules = M.association_rules(mined.itemsets, mined.n, 0.1).collect()
    assert len(rules) == 12
    for r in rules:
        assert (round(r["confidence"], 9), round(r["lift"], 9), round(r["support"], 9)) == (0.75, 1.5, 0.375)


def test_all_itemsets_counts(four):
    sets = M.all_itemsets(L.team_lineups(four))
    sizes = dict(sets.groupBy(F.size("items")).count().collect())
    assert sizes == {1: 12, 2: 53, 3: 74, 4: 40, 5: 8}
    assert sets.agg(F.sum("freq")).first()[0] == 8 * 31


def _baskets(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "items array<string>")


@pytest.mark.parametrize("method", ["fpgrowth", "apriori"])
def test_support_edges(spark, method):
    base = [["a", "b"], ["a", "b"], ["a", "c"], ["a"]]
    want = {("a",): 4, ("b",): 2, ("a", "b"): 2}
    got = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(_baskets(spark, base), 0.5, method=method).collect()}
    assert got == want
    with_null = {tuple(r["items"]): r["freq"] for r in
                 M.frequent_itemsets(_baskets(spark, base + [None]), 0.5, method=method).collect()}
    assert with_null == want
    with_empty = {tuple(r["items"]): r["freq"] for r in
                  M.frequent_itemsets(_baskets(spark, base + [[]]), 0.5, method=method).collect()}
    assert with_empty == {("a",): 4}


def test_basket_expression(spark):
    df = spark.createDataFrame([(3, None, 1, 3), (7, 7, 7, 7), (None, None, None, None)], "a int, b int, c int, d int")
    got = [r[0] for r in df.select(basket("a", "b", "c", "d")).collect()]
    assert got == [[1, 3], [7], []]


def test_confidence_equal_to_minimum_is_kept(spark):
    b = _baskets(spark, [["a", "b"], ["a"]])
    mined = M.mine_itemsets(b, 0.5)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"]
             for r in M.association_rules(mined.itemsets, mined.n, 0.5).collect()}
    assert rules == {(("a",), "b"): 0.5, (("b",), "a"): 1.0}


def test_candidate_sets_keep_absent_and_unordered(four, spark):
    cands = spark.createDataFrame([(1, [2, 1]), (2, [1, 2]), (3, [999]), (4, [None]), (5, [1, None, 1])],
                                  "set_id int, items array<int>")
    got = {r["set_id"]: (r["games"], r["wins"], r["win_rate"])
           for r in O.candidate_win_rates(L.team_lineups(four), cands).collect()}
    assert got == {1: (3, 3, 1.0), 2: (3, 3, 1.0), 3: (0, 0, None), 4: (0, 0, None), 5: (4, 3, 0.75)}
