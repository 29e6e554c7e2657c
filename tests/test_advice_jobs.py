"""Synergy tests, ban advice and calibrated chances, against plain computations."""

import math
import os
from collections import Counter
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.operators import outcomes as O
from pickwise.plans import advice_jobs as AJ
from pickwise.plans import feed_jobs as FD
from pickwise.plans import model_jobs as ML
from pickwise.sources.tables import pick_columns


@pytest.fixture(scope="module")
def sides(spark, small_dir):
    """(champions, opponents, won) of every line-up with a result."""
    out = []
    for r in spark.read.parquet(os.path.join(small_dir, "games.parquet")).where("winner in (1, 2)").collect():
        one, two = ({r[c] for c in pick_columns(s)} - {None} for s in (1, 2))
        out += [(one, two, r["winner"] == 1), (two, one, r["winner"] == 2)]
    return out


def test_synergy_equals_a_plain_correction(spark, small_dir, sides):
    n, w = Counter(), Counter()
    for items, _, won in sides:
        for key in [*combinations(sorted(items), 1), *combinations(sorted(items), 2)]:
            n[key] += 1
            w[key] += won
    tested = {}
    for a, b in (k for k in n if len(k) == 2 and n[k] >= math.ceil(len(sides) / 1000)):
        zs = []
        for c in (a, b):
            n1, w1, n2, w2 = n[a, b], w[a, b], n[c,] - n[a, b], w[c,] - w[a, b]
            p = (w1 + w2) / (n1 + n2)
            zs.append((w1 / n1 - w2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) if n2 and 0 < p < 1 else None)
        tested[a, b] = None if None in zs else min(zs)
    chance = {k: 1.0 if z is None else NormalDist().cdf(-z) for k, z in tested.items()}
    values = np.sort(list(chance.values()))
    ratio = len(values) * values / np.searchsorted(values, values, "right")
    lowest = np.minimum.accumulate(ratio[::-1])[::-1]
    got = AJ.significant_synergy_pairs(spark, small_dir).collect()
    assert {(r.item_a, r.item_b) for r in got} == set(tested)
    for r in got:
        key = r.item_a, r.item_b
        assert (r.games, r.wins) == (n[key], w[key]) and r.min_z == (None if tested[key] is None else pytest.approx(tested[key]))
        want = lowest[np.searchsorted(values, chance[key] * (1 - 1e-12))]
        assert r.q_value == pytest.approx(want, abs=1e-9) and r.significant == (r.q_value <= 0.05)


def test_bans_equal_a_plain_count(spark, small_dir, sides):
    expected = set()
    for r in spark.read.parquet(os.path.join(small_dir, "candidate_sets.parquet")).collect():
        wanted = set(r["items"]) - {None}
        own = [(opponents, won) for items, opponents, won in sides if wanted and wanted <= items]
        rows = []
        for c in set().union(*(o for o, _ in own)) - wanted:
            met = [won for o, won in own if c in o]
            if len(met) < len(own):
                all_wins = sum(won for _, won in own)
                without = (all_wins - sum(met)) / (len(own) - len(met))
                rows.append((-without, -len(met), c, sum(met), without - all_wins / len(own)))
        best = sorted(x for x in rows if x[-1] > 0)[:5]
        expected |= {(r["set_id"], k, c, -n, w, -rate, gain) for k, (rate, n, c, w, gain) in enumerate(best, 1)}
    assert {tuple(r) for r in AJ.ban_advice(spark, small_dir).collect()} == expected and expected


def pooled(x, y):
    """Rising averages of y by x, by merging neighbours that fall."""
    blocks = []
    for v in np.unique(x):
        blocks.append([[v], y[x == v].sum(), (x == v).sum()])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return np.array([v for b in blocks for v in b[0]]), np.array([b[1] / b[2] for b in blocks for _ in b[0]])


def test_extreme_counters_are_scored(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "game_lines.parquet"))
    good = ML.export_features(spark, small_dir).select("line_id").limit(1)
    # made-up line: the largest number that fits stands in side 1's tower kills
    fields = F.split("line", ",")
    broken = F.array_join(F.concat(F.slice(fields, 1, 26), F.array(F.lit("2147483647")), F.slice(fields, 28, 99)), ",")
    lines.join(good, "line_id").withColumn("line", broken).write.parquet(f"{tmp_path}/game_lines.parquet")
    spark.read.parquet(os.path.join(small_dir, "games.parquet")).write.parquet(f"{tmp_path}/games.parquet")
    assert [r.prediction in (0.0, 1.0) for r in ML.export_winner_predictions(spark, str(tmp_path), train_rows=1000).collect()] == [True]


def test_a_run_takes_only_new_deliveries(spark, small_dir, tmp_path):
    games, target = spark.read.parquet(os.path.join(small_dir, "games.parquet")), str(tmp_path / "table")
    middle = sorted(r[0] for r in games.select("ingested_at").collect())[900]
    games.where(F.col("ingested_at") <= middle).write.parquet(f"{tmp_path}/first/games.parquet")
    FD.games_current_versions(spark, f"{tmp_path}/first", target)
    for _ in range(2):
        got = FD.games_current_versions(spark, small_dir, target).collect()
    assert sorted(os.listdir(target)) == ["_commits", "v=1", "v=2"]  # the last run found nothing new
    assert sorted(map(tuple, got)) == sorted(map(tuple, FD.games_current_versions(spark, small_dir).collect()))


def test_line_ups_are_looked_up_by_two_items_of_a_candidate(spark):
    line_ups = spark.createDataFrame([([1, 2, 3, 4, 5], True), ([2, 3, 9], False), ([7], True), ([], None)], "items array<int>, won boolean")
    sets = [[1], [7], [2, 3], [1, 5], [2, 3, 4], [2, 3, 9], [1, 2, 3, 4, 5], [1, 2, 9], [1, 2, 3, 4, 5, 6]]
    found = O.matching_lineups(line_ups, spark.createDataFrame([(s,) for s in sets], "items array<int>"))
    assert sorted((r["items"], r["won"]) for r in found.collect()) == sorted(
        (s, won) for held, won in (({1, 2, 3, 4, 5}, True), ({2, 3, 9}, False), ({7}, True)) for s in sets if set(s) <= held)
    assert found.columns == ["won", "items"]
