"""Jobs over both sources and models over all matches, checked against plain counts."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pickwise.plans import export_jobs as EX
from pickwise.plans import model_jobs as ML
from pickwise.sources.tables import FEED_COLUMNS, pick_columns


def test_history_prefers_the_feed_and_then_the_last_line(spark, small_dir, tmp_path):
    games = spark.read.parquet(os.path.join(small_dir, "games.parquet"))
    games.write.parquet(str(tmp_path / "games.parquet"))
    # made-up export lines: matches of the feed with another winner, and two lines of new matches
    fields = lambda number, winner: F.concat_ws(",", *[
        number.cast("string") if c == "gameId" else F.lit(str(winner)) if c == "winner" else F.coalesce(F.col(c).cast("string"), F.lit(""))
        for c in FEED_COLUMNS])
    some = games.limit(40)
    line = lambda number, winner, at: some.select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("a.csv").alias("file_name"), (F.monotonically_increasing_id() * 10 + at).alias("line_no"), fields(number, winner).alias("line"))
    new = F.col("gameId") + 10**12
    line(F.col("gameId"), 3, 0).union(line(new, 2, 2)).union(line(new, 1, 1)).write.parquet(str(tmp_path / "game_lines.parquet"))
    for _ in range(2):  # a rerun replaces the table
        found = EX.match_history(spark, str(tmp_path), str(tmp_path / "history")).collect()
    latest = {}
    for r in games.select("gameId", "ingested_at", "winner").collect():
        if r["gameId"] not in latest or r["ingested_at"] > latest[r["gameId"]][0]:
            latest[r["gameId"]] = r["ingested_at"], r["winner"]
    expected = {k: ("feed", w) for k, (_, w) in latest.items()} | {r["gameId"] + 10**12: ("export", 2) for r in some.collect()}
    assert len(found) == len(expected) and {r["gameId"]: (r["source"], r["winner"]) for r in found} == expected
    assert set(FEED_COLUMNS) <= set(spark.read.parquet(str(tmp_path / "history")).columns)


def test_synergy_from_exports_equals_a_plain_count(spark, small_dir):
    freq, games, wins = defaultdict(int), defaultdict(int), defaultdict(int)
    at = {c: i for i, c in enumerate(FEED_COLUMNS)}
    rows = [r["values"] for r in EX.load_game_exports(spark, small_dir).collect()]
    for v in rows:
        for side in (1, 2):
            items = sorted({v[at[c]] for c in pick_columns(side)} - {None})
            for key in [*combinations(items, 1), *combinations(items, 2)]:
                freq[key] += 1
                games[key] += v[at["winner"]] in (1, 2)
                wins[key] += v[at["winner"]] == side
    rate = lambda *key: wins[key] / games[key] if games[key] else None
    least = max(1, math.ceil(2 * len(rows) / 100))
    expected = {k: (n, rate(*k), rate(k[0]), rate(k[1])) for k, n in freq.items() if len(k) == 2 and n >= least}
    found = EX.export_synergy_report(spark, small_dir, 0.01).collect()
    assert expected and {(r["item_a"], r["item_b"]): (r["freq"], r["pair_rate"], r["rate_a"], r["rate_b"]) for r in found} == expected
    assert all(r["beats_both"] == (r["pair_rate"] > max(r["rate_a"], r["rate_b"])) for r in found if r["beats_both"] is not None)


def test_expected_rates_follow_from_the_strengths(spark, small_dir):
    strength = {r["champion_id"]: r["strength"] for r in ML.champion_strength_fit(spark, small_dir).collect()}
    chances, wins = defaultdict(list), defaultdict(int)
    games = spark.read.parquet(os.path.join(small_dir, "games.parquet")).where("winner in (1, 2)").collect()
    for r in games:
        sides = [sorted({r[c] for c in pick_columns(s)} - {None}) for s in (1, 2)]
        x = strength[None] + sum(strength.get(c, 0) for c in sides[0]) - sum(strength.get(c, 0) for c in sides[1])
        for side, p in ((1, 1 / (1 + math.exp(-x))), (2, 1 / (1 + math.exp(x)))):
            for pair in combinations(sides[side - 1], 2):
                chances[pair].append(p)
                wins[pair] += r["winner"] == side
    least = math.ceil(2 * len(games) / 100)
    expected = {k: (len(v), wins[k], pytest.approx(sum(v) / len(v), rel=1e-6)) for k, v in chances.items() if len(v) >= least}
    found = ML.pair_excess_wins(spark, small_dir, 0.01).collect()
    assert expected and {(r["item_a"], r["item_b"]): (r["games"], r["wins"], r["expected_rate"]) for r in found} == expected
