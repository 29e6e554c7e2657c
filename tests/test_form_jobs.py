"""Records at match start and periods of steady form, against plain loops."""

import os
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pickwise.plans import form_jobs as FJ
from pickwise.plans.stats_jobs import daily_champion_stats
from pickwise.sources.tables import pick_columns

SLOTS = {s: pick_columns(s) for s in (1, 2)}


def plain_features(rows, wanted):
    """For each match asked for, look through every delivery that had arrived when it started."""
    by_game = {}
    for r in rows:
        by_game.setdefault(r["gameId"], {})[r["at"]] = r
    out = {}
    for g in wanted:
        now = by_game[g][max(by_game[g])]
        start, count = now["creationTime"] * 1000, {}
        for other, deliveries in by_game.items():
            known = [at for at in deliveries if at < start]
            if other == g or not known:
                continue
            r = deliveries[max(known)]
            for s in (1, 2):
                for c in {r[x] for x in SLOTS[s]} - {None} if r["winner"] in (1, 2) else ():
                    n, w = count.get(c, (0, 0))
                    count[c] = n + 1, w + (r["winner"] == s)
        told = [[None if now[x] is None else count.get(now[x], (0, 0))[k] for x in SLOTS[s]] for s in (1, 2) for k in (0, 1)]
        out[g] = (now["winner"] - 1.0 if now["winner"] in (1, 2) else None, *told)
    return out


def test_features_know_nothing_that_arrives_later(spark, odd_dir, tmp_path):
    games = spark.read.parquet(os.path.join(odd_dir, "games.parquet")).orderBy("creationTime").limit(1500)
    # made-up times: some matches arrive before they start, or in the instant in which others start
    early = F.when(F.col("gameId") % 7 == 0, F.timestamp_millis(F.col("creationTime") - 86_400_000)).otherwise(F.col("ingested_at"))
    games.withColumn("ingested_at", early).write.parquet(f"{tmp_path}/games.parquet")
    table = spark.read.parquet(f"{tmp_path}/games.parquet")
    rows = [r.asDict() for r in table.withColumn("at", F.unix_micros("ingested_at")).collect()]
    got = {r[0]: tuple(r)[1:] for r in FJ.match_start_features(spark, str(tmp_path)).collect()}
    assert set(got) == {r["gameId"] for r in rows}
    wanted = sorted(got)[::9]
    assert {g: got[g] for g in wanted} == plain_features(rows, wanted)


def test_an_hour_adds_to_the_record_before_it():
    # made-up hour: champion 5 wins at 1, which is taken back at 3; matches start at 2 and 4
    names = ["at", "sign", "gameId", "winner", "side1", "side2", "own_winner", "own1", "own2"]
    slots = [5, None, 6, 6, 6]
    rows = [(1, 1, None, 1, [5], [6], None, [], []), (3, -1, None, 1, [5], [6], None, [], []), (2, 0, 70, 2, slots, slots, None, [], []), (4, 0, 71, None, slots, slots, None, [], [])]
    ints, numbers = pa.list_(pa.int32()), [pa.int64(), pa.int32(), pa.int64(), pa.int32()]
    types = [*numbers, ints, ints, pa.int32(), ints, ints]
    events = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    told = FJ._told(events, pa.table({"champion": [6, 5], "games": [10, 20], "wins": [4, 9]})).to_pylist()
    assert [(r["gameId"], r["label"], r["t1_games"][:3], r["t1_wins"][:3]) for r in told] == [
        (70, 1.0, [21, None, 11], [10, None, 4]), (71, None, [20, None, 10], [9, None, 4])]


def plain_division(games, wins, penalty):
    """The cheapest of all divisions; ties go to fewer periods, then to the earlier boundary."""
    def cost(n, w):
        return penalty - 2 * sum(x * np.log(x / n) for x in (w, n - w) if x)

    days, found = len(games), []
    for k in range(days):
        for cuts in combinations(range(1, days), k):
            ends = [*cuts, days]
            found.append((round(sum(cost(sum(games[a:b]), sum(wins[a:b])) for a, b in zip([0, *cuts], ends)), 7), k, ends))
    return min(found)[2]


@pytest.mark.parametrize("penalty", [0.0, 1.0, 10.0])
def test_divisions_equal_the_best_of_all(penalty):
    rng = np.random.default_rng(8)
    for _ in range(40):
        games = rng.integers(1, 30, rng.integers(1, 10))
        wins = rng.binomial(games, np.where(np.arange(len(games)) < 4, 0.2, 0.8))
        assert FJ.steady_periods(games, wins, penalty) == plain_division(games.tolist(), wins.tolist(), penalty)


def test_planted_shift_is_found():
    games = np.full(60, 200)
    wins = np.where(np.arange(60) < 35, 90, 120)
    assert FJ.steady_periods(games, wins, 10.0) == [35, 60]


def test_periods_sum_to_the_totals(spark, small_dir):
    periods = FJ.champion_form_periods(spark, small_dir).collect()
    totals = daily_champion_stats(spark, small_dir).groupBy("champion_id").agg(F.sum("games"), F.sum("wins")).where("`sum(games)` > 0").collect()
    for champion, games, wins in totals:
        own = sorted(p for p in periods if p.champion_id == champion)
        assert (sum(p.games for p in own), sum(p.wins for p in own)) == (games, wins)
        assert [p.period for p in own] == list(range(1, len(own) + 1)) and own[0].change is None
