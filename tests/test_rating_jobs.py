"""Daily ratings and last-pick suggestions, against plain loops."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from pickwise.plans import pick_jobs as PJ
from pickwise.plans import rating_jobs as RJ
from pickwise.sources.tables import pick_columns


@pytest.fixture(scope="module")
def week(spark, odd_dir, tmp_path_factory):
    """A folder with the first matches of the odd table, and their latest versions."""
    folder = str(tmp_path_factory.mktemp("week"))
    spark.read.parquet(os.path.join(odd_dir, "games.parquet")).where("creationTime is not null").orderBy("creationTime", "gameId").limit(900).write.parquet(f"{folder}/games.parquet")
    latest = {}
    for r in spark.read.parquet(f"{folder}/games.parquet").collect():
        if r["gameId"] not in latest or latest[r["gameId"]]["ingested_at"] < r["ingested_at"]:
            latest[r["gameId"]] = r
    return folder, list(latest.values())


def test_daily_ratings(spark, week):
    folder, matches = week
    days = defaultdict(list)
    for r in matches:
        sides = [{r[c] for c in pick_columns(s)} - {None} for s in (1, 2)]
        if r["winner"] in (1, 2) and all(sides) and not sides[0] & sides[1]:
            days[datetime.fromtimestamp(r["creationTime"] / 1000, timezone.utc).date()].append((sides, r["winner"]))
    ratings, expected = {}, {}
    for day in sorted(days):
        gain, played = Counter(), Counter()
        for sides, winner in days[day]:
            mean = [sum(ratings.get(c, 1500.0) for c in side) / len(side) for side in sides]
            for s in (0, 1):
                for c in sides[s]:
                    gain[c] += (winner == s + 1) - 1 / (1 + 10 ** ((mean[1 - s] - mean[s]) / 400))
                    played[c] += 1
        for c, n in played.items():
            ratings[c] = ratings.get(c, 1500.0) + 400 * gain[c] / (n + 24)
        expected |= {(day, c): (pytest.approx(x, abs=1e-6), played[c]) for c, x in ratings.items()}
    found = {(r["day"], r["champion_id"]): (r["rating"], r["matches"]) for r in RJ.champion_elo_history(spark, folder).collect()}
    assert len(days) > 1 and found == expected


def test_last_picks(spark, week, tmp_path):
    folder, matches = week
    line_ups = [(r["gameId"], s, [r[c] for c in pick_columns(s)]) for r in matches for s in (1, 2)]
    line_ups = [x for x in line_ups if len(set(x[2]) - {None}) == 5]
    learned = [set(items) for game, _, items in line_ups if game % 10]
    own = Counter(c for items in learned for c in items)
    both = Counter((a, b) for items in learned for a in items for b in items)

    def score(c, four):
        beside = (math.log(both[x, c] + PJ.PRIOR * own[x] / own.total()) - math.log(own[c] + PJ.PRIOR) for x in four if x in own)
        return math.log(own[c]) + sum(beside)

    rows = {(r["gameId"], r["side"]): r for r in PJ.expected_last_picks(spark, folder, f"{tmp_path}/model").collect()}
    assert rows and rows.keys() == {(game, s) for game, s, _ in line_ups if game % 10 == 0}
    for game, side, items in line_ups:
        if game % 10 == 0:
            row, hidden = rows[game, side], items[game // 10 % 5]
            four = set(items) - {hidden}
            best = sorted((score(c, four) for c in own.keys() - four), reverse=True)[:10]
            assert row["hidden_id"] == hidden and row["hit"] == (hidden in row["suggestions"])
            assert len(set(row["suggestions"]) - four) == len(row["suggestions"])
            assert [score(c, four) for c in row["suggestions"]] == pytest.approx(best)


def test_nothing_to_learn_from(spark, week, tmp_path):
    """An empty table gives no ratings; with no other matches, line-ups get no suggestions."""
    games = spark.read.parquet(f"{week[0]}/games.parquet")
    games.limit(0).write.parquet(f"{tmp_path}/none/games.parquet")
    games.where("gameId % 10 = 0").write.parquet(f"{tmp_path}/tested/games.parquet")
    assert RJ.champion_elo_history(spark, f"{tmp_path}/none").collect() == []
    assert PJ.expected_last_picks(spark, f"{tmp_path}/none").collect() == []
    assert {len(r["suggestions"]) for r in PJ.expected_last_picks(spark, f"{tmp_path}/tested").collect()} == {0}
