"""Jobs checked against plain counts, repeated runs and held-out accuracy."""

from __future__ import annotations

import os
import shutil
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pickwise.operators import mining as M
from pickwise.operators import upsert
from pickwise.operators.upsert import upsert_current
from pickwise.plans import mining_jobs as MJ
from pickwise.plans import model_jobs as ML
from pickwise.plans import outcome_jobs as OJ
from pickwise.plans import stats_jobs as ST


def plain_itemsets(baskets: list[list], support: float) -> dict[tuple, int]:
    """Frequent itemsets by counting one size after another."""
    least, out, size = M.min_count(len(baskets), support), {}, 1
    while True:
        known = {i for s in out if len(s) == size - 1 for i in s}
        counts: Counter = Counter()
        for b in baskets:
            counts.update(combinations([i for i in b if size == 1 or i in known], size))
        level = {k: n for k, n in counts.items() if n >= least}
        if not level:
            return out
        out |= level
        size += 1


def test_wide_baskets_keep_their_pairs(spark):
    frame = spark.createDataFrame([(list(range(33)),)] * 2, "items array<int>")
    sizes = Counter(len(r["items"]) for r in M.frequent_itemsets(frame, 1.0, max_size=2).collect())
    assert sizes == {1: 33, 2: 528}


@pytest.mark.parametrize("job, baskets, support", [
    (MJ.matchup_rules, MJ._match_baskets, 0.01), (MJ.brand_basket_rules, MJ._brand_baskets, 0.002)])
def test_rules_equal_a_plain_count(spark, small_dir, job, baskets, support):
    rows = [r["items"] for r in baskets(spark, small_dir).select("items").collect()]
    freq = plain_itemsets(rows, support)
    expected = {}
    for z, n in freq.items():
        for y in z if len(z) > 1 else ():
            x = tuple(i for i in z if i != y)
            if n / freq[x] >= 0.1:
                expected[x, y] = (n / freq[x], n / freq[x] / (freq[y,] / len(rows)), n / len(rows))
    found = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"]) for r in job(spark, small_dir, support).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_brand_itemsets_equal_a_plain_count(spark, small_dir):
    rows = [r["items"] for r in MJ._brand_baskets(spark, small_dir).select("items").collect()]
    found = {tuple(r["items"]): r["freq"] for r in MJ.brand_basket_itemsets(spark, small_dir, 0.002).collect()}
    assert found == plain_itemsets(rows, 0.002)


def test_upsert_keeps_new_matches_that_arrived_earlier(spark, tmp_path):
    rows = lambda *x: spark.createDataFrame(x, "gameId long, at long, winner int").select("gameId", F.timestamp_micros("at").alias("ingested_at"), "winner")
    target = str(tmp_path / "current")
    upsert_current(rows((1, 10, 1), (2, 20, 1)), target)
    got = upsert_current(rows((3, 20, 1), (4, 5, 1), (5, 30, 2), (1, 11, 2), (2, 19, 2)), target)
    assert {r["gameId"]: r["winner"] for r in got.collect()} == {1: 2, 2: 1, 3: 1, 4: 1, 5: 2}


def test_sample_does_not_depend_on_the_folder(spark, small_dir, tmp_path):
    shutil.copy(os.path.join(small_dir, "games.parquet"), tmp_path / "games.parquet")
    a, b = (ST.stratified_game_sample(spark, d) for d in (small_dir, str(tmp_path)))
    assert a.columns == ["gameId", "ingested_at", "seasonId"]
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and not a.isEmpty()


def test_interval_of_a_perfect_record_holds_it(spark, monkeypatch):
    perfect = spark.range(1, 200).select(F.col("id").cast("int").alias("champion_id"), F.col("id").alias("games"), F.col("id").alias("wins"), F.lit(1.0).alias("win_rate"))
    monkeypatch.setattr(OJ.O, "item_win_rates", lambda _: perfect)
    monkeypatch.setattr(OJ, "_lineups", lambda *_: None)
    assert OJ.win_rate_intervals(spark, "").where("upper < win_rate or lower > win_rate").isEmpty()


def test_accuracy_job_on_rows_with_nulls(spark, small_dir, tmp_path, caplog):
    games = spark.read.parquet(os.path.join(small_dir, "games.parquet"))
    games.withColumn("firstBlood", F.when(F.col("gameId") % 10 > 0, F.col("firstBlood"))).write.parquet(str(tmp_path / "games.parquet"))
    row = ML.winner_holdout_accuracy(spark, str(tmp_path), train_rows=1000).first()
    left = games.count() - row["train_rows"] - row["test_rows"]
    assert row["train_rows"] == 1000 and row["accuracy"] > 0.85 and left > 0
    assert f"{left} of {games.count()} rows left out" in caplog.text


def test_kept_model_scores_exports(spark, medium_dir, tmp_path):
    path = str(tmp_path / "model")
    ML.naive_bayes_model(spark, medium_dir, 5000, path)
    rows = ML.export_winner_predictions(spark, medium_dir, model_path=path)
    good = rows.where("label is not null").agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]
    assert good > 0.85 and rows.groupBy("line_id").count().where("count > 1").isEmpty()


def test_draft_model_beats_chance(spark):
    rows = ML.draft_winner_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), 100_000).select("label", "prob_side1").toPandas()
    won, rank = rows["label"] == rows["label"].unique()[0], rows["prob_side1"].rank()
    n = won.sum()
    area = (rank[won].sum() - n * (n + 1) / 2) / n / (len(rows) - n)
    assert max(area, 1 - area) > 0.55


def test_cluster_profiles_recount_the_clusters(spark, small_dir):
    rows, size, champions = ML.lineup_clusters(spark, small_dir).collect(), Counter(), defaultdict(Counter)
    group: dict = {}
    for r in rows:
        assert group.setdefault(tuple(r["items"]), r["cluster"]) == r["cluster"]
        size[r["cluster"]] += 1
        champions[r["cluster"]].update(r["items"])
    found = {r["cluster"]: r for r in ML.lineup_cluster_profiles(spark, small_dir).collect()}
    assert len(found) >= 2 and {k: r["lineups"] for k, r in found.items()} == size
    for k, r in found.items():
        assert r["top_champions"] == sorted(champions[k], key=lambda c: (-champions[k][c], c))[:5] and r["top_roles"]


def test_upsert_writes_only_what_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "PARTS", 3)
    target = str(tmp_path / "games")
    want = {}
    for run, rows in enumerate([[(k, 10, 1) for k in range(50)], [(3, 20, 2), (4, 5, 2), (60, 1, 1)], [(3, 30, 1), (60, 0, 2)],
                                [(3, 25, 2), (5, 40, 2)], [(3, 31, 2)]], 1):
        frame = spark.createDataFrame(rows, "gameId long, ingested_at long, winner int")
        got = upsert_current(frame, target)
        want |= {r[0]: r for r in rows if r[0] not in want or r[1] > want[r[0]][1]}
        assert sorted(tuple(r) for r in got.collect()) == sorted(want.values())
        if run in (2, 3):
            assert spark.read.parquet(f"{target}/v={run}/rows").count() == 4 - run
