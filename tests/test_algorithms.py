"""Jobs without a SQL statement of their result, checked against brute-force versions on the
small folder, and properties of the ordinal split, sketches and sample."""

from __future__ import annotations

import math
import os
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pickwise.operators.ordinal import with_ordinal
from pickwise.operators.sketches import _summaries
from pickwise.plans import graph_jobs as GR
from pickwise.plans import model_jobs as ML
from pickwise.plans import stats_jobs as ST
from pickwise.plans import feed_jobs as FD
from pickwise.sources.tables import ALL_PICKS, pick_columns


@pytest.fixture(scope="module")
def games_pd(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "games.parquet"))


def _ids(row, side):
    return sorted({int(v) for v in (row[c] for c in pick_columns(side)) if pd.notna(v)})


def test_ordinal_ignores_partitioning(spark, small_dir):
    games = spark.read.parquet(os.path.join(small_dir, "games.parquet")).select("gameId", "ingested_at")
    one = with_ordinal(games.coalesce(1), ["gameId", "ingested_at"])
    many = with_ordinal(games.repartition(7), ["gameId", "ingested_at"])
    a = sorted((r["ordinal"], r["gameId"], r["ingested_at"]) for r in one.collect())
    b = sorted((r["ordinal"], r["gameId"], r["ingested_at"]) for r in many.collect())
    assert a == b
    assert [x[0] for x in a] == list(range(len(a)))


def test_quality_report_brute_force(spark, small_dir, games_pd):
    champs = set(pd.read_parquet(os.path.join(small_dir, "champions.parquet"))["champion_id"])
    got = {r["rule"]: r["rows"] for r in FD.games_quality_report(spark, small_dir).collect()}
    g = games_pd
    picks = g[ALL_PICKS]
    counters = [c for c in g.columns if c.endswith(("towerKills", "inhibitorKills", "baronKills",
                                                     "dragonKills", "riftHeraldKills"))]
    def repeated(row):
        vals = [int(v) for v in row if pd.notna(v)]
        return len(vals) != len(set(vals))
    def unknown(row):
        return any(pd.notna(v) and int(v) not in champs for v in row)
    deadline = (g["creationTime"] + g["gameDuration"].astype("int64") * 1000) * 1000 + 3_600_000_000
    ing = g["ingested_at"].astype("int64") // 1000 if str(g["ingested_at"].dtype).endswith("[ns, UTC]") \
        else g["ingested_at"].astype("int64")
    want = {
        "winner_invalid": int((~g["winner"].isin([1, 2])).sum()),
        "champion_missing": int(picks.isna().any(axis=1).sum()),
        "champion_repeated": int(picks.apply(repeated, axis=1).sum()),
        "champion_unknown": int(picks.apply(unknown, axis=1).sum()),
        "counter_missing": int(g[counters].isna().any(axis=1).sum()),
        "season_missing": int(g["seasonId"].isna().sum()),
        "repeated_delivery": int(len(g) - g["gameId"].nunique()),
        "late_arrival": int((ing > deadline).sum()),
    }
    assert got == want


def test_pagerank_fixed_point(spark, small_dir, games_pd):
    scores = {r["champion_id"]: r["score"] for r in GR.counter_pagerank(spark, small_dir).collect()}
    nodes = sorted(scores)
    idx = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for _, row in games_pd[games_pd["winner"].isin([1, 2])].iterrows():
        s1, s2 = _ids(row, 1), _ids(row, 2)
        los, win = (s2, s1) if row["winner"] == 1 else (s1, s2)
        for a in los:
            for b in win:
                if a != b:
                    w[idx[a], idx[b]] += 1
    x = np.array([scores[v] for v in nodes])
    out = w.sum(axis=1)
    flow = np.array([sum(x[a] * w[a, b] / out[a] for a in range(len(nodes)) if out[a] > 0)
                     for b in range(len(nodes))])
    dangling = x[out == 0].sum() / len(nodes)
    expect = 0.15 / len(nodes) + 0.85 * (flow + dangling)
    assert x.sum() == pytest.approx(1.0)
    np.testing.assert_allclose(x, expect, rtol=1e-6)


def test_strength_fit_is_the_optimum(spark, small_dir, games_pd):
    got = {r["champion_id"]: r["strength"] for r in ML.champion_strength_fit(spark, small_dir).collect()}
    g = games_pd[games_pd["winner"].isin([1, 2])]
    ids = sorted(c for c in got if c is not None)
    col = {c: i for i, c in enumerate(ids)}
    x = np.zeros((len(g), len(ids)))
    for n, (_, row) in enumerate(g.iterrows()):
        s1, s2 = set(_ids(row, 1)), set(_ids(row, 2))
        for c in s1 - s2:
            x[n, col[c]] = 1
        for c in s2 - s1:
            x[n, col[c]] = -1
    y = (g["winner"] == 1).to_numpy(dtype=float)
    beta = np.array([got[c] for c in ids])
    b = got[None]
    p = 1 / (1 + np.exp(-(b + x @ beta)))
    grad_beta = x.T @ (p - y) + beta  # derivative of log loss + 0.5 * |beta|^2
    grad_b = (p - y).sum()
    assert np.abs(grad_beta).max() < 1e-3 and abs(grad_b) < 1e-3


def test_heavy_pairs_bounds(spark, small_dir, games_pd):
    theta, eps = 0.01, 0.001
    got = {(r["item_a"], r["item_b"]): r["est_freq"] for r in
           ST.approx_frequent_pairs(spark, small_dir, theta, eps).collect()}
    exact = Counter()
    for _, row in games_pd.iterrows():
        for s in (1, 2):
            ids = _ids(row, s)
            for i in range(len(ids)):
                for j in range(i + 1, len(ids)):
                    exact[(ids[i], ids[j])] += 1
    n = 2 * len(games_pd)
    for pair, f in exact.items():
        if f >= theta * n:
            assert pair in got
        if f < (theta - eps) * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= eps * n


def test_quantiles_rank_error(spark, small_dir, games_pd):
    for r in ST.approx_duration_quantiles(spark, small_dir).collect():
        grp = games_pd[games_pd["seasonId"].isna()] if r["seasonId"] is None else \
            games_pd[games_pd["seasonId"] == r["seasonId"]]
        d = grp["gameDuration"].to_numpy()
        n = len(d)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (d < v).sum() <= (q + 0.01) * n and (d <= v).sum() >= (q - 0.01) * n


def test_sample_is_repeatable_and_near_fraction(spark, small_dir, games_pd, tmp_path):
    a = ST.stratified_game_sample(spark, small_dir, 0.1, seed=3, target=str(tmp_path))
    b = ST.stratified_game_sample(spark, small_dir, 0.1, seed=3)
    assert sorted(map(tuple, a.select("gameId", "ingested_at").collect())) == \
        sorted(map(tuple, b.select("gameId", "ingested_at").collect()))
    whole, games = spark.read.parquet(str(tmp_path)), spark.read.parquet(f"{small_dir}/games.parquet")
    assert whole.columns == list(games_pd.columns) and whole.exceptAll(games).isEmpty()
    for season, m in games_pd.groupby(games_pd["seasonId"].fillna(-1)).size().items():
        kept = a.where(F.coalesce("seasonId", F.lit(-1)) == season).count()
        assert abs(kept - m * 0.1) <= 4 * math.sqrt(m * 0.1 * 0.9) + 1


def test_daily_distinct_estimate(spark, small_dir, games_pd):
    got = {r["day"]: r["distinct_champions"] for r in ST.approx_daily_distinct_champions(spark, small_dir).collect()}
    day = pd.to_datetime(games_pd["creationTime"], unit="ms").dt.date
    for d, grp in games_pd.groupby(day):
        true = len({int(v) for v in grp[ALL_PICKS].to_numpy().ravel() if pd.notna(v)})
        assert abs(got[d] - true) <= 0.05 * true and got[d] >= 1


def test_communities_are_components_of_synergy_links(spark, small_dir):
    from pickwise.plans import outcome_jobs as OJ

    links = [(r["item_a"], r["item_b"]) for r in OJ.pair_synergy(spark, small_dir).where("beats_both").collect()]
    parent = {}
    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r["champion_id"]: (r["component"], r["size"]) for r in GR.synergy_communities(spark, small_dir).collect()}
    assert got == want


def test_successor_models_hold_their_accuracy(spark, medium_dir):
    nb = ML.naive_bayes_confusion(spark, medium_dir, train_rows=12_000).collect()
    nb_acc = sum(r["rows"] for r in nb if r["label"] == r["prediction"]) / sum(r["rows"] for r in nb)
    for job in (ML.winner_random_forest, ML.winner_neural_network):
        pred = job(spark, medium_dir, train_rows=12_000)
        acc = pred.where(F.col("label") == F.col("prediction")).count() / pred.count()
        assert acc >= nb_acc - 0.02, job.__name__
    again = ML.winner_random_forest(spark, medium_dir, train_rows=12_000)
    first = ML.winner_random_forest(spark, medium_dir, train_rows=12_000)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_equal_feature_rows_are_counted_before_their_pairs(spark, small_dir, capsys):
    ML.objective_dependence(spark, small_dir).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "Aggregate" in plan.split("Generate")[-1]


def test_pairs_of_a_million_line_ups_are_summarised_quickly():
    items = np.sort(np.random.default_rng(3).integers(0, 10**6, (1_000_000, 5)) * 5 + np.arange(5), axis=1)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, items.size + 1, 5), pa.int32()), pa.array(items.ravel(), pa.int32()))
    batches = pa.table({"items": lists}).to_batches(max_chunksize=10_000)
    begun = time.monotonic()
    (summary,) = _summaries(0.001, 5)(iter(batches))
    assert summary.num_rows <= 10_000 and time.monotonic() - begun < 10
