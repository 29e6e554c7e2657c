"""Graphs derived from the feed: head-to-head PageRank and synergy communities.

Turning matches into weighted edges and following the edges both run as Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.config import checkpoint_root
from pickwise.functions.baskets import basket, cross_pairs
from pickwise.sources.tables import pick_columns


def loss_edges(games: DataFrame) -> DataFrame:
    """w(a -> b): decided rows where a was on the losing side and b != a on the winning side."""
    decided = games.where(F.col("winner").isin(1, 2))
    s1, s2 = basket(*pick_columns(1)), basket(*pick_columns(2))
    loser = F.when(F.col("winner") == 1, s2).otherwise(s1)
    winner = F.when(F.col("winner") == 1, s1).otherwise(s2)
    return (
        decided.select(F.explode(cross_pairs(loser, winner, "src", "dst")).alias("e"))
        .groupBy("e.src", "e.dst").agg(F.count(F.lit(1)).alias("w"))
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
             max_rounds: int = 200) -> DataFrame:
    """Weighted PageRank (``node, score``) over edges ``src, dst, w``.

    Each round joins the scores to the edges and sums what arrives; nodes without a way out
    spread theirs evenly. Rounds stop when no score moves by more than ``tolerance`` of itself.
    """
    checkpoint_root(nodes.sparkSession)
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("total"))
    shares = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("share")).checkpoint()
    scores = nodes.join(out, F.col("node") == F.col("src"), "left").select(
        "node", F.col("total").isNull().alias("ends"), F.lit(1.0 / max(n, 1)).alias("score")).checkpoint()
    for _ in range(max_rounds):
        loose = scores.where("ends").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        arriving = shares.join(scores, F.col("src") == F.col("node")).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("share") * F.col("score")).alias("got"))
        score = (1 - damping) / max(n, 1) + damping * (F.coalesce("got", F.lit(0.0)) + loose / max(n, 1))
        after = scores.join(arriving, "node", "left").select(
            "node", "ends", score.alias("score"), F.abs(score / F.col("score") - 1).alias("moved")).checkpoint()
        moved = after.agg(F.max("moved")).first()[0]
        scores = after.drop("moved")
        if moved is None or moved < tolerance:
            break
    return scores.select("node", "score")


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """Min-label propagation over an undirected edge table; returns ``node, component``.

    Each round is a join and a grouped minimum; the label table is checkpointed every round
    so the lineage stays short. Rounds stop when no label changes (at most the diameter).
    """
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).unionByName(
        edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))).distinct().checkpoint()
    labels = both.select(F.col("u").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        proposed = both.join(labels.withColumnRenamed("node", "u"), "u") \
            .select(F.col("v").alias("node"), "label")
        nxt = labels.unionByName(proposed).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
