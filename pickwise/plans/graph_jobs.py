"""Graph jobs over champions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import checkpoint_root
from pickwise.operators import graph as G
from pickwise.operators import lineups as L
from pickwise.operators import mining as M
from pickwise.operators import outcomes as O
from pickwise.sources.tables import ALL_PICKS, read_games


def counter_pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Champions by whom they beat: every lost match passes standing on to the winners."""
    games = read_games(spark, folder)
    decided = games.where(F.col("winner").isin(1, 2))
    nodes = decided.select(F.explode(F.array_compact(F.array(*ALL_PICKS))).alias("node")).distinct()
    return G.pagerank(nodes, G.loss_edges(games), damping).select(F.col("node").alias("champion_id"), "score")


def synergy_communities(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Champions linked by frequent pairs that beat both members, grouped into components."""
    checkpoint_root(spark)
    lu = L.team_lineups(read_games(spark, folder))
    mc = M.min_count(lu.count(), min_support)
    frequent = O.pair_win_rates(lu).where(F.col("picks") >= mc)
    links = O.pair_synergy(frequent, O.item_win_rates(lu)).where(F.col("beats_both"))
    comp = G.connected_components(links.select(F.col("item_a").alias("a"), F.col("item_b").alias("b")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("champion_id"), F.col("component").cast("int"), "size")
