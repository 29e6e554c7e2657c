"""Which champion completes a line-up of four, learned from the line-ups that were played."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.plans.feed_jobs import current_versions
from pickwise.sources.tables import ALL_PICKS, SIDES, pick_columns, read_games

#: Weight of a champion's overall share, in line-ups, when it is estimated beside another one.
PRIOR = 5.0


def full_lineups(games: DataFrame) -> DataFrame:
    """Sides of the latest version of each match that hold five different champions, in slot order."""
    latest = current_versions(games.select("gameId", "ingested_at", *ALL_PICKS))
    sides = latest.select("gameId", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.array(*pick_columns(s)).alias("items")) for s in SIDES])))
    return sides.where(F.size(F.array_distinct(F.array_compact("items"))) == 5)


def pair_counts(line_ups: DataFrame) -> DataFrame:
    """The model: in how many line-ups two champions stood together; one with itself counts its own."""
    together = line_ups.select(F.explode("items").alias("item_a"), "items").select("item_a", F.explode("items").alias("item_b"))
    return together.where("item_a <= item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("line_ups"))


def completions(model: DataFrame, four: Column, k: int = 10) -> Column:
    """The k likeliest champions to join the given ones, best first; the champions given are left out.

    Each candidate is judged by how often it is picked, and by how often each of the given champions
    is beside it. The model has one row per pair of champions, which the game's list of champions bounds.
    """
    pairs = model.toPandas()
    ids = np.unique(pairs["item_a"].to_numpy(np.int64))
    a, b = (np.searchsorted(ids, pairs[c]) for c in ("item_a", "item_b"))
    n = np.zeros((len(ids), len(ids)))
    n[a, b] = n[b, a] = pairs["line_ups"]
    own = np.diag(n)
    share = own / max(own.sum(), 1)
    # row: a given champion; column: a candidate beside it
    beside = np.log(n + PRIOR * share[:, None]) - np.log(own + PRIOR)
    popular = np.log(own)

    @F.pandas_udf("array<int>")
    def best(given: pd.Series) -> pd.Series:
        if not len(ids):
            return pd.Series([np.zeros(0, np.int32)] * len(given))
        out = []
        for items in given:
            at = np.flatnonzero(np.isin(ids, items))
            score = popular + beside[at].sum(axis=0)
            score[at] = -np.inf
            out.append(ids[np.argsort(-score, kind="stable")[: min(k, len(ids) - len(at))]].astype(np.int32))
        return pd.Series(out)

    return best(four)


def expected_last_picks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """For a tenth of all matches, one hidden champion of each line-up and the ten picks expected for it.

    The other matches teach the model, which is kept as a table at ``target`` (a fresh folder below
    the checkpoint root when not given), so that it can complete any other line-up.
    """
    path = target or scratch_path(spark, "pair-counts")
    line_ups = full_lineups(read_games(spark, folder))
    pair_counts(line_ups.where("gameId % 10 != 0")).write.mode("overwrite").parquet(path)
    hidden = F.get("items", F.expr("int(pmod(gameId div 10, 5))"))
    tested = line_ups.where("gameId % 10 = 0").withColumn("hidden_id", hidden)
    told = tested.withColumn("suggestions", completions(spark.read.parquet(path), F.array_remove("items", F.col("hidden_id"))))
    return told.select("gameId", "side", "hidden_id", "suggestions", F.array_contains("suggestions", F.col("hidden_id")).alias("hit"))
