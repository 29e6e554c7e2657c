"""Win rates of champions, pairs and analyst-chosen sets over line-up tables.

A line-up row carries ``items`` and ``won`` (true, false, or null when the match has no
result). For a set X: picks = line-ups holding X, games = those with a result, wins = those
won, win_rate = wins / games (null when games = 0). Every rate is one partial + final
aggregate over exploded items or pairs, never a loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.config import BROADCAST_ROW_LIMIT
from pickwise.functions.baskets import pairs


def outcome_aggs(picks: bool = True) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("picks")] if picks else []
    return aggs + [F.count("won").alias("games"), F.count_if(F.col("won")).alias("wins")]


def rate(wins="wins", games="games") -> Column:
    return F.try_divide(F.col(wins).cast("double"), F.col(games))


def item_win_rates(lineups: DataFrame, keys: tuple[str, ...] = (), id_name: str = "champion_id") -> DataFrame:
    """Per item (and optional keys): picks, games, wins, win_rate."""
    return (
        lineups.select(*keys, F.explode("items").alias(id_name), "won")
        .groupBy(*keys, id_name).agg(*outcome_aggs())
        .withColumn("win_rate", rate())
    )


def pair_win_rates(lineups: DataFrame) -> DataFrame:
    """Per unordered same-side pair: picks, games, wins, win_rate."""
    return (
        lineups.select(F.explode(pairs("items")).alias("p"), "won")
        .groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
        .agg(*outcome_aggs())
        .withColumn("win_rate", rate())
    )


def normalized_candidates(candidates: DataFrame, items_col: str = "items") -> DataFrame:
    """Candidate sets as sorted arrays without nulls or repeats."""
    return candidates.withColumn("items", F.array_sort(F.array_distinct(F.array_compact(items_col))))


def _small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the side's row count is checked to be below ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def matching_lineups(lineups: DataFrame, candidates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Join each normalized candidate (``set_id, items``) to every line-up holding all of it.

    Each line-up emits its items and pairs of items and is equi-joined on the first two items of a
    candidate, so only larger candidates are looked through, and only beside two of their items. The
    candidate side is broadcast after a size check, which also keeps a candidate holding one hot
    champion from landing on one task.
    """
    cand = candidates.where(F.size("items") > 0)
    if cand.isEmpty():
        return None
    keyed = cand.withColumn("_a", F.col("items")[0]).withColumn("_b", F.coalesce(F.get("items", F.lit(1)), "_a"))
    held = lineups.select(*keep, "won", F.col("items").alias("_held"), F.inline(pairs("items", "_a", "_b", own=True)))
    contained = (F.size("items") <= 2) | (F.size(F.array_except("items", "_held")) == 0)
    return held.join(_small(keyed), ["_a", "_b"]).where(contained).drop("_a", "_b", "_held")


def candidate_win_rates(lineups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate row: games, wins, win_rate over line-ups holding all its items.

    Candidates that never occur, or hold only nulls, keep their row with games 0.
    """
    cand = normalized_candidates(candidates).select("set_id", "items")
    keys = cand.select("items").distinct()
    matched = matching_lineups(lineups, keys)
    if matched is None:
        counts = keys.select("items", F.lit(0).cast("long").alias("games"), F.lit(0).cast("long").alias("wins"))
    else:
        counts = matched.groupBy("items").agg(*outcome_aggs(picks=False))
    return (
        cand.join(counts, "items", "left")
        .select(
            "set_id", "items",
            F.coalesce("games", F.lit(0)).cast("long").alias("games"),
            F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        )
        .withColumn("win_rate", rate())
    )


def candidate_lineups(lineups: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per (candidate, line-up holding every non-null id of the candidate)."""
    cand = normalized_candidates(candidates).select("set_id", "items")
    matched = matching_lineups(lineups, cand, keep=("gameId", "ingested_at", "side"))
    if matched is None:
        return lineups.sparkSession.createDataFrame(
            [], "set_id int, gameId bigint, ingested_at timestamp, side int, won boolean")
    return matched.select("set_id", "gameId", "ingested_at", "side", "won")


def win_rate_lines(lineups: DataFrame, candidates: DataFrame) -> DataFrame:
    """A printable line per candidate: ``winning rate of <ids> is <rate to six places>``.

    Ids keep their first-seen order; the rate is rounded half up from the exact fraction.
    """
    cand = candidates.select("set_id", F.array_distinct(F.array_compact("items")).alias("shown"))
    rates = candidate_win_rates(lineups, cand.select("set_id", F.col("shown").alias("items")))
    exact = F.col("wins").cast("decimal(38,0)") / F.col("games").cast("decimal(38,0)")
    text = F.format_string(
        "winning rate of %s is %s",
        F.array_join(F.transform("shown", lambda x: x.cast("string")), " "),
        F.round(exact, 6).cast("decimal(38,6)").cast("string"),
    )
    return (
        rates.join(cand, "set_id")
        .select("set_id", F.when(F.col("games") > 0, text).alias("line"))
    )


def pair_synergy(pair_rates: DataFrame, item_rates: DataFrame) -> DataFrame:
    """Set each pair's rate beside its members' and flag pairs strictly above both.

    ``pair_rates`` has item_a, item_b, win_rate; ``item_rates`` has champion_id, win_rate.
    The member side is one row per champion and joins twice by key.
    """
    ra = item_rates.select(F.col("champion_id").alias("item_a"), F.col("win_rate").alias("rate_a"))
    rb = item_rates.select(F.col("champion_id").alias("item_b"), F.col("win_rate").alias("rate_b"))
    p = F.col("pair_rate")
    beats = F.when(
        p.isNotNull() & F.col("rate_a").isNotNull() & F.col("rate_b").isNotNull(),
        (p > F.col("rate_a")) & (p > F.col("rate_b")),
    )
    return (
        pair_rates.withColumnRenamed("win_rate", "pair_rate")
        .join(ra, "item_a", "left").join(rb, "item_b", "left")
        .withColumn("beats_both", beats)
        .withColumn("lift_over_best", p - F.greatest("rate_a", "rate_b"))
    )


def best_additions(lineups: DataFrame, candidates: DataFrame, k: int, min_games: int) -> DataFrame:
    """Per candidate row, the ``k`` champions outside the set with the highest win rate over
    line-ups holding the set and them, among those with ``min_games`` decided games; ``gain`` is
    what they add to the set's own win rate."""
    cand = normalized_candidates(candidates).select("set_id", "items")
    decided = lineups.where(F.col("won").isNotNull()).withColumn("lineup", F.col("items"))
    matched = matching_lineups(decided, cand.select("items").distinct(), keep=("lineup",))
    if matched is None:
        return lineups.sparkSession.createDataFrame(
            [], "set_id int, rank int, champion_id int, games bigint, wins bigint, win_rate double, gain double")
    own = matched.groupBy("items").agg(F.avg(F.col("won").cast("int")).alias("own_rate"))
    added = matched.select("items", "won", F.explode(F.array_except("lineup", "items")).alias("champion_id")) \
        .groupBy("items", "champion_id").agg(*outcome_aggs(picks=False)) \
        .where(F.col("games") >= min_games).withColumn("win_rate", rate())
    w = Window.partitionBy("items").orderBy(F.desc("win_rate"), F.desc("games"), "champion_id")
    best = added.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return cand.join(best, "items").join(own, "items").select(
        "set_id", "rank", "champion_id", "games", "wins", "win_rate", (F.col("win_rate") - F.col("own_rate")).alias("gain"))
