"""Findings that players act on: pairs that truly win more together, and bans that help a line-up."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pickwise.functions.baskets import pairs
from pickwise.operators import lineups as L
from pickwise.operators import outcomes as O
from pickwise.operators.mining import min_count
from pickwise.sources.tables import SIDES, read_games, read_table


@F.pandas_udf(DoubleType())
def upper_tail(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value exceeds z."""
    return z.map(lambda x: math.erfc(x / math.sqrt(2)) / 2)


def share_distance(n1: Column, w1: Column, n2: Column, w2: Column) -> Column:
    """Distance of two shares won in standard errors; null if it is undefined."""
    pooled = F.try_divide(w1 + w2, n1 + n2)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    return F.try_divide(F.try_divide(w1, n1) - F.try_divide(w2, n2), error)


def with_q_values(tested: DataFrame, p: str) -> DataFrame:
    """Add ``q_value``, the smallest share of false discoveries at which a row's chance value counts
    (Benjamini-Hochberg). All rows are ranked in one window, so their number must be bounded."""
    upto = F.count("*").over(Window.orderBy(p))  # equal values count together
    ratios = tested.withColumn("q_value", F.count("*").over(Window.partitionBy()) * F.col(p) / upto)
    return ratios.withColumn("q_value", F.min("q_value").over(Window.orderBy(F.desc(p))))


def significant_synergy_pairs(spark: SparkSession, folder: str, min_support: float = 0.001, level: float = 0.05) -> DataFrame:
    """Frequent teammate pairs that win more than either champion does without the other.

    Thousands of pairs are tested at once, so chance values are corrected for the share of false
    discoveries. The tested pairs are at most 10 / min_support, however many matches there are.
    """
    line_ups = L.team_lineups(read_games(spark, folder)).where("won is not null").select("items", "won")
    least = min_count(line_ups.count(), min_support)
    counts = O.pair_win_rates(line_ups).where(F.col("games") >= least).select("item_a", "item_b", "games", "wins", "win_rate")
    single = O.item_win_rates(line_ups).select("champion_id", "games", "wins")
    for side in "ab":
        counts = counts.join(single.toDF(f"item_{side}", f"games_{side}", f"wins_{side}"), f"item_{side}")
    apart = [share_distance(F.col("games"), F.col("wins"), F.col(f"games_{s}") - F.col("games"), F.col(f"wins_{s}") - F.col("wins")) for s in "ab"]
    lower = F.when(apart[0].isNotNull() & apart[1].isNotNull(), F.least(*apart))
    tested = counts.withColumn("min_z", lower).withColumn("p", F.when(F.col("min_z").isNull(), 1.0).otherwise(upper_tail(F.coalesce("min_z", F.lit(0.0)))))
    return with_q_values(tested, "p").select(
        "item_a", "item_b", "games", "wins", "win_rate", "min_z", "q_value", (F.col("q_value") <= level).alias("significant"))


def ban_advice(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each set of champions an analyst asks about, the opponents without whom it wins most.

    Opponents are counted by set before anything is compared, so the result of the join is never shuffled whole.
    """
    games = read_games(spark, folder).where(F.col("winner").isin(1, 2))
    faced = games.select(F.inline(F.array(*[
        F.struct(L.side_lineup(s).alias("items"), L.side_lineup(3 - s).alias("opponents"), (F.col("winner") == s).alias("won")) for s in SIDES])))
    sets = O.normalized_candidates(read_table(spark, folder, "candidate_sets").select("set_id", "items"))
    found = O.matching_lineups(faced, sets.select("items").distinct(), keep=("opponents",))
    if found is None:
        return spark.createDataFrame([], "set_id int, rank int, champion_id int, games long, wins long, rate_without double, gain double")
    totals = found.groupBy("items").agg(F.count("*").alias("all_games"), F.count_if("won").alias("all_wins"))
    met = (
        found.select("items", "won", F.explode("opponents").alias("champion_id")).where(~F.array_contains("items", F.col("champion_id")))
        .groupBy("items", "champion_id").agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
        .join(totals, "items").where("games < all_games")
    )
    without = (F.col("all_wins") - F.col("wins")) / (F.col("all_games") - F.col("games"))
    gains = sets.join(met, "items").withColumn("rate_without", without).withColumn("gain", without - F.col("all_wins") / F.col("all_games")).where("gain > 0")
    best = Window.partitionBy("set_id").orderBy(F.desc("rate_without"), F.desc("games"), "champion_id")
    return gains.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "set_id", "rank", "champion_id", "games", "wins", "rate_without", "gain")
