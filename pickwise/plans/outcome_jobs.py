"""Jobs that measure outcomes: win rates of champions, pairs, candidates, sides and slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.functions.baskets import basket, cross_pairs, side_won, subsets
from pickwise.operators import lineups as L
from pickwise.operators import mining as M
from pickwise.operators import outcomes as O
from pickwise.sources.tables import FIRST_OBJECTIVES, SIDES, SLOTS, pick_columns, read_games, read_table


def _lineups(spark: SparkSession, folder: str) -> DataFrame:
    return L.team_lineups(read_games(spark, folder))


def champion_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return O.item_win_rates(_lineups(spark, folder)).select(
        "champion_id", "picks", "games", "wins", "win_rate")


def pair_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return O.pair_win_rates(_lineups(spark, folder))


def candidate_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return O.candidate_win_rates(_lineups(spark, folder), read_table(spark, folder, "candidate_sets"))


def candidate_lineups(spark: SparkSession, folder: str) -> DataFrame:
    return O.candidate_lineups(_lineups(spark, folder), read_table(spark, folder, "candidate_sets"))


def candidate_win_rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return O.win_rate_lines(_lineups(spark, folder), read_table(spark, folder, "candidate_sets"))


def frequent_pair_win_rates(spark: SparkSession, folder: str, min_support: float = 0.001,
                            freq_above: int | None = 1000) -> DataFrame:
    """Win rates of the frequent pairs; one count serves the cutoffs and the rates."""
    lu = _lineups(spark, folder)
    frequent = F.col("picks") >= M.min_count(lu.count(), min_support)
    if freq_above is not None:
        frequent &= F.col("picks") > freq_above
    return O.pair_win_rates(lu).where(frequent).select(
        "item_a", "item_b", F.col("picks").alias("freq"), "games", "wins", "win_rate")


def synergy(lu: DataFrame, min_support: float) -> DataFrame:
    """Frequent pairs with their rate beside both members' rates (one pass per grain)."""
    pair_rates = O.pair_win_rates(lu)
    n = lu.count()
    mc = M.min_count(n, min_support)
    frequent = pair_rates.where(F.col("picks") >= mc).withColumnRenamed("picks", "freq")
    return O.pair_synergy(frequent, O.item_win_rates(lu))


def pair_synergy(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    return synergy(_lineups(spark, folder), min_support).select(
        "item_a", "item_b", "freq", "pair_rate", "rate_a", "rate_b", "beats_both", "lift_over_best")


def pair_synergy_report(spark: SparkSession, folder: str, k: int = 10,
                        min_support: float = 0.001) -> DataFrame:
    """The ``k`` most frequent teammate pairs, each rate beside its members', flagged when it
    beats both. Only the k chosen pairs are joined to member rates."""
    lu = _lineups(spark, folder)
    pair_rates = O.pair_win_rates(lu)
    mc = M.min_count(lu.count(), min_support)
    order = [F.col("freq").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    top = pair_rates.where(F.col("picks") >= mc).withColumnRenamed("picks", "freq") \
        .orderBy(*order).limit(k)
    return O.pair_synergy(top, O.item_win_rates(lu)).select(
        "item_a", "item_b", "freq", "games", "wins", "pair_rate", "rate_a", "rate_b", "beats_both"
    ).orderBy(*order)


def champion_pick_rates(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder)
    lu = L.team_lineups(games)
    counts = lu.select(F.explode("items").alias("champion_id")).groupBy("champion_id") \
        .agg(F.count(F.lit(1)).alias("lineups"))
    rows = games.count()
    return counts.select(
        "champion_id", "lineups",
        F.try_divide(F.col("lineups").cast("double"), F.lit(2 * rows)).alias("per_lineup"),
        F.try_divide(F.col("lineups").cast("double"), F.lit(rows)).alias("per_match"),
    )


Z95 = 1.959964  # two-sided 95% normal quantile


def wilson_interval(p, n, z: float = Z95):
    """Wilson score interval for a proportion ``p`` out of ``n`` trials."""
    z2 = z * z
    center = p + z2 / (2 * n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    denom = 1 + z2 / n
    return (center - half) / denom, (center + half) / denom


def win_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    rates = O.item_win_rates(_lineups(spark, folder)).where(F.col("games") > 0)
    n = F.col("games").cast("double")
    lower, upper = wilson_interval(F.col("win_rate"), n)
    return rates.select("champion_id", "games", "wins", "win_rate",
                        F.least("win_rate", F.greatest(F.lit(0.0), lower)).alias("lower"),
                        F.greatest("win_rate", F.least(F.lit(1.0), upper)).alias("upper"))


def _meetings(games: DataFrame) -> DataFrame:
    """Per decided row and side: (champion, opponent) meetings and whether the champion won."""
    decided = games.where(F.col("winner").isin(1, 2))
    per_side = [
        F.struct(
            cross_pairs(basket(*pick_columns(s)), basket(*pick_columns(3 - s))).alias("m"),
            (F.col("winner") == s).alias("won"),
        )
        for s in SIDES
    ]
    return (
        decided.select(F.inline(F.array(*per_side)))
        .select(F.explode("m").alias("m"), "won")
        .select("m.champion_id", "m.opponent_id", "won")
    )


def matchup_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _meetings(read_games(spark, folder))
        .groupBy("champion_id", "opponent_id")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", O.rate())
    )


def top_counters_per_champion(spark: SparkSession, folder: str, k: int = 3,
                              min_games: int = 30) -> DataFrame:
    """Per champion, the ``k`` opponents it fares worst against (at least ``min_games``).

    The ranking window is partitioned by champion over the aggregated matchup table (one row
    per ordered pair), so no partition holds more than one champion's opponents.
    """
    rates = matchup_win_rates(spark, folder).where(F.col("games") >= min_games)
    w = Window.partitionBy("champion_id").orderBy(
        F.col("win_rate").asc(), F.col("games").desc(), F.col("opponent_id").asc())
    return (
        rates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        .select("champion_id", "rank", "opponent_id", "games", "wins", "win_rate")
    )


def top_partners_per_champion(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    pairs = M.pair_counts(_lineups(spark, folder), count_name="together")
    both = pairs.select(F.col("item_a").alias("champion_id"), F.col("item_b").alias("partner_id"), "together") \
        .unionByName(pairs.select(F.col("item_b").alias("champion_id"), F.col("item_a").alias("partner_id"), "together"))
    w = Window.partitionBy("champion_id").orderBy(F.col("together").desc(), F.col("partner_id").asc())
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        .select("champion_id", "rank", "partner_id", "together")
    )


def side_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder)
    totals = games.agg(
        F.count_if(F.col("winner").isin(1, 2)).alias("games"),
        F.count_if(F.col("winner") == 1).alias("w1"),
        F.count_if(F.col("winner") == 2).alias("w2"),
        F.count_if(~F.coalesce(F.col("winner").isin(1, 2), F.lit(False))).alias("no_result"),
    )
    return totals.select(F.inline(F.array(
        F.struct(F.lit(1).alias("side"), "games", F.col("w1").alias("wins"),
                 F.try_divide(F.col("w1").cast("double"), F.col("games")).alias("win_rate"), "no_result"),
        F.struct(F.lit(2).alias("side"), "games", F.col("w2").alias("wins"),
                 F.try_divide(F.col("w2").cast("double"), F.col("games")).alias("win_rate"), "no_result"),
    )))


def objective_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    decided = read_games(spark, folder).where(F.col("winner").isin(1, 2))
    per_obj = [F.struct(F.lit(o).alias("objective"), F.col(o).alias("taker")) for o in FIRST_OBJECTIVES]
    return (
        decided.select("winner", F.inline(F.array(*per_obj)))
        .groupBy("objective", "taker")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("taker").isin(1, 2) & (F.col("winner") == F.col("taker"))).alias("taker_won"),
            F.count_if(F.col("winner") == 1).alias("side1_wins"),
        )
    )


def slot_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder)
    picks = [
        F.struct(F.col(f"t{s}_champ{r}id").alias("champion_id"), F.lit(r).alias("slot"),
                 side_won("winner", s).alias("won"))
        for s in SIDES for r in SLOTS
    ]
    return (
        games.select(F.inline(F.array(*picks)))
        .where(F.col("champion_id").isNotNull())
        .groupBy("champion_id", "slot").agg(*O.outcome_aggs())
        .withColumn("win_rate", O.rate())
    )


def duration_win_profile(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder)
    return (
        games.select((F.floor(F.col("gameDuration") / 300) * 300).cast("int").alias("bucket_start"), "winner")
        .groupBy("bucket_start")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("winner").isin(1, 2)).alias("decided"),
            F.count_if(F.col("winner") == 1).alias("side1_wins"),
        )
        .withColumn("side1_share", F.try_divide(F.col("side1_wins").cast("double"), F.col("decided")))
    )


def champion_spell_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of each champion with each unordered pair of summoner spells."""
    picks = [
        F.struct(F.col(f"t{s}_champ{r}id").alias("champion_id"), F.col(f"t{s}_champ{r}_sum1").alias("spell_1"),
                 F.col(f"t{s}_champ{r}_sum2").alias("spell_2"), side_won("winner", s).alias("won"))
        for s in SIDES for r in SLOTS
    ]
    return (
        read_games(spark, folder).select(F.inline(F.array(*picks)))
        .dropna(subset=["champion_id", "spell_1", "spell_2"])
        .groupBy("champion_id", F.least("spell_1", "spell_2").alias("spell_a"),
                 F.greatest("spell_1", "spell_2").alias("spell_b"))
        .agg(*O.outcome_aggs())
        .withColumn("win_rate", O.rate())
    )


def season_shift_report(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Champions and teammate pairs that are frequent in two successive seasons, with both win
    rates and the z value of their difference."""
    lu = L.team_lineups(read_games(spark, folder), extra_cols=("seasonId",)).where("seasonId is not null")
    cutoff = F.ceil(F.lit(str(min_support)).cast("decimal(20,10)") * F.count(F.lit(1)))
    # one row per season, so the unpartitioned window is tiny
    seasons = lu.groupBy("seasonId").agg(cutoff.alias("cutoff")) \
        .withColumn("prev_seasonId", F.lag("seasonId").over(Window.orderBy("seasonId")))
    counts = lu.select("seasonId", "won", F.explode(subsets("items", 2, max_width=len(SLOTS))).alias("items")) \
        .groupBy("seasonId", "items").agg(*O.outcome_aggs())
    frequent = counts.join(seasons, "seasonId").where(F.col("picks") >= F.col("cutoff")) \
        .withColumn("win_rate", O.rate())
    before = frequent.select(
        F.col("seasonId").alias("prev_seasonId"), "items", F.col("games").alias("prev_games"),
        F.col("wins").alias("prev_wins"), F.col("win_rate").alias("prev_win_rate"))
    p = F.try_divide((F.col("wins") + F.col("prev_wins")).cast("double"), F.col("games") + F.col("prev_games"))
    spread = p * (1 - p) * (F.try_divide(F.lit(1.0), "games") + F.try_divide(F.lit(1.0), "prev_games"))
    return frequent.join(before, ["prev_seasonId", "items"]).select(
        "seasonId", "prev_seasonId", "items", "games", "win_rate", "prev_games", "prev_win_rate",
        F.try_divide(F.col("win_rate") - F.col("prev_win_rate"), F.sqrt(spread)).alias("z"))


def next_pick_advice(spark: SparkSession, folder: str, k: int = 3, min_games: int = 30) -> DataFrame:
    """Per candidate set, the ``k`` further champions that win most beside it."""
    return O.best_additions(_lineups(spark, folder), read_table(spark, folder, "candidate_sets"), k, min_games)
