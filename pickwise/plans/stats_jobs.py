"""Descriptive statistics over the feed: daily and seasonal champion series, ban rates,
sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.operators import lineups as L
from pickwise.operators import outcomes as O
from pickwise.sources.tables import ALL_BANS, ALL_PICKS, read_games


def utc_day(epoch_ms_col: str = "creationTime"):
    """UTC calendar date of an epoch-milliseconds column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.col(epoch_ms_col) / 86_400_000).cast("int"))


def daily_champion_stats(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder).withColumn("day", utc_day())
    picked = L.team_lineups(games, extra_cols=("day",)).select(
        "day", F.explode("items").alias("champion_id"), "won",
        F.lit(0).alias("ban"))
    banned = games.select("day", F.explode(F.array(*ALL_BANS)).alias("champion_id")) \
        .where(F.col("champion_id").isNotNull() & (F.col("champion_id") != -1)) \
        .select("day", "champion_id", F.lit(None).cast("boolean").alias("won"), F.lit(1).alias("ban"))
    both = picked.unionByName(banned)
    return both.groupBy("day", "champion_id").agg(
        F.count_if(F.col("ban") == 0).alias("picks"),
        F.count("won").alias("games"),
        F.count_if("won").alias("wins"),
        F.sum("ban").cast("long").alias("bans"),
    )


def champion_ban_rates(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder)
    p = F.array_distinct(F.array_compact(F.array(*ALL_PICKS)))
    b = F.array_distinct(F.filter(F.array_compact(F.array(*ALL_BANS)), lambda x: x != -1))
    rows = games.count()
    per_row = games.select(p.alias("p"), b.alias("b"))
    ids = per_row.select(F.explode(F.array_union("p", "b")).alias("champion_id"), "p", "b")
    return (
        ids.groupBy("champion_id").agg(
            F.count_if(F.array_contains("b", F.col("champion_id"))).alias("banned"),
            F.count_if(F.array_contains("p", F.col("champion_id"))).alias("picked"),
            F.count(F.lit(1)).alias("present"),
        )
        .withColumn("ban_rate", F.try_divide(F.col("banned").cast("double"), F.lit(rows)))
        .withColumn("presence", F.try_divide(F.col("present").cast("double"), F.lit(rows)))
    )


def season_champion_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per (season, champion) and per champion via one ROLLUP, plus the all-line-ups row."""
    lu = L.team_lineups(read_games(spark, folder), extra_cols=("seasonId",))
    exploded = lu.select("seasonId", F.explode("items").alias("champion_id"), "won")
    rolled = (
        exploded.rollup("champion_id", "seasonId")
        .agg(*O.outcome_aggs(), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select(
            F.when(F.col("_g") == 0, "season_champion").otherwise("champion").alias("level"),
            F.col("seasonId").cast("int"), "champion_id", "picks", "games", "wins",
        )
    )
    everything = lu.agg(*O.outcome_aggs()).select(
        F.lit("all").alias("level"), F.lit(None).cast("int").alias("seasonId"),
        F.lit(None).cast("int").alias("champion_id"), "picks", "games", "wins")
    return rolled.unionByName(everything)


def approx_daily_distinct_champions(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct champions per day from a HyperLogLog++ sketch (mergeable across tasks)."""
    games = read_games(spark, folder)
    slots = games.select(utc_day().alias("day"), F.posexplode(F.array(*ALL_PICKS)).alias("pos", "id"))
    return slots.groupBy("day").agg(
        F.count_if(F.col("pos") == 0).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("distinct_champions"),
    )


def approx_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of match length per season, from a quantile sketch
    with relative rank error ``1/accuracy``."""
    games = read_games(spark, folder)
    q = F.percentile_approx("gameDuration", [0.5, 0.9, 0.99], accuracy)
    return games.groupBy("seasonId").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "seasonId", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def stratified_game_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
                           seed: int = 42, target: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, within every season.

    The draw hashes the seed with the match id, its arrival and the number of the row among those
    that share both, so it depends on the rows alone. The whole rows are written to ``target`` (a
    fresh folder below the checkpoint root when not given); their ids and seasons are returned.
    """
    games = read_games(spark, folder)
    alike = Window.partitionBy("gameId", "ingested_at").orderBy(F.xxhash64(*games.columns))
    u = F.xxhash64(F.lit(seed), "gameId", "ingested_at", F.row_number().over(alike))
    draw = F.pmod(u, F.lit(1 << 53)).cast("double") / float(1 << 53)
    path = target or scratch_path(spark, "game-sample")
    games.withColumn("_draw", draw).where(F.col("_draw") < fraction).drop("_draw").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("gameId", "ingested_at", "seasonId")


def approx_frequent_pairs(spark: SparkSession, folder: str, theta: float = 0.01,
                          eps: float = 0.001) -> DataFrame:
    from pickwise.operators.sketches import heavy_pairs

    return heavy_pairs(L.team_lineups(read_games(spark, folder)), theta, eps)
