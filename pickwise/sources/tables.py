"""Column layout of the match feed and readers for the stored tables.

The feed delivers 61 match columns in a fixed order (the CSV export uses the same order),
followed by ``ingested_at``. The layout follows a rule: 11 match-level columns, then one
25-column block per side (five slots of champion id and two summoner spells, five objective
counters, five bans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_COLUMNS = [
    "gameId", "creationTime", "gameDuration", "seasonId", "winner",
    "firstBlood", "firstTower", "firstInhibitor", "firstBaron", "firstDragon", "firstRiftHerald",
]
# First objectives, in the order the winner model uses them.
FIRST_OBJECTIVES = MATCH_COLUMNS[5:]
# Per-side objective counters, in feed order.
COUNTERS = ["towerKills", "inhibitorKills", "baronKills", "dragonKills", "riftHeraldKills"]
SIDES = (1, 2)
SLOTS = (1, 2, 3, 4, 5)


def side_columns(side: int) -> list[str]:
    cols = []
    for r in SLOTS:
        cols += [f"t{side}_champ{r}id", f"t{side}_champ{r}_sum1", f"t{side}_champ{r}_sum2"]
    cols += [f"t{side}_{c}" for c in COUNTERS]
    cols += [f"t{side}_ban{r}" for r in SLOTS]
    return cols


FEED_COLUMNS = MATCH_COLUMNS + side_columns(1) + side_columns(2)
BIGINT_COLUMNS = {"gameId", "creationTime"}


def pick_columns(side: int) -> list[str]:
    return [f"t{side}_champ{r}id" for r in SLOTS]


def ban_columns(side: int) -> list[str]:
    return [f"t{side}_ban{r}" for r in SLOTS]


def counter_columns(side: int) -> list[str]:
    return [f"t{side}_{c}" for c in COUNTERS]


ALL_PICKS = pick_columns(1) + pick_columns(2)
ALL_BANS = ban_columns(1) + ban_columns(2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_splits(df: DataFrame) -> DataFrame:
    """Round-robin a scan over every core when it yields fewer splits than cores.

    A single large row group is read by one task, and line-up, pair and subset generation is
    CPU-bound; a round-robin shuffle of the projected columns is cheap next to it. Scans of
    large tables already have more splits than cores and are returned unchanged. Column pruning
    and filters still reach the scan below the shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_games(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    games = read_table(spark, folder, "games")
    return spread_splits(games) if spread else games
