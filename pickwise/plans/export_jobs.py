"""Jobs over the raw export lines: positional split, typed load, quarantine, and analyses that start from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.operators import lineups as L
from pickwise.operators.names import with_names
from pickwise.plans.outcome_jobs import synergy
from pickwise.sources import exports as X
from pickwise.sources.tables import FEED_COLUMNS, read_games, read_table


def positional_fields(spark: SparkSession, folder: str) -> DataFrame:
    return X.positional_fields(read_table(spark, folder, "game_lines"))


def load_game_exports(spark: SparkSession, folder: str, target: str | None = None,
                      csv_path: str | None = None) -> DataFrame:
    """Load the daily exports into match and quarantine tables below ``target`` (a fresh folder
    below the checkpoint root when not given); returns the valid lines as typed values.

    The lines come from the table ``game_lines``, or from all CSV files below ``csv_path``.
    """
    lines = X.read_export_lines(spark, csv_path) if csv_path else read_table(spark, folder, "game_lines")
    return X.load_into(lines, target or scratch_path(spark, "loaded_games"))


def export_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the lines of every export file, to monitor the daily deliveries."""
    return X.load_summary(read_table(spark, folder, "game_lines"))


def game_export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return X.export_rejects(read_table(spark, folder, "game_lines"))


def export_synergy_report(spark: SparkSession, folder: str, min_support: float = 0.001, target: str | None = None,
                          csv_path: str | None = None) -> DataFrame:
    """From the raw exports to named teammate pairs that win more often than either member.

    The exports are loaded as by ``load_game_exports``, with a quarantine table for damaged lines.
    """
    path = target or scratch_path(spark, "loaded_games")
    load_game_exports(spark, folder, path, csv_path)
    matches = spark.read.parquet(f"{path}/matches").withColumn("ingested_at", F.lit(None).cast("timestamp"))
    found = synergy(L.team_lineups(matches), min_support)
    named = with_names(found, read_table(spark, folder, "champions"), {"item_a": "name_a", "item_b": "name_b"})
    return named.select("item_a", "item_b", "name_a", "name_b", "freq", "games", "wins", "pair_rate", "rate_a", "rate_b", "beats_both")


def match_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One table of all matches, from the feed and the exports, at ``target``; a rerun replaces it.

    The feed's latest delivery wins; a match that only exports hold comes from its last valid
    line. One aggregate picks the record, so the order in which sources are read does not matter.
    """
    valid = X.classify_lines(read_table(spark, folder, "game_lines")).where(F.col("kind") == "valid")
    line = ["file_name", "line_no", "line_id"]
    exported = X.typed_matches(X.with_values(valid), *line).select(
        F.struct(F.lit(False).alias("feed"), F.lit(None).cast("timestamp").alias("ingested_at"), *line).alias("place"), *FEED_COLUMNS)
    no_line = [F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in line]
    fed = read_games(spark, folder).select(F.struct(F.lit(True).alias("feed"), "ingested_at", *no_line).alias("place"), *FEED_COLUMNS)
    record = F.struct("place", *[c for c in FEED_COLUMNS if c != "gameId"])
    chosen = fed.unionByName(exported).groupBy("gameId").agg(F.max(record).alias("record")).select("gameId", "record.*")
    path = target or scratch_path(spark, "match-history")
    chosen.select(*FEED_COLUMNS, F.when(F.col("place.feed"), "feed").otherwise("export").alias("source")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("gameId", "source", "creationTime", "winner")
