"""Ratings of champions that move once a day, from the strength of the opponents they met."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.functions.baskets import basket
from pickwise.operators.strengths import members
from pickwise.plans.feed_jobs import current_versions
from pickwise.plans.stats_jobs import utc_day
from pickwise.sources.tables import ALL_PICKS, SIDES, pick_columns, read_games

START = 1500.0
HISTORY = "day date, champion_id int, rating double, matches long"


def rated_matches(games: DataFrame) -> DataFrame:
    """Day, both line-ups and result of every decided match in which no champion met itself."""
    played = current_versions(games.select("gameId", "ingested_at", "creationTime", "winner", *ALL_PICKS))
    matches = played.where(F.col("winner").isin(1, 2)).select(
        utc_day().alias("day"), "gameId", *(basket(*pick_columns(s)).alias(f"side{s}") for s in SIDES), (F.col("winner") == 1).cast("double").alias("won"))
    return matches.where("day is not null and size(side1) > 0 and size(side2) > 0 and not arrays_overlap(side1, side2)")


def day_gains(matches: DataFrame, ratings: dict[int, float]) -> DataFrame:
    """For each champion, its matches and by how much its wins exceed what the ratings let expect."""
    known = np.array(sorted(ratings), np.int64)
    values = np.array([ratings[i] for i in known.tolist()], float)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, played = np.zeros(len(known)), np.zeros(len(known), np.int64)
        for batch in batches:
            sides = [members(side, known) for side in batch.columns[:2]]
            mean = [np.bincount(row, values[place], len(batch)) / np.bincount(row, minlength=len(batch)) for row, place in sides]
            more = batch.column(2).to_numpy() - 1 / (1 + 10 ** ((mean[1] - mean[0]) / 400))
            for (row, place), sign in zip(sides, (1, -1), strict=True):
                gain += sign * np.bincount(place, more[row], len(known))
                played += np.bincount(place, minlength=len(known))
        own = played > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[own]) for c in (known.astype(np.int32), gain, played)], ["champion_id", "gain", "matches"])

    sums = matches.select("side1", "side2", "won").mapInArrow(add, "champion_id int, gain double, matches long")
    return sums.groupBy("champion_id").agg(F.sum("gain").alias("gain"), F.sum("matches").alias("matches"))


def champion_elo_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and matches of every champion seen so far, for each day with matches.

    A day's matches are compared with the ratings of the evening before, so they are counted in
    parallel, and only one row per champion passes from day to day. Matches are stored by day first;
    each day reads its own files.
    """
    path = scratch_path(spark, "rated-matches")
    rated_matches(read_games(spark, folder)).repartitionByRange("day", "gameId").write.partitionBy("day").parquet(path)
    stored = spark.read.schema("gameId long, side1 array<int>, side2 array<int>, won double, day date").parquet(path)
    champions = stored.select(F.explode(F.concat("side1", "side2")).alias("id")).distinct().collect()
    ratings, seen, history = {r["id"]: START for r in champions}, set(), []
    for (day,) in stored.select("day").distinct().orderBy("day").collect():
        gains = {r["champion_id"]: r for r in day_gains(stored.where(F.col("day") == day), ratings).collect()}
        for i, r in gains.items():
            ratings[i] += 400 * r["gain"] / (r["matches"] + 24)
        seen |= gains.keys()
        history += [(day, i, ratings[i], gains[i]["matches"] if i in gains else 0) for i in sorted(seen)]
    return spark.createDataFrame(history, HISTORY)
