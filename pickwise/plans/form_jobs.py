"""Champions over time: their record as known when a match started, and periods of steady form."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.functions.baskets import basket
from pickwise.operators.strengths import members
from pickwise.plans.stats_jobs import daily_champion_stats
from pickwise.sources.tables import SIDES, SLOTS, pick_columns, read_games

HOUR = 3_600_000_000  # microseconds


FEATURES = "gameId long, label double, t1_games array<long>, t1_wins array<long>, t2_games array<long>, t2_wins array<long>"


def _told(events: pa.Table, before: pa.Table) -> pa.Table:
    """Features of the matches that started in an hour, from the hour's events and each champion's record before it."""
    before = before.sort_by("champion")
    known = before["champion"].to_numpy()
    times, time = np.unique(events["at"].to_numpy(), return_inverse=True)
    sign, winner = events["sign"].to_numpy(), events["winner"].fill_null(0).to_numpy()
    asked = sign == 0
    questions, changes = events.filter(pa.array(asked)), events.filter(pa.array(~asked))
    column = lambda table, name: pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table.schema.field(name).type)

    # changes by champion and time, and how much they add up to before each
    keys, games, wins = [], [], []
    for s in SIDES:
        row, place = members(column(changes, f"side{s}"), known)
        keys.append(place * len(times) + time[~asked][row])
        games.append(sign[~asked][row])
        wins.append(sign[~asked][row] * (winner[~asked][row] == s))
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    sums = [np.r_[0, np.cumsum(np.concatenate(x)[order], dtype=np.int64)] for x in (games, wins)]

    result = winner[asked]
    told = [questions["gameId"], pa.array(result - 1.0, mask=~np.isin(result, SIDES))]
    own_winner = questions["own_winner"].fill_null(0).to_numpy()
    own = [members(column(questions, f"own{s}"), known) for s in SIDES]
    for s in SIDES:
        slots = column(questions, f"side{s}").flatten()
        empty = slots.is_null().to_numpy(zero_copy_only=False)
        champion = slots.fill_null(0).to_numpy()
        place = np.minimum(np.searchsorted(known, champion), max(0, len(known) - 1))
        row = np.repeat(np.arange(len(result)), len(SLOTS))
        first, last = (np.searchsorted(keys, place * len(times) + t) for t in (0, time[asked][row]))
        # a match does not count itself, even if its own times say that it arrived before it started
        held = [np.isin(row * (len(known) + 1) + place, r * (len(known) + 1) + p) for r, p in own]
        less = [sum(h * np.isin(own_winner, SIDES)[row] for h in held), sum(h * (own_winner == side)[row] for h, side in zip(held, SIDES, strict=True))]
        for total, name, mine in zip(sums, ("games", "wins"), less, strict=True):
            earlier = before[name].to_numpy()[place] if len(known) else 0
            counts = pa.array(total[last] - total[first] + earlier - mine, pa.int64(), mask=empty)
            told.append(pa.ListArray.from_arrays(pa.array(np.arange(len(result) + 1) * len(SLOTS), pa.int32()), counts))
    return pa.table(told, names=["gameId", "label", "t1_games", "t1_wins", "t2_games", "t2_wins"])


def start_features(games: DataFrame) -> DataFrame:
    """Per match, games and wins of the champion in each slot, from what had arrived when it started.

    A delivery changes its champions' records from the moment it arrives; a correction takes back what
    it corrects. A match sums the changes before its start. A task sees the matches and changes of one
    hour, a row each, and the champions' totals of the hours before.
    """
    line_ups = [c for s in SIDES for c in (F.array(*pick_columns(s)).alias(f"slots{s}"), basket(*pick_columns(s)).alias(f"items{s}"))]
    delivery = F.struct(F.unix_micros("ingested_at").alias("at"), (F.col("creationTime") * 1000).alias("start"), "winner", *line_ups)
    matches = games.groupBy("gameId").agg(F.array_sort(F.collect_set(delivery)).alias("deliveries"))
    none = F.array().cast("array<int>")

    def event(at: Column, sign: int, told: Column, sides: str, game: Column, own: Column | None = None) -> Column:
        mine = [F.lit(None).cast("int"), none, none] if own is None else [own["winner"], *(F.coalesce(own[f"items{s}"], none) for s in SIDES)]
        return F.struct(at.alias("at"), F.lit(sign).alias("sign"), game.alias("gameId"), told["winner"].alias("winner"), *(
            told[f"{sides}{s}"].alias(f"side{s}") for s in SIDES), *(c.alias(n) for c, n in zip(mine, ("own_winner", "own1", "own2"), strict=True)))

    now, nobody = F.element_at("deliveries", -1), F.lit(None).cast("long")
    early = F.filter("deliveries", lambda d: d["at"] < now["start"])
    question = event(now["start"], 0, now, "slots", F.col("gameId"), F.get(early, F.size(early) - 1))
    arrived = F.transform("deliveries", lambda d: event(d["at"], 1, d, "items", nobody))
    corrected = F.transform(F.slice("deliveries", F.lit(1), F.size("deliveries") - 1), lambda d, i: event(F.get("deliveries", i + 1)["at"], -1, d, "items", nobody))
    events = matches.select(F.inline(F.concat(F.array(question), arrived, corrected))).where("sign = 0 or winner in (1, 2)") \
        .withColumn("hour", F.floor(F.col("at") / HOUR))

    # champions that are only asked for need a total too
    won = {s: F.when(F.col("winner") == s, F.col("sign")).otherwise(0) for s in SIDES}
    added = [F.arrays_zip(F.col(f"side{s}").alias("champion"), F.array_repeat(won[s], F.size(f"side{s}")).alias("won")) for s in SIDES]
    hours = events.select("hour", "sign", F.inline(F.concat(*added))).where("champion is not null") \
        .groupBy("champion", "hour").agg(F.sum("sign").alias("games"), F.sum("won").alias("wins"))
    earlier = Window.partitionBy("champion").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("hour", "champion", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("games", "wins")))
    return events.groupBy("hour").cogroup(before.groupBy("hour")).applyInArrow(_told, FEATURES)


def match_start_features(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Training rows for predicting winners before a match, written as a table at ``target`` (a fresh
    folder below the checkpoint root when not given). No later result reaches a row."""
    path = target or scratch_path(spark, "match-start-features")
    start_features(read_games(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def steady_periods(games: np.ndarray, wins: np.ndarray, penalty: float) -> list[int]:
    """Ends of the consecutive periods that explain the wins best at a fixed price per period.

    Best divisions are built from the last day back. Of equally good ones, fewer periods win, then the
    earlier boundary.
    """
    n, w = np.append(0, np.cumsum(games)), np.append(0, np.cumsum(wins))
    days = len(games)
    cost, pieces, end = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    entropy = lambda part, whole: part * np.log(np.where(part > 0, part, whole) / whole)
    for i in range(days - 1, -1, -1):
        total, won = n[i + 1 :] - n[i], w[i + 1 :] - w[i]
        costs = penalty - 2 * (entropy(won, total) + entropy(total - won, total)) + cost[i + 1 :]
        best = np.flatnonzero(costs <= costs.min() + 1e-9 * max(1.0, abs(costs.min())))
        j = best[np.argmin(pieces[i + 1 :][best])]
        cost[i], pieces[i], end[i] = costs[j], pieces[i + 1 + j] + 1, i + 1 + j
    ends, at = [], 0
    while at < days:
        ends.append(at := int(end[at]))
    return ends


def champion_form_periods(spark: SparkSession, folder: str, penalty: float = 10.0) -> DataFrame:
    """Each champion's history in periods of steady win rate. A task sees one row per day of a champion."""

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        rows, at, rate = [], 0, None
        for k, to in enumerate(steady_periods(days["games"].to_numpy(), days["wins"].to_numpy(), penalty), 1):
            part, last = days.iloc[at:to], rate
            games, wins = int(part["games"].sum()), int(part["wins"].sum())
            rate = wins / games
            rows.append((part["champion_id"].iloc[0], k, part["day"].iloc[0], part["day"].iloc[-1], games, wins, rate, None if last is None else rate - last))
            at = to
        return pd.DataFrame(rows, columns=["champion_id", "period", "first_day", "last_day", "games", "wins", "win_rate", "change"])

    stats = daily_champion_stats(spark, folder).where("games > 0").select("champion_id", "day", "games", "wins")
    schema = "champion_id int, period int, first_day date, last_day date, games long, wins long, win_rate double, change double"
    return stats.groupBy("champion_id").applyInPandas(periods, schema)
