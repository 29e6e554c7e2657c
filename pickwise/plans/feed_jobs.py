"""Jobs that check and clean the match feed: quality rules, current versions, repeated and
late deliveries, unknown champions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import BROADCAST_ROW_LIMIT
from pickwise.sources.tables import ALL_BANS, ALL_PICKS, COUNTERS, SIDES, read_games, read_table


def _known_ids(champions: DataFrame) -> DataFrame:
    """Champion ids as a join side, broadcast only after its size is checked."""
    ids = champions.select(F.col("champion_id").alias("id")).distinct()
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROW_LIMIT else ids


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def quality_report(games: DataFrame, champions: DataFrame) -> DataFrame:
    """Rows breaking each of eight data rules, in one scan plus one small anti-join."""
    picks = F.array_compact(F.array(*ALL_PICKS))
    counters = [f"t{s}_{c}" for s in SIDES for c in COUNTERS]
    hour_us = 3_600_000_000
    deadline_us = (F.col("creationTime") + F.col("gameDuration").cast("long") * 1000) * 1000 + hour_us
    flags = games.select(
        F.monotonically_increasing_id().alias("_row"),
        picks.alias("_picks"),
        (~F.coalesce(F.col("winner").isin(1, 2), F.lit(False))).alias("winner_invalid"),
        _any_null(ALL_PICKS).alias("champion_missing"),
        (F.size(picks) != F.size(F.array_distinct(picks))).alias("champion_repeated"),
        _any_null(counters).alias("counter_missing"),
        F.col("seasonId").isNull().alias("season_missing"),
        (F.unix_micros("ingested_at") > deadline_us).alias("late_arrival"),
        "gameId",
    )
    totals = flags.agg(
        *[F.count_if(c).alias(c) for c in
          ["winner_invalid", "champion_missing", "champion_repeated", "counter_missing",
           "season_missing", "late_arrival"]],
        (F.count(F.lit(1)) - F.count_distinct("gameId")).alias("repeated_delivery"),
    )
    # Rows holding an id the dimension lacks: rare, so only those picks reach the distinct count.
    unknown = (
        flags.select("_row", F.explode("_picks").alias("id"))
        .join(_known_ids(champions), "id", "left_anti")
        .agg(F.count_distinct("_row").alias("champion_unknown"))
    )
    rules = ["winner_invalid", "champion_missing", "champion_repeated", "champion_unknown",
             "counter_missing", "season_missing", "repeated_delivery", "late_arrival"]
    return _stack_rules(totals, unknown, rules)


def _stack_rules(totals: DataFrame, unknown: DataFrame, rules: list[str]) -> DataFrame:
    """Both inputs are single-row aggregates; join them on a constant and unpivot."""
    one = totals.withColumn("_k", F.lit(1)).join(unknown.withColumn("_k", F.lit(1)), "_k")
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in rules
    ])))


def games_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality_report(read_games(spark, folder), read_table(spark, folder, "champions"))


def current_versions(games: DataFrame) -> DataFrame:
    """The latest delivery of every gameId, whole row. ``max`` of a struct led by
    ``ingested_at`` aggregates map-side, so repeated ids never gather whole groups."""
    cols = [c for c in games.columns if c != "gameId"]
    latest = F.max(F.struct("ingested_at", *[c for c in cols if c != "ingested_at"])).alias("_r")
    return games.groupBy("gameId").agg(latest).select("gameId", "_r.*").select(games.columns)


def repeated_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Matches delivered more than once. Repeated ids are found on the id column alone;
    only their rows (well under 1% of the feed) are compared in full."""
    games = read_games(spark, folder)
    repeated = games.groupBy("gameId").count().where(F.col("count") > 1).select("gameId")
    rows = games.join(repeated, "gameId", "left_semi")
    cols = games.columns
    per_version = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return per_version.groupBy("gameId").agg(
        F.sum("copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.count_distinct(F.struct("winner")) > 1).alias("winner_changed"),
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder)
    delay = F.floor(F.unix_micros("ingested_at") / F.lit(1000)).cast("long")
    delay_ms = delay - F.col("creationTime") - F.col("gameDuration").cast("long") * 1000
    return (
        games.select(F.date_from_unix_date(F.floor(F.col("creationTime") / 86_400_000).cast("int")).alias("day"),
                     delay_ms.alias("delay_ms"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(F.col("delay_ms") > 3_600_000).alias("late_rows"),
             F.max("delay_ms").alias("max_delay_ms"))
    )


def _distinct_ids(cols: list[str], drop_no_ban: bool = False):
    arr = F.array_compact(F.array(*cols))
    if drop_no_ban:
        arr = F.filter(arr, lambda x: x != -1)
    return F.array_distinct(arr)


def unknown_champions(spark: SparkSession, folder: str) -> DataFrame:
    games = read_games(spark, folder)
    champions = read_table(spark, folder, "champions")
    per_row = games.select(
        "creationTime",
        _distinct_ids(ALL_PICKS).alias("p"),
        _distinct_ids(ALL_BANS, drop_no_ban=True).alias("b"),
    )
    ids = per_row.select(
        "creationTime",
        F.explode(F.array_union("p", "b")).alias("id"), "p", "b",
    )
    return (
        ids.join(_known_ids(champions), "id", "left_anti")
        .groupBy(F.col("id").alias("champion_id"))
        .agg(F.count_if(F.array_contains("p", F.col("id"))).alias("pick_rows"),
             F.count_if(F.array_contains("b", F.col("id"))).alias("ban_rows"),
             F.min("creationTime").alias("first_seen"))
    )


def games_current_versions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the feed into the current-version table at ``target`` (a fresh folder below the
    checkpoint root when not given) and return its key columns.

    A run reads only deliveries that arrived since the newest one in the table, and changes nothing
    if there are none. Rows that arrived in the same instant as that one are told apart by key.
    """
    from pickwise.config import scratch_path
    from pickwise.operators.upsert import read_latest, upsert_current

    path = target or scratch_path(spark, "current_games")
    rows, table = read_games(spark, folder), read_latest(spark, path)
    if table is not None:
        newest = table.agg(F.max("ingested_at")).first()[0]
        if newest is not None:
            merged = table.where(F.col("ingested_at") == newest).select("gameId", "ingested_at")
            rows = rows.where(F.col("ingested_at") >= newest).join(merged, ["gameId", "ingested_at"], "left_anti")
    return upsert_current(rows, path).select("gameId", "ingested_at", "winner")
