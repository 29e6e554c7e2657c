"""Jobs over line-ups and match baskets: frequent sets, pairs, rules and their reports.

Each job takes ``(spark, folder)``, reads the tables it needs by column name from that folder,
and returns a DataFrame. Thresholds default to support 0.001, confidence 0.1 and the pair cutoffs 1000 and 500.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.operators import lineups as L
from pickwise.operators import mining as M
from pickwise.operators.names import with_names
from pickwise.sources.tables import read_games, read_table


def _lineups(spark: SparkSession, folder: str) -> DataFrame:
    return L.team_lineups(read_games(spark, folder))


def _match_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return L.match_baskets(read_games(spark, folder))


def team_lineups(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Write the line-up table (two rows per match row) that mining and win-rate jobs read.

    The table goes to ``table_path``, or to a fresh folder below ``spark.checkpoint.dir``.
    """
    path = table_path or scratch_path(spark, "team_lineups")
    _lineups(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def match_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return _match_baskets(spark, folder)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.001,
                      method: str = "apriori") -> DataFrame:
    return M.frequent_itemsets(_lineups(spark, folder), min_support, method=method)


def teammate_pairs(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    return M.frequent_pairs(_lineups(spark, folder), min_support)


def teammate_rules(spark: SparkSession, folder: str, min_support: float = 0.001,
                   min_confidence: float = 0.1) -> DataFrame:
    mined = M.mine_itemsets(_lineups(spark, folder), min_support)
    return M.association_rules(mined.itemsets, mined.n, min_confidence)


def all_itemsets(spark: SparkSession, folder: str, max_size: int | None = None) -> DataFrame:
    return M.all_itemsets(_lineups(spark, folder), max_size)


def top_itemsets(spark: SparkSession, folder: str, k: int = 20, min_support: float = 0.001) -> DataFrame:
    return M.top_itemsets(M.frequent_itemsets(_lineups(spark, folder), min_support), k)


def top_rules(spark: SparkSession, folder: str, k: int = 20, min_support: float = 0.001,
              min_confidence: float = 0.1) -> DataFrame:
    return M.top_rules(teammate_rules(spark, folder, min_support, min_confidence), k)


def matchup_pairs(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    pairs = M.frequent_pairs(_match_baskets(spark, folder), min_support)
    same = F.col("item_a").endswith("*") == F.col("item_b").endswith("*")
    return pairs.withColumn("same_side", same)


def cross_side_pairs(spark: SparkSession, folder: str, min_support: float = 0.001,
                     freq_above: int | None = None) -> DataFrame:
    return M.frequent_cross_pairs(read_games(spark, folder), min_support, freq_above)


def matchup_rules(spark: SparkSession, folder: str, min_support: float = 0.001,
                  min_confidence: float = 0.1) -> DataFrame:
    mined = M.mine_itemsets(_match_baskets(spark, folder), min_support)
    return M.association_rules(mined.itemsets, mined.n, min_confidence)


def _brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return L.order_baskets(read_table(spark, folder, "lineitem"), read_table(spark, folder, "part"))


def brand_basket_itemsets(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    return M.frequent_itemsets(_brand_baskets(spark, folder), min_support)


def brand_basket_rules(spark: SparkSession, folder: str, min_support: float = 0.001,
                       min_confidence: float = 0.1) -> DataFrame:
    mined = M.mine_itemsets(_brand_baskets(spark, folder), min_support)
    return M.association_rules(mined.itemsets, mined.n, min_confidence)


class PairReport(NamedTuple):
    pairs: DataFrame
    rules: DataFrame


def pair_report_order():
    return [F.col("freq").desc(), F.col("item_a").asc(), F.col("item_b").asc()]


def teammate_job(games: DataFrame, min_support: float = 0.001, freq_above: int = 1000,
                 min_confidence: float = 0.1) -> PairReport:
    """Pool both sides' line-ups, mine frequent itemsets once, report the frequent pairs above
    ``freq_above`` (strictly) and the association rules of the whole model."""
    mined = M.mine_itemsets(L.team_lineups(games), min_support)
    pairs = M.filter_itemsets(mined.itemsets, 2, freq_above).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "freq")
    return PairReport(pairs.orderBy(*pair_report_order()),
                      M.association_rules(mined.itemsets, mined.n, min_confidence))


def _pair_report(baskets: DataFrame, min_support: float, freq_above: int) -> DataFrame:
    """The pairs of a report alone, counted directly: no larger itemset is mined for them."""
    return M.frequent_pairs(baskets, min_support, freq_above).orderBy(*pair_report_order())


def teammate_pair_report(spark: SparkSession, folder: str, min_support: float = 0.001,
                         freq_above: int = 1000) -> DataFrame:
    return _pair_report(L.team_lineups(read_games(spark, folder)), min_support, freq_above)


def matchup_job(games: DataFrame, min_support: float = 0.001, freq_above: int = 500,
                min_confidence: float = 0.1) -> PairReport:
    """One tagged basket per match, frequent pairs above ``freq_above``, and rules."""
    mined = M.mine_itemsets(L.match_baskets(games), min_support)
    pairs = M.filter_itemsets(mined.itemsets, 2, freq_above).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "freq")
    return PairReport(pairs.orderBy(*pair_report_order()),
                      M.association_rules(mined.itemsets, mined.n, min_confidence))


def matchup_pair_report(spark: SparkSession, folder: str, min_support: float = 0.001,
                        freq_above: int = 500) -> DataFrame:
    return _pair_report(L.match_baskets(read_games(spark, folder)), min_support, freq_above)


def teammate_itemset_listing(spark: SparkSession, folder: str, k: int = 10_000) -> DataFrame:
    """Every itemset of any line-up, by size then frequency, first ``k`` rows."""
    return M.top_itemsets(M.all_itemsets(_lineups(spark, folder)), k)


def named_pairs(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    pairs = M.frequent_pairs(_lineups(spark, folder), min_support)
    names = read_table(spark, folder, "champions")
    return with_names(pairs, names, {"item_a": "name_a", "item_b": "name_b"}).select(
        "item_a", "item_b", "freq", "name_a", "name_b")


def named_matchup_pairs(spark: SparkSession, folder: str, min_support: float = 0.001,
                        freq_above: int = 500) -> DataFrame:
    pairs = M.frequent_cross_pairs(read_games(spark, folder), min_support, freq_above)
    pairs = pairs.select(F.col("side1_id").alias("plain_id"), F.col("side2_id").alias("tagged_id"), "freq")
    names = read_table(spark, folder, "champions")
    return with_names(pairs, names, {"plain_id": "plain_name", "tagged_id": "tagged_name"}).select(
        "plain_id", "tagged_id", "freq", "plain_name", "tagged_name")


def seasonal_frequent_pairs(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Frequent teammate pairs mined within each season (null seasons form their own group).

    The per-season basket counts form a small table (one row per season) joined by key, so
    every season's cutoff is applied in one distributed pass.
    """
    lu = L.team_lineups(read_games(spark, folder), extra_cols=("seasonId",))
    totals = lu.groupBy("seasonId").agg(F.count(F.lit(1)).alias("lineups"))
    counts = M.pair_counts(lu, keys=("seasonId",))
    frac = str(min_support)
    cutoff = F.greatest(F.lit(1), F.ceil(F.lit(frac).cast("decimal(20,10)") * F.col("lineups")))
    return (
        counts.join(totals, counts.seasonId.eqNullSafe(totals.seasonId))
        .select(counts.seasonId, "item_a", "item_b", "freq", "lineups")
        .where(F.col("freq") >= cutoff)
    )
