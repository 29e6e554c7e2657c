"""Basket tables built from the match feed and from general order data.

A *line-up* is one side of one match row: the distinct non-null champion ids of its five
slots, sorted. Every delivered row counts, repeated deliveries included, so a line-up table
has exactly two rows per match row. A *match basket* pools both sides of a row, with side-2
items written as text and tagged, so an ally and an enemy are different items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.baskets import SIDE2_TAG, basket, side_won, tag_items
from pickwise.sources.tables import SIDES, pick_columns


def side_lineup(side: int):
    return basket(*pick_columns(side))


def team_lineups(games: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Stack both sides of every row: ``gameId, ingested_at, side, items, won`` (+ extra_cols).

    One scan produces both rows through a generator, instead of a union of two scans.
    """
    keep = ["gameId", "ingested_at", *extra_cols]
    per_side = [
        F.struct(
            F.lit(s).alias("side"),
            side_lineup(s).alias("items"),
            side_won("winner", s).alias("won"),
        )
        for s in SIDES
    ]
    return games.select(*keep, F.inline(F.array(*per_side)))


def match_baskets(games: DataFrame, tag: str = SIDE2_TAG, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One basket per row: side-1 ids as text, side-2 ids as text with ``tag``; binary order."""
    side1 = F.transform(side_lineup(1), lambda x: x.cast("string"))
    side2 = tag_items(side_lineup(2), tag)
    return games.select(
        "gameId", "ingested_at", *extra_cols, F.array_sort(F.concat(side1, side2)).alias("items")
    )


def order_baskets(lineitem: DataFrame, part: DataFrame, order_col: str = "l_orderkey",
                  part_col: str = "l_partkey", key_col: str = "p_partkey",
                  item_col: str = "p_brand") -> DataFrame:
    """One basket per order key: the distinct non-null ``item_col`` values of its lines.

    Orders whose lines match no part still yield an (empty) basket, so they count in N.
    The part side is joined on its key; Catalyst and AQE choose broadcast or shuffle by size.
    """
    lines = lineitem.select(F.col(order_col).alias("basket_id"), F.col(part_col).alias("_pk"))
    parts = part.select(F.col(key_col).alias("_pk"), F.col(item_col).alias("item"))
    return (
        lines.join(parts, "_pk", "left")
        .groupBy("basket_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
