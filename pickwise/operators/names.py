"""Resolve champion ids to display names from the champion dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_names(df: DataFrame, champions: DataFrame, columns: dict[str, str],
               id_col: str = "champion_id", name_col: str = "name") -> DataFrame:
    """Add one name column per id column; unknown ids give null. Names are kept as stored.

    The dimension has one row per id, so each lookup is a left equi-join on a unique key that
    AQE turns into a broadcast when the dimension is small.
    """
    dim = champions.select(F.col(id_col).alias("_id"), F.col(name_col).alias("_name"))
    out = df
    for id_column, name_out in columns.items():
        d = dim.withColumnRenamed("_id", id_column).withColumnRenamed("_name", name_out)
        out = out.join(d, id_column, "left")
    return out
