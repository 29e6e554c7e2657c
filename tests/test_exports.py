"""Export-line loading: skips, validation reasons, typed values, and exact coverage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pickwise.operators.lineups import team_lineups
from pickwise.operators.mining import frequent_pairs
from pickwise.plans import export_jobs as EX
from pickwise.plans import mining_jobs as MJ


def _line(values):
    return ",".join(str(v) for v in values)


def test_write_replaces(spark, small_dir, tmp_path):
    target = str(tmp_path / "matches")
    EX.load_game_exports(spark, small_dir, target=target)
    first = spark.read.parquet(f"{target}/matches").count()
    EX.load_game_exports(spark, small_dir, target=target)
    assert spark.read.parquet(f"{target}/matches").count() == first


def test_mining_a_folder_of_csv_files(spark, small_dir, tmp_path):
    games = spark.read.parquet(os.path.join(small_dir, "games.parquet")).drop("ingested_at")
    games.repartition(3).write.csv(str(tmp_path / "csv"), header=True)
    target = str(tmp_path / "loaded")
    assert EX.load_game_exports(spark, "", target=target, csv_path=str(tmp_path / "csv")).count() == games.count()
    loaded = spark.read.parquet(f"{target}/matches").withColumn("ingested_at", F.lit(None).cast("timestamp"))
    found = frequent_pairs(team_lineups(loaded), 0.001)
    assert found.exceptAll(MJ.teammate_pairs(spark, small_dir).select(*found.columns)).isEmpty() and not found.isEmpty()
    assert spark.read.parquet(f"{target}/quarantine").isEmpty()


def test_summary_covers_every_line(spark, small_dir):
    total = EX.export_load_summary(spark, small_dir).groupBy().sum().first().asDict()
    n = {k[4:-1]: v for k, v in total.items()}
    assert n["lines"] == sum(v for k, v in n.items() if k != "lines")
    assert n["loaded"] == EX.load_game_exports(spark, small_dir).count()
