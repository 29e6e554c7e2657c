"""Keep a table of the current version of every match, merged run by run.

Each run writes an immutable folder ``<target>/v=<n>``; it takes part in the table only when its
commit record ``<target>/_commits/<n>`` is written, after the data. A run that stops half way
leaves the last committed state untouched and is simply run again. Rows may
come in any order: the latest delivery of a match always wins, so a late row of a new match is
kept and an older or repeated one changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.plans.feed_jobs import current_versions

#: Runs after which the table of current matches is written whole again.
PARTS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, target: str) -> int:
    """Latest committed version number, 0 when there is none."""
    fs, p = _fs(spark, f"{target}/_commits")
    if not fs.exists(p):
        return 0
    best = 0
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.isdigit() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            best = max(best, int(name))
    return best


def _commit(spark: SparkSession, target: str, version: int, epoch: int | None) -> None:
    record = json.dumps({"version": version, "epoch": epoch})
    spark.createDataFrame([(record,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{target}/_commits/{version}")


def last_epoch(spark: SparkSession, target: str) -> int | None:
    version = _committed(spark, target)
    if not version:
        return None
    return json.loads(spark.read.text(f"{target}/_commits/{version}").first()[0]).get("epoch")


def merge_by_key(updates: DataFrame, target: str, keys: list[str], epoch: int | None = None) -> None:
    """Replace the rows of ``keys`` present in ``updates`` and add the new ones.

    With ``epoch`` (a streaming batch id), a batch already committed is skipped, so a replayed
    batch changes nothing.
    """
    spark = updates.sparkSession
    version = _committed(spark, target)
    done = last_epoch(spark, target)
    if epoch is not None and done is not None and done >= epoch:
        return
    updates = updates.persist()  # read twice, and a running total must be counted once
    merged = updates
    if version:
        old = read_current(spark, target)
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(old.columns))
    nxt = version + 1
    merged.write.mode("overwrite").parquet(f"{target}/v={nxt}")
    updates.unpersist()
    _commit(spark, target, nxt, epoch)


def replace_snapshot(rows: DataFrame, target: str, epoch: int | None = None) -> None:
    """Commit ``rows`` as the next snapshot of ``target``."""
    spark = rows.sparkSession
    version = _committed(spark, target)
    nxt = version + 1
    rows.write.mode("overwrite").parquet(f"{target}/v={nxt}")
    _commit(spark, target, nxt, epoch)


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    version = _committed(spark, target)
    return spark.read.parquet(f"{target}/v={version}") if version else None


def read_latest(spark: SparkSession, target: str) -> DataFrame | None:
    """The current version of every match at ``target``, or None before the first run.

    These are the rows of the table's parts, without those that a later part replaced.
    """
    parts = _parts(spark, target)
    if not parts:
        return None
    rows = spark.read.parquet(*[f"{target}/v={v}/rows" for v in parts])
    if len(parts) == 1:
        return rows
    replaced = spark.read.parquet(*[f"{target}/v={v}/replaced" for v in parts[1:]])
    same = F.col("r.gameId").eqNullSafe(F.col("o.gameId")) & F.col("r.ingested_at").eqNullSafe(F.col("o.old_at"))
    return rows.alias("r").join(replaced.alias("o"), same, "left_anti")


def _parts(spark: SparkSession, target: str) -> list[int]:
    """Versions whose rows make up the table: the last one written whole, and those after it."""
    version = _committed(spark, target)
    return list(range((version - 1) // PARTS * PARTS + 1, version + 1)) if version else []


def upsert_current(new_rows: DataFrame, target: str) -> DataFrame:
    """Merge ``new_rows`` into the table at ``target``; returns the committed table.

    A run writes only the rows that are new or newer, and the keys of those they replace. Every
    ``PARTS`` runs the table is written whole again.
    """
    spark = new_rows.sparkSession
    if new_rows.isEmpty():
        table = read_latest(spark, target)
        return new_rows if table is None else table
    nxt = _committed(spark, target) + 1
    path = f"{target}/v={nxt}"
    latest, table = current_versions(new_rows), read_latest(spark, target)
    if table is None:
        latest.write.mode("overwrite").parquet(f"{path}/rows")
    elif (nxt - 1) % PARTS == 0:
        current_versions(table.select(new_rows.columns).unionByName(new_rows)).write.mode("overwrite").parquet(f"{path}/rows")
    else:
        old = table.select(F.col("gameId").alias("old_id"), F.col("ingested_at").alias("old_at"))
        arrived = new_rows.groupBy("gameId").agg(F.max("ingested_at").alias("new_at"))
        newer = F.coalesce(F.col("new_at") > F.col("old_at"), F.col("old_at").isNull() & F.col("new_at").isNotNull())
        met = arrived.join(old, F.col("gameId").eqNullSafe(F.col("old_id"))).select("gameId", "old_at", newer.alias("newer"))
        met.write.mode("overwrite").parquet(f"{path}/met")
        met = spark.read.parquet(f"{path}/met")
        met.where("newer").select("gameId", "old_at").write.mode("overwrite").parquet(f"{path}/replaced")
        stale = met.where("not newer").select(F.col("gameId").alias("old_id"))
        latest.join(stale, F.col("gameId").eqNullSafe(F.col("old_id")), "left_anti") \
            .write.mode("overwrite").parquet(f"{path}/rows")
    _commit(spark, target, nxt, None)
    return read_latest(spark, target)
