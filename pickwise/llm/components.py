"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import scratch_path


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """The frame, written to the session's checkpoint folder and read again."""
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of edges (a, b); the component is its least node.

    In each turn every node takes the least component of its neighbours, and then that of the node
    it points to, so long chains shrink by half at least.
    """
    both = stored(spark, edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        labels = stored(spark, labels, "labels")
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next"))
        target = labels.toDF("target", "root")
        jumped = moved.join(target, F.col("next") == F.col("target")).select("node", "component", F.least("next", "root").alias("next"))
        after = stored(spark, jumped, "labels")
        if after.where("next < component").isEmpty():
            return labels
        labels = after.select("node", F.col("next").alias("component"))
