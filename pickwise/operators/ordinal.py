"""Number rows 0..n-1 in a key order without sending them through one task.

The rows are range-partitioned and sorted by the key (Spark samples the key to balance the
ranges), then checkpointed into the shared checkpoint folder so partitions and their order
are frozen even if executors are lost. Each partition's row count gives its offset; a row's
ordinal is its partition's offset plus its position inside the partition. Only one number per
partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.config import checkpoint_root


def with_ordinal(df: DataFrame, order_by: list[str], name: str = "ordinal") -> DataFrame:
    checkpoint_root(df.sparkSession)
    frozen = df.orderBy(*order_by).checkpoint(eager=True)
    counts = (
        frozen.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    )
    by_pid = {r["pid"]: r["count"] for r in counts}
    offsets, total = [], 0
    for pid in range(max(by_pid, default=-1) + 1):
        offsets.append(total)
        total += by_pid.get(pid, 0)
    offset_of = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array(F.lit(0).cast("long"))
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return frozen.select((offset_of[pid] + local).alias(name), "*")
