"""Heavy-hitter pairs in one bounded-memory pass (Misra-Gries summaries).

Each task streams its line-ups batch by batch and keeps at most ``k`` pair counters: after
merging a batch's exact counts it subtracts the (k+1)-th largest count from every counter and
drops those at zero. A summary undercounts any pair by at most (pairs seen) / (k + 1), and
summaries of different tasks add up with their error bounds. With k chosen from the task's
own pair-per-line-up ratio, the summed estimate of every pair lies within eps * N below its
true count, where N is the number of line-ups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summaries(eps: float, max_width: int):
    pairs_per_basket = max(1, max_width * (max_width - 1) // 2)
    k = int(math.ceil(pairs_per_basket / eps))

    def run(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            baskets = batch.column(0)
            row = np.repeat(np.arange(len(baskets)), pc.list_value_length(baskets).to_numpy(zero_copy_only=False))
            item = baskets.flatten().to_numpy(zero_copy_only=False).astype("int64")
            keys = []
            for apart in range(1, max_width):
                same = row[apart:] == row[:-apart]
                keys.append((item[:-apart][same] << 32) | item[apart:][same])
            if keys:
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                counts = counts.add(pd.Series(n, found), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        keys = counts.index.to_numpy(dtype="int64")
        yield pa.RecordBatch.from_arrays(
            [pa.array((keys >> 32).astype("int32")), pa.array((keys & 0xFFFFFFFF).astype("int32")),
             pa.array(counts.to_numpy(dtype="int64"))], ["item_a", "item_b", "est"])

    return run


def heavy_pairs(lineups: DataFrame, theta: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Pairs with count >= theta*N are all returned and none below (theta-eps)*N is, with
    ``est_freq`` within eps*N of the true count. Items must be non-negative ints."""
    b = lineups.select("items").where(F.col("items").isNotNull())
    stats = b.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("items")).alias("w")).first()
    n, width = int(stats["n"]), int(stats["w"] or 0)
    summaries = b.mapInArrow(_summaries(eps, width), "item_a int, item_b int, est long")
    merged = summaries.groupBy("item_a", "item_b").agg(F.sum("est").alias("lower"))
    # The merged counter undercounts by at most eps*N; centre it inside that band.
    half = int(math.floor(eps * n / 2))
    return merged.where(F.col("lower") >= F.lit((theta - eps) * n)).select(
        "item_a", "item_b", (F.col("lower") + F.lit(half)).cast("long").alias("est_freq"))
