"""Session-level settings shared by jobs that write intermediate tables or need checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows above which a side of a join is never broadcast on our own initiative.
BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. On a cluster a missing
    setting is an error, since a machine-local folder would not survive the loss of an
    executor. A single-machine (``local``) session without the setting gets a fresh folder of
    its own, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pickwise-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/pickwise/{name}-{uuid.uuid4().hex[:12]}"
