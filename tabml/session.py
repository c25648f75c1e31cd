"""Session settings and shared-folder helpers.

Jobs that write intermediate data (checkpoints, fitted models, reports) place it
under the session's ``spark.checkpoint.dir``, which on a cluster must name a
folder every executor can reach.  Nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes, splits skewed join partitions (one ad or one address can hold a
# large share of the rows) and merges small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


# Settings that must be given when the session starts: checkpoint files of
# training tables are removed once nothing refers to them any more.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options in ``RECOMMENDED_CONF`` on ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, since on a cluster a local default would
    lose data with the first lost executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A folder path under the checkpoint root that no earlier call returned."""
    stamp = int(time.time() * 1000)
    return f"{checkpoint_root(spark)}/{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"
