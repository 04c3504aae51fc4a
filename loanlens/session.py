"""Session helpers: the shared folder jobs write tables and snapshots to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a local master with the setting unset, a fresh private folder is created
    and recorded in the session, so a single-machine run works too. On a
    cluster the setting must name storage every executor can reach.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or None
    if folder:
        return folder
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="loanlens-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_location(spark: SparkSession, kind: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return os.path.join(shared_folder(spark), kind, uuid.uuid4().hex)


def fan_out_partitions(spark: SparkSession, per_core: int = 2) -> int:
    """Partition count for stages whose rows multiply (explodes, wide joins).

    Such stages are small in bytes before they run, so adaptive execution would
    pack them into a few tasks; spreading them over every core keeps the work
    parallel. Scales with the cluster's default parallelism.
    """
    return max(1, spark.sparkContext.defaultParallelism * per_core)


def materialize(df, kind: str = "intermediate"):
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used where one intermediate table feeds several later steps: it is computed
    once, later steps read only the columns they need, and a lost executor
    costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = new_location(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)
