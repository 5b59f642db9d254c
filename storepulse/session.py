"""Session settings shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a fault-tolerant file system every executor can reach), and
    the job fails fast otherwise. Only a local-mode session without the setting gets a fresh
    private folder, recorded on the session so later jobs reuse it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str = "work") -> str:
    """A new, unique folder under the checkpoint root for one run's written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and read it
    back. This cuts lineage like ``checkpoint()``, and the result is a plain file relation:
    unlike a checkpointed Dataset it carries no statistics or constraints of the plan that
    produced it, so iterative jobs do not accumulate planning work from round to round."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
