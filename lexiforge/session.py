"""Session settings the jobs rely on: where durable intermediate output goes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and streaming checkpoints below it so
    that lost executors never lose state.  The setting must name a folder that
    every executor can reach.  A session without it gets a folder in the
    warehouse, which executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as a Parquet table under the checkpoint folder, and read back.

    For a result that several branches of one job read: each branch then
    scans the saved files instead of recomputing the plan, and a lost
    executor costs a re-read, not a recomputation.  Unlike an RDD checkpoint
    of an uncached plan, the plan runs once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
