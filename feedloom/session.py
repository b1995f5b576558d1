"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every feed stores epoch values in UTC, and calendar parts (hour, day, week) must be taken in
    UTC, so each job sets this before it builds expressions that depend on the zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs that cut lineage or keep streaming state write below this folder, so that a lost
    executor never takes intermediate results with it. The folder must be set by the cluster
    (or by the caller, as tests do); a job never invents a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context has a checkpoint folder on shared storage and return it.

    ``spark.checkpoint.dir`` is used when set. Otherwise the folder goes below the session's
    warehouse directory, which on a cluster lives on the same shared storage as the tables.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root
