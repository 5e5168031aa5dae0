"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Session settings the jobs are designed around on a large cluster. Adaptive
# execution re-plans joins at run time (broadcasting a side whose measured
# size is small, splitting skewed partitions of hot keys such as the crawler
# cookie or the home page) and sizes shuffle partitions from their data.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Streaming state (the event-id dedup keeps one row per event) on local
    # disk with incremental checkpoints instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set :data:`CLUSTER_SETTINGS` (and ``overrides``) on a session."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and stream checkpoints below it, so
    that every executor of a cluster sees them and they outlive a lost
    executor. The setting belongs to the deployment; it is never invented here.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: configure a shared folder for "
            "checkpoints and work tables on the session"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared work root."""
    return f"{work_root(spark)}/clickpath/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder.

    Used where a plan is read by more than one action and must give the
    same rows each time (range bounds are sampled per execution), and to
    keep long lineages short. Unlike a local checkpoint it survives the
    loss of an executor.
    """
    work_root(df.sparkSession)
    # Without the cache, writing the checkpoint would compute ``df`` a
    # second time after the job that materializes it.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table in a new folder below the shared work root and read it back.

    For lineage cuts that do not need the partition layout kept: one job,
    columnar storage, and later reads prune columns.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
