"""Session settings and shared work folders.

Every job assumes UTC wall-clock time for epoch conversions. The column
functions in :mod:`starforge.functions.time` do not depend on the session time
zone, but date formatting and CSV round trips do, so :func:`configure` pins it.

Jobs that persist intermediate or final tables write them below the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) unless the caller passes an
explicit output location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time and adaptive execution with skew
# handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let small shuffles keep a few partitions: partitioned writes pay per
    # file and folder, so merging everything into one writer task is slower
    # than the task overhead saved. Large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming de-duplication keeps days of play keys; RocksDB holds that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect; return the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting. A job cannot choose a machine-local
    folder on its own, so an unset value is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; pass an explicit output location "
        "or configure a shared checkpoint folder"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder for one job run."""
    return f"{shared_dir(spark)}/starforge/{name}-{uuid.uuid4().hex[:12]}"
