"""Parquet datasets written as immutable versions, and read back by schema.

Jobs never delete or overwrite existing files. A dataset that a job
"replaces" is written to a fresh version folder under its root
(:func:`new_version`); readers are handed the new folder (or a catalog table
is repointed to it, see :func:`starforge.operators.loading.publish`), and
earlier versions stay in place for readers still using them until the
owner expires them. Appends add files next to the existing ones.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.operators.spread import in_ranges

# Write modes that never remove existing files.
SAFE_MODES = ("append", "error", "errorifexists", "ignore")


def new_version(root: str) -> str:
    """A fresh folder below ``root`` whose name sorts by creation time."""
    return f"{root.rstrip('/')}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete version below ``root``.

    Readers of a dataset that is rebuilt call this, so that they see the last
    run's rows only. Versions before it can be removed once nobody reads them.
    """
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v*/_SUCCESS")
    files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    versions = sorted(f.getPath().getParent().toString() for f in files or [])
    if not versions:
        raise FileNotFoundError(f"no complete version below {root}")
    return versions[-1]


def _check_mode(mode: str) -> str:
    if mode not in SAFE_MODES:
        raise ValueError(f"write mode {mode!r} would remove files; use one of {SAFE_MODES} "
                         "or write a new version")
    return mode


def write_version(df: DataFrame, root: str, partition_cols: list[str] | None = None,
                  fine: bool = False) -> str:
    """Write ``df`` as a new version of the dataset at ``root``; return its folder.

    With ``partition_cols`` the rows are laid out one folder per value:
    coarse layouts (months of facts) go through a ``REBALANCE`` so adaptive
    execution splits a value holding many rows over several writers; fine
    layouts (``fine=True``: thousands of small values such as songs by year
    and artist) hash rows into a fixed number of writer tasks (at least four
    per core, since creating files waits on storage), because there the cost
    is one file per folder rather than the data volume.
    """
    path = new_version(root)
    if partition_cols:
        if fine:
            spark = df.sparkSession
            n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
                    4 * spark.sparkContext.defaultParallelism)
            df = df.repartition(n, *partition_cols)
        else:
            df = df.hint("rebalance", *partition_cols)
        df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, cols: list[str], mode: str = "append",
                      within: Sequence[str] = ()) -> None:
    """Add ``df`` under ``path`` partitioned by ``cols``.

    A ``REBALANCE`` on the partition columns lets adaptive execution split a
    partition value that holds a large share of rows into several files.
    ``mode`` is ``append`` (default), ``errorifexists`` or ``ignore``.

    Rows that repeat many values take so few bytes in a shuffle that a balanced
    task can still hold very many of them, and each task sorts its rows. With
    ``within``, tasks get a bounded number of rows; these columns cut a
    partition value that has more.
    """
    balanced = in_ranges(df, *cols, *within) if within else df.hint("rebalance", *cols)
    balanced.write.mode(_check_mode(mode)).partitionBy(*cols).parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (partitioned) dataset with an explicit schema.

    With a schema, partition values keep their declared type: a text
    partition value such as ``060`` stays ``060`` instead of becoming 60.
    Columns come back in the schema's order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
