"""Tasks of a bounded size for work that needs all rows of a key together."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A task that sorts and aggregates so many log rows needs some hundred megabytes.
ROWS_PER_TASK = 300_000


def in_ranges(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` in tasks that each hold a range of the keys, and a bounded number of rows unless all keys are equal."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartitionByRange(tasks, *keys)


def clustered(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with the rows of each key in one task.

    A fixed number of shuffle partitions grows with the data, and so does what
    each task holds in memory. Here their number follows that of the rows, which
    are counted first; small data keeps the session's number.
    """
    tasks = -(-df.count() // rows_per_task)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
