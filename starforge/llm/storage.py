"""Intermediate tables of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and return it as read from there.

    Later steps then depend on files alone: a lost executor costs its running
    tasks, not the work behind this table, and nothing is computed twice.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
