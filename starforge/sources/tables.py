"""Access to the Parquet tables of one data folder.

A data folder holds one Parquet dataset per input table, named
``<table>.parquet``. Jobs read them through :func:`read_table` so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
