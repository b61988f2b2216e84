"""Datasets found under a fixed name, which always gives their current rows.

A dataset is a catalog table over Parquet files. Replacing it writes the new
rows to a fresh folder and gives that folder the name; replacing partitions
does the same for some of them and leaves the files of the others alone. What
was replaced is then removed, so that no copy of erased rows stays behind.

Only folders written by the running process are removed. Those of earlier
processes are returned, for their owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starforge.sources.parquet import write_version

# Folders that this process wrote, with the table that each was written for.
_written: dict[str, str] = {}

# Whether a table lists its partitions in the catalog or finds them in its folder.
_TRACKED = "spark.sql.hive.manageFilesourcePartitions"


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _same(path: str) -> str:
    """A folder's path without the forms that Spark adds to a local one."""
    return path.rstrip("/").removeprefix("file://").removeprefix("file:")


def exists(spark: SparkSession, folder: str) -> bool:
    files, path = _file_system(spark, folder)
    return files.exists(path)


def note_written(name: str, folder: str) -> None:
    """Remember that this process made ``folder`` for table ``name``."""
    _written[_same(folder)] = name.replace("`", "")


def written_for(db: str) -> list[str]:
    """All folders that this process made for tables of a database, replaced ones too."""
    return [folder for folder, name in _written.items() if name.startswith(f"{db}.")]


def remove_written(spark: SparkSession, folder: str) -> bool:
    """Remove a folder if this process wrote it; tell whether it is gone."""
    if not any(f"{_same(folder)}/".startswith(f"{w}/") for w in _written):
        return not exists(spark, folder)
    files, path = _file_system(spark, folder)
    _written.pop(_same(folder), None)
    return files.delete(path, True) or not files.exists(path)


def table_folder(spark: SparkSession, name: str, partition: str = "") -> str:
    """The folder of a table, or of one of its partitions."""
    told = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)} {partition}").where("col_name = 'Location'")
    return told.first()["data_type"]


def replace_dataset(spark: SparkSession, name: str, df: DataFrame, root: str,
                    partition_cols: list[str] | None = None, fine: bool = False) -> list[str]:
    """Make ``df`` the rows of dataset ``name``, stored below ``root``.

    ``df`` may read the dataset itself. ``fine`` is for thousands of small
    partitions (see :func:`~starforge.sources.parquet.write_version`); they are
    found in the folder instead of being listed in the catalog. Returns the
    replaced folders that are left to their owner.
    """
    folder = write_version(df, root, partition_cols, fine)
    note_written(name, folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    fresh = f"{name}_{uuid.uuid4().hex[:8]}"
    tracked = spark.conf.get(_TRACKED)
    spark.conf.set(_TRACKED, "false" if fine else "true")
    try:
        spark.sql(f"CREATE TABLE {quoted(fresh)} ({columns}) USING parquet {parts} LOCATION '{folder}'")
    finally:
        spark.conf.set(_TRACKED, tracked)
    if partition_cols and not fine:
        spark.sql(f"ALTER TABLE {quoted(fresh)} RECOVER PARTITIONS")
    replaced = [table_folder(spark, name)] if spark.catalog.tableExists(quoted(name)) else []
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    spark.sql(f"ALTER TABLE {quoted(fresh)} RENAME TO {quoted(name)}")
    return [old for old in replaced if not remove_written(spark, old)]


def _partition(cols: Sequence[str], values: Sequence) -> str:
    return f"PARTITION ({', '.join(f'`{c}` = {v!r}' for c, v in zip(cols, values))})"


def replace_partitions(spark: SparkSession, name: str, df: DataFrame, replaced: Sequence[Row], root: str) -> list[str]:
    """Make ``df`` the rows of the partitions ``replaced`` of dataset ``name``.

    ``replaced`` has the partition columns, whose values are whole numbers; it
    names every partition that ``df`` has rows of. A partition without rows
    disappears, a new one is added, and files of other partitions stay. Returns
    the replaced folders that are left to their owner.
    """
    if not replaced:
        return []
    cols = list(replaced[0].asDict())
    folder = write_version(df, root, cols)
    note_written(name, folder)
    files, _ = _file_system(spark, folder)
    had = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()}
    left = []
    for row in replaced:
        place = "/".join(f"{c}={row[c]}" for c in cols)
        partition, new = _partition(cols, [row[c] for c in cols]), f"{folder}/{place}"
        old = table_folder(spark, name, partition) if place in had else None
        if not files.exists(_file_system(spark, new)[1]):
            spark.sql(f"ALTER TABLE {quoted(name)} DROP IF EXISTS {partition}")
        elif old:
            spark.sql(f"ALTER TABLE {quoted(name)} {partition} SET LOCATION '{new}'")
        else:
            spark.sql(f"ALTER TABLE {quoted(name)} ADD {partition} LOCATION '{new}'")
        if old and not remove_written(spark, old):
            left.append(old)
    spark.catalog.refreshTable(quoted(name))
    return left


def in_partitions(df: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """The rows of ``df`` in some partitions; only their files are read."""
    chosen = F.lit(False)
    for row in partitions:
        same = F.lit(True)
        for c, value in row.asDict().items():
            same = same & (F.col(c) == value)
        chosen = chosen | same
    return df.where(chosen)
