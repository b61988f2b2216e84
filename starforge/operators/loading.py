"""Load policies: append, reload, upsert, insert-if-new and incremental inserts.

Parquet tables cannot be updated in place, and a table cannot be overwritten
while it is being read. Merges and reloads are therefore pure transforms: the
new rows are written to a fresh folder and the catalog table is then pointed
at it (:func:`publish`); no file is deleted, so readers of the previous
version are never disturbed. Appends go through ``insertInto``; both appends
and reloads map columns by position, as a warehouse ``INSERT ... SELECT`` does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.dedup import first_per_key, latest_per_key, one_per_key
from starforge.sources import datasets
from starforge.sources.parquet import new_version

# ------------------------------------------------------------ namespaces/DDL


def reset_database(spark: SparkSession, db: str, tables: dict[str, T.StructType], base_dir: str) -> list[str]:
    """Drop a database with everything in it, and create it again with empty tables.

    It need not exist. The new tables lie in a fresh folder below ``base_dir``,
    so no earlier file can turn up in them. The files of the dropped tables are
    removed as far as this process made them; other folders are returned, for
    their owner to remove.
    """
    old = datasets.written_for(db)
    if spark.catalog.databaseExists(db):
        names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{db}`").where("NOT isTemporary").collect()]
        old += [datasets.table_folder(spark, f"{db}.{name}") for name in names]
    spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")
    root = new_version(base_dir)
    spark.sql(f"CREATE DATABASE `{db}` LOCATION '{root}/_database'")
    for name, schema in tables.items():
        create_table(spark, f"`{db}`.{name}", schema, f"{root}/{name}")
    return [folder for folder in old if not datasets.remove_written(spark, folder)]


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_cols: list[str] | None = None,
    compact: bool = False,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` an external Parquet table at ``location``.

    ``compact`` is for tables of many rows that repeat the values of the row
    before, or count on from them: rows inserted later are stored as differences.
    """
    if not datasets.exists(spark, location):
        datasets.note_written(name, location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = ""
    if partition_cols:
        part = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_cols) + ")"
    options = " OPTIONS ('parquet.writer.version' 'PARQUET_2_0', 'compression' 'zstd')" if compact else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{options}{part} LOCATION '{location}'"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


# ------------------------------------------------------------------- writes


def append(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Plain insert by position; running it twice inserts the rows twice."""
    df.write.insertInto(name, overwrite=False)


def conform_to_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Rename and cast ``df``'s columns by position to the table's schema."""
    schema = spark.table(name).schema
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(schema.fields)} columns, the rows have {len(df.columns)}")
    return df.select(*[
        F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)
    ])


def reload(spark: SparkSession, name: str, df: DataFrame, truncate: bool = True) -> None:
    """Insert a query's result by position, first emptying the table when
    ``truncate`` is set.

    Emptying publishes the rows as a new version next to the table's current
    folder instead of deleting files.
    """
    if not truncate:
        append(spark, name, df)
        return
    rows = conform_to_table(spark, name, df)
    parent = table_location(spark, name).rstrip("/").rsplit("/", 1)[0]
    publish(spark, name, rows, parent)


def publish(spark: SparkSession, name: str, df: DataFrame, base_dir: str) -> str:
    """Write ``df`` to a new folder under ``base_dir`` and point table ``name`` at it.

    The previous folder is left untouched, so readers holding the old
    location keep a consistent snapshot. Returns the new location.
    """
    safe = name.replace("`", "").replace(".", "_")
    location = f"{base_dir.rstrip('/')}/{safe}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    datasets.note_written(name, location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return location


# ------------------------------------------------------------------ merges


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Merge ``batch`` into ``target``: per key, the batch's last row replaces all
    non-key columns (NULLs included); keys absent from the batch keep their row.

    Both sides must have the same columns. The result is a new DataFrame;
    write it with :func:`publish`.
    """
    cols = target.columns
    last = latest_per_key(batch, keys, order).select(*cols)
    kept = target.join(last.select(*keys), keys, "left_anti")
    return kept.unionByName(last)


def upsert_ordered(
    target: DataFrame, batch: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Upsert that keeps, per key, whichever row has the greater ``order_col``.

    The event order is stored beside each row, so applying an older batch
    after a newer one (or the same batch twice) never undoes a newer state.
    """
    cols = target.columns
    both = target.unionByName(batch.select(*cols))
    return latest_per_key(both, keys, [order_col]).select(*cols)


def new_keys_only(
    target: DataFrame, batch: DataFrame, keys: list[str], order: list[str | Column] | None = None
) -> DataFrame:
    """Batch rows whose key is not in ``target``, one per key.

    Among new batch rows sharing a key the first by ``order`` is taken (any
    one when rows sharing a key are identical and no order is given). Append
    the result to insert-if-new: existing rows always win.
    """
    cols = target.columns
    b = batch.select(*cols)
    first = first_per_key(b, keys, order) if order else one_per_key(b, keys)
    return first.join(target.select(*keys), keys, "left_anti").select(*cols)


def insert_if_new(
    target: DataFrame, batch: DataFrame, keys: list[str], order: list[str | Column] | None = None
) -> DataFrame:
    """``target`` plus :func:`new_keys_only` of the batch."""
    return target.unionByName(new_keys_only(target, batch, keys, order))


def not_in_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows that ``key NOT IN (SELECT key FROM target)`` admits.

    A NULL key in the target blocks every batch row; a NULL batch key is
    admitted only when the target is empty. Two scalars about the target are
    computed first; the filter itself is an anti-join on non-null keys, which
    Spark runs as a shuffled join instead of the broadcast nested loop that
    SQL ``NOT IN`` needs.
    """
    stats = target.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("nulls")
    ).collect()[0]
    cols = target.columns
    b = batch.select(*cols)
    if stats["nulls"] > 0:
        return b.limit(0)
    if stats["n"] == 0:
        return b
    return b.where(F.col(key).isNotNull()).join(
        target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti"
    ).select(*cols)


def insert_not_in(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``target`` plus :func:`not_in_rows` of the batch."""
    return target.unionByName(not_in_rows(target, batch, key))


def skip_loaded_sessions(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose ``keys`` tuple is not yet in ``target`` (NOT EXISTS).

    NULL key parts never match, so such rows pass, as with a correlated
    ``NOT EXISTS`` subquery.
    """
    t = target.select(*keys).where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    return batch.join(t.distinct(), keys, "left_anti")


def next_id(df: DataFrame, col: str, first: int = 1) -> int:
    """The id after the largest ``col`` of ``df`` (``first`` when empty)."""
    top = df.agg(F.max(col).alias("m")).collect()[0]["m"]
    return first if top is None else int(top) + 1
