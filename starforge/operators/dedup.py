"""De-duplication: whole-row distinct, one row per key, latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows (NULLs equal each other); a key can still repeat."""
    return df.distinct()


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one whole row per key, for keys that determine the row.

    Runs as a hash aggregate with a map-side partial step, so a hot key is
    reduced before the shuffle.
    """
    return df.dropDuplicates(keys)


def _order_cols(order: list[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The whole row with the greatest ``order`` per key.

    Written as ``max_by`` over a struct of the row, an aggregate that Spark
    combines map-side: each task keeps one candidate row per key before the
    shuffle, so a key holding a large share of rows never gathers in one task.
    Rows that tie on ``order`` must be identical for the result to be fixed.
    """
    others = [c for c in df.columns if c not in keys]
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = df.select(
        *keys,
        F.struct(*cols).alias("__order"),
        F.struct(*[F.col(c) for c in others]).alias("__row"),
    )
    agg = packed.groupBy(*keys).agg(F.max_by("__row", "__order").alias("__row"))
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The whole row with the smallest ``order`` per key (see latest_per_key)."""
    others = [c for c in df.columns if c not in keys]
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = df.select(
        *keys,
        F.struct(*cols).alias("__order"),
        F.struct(*[F.col(c) for c in others]).alias("__row"),
    )
    agg = packed.groupBy(*keys).agg(F.min_by("__row", "__order").alias("__row"))
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def rank_latest(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Window form of latest_per_key: ``row_number() == 1`` per key.

    Catalyst inserts a per-partition group limit before the shuffle, so only
    one candidate per key and task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order, descending=True))
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
