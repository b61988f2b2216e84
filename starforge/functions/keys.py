"""Surrogate keys for fact rows: hashed, dense sequential and sparse unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.feature import Bucketizer

from starforge.functions.time import _col
from starforge.session import work_path

# Number of key-range buckets per shuffle partition used by sequence_key.
_BUCKETS_PER_PARTITION = 4


def songplay_hash(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session id followed by the start time.

    The text is the session id in decimal immediately followed by the start
    time as ``yyyy-MM-dd HH:mm:ss``, with no separator. ``concat`` makes the
    key NULL when either part is NULL. Two plays of one session in the same
    second share a key.
    """
    text = F.concat(
        _col(session_id).cast("string"),
        F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss"),
    )
    return F.md5(text)


def sparse_key(df: DataFrame, name: str = "songplay_id") -> DataFrame:
    """Add a unique, non-dense bigint key that depends on the partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def _numeric(df: DataFrame, name: str) -> Column:
    """An order-preserving double for a numeric or timestamp column."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)").cast("double")
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    return F.col(name).cast("double")


def sequence_key(
    df: DataFrame,
    order: list[str],
    start: int = 1,
    name: str = "songplay_id",
    relative_error: float | None = None,
    width: str | None = None,
) -> DataFrame:
    """Add a dense key ``start, start+1, ...`` in ascending ``order``.

    A single global window would sort every row in one task. Instead the rows
    are cut into ranges of the first order column at approximate quantiles
    (a bounded number of split points collected to the driver), numbered
    inside each range by a window partitioned on the range, and shifted by the
    running total of the earlier ranges. The table of range counts has one
    row per range, so its broadcast is bounded by the bucket count. Rows equal
    on every order column may take their ids in any order.

    The rows are stored below the cluster's shared folder first, so whatever
    computes them runs once and not for every step.

    ``start`` is the first id, for example the next free id of a table.
    ``width`` names a column that tells how many ids a row takes, for rows that
    a later join repeats; the row gets the first of them.
    """
    spark = df.sparkSession
    path = work_path(spark, "sequence")
    df.write.parquet(path)
    df = spark.read.schema(df.schema).parquet(path)
    first = order[0]
    n_buckets = max(
        1,
        int(spark.conf.get("spark.sql.shuffle.partitions", "200")) * _BUCKETS_PER_PARTITION,
    )
    probs = [i / n_buckets for i in range(1, n_buckets)]
    # The sketch must resolve ranges finer than one bucket, or buckets merge
    # and grow beyond one task's share.
    if relative_error is None:
        relative_error = min(0.001, 0.25 / n_buckets)
    numeric = df.select(_numeric(df, first).alias("__v"))
    splits = numeric.approxQuantile("__v", probs, relative_error) if probs else []
    bounds = sorted({float(x) for x in splits if x is not None})
    with_value = df.withColumn("__v", F.coalesce(_numeric(df, first), F.lit(float("-inf"))))
    if bounds:
        # Binary search of each value among the split points, in the JVM.
        bucketizer = Bucketizer(
            splits=[float("-inf")] + bounds + [float("inf")],
            inputCol="__v",
            outputCol="__b",
            handleInvalid="keep",
        )
        bucketed = bucketizer.transform(with_value).withColumn("__bucket", F.col("__b").cast("int"))
        bucketed = bucketed.drop("__b", "__v")
    else:
        bucketed = with_value.withColumn("__bucket", F.lit(0)).drop("__v")
    counts = bucketed.groupBy("__bucket").agg(F.sum(F.col(width) if width else F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, subset=["__offset"])
    in_order = Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    if width:
        before = F.coalesce(F.sum(width).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    else:
        before = F.row_number().over(in_order) - 1
    numbered = bucketed.withColumn("__before", before)
    start_col = F.lit(int(start)).cast("long")
    out = numbered.join(F.broadcast(offsets), "__bucket").withColumn(
        name, (start_col + F.col("__offset") + F.col("__before")).cast("long")
    )
    return out.drop("__bucket", "__before", "__offset")
