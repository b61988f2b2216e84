"""Line-numbered text files.

Raw logs and code lists are line-oriented; jobs keep each line's file and
1-based position so that a bad line can be traced back. A large file is read by
many tasks, a split each: the lines of every split are counted, and a line's
number is its place in the split after the lines of the earlier ones. Blank
lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    recursive: bool = True,
    root: str | None = None,
) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the files under ``path``.

    ``path`` may be a folder or a glob pattern. ``file_name`` is the file's
    path relative to ``root`` (default ``path``), or the full path when the
    file lies outside it. A final line break does not add an empty last line.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    meta = F.col("_metadata")
    lines = reader.option("lineSep", "\n").text(path).select(
        meta["file_path"].alias("__path"), meta["file_block_start"].alias("__split"),
        F.monotonically_increasing_id().alias("__id"), F.col("value").alias("line"))
    # The ids of a split's lines are consecutive.
    splits = lines.groupBy("__path", "__split").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__path").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("__path", "__split", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    numbered = lines.join(splits, ["__path", "__split"])
    root = (root or path).rstrip("/")
    if "://" not in root and root.startswith("/"):
        root = "file:" + root
    rel = F.when(
        F.startswith(F.col("__path"), F.lit(root + "/")),
        F.expr(f"substring(__path, {len(root) + 2})"),
    ).otherwise(F.col("__path"))
    return numbered.select(rel.alias("file_name"), (F.col("__id") + F.col("__shift")).alias("line_no"),
                           F.regexp_replace("line", r"\r$", "").alias("line"))
