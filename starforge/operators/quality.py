"""Data-quality checks.

Every check returns report rows ``(check, table_name, column_name, observed,
expected, passed)``. Checks never raise on their own; :func:`enforce` turns a
failed report into an error, so a job can write its report first and then
decide whether to stop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("expected", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityCheckError(RuntimeError):
    """Raised when a gate finds failed checks."""


def _rows_frame(df: DataFrame, check: str, table: str, pairs: list[tuple[str | None, F.Column]],
                expected: int, comparison: str = "eq") -> DataFrame:
    """One report row per (column name, observed aggregate) pair, from one pass."""
    agg = df.agg(*[obs.cast("long").alias(f"__o{i}") for i, (_, obs) in enumerate(pairs)])
    rows = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(table).alias("table_name"),
            F.lit(col).cast("string").alias("column_name"),
            F.col(f"__o{i}").alias("observed"),
        )
        for i, (col, _) in enumerate(pairs)
    ]
    out = agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    out = out.withColumn("expected", F.lit(expected).cast("long"))
    if comparison == "eq":
        passed = F.col("observed") == F.col("expected")
    else:
        passed = F.col("observed") >= F.col("expected")
    return out.withColumn("passed", F.coalesce(passed, F.lit(False)))


def non_empty(df: DataFrame, table: str) -> DataFrame:
    """Passes when the table has at least one row; observed is its row count."""
    return _rows_frame(df, "non_empty", table, [(None, F.count(F.lit(1)))], 1, "ge")


def not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL count per required column, all columns in one scan."""
    pairs = [(c, F.count_if(F.col(c).isNull())) for c in columns]
    return _rows_frame(df, "not_null", table, pairs, 0)


def primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    bad = F.sum(F.when(F.col(key).isNull() | (F.col("__n") > 1), F.col("__n")).otherwise(0))
    return _rows_frame(groups, "primary_key", table, [(key, F.coalesce(bad, F.lit(0)))], 0)


def foreign_key(child: DataFrame, parent: DataFrame, table: str, column: str, parent_column: str) -> DataFrame:
    """Child rows with a non-null reference that the parent does not hold."""
    refs = child.select(F.col(column).alias("__k")).where(F.col("__k").isNotNull())
    keys = parent.select(F.col(parent_column).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    orphans = refs.join(keys, "__k", "left_anti")
    return _rows_frame(orphans, "foreign_key", table, [(column, F.count(F.lit(1)))], 0)


def sql_expectation(spark: SparkSession, sql: str, expected, table: str, column: str) -> DataFrame:
    """Run ``sql``; compare its first cell with ``expected`` (NULL-safe).

    An empty result fails. The query runs once; the report row is built from
    the single value it returns.
    """
    rows = spark.sql(sql).limit(1).collect()
    observed = rows[0][0] if rows else None
    passed = bool(rows) and observed == expected
    return spark.createDataFrame(
        [("sql_expectation", table, column, None if observed is None else int(observed), int(expected), passed)],
        REPORT_SCHEMA,
    )


def combine(reports: Iterable[DataFrame]) -> DataFrame:
    out = None
    for r in reports:
        out = r if out is None else out.unionByName(r)
    return out


def summarize(report: DataFrame) -> DataFrame:
    """One row: checks run, checks failed, and whether all passed."""
    return report.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed")).alias("failed"),
    ).withColumn("passed", F.col("failed") == 0)


def enforce(summary_row) -> None:
    """Raise :class:`QualityCheckError` when a gate summary did not pass."""
    if not summary_row["passed"]:
        raise QualityCheckError(
            f"{summary_row['failed']} of {summary_row['checks']} quality checks failed"
        )


def table_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Titled row counts, one row per (title, table), in the given order."""
    out = None
    for i, (title, df) in enumerate(tables):
        row = df.agg(F.count(F.lit(1)).alias("total")).select(
            F.lit(i).alias("__pos"), F.lit(title).alias("title"), "total"
        )
        out = row if out is None else out.unionByName(row)
    return out.orderBy("__pos").drop("__pos")


def type_length_violations(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """Count, per declared column, the rows where ``rules[column]`` is true."""
    pairs = [(c, F.count_if(F.coalesce(cond, F.lit(False)))) for c, cond in rules.items()]
    return _rows_frame(df, "type_length", table, pairs, 0)
