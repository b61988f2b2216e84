"""Profiles of source tables: missing values, repeated rows and ranges, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.spread import clustered
from starforge.sources.tables import read_table

SOURCES = ("listen_events", "log_lines", "song_catalogue", "arrivals", "city_temperatures", "port_list_lines", "label_lines")
# Binary logarithm of a sketch's registers; the standard error is below 1 %.
SKETCH_SIZE = 14


def _distinct(column: Column) -> Column:
    """The number of distinct values: as good as exact for few, estimated within a few percent for many."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(SKETCH_SIZE)))


def _profile(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    is_text, is_number = isinstance(field.dataType, T.StringType), isinstance(field.dataType, T.NumericType)
    number = column.cast("double") if is_number else F.lit(None).cast("double")
    size = F.length(column) if is_text else F.lit(None).cast("int")
    blank = (F.trim(column) == "") | (column == "NaN") if is_text else F.isnan(number)
    value = F.when(~F.isnan(number), number)
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count("*").alias("rows"), F.count_if(column.isNull()).alias("nulls"),
        F.count_if(blank).alias("blanks"), _distinct(column).alias("distinct_values"),
        F.min(value).alias("least"), F.max(value).alias("greatest"), F.min(size).alias("shortest"), F.max(size).alias("longest"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column, and one named ``*`` for whole rows.

    ``blanks`` are empty texts, texts of spaces and ``NaN``. ``distinct_values``
    is within a few percent for columns and exact for whole rows. Ranges are
    those of numbers without ``NaN``; lengths are those of texts, in characters.
    """
    columns = df.agg(F.array(*map(_profile, df.schema)).alias("told")).select(F.explode("told").alias("t")).select("t.*")
    plain = df.toDF(*(f"c{k}" for k in range(len(df.columns))))
    # Most rows differ, so they are dealt out before any task gathers them.
    repeats = clustered(plain, *plain.columns).groupBy(*plain.columns).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    whole = repeats.agg(F.coalesce(F.sum("n"), none).alias("rows"), F.count("*").alias("distinct_values")).select(
        F.lit("*").alias("column_name"), "rows", none.alias("nulls"), none.alias("blanks"), "distinct_values",
        *(F.lit(None).cast(kind).alias(c) for c, kind in (("least", "double"), ("greatest", "double"), ("shortest", "int"), ("longest", "int"))))
    return columns.unionByName(whole)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source columns have missing values, odd ranges or repeated rows?"""
    told = [profile_table(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in SOURCES]
    return reduce(DataFrame.unionAll, told)
