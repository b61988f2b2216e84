"""Raw lines, comments, extracts and reruns that earlier rows don't show."""

import json
import os

from pyspark.sql import types as T
from starforge.plans.dimensions import time_dim_seconds
from starforge.sources.codelists import parse_label_formats
from starforge.sources.csv import read_quoted_csv, write_quoted_csv
from starforge.sources.parquet import current_version

# Made-up, deliberately odd log lines.
LINES = ['{"itemInSession":3000000000,"ts":5}', '{"ts":1}\t', '{"ts":2}\r', ' {"ts":3} ', '{"ts":4}{"ts":5}', '{"ts":4},{"ts":5}', "[1]", "", '{"ts":6']


def _lines(spark, lines):
    return spark.createDataFrame([("f", k + 1, x) for k, x in enumerate(lines)], "file_name string, line_no long, line string")


def test_comments_do_not_nest(spark):
    text = ["value $a /* a /* b */", "'1' = 'One' /* x", "'9' = 'Nine' */ '2' = 'Two'", "/* one line */ '3' = 'Three' ;", "'4' = 'Four'"]
    frame = spark.createDataFrame([(k + 1, x) for k, x in enumerate(text)], "line_no long, line string")
    assert [(r.code, r.label, r.ordinal) for r in parse_label_formats(frame).orderBy("ordinal").collect()] == [
        ("1", "One", 1), ("2", "Two", 2), ("3", "Three", 3)]


def test_extract_keeps_empty_missing_and_broken_lines_apart(spark, tmp_out):
    rows = [("", None), ("a\nb", 'say "x", y'), (None, " é "), ("c\r\nd", "\\")]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    write_quoted_csv(spark.createDataFrame(rows, schema), f"{tmp_out}/x")
    assert sorted(map(tuple, read_quoted_csv(spark, f"{tmp_out}/x", schema).collect()), key=str) == sorted(rows, key=str)


def test_rerun_replaces_what_readers_see(spark, small_dir, tmp_out):
    first = time_dim_seconds(spark, small_dir, out_dir=f"{tmp_out}/time").count()
    time_dim_seconds(spark, small_dir, out_dir=f"{tmp_out}/time")
    assert spark.read.parquet(current_version(spark, f"{tmp_out}/time")).count() == first
