"""CSV files: fully quoted extracts and spreadsheet-style daily event files.

Quotes inside fields are doubled, the RFC 4180 convention, which Spark reads only with ``escape='"'``; the default backslash escape
mis-splits such fields. Leading and trailing spaces are kept.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.specs import CSV_EVENT_SCHEMA

_QUOTING = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# In extracts, a missing value is this text, and an equal text has one more
# backslash; other texts stand as they are.
_MISSING = {"nullValue": r"\N", "emptyValue": ""}
# In files where a missing value is nothing between two commas, and empty text
# two quotes. The reader needs a text for it that no file holds.
_NOTHING = {"nullValue": "\x01missing\x01", "emptyValue": ""}


def _texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Apply a replacement to all text columns."""
    return df.select(*[F.regexp_replace(f"`{f.name}`", pattern, replacement).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV dataset with a header line and every field quoted.

    Each task writes its own part file with its own header, so the extract
    is written in parallel; readers use :func:`read_quoted_csv` on the folder.
    The files are compressed: a file with line breaks inside fields is read by
    one task either way.
    A missing value is written as ``\\N``; line breaks stay inside their quotes.
    """
    (_texts(df, r"\A(\\+N)\z", r"\\$1").write.mode(mode).options(**_QUOTING).option("quoteAll", "true")
       .option("header", "true").options(**_MISSING).csv(path, compression="gzip"))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back what :func:`write_quoted_csv` wrote, texts unchanged."""
    rows = (spark.read.schema(schema).options(**_QUOTING).option("header", "true")
            .option("multiLine", "true").options(**_MISSING).csv(path))
    return _texts(rows, r"\A\\(\\+N)\z", "$1")


def _read_text_columns(spark: SparkSession, paths: str | list[str], names: list[str]) -> DataFrame:
    """Every CSV file under some paths as text columns, named by their place."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (spark.read.schema(schema).options(**_QUOTING).options(**_NOTHING).option("header", "true").option("multiLine", "true")
            .option("recursiveFileLookup", "true").csv(paths))


def read_csv_by_position(spark: SparkSession, path: str, width: int) -> DataFrame:
    """CSV files of ``width`` columns as text, whatever their headers call them.

    Each file's header line is skipped. A missing value is nothing between the
    commas, empty text two quotes. Fields may hold line breaks, so a file is
    read by one task.
    """
    return _read_text_columns(spark, path, [f"c{i}" for i in range(width)])


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a file's first line; only its beginning is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    reader = jvm.java.io.BufferedReader(text)
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``columns`` of all CSV files under ``path`` as text, found by each file's own header.

    The columns of a file may stand in any order, with others between them. A
    file that lacks one gives NULL for it; if none has it, that is an error.
    Values are as for :func:`read_csv_by_position`. Files with equal headers are
    read together; the driver reads one line of each file.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        names = _header(spark, file)
        if names:
            by_header.setdefault(names, []).append(file)
    unknown = set(columns).difference(*by_header) if by_header else set()
    if unknown:
        raise ValueError(f"no file below {path} has the columns {sorted(unknown)}")
    out = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    for names, group in by_header.items():
        rows = _read_text_columns(spark, group, [f"c{i}" for i in range(len(names))])
        out = out.unionByName(rows.select(*[
            (F.col(f"c{names.index(c)}") if c in names else F.lit(None).cast("string")).alias(c) for c in columns]))
    return out


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily event files in the spreadsheet layout: a header per file, missing
    values as empty fields, epoch times in scientific notation (read as
    doubles), lines ending in CRLF. Every CSV file under ``path`` is read.
    """
    return (spark.read.schema(CSV_EVENT_SCHEMA).options(**_QUOTING)
            .option("header", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv").csv(path))
