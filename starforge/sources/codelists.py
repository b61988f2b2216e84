"""Code lists given as text: the valid-port list and the label catalogue.

Both arrive as text files whose lines hold quoted ``CODE = 'LABEL'`` entries;
a quote inside a label is written twice. The parsers work on a DataFrame of
``(line_no, line)`` rows, which :func:`starforge.sources.text.read_lines`
makes from text files.

The label catalogue is a stateful text: formats open with ``value NAME`` and
close at the next ``;``, and ``/* ... */`` comments can span lines. Each file is
parsed in one task. Code lists are
bounded reference data, a few hundred lines each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import ENTRY_PATTERN, QUOTED, unquote


# ------------------------------------------------------------- port list

def parse_port_list(lines: DataFrame) -> DataFrame:
    """``(code, label, ordinal)`` for each ``'CODE' = 'LABEL'`` line.

    ``''`` inside quotes reads as one quote, surrounding spaces are trimmed,
    codes stay text (``060`` stays ``060``) and the ordinal is the line number.
    """
    pattern = rf"^\s*{QUOTED}\s*=\s*{QUOTED}"
    return lines.select(
        unquote(F.regexp_extract("line", pattern, 1)).alias("code"),
        unquote(F.regexp_extract("line", pattern, 2)).alias("label"),
        F.col("line_no").cast("long").alias("ordinal"),
    ).where(F.col("line").rlike(pattern))


# -------------------------------------------------------- label catalogue

def parse_label_formats(lines: DataFrame) -> DataFrame:
    """``(format, code, label, ordinal)`` for every entry of every named format.

    A format opens at ``value NAME`` or ``value $NAME`` and closes at the
    first ``;`` outside a comment; an entry followed by ``;`` on its line
    still counts. Ordinals number the entries of each format from 1.
    """
    if "file_name" not in lines.columns:
        lines = lines.withColumn("file_name", F.lit(""))
    # Comments don't nest and may span lines: cut them from the whole text. One
    # that spans lines leaves a line break, so entries around it stay apart.
    listed = F.sort_array(F.collect_list(F.struct("line_no", F.coalesce("line", F.lit("")).alias("line"))))
    whole = lines.groupBy("file_name").agg(F.array_join(listed["line"], "\n").alias("text"))
    text = F.regexp_replace("text", r"(?s)/\*[^\n]*?\*/|/\*.*?(\n).*?\*/|/\*.*\z", "$1")
    code_text = whole.select("file_name", F.posexplode(F.split(text, "\n")).alias("line_no", "__text"))
    w_before = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)

    outside_quotes = F.regexp_replace(F.col("__text"), QUOTED, "")
    open_name = F.regexp_extract(F.col("__text"), r"^\s*value\s+\$?(\w+)", 1)
    marked = code_text.select(
        "file_name", "line_no", "__text",
        F.when(open_name != "", open_name).alias("__open"),
        outside_quotes.contains(";").alias("__semi"),
    )
    w_upto = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    state = marked.select(
        "*",
        F.last("__open", ignorenulls=True).over(w_upto).alias("__format"),
        F.max(F.when(F.col("__open").isNotNull(), F.col("line_no"))).over(w_upto).alias("__opened_at"),
        F.max(F.when(F.col("__semi"), F.col("line_no"))).over(w_before).alias("__closed_at"),
    )
    active = state.where(
        F.col("__format").isNotNull()
        & (F.col("__closed_at").isNull() | (F.col("__closed_at") < F.col("__opened_at")))
        & F.col("__open").isNull()
        & F.col("__text").rlike(ENTRY_PATTERN)
    )
    entries = active.select(
        "file_name", "line_no", F.col("__format").alias("format"),
        F.when(F.regexp_extract("__text", ENTRY_PATTERN, 2) != "",
               F.regexp_extract("__text", ENTRY_PATTERN, 2))
        .otherwise(F.replace(F.regexp_extract("__text", ENTRY_PATTERN, 1), F.lit("''"), F.lit("'")))
        .alias("code"),
        unquote(F.regexp_extract("__text", ENTRY_PATTERN, 3)).alias("label"),
    )
    ordinal = F.row_number().over(Window.partitionBy("file_name", "format").orderBy("line_no"))
    return entries.select("format", "code", "label", ordinal.cast("int").alias("ordinal"))
