"""Line numbers of split files, and CSV files by position and by header."""

import gzip
import os

import pytest

from starforge.sources.csv import read_csv_by_header, read_csv_by_position, read_quoted_csv, write_quoted_csv
from starforge.sources.text import read_lines


def test_split_files_keep_their_line_numbers(spark, tmp_path):
    lines = {"a.json": [f"line {i} é" * (i % 5) for i in range(500)], "b/c.json": ["", "x\r", "", ""], "d.json": ["last without end"]}
    for name, own in lines.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(("\n".join(own) + ("\n" if name != "d.json" else "")).encode())
    (tmp_path / "empty.json").write_text("")
    expected = sorted((n, i, t.rstrip("\r")) for n, own in lines.items() for i, t in enumerate(own, 1))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for part in ("64", "1000", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", part)
            assert sorted(map(tuple, read_lines(spark, str(tmp_path), glob="*.json").collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_extracts_keep_every_text(spark, tmp_out):
    texts = ["\\N", "\\\\N", "N", "", None, " a ", 'q"u,o', "two\nlines\r\n", "\\", "x\\N", "\\N\n", "é"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    write_quoted_csv(df, f"{tmp_out}/x")
    assert [r.t for r in read_quoted_csv(spark, f"{tmp_out}/x", df.schema).orderBy("i").collect()] == texts


def test_extracts_are_compressed(spark, tmp_path):
    write_quoted_csv(spark.range(1000).selectExpr("id", "'the same' AS t").coalesce(1), str(tmp_path / "x"))
    parts = list((tmp_path / "x").glob("part-*"))
    assert [p.name.endswith(".csv.gz") for p in parts] == [True]
    with gzip.open(parts[0], "rt") as f:
        assert f.readline() == '"id","t"\n'


def test_csv_by_position_and_by_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,"b, c",d\n1,"two\nlines",\n,"",3\n')
    os.makedirs(tmp_path / "sub")
    (tmp_path / "sub" / "two.csv").write_text('d,x,a\r\n"say ""hi""",0, 4 \r\n')
    with gzip.open(tmp_path / "three.csv.gz", "wt") as f:
        f.write("\ufeffa,e\n5,6\n")
    (tmp_path / "none.csv").write_text("")
    placed = read_csv_by_position(spark, str(tmp_path / "one.csv"), 3)
    assert sorted(map(tuple, placed.collect()), key=str) == [("1", "two\nlines", None), (None, "", "3")]
    named = read_csv_by_header(spark, str(tmp_path), ["d", "a", "b, c"])
    assert sorted(map(tuple, named.collect()), key=str) == sorted(
        [(None, "1", "two\nlines"), ("3", None, ""), ('say "hi"', " 4 ", None), (None, "5", None)], key=str)
    with pytest.raises(ValueError, match="missing"):
        read_csv_by_header(spark, str(tmp_path), ["a", "missing"])
