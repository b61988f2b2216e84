import os
import re

from pyspark.sql import Row

from starforge.plans import arrivals
from starforge.sources.codelists import parse_label_formats, parse_port_list


def _brute_force_formats(lines):
    """Straight line-by-line reading of the label catalogue, for comparison."""
    out, fmt, counts, in_comment = [], None, {}, False
    entry = re.compile(r"^\s*(?:'((?:[^']|'')*)'|([0-9]+))\s*=\s*'((?:[^']|'')*)'")
    for _, line in sorted(lines):
        text, i = "", 0
        while i < len(line):
            if in_comment:
                j = line.find("*/", i)
                if j < 0:
                    i = len(line)
                else:
                    in_comment, i = False, j + 2
            else:
                j = line.find("/*", i)
                if j < 0:
                    text += line[i:]
                    i = len(line)
                else:
                    text += line[i:j]
                    in_comment, i = True, j + 2
        opened = re.match(r"^\s*value\s+\$?(\w+)", text)
        if opened:
            fmt = opened.group(1)
            continue
        if fmt is not None:
            m = entry.match(text)
            if m:
                code = m.group(2) if m.group(2) else m.group(1).replace("''", "'")
                counts[fmt] = counts.get(fmt, 0) + 1
                out.append((fmt, code, m.group(3).replace("''", "'").strip(), counts[fmt]))
            if ";" in re.sub(r"'((?:[^']|'')*)'", "", text):
                fmt = None
    return sorted(out)


def test_label_catalogue_matches_line_by_line_reading(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "label_lines.parquet"))
    got = sorted(tuple(r) for r in parse_label_formats(lines).collect())
    expected = _brute_force_formats([(r.line_no, r.line) for r in lines.collect()])
    assert got == expected
    formats = {g[0] for g in got}
    assert {"i94cntyl", "i94prtl", "i94model", "i94addrl"} <= formats


def test_label_catalogue_edge_lines(spark):
    # Made-up catalogue: a comment spanning lines with '=', an entry closed by
    # ';' on its own line, a quoted label with a doubled quote.
    text = [
        "/* header ; with = sign",
        "   1 = 'not an entry' */",
        "value $fmt",
        "  'A' = 'O''X  '",
        "  'B' = 'two' ;",
        "  'C' = 'after close'",
        "value num",
        " 7 = 'seven'",
        ";",
        " 8 = 'outside'",
    ]
    df = spark.createDataFrame([Row(line_no=i + 1, line=t) for i, t in enumerate(text)])
    got = sorted(tuple(r) for r in parse_label_formats(df).collect())
    assert got == [("fmt", "A", "O'X", 1), ("fmt", "B", "two", 2), ("num", "7", "seven", 1)]


def test_port_list_keeps_quotes_and_leading_zeros(spark):
    df = spark.createDataFrame([
        Row(line_no=1, line="'060'\t=\t'NEW PLACE, CC   '"),
        Row(line_no=2, line="'TIH'\t=\t'O''CLARA MORAVKEL, LN '"),
    ])
    got = [tuple(r) for r in parse_port_list(df).orderBy("ordinal").collect()]
    assert got == [("060", "NEW PLACE, CC", 1), ("TIH", "O'CLARA MORAVKEL, LN", 2)]


def test_city_match_takes_lowest_ordinal(spark):
    ports = spark.createDataFrame([
        Row(code="P1", label="NEW LONDON, CT", ordinal=5),
        Row(code="P2", label="LONDON, UK", ordinal=2),
    ])
    cities = spark.createDataFrame([Row(City="London"), Row(City="Paris"), Row(City=None)], "City string")
    got = {r.city: r.i94port for r in arrivals.match_cities(cities, ports).collect()}
    assert got == {"London": "P2", "Paris": None, None: None}


def test_arrivals_decoded_against_python_lookup(spark, small_dir):
    import datetime as dt

    formats = {}
    lines = spark.read.parquet(os.path.join(small_dir, "label_lines.parquet"))
    for f, code, label, _ in _brute_force_formats([(r.line_no, r.line) for r in lines.collect()]):
        formats.setdefault(f, {})[code] = label
    got = {r.cicid: r for r in arrivals.arrivals_decoded(spark, small_dir).collect()}
    raw = spark.read.parquet(os.path.join(small_dir, "arrivals.parquet")).collect()
    assert len(got) == len(raw)
    visas = {1.0: "Business", 2.0: "Pleasure", 3.0: "Student"}
    epoch = dt.date(1960, 1, 1)
    for a in raw:
        r = got[a.cicid]
        assert r.origin_country == formats["i94cntyl"].get(str(int(a.i94cit)))
        assert r.port_name == formats["i94prtl"].get(a.i94port)
        assert r.travel_mode == (None if a.i94mode is None else formats["i94model"].get(str(int(a.i94mode))))
        assert r.state == formats["i94addrl"].get(a.i94addr, formats["i94addrl"]["99"])
        assert r.visa == visas.get(a.i94visa)
        assert r.arrival_date == epoch + dt.timedelta(days=int(a.arrdate))
        assert r.departure_date == (None if a.depdate is None else epoch + dt.timedelta(days=int(a.depdate)))


def test_arrivals_by_mode_visa_against_python_counts(spark, small_dir):
    from collections import Counter

    lines = spark.read.parquet(os.path.join(small_dir, "label_lines.parquet"))
    modes = {c: lab for f, c, lab, _ in _brute_force_formats([(r.line_no, r.line) for r in lines.collect()])
             if f == "i94model"}
    visas = {1.0: "Business", 2.0: "Pleasure", 3.0: "Student"}
    raw = spark.read.parquet(os.path.join(small_dir, "arrivals.parquet")).collect()
    expected = Counter(
        (int(a.i94mon), None if a.i94mode is None else modes.get(str(int(a.i94mode))), visas.get(a.i94visa))
        for a in raw
    )
    got = {(r.month, r.travel_mode, r.visa): r.arrivals
           for r in arrivals.arrivals_by_mode_visa(spark, small_dir).collect()}
    assert got == dict(expected)
