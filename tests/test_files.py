import os

from starforge.plans.arrivals import ARRIVALS_SCHEMA
from starforge.sources.csv import read_event_csv
from starforge.sources.files import read_log_files
from starforge.sources.parquet import read_back, write_partitioned
from starforge.sources.text import read_lines


def test_read_lines_numbers_lines_in_nested_files(spark, tmp_out):
    os.makedirs(os.path.join(tmp_out, "a", "b"))
    with open(os.path.join(tmp_out, "a", "b", "x.json"), "w") as f:
        f.write('{"a":1}\n\n{"a":2}\n')
    with open(os.path.join(tmp_out, "y.json"), "w") as f:
        f.write("only")
    rows = sorted(tuple(r) for r in read_lines(spark, tmp_out, glob="*.json").collect())
    assert rows == [("a/b/x.json", 1, '{"a":1}'), ("a/b/x.json", 2, ""), ("a/b/x.json", 3, '{"a":2}'),
                    ("y.json", 1, "only")]


def test_event_csv_spreadsheet_layout(spark, tmp_out):
    # Made-up spreadsheet export: CRLF line ends, scientific epochs, doubled quotes.
    header = ("artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,"
              "registration,sessionId,song,status,ts,userId")
    line = '"A ""B""",Logged In,Ann,F,3,Lee,201.5,free,"Town, ST",PUT,NextSong,1.54111E+12,139,Song,200,1.57522E+12,12'
    os.makedirs(os.path.join(tmp_out, "d"))
    with open(os.path.join(tmp_out, "d", "2018-11-01-events.csv"), "w", newline="") as f:
        f.write(header + "\r\n" + line + "\r\n" + ",Logged Out,,,0,,,free,,GET,Home,,140,,200,1.57522E+12,\r\n")
    rows = sorted(read_event_csv(spark, tmp_out).collect(), key=lambda r: r.sessionId)
    assert rows[0].artist == 'A "B"' and rows[0].location == "Town, ST"
    assert rows[0].ts == 1.57522e12 and rows[0].itemInSession == 3
    assert rows[1].userId is None and rows[1].artist is None


def test_partition_values_stay_text(spark, tmp_out):
    df = spark.createDataFrame([(2016.0, 4.0, 1.0, "060", 20545.0, 1.0, None, 2.0)], ARRIVALS_SCHEMA)
    path = os.path.join(tmp_out, "arrivals")
    write_partitioned(df, path, ["i94port"])
    assert read_back(spark, path, ARRIVALS_SCHEMA).first().i94port == "060"


def test_json_log_tree_with_explicit_schema(spark, tmp_out):
    os.makedirs(os.path.join(tmp_out, "2018", "11"))
    with open(os.path.join(tmp_out, "2018", "11", "2018-11-01-events.json"), "w") as f:
        f.write('{"artist":"A","itemInSession":1,"userId":"7","ts":1}\n{"artist":"B","itemInSession":"2"}\n')
    rows = sorted(read_log_files(spark, tmp_out).collect(), key=lambda r: r.artist)
    assert rows[0].itemInSession == 1 and rows[0].userId == "7"
    assert rows[1].artist == "B" and rows[1].itemInSession is None
    assert rows[0].source_file.endswith("2018-11-01-events.json")


def test_extract_by_position_from_spreadsheet_rows(spark, tmp_out):
    from starforge.plans.lookups import EXTRACT_COLUMNS, extract_from_csv_events

    header = ("artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,"
              "registration,sessionId,song,status,ts,userId")
    # Made-up spreadsheet export with one play and one row without an artist.
    body = ('"A",Logged In,Ann,F,3,Lee,201.5,free,"Town, ST",PUT,NextSong,1.54111E+12,139,Song,200,1.57522E+12,12\r\n'
            ',Logged In,Ann,F,4,Lee,,free,"Town, ST",GET,Home,1.54111E+12,139,,200,1.57522E+12,12\r\n')
    with open(os.path.join(tmp_out, "day.csv"), "w", newline="") as f:
        f.write(header + "\r\n" + body)
    rows = extract_from_csv_events(read_event_csv(spark, tmp_out)).collect()
    assert len(rows) == 1 and list(rows[0].asDict()) == EXTRACT_COLUMNS
    assert (rows[0].artist, rows[0].sessionId, rows[0].userId, rows[0].song) == ("A", 139, "12", "Song")
