import datetime as dt

from pyspark.sql import functions as F

from starforge.functions.conform import duration_key, to_decimal, to_int
from starforge.functions.keys import sequence_key, songplay_hash
from starforge.functions.text import contains_ignore_case, unquote
from starforge.functions.time import calendar_parts, millis_to_second, millis_to_timestamp, utc_day


def test_epoch_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(
            millis_to_timestamp(F.lit(1541106106796)).alias("ms"),
            millis_to_second(F.lit(1541106106796)).alias("s"),
            utc_day(F.lit(1541106106796)).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.ms == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row.s == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert row.d == dt.date(2018, 11, 1)


def test_hash_key_example_and_null(spark):
    df = spark.createDataFrame([(139, 1541106106796), (None, 1541106106796)], "s long, ts long")
    rows = df.select(songplay_hash("s", millis_to_second("ts")).alias("k")).collect()
    assert rows[0].k == "e30eb65b5ce5534fed9764a7996916ec"
    assert rows[1].k is None


def test_calendar_parts_conventions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 11, 25, 10),), (dt.datetime(2018, 12, 31, 23),), (dt.datetime(2019, 12, 30),)],
        "t timestamp_ntz",
    )
    monday = df.select(*calendar_parts("t", "monday")).collect()
    sunday = df.select(*calendar_parts("t", "sunday")).collect()
    assert monday[0].weekday == 6 and sunday[0].weekday == 0
    assert (monday[1].week, monday[1].year) == (1, 2018)
    assert (monday[2].week, monday[2].year) == (1, 2019)
    assert monday[0].hour == 10 and monday[0].day == 25 and monday[0].month == 11


def test_conformance_never_fails(spark):
    df = spark.createDataFrame([("12",), ("",), ("n/a",), (None,)], "u string")
    assert [r.v for r in df.select(to_int("u").alias("v")).collect()] == [12, None, None, None]
    d = spark.createDataFrame([(200.1,), (200.4,), (0.000015,)], "x double")
    keys = [r.k for r in d.select(duration_key("x", 0).alias("k")).collect()]
    assert keys[0] == keys[1]
    keys5 = [r.k for r in d.select(duration_key("x").alias("k")).collect()]
    assert keys5[0] != keys5[1]
    assert str(d.select(to_decimal("x", 12, 5).alias("k")).collect()[2].k) == "0.00002"


def test_text_helpers(spark):
    df = spark.createDataFrame([("NEW LONDON, CT", "London"), ("X", None), ("ANY", "")], "label string, city string")
    assert [r.m for r in df.select(contains_ignore_case("label", "city").alias("m")).collect()] == [True, None, True]
    q = spark.createDataFrame([("  O''CLARA, LN  ",)], "t string")
    assert q.select(unquote("t").alias("u")).first().u == "O'CLARA, LN"


def test_sequence_key_is_dense_and_ordered(spark):
    # Made-up events: repeated timestamps and an exact copy of one row.
    rows = [(ts, s, i) for ts, s, i in [(5, 1, 0), (5, 1, 1), (3, 2, 0), (9, 1, 2), (9, 1, 2), (1, 3, 0)]]
    rows = rows * 50
    df = spark.createDataFrame(rows, "ts long, sessionId long, itemInSession int").repartition(7)
    keyed = sequence_key(df, ["ts", "sessionId", "itemInSession"], start=10).collect()
    ids = sorted(r.songplay_id for r in keyed)
    assert ids == list(range(10, 10 + len(rows)))
    ordered = sorted(keyed, key=lambda r: r.songplay_id)
    tuples = [(r.ts, r.sessionId, r.itemInSession) for r in ordered]
    assert tuples == sorted(tuples)


def test_sequence_key_on_timestamps(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 0, 0, s),) for s in (5, 1, 3)], "start_time timestamp_ntz")
    out = {r.start_time.second: r.songplay_id for r in sequence_key(df, ["start_time"], start=0).collect()}
    assert out == {1: 0, 3: 1, 5: 2}
