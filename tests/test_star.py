"""Rerun behaviour of the four star-load policies, on small made-up inputs."""

import glob
import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from starforge.plans import star
from starforge.specs import CATALOGUE_SCHEMA, LOG_SCHEMA

DAY = 1_575_158_400_000  # 2019-12-01 00:00 UTC in epoch milliseconds


def _event(user, session, item, ts, song="Hello", artist="Adele", length=200.1, level="free", page="NextSong"):
    # Made-up listening event.
    return Row(artist=artist, auth="Logged In", firstName="Ann", gender="F", itemInSession=item, lastName="Lee",
               length=length, level=level, location="Town, ST", method="PUT", page=page, registration=1.0,
               sessionId=session, song=song, status=200, ts=ts, userAgent="ua", userId=user)


def _inputs(spark):
    log = spark.createDataFrame([
        _event("1", 10, 0, DAY + 1000),
        _event("1", 10, 1, DAY + 1500, song="Twin", artist="Band", length=180.0),   # same second as item 0
        _event("1", 10, 2, DAY + 5000, song="Missing", artist="Nobody"),
        _event("1", 10, 3, DAY + 6000, page="Home", song=None, artist=None, length=None),
        _event("2", 11, 0, DAY + 7000, level="paid"),
        _event("", 12, 0, DAY + 8000, page="Home", song=None, artist=None, length=None),
    ], LOG_SCHEMA)
    cat = spark.createDataFrame([
        Row(song_id="S1", num_songs=1, artist_id="AR1", artist_latitude=1.0, artist_longitude=2.0,
            artist_location="X", artist_name="Adele", title="Hello", duration=200.1, year=2015),
        Row(song_id="S2", num_songs=1, artist_id="AR2", artist_latitude=None, artist_longitude=None,
            artist_location="", artist_name="Other", title="Hello", duration=200.1, year=0),
        Row(song_id="S3", num_songs=1, artist_id="AR3", artist_latitude=None, artist_longitude=None,
            artist_location="", artist_name="Band", title="Twin", duration=180.0, year=0),
        Row(song_id="S4", num_songs=1, artist_id="AR3", artist_latitude=None, artist_longitude=None,
            artist_location="Y", artist_name="Band", title="Twin", duration=180.0, year=0),
    ], CATALOGUE_SCHEMA)
    return log, cat


def test_upsert_profile_appends_facts_again(spark, tmp_out):
    log, cat = _inputs(spark)
    db, base = "star_upsert_test", os.path.join(tmp_out, "upsert")
    star.load_star_upsert(spark, log, cat, db, base)
    first = spark.table(f"{db}.songplays").orderBy("songplay_id").collect()
    assert [r.songplay_id for r in first] == [1, 2, 3, 4]
    assert [r.song_id for r in first] == ["S1", "S3", None, "S1"]
    star.load_star_upsert(spark, log, cat, db, base)
    again = spark.table(f"{db}.songplays")
    assert again.count() == 8 and again.agg(F.max("songplay_id")).first()[0] == 8
    assert spark.table(f"{db}.users").count() == 2
    assert spark.table(f"{db}.songs").count() == 4
    assert spark.table(f"{db}.artists").count() == 3
    assert spark.table(f"{db}.time").count() == 4


def test_incremental_profile_adds_nothing_on_rerun(spark, tmp_out):
    log, cat = _inputs(spark)
    db, base = "star_incremental_test", os.path.join(tmp_out, "incremental")
    star.load_star_incremental(spark, log, cat, db, base)
    fact = spark.table(f"{db}.songplays").collect()
    # Title-only matching fans out: Hello matches two songs, Twin two.
    assert len(fact) == 6
    assert sorted(r.songplay_id for r in fact) == list(range(6))
    counts = {t: spark.table(f"{db}.{t}").count() for t in ("users", "songs", "artists", "time")}
    assert counts == {"users": 2, "songs": 4, "artists": 4, "time": 5}
    star.load_star_incremental(spark, log, cat, db, base)
    assert spark.table(f"{db}.songplays").count() == 6
    assert {t: spark.table(f"{db}.{t}").count() for t in counts} == counts


def test_reload_profile_is_repeatable(spark, tmp_out):
    log, cat = _inputs(spark)
    db, base = "star_reload_test", os.path.join(tmp_out, "reload")
    star.load_star_reload(spark, log, cat, db, base)
    first = sorted(map(tuple, spark.table(f"{db}.songplays").collect()), key=str)
    star.load_star_reload(spark, log, cat, db, base)
    again = sorted(map(tuple, spark.table(f"{db}.songplays").collect()), key=str)
    assert first == again and len(first) == 5
    keys = [r[0] for r in first]
    assert len(set(keys)) == 3  # plays of session 10 in one second (one fanned out) share a key
    assert spark.table(f"{db}.time").count() == 5


def test_lake_star_keeps_its_names(spark, tmp_out):
    log, cat = _inputs(spark)
    out = os.path.join(tmp_out, "lake")
    star.load_star_lake(spark, log, cat, "lake_names_test", out)
    star.load_star_lake(spark, log, cat, "lake_names_test", out)
    fact = spark.table("lake_names_test.songplays").collect()
    assert sorted(r.song_id for r in fact) == ["S1", "S1", "S3", "S4"]
    assert len({r.songplay_id for r in fact}) == 4
    songs = spark.table("lake_names_test.songs").collect()
    assert {(r.song_id, r.year, r.artist_id) for r in songs} == {
        ("S1", 2015, "AR1"), ("S2", 0, "AR2"), ("S3", 0, "AR3"), ("S4", 0, "AR3")}
    assert all(len(glob.glob(f"{out}/{name}/v*")) == 1 for name in star.LAKE_TABLES)


def test_erased_listeners_leave_no_trace(spark, small_dir, tmp_out):
    log, cat = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("listen_events", "song_catalogue"))
    keep = "userId IS NULL OR userId NOT IN ('7', '12')"
    star.load_star_lake(spark, log, cat, "erase_test", f"{tmp_out}/a")
    star.load_star_lake(spark, log.where(keep), cat, "never_test", f"{tmp_out}/b")

    def rows(db, name):
        return sorted(map(str, spark.table(f"{db}.{name}").drop("songplay_id").collect()))

    for ids in (["no such listener", "123456789"], ["7", "12"], ["7"]):
        assert star.erase_listeners(spark, log, "erase_test", f"{tmp_out}/a", ids) == []
    assert [rows("erase_test", n) == rows("never_test", n) for n in star.LAKE_TABLES] == [True] * 5
    for name in ("users", "songplays"):
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_out}/a/{name}")
        assert files.count() and files.where("user_id IN (7, 12)").count() == 0


def test_sql_checks_write_the_report_row_before_raising(spark, tmp_out):
    import pytest

    from starforge.operators.quality import QualityCheckError

    log, cat = _inputs(spark)
    db, base = "star_reload_gate_test", os.path.join(tmp_out, "gate")
    checks = [
        ("SELECT count(*) FROM {db}.users WHERE user_id IS NULL", 0, "users", "user_id"),
        ("SELECT count(*) FROM {db}.songs", 0, "songs", "song_id"),          # fails: four songs
        ("SELECT count(*) FROM {db}.artists", 0, "artists", "artist_id"),    # never reached
    ]
    report = os.path.join(tmp_out, "report")
    with pytest.raises(QualityCheckError):
        star.load_star_reload(spark, log, cat, db, base, checks=checks, report_dir=report)
    rows = sorted((r.table_name, r.observed, r.passed) for r in spark.read.parquet(report).collect())
    assert rows == [("songs", 4, False), ("users", 0, True)]


def test_quality_gate_stops_only_when_asked(spark, tmp_out):
    import pytest

    from starforge.operators.quality import QualityCheckError, not_null

    df = spark.createDataFrame([(None,)], "k int")
    report = not_null(df, "t", ["k"])
    summary = star.quality_gate(report, os.path.join(tmp_out, "r1"), stop_on_failure=False).first()
    assert (summary.checks, summary.failed, summary.passed) == (1, 1, False)
    with pytest.raises(QualityCheckError):
        star.quality_gate(report, os.path.join(tmp_out, "r2"), stop_on_failure=True)
    written = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(tmp_out, "r2"))
    assert written.count() == 1


def test_reset_leaves_nothing_of_the_database(spark, tmp_out):
    log, cat = _inputs(spark)
    base = os.path.join(tmp_out, "reset")
    assert "reset_test" not in [d.name for d in spark.catalog.listDatabases()]
    first = sorted(map(tuple, star.reset_and_load(spark, log, cat, "reset_test", base).collect()))
    assert [r[0] for r in first] == ["artists", "songplays", "songs", "time", "users"]
    assert all(r[1] == 0 and r[2] > 0 for r in first)
    star.loading.publish(spark, "reset_test.further", cat, base)
    star.loading.publish(spark, "reset_other_test", cat, base)
    before = set(glob.glob(f"{base}/**/*.parquet", recursive=True))
    assert sorted(map(tuple, star.reset_and_load(spark, log, cat, "reset_test", base).collect())) == first
    still = {f for f in before if os.path.exists(f)}
    assert still and all("reset_other_test" in f for f in still)
    assert spark.table("reset_other_test").count() == cat.count()


def test_incremental_fact_numbers_plays_before_pairing_them(spark):
    # Made-up rows: a title of three songs, one of them listed under two titles that one second of a session plays.
    plays = spark.createDataFrame(
        [(1, 7, 1, "A"), (1, 7, 1, "B"), (2, 7, 1, "A"), (3, None, 2, "none")], "second int, user_id int, session_id long, song string",
    ).select(F.timestamp_seconds("second").cast("timestamp_ntz").alias("start_time"), "user_id", "session_id", "song",
             *(F.lit("x").alias(c) for c in ("level", "location", "user_agent")))
    catalogue = spark.createDataFrame(
        [("A", "s1", "a"), ("A", "s2", "a"), ("A", "s3", None), ("B", "s1", "a"), ("A", "s2", "a")], "title string, song_id string, artist_id string")
    seen = []
    number = star.sequence_key
    star.sequence_key = lambda df, *a, **k: seen.append(df.count()) or number(df, *a, **k)
    try:
        rows = star.paired_facts(plays, catalogue, 10).collect()
    finally:
        star.sequence_key = number
    assert seen == [3]  # plays, not pairs
    assert sorted((r.start_time.second, r.song_id, r.artist_id or "") for r in rows) == [
        (1, "s1", "a"), (1, "s2", "a"), (1, "s3", ""), (2, "s1", "a"), (2, "s2", "a"), (2, "s3", "")]
    ids = {r.songplay_id for r in rows}
    assert len(ids) == 6 and ids <= set(range(10, 17))


def test_plays_of_a_title_with_many_songs_take_little_space(spark, tmp_path):
    # Made-up plays of one title that stands for 200 songs.
    log = spark.range(300).selectExpr(
        "'NextSong' AS page", "id * 1000 AS ts", "id AS sessionId", "1 AS itemInSession", "'5' AS userId", "'free' AS level",
        "'T' AS song", "'A' AS artist", "1D AS length", "'here' AS location", "'x' AS userAgent", "'F' AS firstName", "'L' AS lastName",
        "'F' AS gender", "'in' AS auth", "'PUT' AS method", "1D AS registration", "200 AS status")
    catalogue = spark.range(200).selectExpr(
        "concat('S', id) AS song_id", "1 AS num_songs", "concat('A', id) AS artist_id", "1D AS artist_latitude", "1D AS artist_longitude",
        "'' AS artist_location", "'A' AS artist_name", "'T' AS title", "1D AS duration", "0 AS year")
    db = "star_compact"
    star.load_star_incremental(spark, log, catalogue, db, str(tmp_path))
    fact = spark.table(f"`{db}`.songplays")
    assert fact.count() == fact.select("songplay_id").distinct().count() == 60_000
    assert sum(p.stat().st_size for p in (tmp_path / "songplays").glob("part-*")) < 60_000 * 3


def test_plays_of_a_title_are_stored_side_by_side(spark, tmp_path):
    # Made-up plays that take turns among 400 titles of 50 songs each.
    plays = spark.range(4000).selectExpr(
        "timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, 0, id) AS start_time", "5 AS user_id", "'free' AS level",
        "concat('T', id % 400) AS song", "id AS session_id", "'here' AS location", "'x' AS user_agent")
    catalogue = spark.range(20_000).selectExpr(
        "md5(string(id)) AS song_id", "md5(string(id + 1)) AS artist_id", "concat('T', id % 400) AS title")
    star.paired_facts(plays, catalogue, 0).write.parquet(str(tmp_path / "pairs"))
    titles = catalogue.select("song_id", "title")
    pairs = spark.read.parquet(str(tmp_path / "pairs")).withColumn("file", F.input_file_name()).withColumn("place", F.monotonically_increasing_id())
    spans = pairs.join(titles, "song_id").groupBy("file", "title").agg((F.max("place") - F.min("place") + 1).alias("span"), F.count("*").alias("n"))
    assert spans.agg(F.sum("n")).first()[0] == 200_000
    assert spans.where("span <> n").count() == 0
