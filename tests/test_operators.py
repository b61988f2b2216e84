import pytest
from pyspark.sql import functions as F

from starforge.operators import loading, quality
from starforge.operators.dedup import distinct_rows, first_per_key, latest_per_key, rank_latest
from starforge.operators.matching import match_single, match_three_keys_left, match_title, match_title_artist

USERS = "user_id int, first_name string, last_name string, gender string, level string"


def test_latest_per_key_takes_whole_row(spark):
    df = spark.createDataFrame(
        [(1, "A", "free", 10), (1, None, "paid", 20), (2, "B", "free", 5)],
        "k int, name string, level string, ts long",
    )
    got = {r.k: (r.name, r.level) for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    assert got == {1: (None, "paid"), 2: ("B", "free")}
    assert {r.k: r.name for r in first_per_key(df, ["k"], ["ts"]).collect()} == {1: "A", 2: "B"}
    assert {r.k: r.level for r in rank_latest(df, ["k"], ["ts"]).collect()} == {1: "paid", 2: "free"}


def test_user_level_change(spark):
    # Made-up listener who upgrades from free to paid.
    df = spark.createDataFrame([(1, "A", "B", "F", "free", 1), (1, "A", "B", "F", "paid", 2)], USERS + ", ts long")
    assert latest_per_key(df, ["user_id"], ["ts"]).count() == 1
    assert distinct_rows(df.drop("ts")).count() == 2


def test_upsert_replaces_all_columns_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "A", "B", "F", "free"), (2, "C", "D", "M", "free")], USERS)
    batch = spark.createDataFrame(
        [(1, "A", None, "F", "paid", 5), (1, "A", "B", "F", "free", 3), (3, "E", "F", None, "free", 1)],
        USERS + ", ts long",
    )
    once = loading.upsert(target, batch, ["user_id"], ["ts"])
    twice = loading.upsert(once, batch, ["user_id"], ["ts"])
    got = {r.user_id: (r.last_name, r.level) for r in once.collect()}
    assert got == {1: (None, "paid"), 2: ("D", "free"), 3: ("F", "free")}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_ordered_never_undoes_newer_state(spark):
    cols = "user_id int, level string, event_order long"
    target = spark.createDataFrame([(1, "paid", 10)], cols)
    late = spark.createDataFrame([(1, "free", 5)], cols)
    assert loading.upsert_ordered(target, late, ["user_id"], "event_order").first().level == "paid"


def test_insert_if_new_keeps_existing(spark):
    target = spark.createDataFrame([("S1", "OLD")], "song_id string, title string")
    batch = spark.createDataFrame([("S1", "new"), ("S2", "two"), ("S2", "two")], "song_id string, title string")
    once = loading.insert_if_new(target, batch, ["song_id"])
    assert sorted(tuple(r) for r in once.collect()) == [("S1", "OLD"), ("S2", "two")]
    assert loading.insert_if_new(once, batch, ["song_id"]).count() == 2


def test_not_in_null_rules(spark):
    schema = "artist_id string, name string"
    batch = spark.createDataFrame([("A1", "x"), (None, "y"), ("A2", "z")], schema)
    empty = spark.createDataFrame([], schema)
    with_null = spark.createDataFrame([(None, "n")], schema)
    normal = spark.createDataFrame([("A1", "old")], schema)
    assert loading.not_in_rows(empty, batch, "artist_id").count() == 3
    assert loading.not_in_rows(with_null, batch, "artist_id").count() == 0
    assert [r.artist_id for r in loading.not_in_rows(normal, batch, "artist_id").collect()] == ["A2"]


def test_session_skip_drops_later_plays_of_loaded_sessions(spark):
    schema = "user_id int, session_id long, item int"
    fact = spark.createDataFrame([(1, 10, 0)], schema)
    batch = spark.createDataFrame([(1, 10, 1), (1, 11, 0), (None, 10, 2)], schema)
    kept = loading.skip_loaded_sessions(fact, batch, ["user_id", "session_id"]).collect()
    assert sorted((r.session_id, r.item) for r in kept) == [(10, 2), (11, 0)]


PLAYS = "song string, artist string, length double, sessionId long, itemInSession int"
CAT = "song_id string, artist_id string, title string, artist_name string, duration double"


def _match_inputs(spark):
    # Made-up plays and catalogue rows covering each matching rule.
    plays = spark.createDataFrame([
        ("Hello", "Adele", 200.1, 1, 0),     # one title, two artists; durations at scale 5
        ("Twin", "Band", 180.0, 1, 1),       # two songs with the same three keys
        ("Missing", "Nobody", 1.0, 1, 2),    # no catalogue match
    ], PLAYS)
    cat = spark.createDataFrame([
        ("S1", "AR1", "Hello", "Adele", 200.1),
        ("S2", "AR2", "Hello", "Other", 200.1),
        ("S4", "AR4", "Twin", "Band", 180.0),
        ("S3", "AR3", "Twin", "Band", 180.0),
    ], CAT)
    return plays, cat


def test_song_match_policies(spark):
    plays, cat = _match_inputs(spark)
    assert match_title(plays, cat).count() == 4
    assert match_title_artist(plays, cat).count() == 3
    left = match_three_keys_left(plays, cat).collect()
    assert len(left) == 4 and sum(r.song_id is None for r in left) == 1
    single = {r.itemInSession: r.song_id for r in match_single(plays, cat).collect()}
    assert single == {0: "S1", 1: "S3", 2: None}


def test_duration_scale(spark):
    plays = spark.createDataFrame([("T", "A", 200.4, 1, 0)], PLAYS)
    cat = spark.createDataFrame([("S1", "AR1", "T", "A", 200.1)], CAT)
    assert match_three_keys_left(plays, cat, scale=0).first().song_id == "S1"
    assert match_three_keys_left(plays, cat, scale=5).first().song_id is None


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k int, v string")
    pk = quality.primary_key(df, "t", "k").first()
    assert (pk.observed, pk.passed) == (3, False)
    nn = {r.column_name: r.observed for r in quality.not_null(df, "t", ["k", "v"]).collect()}
    assert nn == {"k": 1, "v": 0}
    empty = spark.createDataFrame([], "k int")
    ne = quality.non_empty(empty, "t").first()
    assert (ne.observed, ne.expected, ne.passed) == (0, 1, False)
    parent = spark.createDataFrame([(1,)], "k int")
    fk = quality.foreign_key(df, parent, "t", "k", "k").first()
    assert (fk.observed, fk.passed) == (0, True)
    summary = quality.summarize(quality.primary_key(df, "t", "k")).first()
    with pytest.raises(quality.QualityCheckError):
        quality.enforce(summary)


def test_sql_expectation_empty_result_fails(spark):
    r = quality.sql_expectation(spark, "SELECT 1 WHERE false", 0, "t", "c").first()
    assert r.passed is False
    ok = quality.sql_expectation(spark, "SELECT count(*) FROM range(0)", 0, "t", "c").first()
    assert ok.passed is True


def test_table_counts_keep_order(spark):
    a = spark.range(3)
    b = spark.range(1)
    rows = quality.table_counts([("B title", b), ("A title", a)]).collect()
    assert [(r.title, r.total) for r in rows] == [("B title", 1), ("A title", 3)]


def test_publish_switches_table(spark, tmp_out):
    name = "publish_test_users"
    loading.publish(spark, name, spark.range(2).withColumn("v", F.lit("a")), tmp_out)
    merged = spark.table(name).withColumn("v", F.lit("b"))
    loading.publish(spark, name, merged, tmp_out)
    assert {r.v for r in spark.table(name).collect()} == {"b"}
