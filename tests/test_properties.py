"""Properties of the merge operators on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators import loading
from starforge.operators.matching import match_single

SCHEMA = "user_id int, level string, ts long"

rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["free", "paid", None]), st.integers(0, 50)),
    max_size=12,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _unique_ts(batch):
    # Give every row its own time so the latest row per key is well defined.
    return [(u, lvl, i * 100 + t) for i, (u, lvl, t) in enumerate(batch)]


@SETTINGS
@given(target=rows, batch=rows)
def test_upsert_is_idempotent(spark, target, batch):
    t = spark.createDataFrame(_unique_ts(target), SCHEMA).dropDuplicates(["user_id"])
    b = spark.createDataFrame(_unique_ts(batch), SCHEMA)
    once = loading.upsert(t, b, ["user_id"], ["ts"])
    twice = loading.upsert(once, b, ["user_id"], ["ts"])
    assert sorted(once.collect()) == sorted(twice.collect())


@SETTINGS
@given(first=rows, second=rows)
def test_ordered_upserts_equal_one_upsert(spark, first, second):
    both = _unique_ts(first + second)
    a, b = both[: len(first)], both[len(first):]
    empty = spark.createDataFrame([], SCHEMA)
    stepwise = loading.upsert_ordered(
        loading.upsert_ordered(empty, spark.createDataFrame(a, SCHEMA), ["user_id"], "ts"),
        spark.createDataFrame(b, SCHEMA), ["user_id"], "ts")
    reversed_order = loading.upsert_ordered(
        loading.upsert_ordered(empty, spark.createDataFrame(b, SCHEMA), ["user_id"], "ts"),
        spark.createDataFrame(a, SCHEMA), ["user_id"], "ts")
    at_once = loading.upsert_ordered(empty, spark.createDataFrame(both, SCHEMA), ["user_id"], "ts")
    assert sorted(stepwise.collect()) == sorted(at_once.collect()) == sorted(reversed_order.collect())


@SETTINGS
@given(target=rows, batch=rows)
def test_insert_if_new_is_idempotent(spark, target, batch):
    t = spark.createDataFrame(_unique_ts(target), SCHEMA).dropDuplicates(["user_id"])
    b = spark.createDataFrame(_unique_ts(batch), SCHEMA)
    once = loading.insert_if_new(t, b, ["user_id"], ["ts"])
    assert sorted(loading.insert_if_new(once, b, ["user_id"], ["ts"]).collect()) == sorted(once.collect())


@SETTINGS
@given(plays=st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from([200.0, 200.00001, None])),
                      max_size=10),
       partitions=st.integers(1, 5))
def test_single_match_keeps_every_play(spark, plays, partitions):
    p = spark.createDataFrame(
        [(s, "X", length, 1, i) for i, (s, length) in enumerate(plays)],
        "song string, artist string, length double, sessionId long, itemInSession int",
    ).repartition(partitions)
    cat = spark.createDataFrame(
        [("S2", "AR2", "A", "X", 200.0), ("S1", "AR1", "A", "X", 200.0), ("S3", "AR3", "B", "X", 200.00001)],
        "song_id string, artist_id string, title string, artist_name string, duration double",
    )
    out = match_single(p, cat).collect()
    assert len(out) == len(plays)
    for r in out:
        if r.song == "A" and r.length == 200.0:
            assert r.song_id == "S1"
