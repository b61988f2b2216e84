"""Recommended songs against a plain version, and against the most played songs."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.plans.recommendations import DAY_MS, first_open, named_plays, recommend_songs, song_recommendations


def recommended_plainly(plays, k, taste):
    songs, artists = Counter((s, a) for _, s, a in plays), Counter(a for _, _, a in plays)
    out = []
    for user in {u for u, _, _ in plays}:
        own = Counter(a for u, _, a in plays if u == user)
        had = {(s, a) for u, s, a in plays if u == user}
        scored = [(-(n / len(plays) + taste * own[a] / own.total() * n / artists[a]), s, a) for (s, a), n in songs.items() if (s, a) not in had]
        out += [(user, rank, s, a) for rank, (_, s, a) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_recommendations_equal_plain_ones(spark):
    rng = random.Random(4)
    plays = [(f"u{rng.randrange(12)}", f"s{int(rng.paretovariate(0.8)) % 40}", f"a{rng.randrange(4)}") for _ in range(900)]
    plays += [("all", *song) for song in {(s, a) for _, s, a in plays}] + [("few", "s1", "a1")]
    got = recommend_songs(spark.createDataFrame(plays, "user_id string, song string, artist string"), k=5, taste=0.25)
    assert sorted(map(tuple, got.drop("score").collect())) == recommended_plainly(plays, 5, 0.25)
    assert got.where("user_id = 'all'").count() == 0


def test_tasks_follow_the_number_of_plays(spark):
    rng = random.Random(5)
    plays = [(f"u{rng.randrange(30)}", f"s{rng.randrange(60)}", f"a{rng.randrange(5)}") for _ in range(1000)]
    got = recommend_songs(spark.createDataFrame(plays, "user_id string, song string, artist string"), k=3, taste=0.25, rows_per_task=40)
    assert got.rdd.getNumPartitions() == 25
    assert sorted(map(tuple, got.drop("score").collect())) == recommended_plainly(plays, 3, 0.25)


def test_open_places(spark):
    taken = {"a": [1, 2, 5], "b": [3], "c": [1, 2, 3, 4, 5, 6, 7], "d": [7]}
    df = spark.createDataFrame([(g, p, 7) for g, places in taken.items() for p in places], "g string, place int, n int")
    got = sorted(map(tuple, first_open(df, ["g"], 3).select("g", "place").collect()))
    assert got == [(g, p) for g, places in taken.items() for p in [x for x in range(1, 8) if x not in places][:3]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listeners_find_recommended_songs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    plays = named_plays(spark.read.parquet(f"{data_dir}/listen_events.parquet")).cache()
    cut = plays.agg(F.max("ts")).first()[0] - 14 * DAY_MS
    old, key = plays.where(F.col("ts") < cut), ["user_id", "song", "artist"]
    new = plays.where(F.col("ts") >= cut).select(*key).distinct()
    told = song_recommendations(spark, data_dir).cache()
    assert told.join(old, key, "left_semi").count() == 0
    assert told.select(*key).distinct().count() == told.count()
    assert told.select("user_id").distinct().count() == old.select("user_id").distinct().count()
    popular = recommend_songs(old, taste=0.0)
    assert 2 * told.join(new, key, "left_semi").count() >= popular.join(new, key, "left_semi").count()
    plays.unpersist()
    told.unpersist()
