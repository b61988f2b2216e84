"""New songs for each listener, from who played what.

A song is likely for a listener if many play it, and likelier if it is one of
the songs that others play most by an artist whom the listener plays often. Both
are shares of plays, so they add up to one score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.keys import sequence_key
from starforge.operators.spread import ROWS_PER_TASK, clustered
from starforge.plans.plays import unique_plays
from starforge.sources.tables import read_table

# What a listener's own taste in artists counts beside what everybody plays.
TASTE = 0.1
DAY_MS = 86_400_000


def named_plays(log: DataFrame) -> DataFrame:
    """Plays that name a listener, a song and an artist, each counted once."""
    rows = log.where("userId != '' AND song IS NOT NULL AND artist IS NOT NULL")
    return unique_plays(rows, ["userId", "song", "artist", "ts"]).withColumnRenamed("userId", "user_id")


def first_open(taken: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` smallest places that each group leaves free.

    ``taken`` has, per group (``by``), the places that are taken, counted from 1,
    and in ``n`` how many there are in all. Only the gaps between taken places
    are spelled out, so a group that took nearly all of them costs no more than
    another.
    """
    in_order = Window.partitionBy(*by).orderBy("place")
    gaps = taken.select(*by, F.lag("place", 1, 0).over(in_order).alias("after"), F.col("place").alias("end"),
                        (F.lag("place", 1, 0).over(in_order) - F.row_number().over(in_order) + 1).alias("earlier"))
    last = taken.groupBy(*by).agg(F.max("place").alias("after"), (F.max("n") + 1).alias("end"),
                                  (F.max("place") - F.count(F.lit(1))).alias("earlier"))
    gaps = gaps.unionByName(last).where((F.col("earlier") < k) & (F.col("end") - F.col("after") > 1))
    upto = F.least(F.col("end") - 1, F.col("after") + k - F.col("earlier"))
    return gaps.select(*by, F.explode(F.sequence(F.col("after") + 1, upto)).alias("place"))


def recommend_songs(plays: DataFrame, k: int = 10, taste: float = TASTE, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Up to ``k`` songs for each listener of ``plays`` that they have not played.

    Takes ``user_id``, ``song`` and ``artist`` per play; a song is known by its
    title and artist. Returns ``user_id``, ``rank`` from 1, ``song``, ``artist`` and
    ``score``. Fewer than ``k`` come only where no other song is left. The number
    of tasks follows that of the plays, so that none holds more as they grow.
    """
    song = ["song", "artist"]
    counts = plays.groupBy(*song).agg(F.count(F.lit(1)).alias("plays"))
    total, n = counts.agg(F.sum("plays"), F.count(F.lit(1))).first()
    tasks = -(-(total or 0) // rows_per_task)

    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        few = tasks <= int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        return rows if few else rows.repartition(tasks, *keys)

    songs = sequence_key(counts.withColumn("rarity", -F.col("plays")), ["rarity", *song], start=1, name="place").drop("rarity")
    by_artist = Window.partitionBy("artist")
    songs = songs.withColumns({"n": F.lit(n), "own_n": F.count(F.lit(1)).over(by_artist), "artist_plays": F.sum("plays").over(by_artist),
                               "own_place": F.row_number().over(by_artist.orderBy("place"))})

    played = dealt(plays.select("user_id", *song), *song).distinct().join(songs, song)
    popular = first_open(dealt(played.select("user_id", "place", "n"), "user_id"), ["user_id"], k).join(songs, "place")
    own = played.select("user_id", "artist", F.col("own_place").alias("place"), F.col("own_n").alias("n"))
    own = first_open(dealt(own, "user_id", "artist"), ["user_id", "artist"], k)
    own = dealt(own.withColumnRenamed("place", "own_place"), "artist", "own_place").join(songs, ["artist", "own_place"])
    columns = ["user_id", *song, "plays", "artist_plays"]
    open_songs = dealt(popular.select(*columns).unionByName(own.select(*columns)), "user_id", "artist").distinct()

    liked = dealt(plays.select("user_id", "artist"), "user_id", "artist").groupBy("user_id", "artist").agg(F.count(F.lit(1)).alias("liked"))
    each = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("all"))
    liked = liked.join(each, "user_id").select("user_id", "artist", (F.col("liked") / F.col("all")).alias("liked"))
    score = F.col("plays") / F.lit(total) + taste * F.coalesce("liked", F.lit(0.0)) * F.col("plays") / F.col("artist_plays")
    scored = open_songs.join(liked, ["user_id", "artist"], "left").withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), *song))
    return dealt(scored, "user_id").withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", *song, "score")


def song_recommendations(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Ten new songs for each listener, learned without the last ``days`` days of plays.

    Those can then tell how many of the songs their listeners found by themselves.
    """
    plays = named_plays(clustered(read_table(spark, data_dir, "listen_events"), "sessionId"))
    return recommend_songs(plays.withColumn("end", F.lit(plays.agg(F.max("ts")).first()[0])).where(F.col("ts") < F.col("end") - days * DAY_MS))
