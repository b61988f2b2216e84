"""Listening analytics over the activity log.

Each analysis counts a play once per ``(sessionId, itemInSession)`` and works
in UTC. The ``*_SQL`` constants state the same results in plain SQL over the
input tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.conform import duration_key
from starforge.functions.time import millis_to_timestamp, utc_day
from starforge.operators.spread import clustered
from starforge.plans.plays import EVENT_KEY, EVENT_ORDER, plays, unique_events, unique_plays
from starforge.sources.tables import read_table



def _non_empty_user():
    return F.col("userId") != F.lit("")


def _listeners(col: str = "userId"):
    """Distinct non-empty user ids."""
    return F.count_distinct(F.when(F.col(col) != F.lit(""), F.col(col)))


# ---------------------------------------------------------------- top songs

def rank_top_songs(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (song, artist) pairs with the most plays, ranked from 1.

    Ties go to the smaller song, then artist (binary order). The ordered
    ``limit`` runs as a per-partition top-k followed by a merge of ``k`` rows
    per partition, so no task sorts all groups.
    """
    counts = unique_plays(log, ["song", "artist"]).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("song").asc_nulls_first(), F.col("artist").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "song", "artist", "plays",
    )


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most played songs by logged title and artist."""
    return rank_top_songs(read_table(spark, data_dir, "listen_events"), k)


TOP_SONGS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, song, artist
           FROM listen_events WHERE page = 'NextSong'),
c AS (SELECT song, artist, count(*) AS plays FROM p GROUP BY song, artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST) AS INTEGER) AS rank,
       song, artist, plays
FROM c ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST LIMIT 10
"""


# ------------------------------------------------------- plays by artist/hour

def count_plays_by_artist_hour(log: DataFrame) -> DataFrame:
    p = unique_plays(log, ["artist", "ts", "userId"]).withColumn("hour", F.hour(millis_to_timestamp("ts")).cast("int"))
    return p.groupBy("artist", "hour").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )


def plays_by_artist_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts and distinct listeners per artist and UTC hour of day."""
    return count_plays_by_artist_hour(read_table(spark, data_dir, "listen_events"))


PLAYS_BY_ARTIST_HOUR_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, artist, ts, userId
           FROM listen_events WHERE page = 'NextSong')
SELECT artist, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM p GROUP BY 1, 2
"""


# ----------------------------------------------------- plays by weekday/level

def count_plays_by_weekday_level(log: DataFrame) -> DataFrame:
    p = unique_plays(log, ["ts", "level", "length"]).withColumn(
        "weekday", F.weekday(millis_to_timestamp("ts")).cast("int"))
    return p.groupBy("weekday", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("length").cast("double").alias("seconds")
    )


def plays_by_weekday_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listening seconds per weekday (Monday = 0) and level."""
    return count_plays_by_weekday_level(read_table(spark, data_dir, "listen_events"))


PLAYS_BY_WEEKDAY_LEVEL_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts, level, length
           FROM listen_events WHERE page = 'NextSong')
SELECT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday, level,
       count(*) AS plays, sum(length) AS seconds
FROM p GROUP BY 1, 2
"""


# ------------------------------------------------------------ session summary

def summarize_sessions(log: DataFrame) -> DataFrame:
    """One row per session: listener, first and last event, event counts.

    The log is clustered on ``sessionId`` once; de-duplication and the
    session aggregate (including its distinct-song count) reuse that
    partitioning, so the job has a single shuffle.
    """
    cols = ["userId", "ts", "page", "level", "song", "artist"]
    events = unique_events(clustered(log.select(*EVENT_KEY, *cols), "sessionId"), cols)
    is_play = F.col("page") == F.lit("NextSong")
    summary = events.groupBy("sessionId").agg(
        F.min_by(F.when(_non_empty_user(), F.col("userId")),
                 F.when(_non_empty_user(), F.col("itemInSession"))).alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.count_if(is_play & (F.col("level") == F.lit("paid"))).alias("paid_plays"),
        F.count_distinct(F.when(is_play, F.struct("song", "artist"))).alias("songs"),
    )
    return summary.select(
        F.col("sessionId").cast("long").alias("session_id"),
        "user_id",
        millis_to_timestamp("first_ts").alias("started"),
        millis_to_timestamp("last_ts").alias("ended"),
        "events",
        "plays",
        F.col("songs").cast("long").alias("songs"),
        "paid_plays",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per listening session."""
    return summarize_sessions(read_table(spark, data_dir, "listen_events"))


SESSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_events)
SELECT CAST(sessionId AS BIGINT) AS session_id,
       arg_min(CASE WHEN userId <> '' THEN userId END,
               CASE WHEN userId <> '' THEN itemInSession END) AS user_id,
       make_timestamp(min(ts) * 1000) AS started,
       make_timestamp(max(ts) * 1000) AS ended,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END) AS songs,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM e GROUP BY sessionId
"""


# ---------------------------------------------------- daily active listeners

def count_daily_active_listeners(log: DataFrame) -> DataFrame:
    p = unique_plays(log, ["ts", "userId", "level"]).withColumn("day", utc_day("ts"))
    return p.groupBy("day").agg(
        _listeners().alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("level") == F.lit("paid"), F.col("userId"))).alias("paid_listeners"),
    )


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, plays and paying listeners per UTC day of play."""
    return count_daily_active_listeners(read_table(spark, data_dir, "listen_events"))


DAILY_ACTIVE_LISTENERS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts, userId, level
           FROM listen_events WHERE page = 'NextSong')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) AS plays,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_listeners
FROM p GROUP BY 1
"""


# ------------------------------------------------ catalogue match rate per day

def catalogue_keys(catalogue: DataFrame, scale: int = 5) -> DataFrame:
    """Distinct (title, artist_name, duration rounded to ``scale``) of the catalogue."""
    return catalogue.select(
        F.col("title").alias("__title"),
        F.col("artist_name").alias("__artist"),
        duration_key("duration", scale).alias("__dur"),
    ).dropDuplicates()


def daily_match_rate(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Share of plays per UTC day whose title, artist and duration are catalogued.

    Plays are reduced to counts per (day, song, artist, rounded length) before
    the join, so the join shuffles one row per distinct play shape rather
    than one per play.
    """
    shapes = (
        unique_plays(log, ["ts", "song", "artist", "length"])
        .select(utc_day("ts").alias("day"), "song", "artist", duration_key("length").alias("dur"))
        .groupBy("day", "song", "artist", "dur")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = catalogue_keys(catalogue)
    joined = shapes.join(
        keys,
        (shapes.song == keys.__title) & (shapes.artist == keys.__artist) & (shapes.dur == keys.__dur),
        "left",
    )
    out = joined.groupBy("day").agg(
        F.sum("n").cast("long").alias("plays"),
        F.sum(F.when(F.col("__title").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("matched"),
    )
    return out.withColumn("rate", (F.col("matched") / F.col("plays")).cast("double"))


def catalogue_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of plays that resolve to a catalogue song."""
    return daily_match_rate(
        read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalogue")
    )


CATALOGUE_MATCH_RATE_DAILY_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts, song, artist, length
           FROM listen_events WHERE page = 'NextSong'),
k AS (SELECT DISTINCT title, artist_name, CAST(duration AS DECIMAL(15,5)) AS d FROM song_catalogue),
m AS (SELECT p.*, EXISTS (SELECT 1 FROM k WHERE k.title = p.song AND k.artist_name = p.artist
                          AND k.d = CAST(p.length AS DECIMAL(15,5))) AS hit FROM p)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE hit) AS matched,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS rate
FROM m GROUP BY 1
"""


# ------------------------------------------------------------- level changes

def count_level_changes(log: DataFrame) -> DataFrame:
    """First and last level and free/paid transitions per listener.

    A very active listener can hold a large share of all rows, so the ordered
    scan is split by UTC day: transitions inside each (listener, day) come
    from a window over that slice, and transitions between consecutive days
    come from a second window over one summary row per (listener, day).
    """
    day = F.floor(F.col("ts") / F.lit(86_400_000)).alias("__day")
    sliced = log.where(_non_empty_user()).select("userId", "level", *EVENT_ORDER, day)
    # Copies of a row share listener and day, so clustering on (listener, day)
    # serves the de-duplication, the window and the per-slice aggregate.
    events = clustered(sliced, "userId", "__day").distinct()
    order = [F.col(c) for c in EVENT_ORDER]
    prev = F.lag("level").over(Window.partitionBy("userId", "__day").orderBy(*order))
    flagged = events.withColumn("__prev", prev)
    pos = F.struct(*order)
    chunks = flagged.groupBy("userId", "__day").agg(
        F.min_by("level", pos).alias("__first"),
        F.max_by("level", pos).alias("__last"),
        F.count_if((F.col("__prev") == "free") & (F.col("level") == "paid")).alias("__up"),
        F.count_if((F.col("__prev") == "paid") & (F.col("level") == "free")).alias("__down"),
    )
    before = F.lag("__last").over(Window.partitionBy("userId").orderBy("__day"))
    chunks = chunks.withColumn("__before", before)
    return chunks.groupBy("userId").agg(
        F.min_by("__first", "__day").alias("first_level"),
        F.max_by("__last", "__day").alias("last_level"),
        (F.sum("__up") + F.count_if((F.col("__before") == "free") & (F.col("__first") == "paid")))
        .cast("long").alias("upgrades"),
        (F.sum("__down") + F.count_if((F.col("__before") == "paid") & (F.col("__first") == "free")))
        .cast("long").alias("downgrades"),
    ).withColumnRenamed("userId", "user_id")


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: first and last subscription level and how often it changed."""
    return count_level_changes(read_table(spark, data_dir, "listen_events"))


LEVEL_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) userId, level, ts, sessionId, itemInSession
           FROM listen_events WHERE userId <> ''),
o AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS prev,
             row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn,
             row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn_desc
      FROM e)
SELECT userId AS user_id,
       max(CASE WHEN rn = 1 THEN level END) AS first_level,
       max(CASE WHEN rn_desc = 1 THEN level END) AS last_level,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM o GROUP BY userId
"""


# ------------------------------------------------------- approximate reports

def estimate_listeners_per_song(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners (HyperLogLog++) and exact plays per song.

    The sketch is merged map-side, so the shuffle carries one sketch per
    (song, artist) and task instead of the user ids.
    """
    p = unique_plays(log.where(_non_empty_user()), ["song", "artist", "userId"])
    return p.groupBy("song", "artist").agg(
        F.approx_count_distinct("userId", rsd).cast("long").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate listener counts per (song, artist)."""
    return estimate_listeners_per_song(read_table(spark, data_dir, "listen_events"))


def estimate_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of play length per level.

    ``percentile_approx`` keeps a mergeable quantile sketch whose rank error
    is about ``1/accuracy``, well inside one percent.
    """
    p = unique_plays(log, ["level", "length"]).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    return p.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("__q")).select(
        "level", "plays",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p95"),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate play-length quantiles per subscription level."""
    return estimate_length_quantiles(read_table(spark, data_dir, "listen_events"))


# ------------------------------------------------------- artist daily plays

def count_artist_daily_plays(log: DataFrame) -> DataFrame:
    """Plays, distinct listeners and listening seconds per artist and UTC day."""
    p = unique_plays(log, ["artist", "ts", "userId", "length"]).withColumn("day", utc_day("ts"))
    return p.groupBy("day", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        _listeners().alias("listeners"),
        F.sum("length").cast("double").alias("seconds"),
    )


def artist_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays, listeners and seconds per artist, for artist trend reports."""
    return count_artist_daily_plays(read_table(spark, data_dir, "listen_events"))


ARTIST_DAILY_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, artist, ts, userId, length
           FROM listen_events WHERE page = 'NextSong')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, artist, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners, sum(length) AS seconds
FROM p GROUP BY 1, 2
"""


# ------------------------------------------------- session length buckets

def bucket_session_lengths(log: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Sessions per subscription level and duration bucket, with their plays.

    A session's duration runs from its first to its last event; its level is
    that of its first event. Buckets are ``bucket_minutes`` wide and named by
    their lower bound in minutes.
    """
    cols = ["ts", "page", "level"]
    events = unique_events(clustered(log.select(*EVENT_KEY, *cols), "sessionId"), cols)
    per_session = events.groupBy("sessionId").agg(
        F.min_by("level", "itemInSession").alias("level"),
        ((F.max("ts") - F.min("ts")) / F.lit(60_000)).alias("__minutes"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("__plays"),
    )
    bucket = (F.floor(F.col("__minutes") / F.lit(bucket_minutes)) * F.lit(bucket_minutes)).cast("int")
    return per_session.groupBy("level", bucket.alias("bucket_start_minutes")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("__plays").cast("long").alias("plays")
    )


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by level and 15-minute duration bucket, to compare engagement."""
    return bucket_session_lengths(read_table(spark, data_dir, "listen_events"))


SESSION_LENGTH_DISTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_events),
s AS (SELECT sessionId, arg_min(level, itemInSession) AS level, (max(ts) - min(ts)) / 60000.0 AS minutes,
             count(*) FILTER (WHERE page = 'NextSong') AS plays FROM e GROUP BY sessionId)
SELECT level, CAST(floor(minutes / 15) * 15 AS INTEGER) AS bucket_start_minutes, count(*) AS sessions,
       CAST(sum(plays) AS BIGINT) AS plays
FROM s GROUP BY 1, 2
"""


# ------------------------------------------------------ weekly retention

def weekly_retention(log: DataFrame) -> DataFrame:
    """Per UTC week (Monday start): listeners with a play, and how many of
    them play again in the following week.

    Plays are reduced to distinct (listener, week) pairs first; the join of
    each week with the next is then on pairs, not plays.
    """
    week = F.to_date(F.date_trunc("week", millis_to_timestamp("ts")))
    pairs = plays(log).where(_non_empty_user()).select("userId", week.alias("week_start")).distinct()
    following = pairs.select(F.col("userId").alias("__user"), F.date_sub("week_start", 7).alias("__week"))
    flagged = pairs.join(following, (pairs.userId == following.__user) & (pairs.week_start == following.__week), "left")
    out = flagged.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("__user").isNotNull()).alias("returning"),
    )
    return out.withColumn("retention", (F.col("returning") / F.col("listeners")).cast("double"))


def listener_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's listeners who play again the next week."""
    return weekly_retention(read_table(spark, data_dir, "listen_events"))


LISTENER_RETENTION_WEEKLY_SQL = """
WITH p AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start
           FROM listen_events WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT p.week_start, EXISTS (SELECT 1 FROM p q WHERE q.userId = p.userId
                                   AND q.week_start = p.week_start + INTERVAL 7 DAY) AS back FROM p)
SELECT week_start, count(*) AS listeners, count(*) FILTER (WHERE back) AS returning,
       CAST(count(*) FILTER (WHERE back) AS DOUBLE) / count(*) AS retention
FROM f GROUP BY week_start
"""
