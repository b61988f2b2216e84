"""Star-schema dimensions and the typed plays they are built from.

Each builder takes DataFrames and returns one dimension. Variants that differ
only in a load policy (distinct tuples against one row per key, seconds
against milliseconds, Monday-first against Sunday-first weekdays) are separate
builders so that each policy is explicit at its call site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.conform import to_decimal, to_int
from starforge.functions.keys import sequence_key, songplay_hash
from starforge.functions.time import calendar_parts, millis_to_second, millis_to_timestamp
from starforge.operators.dedup import distinct_rows, first_per_key, latest_per_key, one_per_key
from starforge.operators.matching import (
    match_single,
    match_three_keys_left,
    match_title,
    match_title_artist,
)
from starforge.plans.plays import EVENT_ORDER, listener_plays, plays, typed_plays
from starforge.session import work_path
from starforge.sources.datasets import quoted, replace_dataset
from starforge.sources.parquet import new_version, read_back, write_version
from starforge.sources.tables import read_table

# ------------------------------------------------------------------- users

def users_latest_rows(log: DataFrame) -> DataFrame:
    """One row per listener: the attributes of their latest play, taken whole."""
    p = listener_plays(log).select(
        to_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", *EVENT_ORDER,
    )
    latest = latest_per_key(p, ["user_id"], EVENT_ORDER)
    return latest.select("user_id", "first_name", "last_name", "gender", "level")


def users_distinct_rows(log: DataFrame) -> DataFrame:
    """Distinct (user_id, names, gender, level) tuples of plays."""
    return distinct_rows(
        plays(log).select(
            to_int("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender", "level",
        )
    )


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension holding each listener's most recent state."""
    return users_latest_rows(read_table(spark, data_dir, "listen_events"))


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension as distinct tuples of plays (one row per level held)."""
    return users_distinct_rows(read_table(spark, data_dir, "listen_events"))


USERS_LATEST_SQL = """
SELECT CAST(userId AS INTEGER) AS user_id,
       arg_max_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_max_null(lastName, (ts, sessionId, itemInSession)) AS last_name,
       arg_max_null(gender, (ts, sessionId, itemInSession)) AS gender,
       arg_max_null(level, (ts, sessionId, itemInSession)) AS level
FROM listen_events WHERE page = 'NextSong' AND userId <> ''
GROUP BY 1
"""

USERS_DISTINCT_SQL = """
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""


# --------------------------------------------------------- songs and artists

def songs_distinct_rows(catalogue: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) tuples, warehouse types."""
    return distinct_rows(
        catalogue.select(
            "song_id", "title", "artist_id",
            to_int("year").alias("year"),
            to_decimal("duration", 15, 5).alias("duration"),
        )
    )


def songs_one_per_id_rows(catalogue: DataFrame) -> DataFrame:
    """One row per song_id with the artist name, for the partitioned Parquet star."""
    return one_per_key(
        catalogue.select(
            "song_id", "title", "artist_id", "artist_name",
            to_int("year").alias("year"),
            F.col("duration").cast("double").alias("duration"),
        ),
        ["song_id"],
    )


def artists_distinct_rows(catalogue: DataFrame) -> DataFrame:
    """Distinct artist tuples; an artist with differing details repeats."""
    return distinct_rows(
        catalogue.select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            to_decimal("artist_latitude", 12, 6).alias("latitude"),
            to_decimal("artist_longitude", 12, 6).alias("longitude"),
        )
    )


def artists_one_per_id_rows(catalogue: DataFrame) -> DataFrame:
    """One row per artist_id, all details taken from the same catalogue row.

    The row of the artist's smallest song_id is chosen, so reruns agree.
    """
    rows = catalogue.select(
        "artist_id", "song_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("double").alias("latitude"),
        F.col("artist_longitude").cast("double").alias("longitude"),
    )
    return first_per_key(rows, ["artist_id"], ["song_id"]).select(
        "artist_id", "name", "location", "latitude", "longitude"
    )


def songs_dim_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension as distinct catalogue tuples."""
    return songs_distinct_rows(read_table(spark, data_dir, "song_catalogue"))


def songs_dim_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension with one row per song id."""
    return songs_one_per_id_rows(read_table(spark, data_dir, "song_catalogue"))


def artists_dim_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension as distinct catalogue tuples."""
    return artists_distinct_rows(read_table(spark, data_dir, "song_catalogue"))


def artists_dim_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension with exactly one row per artist id."""
    return artists_one_per_id_rows(read_table(spark, data_dir, "song_catalogue"))


SONGS_DIM_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(duration AS DECIMAL(15,5)) AS duration
FROM song_catalogue
"""

SONGS_DIM_ONE_PER_ID_SQL = """
SELECT DISTINCT song_id, title, artist_id, artist_name, CAST(year AS INTEGER) AS year,
       CAST(duration AS DOUBLE) AS duration
FROM song_catalogue
"""

ARTISTS_DIM_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(12,6)) AS latitude,
       CAST(artist_longitude AS DECIMAL(12,6)) AS longitude
FROM song_catalogue
"""


# -------------------------------------------------------------------- time

def time_rows(instants: DataFrame, week_starts: str, distinct: bool = True) -> DataFrame:
    """Calendar rows for a column ``start_time`` of timestamps."""
    base = instants.select("start_time")
    if distinct:
        base = base.distinct()
    return base.select("start_time", *calendar_parts("start_time", week_starts))


def time_millis_rows(log: DataFrame) -> DataFrame:
    """Distinct play instants with milliseconds, Monday-first weekdays."""
    return time_rows(plays(log).select(millis_to_timestamp("ts").alias("start_time")), "monday")


def time_seconds_rows(log: DataFrame) -> DataFrame:
    """Distinct play instants truncated to the second, Monday-first weekdays."""
    return time_rows(plays(log).select(millis_to_second("ts").alias("start_time")), "monday")


def time_all_events_rows(log: DataFrame) -> DataFrame:
    """Distinct whole seconds of every logged event, Sunday-first weekdays."""
    return time_rows(log.select(millis_to_second("ts").alias("start_time")), "sunday")


TIME_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])


def time_dim_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of play instants with millisecond precision."""
    return time_millis_rows(read_table(spark, data_dir, "listen_events"))


def time_dim_seconds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     name: str | None = None) -> DataFrame:
    """Calendar dimension of play seconds, written partitioned by year and month.

    With ``name``, the result is the dataset of that name, and a rerun replaces
    it. Without, each run writes a new version below ``out_dir`` (a fresh folder
    under the shared checkpoint folder when not given). Returns the rows read back.
    """
    rows, root = time_seconds_rows(read_table(spark, data_dir, "listen_events")), out_dir or work_path(spark, "time")
    if name:
        replace_dataset(spark, name, rows, root, ["year", "month"])
        return spark.table(quoted(name)).select(*TIME_SCHEMA.fieldNames())
    path = write_version(rows, root, ["year", "month"])
    return read_back(spark, path, TIME_SCHEMA)


def time_dim_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse calendar dimension over every logged event."""
    return time_all_events_rows(read_table(spark, data_dir, "listen_events"))


_TIME_PARTS_SQL = """
CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
CAST(year(t) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday
"""

TIME_DIM_MILLIS_SQL = f"""
WITH s AS (SELECT DISTINCT make_timestamp(ts * 1000) AS t FROM listen_events WHERE page = 'NextSong')
SELECT t AS start_time, {_TIME_PARTS_SQL.format(weekday='isodow(t) - 1')} FROM s
"""

TIME_DIM_SECONDS_SQL = f"""
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t FROM listen_events
           WHERE page = 'NextSong')
SELECT t AS start_time, {_TIME_PARTS_SQL.format(weekday='isodow(t) - 1')} FROM s
"""

TIME_DIM_ALL_EVENTS_SQL = f"""
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t FROM listen_events)
SELECT t AS start_time, {_TIME_PARTS_SQL.format(weekday='dayofweek(t)')} FROM s
"""


# --------------------------------------------------------- staged catalogue

def stage_catalogue(catalogue: DataFrame) -> DataFrame:
    """The catalogue typed as the warehouse declares it, every row kept."""
    return catalogue.select(
        to_int("num_songs").alias("num_songs"),
        "artist_id",
        to_decimal("artist_latitude", 12, 5).alias("artist_latitude"),
        to_decimal("artist_longitude", 12, 5).alias("artist_longitude"),
        "artist_location", "artist_name", "song_id", "title",
        to_decimal("duration", 15, 5).alias("duration"),
        to_int("year").alias("year"),
    )


def catalogue_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song catalogue staged with warehouse types."""
    return stage_catalogue(read_table(spark, data_dir, "song_catalogue"))


CATALOGUE_STAGED_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       CAST(artist_latitude AS DECIMAL(12,5)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(12,5)) AS artist_longitude,
       artist_location, artist_name, song_id, title,
       CAST(duration AS DECIMAL(15,5)) AS duration, CAST(year AS INTEGER) AS year
FROM song_catalogue
"""


# ------------------------------------------------------------ typed plays

def plays_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with typed ids and epoch times."""
    return typed_plays(read_table(spark, data_dir, "listen_events"))


PLAYS_TYPED_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, CAST(sessionId AS BIGINT) AS session_id,
       CAST(itemInSession AS INTEGER) AS item_in_session,
       make_timestamp(ts * 1000) AS start_time_ms,
       make_timestamp((ts // 1000) * 1000000) AS start_time,
       song, artist, length, level
FROM listen_events WHERE page = 'NextSong'
"""


# ------------------------------------------------------------ song matching

def _play_keys(log: DataFrame) -> DataFrame:
    return plays(log).select(
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        "song", "artist", "length",
    )


_MATCH_OUT = ["session_id", "item_in_session", "song_id", "artist_id"]


def song_match_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play with at most one catalogue song (smallest id on three keys)."""
    log = read_table(spark, data_dir, "listen_events")
    cat = read_table(spark, data_dir, "song_catalogue")
    return match_single(_play_keys(log), cat).select(*_MATCH_OUT)


def song_match_three_keys_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays left-joined to every catalogue row on title, artist and duration."""
    log = read_table(spark, data_dir, "listen_events")
    cat = read_table(spark, data_dir, "song_catalogue")
    return match_three_keys_left(_play_keys(log), cat).select(*_MATCH_OUT)


def song_match_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays paired with catalogue rows on title alone."""
    log = read_table(spark, data_dir, "listen_events")
    cat = read_table(spark, data_dir, "song_catalogue")
    return match_title(_play_keys(log), cat).select(*_MATCH_OUT)


def song_match_title_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays inner-joined to one-row-per-id songs on title and artist."""
    log = read_table(spark, data_dir, "listen_events")
    songs = songs_one_per_id_rows(read_table(spark, data_dir, "song_catalogue"))
    return match_title_artist(_play_keys(log), songs).select(*_MATCH_OUT)


_PLAYS_CTE = """p AS (SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
       song, artist, length FROM listen_events WHERE page = 'NextSong')"""

SONG_MATCH_SINGLE_SQL = f"""
WITH {_PLAYS_CTE},
k AS (SELECT title, artist_name, CAST(duration AS DECIMAL(15,5)) AS d,
             min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
      FROM song_catalogue GROUP BY 1, 2, 3)
SELECT p.session_id, p.item_in_session, k.song_id, k.artist_id
FROM p LEFT JOIN k ON k.title = p.song AND k.artist_name = p.artist
                  AND k.d = CAST(p.length AS DECIMAL(15,5))
"""

SONG_MATCH_THREE_KEYS_LEFT_SQL = f"""
WITH {_PLAYS_CTE}
SELECT p.session_id, p.item_in_session, c.song_id, c.artist_id
FROM p LEFT JOIN song_catalogue c ON c.title = p.song AND c.artist_name = p.artist
     AND CAST(c.duration AS DECIMAL(15,5)) = CAST(p.length AS DECIMAL(15,5))
"""

SONG_MATCH_TITLE_SQL = f"""
WITH {_PLAYS_CTE}
SELECT p.session_id, p.item_in_session, c.song_id, c.artist_id
FROM p JOIN song_catalogue c ON c.title = p.song
"""

SONG_MATCH_TITLE_ARTIST_SQL = f"""
WITH {_PLAYS_CTE},
s AS (SELECT DISTINCT ON (song_id) song_id, artist_id, title, artist_name FROM song_catalogue)
SELECT p.session_id, p.item_in_session, s.song_id, s.artist_id
FROM p JOIN s ON s.title = p.song AND s.artist_name = p.artist
"""


# ------------------------------------------------------------------- keys

def songplay_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed play key from session id and second-truncated start time."""
    p = plays(read_table(spark, data_dir, "listen_events")).select(
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        millis_to_second("ts").alias("start_time"),
    )
    return p.withColumn("songplay_id", songplay_hash("session_id", "start_time"))


SONGPLAY_HASH_KEY_SQL = """
WITH p AS (SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
                  make_timestamp((ts // 1000) * 1000000) AS start_time
           FROM listen_events WHERE page = 'NextSong')
SELECT *, CASE WHEN session_id IS NULL OR start_time IS NULL THEN NULL
          ELSE md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) END AS songplay_id
FROM p
"""


def songplay_sequence_key(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Dense fact keys ``start, start+1, ...`` in event order."""
    p = plays(read_table(spark, data_dir, "listen_events")).select("ts", "sessionId", "itemInSession")
    keyed = sequence_key(p, EVENT_ORDER, start=start)
    return keyed.select(
        "songplay_id",
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        "ts",
    )


SONGPLAY_SEQUENCE_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS BIGINT) AS songplay_id,
       CAST(sessionId AS BIGINT) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session, ts
FROM listen_events WHERE page = 'NextSong'
"""


# ------------------------------------------------------- stored song layouts

SONGS_PARTITIONED_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("duration", T.DoubleType()),
])


def songs_partitioned_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                name: str | None = None) -> DataFrame:
    """Songs written partitioned by year and artist, read back with their schema.

    ``name`` and ``out_dir`` are as for :func:`time_dim_seconds`. The schema
    keeps partition values as written: artist ids stay text, year stays an int.
    """
    rows, root = songs_one_per_id_rows(read_table(spark, data_dir, "song_catalogue")), out_dir or work_path(spark, "songs")
    if name:
        replace_dataset(spark, name, rows, root, ["year", "artist_id"], fine=True)
        return spark.table(quoted(name)).select(*SONGS_PARTITIONED_SCHEMA.fieldNames())
    path = write_version(rows, root, ["year", "artist_id"], fine=True)
    return read_back(spark, path, SONGS_PARTITIONED_SCHEMA)


def store_distributed(df: DataFrame, table: str, path: str, dist_key: str, sort_key: str,
                      buckets: int | None = None) -> DataFrame:
    """Save ``df`` as a table bucketed on ``dist_key`` and sorted on ``sort_key``.

    Bucketing co-locates all rows of one key in one bucket file per task, so
    a later join or aggregate on the key reads the buckets without a shuffle.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.repartition(n, dist_key).write.mode("errorifexists").bucketBy(n, dist_key).sortBy(sort_key)
       .option("path", path).saveAsTable(table))
    return spark.table(table)


def songs_distributed_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct songs stored co-located by artist and sorted by title, read back."""
    path = new_version(out_dir or work_path(spark, "songs_bucketed"))
    name = f"songs_by_artist_{path.rsplit('-', 1)[-1]}"
    rows = songs_distinct_rows(read_table(spark, data_dir, "song_catalogue"))
    return store_distributed(rows, name, path, "artist_id", "title").select(
        "song_id", "title", "artist_id", "year", "duration")


SONGS_PARTITIONED_ROUNDTRIP_SQL = SONGS_DIM_ONE_PER_ID_SQL
SONGS_DISTRIBUTED_LAYOUT_SQL = SONGS_DIM_DISTINCT_SQL
