"""Keyed listening lookups: one denormalised table per question.

The log is consolidated into one extract of plays that name an artist, and
three tables are built from it, each holding one row per full key (a repeated
key overwrites the earlier row) and stored range-partitioned on its partition
key and sorted on its clustering key, so a point or prefix read touches few
files and row groups:

* ``plays_by_session``      - (session_id | item_in_session): what was played;
* ``plays_by_user_session`` - (user_id, session_id | item_in_session): a
  listener's session in order, with their name;
* ``listeners_by_song``     - (song | user_id): who listened to a title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.conform import to_int
from starforge.operators.dedup import latest_per_key, one_per_key
from starforge.plans.plays import EVENT_ORDER
from starforge.session import work_path
from starforge.sources.parquet import new_version
from starforge.sources.csv import read_csv_by_position, read_quoted_csv, write_quoted_csv
from starforge.sources.tables import read_table
from starforge.specs import CSV_EVENT_SCHEMA

EXTRACT_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()), T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("sessionId", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("userId", T.StringType()),
])
EXTRACT_COLUMNS = EXTRACT_SCHEMA.fieldNames()

PLAYS_BY_SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("item_in_session", T.IntegerType()),
    T.StructField("artist", T.StringType()), T.StructField("song", T.StringType()),
    T.StructField("length", T.FloatType()),
])
PLAYS_BY_USER_SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("session_id", T.LongType()),
    T.StructField("item_in_session", T.IntegerType()), T.StructField("artist", T.StringType()),
    T.StructField("song", T.StringType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])
LISTENERS_BY_SONG_SCHEMA = T.StructType([
    T.StructField("song", T.StringType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
])


def _has_artist(df: DataFrame) -> DataFrame:
    return df.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))


def extract_rows(log: DataFrame) -> DataFrame:
    """Rows that name an artist, repeats kept, as the eleven extract columns."""
    return _has_artist(log).select(*[F.col(c).cast(EXTRACT_SCHEMA[c].dataType) for c in EXTRACT_COLUMNS])


def extract_from_csv_events(events: DataFrame) -> DataFrame:
    """The extract from spreadsheet-layout event rows, columns taken by position."""
    from starforge.operators.projection import EXTRACT_POSITIONS, select_by_position

    picked = select_by_position(events, EXTRACT_POSITIONS, EXTRACT_COLUMNS)
    return _has_artist(picked).select(*[F.col(c).cast(EXTRACT_SCHEMA[c].dataType) for c in EXTRACT_COLUMNS])


# ------------------------------------------------------------ the tables

def plays_by_session_rows(events: DataFrame) -> DataFrame:
    rows = _has_artist(events).select(
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        "artist", "song", F.col("length").cast("float").alias("length"),
    )
    return one_per_key(rows, ["session_id", "item_in_session"])


def plays_by_user_session_rows(events: DataFrame) -> DataFrame:
    rows = _has_artist(events).where(F.col("userId") != F.lit("")).select(
        to_int("userId").alias("user_id"),
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        "artist", "song",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
    )
    return one_per_key(rows, ["user_id", "session_id", "item_in_session"])


def listeners_by_song_rows(events: DataFrame) -> DataFrame:
    """One row per (song, user_id); names from that user's latest row for the song.

    Without event times, the row with the greatest session and item counts as the latest.
    """
    order = [c for c in EVENT_ORDER if c in events.columns]
    rows = _has_artist(events).where(F.col("userId") != F.lit("")).select(
        "song", to_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        *order,
    )
    return latest_per_key(rows, ["song", "user_id"], order).select(
        "song", "user_id", "first_name", "last_name"
    )


def write_keyed(df: DataFrame, path: str, partition_key: list[str], clustering_key: list[str]) -> None:
    """Store a lookup table range-partitioned and sorted on its full key,
    replacing earlier output.

    Files then hold disjoint, ordered key ranges, so Parquet min/max
    statistics skip files and row groups on a partition-key or full-key
    filter. Ranges are cut on the full key, not the partition key alone, so a
    partition-key value holding a large share of rows (a very popular song)
    is spread over several files instead of one task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    key = [*partition_key, *clustering_key]
    df.repartitionByRange(n, *key).sortWithinPartitions(*key).write.mode("errorifexists").parquet(path)


def write_lookups(events: DataFrame, root: str) -> dict[str, str]:
    """Write the three lookup tables below ``root``; return their paths."""
    paths = {n: f"{root}/{n}" for n in ("plays_by_session", "plays_by_user_session", "listeners_by_song")}
    write_keyed(plays_by_session_rows(events), paths["plays_by_session"], ["session_id"], ["item_in_session"])
    write_keyed(plays_by_user_session_rows(events), paths["plays_by_user_session"],
                ["user_id", "session_id"], ["item_in_session"])
    write_keyed(listeners_by_song_rows(events), paths["listeners_by_song"], ["song"], ["user_id"])
    return paths


def build_session_lookups(log: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the CSV extract and the three lookup tables as a new version
    below ``out_dir``; return their paths."""
    root = new_version(out_dir)
    write_quoted_csv(extract_rows(log), f"{root}/play_extract")
    return {"extract": f"{root}/play_extract", **write_lookups(log, root)}


def build_lookups_from_csv(spark: SparkSession, csv_root: str, out_dir: str) -> dict[str, str]:
    """Consolidate daily CSV event files into one extract and load the lookup tables from it.

    Columns are taken by position, whatever the headers say. Writes a new
    version below ``out_dir`` and returns the paths of the extract and the tables.
    """
    root = new_version(out_dir)
    events = read_csv_by_position(spark, csv_root, len(CSV_EVENT_SCHEMA))
    write_quoted_csv(extract_from_csv_events(events), f"{root}/play_extract")
    extract = read_quoted_csv(spark, f"{root}/play_extract", EXTRACT_SCHEMA)
    return {"extract": f"{root}/play_extract", **write_lookups(extract, root)}


def consolidate_extract(spark: SparkSession, log_root: str, out_dir: str) -> DataFrame:
    """Read every daily log file under ``log_root`` and write the fully quoted
    CSV extract of plays that name an artist; return the extract read back."""
    from starforge.sources.files import read_log_files

    log = read_log_files(spark, log_root, with_file=False)
    path = new_version(out_dir)
    write_quoted_csv(extract_rows(log), path)
    return read_quoted_csv(spark, path, EXTRACT_SCHEMA)


def read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def session_lookups_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract and lookup tables from the log; returns the session-and-item table."""
    log = read_table(spark, data_dir, "listen_events")
    paths = build_session_lookups(log, out_dir or work_path(spark, "lookups"))
    return read_lookup(spark, paths["plays_by_session"], PLAYS_BY_SESSION_SCHEMA)


def plays_by_user_session(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The user-and-session lookup table, stored keyed and sorted, read back."""
    path = new_version(out_dir or work_path(spark, "plays_by_user_session"))
    rows = plays_by_user_session_rows(read_table(spark, data_dir, "listen_events"))
    write_keyed(rows, path, ["user_id", "session_id"], ["item_in_session"])
    return read_lookup(spark, path, PLAYS_BY_USER_SESSION_SCHEMA)


def listeners_by_song(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The song-and-listener lookup table, stored keyed and sorted, read back."""
    path = new_version(out_dir or work_path(spark, "listeners_by_song"))
    rows = listeners_by_song_rows(read_table(spark, data_dir, "listen_events"))
    write_keyed(rows, path, ["song"], ["user_id"])
    return read_lookup(spark, path, LISTENERS_BY_SONG_SCHEMA)


# --------------------------------------------------------------- lookups

def session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, title and length of one play: a full-key point read."""
    return table.where(
        (F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item_in_session))
    ).select("artist", "song", "length")


def user_session(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """A listener's session plays in item order: a partition read."""
    return table.where(
        (F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id))
    ).select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


def song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Names of everyone who listened to a title: a key-prefix read."""
    return table.where(F.col("song") == F.lit(song)).select("user_id", "first_name", "last_name")


def default_session_item(log: DataFrame, user: str = "7") -> tuple[int, int] | None:
    """The listener's first session with plays, and its first item naming an artist."""
    s = log.where((F.col("userId") == user) & (F.col("page") == "NextSong")).agg(F.min("sessionId")).first()[0]
    if s is None:
        return None
    i = _has_artist(log.where(F.col("sessionId") == s)).agg(F.min("itemInSession")).first()[0]
    return (int(s), None if i is None else int(i))


def default_user_session(log: DataFrame, user: str = "7") -> int | None:
    """The listener's session with the most rows naming an artist (smaller id on ties)."""
    row = (_has_artist(log.where(F.col("userId") == user)).groupBy("sessionId").count()
           .orderBy(F.desc("count"), F.asc("sessionId")).first())
    return None if row is None else int(row["sessionId"])


def default_song(log: DataFrame) -> str | None:
    """The title with the most rows naming an artist (smallest text on ties)."""
    row = _has_artist(log).groupBy("song").count().orderBy(F.desc("count"), F.asc("song")).first()
    return None if row is None else row["song"]


def lookup_session_item(spark: SparkSession, data_dir: str, session_id: int | None = None,
                        item_in_session: int | None = None) -> DataFrame:
    """Point lookup of one play in the session-and-item table."""
    log = read_table(spark, data_dir, "listen_events")
    if session_id is None or item_in_session is None:
        found = default_session_item(log)
        session_id, item_in_session = found if found else (-1, -1)
    path = new_version(work_path(spark, "plays_by_session"))
    write_keyed(plays_by_session_rows(log), path, ["session_id"], ["item_in_session"])
    table = read_lookup(spark, path, PLAYS_BY_SESSION_SCHEMA)
    return session_item(table, session_id, -1 if item_in_session is None else item_in_session)


def lookup_user_session(spark: SparkSession, data_dir: str, user_id: int = 7,
                        session_id: int | None = None) -> DataFrame:
    """Partition read of one listener's session."""
    log = read_table(spark, data_dir, "listen_events")
    if session_id is None:
        session_id = default_user_session(log, str(user_id))
    return user_session(plays_by_user_session(spark, data_dir), user_id, -1 if session_id is None else session_id)


def lookup_song_listeners(spark: SparkSession, data_dir: str, song: str | None = None) -> DataFrame:
    """Key-prefix read of the listeners of one title."""
    log = read_table(spark, data_dir, "listen_events")
    if song is None:
        song = default_song(log)
    return song_listeners(listeners_by_song(spark, data_dir), song if song is not None else "")


# ------------------------------------------------------------ reference SQL

_HAS_ARTIST = "artist IS NOT NULL AND artist <> ''"

SESSION_LOOKUPS_BUILD_SQL = f"""
SELECT DISTINCT CAST(sessionId AS BIGINT) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
       artist, song, CAST(length AS FLOAT) AS length
FROM listen_events WHERE {_HAS_ARTIST}"""

PLAYS_BY_USER_SESSION_SQL = f"""
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, CAST(sessionId AS BIGINT) AS session_id,
       CAST(itemInSession AS INTEGER) AS item_in_session, artist, song,
       firstName AS first_name, lastName AS last_name
FROM listen_events WHERE {_HAS_ARTIST} AND userId <> ''"""

LISTENERS_BY_SONG_SQL = f"""
SELECT song, TRY_CAST(userId AS INTEGER) AS user_id,
       arg_max_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_max_null(lastName, (ts, sessionId, itemInSession)) AS last_name
FROM listen_events WHERE {_HAS_ARTIST} AND userId <> '' GROUP BY 1, 2"""

LOOKUP_SESSION_ITEM_SQL = f"""
WITH s AS (SELECT min(sessionId) AS s FROM listen_events WHERE userId = '7' AND page = 'NextSong'),
i AS (SELECT min(itemInSession) AS i FROM listen_events, s WHERE sessionId = s.s AND {_HAS_ARTIST})
SELECT DISTINCT artist, song, CAST(length AS FLOAT) AS length FROM listen_events, s, i
WHERE sessionId = s.s AND itemInSession = i.i AND {_HAS_ARTIST}"""

LOOKUP_USER_SESSION_SQL = f"""
WITH s AS (SELECT sessionId AS s FROM listen_events WHERE userId = '7' AND {_HAS_ARTIST}
           GROUP BY sessionId ORDER BY count(*) DESC, sessionId LIMIT 1)
SELECT DISTINCT CAST(itemInSession AS INTEGER) AS item_in_session, artist, song,
       firstName AS first_name, lastName AS last_name
FROM listen_events, s WHERE userId = '7' AND sessionId = s.s AND {_HAS_ARTIST}
ORDER BY item_in_session"""

LOOKUP_SONG_LISTENERS_SQL = f"""
WITH t AS (SELECT song AS t FROM listen_events WHERE {_HAS_ARTIST}
           GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT TRY_CAST(userId AS INTEGER) AS user_id,
       arg_max_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_max_null(lastName, (ts, sessionId, itemInSession)) AS last_name
FROM listen_events, t WHERE song = t.t AND {_HAS_ARTIST} AND userId <> '' GROUP BY 1"""
