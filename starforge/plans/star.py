"""Star-schema loads under four policies.

All four build the same five tables from an activity log and a song
catalogue - ``songplays`` (fact), ``users``, ``songs``, ``artists`` and
``time`` - but differ in how plays are matched to songs, how keys are made and
what a rerun does:

=============  ==================  =============  ===========  =============
profile        song match          fact key       start_time   rerun
=============  ==================  =============  ===========  =============
``upsert``     one song, 3 keys    sequence 1..   millis       facts double
``incremental`` title, fan out     sequence 0..   seconds      no change
``lake``       title and artist    sparse id      seconds      replaced
``reload``     3 keys, fan out     MD5 hash       seconds      replaced
=============  ==================  =============  ===========  =============

Warehouse-style profiles (upsert, incremental, reload) keep their tables in a
Spark catalog database as external Parquet tables under a base folder; the
lake profile keeps partitioned Parquet datasets under fixed names.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.conform import to_decimal, to_int
from starforge.functions.keys import sequence_key, songplay_hash, sparse_key
from starforge.functions.time import millis_to_second, millis_to_timestamp
from starforge.operators import loading, quality
from starforge.operators.matching import match_single, match_three_keys_left, match_title, match_title_artist
from starforge.plans.dimensions import (
    TIME_SCHEMA,
    artists_distinct_rows,
    artists_one_per_id_rows,
    songs_distinct_rows,
    songs_one_per_id_rows,
    stage_catalogue,
    time_all_events_rows,
    time_millis_rows,
    time_rows,
    time_seconds_rows,
    users_distinct_rows,
    users_latest_rows,
)
from starforge.plans.plays import EVENT_ORDER, listener_plays, plays
from starforge.session import work_path
from starforge.sources.files import read_catalogue_files, read_log_files
from starforge.sources.datasets import in_partitions, replace_dataset, replace_partitions
from starforge.sources.parquet import new_version
from starforge.sources.tables import read_table
from starforge.specs import LOG_FIELDS

_S = T.StringType()

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("first_name", _S),
    T.StructField("last_name", _S), T.StructField("gender", _S), T.StructField("level", _S),
])
SONGS_SCHEMA = T.StructType([
    T.StructField("song_id", _S), T.StructField("title", _S), T.StructField("artist_id", _S),
    T.StructField("year", T.IntegerType()), T.StructField("duration", T.DecimalType(15, 5)),
])
ARTISTS_SCHEMA = T.StructType([
    T.StructField("artist_id", _S), T.StructField("name", _S), T.StructField("location", _S),
    T.StructField("latitude", T.DecimalType(12, 6)), T.StructField("longitude", T.DecimalType(12, 6)),
])


def _songplays_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("songplay_id", key_type),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", _S), T.StructField("song_id", _S), T.StructField("artist_id", _S),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", _S), T.StructField("user_agent", _S),
    ])


SONGPLAYS_SCHEMA = _songplays_schema(T.LongType())
SONGPLAYS_HASHED_SCHEMA = _songplays_schema(T.StringType())

LAKE_SONGS_SCHEMA = T.StructType([
    T.StructField("song_id", _S), T.StructField("title", _S), T.StructField("artist_id", _S),
    T.StructField("artist_name", _S), T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
])
LAKE_SONGPLAYS_SCHEMA = T.StructType(
    SONGPLAYS_SCHEMA.fields
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)

STAGING_EVENTS_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "userId" else t) for n, t in LOG_FIELDS]
)
STAGING_SONGS_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()), T.StructField("artist_id", _S),
    T.StructField("artist_latitude", T.DecimalType(12, 5)),
    T.StructField("artist_longitude", T.DecimalType(12, 5)),
    T.StructField("artist_location", _S), T.StructField("artist_name", _S),
    T.StructField("song_id", _S), T.StructField("title", _S),
    T.StructField("duration", T.DecimalType(15, 5)), T.StructField("year", T.IntegerType()),
])

SONGPLAY_COLUMNS = [f.name for f in SONGPLAYS_SCHEMA.fields]


def _ensure(spark: SparkSession, db: str, base_dir: str, tables: dict[str, tuple[T.StructType, list[str] | None]],
            compact: Sequence[str] = ()) -> None:
    # The database keeps its folder under the load's base folder, so nothing
    # lands in the session's default warehouse location.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{base_dir.rstrip('/')}/_database'")
    for name, (schema, parts) in tables.items():
        loading.create_table(spark, f"`{db}`.{name}", schema, f"{base_dir.rstrip('/')}/{name}", parts, name in compact)


def stage_events(log: DataFrame) -> DataFrame:
    """Log events typed as the warehouse declares them; empty userId becomes NULL."""
    return log.select(*[
        to_int(n).alias(n) if n == "userId" else F.col(n).cast(t).alias(n) for n, t in LOG_FIELDS
    ])


def _fact_columns(df: DataFrame, start_time, key=None) -> DataFrame:
    cols = [
        start_time.alias("start_time"),
        to_int("userId").alias("user_id") if "userId" in df.columns else F.col("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").cast("long").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ]
    if key is not None:
        cols.insert(0, key)
    return df.select(*cols)


# ----------------------------------------------------------------- upsert

UPSERT_TABLES = {"songs": SONGS_SCHEMA, "artists": ARTISTS_SCHEMA, "users": USERS_SCHEMA, "time": TIME_SCHEMA,
                 "songplays": SONGPLAYS_SCHEMA}


def load_star_upsert(spark: SparkSession, log: DataFrame, catalogue: DataFrame, db: str, base_dir: str) -> None:
    """Merge dimensions and append facts, as a row-at-a-time loader would.

    * songs and artists: upsert, one row per id, the last loaded row wins
      (rows are ordered by song id);
    * users: upsert with the attributes of each listener's latest play;
    * time: insert millisecond instants not yet present;
    * songplays: append, each play resolved to at most one song on title,
      artist name and duration; ids continue after the largest existing id.

    Running it twice on the same input appends every fact a second time.
    """
    _ensure(spark, db, base_dir, {name: (schema, None) for name, schema in UPSERT_TABLES.items()})

    def t(name: str) -> str:
        return f"`{db}`.{name}"

    songs_batch = catalogue.select(
        "song_id", "title", "artist_id", to_int("year").alias("year"),
        to_decimal("duration", 15, 5).alias("duration"),
    )
    loading.publish(spark, t("songs"), loading.upsert(spark.table(t("songs")), songs_batch, ["song_id"], ["song_id"]), base_dir)

    artists_batch = catalogue.select(
        "artist_id", "song_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        to_decimal("artist_latitude", 12, 6).alias("latitude"),
        to_decimal("artist_longitude", 12, 6).alias("longitude"),
    )
    loading.publish(spark, t("artists"), loading.upsert(spark.table(t("artists")), artists_batch, ["artist_id"], ["song_id"]), base_dir)

    users_batch = listener_plays(log).select(
        to_int("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", *EVENT_ORDER,
    )
    loading.publish(spark, t("users"), loading.upsert(spark.table(t("users")), users_batch, ["user_id"], EVENT_ORDER), base_dir)

    new_times = loading.new_keys_only(spark.table(t("time")), time_millis_rows(log), ["start_time"])
    loading.append(spark, t("time"), new_times)

    start = loading.next_id(spark.table(t("songplays")), "songplay_id", first=1)
    # Only what the fact needs is stored and sorted for its keys.
    matched = match_single(plays(log), catalogue).select(
        *EVENT_ORDER, "userId", "level", "song_id", "artist_id", "location", "userAgent")
    keyed = sequence_key(matched, EVENT_ORDER, start=start)
    fact = _fact_columns(keyed, millis_to_timestamp("ts"), F.col("songplay_id"))
    loading.append(spark, t("songplays"), fact)


def reset_and_load(spark: SparkSession, log: DataFrame, catalogue: DataFrame, db: str, base_dir: str) -> DataFrame:
    """Start the upsert star afresh: nothing of its database remains, then it is loaded once.

    Returns the rows of every table in the database, right after the reset and
    after the load.
    """
    loading.reset_database(spark, db, UPSERT_TABLES, base_dir)
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{db}`").where("NOT isTemporary").collect()]
    empty = table_sizes(spark, db, names)
    load_star_upsert(spark, log, catalogue, db, base_dir)
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{db}`").where("NOT isTemporary").collect()]
    full = table_sizes(spark, db, names)
    return spark.createDataFrame([(n, empty.get(n), full[n]) for n in names],
                                 "table_name string, rows_after_reset bigint, rows_after_load bigint")


# ------------------------------------------------------------ incremental

def load_star_incremental(spark: SparkSession, log: DataFrame, catalogue: DataFrame, db: str, base_dir: str) -> None:
    """Stage both inputs, then insert only keys that are not yet loaded.

    Dimensions load first, each as distinct tuples whose key is ``NOT IN`` the
    table; ``time`` takes the distinct seconds of every staged event. Facts
    pair each play with every catalogue row of the same title, keep distinct
    tuples, and skip any play whose (user, session) is already in the fact.
    A second run on the same input adds nothing.
    """
    _ensure(spark, db, base_dir, {
        "staging_events": (STAGING_EVENTS_SCHEMA, None), "staging_songs": (STAGING_SONGS_SCHEMA, None),
        "songs": (SONGS_SCHEMA, None), "artists": (ARTISTS_SCHEMA, None),
        "users": (USERS_SCHEMA, None), "time": (TIME_SCHEMA, None),
        "songplays": (SONGPLAYS_SCHEMA, None),
    }, compact=["songplays"])  # one row for every song of a play's title
    def t(name: str) -> str:
        return f"`{db}`.{name}"

    loading.reload(spark, t("staging_events"), stage_events(log))
    loading.reload(spark, t("staging_songs"), stage_catalogue(catalogue))
    events = spark.table(t("staging_events"))
    songs_staged = spark.table(t("staging_songs"))

    users_batch = users_distinct_rows(events.withColumn("userId", F.col("userId").cast("string"))).where(
        F.col("user_id").isNotNull()
    )
    loading.append(spark, t("users"), loading.not_in_rows(spark.table(t("users")), users_batch, "user_id"))
    loading.append(spark, t("songs"), loading.not_in_rows(spark.table(t("songs")), songs_distinct_rows(songs_staged), "song_id"))
    loading.append(spark, t("artists"), loading.not_in_rows(spark.table(t("artists")), artists_distinct_rows(songs_staged), "artist_id"))
    loading.append(spark, t("time"), loading.not_in_rows(spark.table(t("time")), time_all_events_rows(events), "start_time"))

    tuples = plays(events).select(
        millis_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", "song",
        F.col("sessionId").cast("long").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"),
    ).distinct()
    fact_now = spark.table(t("songplays"))
    fresh = loading.skip_loaded_sessions(fact_now, tuples, ["user_id", "session_id"])
    start = loading.next_id(fact_now, "songplay_id", first=0)
    loading.append(spark, t("songplays"), paired_facts(fresh, songs_staged, start))


def paired_facts(tuples: DataFrame, catalogue: DataFrame, start: int) -> DataFrame:
    """Distinct fact rows of distinct plays, one for each catalogue row of the same title.

    A title can stand for many songs, so there can be far more pairs than plays.
    Plays are therefore made distinct and numbered before they are paired, each
    taking an id for every song of its title, and pairs go straight to their
    table. Only songs listed under several titles can repeat a pair; those
    pairs alone are compared. A merge join leaves the plays of a title side by
    side, so that their equal lists of songs are stored in little space.
    """
    songs = catalogue.select("title", "song_id", "artist_id").distinct()
    titles = songs.groupBy(F.col("title").alias("song")).agg(F.count(F.lit(1)).alias("__songs"))
    keyed = sequence_key(tuples.join(titles, "song"),
                         ["start_time", "session_id", "user_id", "song", "level", "location", "user_agent"],
                         start=start, width="__songs")
    place = F.row_number().over(Window.partitionBy("title").orderBy("song_id", "artist_id")) - 1
    several = F.count(F.lit(1)).over(Window.partitionBy("song_id", "artist_id")) > 1
    # The place among the songs of a title travels in a column that the match keeps.
    songs = songs.withColumn("__several", several).withColumn("artist_id", F.struct("artist_id", place.alias("place")))

    def pairs(of: DataFrame) -> DataFrame:
        paired = match_title(keyed, of.hint("merge")).withColumn("songplay_id", F.col("songplay_id") + F.col("artist_id.place"))
        return paired.withColumn("artist_id", F.col("artist_id.artist_id")).select(*SONGPLAY_COLUMNS)

    repeated = pairs(songs.where("__several")).dropDuplicates([c for c in SONGPLAY_COLUMNS if c != "songplay_id"])
    return pairs(songs.where("NOT __several")).unionByName(repeated)


# ------------------------------------------------------------------- lake

LAKE_TABLES = ("songs", "artists", "users", "time", "songplays")


def lake_fact_rows(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays joined to the one-row-per-id songs on title and artist name."""
    matched = match_title_artist(plays(log), songs_one_per_id_rows(catalogue))
    fact = _fact_columns(matched, millis_to_second("ts"))
    fact = fact.withColumn("year", F.year("start_time").cast("int")).withColumn("month", F.month("start_time").cast("int"))
    return sparse_key(fact).select(*LAKE_SONGPLAYS_SCHEMA.fieldNames())


def load_star_lake(spark: SparkSession, log: DataFrame, catalogue: DataFrame, db: str, out_dir: str) -> list[str]:
    """Rebuild the five datasets of a partitioned Parquet star.

    Each is found as ``<db>.<name>`` and stored below ``<out_dir>/<name>``. A
    rerun replaces all of them. songs are partitioned by year and artist, time
    and songplays by year and month; unmatched plays are dropped. Returns the
    folders of earlier processes that were replaced, which their owner can
    remove.
    """
    root = out_dir.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/_database'")

    def replace(name: str, rows: DataFrame, parts: list[str] | None = None, fine: bool = False) -> list[str]:
        return replace_dataset(spark, f"{db}.{name}", rows, f"{root}/{name}", parts, fine)

    return (replace("songs", songs_one_per_id_rows(catalogue), ["year", "artist_id"], fine=True)
            + replace("artists", artists_one_per_id_rows(catalogue))
            + replace("users", users_latest_rows(log))
            + replace("time", time_seconds_rows(log), ["year", "month"])
            + replace("songplays", lake_fact_rows(log, catalogue), ["year", "month"]))


def erase_listeners(spark: SparkSession, log: DataFrame, db: str, out_dir: str, user_ids: Sequence[str]) -> list[str]:
    """Take listeners out of the star that :func:`load_star_lake` built.

    Afterwards each dataset holds what it would if ``log`` had no rows of
    ``user_ids``, whether or not it still has them. Only the months of plays and
    seconds that change are written anew, and no replaced file is kept, other
    than those of earlier processes, whose folders are returned. Songs and
    artists hold no listener. Ids that the star lacks change nothing.
    """
    root, ids = out_dir.rstrip("/"), [str(i) for i in user_ids]
    numbers = [int(i) for i in ids if i.strip().isdigit()]
    others = log.where(F.col("userId").isNull() | ~F.col("userId").isin(ids))
    erased = F.coalesce(F.col("user_id").isin(numbers), F.lit(False))
    left = []

    users = spark.table(f"`{db}`.users")
    if users.where(erased).limit(1).count():
        left += replace_dataset(spark, f"{db}.users", users.where(~erased), f"{root}/users")

    fact = spark.table(f"`{db}`.songplays")
    months = fact.where(erased & F.col("year").isNotNull()).select("year", "month").distinct().collect()
    left += replace_partitions(spark, f"{db}.songplays", in_partitions(fact, months).where(~erased), months, f"{root}/songplays")

    time, still = spark.table(f"`{db}`.time"), plays(others).select(millis_to_second("ts").alias("start_time"))
    months = time.where("year IS NOT NULL").join(still, "start_time", "left_anti").select("year", "month").distinct().collect()
    return left + replace_partitions(spark, f"{db}.time", in_partitions(time, months).join(still, "start_time", "left_semi"),
                                     months, f"{root}/time")


def table_sizes(spark: SparkSession, db: str, tables: Sequence[str]) -> dict[str, int]:
    return {name: spark.table(f"`{db}`.{name}").count() for name in tables}


# ----------------------------------------------------------------- reload

# Scalar checks run after a reload: (SQL template, expected value, table, column).
RELOAD_CHECKS = [
    ("SELECT count(*) FROM {db}.users WHERE user_id IS NULL", 0, "users", "user_id"),
    ("SELECT count(*) FROM {db}.songs WHERE song_id IS NULL", 0, "songs", "song_id"),
]

RELOAD_TABLES = {
    "staging_events": (STAGING_EVENTS_SCHEMA, None), "staging_songs": (STAGING_SONGS_SCHEMA, None),
    "songplays": (SONGPLAYS_HASHED_SCHEMA, None), "users": (USERS_SCHEMA, None),
    "songs": (SONGS_SCHEMA, None), "artists": (ARTISTS_SCHEMA, None), "time": (TIME_SCHEMA, None),
}


def reload_fact_rows(events: DataFrame, songs_staged: DataFrame, scale: int = 5) -> DataFrame:
    """Plays left-joined to every staged song on title, artist and duration,
    keyed by the MD5 of session and second; keys may repeat."""
    matched = match_three_keys_left(plays(events), songs_staged, scale)
    fact = _fact_columns(matched, millis_to_second("ts"))
    return fact.select(songplay_hash("session_id", "start_time").alias("songplay_id"), *fact.columns)


def load_star_reload(
    spark: SparkSession,
    log: DataFrame,
    catalogue: DataFrame,
    db: str,
    base_dir: str,
    checks: list[tuple[str, object, str, str]] | None = None,
    report_dir: str | None = None,
) -> DataFrame | None:
    """Restage, truncate-and-reload the fact and dimensions, then gate on checks.

    Staging tables are emptied and refilled; the fact loads first because the
    time dimension is derived from it (one calendar row per fact row). The
    configured SQL expectations then run in order; each report row is written
    (when ``report_dir`` is given) before the first failure raises.
    Returns the quality report.
    """
    _ensure(spark, db, base_dir, RELOAD_TABLES)
    def t(name: str) -> str:
        return f"`{db}`.{name}"

    loading.reload(spark, t("staging_events"), stage_events(log))
    loading.reload(spark, t("staging_songs"), stage_catalogue(catalogue))
    events = spark.table(t("staging_events"))
    songs_staged = spark.table(t("staging_songs"))

    loading.reload(spark, t("songplays"), reload_fact_rows(events, songs_staged))
    loading.reload(spark, t("users"), users_distinct_rows(events.withColumn("userId", F.col("userId").cast("string"))))
    loading.reload(spark, t("songs"), songs_distinct_rows(songs_staged))
    loading.reload(spark, t("artists"), artists_distinct_rows(songs_staged))
    loading.reload(spark, t("time"), time_rows(spark.table(t("songplays")), "sunday", distinct=False))
    return run_sql_checks(spark, db, checks if checks is not None else RELOAD_CHECKS, report_dir)


def run_sql_checks(spark: SparkSession, db: str, checks, report_dir: str | None = None) -> DataFrame | None:
    """Run scalar SQL checks in order; write each report row, raise at the first failure.

    Returns the report, or None when there is nothing to check.
    """
    reports = []
    for sql, expected, table, column in checks:
        row = quality.sql_expectation(spark, sql.format(db=f"`{db}`"), expected, table, column)
        reports.append(row)
        if report_dir:
            row.write.mode("append").parquet(report_dir)
        if not row.first()["passed"]:
            raise quality.QualityCheckError(f"check on {table}.{column} failed")
    return quality.combine(reports) if reports else None


def reload_tables(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    return {n: spark.table(f"`{db}`.{n}") for n in ("songplays", "users", "songs", "artists", "time")}


# Required columns and keys of the reloaded star, checked by the quality gate.
REQUIRED_COLUMNS = {
    "songplays": ["start_time", "user_id", "session_id"],
    "users": ["first_name", "last_name", "level"],
    "songs": ["title", "artist_id", "year", "duration"],
    "artists": ["name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}
PRIMARY_KEYS = {
    "songplays": "songplay_id", "users": "user_id", "songs": "song_id",
    "artists": "artist_id", "time": "start_time",
}
FOREIGN_KEYS = [
    ("songplays", "user_id", "users", "user_id"),
    ("songplays", "song_id", "songs", "song_id"),
    ("songplays", "artist_id", "artists", "artist_id"),
    ("songplays", "start_time", "time", "start_time"),
    ("songs", "artist_id", "artists", "artist_id"),
]


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.combine(quality.not_null(tables[n], n, cols) for n, cols in REQUIRED_COLUMNS.items())


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.combine(quality.primary_key(tables[n], n, k) for n, k in PRIMARY_KEYS.items())


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.combine(
        quality.foreign_key(tables[c], tables[p], c, cc, pc) for c, cc, p, pc in FOREIGN_KEYS
    )


def quality_gate(report: DataFrame, report_dir: str, stop_on_failure: bool = True) -> DataFrame:
    """Write the per-check report, summarize it, and stop when a check failed.

    Returns the one-row summary ``(checks, failed, passed)``; with
    ``stop_on_failure`` a failed gate raises after the report is written.
    """
    path = new_version(report_dir)
    report.write.mode("errorifexists").parquet(path)
    written = report.sparkSession.read.parquet(path)
    summary = quality.summarize(written)
    if stop_on_failure:
        quality.enforce(summary.first())
    return summary


# ------------------------------------------------------- jobs over a data folder

def _fresh_db(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def load_star_upsert_files(spark: SparkSession, log_root: str, song_root: str,
                           db: str, base_dir: str) -> DataFrame:
    """Upsert-profile load from raw JSON folders; returns the fact table."""
    log = read_log_files(spark, log_root, with_file=False)
    catalogue = read_catalogue_files(spark, song_root)
    load_star_upsert(spark, log, catalogue, db, base_dir)
    return spark.table(f"`{db}`.songplays")


def load_star_lake_files(spark: SparkSession, log_root: str, song_root: str, db: str, out_dir: str) -> DataFrame:
    """Lake-profile rebuild from raw JSON folders; returns the fact as written."""
    log = read_log_files(spark, log_root, with_file=False)
    catalogue = read_catalogue_files(spark, song_root)
    load_star_lake(spark, log, catalogue, db, out_dir)
    return spark.table(f"`{db}`.songplays")


def lake_star_erase_listeners(spark: SparkSession, data_dir: str, user_ids: Sequence[str] = ("7",),
                              out_dir: str | None = None) -> DataFrame:
    """Build the lake star, erase listeners from it and report each dataset's rows before and after."""
    db = _fresh_db("lake")
    root, log = out_dir or work_path(spark, db), read_table(spark, data_dir, "listen_events")
    load_star_lake(spark, log, read_table(spark, data_dir, "song_catalogue"), db, root)
    before = table_sizes(spark, db, LAKE_TABLES)
    erase_listeners(spark, log, db, root, user_ids)
    after = table_sizes(spark, db, LAKE_TABLES)
    return spark.createDataFrame([(n, before[n], after[n]) for n in LAKE_TABLES],
                                 "dataset string, rows_before bigint, rows_after bigint")


def star_load_incremental(spark: SparkSession, data_dir: str, base_dir: str | None = None) -> DataFrame:
    """Incremental warehouse load into empty targets; returns the fact."""
    db = _fresh_db("star_incremental")
    base = base_dir or work_path(spark, db)
    load_star_incremental(spark, read_table(spark, data_dir, "listen_events"),
                          read_table(spark, data_dir, "song_catalogue"), db, base)
    return spark.table(f"`{db}`.songplays")


def build_reload_star(spark: SparkSession, data_dir: str, base_dir: str | None = None, gate: bool = False) -> str:
    """Reload-profile star over a data folder; returns its database name.

    With ``gate``, the load stops at the first failed SQL check; reports on the
    tables are built without it, so that they can show what fails.
    """
    db = _fresh_db("star_reload")
    base = base_dir or work_path(spark, db)
    load_star_reload(spark, read_table(spark, data_dir, "listen_events"),
                     read_table(spark, data_dir, "song_catalogue"), db, base,
                     checks=None if gate else [], report_dir=f"{base}/sql_checks")
    return db


def star_load_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate-and-reload star with its SQL gate; returns the fact."""
    return spark.table(f"`{build_reload_star(spark, data_dir, gate=True)}`.songplays")


def time_dim_per_fact_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows of the reloaded star: one per fact row, repeats kept."""
    return spark.table(f"`{build_reload_star(spark, data_dir)}`.time")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in the required columns of the reloaded star."""
    return not_null_report(reload_tables(spark, build_reload_star(spark, data_dir)))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or missing primary keys in the reloaded star."""
    return primary_key_report(reload_tables(spark, build_reload_star(spark, data_dir)))


def star_quality_gate(spark: SparkSession, data_dir: str, stop_on_failure: bool = False) -> DataFrame:
    """Null and key checks of the reloaded star as one gate.

    The per-check report is written first; the summary row is returned, and
    with ``stop_on_failure`` a failed gate raises :class:`QualityCheckError`.
    """
    db = build_reload_star(spark, data_dir)
    tables = reload_tables(spark, db)
    report = not_null_report(tables).unionByName(primary_key_report(tables))
    return quality_gate(report, work_path(spark, f"{db}_gate"), stop_on_failure)


def check_sql_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar SQL checks on the reloaded users and songs; raises at the first failure."""
    db = _fresh_db("star_reload")
    base = work_path(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{base}/_database'")
    log = read_table(spark, data_dir, "listen_events")
    cat = read_table(spark, data_dir, "song_catalogue")
    loading.create_table(spark, f"`{db}`.users", USERS_SCHEMA, f"{base}/users")
    loading.create_table(spark, f"`{db}`.songs", SONGS_SCHEMA, f"{base}/songs")
    loading.reload(spark, f"`{db}`.users", users_distinct_rows(log))
    loading.reload(spark, f"`{db}`.songs", songs_distinct_rows(cat))
    return run_sql_checks(spark, db, RELOAD_CHECKS, report_dir=f"{base}/report")


def table_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled row counts of the five tables after an incremental load."""
    db = _fresh_db("star_incremental")
    load_star_incremental(spark, read_table(spark, data_dir, "listen_events"),
                          read_table(spark, data_dir, "song_catalogue"), db, work_path(spark, db))
    t = {n: spark.table(f"`{db}`.{n}") for n in ("artists", "songs", "time", "users", "songplays")}
    return quality.table_counts([
        ("Artists table count", t["artists"]), ("Songs table count", t["songs"]),
        ("Time table count", t["time"]), ("Users table count", t["users"]),
        ("Song plays table count", t["songplays"]),
    ])


# ------------------------------------------------------------ reference SQL

_RELOAD_FACT_CTE = """
p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
f AS (SELECT CAST(p.sessionId AS BIGINT) AS session_id,
             make_timestamp((p.ts // 1000) * 1000000) AS start_time,
             TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, c.song_id, c.artist_id,
             p.location, p.userAgent AS user_agent
      FROM p LEFT JOIN song_catalogue c
        ON c.title = p.song AND c.artist_name = p.artist
       AND CAST(c.duration AS DECIMAL(15,5)) = CAST(p.length AS DECIMAL(15,5))),
songplays AS (SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
                     start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM f)"""

STAR_LOAD_RELOAD_SQL = f"WITH {_RELOAD_FACT_CTE} SELECT * FROM songplays"

TIME_DIM_PER_FACT_ROW_SQL = f"""WITH {_RELOAD_FACT_CTE}
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM songplays"""

_RELOAD_STAR_CTE = _RELOAD_FACT_CTE + """,
users AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name,
                 lastName AS last_name, gender, level FROM p),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
                 CAST(duration AS DECIMAL(15,5)) AS duration FROM song_catalogue),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   CAST(artist_latitude AS DECIMAL(12,6)) AS latitude,
                   CAST(artist_longitude AS DECIMAL(12,6)) AS longitude FROM song_catalogue),
time AS (SELECT start_time, hour(start_time) AS hour, day(start_time) AS day,
                weekofyear(start_time) AS week, month(start_time) AS month,
                year(start_time) AS year, dayofweek(start_time) AS weekday FROM songplays)"""


def _nn(table: str, col: str) -> str:
    return (f"SELECT 'not_null' AS \"check\", '{table}' AS table_name, '{col}' AS column_name, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS observed FROM {table}")


CHECK_NOT_NULL_SQL = f"""WITH {_RELOAD_STAR_CTE},
r AS ({' UNION ALL '.join(_nn(t, c) for t, cols in REQUIRED_COLUMNS.items() for c in cols)})
SELECT "check", table_name, column_name, CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected,
       observed = 0 AS passed FROM r"""


def _pk(table: str, key: str) -> str:
    return (f"SELECT 'primary_key' AS \"check\", '{table}' AS table_name, '{key}' AS column_name, "
            f"coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS observed "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1)")


CHECK_PRIMARY_KEY_SQL = f"""WITH {_RELOAD_STAR_CTE},
r AS ({' UNION ALL '.join(_pk(t, k) for t, k in PRIMARY_KEYS.items())})
SELECT "check", table_name, column_name, CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected,
       observed = 0 AS passed FROM r"""

STAR_QUALITY_GATE_SQL = f"""WITH {_RELOAD_STAR_CTE},
r AS ({' UNION ALL '.join([_nn(t, c) for t, cols in REQUIRED_COLUMNS.items() for c in cols] + [_pk(t, k) for t, k in PRIMARY_KEYS.items()])})
SELECT count(*) AS checks, count(*) FILTER (WHERE observed <> 0) AS failed,
       count(*) FILTER (WHERE observed <> 0) = 0 AS passed FROM r"""

CHECK_SQL_EXPECTATIONS_SQL = """
WITH users AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level
               FROM listen_events WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(15,5)) FROM song_catalogue),
r AS (SELECT 1 AS pos, 'users' AS table_name, 'user_id' AS column_name,
             (SELECT count(*) FROM users WHERE user_id IS NULL) AS observed
      UNION ALL
      SELECT 2, 'songs', 'song_id', (SELECT count(*) FROM songs WHERE song_id IS NULL))
SELECT 'sql_expectation' AS "check", table_name, column_name, CAST(observed AS BIGINT) AS observed,
       CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM r ORDER BY pos"""

TABLE_COUNT_REPORT_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
f AS (SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id,
             p.level, c.song_id, c.artist_id, p.sessionId, p.location, p.userAgent
      FROM p JOIN song_catalogue c ON c.title = p.song),
r AS (
  SELECT 1 AS pos, 'Artists table count' AS title, (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name,
         artist_location, CAST(artist_latitude AS DECIMAL(12,6)), CAST(artist_longitude AS DECIMAL(12,6))
         FROM song_catalogue)) AS total
  UNION ALL SELECT 2, 'Songs table count', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id,
         year, CAST(duration AS DECIMAL(15,5)) FROM song_catalogue))
  UNION ALL SELECT 3, 'Time table count', (SELECT count(DISTINCT ts // 1000) FROM listen_events)
  UNION ALL SELECT 4, 'Users table count', (SELECT count(*) FROM (SELECT DISTINCT TRY_CAST(userId AS INTEGER),
         firstName, lastName, gender, level FROM p WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL))
  UNION ALL SELECT 5, 'Song plays table count', (SELECT count(*) FROM f))
SELECT title, CAST(total AS BIGINT) AS total FROM r ORDER BY pos"""


def check_foreign_key(spark: SparkSession, data_dir: str, base_dir: str | None = None) -> DataFrame:
    """Orphan references in the upsert-built star (NULL references ignored)."""
    db = _fresh_db("star_upsert")
    load_star_upsert(spark, read_table(spark, data_dir, "listen_events"),
                     read_table(spark, data_dir, "song_catalogue"), db, base_dir or work_path(spark, db))
    tables = {n: spark.table(f"`{db}`.{n}") for n in ("songplays", "users", "songs", "artists", "time")}
    return foreign_key_report(tables)


CHECK_FOREIGN_KEY_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
k AS (SELECT title, artist_name, CAST(duration AS DECIMAL(15,5)) AS d,
             min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
      FROM song_catalogue GROUP BY 1, 2, 3),
songplays AS (SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id,
                     k.song_id, k.artist_id
              FROM p LEFT JOIN k ON k.title = p.song AND k.artist_name = p.artist
                                AND k.d = CAST(p.length AS DECIMAL(15,5))),
users AS (SELECT DISTINCT CAST(userId AS INTEGER) AS user_id FROM p WHERE userId <> ''),
songs AS (SELECT DISTINCT song_id, artist_id FROM song_catalogue),
artists AS (SELECT DISTINCT artist_id FROM song_catalogue),
time AS (SELECT DISTINCT start_time FROM songplays),
r AS (
  SELECT 1 AS pos, 'songplays' AS table_name, 'user_id' AS column_name,
         (SELECT count(*) FROM songplays WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)) AS observed
  UNION ALL SELECT 2, 'songplays', 'song_id',
         (SELECT count(*) FROM songplays WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs))
  UNION ALL SELECT 3, 'songplays', 'artist_id',
         (SELECT count(*) FROM songplays WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists))
  UNION ALL SELECT 4, 'songplays', 'start_time',
         (SELECT count(*) FROM songplays WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time))
  UNION ALL SELECT 5, 'songs', 'artist_id',
         (SELECT count(*) FROM songs WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)))
SELECT 'foreign_key' AS "check", table_name, column_name, CAST(observed AS BIGINT) AS observed,
       CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM r ORDER BY pos"""


LAKE_STAR_ERASE_LISTENERS_SQL = """
WITH p AS (SELECT *, userId = '7' AS erased FROM listen_events WHERE page = 'NextSong'),
s AS (SELECT DISTINCT ON (song_id) * FROM song_catalogue),
f AS (SELECT p.erased FROM p JOIN s ON s.title = p.song AND s.artist_name = p.artist)
SELECT 'songs' AS dataset, (SELECT count(*) FROM s) AS rows_before, (SELECT count(*) FROM s) AS rows_after
UNION ALL SELECT 'artists', count(DISTINCT artist_id), count(DISTINCT artist_id) FROM song_catalogue
UNION ALL SELECT 'users', count(DISTINCT userId), count(DISTINCT userId) FILTER (WHERE NOT erased) FROM p WHERE userId <> ''
UNION ALL SELECT 'time', count(DISTINCT ts // 1000), count(DISTINCT ts // 1000) FILTER (WHERE erased IS DISTINCT FROM true) FROM p
UNION ALL SELECT 'songplays', count(*), count(*) FILTER (WHERE erased IS DISTINCT FROM true) FROM f"""
