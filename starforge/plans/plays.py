"""Plays: the activity-log rows that record a song being played.

A play is a log row whose ``page`` is exactly ``NextSong``. The log can hold
exact repeats of a row; a row is identified by ``(sessionId, itemInSession)``,
and rows equal on that pair are copies. Analyses count each play once
(:func:`unique_plays`); load policies that mirror a warehouse insert keep the
repeats (:func:`plays`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.conform import to_int
from starforge.functions.time import millis_to_second, millis_to_timestamp

PLAY_PAGE = "NextSong"
EVENT_KEY = ["sessionId", "itemInSession"]
# Total order of the events of one listener: time, then session and item.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


def plays(log: DataFrame) -> DataFrame:
    """Rows of the log that are plays, repeats kept."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def unique_events(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(sessionId, itemInSession)``: repeated rows collapse.

    Rows sharing the key are copies, so with ``columns`` the result is the
    distinct (key, columns) tuples: a hash aggregate with a map-side partial
    step over only the columns an analysis needs. Without ``columns`` whole
    rows are kept, one per key.
    """
    if columns is None:
        return log.dropDuplicates(EVENT_KEY)
    extra = [c for c in columns if c not in EVENT_KEY]
    return log.select(*EVENT_KEY, *extra).distinct()


def unique_plays(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Plays counted once per ``(sessionId, itemInSession)``."""
    return unique_events(plays(log), columns)


def typed_plays(log: DataFrame) -> DataFrame:
    """Plays with typed ids and both precisions of start time, repeats kept.

    ``user_id`` is ``userId`` as an int (empty or non-numeric text gives NULL);
    ``start_time_ms`` keeps the milliseconds and ``start_time`` drops them.
    """
    return plays(log).select(
        to_int("userId").alias("user_id"),
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        millis_to_timestamp("ts").alias("start_time_ms"),
        millis_to_second("ts").alias("start_time"),
        "song",
        "artist",
        "length",
        "level",
    )


def listener_plays(log: DataFrame) -> DataFrame:
    """Plays by a logged-in listener (non-empty ``userId``), repeats kept."""
    return plays(log).where(F.col("userId") != F.lit(""))
