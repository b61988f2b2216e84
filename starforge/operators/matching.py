"""Resolving plays to catalogue songs, and code-list joins.

Four song-matching policies are in use, each with different row counts:

* :func:`match_title` - title alone, inner, fans out (warehouse insert).
* :func:`match_title_artist` - title and artist name, inner, fans out.
* :func:`match_three_keys_left` - title, artist name and duration, left,
  fans out over every catalogue row.
* :func:`match_single` - the same three keys, at most one song per play.

Durations compare after rounding half up to a fixed number of decimals
(5 by default), so lengths that differ by 0.00001 do not match.

The catalogue grows with the data, so none of these joins forces a
broadcast; the optimizer decides from the measured sizes, and adaptive
execution splits a hot title when one song dominates the plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.conform import duration_key


def _songs_side(catalogue: DataFrame, with_artist: bool, with_duration: bool, scale: int) -> DataFrame:
    cols = [F.col("song_id").alias("__song_id"), F.col("artist_id").alias("__artist_id"),
            F.col("title").alias("__title")]
    if with_artist:
        cols.append(F.col("artist_name").alias("__artist_name"))
    if with_duration:
        cols.append(duration_key("duration", scale).alias("__dur"))
    return catalogue.select(*cols)


def _condition(plays: DataFrame, songs: DataFrame, with_artist: bool, with_duration: bool):
    cond = plays["song"] == songs["__title"]
    if with_artist:
        cond = cond & (plays["artist"] == songs["__artist_name"])
    if with_duration:
        cond = cond & (plays["__len_key"] == songs["__dur"])
    return cond


def _finish(joined: DataFrame) -> DataFrame:
    return (
        joined.withColumnRenamed("__song_id", "song_id")
        .withColumnRenamed("__artist_id", "artist_id")
        .drop("__title", "__artist_name", "__dur", "__len_key")
    )


def match_title(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Pair each play with every catalogue row of the same title; drop unmatched."""
    songs = _songs_side(catalogue, False, False, 5)
    return _finish(plays.join(songs, _condition(plays, songs, False, False), "inner"))


def match_title_artist(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Pair each play with every song of equal title and artist name; drop unmatched."""
    s = _songs_side(songs, True, False, 5)
    return _finish(plays.join(s, _condition(plays, s, True, False), "inner"))


def match_three_keys_left(plays: DataFrame, catalogue: DataFrame, scale: int = 5) -> DataFrame:
    """Left join on title, artist name and rounded duration; keeps every match."""
    p = plays.withColumn("__len_key", duration_key("length", scale))
    s = _songs_side(catalogue, True, True, scale)
    return _finish(p.join(s, _condition(p, s, True, True), "left"))


def single_songs(catalogue: DataFrame, scale: int = 5) -> DataFrame:
    """The song of the smallest id for each title, artist name and rounded duration."""
    s = _songs_side(catalogue, True, True, scale)
    return s.groupBy("__title", "__artist_name", "__dur").agg(
        F.min("__song_id").alias("__song_id_min"),
        F.min_by("__artist_id", "__song_id").alias("__artist_id_min"),
    ).withColumnRenamed("__song_id_min", "__song_id").withColumnRenamed("__artist_id_min", "__artist_id")


def match_single(plays: DataFrame, catalogue: DataFrame, scale: int = 5) -> DataFrame:
    """Resolve each play to at most one song: the smallest matching song_id.

    The catalogue is first reduced to one row per match key
    (:func:`single_songs`), so the left join cannot fan out and the play count
    is preserved.
    """
    return match_reduced(plays, single_songs(catalogue, scale), scale)


def match_reduced(plays: DataFrame, best: DataFrame, scale: int = 5) -> DataFrame:
    """:func:`match_single` with a catalogue that :func:`single_songs` has reduced."""
    p = plays.withColumn("__len_key", duration_key("length", scale))
    return _finish(p.join(best, _condition(p, best, True, True), "left"))
