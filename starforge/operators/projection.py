"""Projections by position, for headerless or positionally defined inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def select_by_position(df: DataFrame, positions: list[int], names: list[str]) -> DataFrame:
    """Keep the columns at ``positions`` (0-based) and give them ``names``."""
    if len(positions) != len(names):
        raise ValueError("one name per position is needed")
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`").alias(n) for i, n in zip(positions, names)])


# Positions of the extract columns in the spreadsheet event layout (the log
# fields without userAgent): artist, firstName, gender, itemInSession,
# lastName, length, level, location, sessionId, song, userId.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
