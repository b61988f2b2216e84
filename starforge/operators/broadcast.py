"""Broadcast only what is proven small.

A broadcast join ships the whole small side to every task; that is only safe
when the side's size is known. :func:`broadcast_if_small` counts the rows
first and broadcasts below a limit; above it the plain DataFrame is returned
and Spark plans a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference data such as code lists stays far below this many rows.
DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
