"""Epoch conversion and calendar parts.

Epoch values are converted to ``timestamp_ntz`` holding UTC wall time by adding
to the NTZ epoch, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("long"), F.expr(_EPOCH_NTZ))


def millis_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` truncated to the whole second.

    Integer division drops the milliseconds, as a warehouse does when it
    divides an integer epoch by 1000.
    """
    m = _col(ms).cast("long")
    seconds = ((m - m % 1000) / 1000).cast("long")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.to_date(millis_to_timestamp(ms))


def calendar_parts(start_time: Column | str, week_starts: str = "monday") -> list[Column]:
    """hour, day, week, month, year and weekday columns of a timestamp.

    ``week`` is the ISO week number and ``year`` the calendar year, so
    2019-12-30 is week 1 of 2019. ``weekday`` is 0 for Monday when
    ``week_starts='monday'`` (the Python convention) and 0 for Sunday when
    ``week_starts='sunday'`` (the warehouse convention).
    """
    ts = _col(start_time)
    if week_starts == "monday":
        weekday = F.weekday(ts)
    elif week_starts == "sunday":
        weekday = F.dayofweek(ts) - 1
    else:
        raise ValueError(f"week_starts must be 'monday' or 'sunday', not {week_starts!r}")
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        weekday.cast("int").alias("weekday"),
    ]
