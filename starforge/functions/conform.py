"""Conformance of raw values to declared warehouse types.

Staging never fails a load: values that do not fit become NULL through
``try_cast``, and the quality checks count them afterwards. Decimal casts round
half up, as the warehouse does on insert.
"""

from __future__ import annotations

from pyspark.sql import Column

from starforge.functions.time import _col


def to_int(c: Column | str) -> Column:
    """Text or number to int; empty or non-numeric text gives NULL."""
    return _col(c).try_cast("int")


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` decimals; overflow gives NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def duration_key(c: Column | str, scale: int = 5) -> Column:
    """A duration rounded half up to ``scale`` decimals, for equality matching."""
    return to_decimal(c, 15, scale)
