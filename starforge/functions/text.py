"""Text helpers for code lists and substring matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.time import _col

# A single-quoted SAS literal, where a quote inside is written twice.
QUOTED = r"'((?:[^']|'')*)'"

# One code-list entry: a quoted or bare code, '=', and a quoted label.
ENTRY_PATTERN = r"^\s*(?:'((?:[^']|'')*)'|([0-9]+))\s*=\s*" + QUOTED


def unquote(c: Column | str) -> Column:
    """Read ``''`` as one quote and trim surrounding spaces."""
    return F.trim(F.replace(_col(c), F.lit("''"), F.lit("'")))


def contains_ignore_case(label: Column | str, text: Column | str) -> Column:
    """True when ``label`` contains ``text`` as plain text, ignoring case.

    Empty text is contained in every label; NULL on either side gives NULL.
    """
    return F.contains(F.lower(_col(label)), F.lower(_col(text)))
