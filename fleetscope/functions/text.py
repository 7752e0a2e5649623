"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, no-break spaces.
# ``trim`` only removes the ASCII space, so a Unicode-aware pattern is used.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_as_col(col), _EDGE_SPACE, "")


def strip_to_null(col: Column | str) -> Column:
    """Strip, then turn an empty result into null."""
    stripped = strip(col)
    return F.when(stripped != "", stripped)


def prefix3(col: Column | str) -> Column:
    """First three characters (the whole text when shorter)."""
    return F.substring(_as_col(col), 1, 3)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
