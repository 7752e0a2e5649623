"""The civil registry file: headerless Latin-1 CSV, one aircraft per line.

The file is read as Latin-1 lines (a splittable scan: a large file is read
by many tasks), each line is numbered in file order, and only then split
into named fields.  Lines with too few fields are skipped but counted, blank
ones too.  Every field is text: padding and accents are kept, an empty field
is null and no other token becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fleetscope.schemas import REGISTRY_FIELDS

# Quoted fields follow RFC 4180: a quote inside a field is doubled.
_QUOTED = r'"([^"]|"")*"'
_FIELD_SCHEMA = ", ".join(f"{name} string" for name in REGISTRY_FIELDS)


def field_count(line) -> F.Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    unquoted = F.regexp_replace(F.coalesce(line, F.lit("")), _QUOTED, "")
    return F.size(F.split(unquoted, ",", -1))
