"""Join helpers that broadcast only what has a checked size.

A lookup side is broadcast only after its row count has been measured and
found under a bound; beyond the bound the join is left to a shuffle (and to
adaptive execution's skew handling).  Fact-to-dimension lookups whose fact
side has hot keys use :func:`salted_lookup`, which spreads each hot key over
several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is broadcast.
BROADCAST_ROWS = 1_000_000


def checked_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast if it has at most ``max_rows`` rows.

    The count is taken once, on the lookup side only; a larger table is
    returned unchanged and joined by shuffle.
    """
    if lookup.count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def counted_side(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """``(lookup, rows)`` with ``lookup`` marked for broadcast when ``rows <= max_rows``.

    One count answers both "is there anything to join" and "may it be
    broadcast"; callers skip the join when ``rows`` is 0.
    """
    rows = lookup.count()
    return (F.broadcast(lookup) if rows <= max_rows else lookup), rows


def salted_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: str,
    hot_keys: Sequence,
    how: str = "inner",
    salts: int = 32,
) -> DataFrame:
    """Join ``big`` to ``lookup`` (unique on ``on``), splitting hot keys.

    Rows of ``big`` with a hot key get a salt from 0 to ``salts - 1`` taken
    from a hash of the whole row; the lookup rows of those keys are
    replicated once per salt.  Other keys keep salt 0 and a single lookup
    row.  ``hot_keys`` must be a short list (it is sent with the plan).
    """
    hot = list(hot_keys)
    if not hot:
        return big.join(lookup, on, how)
    is_hot = F.col(on).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(salts))).otherwise(0)
    big_salted = big.withColumn("_salt", salt.cast("int"))
    replicas = F.when(
        F.col(on).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))
    ).otherwise(F.array(F.lit(0)))
    lookup_salted = lookup.withColumn("_salt", F.explode(replicas))
    return big_salted.join(lookup_salted, [on, "_salt"], how).drop("_salt")
