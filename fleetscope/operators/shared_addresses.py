"""Addresses that several aircraft must be sending.

A transponder left at a default address mixes the positions of many aircraft into one
track.  It shows as jumps that no aircraft could fly in the time between two positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.airports import distance_km, is_position

MAX_SPEED = 400.0  # metres a second, above any airliner with the wind behind it
PIECE_SECONDS = 3600
_FIX = ["last_position", "latitude", "longitude"]


def _jump_km(before: str, after: str, max_speed: float) -> Column:
    """Kilometres between two fixes if they are too far apart for the time between them, else null."""
    a, b = ([F.col(f"{side}.{c}") for c in _FIX] for side in (before, after))
    km = distance_km(a[1], a[2], b[1], b[2])
    # Times are whole seconds, so up to one more may have passed.
    return F.when(km * 1000 > max_speed * (b[0] - a[0] + 1), km)


def shared_addresses(rows: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Per address with at least one jump: its fixes, jumps and the widest jump.

    A shared address may hold a large share of all rows, so its fixes are compared within
    hours; the first and last fix of each hour then meet their neighbours.  Rows without a
    time or a valid position are ignored, and repeated ones count once.
    """
    fixes = rows.where(is_position(F.col("latitude"), F.col("longitude")) & F.col("last_position").isNotNull()).select(
        "icao24", F.floor(F.col("last_position") / PIECE_SECONDS).alias("_piece"), F.struct(*_FIX).alias("_fix"),
    ).distinct()
    in_piece = Window.partitionBy("icao24", "_piece").orderBy("_fix")
    pieces = (
        fixes.withColumn("_before", F.lag("_fix").over(in_piece))
        .withColumn("_km", _jump_km("_before", "_fix", max_speed))
        .groupBy("icao24", "_piece")
        .agg(F.count(F.lit(1)).alias("fixes"), F.count("_km").alias("jumps"), F.max("_km").alias("_km"), F.min("_fix").alias("_first"), F.max("_fix").alias("_last"))
    )
    by_piece = Window.partitionBy("icao24").orderBy("_piece")
    between = _jump_km("_before", "_first", max_speed)
    return (
        pieces.withColumn("_before", F.lag("_last").over(by_piece)).withColumn("_between", between)
        .groupBy("icao24")
        .agg(
            F.sum("fixes").alias("fixes"), (F.sum("jumps") + F.count("_between")).alias("jumps"),
            F.greatest(F.max("_km"), F.max("_between")).alias("widest_km"),
        )
        .where("jumps > 0")
    )
