"""The airport nearest to a position.

Airports and positions are filed in cubes of space around the sphere's centre.  Two points
within ``max_km`` along the surface are no further apart in a straight line, so they lie in
the same or in adjacent cubes, at the poles and across the 180th meridian too.  Each airport
is listed in its own cube and all adjacent ones, so a position has to look into only one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.joins import checked_broadcast

EARTH_KM = 6371.0
MAX_KM = 50.0


def is_position(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere."""
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(latitude: Column, longitude: Column, side: float) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    ends = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(EARTH_KM * e / side).cast("int") for e in ends]


def airport_cubes(airports: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """For each cube of space, the airports in it and in the adjacent ones.

    Airports without a valid position are left out.
    """
    side = max_km * 1.000001  # for rounding
    lat, lon = F.col("latitude"), F.col("longitude")
    around = F.sequence(F.lit(-1), F.lit(1))
    placed = airports.where(is_position(lat, lon)).select(F.struct("code", "latitude", "longitude").alias("airport"), *(c.alias(f"_{n}") for n, c in zip("xyz", _cube(lat, lon, side))))
    for axis in ("_x", "_y", "_z"):
        placed = placed.withColumn("_d", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_d")).drop("_d")
    return checked_broadcast(placed.groupBy("_x", "_y", "_z").agg(F.collect_list("airport").alias("_airports")))


def with_nearest(rows: DataFrame, cubes: DataFrame, latitude: str, longitude: str, name: str, max_km: float = MAX_KM) -> DataFrame:
    """Add ``name``: code and km of the airport nearest to a position, null if none is within ``max_km``.

    ``cubes`` comes from :func:`airport_cubes` with the same ``max_km``.  Of equally near
    airports the one with the least code is taken.  No row is lost or repeated.
    """
    lat, lon = F.col(latitude), F.col(longitude)
    cube = [F.when(is_position(lat, lon), c) for c in _cube(lat, lon, max_km * 1.000001)]
    placed = rows.withColumns(dict(zip(("_x", "_y", "_z"), cube))).join(cubes, ["_x", "_y", "_z"], "left")
    measured = F.transform("_airports", lambda a: F.struct(distance_km(lat, lon, a["latitude"], a["longitude"]).alias("km"), a["code"].alias("code")))
    nearest = F.array_min(F.filter(measured, lambda m: m["km"] <= max_km))
    return placed.withColumn(name, nearest).drop("_x", "_y", "_z", "_airports")
