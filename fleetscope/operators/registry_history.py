"""Registry history: every version of an aircraft's registration, with the time it held.

The registry file only says what holds now.  The history keeps a row for each version of
an address: manufacturer, model and category.  ``valid_from`` is null for versions of the
first file, ``valid_to`` for those that still hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.measures import airborne
from fleetscope.operators.joins import checked_broadcast

HISTORY_SCHEMA = """icao24 string, version int, valid_from timestamp, valid_to timestamp,
mark string, manufacturer string, model string, category string"""
_VALUES = ["manufacturer", "model", "category"]


def extend_history(history: DataFrame, registry: DataFrame, since: dt.datetime | None) -> DataFrame:
    """The history after a refresh: ``registry`` holds from ``since`` on (None: has always held).

    Versions that the registry no longer has, or has with other values, end at ``since``;
    new values begin a version.  Nothing else in earlier rows changes, and the same registry
    a second time changes nothing.  ``registry`` has one row for each address.
    """
    at = F.lit(since).cast("timestamp")
    newest = Window.partitionBy("icao24").orderBy(F.desc("version"))
    last = history.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(
        "icao24", F.col("version").alias("_version"), F.when(F.col("valid_to").isNull(), F.struct(*_VALUES)).alias("_held"),
    )
    now = registry.select("icao24", F.struct(*_VALUES).alias("_now"))
    ends = F.col("valid_to").isNull() & ~F.struct(*_VALUES).eqNullSafe(F.col("_now"))
    kept = history.join(now, "icao24", "left").withColumn("valid_to", F.when(ends, at).otherwise(F.col("valid_to")))
    begun = registry.join(last, "icao24", "left").where(~F.struct(*_VALUES).eqNullSafe(F.col("_held"))).select(
        "icao24", (F.coalesce("_version", F.lit(0)) + 1).alias("version"), at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "mark", *_VALUES,
    )
    return kept.drop("_now").unionByName(begun)


def observations_by_version(history: DataFrame, star: DataFrame) -> DataFrame:
    """Every version with the observations, and those in the air, made while it held."""
    held = history.select("icao24", "version", "valid_from", "valid_to")
    ts = F.col("snapshot_ts")
    during = F.coalesce(ts >= F.col("valid_from"), F.col("valid_from").isNull()) & F.coalesce(ts < F.col("valid_to"), F.col("valid_to").isNull())
    counts = (
        star.select("icao24", "snapshot_ts", "on_ground").join(checked_broadcast(held), "icao24").where(during)
        .groupBy("icao24", "version").agg(F.count(F.lit(1)).alias("observations"), airborne().alias("airborne"))
    )
    return history.join(counts, ["icao24", "version"], "left").na.fill(0, ["observations", "airborne"])
