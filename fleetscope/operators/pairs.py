"""Observation table with one row per aircraft and snapshot time.

Overlapping exports and reloads can deliver the same aircraft at the same
snapshot time more than once.  This table keeps one row per
``(icao24, snapshot_ts)``: the one with the least ``(source_file,
line_number)``, in whatever order and batches the rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.measures import utc_date
from fleetscope.session import materialize
from fleetscope.sources.day_tables import read_days, replace_days

PAIR_COLUMNS = [
    "icao24",
    "snapshot_ts",
    "source_file",
    "line_number",
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "ground_speed",
    "on_ground",
]
_PAYLOAD = PAIR_COLUMNS[2:]
PAIR_SCHEMA = """icao24 string, snapshot_ts timestamp, source_file string, line_number int, callsign string,
latitude double, longitude double, baro_altitude double, ground_speed double, on_ground boolean"""


def pair_dedup(rows: DataFrame) -> DataFrame:
    """One row per (icao24, snapshot_ts): the least (source_file, line_number).

    ``min`` over a struct led by the file and line picks that row and runs
    as a partial aggregation on every task before the shuffle.
    """
    return (
        rows.groupBy("icao24", "snapshot_ts")
        .agg(F.min(F.struct(*_PAYLOAD)).alias("r"))
        .select("icao24", "snapshot_ts", *[f"r.{c}" for c in _PAYLOAD])
    )


def merge_pairs(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Add the batch's pairs to the table at ``path``; return how many are new or have another row now.

    Where the table holds a pair already, the row with the least (source_file,
    line_number) of both stays, so any split of the rows into batches leaves the same
    table.  Only the UTC days with such changes are written anew.
    """
    pairs = pair_dedup(rows).withColumn("day", utc_date("snapshot_ts"))
    stored = read_days(spark, path, PAIR_SCHEMA, pairs.select("day").distinct())
    key = ["icao24", "snapshot_ts"]
    both = materialize(
        stored.select("*", F.lit(False).alias("_new")).unionByName(pairs.select("*", F.lit(True).alias("_new")))
        .groupBy(*key, "day").agg(F.min(F.struct(*_PAYLOAD, "_new")).alias("r"))
        .select(*key, "day", *[f"r.{c}" for c in _PAYLOAD], "r._new")
    )
    changed = materialize(both.where("_new").groupBy("day").count())  # one row for each day
    added = changed.agg(F.sum("count")).first()[0] or 0
    if added:
        replace_days(both.drop("_new").join(F.broadcast(changed.select("day")), "day"), path)
    return added


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    return read_days(spark, path, PAIR_SCHEMA).select(*PAIR_COLUMNS)
