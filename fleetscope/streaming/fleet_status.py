"""Status board of the fleet, kept up to date as poll files land.

The state has one row per aircraft: its newest sighting and when it was last airborne.
Each micro-batch reads the files that land for the first time, merges them into the state
of the batch before, and publishes the result as a version of its own.  Merging takes the
newest sighting whatever the order of arrival, so late files never replace a newer one;
a batch that is repeated after a failure starts from the same earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.operators import snapshots as S
from fleetscope.operators.joins import checked_broadcast
from fleetscope.session import materialize
from fleetscope.sources.warehouse import publish_version, read_or_empty, read_version
from fleetscope.streaming.ingest import LANDING_SCHEMA

SHOWN = ["snapshot_ts", "callsign", "origin_country", "latitude", "longitude", "baro_altitude", "ground_speed", "on_ground"]
STATUS_SCHEMA = """icao24 string, snapshot_ts timestamp, file_name string, position int, callsign string,
origin_country string, latitude double, longitude double, baro_altitude double, ground_speed double,
on_ground boolean, last_airborne_ts timestamp"""


def newest_sightings(rows: DataFrame) -> DataFrame:
    """One row per aircraft from rows of STATUS_SCHEMA, which may be states themselves."""
    order = ["snapshot_ts", "file_name", "position"]
    newest = F.max(F.struct(*order, *(c for c in SHOWN if c not in order)))
    merged = rows.groupBy("icao24").agg(newest.alias("newest"), F.max("last_airborne_ts").alias("last_airborne_ts"))
    return merged.select("icao24", "newest.*", "last_airborne_ts")


def sightings(landings: DataFrame) -> DataFrame:
    """The state vectors of landed files in the form of the state; those without an address are left out."""
    rows = S.state_clean(S.state_vector_decode(S.raw_snapshot_scan(landings))).where("icao24 != ''")
    return rows.withColumn("last_airborne_ts", F.when(~F.col("on_ground"), F.col("snapshot_ts")))


def start_status(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Bring the status board at ``table`` up to date with the files in ``landing``, then stop."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Only names and times are compared; no body is shuffled.
        first = materialize(batch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at")))
        counted = read_or_empty(session, f"{table}/files", "file_name string, batch bigint").where(F.col("batch") < batch_id)
        known = materialize(counted.join(checked_broadcast(first.select("file_name")), "file_name", "left_semi").select("file_name").distinct())
        fresh = materialize(first.join(known, "file_name", "left_anti"))
        landed = batch.join(checked_broadcast(fresh), ["file_name", "landed_at"], "left_semi")
        state = read_version(session, f"{table}/state", STATUS_SCHEMA, before=batch_id)
        publish_version(newest_sightings(state.unionByName(sightings(landed).select(state.columns))), f"{table}/state", batch_id)
        fresh.select("file_name").write.mode("overwrite").parquet(f"{table}/files/batch={batch_id}")

    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fleet_status(spark: SparkSession, table: str) -> DataFrame:
    """Where each aircraft was last seen, and when it last flew."""
    return read_version(spark, f"{table}/state", STATUS_SCHEMA).select("icao24", *SHOWN, "last_airborne_ts")
