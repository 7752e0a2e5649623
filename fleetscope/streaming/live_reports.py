"""Reports kept up to date as poll files land.

The stream counts every file once, at its first landing, whatever its lateness.  Each
micro-batch adds one small row of counts per new file name to a Parquet table, in a
folder of its own that a replay writes anew, so neither a restart nor a retry counts a
file twice.  Counts are taken where a file is read: no body is shuffled and no vector
exploded.  The reports sum the table when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.measures import percent, utc_hour
from fleetscope.operators import snapshots as S
from fleetscope.sources.warehouse import read_or_empty
from fleetscope.streaming.ingest import LANDING_SCHEMA

COUNTS_SCHEMA = (
    "file_name string, landed_at timestamp, snapshot_ts timestamp, "
    "observations bigint, airborne bigint, on_ground bigint, batch bigint"
)


def first_landing_counts(landings: DataFrame) -> DataFrame:
    """Per file name, the snapshot time and counts of its earliest landing.

    A file whose earliest landing is unreadable or has no vectors gets no snapshot time.
    """
    states = F.col("env.states")
    counted = S.readable() & (F.size(states) > 0)
    counts = S.with_envelope(landings).select(
        "file_name",
        F.struct(
            "landed_at",
            F.when(counted, F.timestamp_seconds("env.time")).alias("snapshot_ts"),
            F.size(states).cast("bigint").alias("observations"),
            S.count_vectors(states, lambda v: F.get(v, 8) == "false").alias("airborne"),
            S.count_vectors(states, lambda v: F.get(v, 8) == "true").alias("on_ground"),
        ).alias("counts"),
    )
    return counts.groupBy("file_name").agg(F.min("counts").alias("first")).select("file_name", "first.*")


def start_report(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Count newly landed files into ``table``; runs until caught up with the folder."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_or_empty(batch.sparkSession, table, COUNTS_SCHEMA).where(F.col("batch") < batch_id)
        new = first_landing_counts(batch).join(earlier.select("file_name"), "file_name", "left_anti")
        new.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def snapshot_evolution(spark: SparkSession, table: str) -> DataFrame:
    """Per snapshot time: vectors, airborne and on-ground counts so far."""
    counts = read_or_empty(spark, table, COUNTS_SCHEMA).where("snapshot_ts is not null")
    return counts.groupBy("snapshot_ts").agg(
        *(F.sum(c).alias(c) for c in ("observations", "airborne", "on_ground"))
    )


def hourly_utilization(spark: SparkSession, table: str) -> DataFrame:
    """Per UTC hour of the snapshot time: vectors, airborne vectors and their share so far."""
    hours = snapshot_evolution(spark, table).groupBy(utc_hour("snapshot_ts").alias("hour_start"))
    sums = hours.agg(F.sum("observations").alias("observations"), F.sum("airborne").alias("airborne"))
    return sums.withColumn("utilization_pct", percent("airborne", "observations"))
