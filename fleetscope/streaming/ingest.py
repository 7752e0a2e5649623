"""Continuous ingest of landed poll files into the warehouse.

Landed files arrive in a landing folder as rows of (file_name, box_id,
landed_at, body).  A Structured Streaming query reads the folder and hands
each micro-batch to :func:`load_landings`, which

1. keeps each file name's first landing in the batch,
2. drops files the warehouse already loaded (the loaded-files manifest),
3. quarantines bodies that cannot be read,
4. decodes and cleans the state vectors and loads them with the batch loader
   (dimension first, then facts), the first row of an aircraft being decided
   by (landed_at, file_name, position),
5. appends the files to the manifest.

The manifest is written last and every load step skips what is already
stored, so a micro-batch replayed after a failure changes nothing; the
stream's checkpoint makes a restart continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.operators import loading as L
from fleetscope.operators import snapshots as S
from fleetscope.operators.joins import checked_broadcast
from fleetscope.session import materialize
from fleetscope.sources.poll_files import write_quarantine
from fleetscope.sources.warehouse import append_table, read_or_empty

LANDING_SCHEMA = "file_name string, box_id bigint, landed_at timestamp, body string"
INGEST_ORDER = ["landed_at", "source_file", "line_number"]


def first_landings(landings: DataFrame) -> DataFrame:
    """Each file name once, from its earliest landing in ``landings``."""
    first = landings.groupBy("file_name").agg(
        F.min(F.struct("landed_at", "box_id", "body")).alias("l")
    )
    return first.select("file_name", "l.box_id", "l.landed_at", "l.body")


def landed_rows(polls: DataFrame) -> DataFrame:
    """Clean state rows of landed files, in the batch loader's input form."""
    clean = S.state_clean(S.state_vector_decode(S.raw_snapshot_scan(polls)), keep=("landed_at",))
    return clean.select(
        "*",
        F.col("file_name").alias("source_file"),
        F.col("position").alias("line_number"),
    )


def load_landings(spark: SparkSession, wh: L.Warehouse, landings: DataFrame) -> L.LoadResult:
    """Load one batch of landed files (see the module description)."""
    firsts = materialize(first_landings(landings))
    # The manifest grows with every file ever loaded; only the names of this
    # batch (a checked broadcast) are looked up in it, so it is scanned once
    # per batch on one column and never shuffled.  Both inputs of ``fresh``
    # are written tables, so it reads the same rows at every use.
    names = checked_broadcast(firsts.select("file_name"))
    loaded = read_or_empty(spark, wh.loaded_files, "file_name string, landed_at timestamp")
    seen = materialize(loaded.select("file_name").join(names, "file_name", "left_semi").distinct())
    fresh = firsts.join(seen, "file_name", "left_anti")
    unreadable = S.unreadable_polls(fresh)
    if not unreadable.isEmpty():
        write_quarantine(wh.quarantine, unreadable)
    result = L.load_batch(spark, wh, landed_rows(fresh), order=INGEST_ORDER)
    append_table(fresh.select("file_name", "landed_at"), wh.loaded_files)
    return result


def start_ingest(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream over ``landing``; it stops when caught up.

    ``trigger(availableNow=True)`` processes every file present at start in
    one or more micro-batches, then stops; run it on a schedule, or swap
    the trigger for ``processingTime`` to keep it running.
    """
    wh = L.Warehouse(warehouse_root)
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_landings(batch.sparkSession, wh, batch)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested_star(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The warehouse's facts with aircraft key, address and country."""
    return L.read_star(spark, L.Warehouse(warehouse_root), with_key=True)
