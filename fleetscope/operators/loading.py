"""Incremental star-schema load: aircraft dimension and observation facts.

A batch of clean snapshot rows is loaded in this order:

1. facts are reduced to one row per ``(source_file, line_number)``;
2. a per-aircraft rollup gives each address its first-row country, first
   sighting and row count (partial aggregation, so a hot address costs one
   row per task);
3. aircraft missing from the dimension get the next consecutive keys and are
   appended; the dimension is read back before any fact is written;
4. a key range for the batch's facts is reserved in the key log;
5. facts not already stored (same ``source_file`` and ``line_number`` on the
   batch's snapshot dates) get their aircraft key and an observation key and
   are appended, partitioned by snapshot date;
6. the counts are appended to the load log.

Every step skips what an earlier run already stored, so rerunning a batch,
or retrying after a failure part-way, leaves the same tables.  A journal notes
the first keys of each load before it writes anything.  A load that finds an
unfinished one takes it over, and counts what both have written by these keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.measures import utc_date
from fleetscope.operators.facts import (
    FIRST_ROW_ORDER,
    aircraft_rollup,
    distinct_facts,
    resolve_first_countries,
)
from fleetscope.operators.joins import BROADCAST_ROWS, checked_broadcast, counted_side, salted_lookup
from fleetscope.operators.keys import consecutive_index
from fleetscope.session import materialize
from fleetscope.sources.warehouse import append_table, read_or_empty

DIM_SCHEMA = "aircraft_key int, icao24 string, origin_country string"
KEY_LOG_SCHEMA = "batch int, key_base bigint, key_limit bigint"
JOURNAL_SCHEMA = "batch int, first_aircraft int, first_observation bigint"
LOAD_LOG_SCHEMA = "batch int, new_aircraft bigint, observations bigint"

FACT_COLUMNS = [
    "observation_key",
    "aircraft_key",
    "snapshot_ts",
    "callsign",
    "latitude",
    "longitude",
    "altitude",
    "ground_speed",
    "on_ground",
]
# Clean columns the loader keeps from each fact.
LOAD_COLUMNS = [
    "icao24",
    "origin_country",
    "snapshot_ts",
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "ground_speed",
    "on_ground",
]
STAR_COLUMNS = [
    "icao24",
    "origin_country",
    "snapshot_ts",
    "callsign",
    "latitude",
    "longitude",
    "altitude",
    "ground_speed",
    "on_ground",
]

FACT_SCHEMA = """observation_key bigint, aircraft_key int, snapshot_ts timestamp, callsign string,
latitude double, longitude double, altitude double, ground_speed double, on_ground boolean"""


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    @property
    def dim_aircraft(self) -> str:
        return f"{self.root}/dim_aircraft"

    @property
    def fact_observation(self) -> str:
        return f"{self.root}/fact_observation"

    @property
    def key_log(self) -> str:
        return f"{self.root}/key_log"

    @property
    def journal(self) -> str:
        return f"{self.root}/load_journal"

    @property
    def load_log(self) -> str:
        return f"{self.root}/load_log"

    @property
    def loaded_files(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def set_aside(self) -> str:
        return f"{self.root}/set_aside"


@dataclass(frozen=True)
class LoadResult:
    batch: int
    new_aircraft: int
    observations: int


def aircraft_dedup(rows: DataFrame) -> DataFrame:
    """One row per address: the country of its first row, later ones ignored."""
    return aircraft_rollup(rows)


def aircraft_firsts(facts: DataFrame, order: Sequence[str] = FIRST_ROW_ORDER) -> DataFrame:
    """Per address: first-row country, time of the first row and fact count.

    ``order`` names the columns that decide which row comes first; its first
    column is a time.  Everything over the facts is a hash aggregation per
    (aircraft, country); see :func:`resolve_first_countries`.
    """
    time_col = order[0]
    per_country = materialize(
        facts.groupBy("icao24", "origin_country").agg(
            F.min(time_col).alias("_t"), F.count(F.lit(1)).alias("rows")
        )
    )
    countries = resolve_first_countries(
        facts, per_country.select("icao24", "origin_country", "_t"), order
    )
    totals = per_country.groupBy("icao24").agg(
        F.min("_t").alias("first_time"), F.sum("rows").alias("rows")
    )
    return totals.join(countries, "icao24")


def first_rows(facts: DataFrame, aircraft: DataFrame, order: Sequence[str]) -> DataFrame:
    """``first_seen``: the ``order`` values of each given aircraft's first row.

    Only the facts at each aircraft's first time are read (a broadcast of
    the aircraft when their count allows), so the string-ordered minimum runs
    over about one row per aircraft.
    """
    at = aircraft.select("icao24", F.col("first_time").alias(order[0]))
    rows = facts.select("icao24", *order).join(checked_broadcast(at), ["icao24", order[0]])
    return rows.groupBy("icao24").agg(F.min(F.struct(*order)).alias("first_seen"))


def new_aircraft(batch_aircraft: DataFrame, dim: DataFrame) -> DataFrame:
    """Aircraft of a batch whose address is not yet in the dimension."""
    return batch_aircraft.join(dim.select("icao24"), "icao24", "left_anti")


def _scalar(df: DataFrame, expr) -> int | None:
    return df.agg(expr.alias("v")).first()["v"]


def load_dimension(
    spark: SparkSession,
    wh: Warehouse,
    facts: DataFrame,
    firsts: DataFrame,
    order: Sequence[str] = FIRST_ROW_ORDER,
) -> tuple[DataFrame, int]:
    """Append the batch's new aircraft with the next keys; return (dimension, added)."""
    dim = read_or_empty(spark, wh.dim_aircraft, DIM_SCHEMA)
    fresh = materialize(new_aircraft(firsts, dim))
    fresh = fresh.join(first_rows(facts, fresh, order), "icao24")
    base = _scalar(dim, F.max("aircraft_key")) or 0
    keyed = consecutive_index(
        fresh,
        [*[F.col(f"first_seen.{c}") for c in order], F.col("icao24")],
        "aircraft_key",
        start=base + 1,
    )
    added = keyed.count()
    if added:
        append_table(
            keyed.select(
                F.col("aircraft_key").cast("int"), "icao24", "origin_country"
            ),
            wh.dim_aircraft,
        )
    return read_or_empty(spark, wh.dim_aircraft, DIM_SCHEMA), added


@dataclass(frozen=True)
class _Load:
    batch: int
    first_aircraft: int
    first_observation: int
    taken_over: bool


def _begin_load(spark: SparkSession, wh: Warehouse) -> _Load:
    """Note a new load in the journal, or take over the last one if it never ended."""
    begun = read_or_empty(spark, wh.journal, JOURNAL_SCHEMA).orderBy(F.desc("batch")).first()
    ended = _scalar(read_load_log(spark, wh), F.max("batch")) or 0
    if begun is not None and begun["batch"] > ended:
        return _Load(*begun, taken_over=True)
    aircraft = _scalar(read_or_empty(spark, wh.dim_aircraft, DIM_SCHEMA), F.max("aircraft_key")) or 0
    keys = _scalar(read_or_empty(spark, wh.key_log, KEY_LOG_SCHEMA), F.max("key_limit")) or 0
    load = (ended + 1, aircraft + 1, keys + 1)
    append_table(spark.createDataFrame([load], JOURNAL_SCHEMA), wh.journal)
    return _Load(*load, taken_over=False)


def _reserve_keys(spark: SparkSession, wh: Warehouse, batch: int, count: int) -> int:
    """Reserve ``count`` observation keys for ``batch``; return the first.

    The range is logged before any fact is written, so a failed batch only
    leaves an unused range behind.
    """
    base = (_scalar(read_or_empty(spark, wh.key_log, KEY_LOG_SCHEMA), F.max("key_limit")) or 0) + 1
    append_table(
        spark.createDataFrame([(batch, base, base + count - 1)], KEY_LOG_SCHEMA), wh.key_log
    )
    return base


def hot_keys(counts: DataFrame, key: str) -> list:
    """Keys holding more ``rows`` than half a task's fair share.

    There are fewer than two for each shuffle partition.
    """
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = _scalar(counts, F.sum("rows")) or 0
    threshold = max(1, total // max(1, 2 * partitions))
    hot = counts.where((F.col("rows") > threshold) & F.col(key).isNotNull()).select(key)
    return [r[key] for r in hot.collect()]


def lookup_aircraft_keys(facts: DataFrame, dim: DataFrame, firsts: DataFrame) -> DataFrame:
    """Attach ``aircraft_key`` to each fact; a fact without an address keeps a null key.

    A dimension of at most ``BROADCAST_ROWS`` rows (counted) is broadcast;
    a larger one is joined by shuffle with the batch's hot addresses (found
    in the per-aircraft row counts) salted over several tasks.
    """
    keys = dim.select("icao24", "aircraft_key")
    if keys.count() <= BROADCAST_ROWS:
        return facts.join(F.broadcast(keys), "icao24", "left")
    return salted_lookup(facts, keys, "icao24", hot_keys(firsts, "icao24"), how="left")


def load_batch(
    spark: SparkSession,
    wh: Warehouse,
    rows: DataFrame,
    order: Sequence[str] = FIRST_ROW_ORDER,
) -> LoadResult:
    """Load one batch of clean snapshot rows into the warehouse.

    ``rows`` carry the clean columns plus ``source_file`` and
    ``line_number``; ``order`` decides each new aircraft's first row.
    """
    load = _begin_load(spark, wh)
    facts = materialize(
        distinct_facts(rows, [*LOAD_COLUMNS, *order]).withColumn(
            "snapshot_date", utc_date("snapshot_ts")
        )
    )
    firsts = materialize(aircraft_firsts(facts, order))
    dim, added = load_dimension(spark, wh, facts, firsts, order)

    dates = [r["snapshot_date"] for r in facts.select("snapshot_date").distinct().collect()]
    stored = read_or_empty(
        spark, wh.fact_observation, "source_file string, line_number int, snapshot_date date"
    )
    if dates:
        stored = stored.where(F.col("snapshot_date").isin(dates))
    known, held = counted_side(stored.select("source_file", "line_number"))
    # Without stored facts on these dates the batch, already written, is numbered as it is.
    pending = materialize(facts.join(known, ["source_file", "line_number"], "left_anti")) if held else facts

    observations = pending.count()
    base = _reserve_keys(spark, wh, load.batch, observations)
    if observations:
        numbered = consecutive_index(pending, [], "observation_key", start=base, written=True)
        numbered = lookup_aircraft_keys(numbered, dim, firsts)
        (
            numbered.select(
                "observation_key",
                F.col("aircraft_key").cast("int"),
                "snapshot_ts",
                "callsign",
                "latitude",
                "longitude",
                F.col("baro_altitude").alias("altitude"),
                "ground_speed",
                "on_ground",
                "source_file",
                "line_number",
                "snapshot_date",
            )
            .sortWithinPartitions("snapshot_date")
            .write.mode("append")
            .partitionBy("snapshot_date")
            .parquet(wh.fact_observation)
        )
    if load.taken_over:
        added = dim.where(F.col("aircraft_key") >= load.first_aircraft).count()
        observations = read_facts(spark, wh).where(F.col("observation_key") >= load.first_observation).count()
    append_table(
        spark.createDataFrame([(load.batch, added, observations)], LOAD_LOG_SCHEMA), wh.load_log
    )
    return LoadResult(load.batch, added, observations)


def read_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The fact table with its declared columns."""
    return read_or_empty(spark, wh.fact_observation, FACT_SCHEMA).select(*FACT_COLUMNS)


def star_join(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts with their aircraft's address and dimension country.

    Facts without an aircraft stay.  The dimension is broadcast when its counted size
    allows; otherwise the join is a shuffle with the hot aircraft salted.
    """
    side = dim.select("aircraft_key", "icao24", "origin_country")
    if side.count() <= BROADCAST_ROWS:
        return facts.join(F.broadcast(side), "aircraft_key", "left")
    counts = facts.groupBy("aircraft_key").agg(F.count(F.lit(1)).alias("rows"))
    return salted_lookup(facts, side, "aircraft_key", hot_keys(counts, "aircraft_key"), how="left")


def read_star(spark: SparkSession, wh: Warehouse, with_key: bool = False) -> DataFrame:
    """The observation star: every fact with its aircraft's address and country."""
    joined = star_join(read_facts(spark, wh), read_or_empty(spark, wh.dim_aircraft, DIM_SCHEMA))
    cols = (["aircraft_key"] if with_key else []) + STAR_COLUMNS
    return joined.select(*cols)


def read_load_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.load_log, LOAD_LOG_SCHEMA)
