"""Warehouse load jobs over a table folder.

The incremental jobs load the clean snapshot table in two batches, split at
2026-07-16 00:00 UTC, into an empty warehouse created in a fresh folder of
the shared checkpoint area; ``warehouse_load`` loads everything at once.
Every load skips what the tables already hold, so rerunning one leaves the
tables unchanged.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import loading as L
from fleetscope.operators import registry as G
from fleetscope.operators import snapshots as S
from fleetscope.operators.active_fleet import active_fleet, merge_summaries
from fleetscope.operators.audits import star_integrity_audit as audit_rules
from fleetscope.operators.country_reports import country_fleet_reports as report_countries
from fleetscope.operators.facts import FIRST_ROW_ORDER
from fleetscope.operators.joins import checked_broadcast
from fleetscope.operators.pairs import merge_pairs, read_pairs
from fleetscope.operators.registry_history import HISTORY_SCHEMA, extend_history, observations_by_version
from fleetscope.plans.oracle import FACTS, pct
from fleetscope.plans.registry import KEYED_REGISTRY_SQL_CTE as _KEYED_REGISTRY
from fleetscope.session import materialize, read_table, run_folder
from fleetscope.sources.clean_csv import read_snapshot_files, write_snapshot_files
from fleetscope.sources.warehouse import append_table, publish_version, read_or_empty, read_version, replace_table

log = logging.getLogger(__name__)

# Where the two-batch jobs split the clean snapshot table.
BATCH_SPLIT = dt.datetime(2026, 7, 16, tzinfo=dt.timezone.utc)

# When the later edition of the registry takes over.
CHANGE_OVER = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def _split_column():
    return F.timestamp_seconds(F.lit(int(BATCH_SPLIT.timestamp())))


def two_batches(clean_states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows before the split, and rows at or after it."""
    split = _split_column()
    return (
        clean_states.where(F.col("snapshot_ts") < split),
        clean_states.where(F.col("snapshot_ts") >= split),
    )


def load_two_batches(spark: SparkSession, root: str) -> tuple[L.Warehouse, list[L.LoadResult]]:
    """Load both batches, first batch first, into a new warehouse."""
    wh = L.Warehouse(run_folder(spark, "warehouse"))
    first, second = two_batches(read_table(spark, root, "clean_states"))
    results = [L.load_batch(spark, wh, first), L.load_batch(spark, wh, second)]
    return wh, results


def aircraft_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One address and first-row country per aircraft."""
    return L.aircraft_dedup(read_table(spark, root, "clean_states"))


AIRCRAFT_DEDUP_SQL = f"""
SELECT icao24, first(origin_country ORDER BY {", ".join(FIRST_ROW_ORDER)}) AS origin_country
FROM clean_states GROUP BY icao24
"""


def new_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft of the second batch not in the first batch's dimension."""
    first, second = two_batches(read_table(spark, root, "clean_states"))
    return L.new_aircraft(L.aircraft_dedup(second), L.aircraft_dedup(first))


NEW_AIRCRAFT_SQL = f"""
WITH b2 AS (SELECT icao24, first(origin_country ORDER BY {", ".join(FIRST_ROW_ORDER)}) AS origin_country
            FROM clean_states WHERE snapshot_ts >= TIMESTAMPTZ '2026-07-16 00:00:00+00'
            GROUP BY icao24)
SELECT * FROM b2 WHERE icao24 NOT IN
  (SELECT icao24 FROM clean_states WHERE snapshot_ts < TIMESTAMPTZ '2026-07-16 00:00:00+00')
"""


def aircraft_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """The aircraft dimension after loading both batches."""
    wh, _ = load_two_batches(spark, root)
    return spark.read.parquet(wh.dim_aircraft)


AIRCRAFT_DIMENSION_LOAD_SQL = """
WITH f AS (
  SELECT icao24,
         first(origin_country ORDER BY snapshot_ts, source_file, line_number) AS origin_country,
         min(snapshot_ts) AS ts,
         first(source_file ORDER BY snapshot_ts, source_file, line_number) AS sf,
         first(line_number ORDER BY snapshot_ts, source_file, line_number) AS ln
  FROM clean_states GROUP BY icao24)
SELECT CAST(row_number() OVER (ORDER BY ts, sf, ln, icao24) AS INTEGER) AS aircraft_key,
       icao24, origin_country
FROM f
"""


def observation_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The observation facts after loading both batches."""
    wh, _ = load_two_batches(spark, root)
    return L.read_facts(spark, wh)


def observation_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Facts joined to the aircraft dimension, after loading both batches."""
    wh, _ = load_two_batches(spark, root)
    return L.read_star(spark, wh)


OBSERVATION_STAR_JOIN_SQL = f"""
WITH {FACTS},
a AS (SELECT icao24, first(origin_country ORDER BY snapshot_ts, source_file, line_number) AS origin_country
      FROM clean_states GROUP BY icao24)
SELECT f.icao24, a.origin_country, f.snapshot_ts, f.callsign, f.latitude, f.longitude,
       f.baro_altitude AS altitude, f.ground_speed, f.on_ground
FROM facts f JOIN a USING (icao24)
"""


def warehouse_append_scan(spark: SparkSession, root: str) -> DataFrame:
    """Tables created by the first append, appended again, and read back."""
    wh, _ = load_two_batches(spark, root)
    return L.read_star(spark, wh)


WAREHOUSE_APPEND_SCAN_SQL = OBSERVATION_STAR_JOIN_SQL


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every clean snapshot at once into an empty warehouse.

    The load reports its counts; rerunning it on the same input (or after a
    failure part-way) appends nothing, see :func:`fleetscope.operators.loading.load_batch`.
    """
    wh = L.Warehouse(run_folder(spark, "warehouse"))
    result = L.load_batch(spark, wh, read_table(spark, root, "clean_states"))
    log.info("warehouse load: %s", result)
    return L.read_star(spark, wh, with_key=True)


WAREHOUSE_LOAD_SQL = f"""
WITH {FACTS},
f AS (
  SELECT icao24,
         first(origin_country ORDER BY snapshot_ts, source_file, line_number) AS origin_country,
         min(snapshot_ts) AS ts,
         first(source_file ORDER BY snapshot_ts, source_file, line_number) AS sf,
         first(line_number ORDER BY snapshot_ts, source_file, line_number) AS ln
  FROM clean_states GROUP BY icao24),
dim AS (SELECT CAST(row_number() OVER (ORDER BY ts, sf, ln, icao24) AS INTEGER) AS aircraft_key,
               icao24, origin_country FROM f)
SELECT d.aircraft_key, x.icao24, d.origin_country, x.snapshot_ts, x.callsign, x.latitude,
       x.longitude, x.baro_altitude AS altitude, x.ground_speed, x.on_ground
FROM facts x JOIN dim d USING (icao24)
"""


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: aircraft and observations inserted, and keyed registry rows."""
    wh, _ = load_two_batches(spark, root)
    keyed = G.registry_keying(G.registry_clean(read_table(spark, root, "registry_extract")))
    registry = replace_table(G.registry_table(keyed), f"{wh.root}/dim_registry")
    registry_rows = registry.count()
    return (
        L.read_load_log(spark, wh)
        .select(
            F.col("batch").cast("int"),
            "new_aircraft",
            "observations",
            F.lit(registry_rows).cast("bigint").alias("registry_rows"),
        )
        .orderBy("batch")
    )


LOAD_SUMMARY_SQL = f"""
WITH {FACTS}, {_KEYED_REGISTRY},
b AS (SELECT *, CASE WHEN snapshot_ts < TIMESTAMPTZ '2026-07-16 00:00:00+00' THEN 1 ELSE 2 END AS batch
      FROM facts),
firsts AS (SELECT icao24, min(batch) AS batch FROM b GROUP BY icao24)
SELECT CAST(n.batch AS INTEGER) AS batch,
       CAST((SELECT COUNT(*) FROM firsts WHERE firsts.batch = n.batch) AS BIGINT) AS new_aircraft,
       CAST(COUNT(*) AS BIGINT) AS observations,
       CAST((SELECT COUNT(*) FROM keyed) AS BIGINT) AS registry_rows
FROM b n GROUP BY n.batch ORDER BY n.batch
"""


def star_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the star's key, not-null, foreign-key and length rules."""
    wh = L.Warehouse(run_folder(spark, "warehouse"))
    L.load_batch(spark, wh, read_table(spark, root, "clean_states"))
    keyed = G.registry_keying(G.registry_clean(read_table(spark, root, "registry_extract")))
    registry = replace_table(G.registry_table(keyed), f"{wh.root}/dim_registry")
    return audit_rules(
        spark.read.parquet(wh.dim_aircraft), L.read_facts(spark, wh), registry
    )


STAR_INTEGRITY_AUDIT_SQL = f"""
WITH {FACTS}, {_KEYED_REGISTRY},
dim AS (SELECT icao24, first(origin_country ORDER BY snapshot_ts, source_file, line_number) AS origin_country
        FROM clean_states GROUP BY icao24),
v AS (
  SELECT 'dim_aircraft' AS table_name, 'aircraft_key' AS column_name, 'unique' AS rule, 0 AS violations
  UNION ALL SELECT 'dim_aircraft', 'icao24', 'not_null', (SELECT COUNT(*) FROM dim WHERE icao24 IS NULL)
  UNION ALL SELECT 'dim_aircraft', 'icao24', 'unique', 0
  UNION ALL SELECT 'dim_aircraft', 'icao24', 'max_len_10', (SELECT COUNT(*) FROM dim WHERE length(icao24) > 10)
  UNION ALL SELECT 'dim_aircraft', 'origin_country', 'max_len_100',
                   (SELECT COUNT(*) FROM dim WHERE length(origin_country) > 100)
  UNION ALL SELECT 'fact_observation', 'aircraft_key', 'not_null', 0
  UNION ALL SELECT 'fact_observation', 'aircraft_key', 'foreign_key', 0
  UNION ALL SELECT 'fact_observation', 'snapshot_ts', 'not_null', (SELECT COUNT(*) FROM facts WHERE snapshot_ts IS NULL)
  UNION ALL SELECT 'fact_observation', 'callsign', 'max_len_20', (SELECT COUNT(*) FROM facts WHERE length(callsign) > 20)
  UNION ALL SELECT 'dim_registry', 'icao24', 'unique', 0
  UNION ALL SELECT 'dim_registry', 'mark', 'max_len_10', (SELECT COUNT(*) FROM keyed WHERE length(mark) > 10)
  UNION ALL SELECT 'dim_registry', 'manufacturer', 'max_len_60', (SELECT COUNT(*) FROM keyed WHERE length(manufacturer) > 60)
  UNION ALL SELECT 'dim_registry', 'model', 'max_len_80', (SELECT COUNT(*) FROM keyed WHERE length(model) > 80)
  UNION ALL SELECT 'dim_registry', 'category', 'max_len_60', (SELECT COUNT(*) FROM keyed WHERE length(category) > 60))
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM v
"""


def observation_pair_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One observation per aircraft and snapshot time, loaded in two batches."""
    path = f"{run_folder(spark, 'pairs')}/fact_observation_pair"
    first, second = two_batches(read_table(spark, root, "clean_states"))
    merge_pairs(spark, path, first)
    merge_pairs(spark, path, second)
    return read_pairs(spark, path)


OBSERVATION_PAIR_DEDUP_SQL = """
SELECT DISTINCT ON (icao24, snapshot_ts) icao24, snapshot_ts, source_file, line_number, callsign,
       latitude, longitude, baro_altitude, ground_speed, on_ground
FROM clean_states ORDER BY icao24, snapshot_ts, source_file, line_number
"""


def country_fleet_reports(spark: SparkSession, root: str, countries: Sequence[str] | None = None) -> DataFrame:
    """Fleet, aircraft, carrier and altitude reports of every country, from the stored warehouse."""
    wh = L.Warehouse(run_folder(spark, "warehouse"))
    L.load_batch(spark, wh, read_table(spark, root, "clean_states"))
    return report_countries(L.read_facts(spark, wh), spark.read.parquet(wh.dim_aircraft), read_table(spark, root, "carrier_names"), countries)


COUNTRY_FLEET_REPORTS_SQL = f"""
WITH star AS ({OBSERVATION_STAR_JOIN_SQL}),
s AS (SELECT *, callsign[1:3] AS prefix, on_ground = false AS up FROM star),
bands(position, label, lo, hi) AS (VALUES
  (1, '0-1k', 0, 1000), (2, '1-3k', 1000, 3000), (3, '3-6k', 3000, 6000),
  (4, '6-9k', 6000, 9000), (5, '9-12k', 9000, 12000), (6, '12k+', 12000, 20000)),
fleet AS (SELECT origin_country, 'fleet' AS report, 1 AS position, origin_country AS label, count(*) AS n,
                 count(DISTINCT icao24) AS aircraft, count_if(up) AS up FROM s GROUP BY origin_country),
planes AS (SELECT origin_country, 'aircraft' AS report, row_number() OVER (PARTITION BY origin_country ORDER BY count(*) DESC, icao24) AS position,
                  icao24 AS label, count(*) AS n, 1 AS aircraft, count_if(up) AS up FROM s GROUP BY origin_country, icao24),
lines AS (SELECT origin_country, 'carriers' AS report, row_number() OVER (PARTITION BY origin_country ORDER BY count(*) DESC, prefix) AS position,
                 coalesce(any_value(c.name), prefix) AS label, count(*) AS n, count(DISTINCT icao24) AS aircraft, count_if(up) AS up
          FROM s LEFT JOIN carrier_names c USING (prefix) WHERE callsign IS NOT NULL GROUP BY origin_country, prefix),
heights AS (SELECT f.origin_country, 'altitudes' AS report, b.position, b.label, count(s.icao24) AS n, count(DISTINCT s.icao24) AS aircraft, count(s.icao24) AS up
            FROM fleet f CROSS JOIN bands b LEFT JOIN s ON s.origin_country = f.origin_country AND s.up AND s.altitude > b.lo AND s.altitude <= b.hi
            GROUP BY ALL),
r AS (SELECT * FROM fleet UNION ALL SELECT * FROM planes WHERE position <= 10 UNION ALL SELECT * FROM lines WHERE position <= 10 UNION ALL SELECT * FROM heights)
SELECT origin_country, report, CAST(position AS INTEGER) AS position, label, CAST(n AS BIGINT) AS observations, CAST(aircraft AS BIGINT) AS aircraft,
       {pct("up", "n")} AS utilization_pct FROM r
"""


def load_poll_files(spark: SparkSession, wh: L.Warehouse, polls: DataFrame, files: str) -> L.LoadResult:
    """Export landed poll files as clean CSV files under ``files`` and load those into the warehouse.

    Files that an earlier run has loaded are skipped.  Rows without an address are no facts;
    they go to the warehouse's ``set_aside`` table.  A file is noted as loaded last, and
    every step before leaves out or replaces what is there already, so a retry after a
    failure loads nothing twice.
    """
    loaded = read_or_empty(spark, wh.loaded_files, "file_name string")
    names = materialize(polls.select("file_name").distinct().join(loaded, "file_name", "left_anti"))
    clean = S.clean_latest_states(polls.join(checked_broadcast(names), "file_name", "left_semi"))
    write_snapshot_files(clean, files)
    exported = F.regexp_replace("file_name", r"\.json$", ".csv").alias("source_file")
    rows = materialize(read_snapshot_files(spark, files, names.select(exported)))
    addressed = F.coalesce(F.col("icao24") != "", F.lit(False))
    held = read_or_empty(spark, wh.set_aside, "source_file string, line_number int")
    aside = materialize(rows.where(~addressed).join(held, ["source_file", "line_number"], "left_anti"))
    append_table(aside, wh.set_aside)
    result = L.load_batch(spark, wh, rows.where(addressed))
    append_table(names, wh.loaded_files)
    log.info("poll files: %s, %s rows set aside", result, aside.count())
    return result


def poll_files_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse after loading the older exports and then every landed poll file."""
    wh = L.Warehouse(run_folder(spark, "warehouse"))
    L.load_batch(spark, wh, read_table(spark, root, "clean_states"))
    load_poll_files(spark, wh, read_table(spark, root, "raw_polls"), f"{run_folder(spark, 'export')}/clean")
    return L.read_star(spark, wh)


def active_fleet_trend(spark: SparkSession, root: str) -> DataFrame:
    """Active aircraft per country over the last day, 7 days and 30 days, from stored daily summaries."""
    path = f"{run_folder(spark, 'summaries')}/active_fleet"
    for batch in two_batches(read_table(spark, root, "clean_states")):
        merge_summaries(spark, path, batch)
    return active_fleet(spark, path)


def refresh_history(spark: SparkSession, table: str, extract: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Extend the stored registry history by an edition that holds from ``since`` on; return the history."""
    registry = G.registry_table(G.registry_keying(G.registry_clean(extract)))
    publish_version(extend_history(read_version(spark, table, HISTORY_SCHEMA), registry, since), table)
    return read_version(spark, table, HISTORY_SCHEMA)


def registry_history(spark: SparkSession, root: str, change_over: dt.datetime = CHANGE_OVER) -> DataFrame:
    """Every version of an aircraft's registration, with the warehouse's observations made while it held."""
    table = f"{run_folder(spark, 'registry')}/registry_history"
    refresh_history(spark, table, read_table(spark, root, "registry_extract"))
    history = refresh_history(spark, table, read_table(spark, root, "registry_next"), change_over)
    return observations_by_version(history, poll_files_to_warehouse(spark, root))
