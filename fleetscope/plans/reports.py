"""Warehouse reports as jobs over a table folder.

Each job reads the clean snapshot table (and the carrier lookup where it
names carriers) from ``root`` and returns its report.  Beside each job is the
DuckDB statement that states the same report, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import reports as R
from fleetscope.operators.facts import distinct_facts
from fleetscope.plans.oracle import AIRCRAFT, FACTS, down, mean, pct, up
from fleetscope.session import read_table


def _facts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Facts of the clean snapshot table with just the columns a report reads."""
    return distinct_facts(read_table(spark, root, "clean_states"), columns)


# Columns each family of reports reads (the fact identity is always kept).
_COUNTRY = ("icao24", "origin_country", "snapshot_ts", "on_ground")
_CARRIER = ("icao24", "origin_country", "snapshot_ts", "callsign", "on_ground")


def _carriers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "carrier_names")


def global_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft, observations and snapshot times in the warehouse."""
    return R.global_volume(_facts(spark, root, "icao24", "snapshot_ts"))


GLOBAL_VOLUME_SQL = f"""
WITH {FACTS}
SELECT CAST(COUNT(DISTINCT icao24) AS BIGINT) AS aircraft,
       CAST(COUNT(*) AS BIGINT) AS observations,
       CAST(COUNT(DISTINCT snapshot_ts) AS BIGINT) AS snapshots
FROM facts
"""


def top_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """The ten most observed aircraft."""
    return R.top_aircraft(_facts(spark, root, *_COUNTRY, "baro_altitude"))


TOP_AIRCRAFT_SQL = f"""
WITH {FACTS}, {AIRCRAFT}
SELECT f.icao24, a.origin_country,
       CAST(COUNT(*) AS BIGINT) AS observations,
       {down("f.on_ground")} AS on_ground_count,
       {mean("f.baro_altitude")} AS mean_altitude
FROM facts f JOIN aircraft a USING (icao24)
GROUP BY f.icao24, a.origin_country
ORDER BY observations DESC, f.icao24
LIMIT 10
"""


def utilization_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Airborne share per country with at least five observations."""
    return R.country_utilization(_facts(spark, root, *_COUNTRY))


UTILIZATION_BY_COUNTRY_SQL = f"""
WITH {FACTS}, {AIRCRAFT},
per AS (
  SELECT a.origin_country, CAST(COUNT(*) AS BIGINT) AS observations,
         {up("f.on_ground")} AS airborne
  FROM facts f JOIN aircraft a USING (icao24) GROUP BY a.origin_country)
SELECT origin_country, observations, airborne,
       {pct("airborne", "observations")} AS utilization_pct
FROM per WHERE observations >= 5
ORDER BY observations DESC, origin_country
"""


def snapshot_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot time: counts, mean speed and a short label."""
    return R.snapshot_evolution(_facts(spark, root, "snapshot_ts", "on_ground", "ground_speed"))


SNAPSHOT_EVOLUTION_SQL = f"""
WITH {FACTS}
SELECT snapshot_ts, strftime(snapshot_ts AT TIME ZONE 'UTC', '%d/%m %H:%M') AS label,
       CAST(COUNT(*) AS BIGINT) AS observations,
       {up()} AS airborne,
       {down()} AS on_ground,
       {mean("ground_speed")} AS mean_speed
FROM facts GROUP BY snapshot_ts ORDER BY snapshot_ts
"""

_CANADIAN_PREFIXES = f"""
WITH {FACTS}, {AIRCRAFT},
cp AS (
  SELECT left(f.callsign, 3) AS prefix, f.icao24, f.on_ground
  FROM facts f JOIN aircraft a USING (icao24)
  WHERE a.origin_country = 'Canada' AND f.callsign IS NOT NULL)
"""


def carrier_prefix_stats(spark: SparkSession, root: str) -> DataFrame:
    """Top fifteen Canadian callsign prefixes with at least two observations."""
    return R.carrier_prefix_stats(_facts(spark, root, *_CARRIER))


CARRIER_PREFIX_STATS_SQL = (
    _CANADIAN_PREFIXES
    + """
SELECT prefix, CAST(COUNT(*) AS BIGINT) AS observations,
       CAST(COUNT(DISTINCT icao24) AS BIGINT) AS aircraft
FROM cp GROUP BY prefix HAVING COUNT(*) >= 2
ORDER BY observations DESC, prefix LIMIT 15
"""
)


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The eight countries with the most observations."""
    return R.top_countries(_facts(spark, root, *_COUNTRY))


TOP_COUNTRIES_SQL = f"""
WITH {FACTS}, {AIRCRAFT}
SELECT a.origin_country, CAST(COUNT(*) AS BIGINT) AS observations
FROM facts f JOIN aircraft a USING (icao24)
GROUP BY a.origin_country ORDER BY observations DESC, a.origin_country LIMIT 8
"""


def top_carriers(spark: SparkSession, root: str) -> DataFrame:
    """The ten Canadian callsign prefixes with most observations, named."""
    return R.top_carriers(_facts(spark, root, *_CARRIER), _carriers(spark, root))


TOP_CARRIERS_SQL = (
    _CANADIAN_PREFIXES
    + """
, top AS (SELECT prefix, CAST(COUNT(*) AS BIGINT) AS observations
          FROM cp GROUP BY prefix ORDER BY observations DESC, prefix LIMIT 10)
SELECT t.prefix, coalesce(c.name, t.prefix) AS carrier, t.observations
FROM top t LEFT JOIN carrier_names c ON c.prefix = t.prefix
ORDER BY t.observations DESC, t.prefix
"""
)


def carrier_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every Canadian callsign prefix with its carrier name or itself."""
    return R.carrier_name_lookup(_facts(spark, root, *_CARRIER), _carriers(spark, root))


CARRIER_NAME_LOOKUP_SQL = (
    _CANADIAN_PREFIXES
    + """
SELECT p.prefix, coalesce(c.name, p.prefix) AS carrier
FROM (SELECT DISTINCT prefix FROM cp) p LEFT JOIN carrier_names c ON c.prefix = p.prefix
"""
)


def utilization_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Airborne share per Canadian callsign prefix, named by carrier."""
    return R.utilization_by_carrier(_facts(spark, root, *_CARRIER), _carriers(spark, root))


UTILIZATION_BY_CARRIER_SQL = (
    _CANADIAN_PREFIXES
    + f"""
, per AS (SELECT prefix, CAST(COUNT(*) AS BIGINT) AS observations,
                 {up()} AS airborne
          FROM cp GROUP BY prefix)
SELECT p.prefix, coalesce(c.name, p.prefix) AS carrier, p.observations, p.airborne,
       {pct("p.airborne", "p.observations")} AS utilization_pct
FROM per p LEFT JOIN carrier_names c ON c.prefix = p.prefix
"""
)


def carrier_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and Canadian callsign prefix: airborne share, named by carrier."""
    return R.carrier_daily_utilization(_facts(spark, root, *_CARRIER), _carriers(spark, root))


CARRIER_DAILY_UTILIZATION_SQL = f"""
WITH {FACTS}, {AIRCRAFT},
cp AS (
  SELECT left(f.callsign, 3) AS prefix, CAST(f.snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, f.on_ground
  FROM facts f JOIN aircraft a USING (icao24)
  WHERE a.origin_country = 'Canada' AND f.callsign IS NOT NULL),
per AS (SELECT day, prefix, CAST(COUNT(*) AS BIGINT) AS observations, {up()} AS airborne
        FROM cp GROUP BY day, prefix)
SELECT p.day, p.prefix, coalesce(c.name, p.prefix) AS carrier, p.observations, p.airborne,
       {pct("p.airborne", "p.observations")} AS utilization_pct
FROM per p LEFT JOIN carrier_names c ON c.prefix = p.prefix
"""


def fleet_utilization(spark: SparkSession, root: str) -> DataFrame:
    """The airborne share of all observations."""
    return R.fleet_utilization(_facts(spark, root, "on_ground"))


FLEET_UTILIZATION_SQL = f"""
WITH {FACTS}
SELECT {pct(up(), "COUNT(*)")} AS utilization_pct FROM facts
"""


def airborne_altitudes(spark: SparkSession, root: str) -> DataFrame:
    """Altitudes of airborne observations that have one."""
    return R.airborne_altitudes(_facts(spark, root, "on_ground", "baro_altitude"))


AIRBORNE_ALTITUDES_SQL = f"""
WITH {FACTS}
SELECT baro_altitude AS altitude FROM facts
WHERE on_ground = false AND baro_altitude IS NOT NULL
"""


def altitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Airborne observations in six altitude bands."""
    return R.altitude_histogram(_facts(spark, root, "on_ground", "baro_altitude"))


ALTITUDE_HISTOGRAM_SQL = f"""
WITH {FACTS},
bands(band_order, band, lo, hi) AS (VALUES
  (1, '0-1k', 0, 1000), (2, '1-3k', 1000, 3000), (3, '3-6k', 3000, 6000),
  (4, '6-9k', 6000, 9000), (5, '9-12k', 9000, 12000), (6, '12k+', 12000, 20000)),
alt AS (SELECT baro_altitude AS a FROM facts WHERE on_ground = false AND baro_altitude IS NOT NULL)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.band,
       CAST(COUNT(alt.a) AS BIGINT) AS observations
FROM bands b LEFT JOIN alt ON alt.a > b.lo AND alt.a <= b.hi
GROUP BY b.band_order, b.band ORDER BY b.band_order
"""


def daily_fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: aircraft, observations, snapshots and utilization."""
    return R.daily_fleet_kpis(_facts(spark, root, "icao24", "snapshot_ts", "on_ground"))


DAILY_FLEET_KPIS_SQL = f"""
WITH {FACTS}
SELECT CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(COUNT(DISTINCT icao24) AS BIGINT) AS aircraft,
       CAST(COUNT(*) AS BIGINT) AS observations,
       CAST(COUNT(DISTINCT snapshot_ts) AS BIGINT) AS snapshots,
       {pct(up(), "COUNT(*)")} AS utilization_pct
FROM facts GROUP BY 1 ORDER BY 1
"""


def aircraft_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft and UTC day: observations and airborne share."""
    return R.aircraft_daily_utilization(_facts(spark, root, "icao24", "snapshot_ts", "on_ground"))


AIRCRAFT_DAILY_UTILIZATION_SQL = f"""
WITH {FACTS},
per AS (SELECT icao24, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day,
               CAST(COUNT(*) AS BIGINT) AS observations, {up()} AS airborne, {down()} AS on_ground
        FROM facts GROUP BY 1, 2)
SELECT icao24, day, observations, airborne, on_ground,
       {pct("airborne", "observations")} AS utilization_pct
FROM per
"""


def utilization_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Airborne share per UTC hour and country."""
    return R.utilization_by_period(_facts(spark, root, *_COUNTRY))


UTILIZATION_BY_PERIOD_SQL = f"""
WITH {FACTS}, {AIRCRAFT},
per AS (
  SELECT date_trunc('hour', f.snapshot_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
         a.origin_country, CAST(COUNT(*) AS BIGINT) AS observations,
         {up("f.on_ground")} AS airborne
  FROM facts f JOIN aircraft a USING (icao24) GROUP BY 1, 2)
SELECT hour_start, origin_country, observations, airborne,
       {pct("airborne", "observations")} AS utilization_pct
FROM per ORDER BY hour_start, origin_country
"""


def utilization_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Utilization by country inside the default collection box."""
    return R.utilization_in_box(read_table(spark, root, "clean_states"))


UTILIZATION_IN_BOX_SQL = f"""
WITH boxed AS (SELECT * FROM clean_states
               WHERE latitude BETWEEN 45 AND 62 AND longitude BETWEEN -80 AND -57),
facts AS (SELECT DISTINCT ON (source_file, line_number) * FROM boxed),
{AIRCRAFT},
per AS (
  SELECT a.origin_country, CAST(COUNT(*) AS BIGINT) AS observations,
         {up("f.on_ground")} AS airborne
  FROM facts f JOIN aircraft a USING (icao24) GROUP BY a.origin_country)
SELECT origin_country, observations, airborne,
       {pct("airborne", "observations")} AS utilization_pct
FROM per WHERE observations >= 5 ORDER BY observations DESC, origin_country
"""


def dimension_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: aircraft first met and the running dimension size."""
    return R.dimension_growth_by_day(read_table(spark, root, "clean_states"))


DIMENSION_GROWTH_BY_DAY_SQL = """
WITH firsts AS (SELECT icao24, CAST(min(snapshot_ts) AT TIME ZONE 'UTC' AS DATE) AS day
                FROM clean_states GROUP BY icao24),
per AS (SELECT day, CAST(COUNT(*) AS BIGINT) AS new_aircraft FROM firsts GROUP BY day)
SELECT day, new_aircraft,
       CAST(SUM(new_aircraft) OVER (ORDER BY day) AS BIGINT) AS total_aircraft
FROM per ORDER BY day
"""


def repeated_observation_report(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft seen more than once in the same snapshot."""
    return R.repeated_observations(_facts(spark, root, "icao24", "snapshot_ts"))


REPEATED_OBSERVATION_REPORT_SQL = f"""
WITH {FACTS}
SELECT icao24, snapshot_ts, CAST(COUNT(*) AS BIGINT) AS facts,
       CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files
FROM facts GROUP BY icao24, snapshot_ts HAVING COUNT(*) > 1
"""


def aircraft_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft reported under more than one country."""
    return R.aircraft_country_conflicts(_facts(spark, root, "icao24", "origin_country", "snapshot_ts"))


AIRCRAFT_COUNTRY_CONFLICTS_SQL = f"""
WITH {FACTS}
SELECT icao24, list_sort(list(DISTINCT origin_country)) AS countries,
       first(origin_country ORDER BY snapshot_ts, source_file, line_number) AS kept_country,
       CAST(COUNT(*) AS BIGINT) AS observations
FROM facts GROUP BY icao24 HAVING COUNT(DISTINCT origin_country) >= 2
"""


def approx_distinct_aircraft_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct aircraft per UTC day and reported country."""
    return R.approx_distinct_aircraft(_facts(spark, root, "icao24", "origin_country", "snapshot_ts"))


def bbox_filter(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows inside the default collection box."""
    return R.in_box(read_table(spark, root, "clean_states"))


BBOX_FILTER_SQL = """
SELECT * FROM clean_states
WHERE latitude BETWEEN 45 AND 62 AND longitude BETWEEN -80 AND -57
"""


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest snapshot in the clean snapshot table."""
    return R.latest_snapshot(read_table(spark, root, "clean_states"))


LATEST_SNAPSHOT_SQL = """
SELECT * FROM clean_states WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM clean_states)
"""
