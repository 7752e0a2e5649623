"""Track jobs: ground time, airborne segments, routes, flight log, idle spells, time flown and fleet use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import tracks as T
from fleetscope.operators.airports import MAX_KM, airport_cubes, with_nearest
from fleetscope.operators.fleet_use import owner_report, peak_demand, registered_owners
from fleetscope.operators.registry import registry_clean, registry_keying
from fleetscope.operators.shared_addresses import MAX_SPEED
from fleetscope.operators.shared_addresses import shared_addresses as find_shared_addresses
from fleetscope.plans.oracle import FACTS, pct, up
from fleetscope.plans.registry import KEYED_REGISTRY_SQL_CTE, OWNERS_SQL_CTE
from fleetscope.session import read_table


def ground_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds on the ground between consecutive on-ground sightings, per aircraft."""
    return T.ground_time(read_table(spark, root, "clean_states"))


_POINTS = """
p AS (SELECT icao24, snapshot_ts,
             coalesce(bool_or(on_ground = true), false) AS g,
             coalesce(bool_or(on_ground = false), false) AND NOT coalesce(bool_or(on_ground = true), false) AS a,
             first(latitude ORDER BY source_file, line_number) AS lat,
             first(longitude ORDER BY source_file, line_number) AS lon
      FROM clean_states GROUP BY icao24, snapshot_ts),
l AS (SELECT *, lag(snapshot_ts) OVER w AS pt, lag(g) OVER w AS pg, lag(a) OVER w AS pa
      FROM p WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_ts))
"""

GROUND_TIME_SQL = f"""
WITH {_POINTS}
SELECT icao24,
       CAST(coalesce(sum(CASE WHEN g AND pg AND epoch(snapshot_ts) - epoch(pt) <= 3600
                              THEN epoch(snapshot_ts) - epoch(pt) END), 0) AS BIGINT) AS ground_seconds,
       CAST(sum(CASE WHEN g THEN 1 ELSE 0 END) AS BIGINT) AS ground_sightings
FROM l GROUP BY icao24 HAVING sum(CASE WHEN g THEN 1 ELSE 0 END) > 0
"""


def flight_segments(spark: SparkSession, root: str) -> DataFrame:
    """Airborne runs of each aircraft with start, end and end positions."""
    return T.flight_segments(read_table(spark, root, "clean_states"))


_SEGMENTS = f"""
{_POINTS},
s AS (SELECT *, CASE WHEN coalesce(pa, false) AND epoch(snapshot_ts) - epoch(pt) <= 1800 THEN 0 ELSE 1 END AS st
      FROM l WHERE a),
n AS (SELECT *, sum(st) OVER (PARTITION BY icao24 ORDER BY snapshot_ts ROWS UNBOUNDED PRECEDING) AS seg FROM s),
segs AS (
  SELECT icao24, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, CAST(count(*) AS BIGINT) AS sightings,
         first(lat ORDER BY snapshot_ts) AS first_latitude, first(lon ORDER BY snapshot_ts) AS first_longitude,
         first(lat ORDER BY snapshot_ts DESC) AS last_latitude, first(lon ORDER BY snapshot_ts DESC) AS last_longitude
  FROM n GROUP BY icao24, seg)
"""

FLIGHT_SEGMENTS_SQL = f"WITH {_SEGMENTS} SELECT * FROM segs"


def frequent_routes(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent first-cell to last-cell pairs of airborne segments."""
    return T.frequent_routes(T.flight_segments(read_table(spark, root, "clean_states")))


FREQUENT_ROUTES_SQL = f"""
WITH {_SEGMENTS}
SELECT CAST(floor(first_latitude) AS INTEGER) AS from_lat, CAST(floor(first_longitude) AS INTEGER) AS from_lon,
       CAST(floor(last_latitude) AS INTEGER) AS to_lat, CAST(floor(last_longitude) AS INTEGER) AS to_lon,
       CAST(count(*) AS BIGINT) AS segments, CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft
FROM segs
WHERE sightings >= 2 AND first_latitude IS NOT NULL AND first_longitude IS NOT NULL
  AND last_latitude IS NOT NULL AND last_longitude IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY segments DESC, from_lat, from_lon, to_lat, to_lon
LIMIT 20
"""


def flight_log(spark: SparkSession, root: str, max_km: float = MAX_KM) -> DataFrame:
    """Airborne segments with the airports nearest to where they began and ended."""
    cubes = airport_cubes(read_table(spark, root, "airports"), max_km)
    log = flight_segments(spark, root)
    for end, side in (("first", "from"), ("last", "to")):
        log = with_nearest(log, cubes, f"{end}_latitude", f"{end}_longitude", side, max_km)
    return log.select(
        "icao24", "start_ts", "end_ts", F.col("from.code").alias("from_airport"), F.col("from.km").alias("from_km"),
        F.col("to.code").alias("to_airport"), F.col("to.km").alias("to_km"),
    )


def _nearest_sql(source: str, key: str, lat: str, lon: str) -> str:
    """For each ``key`` of ``source``, the nearest airport by a comparison with all of them."""
    return f"""
SELECT {key}, first(code ORDER BY km, code) AS code, min(km) AS km
FROM (SELECT {key}, code, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - s.{lat}) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(s.{lat})) * pow(sin(radians(a.longitude - s.{lon}) / 2), 2)))) AS km
      FROM {source} s, airports a
      WHERE s.{lat} BETWEEN -90 AND 90 AND s.{lon} BETWEEN -180 AND 180
        AND a.latitude BETWEEN -90 AND 90 AND a.longitude BETWEEN -180 AND 180)
WHERE km <= 50 GROUP BY {key}"""


FLIGHT_LOG_SQL = f"""
WITH {_SEGMENTS},
f AS ({_nearest_sql("segs", "icao24, start_ts", "first_latitude", "first_longitude")}),
t AS ({_nearest_sql("segs", "icao24, start_ts", "last_latitude", "last_longitude")})
SELECT s.icao24, s.start_ts, s.end_ts, f.code AS from_airport, f.km AS from_km, t.code AS to_airport, t.km AS to_km
FROM segs s LEFT JOIN f USING (icao24, start_ts) LEFT JOIN t USING (icao24, start_ts)
"""


def idle_aircraft_spells(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which an aircraft was only seen on the ground, with length and airport."""
    spells = T.idle_spells(read_table(spark, root, "clean_states"))
    cubes = airport_cubes(read_table(spark, root, "airports"))
    return with_nearest(spells, cubes, "latitude", "longitude", "_at").select(
        "icao24", "start_ts", "end_ts", "idle_seconds", "sightings", "still_idle", F.col("_at.code").alias("airport")
    )


IDLE_AIRCRAFT_SPELLS_SQL = f"""
WITH {_POINTS},
told AS (SELECT icao24, snapshot_ts, g, sum(CASE WHEN a THEN 1 ELSE 0 END) OVER (PARTITION BY icao24 ORDER BY snapshot_ts) AS flights
         FROM p WHERE g OR a),
runs AS (SELECT icao24, flights, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, CAST(count(*) AS BIGINT) AS sightings
         FROM told WHERE g GROUP BY icao24, flights),
total AS (SELECT icao24, max(flights) AS flights FROM told GROUP BY icao24),
places AS (SELECT r.icao24, r.start_ts,
                  first(c.latitude ORDER BY c.snapshot_ts DESC, c.source_file DESC, c.line_number DESC) AS latitude,
                  first(c.longitude ORDER BY c.snapshot_ts DESC, c.source_file DESC, c.line_number DESC) AS longitude
           FROM runs r JOIN clean_states c ON c.icao24 = r.icao24 AND c.snapshot_ts BETWEEN r.start_ts AND r.end_ts
           WHERE c.on_ground AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL GROUP BY r.icao24, r.start_ts),
n AS ({_nearest_sql("places", "icao24, start_ts", "latitude", "longitude")})
SELECT r.icao24, r.start_ts, r.end_ts, CAST(floor(epoch(r.end_ts) - epoch(r.start_ts)) AS BIGINT) AS idle_seconds, r.sightings,
       r.flights = t.flights AS still_idle, n.code AS airport
FROM runs r JOIN total t USING (icao24) LEFT JOIN n USING (icao24, start_ts)
"""


def daily_flight_hours(spark: SparkSession, root: str) -> DataFrame:
    """Time flown per aircraft and UTC day, with a running total."""
    return T.daily_flight_time(flight_segments(spark, root))


DAILY_FLIGHT_HOURS_SQL = f"""
WITH {_SEGMENTS},
d AS (SELECT icao24, start_ts, end_ts, unnest(range(CAST(floor(epoch(start_ts) / 86400) AS BIGINT), CAST(floor(epoch(end_ts) / 86400) AS BIGINT) + 1)) AS n FROM segs),
days AS (SELECT icao24, n, sum(least(epoch(end_ts), 86400 * (n + 1)) - greatest(epoch(start_ts), 86400 * n)) AS flown, CAST(count(*) AS BIGINT) AS segments
         FROM d GROUP BY icao24, n)
SELECT icao24, DATE '1970-01-01' + CAST(n AS INTEGER) AS day, flown AS flown_seconds, segments,
       sum(flown) OVER (PARTITION BY icao24 ORDER BY n) AS total_seconds FROM days
"""


def segment_durations_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Airborne segments and their mean duration per registered manufacturer and model."""
    keyed = registry_keying(registry_clean(read_table(spark, root, "registry_extract")))
    return T.durations_by_model(flight_segments(spark, root), keyed)


SEGMENT_DURATIONS_BY_MODEL_SQL = f"""
WITH {_SEGMENTS}, {KEYED_REGISTRY_SQL_CTE}
SELECT k.manufacturer, k.model, CAST(count(*) AS BIGINT) AS segments, avg(epoch(s.end_ts) - epoch(s.start_ts)) AS mean_seconds
FROM segs s LEFT JOIN keyed k USING (icao24) GROUP BY k.manufacturer, k.model
"""


def fleet_peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per registered model, the most aircraft in the air at the same moment."""
    keyed = registry_keying(registry_clean(read_table(spark, root, "registry_extract")))
    return peak_demand(flight_segments(spark, root), keyed)


FLEET_PEAK_DEMAND_SQL = f"""
WITH {_SEGMENTS}, {KEYED_REGISTRY_SQL_CTE},
flights AS (SELECT s.icao24, start_ts, end_ts, hash(manufacturer, model) AS m, manufacturer, model FROM segs s LEFT JOIN keyed k USING (icao24)),
starts AS (SELECT DISTINCT m, start_ts AS ts FROM flights),
levels AS (SELECT t.m, t.ts, count(DISTINCT f.icao24) AS n FROM starts t JOIN flights f ON f.m = t.m AND f.start_ts <= t.ts AND f.end_ts >= t.ts GROUP BY t.m, t.ts),
peaks AS (SELECT m, max(n) AS n, first(ts ORDER BY n DESC, ts) AS ts FROM levels GROUP BY m)
SELECT any_value(manufacturer) AS manufacturer, any_value(model) AS model, CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft,
       CAST(any_value(p.n) AS BIGINT) AS peak_aircraft, any_value(p.ts) AS peak_ts
FROM flights JOIN peaks p USING (m) GROUP BY m
"""


def fleet_owner_report(spark: SparkSession, root: str) -> DataFrame:
    """Per registered owner: aircraft that flew, stood idle or were never seen, and the time flown."""
    owners = registered_owners(read_table(spark, root, "registry_extract"))
    return owner_report(read_table(spark, root, "clean_states"), owners)


FLEET_OWNER_REPORT_SQL = f"""
WITH {_SEGMENTS}, {FACTS}, {KEYED_REGISTRY_SQL_CTE}, {OWNERS_SQL_CTE},
seen AS (SELECT icao24, count(*) AS n, {up()} AS up FROM facts GROUP BY icao24),
flown AS (SELECT icao24, sum(epoch_us(end_ts) - epoch_us(start_ts)) AS micros FROM segs GROUP BY icao24),
r AS (SELECT owner_name, count(*) AS aircraft, count(micros) AS flown, count(n) - count(micros) AS idle, count(*) - count(n) AS unseen,
             coalesce(sum(micros), 0) AS micros, CAST(coalesce(sum(n), 0) AS BIGINT) AS observations, CAST(coalesce(sum(up), 0) AS BIGINT) AS up
      FROM owners LEFT JOIN seen USING (icao24) LEFT JOIN flown USING (icao24) GROUP BY owner_name)
SELECT owner_name, aircraft, flown, idle, unseen, micros / 1e6 AS flown_seconds, observations, {pct("up", "observations")} AS utilization_pct FROM r
"""


def shared_addresses(spark: SparkSession, root: str, max_speed: float = MAX_SPEED) -> DataFrame:
    """Addresses whose positions no single aircraft could have flown (``max_speed`` in metres a second)."""
    return find_shared_addresses(read_table(spark, root, "clean_states"), max_speed)


SHARED_ADDRESSES_SQL = """
WITH fixes AS (SELECT DISTINCT icao24, last_position AS t, latitude AS lat, longitude AS lon FROM clean_states
               WHERE last_position IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT *, lag(t) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
          FROM fixes WINDOW w AS (PARTITION BY icao24 ORDER BY t, lat, lon)),
apart AS (SELECT icao24, t - t0 + 1 AS seconds,
                 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
                 + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS km FROM pairs)
SELECT icao24, CAST(count(*) AS BIGINT) AS fixes, CAST(count_if(km * 1000 > 400 * seconds) AS BIGINT) AS jumps,
       max(km) FILTER (km * 1000 > 400 * seconds) AS widest_km
FROM apart GROUP BY icao24 HAVING count_if(km * 1000 > 400 * seconds) > 0
"""
