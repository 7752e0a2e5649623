"""Track jobs against their DuckDB statements (whole-track windows)."""

from __future__ import annotations

import pytest

from fleetscope.operators import tracks
from fleetscope.plans import activity as P
from tests.helpers import assert_same_rows, duck, duck_rows, rounded, spark_rows

CASES = [
    ("ground_time", P.ground_time, P.GROUND_TIME_SQL, False),
    ("flight_segments", P.flight_segments, P.FLIGHT_SEGMENTS_SQL, False),
    ("frequent_routes", P.frequent_routes, P.FREQUENT_ROUTES_SQL, True),
    ("flight_log", P.flight_log, P.FLIGHT_LOG_SQL, False),
    ("idle_aircraft_spells", P.idle_aircraft_spells, P.IDLE_AIRCRAFT_SPELLS_SQL, False),
    ("daily_flight_hours", P.daily_flight_hours, P.DAILY_FLIGHT_HOURS_SQL, False),
    ("segment_durations_by_model", P.segment_durations_by_model, P.SEGMENT_DURATIONS_BY_MODEL_SQL, False),
    ("fleet_peak_demand", P.fleet_peak_demand, P.FLEET_PEAK_DEMAND_SQL, False),
    ("fleet_owner_report", P.fleet_owner_report, P.FLEET_OWNER_REPORT_SQL, False),
    ("shared_addresses", P.shared_addresses, P.SHARED_ADDRESSES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_tracks_match_statement(spark, data_dir, folder, name, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    assert_same_rows(rounded(spark_rows(job(spark, root))), rounded(duck_rows(duck(root), sql)), ordered=ordered)


def test_track_pieces_join_across_days(spark):
    """A run crossing midnight stays one segment, and ground time spans it."""
    # Made-up sightings for the test.
    rows = [
        ("a1", "2026-07-01 23:50:00", False, 1.5, 2.5, "f1", 1),
        ("a1", "2026-07-02 00:10:00", False, 3.5, 4.5, "f2", 1),
        ("a1", "2026-07-02 00:20:00", None, 9.0, 9.0, "f3", 1),
        ("a1", "2026-07-02 00:30:00", False, 5.5, 6.5, "f4", 1),
        ("a1", "2026-07-03 00:30:00", True, 0.0, 0.0, "f5", 1),
        ("a1", "2026-07-03 00:40:00", True, 0.0, 0.0, "f6", 1),
        ("a1", "2026-07-03 00:40:00", False, 1.0, 1.0, "f6", 2),
    ]
    df = spark.createDataFrame(
        rows, "icao24 string, ts string, on_ground boolean, latitude double, longitude double, "
        "source_file string, line_number int"
    ).selectExpr("icao24", "to_timestamp(ts) AS snapshot_ts", "on_ground", "latitude", "longitude",
                 "source_file", "line_number")
    segs = sorted(spark_rows(tracks.flight_segments(df)))
    assert [s[3] for s in segs] == [2, 1]
    assert segs[0][4:] == (1.5, 2.5, 3.5, 4.5)
    ground = spark_rows(tracks.ground_time(df))
    assert ground == [("a1", 600, 2)]


def test_nearest_airport_at_the_poles_and_the_180th_meridian(spark):
    import math
    import random

    from fleetscope.operators.airports import airport_cubes, with_nearest

    def km(a, b):
        (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    draw = random.Random(4)  # made-up places around the poles, the 180th meridian and the origin
    near = lambda: draw.choice([(draw.uniform(88, 90), draw.uniform(-180, 180)), (draw.uniform(-90, -88), draw.uniform(-180, 180)), (draw.uniform(-1, 1), draw.choice([-180, 179]) + draw.random()), (draw.uniform(-1, 1), draw.uniform(-1, 1))])
    fields = [(f"A{i:03}", *near()) for i in range(300)] + [("B", 0.5, 0.5), ("A", 0.5, 0.5), ("X", None, 1.0), ("Y", 95.0, 0.0)]
    spots = [(i, *near()) for i in range(400)] + [(400, 0.5, 0.5), (401, None, None), (402, 91.0, 0.0), (403, float("nan"), 0.0), (404, 45.0, 45.0)]
    cubes = airport_cubes(spark.createDataFrame(fields, "code string, latitude double, longitude double"), 80.0)
    got = with_nearest(spark.createDataFrame(spots, "id int, lat double, lon double"), cubes, "lat", "lon", "at", 80.0).collect()
    assert len(got) == len(spots)
    good = [f for f in fields if f[1] is not None and abs(f[1]) <= 90]
    for r in got:
        usable = r.lat is not None and abs(r.lat) <= 90
        best = min(((km((r.lat, r.lon), f[1:]), f[0]) for f in good), default=None) if usable else None
        want = best[1] if best and best[0] <= 80 else None
        assert (r["at"].code if r["at"] else None) == want
    assert {r.id: r["at"].code for r in got if r["at"]}[400] == "A"


def test_spells_and_hours_across_days(spark):
    # Made-up sightings: parked over three nights, a flight over midnight, and a day with a lone airborne time.
    seen = [
        ("a", "2026-07-01 10:00:00", True, 1.0, 1.0), ("a", "2026-07-03 10:00:00.5", True, None, 1.0), ("a", "2026-07-04 00:00:00", None, 5.0, 5.0),
        ("a", "2026-07-05 23:50:00", False, 1.0, 1.0), ("a", "2026-07-06 00:10:00", False, 1.0, 1.0), ("a", "2026-07-06 12:00:00", True, 2.0, 2.0),
        ("a", "2026-07-07 12:00:00", False, 2.0, 2.0), ("a", "2026-07-08 12:00:00", True, 3.0, 3.0),
    ]
    rows = spark.createDataFrame([(*r, "f", i) for i, r in enumerate(seen)], "icao24 string, ts string, on_ground boolean, latitude double, longitude double, source_file string, line_number int")
    rows = rows.withColumn("snapshot_ts", rows.ts.cast("timestamp"))
    spells = [tuple(r)[3:] for r in tracks.idle_spells(rows).orderBy("start_ts").collect()]
    assert spells == [(172800, 2, False, 1.0, 1.0), (0, 1, False, 2.0, 2.0), (0, 1, True, 3.0, 3.0)]
    hours = [(r.day.day, *r[2:]) for r in tracks.daily_flight_time(tracks.flight_segments(rows)).orderBy("day").collect()]
    assert hours == [(5, 600.0, 1, 600.0), (6, 600.0, 1, 1200.0), (7, 0.0, 1, 1200.0)]
    assert tracks.idle_spells(rows.limit(0)).count() == tracks.flight_segments(rows.limit(0)).count() == 0


def test_segments_take_few_shuffles(spark, sf):
    plan = P.flight_segments(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning") <= 3


def test_peak_demand_counts_both_ends_and_goes_past_midnight(spark):
    from fleetscope.operators.fleet_use import peak_demand

    # Made-up flights: b takes off as a lands, c and d fly past midnight, e is unknown to the registry.
    flights = [
        ("a", "2026-07-01 10:00:00", "2026-07-01 11:00:00"), ("b", "2026-07-01 11:00:00", "2026-07-01 11:00:00"),
        ("c", "2026-07-01 23:00:00", "2026-07-03 01:00:00"), ("d", "2026-07-02 23:30:00", "2026-07-03 00:30:00"), ("a", "2026-07-03 00:30:00", "2026-07-03 02:00:00"),
        ("e", "2026-07-01 00:00:00", "2026-07-01 01:00:00"), ("x", "2026-07-02 00:00:00", "2026-07-02 01:00:00"),
    ]
    segments = spark.createDataFrame(flights, "icao24 string, s string, e string").selectExpr("icao24", "timestamp(s) AS start_ts", "timestamp(e) AS end_ts")
    keyed = spark.createDataFrame([*((i, "M", "one") for i in "abcd"), ("x", None, None), ("y", "M", "two")], "icao24 string, manufacturer string, model string")
    got = sorted(spark_rows(peak_demand(segments, keyed)), key=str)
    assert got == [("M", "one", 4, 3, "2026-07-03 00:30:00"), (None, None, 2, 1, "2026-07-01 00:00:00")]
    assert peak_demand(segments.limit(0), keyed).count() == 0


def test_shared_addresses_compare_fixes_across_hours_and_the_180th_meridian(spark):
    from fleetscope.operators.shared_addresses import shared_addresses

    # Made-up fixes: "a" jumps at the full hour and within one second, "b" crosses the meridian slowly.
    fixes = [
        ("a", 3599, 0.0, 0.0), ("a", 3600, 0.0, 10.0), ("a", 3600, 0.0, 10.0), ("a", 3600, 1.0, 10.0), ("a", 90000, 1.0, 10.0),
        ("b", 10, 0.0, 179.999), ("b", 20, 0.0, -179.999), ("b", 21, 95.0, 0.0), ("b", 22, None, 0.0), ("b", None, 40.0, 0.0),
    ]
    rows = spark.createDataFrame(fixes, "icao24 string, last_position bigint, latitude double, longitude double")
    (got,) = shared_addresses(rows).collect()
    assert tuple(got)[:3] == ("a", 4, 2) and abs(got.widest_km - 1111.95) < 0.1
    assert shared_addresses(rows, max_speed=1e7).count() == shared_addresses(rows.limit(0)).count() == 0
