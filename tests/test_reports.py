"""Reports against their DuckDB statements, on a small and an odd table set."""

from __future__ import annotations

import pytest

from fleetscope.plans import reports as P
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("global_volume", P.global_volume, P.GLOBAL_VOLUME_SQL, False),
    ("top_aircraft", P.top_aircraft, P.TOP_AIRCRAFT_SQL, True),
    ("utilization_by_country", P.utilization_by_country, P.UTILIZATION_BY_COUNTRY_SQL, True),
    ("snapshot_evolution", P.snapshot_evolution, P.SNAPSHOT_EVOLUTION_SQL, True),
    ("carrier_prefix_stats", P.carrier_prefix_stats, P.CARRIER_PREFIX_STATS_SQL, True),
    ("top_countries", P.top_countries, P.TOP_COUNTRIES_SQL, True),
    ("top_carriers", P.top_carriers, P.TOP_CARRIERS_SQL, True),
    ("carrier_name_lookup", P.carrier_name_lookup, P.CARRIER_NAME_LOOKUP_SQL, False),
    ("utilization_by_carrier", P.utilization_by_carrier, P.UTILIZATION_BY_CARRIER_SQL, False),
    ("carrier_daily_utilization", P.carrier_daily_utilization, P.CARRIER_DAILY_UTILIZATION_SQL, False),
    ("fleet_utilization", P.fleet_utilization, P.FLEET_UTILIZATION_SQL, False),
    ("airborne_altitudes", P.airborne_altitudes, P.AIRBORNE_ALTITUDES_SQL, False),
    ("altitude_histogram", P.altitude_histogram, P.ALTITUDE_HISTOGRAM_SQL, True),
    ("daily_fleet_kpis", P.daily_fleet_kpis, P.DAILY_FLEET_KPIS_SQL, True),
    ("utilization_by_period", P.utilization_by_period, P.UTILIZATION_BY_PERIOD_SQL, True),
    ("aircraft_daily_utilization", P.aircraft_daily_utilization, P.AIRCRAFT_DAILY_UTILIZATION_SQL, False),
    ("utilization_in_box", P.utilization_in_box, P.UTILIZATION_IN_BOX_SQL, True),
    ("dimension_growth_by_day", P.dimension_growth_by_day, P.DIMENSION_GROWTH_BY_DAY_SQL, False),
    ("repeated_observation_report", P.repeated_observation_report, P.REPEATED_OBSERVATION_REPORT_SQL, False),
    ("aircraft_country_conflicts", P.aircraft_country_conflicts, P.AIRCRAFT_COUNTRY_CONFLICTS_SQL, False),
    ("bbox_filter", P.bbox_filter, P.BBOX_FILTER_SQL, False),
    ("latest_snapshot", P.latest_snapshot, P.LATEST_SNAPSHOT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_statement(spark, data_dir, folder, name, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_rows(got, want, ordered=ordered)


def test_first_country_tie_break_by_file_and_line(spark):
    """Two countries in the first snapshot: the least (source_file, line_number) wins."""
    from fleetscope.operators.facts import aircraft_rollup

    # Made-up aircraft and countries for the test.
    rows = [
        ("x1", "Bland", "2026-07-01 00:00:00", "f2.csv", 1),
        ("x1", "Aland", "2026-07-01 00:00:00", "f1.csv", 9),
        ("x1", "Cland", "2026-06-30 23:00:00", "f9.csv", 3),
        ("x2", "Bland", "2026-07-01 00:00:00", "f1.csv", 2),
        ("x2", "Aland", "2026-07-01 00:00:00", "f1.csv", 7),
        ("x3", "Aland", "2026-07-02 00:00:00", "f1.csv", 1),
        ("x3", "Bland", "2026-07-01 00:00:00", "f8.csv", 1),
    ]
    df = spark.createDataFrame(
        rows, "icao24 string, origin_country string, ts string, source_file string, line_number int"
    ).selectExpr("icao24", "origin_country", "to_timestamp(ts) AS snapshot_ts", "source_file", "line_number")
    got = dict(spark_rows(aircraft_rollup(df)))
    assert got == {"x1": "Cland", "x2": "Bland", "x3": "Bland"}
    df2 = df.where("icao24 <> 'x1' OR origin_country <> 'Cland'")
    assert dict(spark_rows(aircraft_rollup(df2)))["x1"] == "Aland"


def test_dashboard_document_is_one_json_document(spark, sf, tmp_path):
    import glob
    import json

    from fleetscope.plans import dashboard as D

    long_table = D.dashboard_dataset(spark, sf)
    rows = spark_rows(long_table)
    path = str(tmp_path / "doc")
    D.write_document(D.dashboard_document(long_table), path)
    (part,) = glob.glob(f"{path}/part-*")
    doc = json.loads(open(part).read())
    assert len(doc["rows"]) == len(rows)
    panels = [r["panel"] for r in doc["rows"]]
    assert panels.index("evolution") > panels.index("kpi")
    kpi = {r["metric"]: r["value"] for r in doc["rows"] if r["panel"] == "kpi"}
    assert set(kpi) == {"aircraft", "observations", "snapshots", "utilization_pct"}
    assert sum(1 for r in rows if r[0] == "altitudes") == 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_dataset_matches_statement(spark, data_dir, folder):
    from fleetscope.plans import dashboard as D

    root = f"{data_dir}/{folder}"
    assert_same_rows(spark_rows(D.dashboard_dataset(spark, root)), duck_rows(duck(root), D.DASHBOARD_DATASET_SQL))


def test_percent_and_mean_round_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from fleetscope.functions.measures import mean_from_sum, percent

    pct = spark.createDataFrame([(1, 16), (0, 0), (2, 3), (1, 8), (10**12 - 1, 10**12)], "a long, b long")
    got_pct = [None if r[0] is None else str(r[0]) for r in pct.select(percent("a", "b")).collect()]
    assert got_pct == ["6.3", None, "66.7", "12.5", "100.0"]
    means = spark.createDataFrame([("6.25", 1), ("-6.25", 1), ("0.15", 2), ("-0.05", 1)], "s string, n long")
    got = means.select(mean_from_sum(F.col("s").cast("decimal(38,10)"), F.col("n"))).collect()
    assert [str(r[0]) for r in got] == ["6.3", "-6.3", "0.1", "-0.1"]
