"""Warehouse loads: oracle rows, keys and the rerun law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import warehouse as P
from tests import brute_polls as B
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("aircraft_dedup", P.aircraft_dedup, P.AIRCRAFT_DEDUP_SQL),
    ("new_aircraft", P.new_aircraft, P.NEW_AIRCRAFT_SQL),
    ("aircraft_dimension_load", P.aircraft_dimension_load, P.AIRCRAFT_DIMENSION_LOAD_SQL),
    ("observation_star_join", P.observation_star_join, P.OBSERVATION_STAR_JOIN_SQL),
    ("warehouse_append_scan", P.warehouse_append_scan, P.WAREHOUSE_APPEND_SCAN_SQL),
    ("observation_pair_dedup", P.observation_pair_dedup, P.OBSERVATION_PAIR_DEDUP_SQL),
    ("warehouse_load", P.warehouse_load, P.WAREHOUSE_LOAD_SQL),
    ("load_summary", P.load_summary, P.LOAD_SUMMARY_SQL),
    ("country_fleet_reports", P.country_fleet_reports, P.COUNTRY_FLEET_REPORTS_SQL),
    ("star_integrity_audit", P.star_integrity_audit, P.STAR_INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_warehouse_matches_statement(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_fact_keys_are_distinct_and_resolve(spark, sf):
    facts = P.observation_fact_load(spark, sf)
    con = duck(sf)
    want = con.execute(
        "SELECT COUNT(*) FROM (SELECT DISTINCT source_file, line_number FROM clean_states)"
    ).fetchone()[0]
    assert facts.count() == want
    assert facts.select("observation_key").distinct().count() == want
    assert facts.where("aircraft_key IS NULL").count() == 0


def test_country_reports_for_one_country_and_other_bands(spark, sf):
    from fleetscope.operators import loading as L
    from fleetscope.operators.country_reports import country_fleet_reports

    whole, one = (spark_rows(P.country_fleet_reports(spark, sf, c)) for c in (None, ["Canada"]))
    assert one and sorted(one, key=str) == sorted((r for r in whole if r[0] == "Canada"), key=str)
    facts = spark.createDataFrame([(1, "ABC1", 50.0, False), (1, None, 500.0, False), (2, "ABC", None, True)], "aircraft_key int, callsign string, altitude double, on_ground boolean")
    aircraft = spark.createDataFrame([(1, "a", "X"), (2, "b", "X")], L.DIM_SCHEMA)
    names = spark.createDataFrame([("ABC", "Made-up Air")], "prefix string, name string")
    got = country_fleet_reports(facts, aircraft, names, bands=[(1, "low", 0, 100), (2, "high", 1000, 9000)])
    assert {r[1:] for r in spark_rows(got)} == {
        ("fleet", 1, "X", 3, 2, 66.7), ("aircraft", 1, "a", 2, 1, 100.0), ("aircraft", 2, "b", 1, 1, 0.0),
        ("carriers", 1, "Made-up Air", 2, 2, 50.0), ("altitudes", 1, "low", 1, 1, 100.0), ("altitudes", 2, "high", 0, 0, None),
    }


class Lost(Exception):
    """Stands for a failure between two writes."""


def failing(monkeypatch, module, name, after):
    """Let ``module.name`` work ``after`` times and then fail once."""
    real, calls = getattr(module, name), []

    def call(*args, **kwargs):
        calls.append(1)
        if len(calls) == after + 1:
            raise Lost
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, call)


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_a_retry_loads_nothing_twice_and_counts_all(spark, sf, tmp_path, monkeypatch, writes):
    from fleetscope.operators import loading as L

    wh = L.Warehouse(str(tmp_path / "wh"))
    rows = spark.read.parquet(f"{sf}/clean_states.parquet").where("line_number < 20")
    failing(monkeypatch, L, "append_table", writes - 1)  # journal, dimension, key log, load log
    with pytest.raises(Lost):
        L.load_batch(spark, wh, rows)
    L.load_batch(spark, wh, rows)
    facts, aircraft = rows.select("source_file", "line_number").distinct().count(), rows.select("icao24").distinct().count()
    assert spark_rows(L.read_load_log(spark, wh)) == [(1, aircraft, facts)]
    assert L.read_facts(spark, wh).select("observation_key").distinct().count() == L.read_facts(spark, wh).count() == facts
    again = L.load_batch(spark, wh, rows)
    assert (again.batch, again.new_aircraft, again.observations) == (2, 0, 0)


def test_facts_are_staged_again_only_next_to_stored_ones(spark, tmp_path, monkeypatch):
    from fleetscope.operators import loading as L

    staged, real = [], L.materialize
    monkeypatch.setattr(L, "materialize", lambda df: staged.append("callsign" in df.columns) or real(df))
    # Made-up observations of two aircraft on two days.
    rows = spark.range(40).selectExpr(
        "concat('a', id % 2) AS icao24", "'X' AS origin_country", "timestamp_seconds(1785542400 + id % 2 * 86400) AS snapshot_ts",
        "'C' AS callsign", "1D AS latitude", "1D AS longitude", "1D AS baro_altitude", "1D AS ground_speed", "false AS on_ground",
        "'f' AS source_file", "CAST(id AS INT) AS line_number",
    )
    wh = L.Warehouse(str(tmp_path / "wh"))
    for part, added, times in (("line_number % 2 = 0", 20, 1), ("line_number % 2 = 1 AND line_number < 30", 15, 1), ("true", 5, 2)):
        staged.clear()
        assert L.load_batch(spark, wh, rows.where(part)).observations == added
        assert sum(staged) == times
    star = L.read_star(spark, wh)
    assert star.count() == 40 and star.where("icao24 = 'a1'").count() == 20
    assert sorted(r[0] for r in L.read_facts(spark, wh).select("observation_key").collect()) == list(range(1, 41))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_poll_files_join_the_warehouse(spark, data_dir, tmp_path, monkeypatch, folder):
    from fleetscope.operators import loading as L

    root = f"{data_dir}/{folder}"
    old = duck_rows(duck(root), P.OBSERVATION_STAR_JOIN_SQL)
    country = {r[0]: r[1] for r in old}
    exported = [r for r in sorted(B.clean_rows(B.latest(B.polls(root))), key=lambda r: (r[16], r[0], r[1])) if r[2]]
    for r in exported:
        country.setdefault(r[2], r[4])
    want = old + [(r[2], country[r[2]], r[16], r[3], r[8], r[7], r[9], r[11], r[10]) for r in exported]
    wh, files = L.Warehouse(str(tmp_path / "wh")), str(tmp_path / "files")
    L.load_batch(spark, wh, spark.read.parquet(f"{root}/clean_states.parquet"))
    polls = spark.read.parquet(f"{root}/raw_polls.parquet")
    failing(monkeypatch, P, "append_table", 1)  # after the facts, before the files are noted
    with pytest.raises(Lost):
        P.load_poll_files(spark, wh, polls, files)
    assert P.load_poll_files(spark, wh, polls, files).observations == 0
    assert P.load_poll_files(spark, wh, polls, files).observations == 0
    assert_same_rows(spark_rows(L.read_star(spark, wh)), want)
    aside = spark.read.parquet(wh.set_aside)
    assert aside.count() == len([r for r in B.clean_rows(B.latest(B.polls(root))) if not r[2]])


def test_load_summary_counts(spark, sf):
    rows = spark_rows(P.load_summary(spark, sf))
    con = duck(sf)
    split = "TIMESTAMPTZ '2026-07-16 00:00:00+00'"
    n1, n2 = con.execute(
        f"""SELECT COUNT(DISTINCT CASE WHEN snapshot_ts < {split} THEN source_file || ':' || line_number END),
                   COUNT(DISTINCT CASE WHEN snapshot_ts >= {split} THEN source_file || ':' || line_number END)
            FROM clean_states"""
    ).fetchone()
    assert [r[2] for r in rows] == [n1, n2]
    assert [r[0] for r in rows] == [1, 2]


def test_integrity_audit_has_fourteen_rules(spark, sf):
    rows = spark_rows(P.star_integrity_audit(spark, sf))
    assert len(rows) == 14
    by_rule = {(r[0], r[1], r[2]): r[3] for r in rows}
    assert by_rule[("dim_aircraft", "aircraft_key", "unique")] == 0
    assert by_rule[("fact_observation", "aircraft_key", "foreign_key")] == 0


def test_rerun_and_second_batch_again_append_nothing(spark, sf, tmp_path):
    from fleetscope.operators import loading as L
    from fleetscope.session import read_table

    wh = L.Warehouse(str(tmp_path / "wh"))
    first, second = P.two_batches(read_table(spark, sf, "clean_states"))
    r1 = L.load_batch(spark, wh, first)
    r2 = L.load_batch(spark, wh, second)
    dim_before = sorted(spark_rows(spark.read.parquet(wh.dim_aircraft)))
    facts_before = sorted(spark_rows(L.read_facts(spark, wh)))
    again = L.load_batch(spark, wh, second)
    assert (again.new_aircraft, again.observations) == (0, 0)
    assert r1.new_aircraft > 0 and r2.observations > 0
    assert sorted(spark_rows(spark.read.parquet(wh.dim_aircraft))) == dim_before
    assert sorted(spark_rows(L.read_facts(spark, wh))) == facts_before


def test_salted_lookup_matches_plain_join(spark, sf, monkeypatch):
    from fleetscope.operators import loading as L
    from fleetscope.operators.facts import distinct_facts
    from fleetscope.session import read_table

    rows = distinct_facts(read_table(spark, sf, "clean_states"), L.LOAD_COLUMNS)
    firsts = L.aircraft_firsts(rows)
    dim = firsts.selectExpr("icao24", "CAST(hash(icao24) AS INT) AS aircraft_key")
    plain = sorted(spark_rows(rows.join(dim, "icao24").select("source_file", "line_number", "aircraft_key")))
    monkeypatch.setattr(L, "BROADCAST_ROWS", 0)
    assert L.hot_keys(firsts, "icao24")
    salted = L.lookup_aircraft_keys(rows, dim, firsts).select("source_file", "line_number", "aircraft_key")
    assert sorted(spark_rows(salted)) == plain


def test_pair_table_is_the_same_for_any_split(spark, sf, tmp_path):
    from fleetscope.operators.pairs import merge_pairs, read_pairs
    from fleetscope.session import read_table

    first, second = P.two_batches(read_table(spark, sf, "clean_states"))
    # Made-up copies of some rows under other file names, before and after the true ones.
    copies = [second.where("line_number % 7 = 0").withColumn("source_file", F.concat(F.lit(c), "source_file")) for c in "az"]
    parts = [first, copies[1], second, copies[0]]
    tables = []
    for i, order in enumerate([parts, parts[::-1], [first.union(second), copies[0].union(copies[1])]]):
        path = str(tmp_path / f"pairs{i}")
        for part in order:
            merge_pairs(spark, path, part)
        assert merge_pairs(spark, path, second) == 0
        tables.append(sorted(spark_rows(read_pairs(spark, path)), key=str))
    assert tables[0] == tables[1] == tables[2]
    assert any(r[2].startswith("a") for r in tables[0]) and not any(r[2].startswith("z") for r in tables[0])
