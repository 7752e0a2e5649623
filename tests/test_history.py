"""Stored daily summaries and the registry's history."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetscope.operators import active_fleet as A
from fleetscope.operators import registry as G
from fleetscope.operators.registry_history import HISTORY_SCHEMA, extend_history, observations_by_version
from fleetscope.plans import warehouse as P
from fleetscope.plans.registry import KEYED_REGISTRY_SQL_CTE, LATER_REGISTRY_SQL_CTE
from fleetscope.session import materialize, read_table
from tests.helpers import duck, duck_rows, spark_rows

# Exact counts for every country and date that still has a row within 30 dates.
ACTIVE_FLEET_SQL = """
WITH s AS (SELECT DISTINCT CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS d, origin_country AS c, icao24 FROM clean_states),
e AS (SELECT c, icao24, d, d + CAST(unnest(range(30)) AS INTEGER) AS day FROM s)
SELECT day, c, count(DISTINCT icao24) FILTER (d = day), count(DISTINCT icao24) FILTER (d > day - 7), count(DISTINCT icao24)
FROM e WHERE day <= (SELECT max(d) FROM s) GROUP BY day, c
"""


def assert_close(got, exact):
    got = {tuple(r[:2]): r[2:] for r in got}
    assert got.keys() == {tuple(r[:2]) for r in exact}
    for day, country, *counts in exact:
        for estimate, n in zip(got[day, country], counts):
            assert abs(estimate - n) <= (0 if n == 0 else 2 if n < 40 else 0.05 * n), (day, country)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_fleet_is_close_to_exact_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_close(spark_rows(P.active_fleet_trend(spark, root)), duck_rows(duck(root), ACTIVE_FLEET_SQL))


def test_late_and_repeated_rows_join_their_days_summary(spark, sf, tmp_path):
    rows, path = read_table(spark, sf, "clean_states"), str(tmp_path / "summaries")
    for part in ("pmod(line_number, 3) = 1", "pmod(line_number, 3) <> 1", "pmod(line_number, 2) = 0"):
        A.merge_summaries(spark, path, rows.where(part))
    A.merge_summaries(spark, path, rows.limit(0))
    stored = A.read_days(spark, path, A.SUMMARY_SCHEMA)
    assert stored.count() == stored.select("day", "origin_country").distinct().count()
    assert_close(spark_rows(A.active_fleet(spark, path)), duck_rows(duck(sf), ACTIVE_FLEET_SQL))


def test_no_summaries_give_no_rows(spark, tmp_path):
    assert A.active_fleet(spark, str(tmp_path / "none")).count() == 0


def test_history_keeps_every_version(spark):
    day = lambda n: dt.datetime(2026, 8, n, tzinfo=dt.timezone.utc)
    # Made-up registrations: kept, changed, removed and later back, new, and with missing values.
    editions = [
        {"a": ("M", "x", "k"), "b": ("M", "x", "k"), "c": ("M", "x", "k"), "n": (None, None, None)},
        {"a": ("M", "x", "k"), "b": ("M", "x", None), "d": ("M", "y", "k"), "n": (None, None, None)},
        {"a": ("M", "x", "k"), "b": ("M", "x", "k"), "c": ("M", "x", "k"), "n": (None, None, None)},
    ]
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for i, (edition, since) in enumerate(zip(editions, (None, day(1), day(5)))):
        registry = spark.createDataFrame([(a, f"mark{i}", *v) for a, v in edition.items()], G.REGISTRY_SCHEMA)
        history = extend_history(history, registry, since)
        again = extend_history(history, registry, day(9))
        assert sorted(map(str, again.collect())) == sorted(map(str, history.collect()))
    one, five = "2026-08-01 00:00:00", "2026-08-05 00:00:00"
    got = sorted((r[:5] for r in spark_rows(history)), key=str)
    assert got == sorted([
        ("a", 1, None, None, "mark0"), ("n", 1, None, None, "mark0"),
        ("b", 1, None, one, "mark0"), ("b", 2, one, five, "mark1"), ("b", 3, five, None, "mark2"),
        ("c", 1, None, one, "mark0"), ("c", 2, five, None, "mark2"), ("d", 1, one, five, "mark1"),
    ], key=str)
    seen = spark.createDataFrame([("b", day(1), False), ("b", day(4), True), ("b", day(5), None), ("c", day(3), False), ("z", day(3), False)], "icao24 string, snapshot_ts timestamp, on_ground boolean")
    counts = {(r.icao24, r.version): (r.observations, r.airborne) for r in observations_by_version(history, seen).collect()}
    assert {k: v for k, v in counts.items() if v[0]} == {("b", 2): (2, 1), ("b", 3): (1, 0)}
    assert len(counts) == 8


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_history_matches_both_editions(spark, data_dir, folder, monkeypatch):
    root = f"{data_dir}/{folder}"
    con, over = duck(root), "2026-08-01 00:00:00"
    fields = "icao24, mark, manufacturer, model, category"
    early, late = ({r[0]: r[1:] for r in duck_rows(con, f"WITH {KEYED_REGISTRY_SQL_CTE}, {LATER_REGISTRY_SQL_CTE} SELECT {fields} FROM {t}")} for t in ("keyed", "later"))
    want = {}
    for a in early.keys() | late.keys():
        if a in early and a in late and early[a][1:] == late[a][1:]:
            want[a, 1] = (None, None, *early[a])
            continue
        if a in early:
            want[a, 1] = (None, over, *early[a])
        if a in late:
            want[a, 1 + (a in early)] = (over, None, *late[a])
    star = materialize(P.poll_files_to_warehouse(spark, root))
    monkeypatch.setattr(P, "poll_files_to_warehouse", lambda *_: star)  # loaded once for both sides
    counts = {k: [0, 0] for k in want}
    for address, _, ts, *_, on_ground in spark_rows(star):
        for version in (1, 2):
            held = want.get((address, version))
            if held and (held[0] is None or held[0] <= ts) and (held[1] is None or ts < held[1]):
                counts[address, version][0] += 1
                counts[address, version][1] += on_ground is False
    got = spark_rows(P.registry_history(spark, root))
    assert {tuple(r[:2]): r[2:] for r in got} == {k: (*v, *counts[k]) for k, v in want.items()}
    assert len(got) == len(want) and any(n for n, _ in counts.values())
