"""Streaming jobs: restart law and agreement with plain-Python statements."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from fleetscope.streaming import fleet_status, ingest, live_reports
from tests import brute_polls as B
from tests.helpers import assert_same_rows, spark_rows

CHUNK = 12


def land(polls, folder, start, stop):
    """Write landings [start, stop) as numbered files with increasing times."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i in range(start, stop, CHUNK):
        part = polls.iloc[i : min(i + CHUNK, stop)]
        path = f"{folder}/{i:06d}.parquet"
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        os.utime(path, (base + i, base + i))


def expected_star(polls):
    firsts = polls.sort_values(["landed_at", "file_name"]).groupby("file_name", as_index=False).head(1)
    rows = B.clean_rows(firsts)
    landed = dict(zip(firsts.file_name, firsts.landed_at))
    order = sorted(rows, key=lambda r: (landed[r[0]], r[0], r[1]))
    country = {}
    for r in order:
        country.setdefault(r[2], r[4])
    return [(r[2], country[r[2]], r[16], r[3], r[8], r[7], r[9], r[11], r[10]) for r in rows]


def test_ingest_restart_equals_expected(spark, sf, tmp_path):
    polls = B.polls(sf).sort_values(["landed_at", "file_name"]).reset_index(drop=True)
    landing, wh, ck = str(tmp_path / "landing"), str(tmp_path / "wh"), str(tmp_path / "ck")
    half = len(polls) // 2
    land(polls, landing, 0, half)
    ingest.start_ingest(spark, landing, wh, ck, files_per_batch=2).awaitTermination()
    land(polls, landing, half, len(polls))
    ingest.start_ingest(spark, landing, wh, ck, files_per_batch=2).awaitTermination()
    star = ingest.ingested_star(spark, wh)
    got = spark_rows(star)
    keys = {}
    for r in got:
        assert keys.setdefault(r[1], r[0]) == r[0]
    assert len(set(keys.values())) == len(keys)
    assert_same_rows([r[1:] for r in got], expected_star(polls))


def test_live_reports_after_restart(spark, sf, tmp_path):
    polls = B.polls(sf).sort_values(["landed_at", "file_name"]).reset_index(drop=True)
    landing = str(tmp_path / "landing")
    half = len(polls) // 2
    land(polls, landing, 0, half)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    live_reports.start_report(spark, landing, table, ck, files_per_batch=3).awaitTermination()
    land(polls, landing, half, len(polls))
    live_reports.start_report(spark, landing, table, ck, files_per_batch=3).awaitTermination()

    per_ts = {}
    for r in polls.drop_duplicates("file_name").itertuples():
        env = B.envelope(r.body)
        if env is None or not env[1]:
            continue
        t, states = env
        flags = [B.text(v[8]) if isinstance(v, list) and len(v) > 8 else None for v in states]
        agg = per_ts.setdefault(t, [0, 0, 0])
        agg[0] += len(states)
        agg[1] += flags.count("false")
        agg[2] += flags.count("true")
    fmt = lambda t: dt.datetime.fromtimestamp(t, B.UTC).replace(tzinfo=None).isoformat(sep=" ")
    want = [(fmt(t), a[0], a[1], a[2]) for t, a in per_ts.items()]
    got = spark_rows(live_reports.snapshot_evolution(spark, table))
    assert_same_rows(got, want)

    hours = {}
    for t, a in per_ts.items():
        h = hours.setdefault(t - t % 3600, [0, 0])
        h[0] += a[0]
        h[1] += a[1]
    want_h = [(fmt(h), a[0], a[1], round((2000 * a[1] + a[0]) // (2 * a[0]) / 10, 9)) for h, a in hours.items()]
    got_h = spark_rows(live_reports.hourly_utilization(spark, table))
    assert_same_rows(got_h, want_h)


def test_first_landing_counts(spark, sf, tmp_path):
    """Made-up bodies that landed twice under one name, in one batch and in two."""
    body = lambda time, n: f'{{"time": {time}, "states": [{", ".join(["[]"] * n)}]}}'
    first = B.polls(sf).sort_values("landed_at").head(5).reset_index(drop=True)
    first["file_name"] = ["a", "b", "a", "b", "c"]
    first["body"] = [body(60, 1), body(120, 2), body(180, 3), body(180, 4), "not JSON"]
    first["landed_at"] = first.landed_at.min() + pa.array([9, 1, 2, 3, 4], pa.duration("s")).to_pandas()
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ck")
    land(first.head(4), landing, 0, 4)
    live_reports.start_report(spark, landing, table, ck).awaitTermination()
    later = first.iloc[[0, 1, 4]].reset_index(drop=True)
    land(later, f"{tmp_path}/more", 0, 3)
    os.rename(f"{tmp_path}/more/000000.parquet", f"{landing}/000001.parquet")
    live_reports.start_report(spark, landing, table, ck).awaitTermination()
    got = {(r.snapshot_ts.minute, r.observations) for r in live_reports.snapshot_evolution(spark, table).collect()}
    assert got == {(3, 3), (2, 2)}


def test_status_board_after_restart_and_late_files(spark, data_dir, tmp_path):
    polls = B.polls(f"{data_dir}/sf0.001").sort_values(["landed_at", "file_name"]).reset_index(drop=True)
    newest, flown = {}, {}
    for r in B.clean_rows(polls.drop_duplicates("file_name")):
        if r[2]:
            newest[r[2]] = max(newest.get(r[2], r), r, key=lambda x: (x[16], x[0], x[1]))
            if r[10] is False:
                flown[r[2]] = max(flown.get(r[2], ""), r[16])
    want = [(a, r[16], r[3], r[4], r[8], r[7], r[9], r[11], r[10], flown.get(a)) for a, r in newest.items()]
    landing, table, ck = (str(tmp_path / x) for x in ("landing", "table", "ck"))
    half = len(polls) // 2
    land(polls, landing, 0, half)
    fleet_status.start_status(spark, landing, table, ck).awaitTermination()
    land(polls, landing, half, len(polls))
    fleet_status.start_status(spark, landing, table, ck, files_per_batch=4).awaitTermination()
    assert_same_rows(spark_rows(fleet_status.fleet_status(spark, table)), want)

    # The same made-up sightings in any order and split give one state.
    rows = fleet_status.sightings(spark.createDataFrame(polls))
    parts = rows.randomSplit([0.5, 0.5], 3)
    late = fleet_status.newest_sightings(fleet_status.newest_sightings(parts[1]).unionByName(parts[0].select(fleet_status.newest_sightings(rows).columns)))
    assert sorted(spark_rows(late), key=str) == sorted(spark_rows(fleet_status.newest_sightings(rows)), key=str)
