"""Plain-Python statements of the poll-file jobs, for comparison on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

from fleetscope.schemas import STATE_FIELDS

_INTEGER = re.compile(r"-?[0-9]+")
_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_EDGE = re.compile(r"^[\s\u0085   -     　]+|"
                   r"[\s\u0085   -     　]+$")
UTC = dt.timezone.utc


def polls(root: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/raw_polls.parquet")


def envelope(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    t = obj.get("time")
    if not isinstance(t, int) or isinstance(t, bool):
        return None
    states = obj.get("states")
    if not isinstance(states, list):
        states = None
    return t, states


def text(e):
    if e is None:
        return None
    if isinstance(e, str):
        return e
    return json.dumps(e, separators=(",", ":"))


def typed(e, kind):
    t = text(e)
    if t is None:
        return None
    if kind == "string":
        return t
    if kind == "boolean":
        return {"true": True, "false": False}.get(t)
    if kind in ("bigint", "int"):
        if not _INTEGER.fullmatch(t):
            return None
        v = int(t)
        bound = 2**63 if kind == "bigint" else 2**31
        return v if -bound <= v < bound else None
    if kind == "double":
        return float(t) if _NUMBER.fullmatch(t) else None
    if kind == "array<int>":
        if isinstance(e, list) and all(isinstance(x, int) and not isinstance(x, bool) for x in e):
            return tuple(e)
        return None
    raise ValueError(kind)


def latest(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("landed_at").groupby("file_name", as_index=False).tail(1)


def clean_rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.itertuples():
        env = envelope(r.body)
        if env is None or not env[1]:
            continue
        t, states = env
        ts = dt.datetime.fromtimestamp(t, UTC).replace(tzinfo=None).isoformat(sep=" ")
        for pos, v in enumerate(states):
            v = v if isinstance(v, list) else []
            f = {name: typed(v[i] if i < len(v) else None, kind)
                 for i, (name, kind) in enumerate(STATE_FIELDS)}
            cs = f["callsign"]
            if cs is not None:
                cs = _EDGE.sub("", cs) or None
            out.append((r.file_name, pos, f["icao24"].lower() if f["icao24"] is not None else None,
                        cs, f["origin_country"], f["last_position"], f["last_contact"],
                        f["longitude"], f["latitude"], f["baro_altitude"], f["on_ground"],
                        f["ground_speed"], f["heading"], f["vertical_rate"], f["geo_altitude"],
                        f["position_source"], ts))
    return out
