"""Landed poll files: envelopes, state vectors, cleaning and collection health.

A poll file's body is one JSON object ``{"time": epoch, "states": [[...]]}``.
It is parsed with a fixed envelope schema that keeps every vector element as
text; typed columns are then taken by position with strict literal checks
(``try_cast`` alone would read ``yes`` as true or ``1.5`` as a number of
the wrong type).  Per-file counts are computed with higher-order array
functions on the parsed envelope, so they need no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.measures import utc_date
from fleetscope.functions.text import strip_to_null
from fleetscope.schemas import DROPPED_FIELDS, ENVELOPE_SCHEMA, STATE_FIELDS

# Literal forms accepted for typed fields (JSON number and integer syntax).
_INTEGER = r"^-?[0-9]+\z"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

CLEAN_STATE_COLUMNS = [
    "file_name",
    "position",
    "icao24",
    "callsign",
    "origin_country",
    "last_position",
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "ground_speed",
    "heading",
    "vertical_rate",
    "geo_altitude",
    "position_source",
    "snapshot_ts",
]


def parse_envelope(body: Column) -> Column:
    """The envelope struct (time, states) of a body; null when text follows the object."""
    return F.when(body.rlike(r"\}\s*\z"), F.from_json(body, ENVELOPE_SCHEMA))


def with_envelope(raw_polls: DataFrame) -> DataFrame:
    """Add ``env``: the parsed envelope of each landed file.

    Exploding a list of one keeps the optimizer from parsing again for each use.
    """
    return raw_polls.select("*", F.explode(F.array(parse_envelope(F.col("body")))).alias("env"))


def readable(env: Column | None = None) -> Column:
    """True when the body is a JSON object with an integer time."""
    env = F.col("env") if env is None else env
    return env.isNotNull() & env["time"].isNotNull()


def raw_snapshot_scan(raw_polls: DataFrame) -> DataFrame:
    """One envelope per readable landing: file_name, landed_at, time, states."""
    return (
        with_envelope(raw_polls)
        .where(readable())
        .select("file_name", "landed_at", F.col("env.time").alias("time"), F.col("env.states").alias("states"))
    )


def latest_landings(raw_polls: DataFrame) -> DataFrame:
    """Each file name once, from its latest landing.

    ``max`` of a struct led by ``landed_at`` picks the latest landing per
    file; landings equal in name and time are copies, so ties do not matter.
    The aggregation is partial, so each task ships one row per file.
    """
    latest = raw_polls.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "box_id", "body")).alias("l")
    )
    return latest.select("file_name", "l.box_id", "l.landed_at", "l.body")


def typed(text: Column, kind: str) -> Column:
    """Convert one element's text to ``kind``; invalid literals give null."""
    if kind == "string":
        return text
    if kind == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if kind in ("bigint", "int"):
        return F.when(text.rlike(_INTEGER), text.try_cast(kind))
    if kind == "double":
        return F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if kind == "array<int>":
        return F.when(text.startswith("["), F.from_json(text, "array<int>"))
    raise ValueError(kind)


def state_vector_decode(envelopes: DataFrame) -> DataFrame:
    """One row per state vector with the seventeen fields typed by position."""
    exploded = envelopes.select(
        "file_name",
        "landed_at",
        F.col("time").alias("snapshot_time"),
        F.posexplode("states").alias("position", "v"),
    )
    return exploded.select(
        "file_name",
        "landed_at",
        "snapshot_time",
        F.col("position").cast("int"),
        *[
            typed(F.get(F.col("v"), i), kind).alias(name)
            for i, (name, kind) in enumerate(STATE_FIELDS)
        ],
    )


def state_clean(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip callsigns, lower-case addresses, stamp the snapshot time, drop three fields.

    ``keep`` names extra decoded columns to pass through (e.g. ``landed_at``).
    """
    cleaned = decoded.withColumns(
        {
            "callsign": strip_to_null(F.col("callsign")),
            "icao24": F.lower("icao24"),
            "snapshot_ts": F.timestamp_seconds("snapshot_time"),
        }
    ).drop(*DROPPED_FIELDS)
    return cleaned.select(*CLEAN_STATE_COLUMNS, *keep)


def clean_latest_states(raw_polls: DataFrame) -> DataFrame:
    """Clean state vectors of each poll file's latest landing."""
    return state_clean(state_vector_decode(raw_snapshot_scan(latest_landings(raw_polls))))


def snapshot_preview(raw_polls: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` vectors of each file, with ``(inconnu)`` for a missing callsign.

    Vectors are sliced before the explode, so only the preview rows are made.
    """
    envelopes = raw_snapshot_scan(latest_landings(raw_polls)).withColumn(
        "states", F.slice("states", 1, rows)
    )
    decoded = state_vector_decode(envelopes)
    callsign = F.when(
        F.col("callsign").isNull() | (F.col("callsign") == ""), F.lit("(inconnu)")
    ).otherwise(F.col("callsign"))
    return decoded.select(
        "file_name", "position", "icao24", callsign.alias("callsign"), "origin_country", "baro_altitude"
    )


def count_vectors(states: Column, pred) -> Column:
    """Number of vectors in ``states`` satisfying ``pred`` (0 for null states)."""
    return F.aggregate(
        F.coalesce(states, F.array().cast("array<array<string>>")),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + F.when(pred(v), 1).otherwise(0),
    )


def snapshot_profile(raw_polls: DataFrame) -> DataFrame:
    """Per readable file (latest landing): vectors, clean columns, ground and airborne."""
    env = raw_snapshot_scan(latest_landings(raw_polls))
    return env.select(
        "file_name",
        F.timestamp_seconds("time").alias("snapshot_ts"),
        F.coalesce(F.size("states"), F.lit(0)).cast("bigint").alias("states"),
        F.lit(len(CLEAN_STATE_COLUMNS) - 2).cast("int").alias("columns"),
        count_vectors(F.col("states"), lambda v: F.get(v, 8) == "true").alias("on_ground"),
        count_vectors(F.col("states"), lambda v: F.get(v, 8) == "false").alias("airborne"),
    )


def snapshot_top_countries(raw_polls: DataFrame, top: int = 5) -> DataFrame:
    """Per file (latest landing), the ``top`` countries by vector count.

    The window runs over per-(file, country) counts, so a file's partition
    holds one row per country, not one per vector.
    """
    decoded = state_vector_decode(raw_snapshot_scan(latest_landings(raw_polls)))
    counts = (
        decoded.where(F.col("origin_country").isNotNull())
        .groupBy("file_name", "origin_country")
        .agg(F.count(F.lit(1)).alias("states"))
    )
    rank = Window.partitionBy("file_name").orderBy(F.desc("states"), F.asc("origin_country"))
    return (
        counts.withColumn("rank", F.row_number().over(rank).cast("int"))
        .where(F.col("rank") <= top)
        .select("file_name", "rank", "origin_country", "states")
    )


def raw_snapshot_validation(raw_polls: DataFrame) -> DataFrame:
    """Status and malformed-vector counts of every landing."""
    polls = with_envelope(raw_polls)
    states = F.col("env.states")
    ok = readable() & states.isNotNull() & (F.size(states) > 0)
    status = (
        F.when(~readable() | F.col("env").isNull(), F.lit("unparseable"))
        .when(~ok, F.lit("no_states"))
        .otherwise(F.lit("ok"))
    )

    def when_ok(c: Column) -> Column:
        return F.when(ok, c).otherwise(F.lit(0).cast("bigint"))

    return polls.select(
        "file_name",
        "landed_at",
        status.alias("status"),
        when_ok(F.size(states).cast("bigint")).alias("states"),
        when_ok(count_vectors(states, lambda v: v.isNull() | (F.size(v) != 17))).alias("bad_width"),
        when_ok(
            count_vectors(states, lambda v: v.isNull() | F.get(v, 0).isNull() | (F.get(v, 0) == ""))
        ).alias("missing_address"),
    )


def unreadable_polls(raw_polls: DataFrame) -> DataFrame:
    """Landings whose body is not a JSON object with an integer time."""
    return with_envelope(raw_polls).where(~readable() | F.col("env").isNull()).drop("env")


def lag_seconds(landed_at: Column, epoch: Column) -> Column:
    """Whole seconds from the snapshot time to the landing, rounded down."""
    micros = F.unix_micros(landed_at) - epoch * F.lit(1_000_000)
    return F.floor(micros / F.lit(1_000_000.0)).cast("bigint")


def poll_arrival_lag(raw_polls: DataFrame, late_after: int = 600) -> DataFrame:
    """Per readable landing: snapshot time, lag in seconds and a late flag."""
    env = raw_snapshot_scan(raw_polls)
    lag = lag_seconds(F.col("landed_at"), F.col("time"))
    return env.select(
        "file_name",
        "landed_at",
        F.timestamp_seconds("time").alias("snapshot_ts"),
        lag.alias("lag_seconds"),
        (lag > late_after).alias("late"),
    )


def poll_coverage_by_box(raw_polls: DataFrame, late_after: int = 600) -> DataFrame:
    """Per poll area and UTC landing day: landings, files, late, unreadable, empty."""
    polls = with_envelope(raw_polls)
    ok = readable()
    states = F.col("env.states")
    late = ok & (lag_seconds(F.col("landed_at"), F.col("env.time")) > late_after)
    return polls.groupBy("box_id", utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(late).alias("late"),
        F.count_if(~ok | F.col("env").isNull()).alias("unreadable"),
        F.count_if(ok & (states.isNull() | (F.size(states) == 0))).alias("empty"),
    )
