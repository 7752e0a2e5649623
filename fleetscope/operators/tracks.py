"""Aircraft tracks: time on the ground, airborne segments, idle spells and frequent routes.

A track is an aircraft's distinct snapshot times in order.  A window over a
whole track (``partitionBy("icao24")``) would put the busiest address, which
may hold a large share of all rows, into one task.  Tracks are therefore
scanned in day-long pieces: windows run per (aircraft, UTC day), and only
what lies at midnight (the last sighting, or the first and last run of a day)
is joined to its neighbour.  There are at most a few such rows for each
aircraft and day, so their windows are bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.measures import utc_date

# Length of one piece of a track, in seconds.
PIECE_SECONDS = 86400


def _piece(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / PIECE_SECONDS).cast("bigint")


def _points(rows: DataFrame, row: Column) -> DataFrame:
    """One row per (icao24, snapshot_ts): its ground state and the position in ``row``.

    ``grounded``: some row there says on the ground; ``airborne``: some row
    says airborne and none says on the ground.
    """
    down, up = (F.coalesce(F.bool_or(F.col("on_ground") == F.lit(x)), F.lit(False)) for x in (True, False))
    met = rows.groupBy("icao24", "snapshot_ts").agg(down.alias("grounded"), up.alias("_up"), row.alias("_row"))
    return met.select(
        "icao24", "snapshot_ts", "grounded", (F.col("_up") & ~F.col("grounded")).alias("airborne"), "_row.latitude", "_row.longitude",
    )


def _placed() -> Column:
    return F.struct("source_file", "line_number", "latitude", "longitude")


def track_points(rows: DataFrame) -> DataFrame:
    """The times of each aircraft with the position of their first row, by file and line."""
    return _points(rows, F.min(_placed()))


def parked_points(rows: DataFrame) -> DataFrame:
    """The times of each aircraft with the position of their last on-ground row that has one."""
    known = F.col("on_ground") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return _points(rows, F.max(F.when(known, _placed())))


def with_previous(points: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``prev_ts`` and ``prev_<c>`` from the aircraft's previous time.

    Inside a day the previous time comes from a window over that day; the
    first time of a day takes the last time of the aircraft's latest earlier
    day from the per-day summary.
    """
    pieces = points.withColumn("_piece", _piece("snapshot_ts"))
    in_piece = Window.partitionBy("icao24", "_piece").orderBy("snapshot_ts")
    lagged = pieces.select(
        "*",
        F.lag("snapshot_ts").over(in_piece).alias("prev_ts"),
        *[F.lag(c).over(in_piece).alias(f"prev_{c}") for c in carry],
    )
    summary = pieces.groupBy("icao24", "_piece").agg(
        F.max_by(F.struct("snapshot_ts", *carry), F.col("snapshot_ts")).alias("_last")
    )
    by_piece = Window.partitionBy("icao24").orderBy("_piece")
    before = summary.select(
        "icao24", "_piece", F.lag("_last").over(by_piece).alias("_before")
    )
    heads = (
        lagged.where(F.col("prev_ts").isNull())
        .drop("prev_ts", *[f"prev_{c}" for c in carry])
        .join(before, ["icao24", "_piece"], "left")
        .select(
            *pieces.columns,
            F.col("_before.snapshot_ts").alias("prev_ts"),
            *[F.col(f"_before.{c}").alias(f"prev_{c}") for c in carry],
        )
    )
    rest = lagged.where(F.col("prev_ts").isNotNull())
    return rest.unionByName(heads).drop("_piece")


def ground_time(rows: DataFrame, max_gap: int = 3600) -> DataFrame:
    """Per aircraft on the ground at least once: seconds on the ground and sightings."""
    points = with_previous(track_points(rows), ["grounded"])
    gap = F.unix_seconds("snapshot_ts") - F.unix_seconds("prev_ts")
    counted = F.col("grounded") & F.coalesce(F.col("prev_grounded"), F.lit(False)) & (gap <= max_gap)
    return (
        points.groupBy("icao24")
        .agg(
            F.coalesce(F.sum(F.when(counted, gap)), F.lit(0)).cast("bigint").alias("ground_seconds"),
            F.count_if("grounded").alias("ground_sightings"),
        )
        .where(F.col("ground_sightings") > 0)
    )


def state_runs(points: DataFrame, state: str, max_gap: int | None = None) -> DataFrame:
    """Runs of adjacent times that agree in the flag ``state``, with gaps of at most ``max_gap`` seconds.

    Per run: start_ts, end_ts, sightings, the position at both ends, the last one that is
    known, and ``is_last``: no later run of the aircraft.  Runs are made within each day;
    the first and last ones of a day are then joined across midnight.
    """
    ts, micros = F.col("snapshot_ts"), lambda c: F.unix_micros(c)

    def near(earlier: Column, later: Column) -> Column:
        return F.lit(True) if max_gap is None else micros(later) - micros(earlier) <= max_gap * 1_000_000

    in_day = Window.partitionBy("icao24", "_piece").orderBy("snapshot_ts")
    times = points.withColumn("_piece", _piece("snapshot_ts")).select(
        "*", F.lag(ts).over(in_day).alias("_prev"), F.lag(state).over(in_day).alias("_was"), F.lead(ts).over(in_day).isNull().alias("_closes"),
    )
    begins = F.col("_prev").isNull() | (F.col("_was") != F.col(state)) | ~near(F.col("_prev"), ts)
    known = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), ts)
    parts = (
        times.withColumn("_run", F.max(F.when(begins, ts)).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("icao24", "_piece", "_run", state)
        .agg(
            F.max(ts).alias("end_ts"), F.count(F.lit(1)).alias("sightings"),
            F.bool_or(F.col("_prev").isNull()).alias("_opens"), F.bool_or("_closes").alias("_closes"),
            *(F.min_by(c, ts).alias(f"first_{c}") for c in ("latitude", "longitude")),
            *(F.max_by(c, ts).alias(f"last_{c}") for c in ("latitude", "longitude")),
            *(F.max_by(c, known).alias(f"known_{c}") for c in ("latitude", "longitude")), F.max(known).alias("_known"),
        )
        .withColumnRenamed("_run", "start_ts")
        # Runs inside a day are complete; those at its ends meet their neighbours in one place.
        .withColumn("_piece", F.when(F.col("_opens") | F.col("_closes"), F.lit(-1).cast("bigint")).otherwise(F.col("_piece")))
    )
    by_day = Window.partitionBy("icao24", "_piece").orderBy("start_ts")
    before = lambda c: F.lag(c).over(by_day)
    goes_on = F.col("_opens") & before("_closes") & (before(state) == F.col(state)) & near(before("end_ts"), F.col("start_ts"))
    joined = parts.select(
        "*", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("start_ts")).alias("_new"),
        (F.col("_closes") & F.lead("start_ts").over(by_day).isNull()).alias("is_last"),
    ).withColumn("_run", F.max("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("icao24", "_piece", "_run", state).agg(
        F.max("end_ts").alias("end_ts"), F.sum("sightings").alias("sightings"),
        *(F.min_by(f"first_{c}", "start_ts").alias(f"first_{c}") for c in ("latitude", "longitude")),
        *(F.max_by(f"last_{c}", "end_ts").alias(f"last_{c}") for c in ("latitude", "longitude")),
        *(F.max_by(f"known_{c}", "_known").alias(f"known_{c}") for c in ("latitude", "longitude")),
        F.bool_or("is_last").alias("is_last"),
    ).withColumnRenamed("_run", "start_ts").drop("_piece")


def flight_segments(rows: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Maximal runs of adjacent airborne times with gaps within ``max_gap`` seconds."""
    return state_runs(track_points(rows), "airborne", max_gap).where("airborne").select(
        "icao24", "start_ts", "end_ts", "sightings", "first_latitude", "first_longitude", "last_latitude", "last_longitude",
    )


def idle_spells(rows: DataFrame) -> DataFrame:
    """Runs of on-ground times without an airborne one between them, however long the gaps.

    Times that are neither are ignored.  ``latitude`` and ``longitude`` are the last known
    ones on the ground; ``still_idle`` says that the aircraft was not seen airborne since.
    """
    told = parked_points(rows).where("grounded OR airborne")
    return state_runs(told, "grounded").where("grounded").select(
        "icao24", "start_ts", "end_ts",
        F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1_000_000).cast("bigint").alias("idle_seconds"),
        "sightings", F.col("is_last").alias("still_idle"), F.col("known_latitude").alias("latitude"), F.col("known_longitude").alias("longitude"),
    )


def daily_flight_time(segments: DataFrame) -> DataFrame:
    """Seconds in the air per aircraft and UTC day, and their running total.

    Segments are split at midnight; a day that a segment only touches counts 0 seconds.
    Totals run over one row for each day of an aircraft.
    """
    day = F.explode(F.sequence(utc_date("start_ts"), utc_date("end_ts")))
    from_day = lambda ts, shift: F.least(F.greatest(F.unix_micros(ts) - F.unix_date("day").cast("bigint") * 86_400_000_000, F.lit(0)), F.lit(86_400_000_000)) * shift
    parts = segments.select("icao24", "start_ts", "end_ts", day.alias("day"))
    days = parts.groupBy("icao24", "day").agg(
        F.sum(from_day("end_ts", 1) + from_day("start_ts", -1)).alias("_micros"), F.count(F.lit(1)).alias("segments")
    )
    so_far = Window.partitionBy("icao24").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "icao24", "day", (F.col("_micros") / 1e6).alias("flown_seconds"), "segments", (F.sum("_micros").over(so_far) / 1e6).alias("total_seconds"),
    )


def durations_by_model(segments: DataFrame, keyed: DataFrame) -> DataFrame:
    """Segments and their mean length per registered manufacturer and model.

    The keyed registry has a bounded number of addresses; segments of others form a group
    with those whose registry row names neither.
    """
    models = F.broadcast(keyed.select("icao24", "manufacturer", "model"))
    micros = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    return segments.join(models, "icao24", "left").groupBy("manufacturer", "model").agg(
        F.count(F.lit(1)).alias("segments"), (F.sum(micros) / F.count(F.lit(1)) / 1e6).alias("mean_seconds")
    )


def frequent_routes(segments: DataFrame, top: int = 20) -> DataFrame:
    """Most frequent (first cell, last cell) pairs of multi-sighting segments."""
    ends = ["first_latitude", "first_longitude", "last_latitude", "last_longitude"]
    usable = segments.where(F.col("sightings") >= 2)
    for c in ends:
        usable = usable.where(F.col(c).isNotNull())
    cells = usable.select(
        "icao24",
        F.floor("first_latitude").cast("int").alias("from_lat"),
        F.floor("first_longitude").cast("int").alias("from_lon"),
        F.floor("last_latitude").cast("int").alias("to_lat"),
        F.floor("last_longitude").cast("int").alias("to_lon"),
    )
    keys = ["from_lat", "from_lon", "to_lat", "to_lon"]
    return (
        cells.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("segments"), F.count_distinct("icao24").alias("aircraft"))
        .orderBy(F.desc("segments"), *[F.asc(k) for k in keys])
        .limit(top)
    )
