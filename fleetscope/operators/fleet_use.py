"""How much of a fleet is needed and used: peak demand by model, and use by owner.

Both start from airborne segments (:func:`fleetscope.operators.tracks.flight_segments`)
and the keyed registry, which has a bounded number of addresses and can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.measures import airborne, percent, utc_date
from fleetscope.functions.text import strip_to_null
from fleetscope.operators.facts import distinct_facts
from fleetscope.operators.registry import first_lines, with_address
from fleetscope.operators.tracks import flight_segments
from fleetscope.session import materialize


def peak_demand(segments: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per registered model, the most aircraft in the air at one moment, and the first such moment.

    A segment covers both its ends.  Aircraft that the registry does not know form one group
    with those whose row names neither manufacturer nor model; that group may hold most
    segments, so take-offs and landings are first added up by moment, then followed
    within each day, and days are joined by their balance.
    """
    model = ["manufacturer", "model"]
    flights = materialize(
        segments.select("icao24", "start_ts", "end_ts").join(F.broadcast(keyed.select("icao24", *model)), "icao24", "left")
    )
    ends = F.explode(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("end_ts").alias("ts"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    ))
    moments = flights.select(*model, ends.alias("e")).groupBy(*model, "e.ts").agg(F.sum("e.up").alias("up"), F.sum("e.down").alias("down"))
    so_far = Window.partitionBy(*model, "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    # In the air at a moment: all that took off by then, less those that landed before it.
    level = F.sum(F.col("up") - F.col("down")).over(so_far) + F.col("down")
    days = (
        moments.withColumn("_day", utc_date("ts")).withColumn("_level", level)
        .groupBy(*model, "_day")
        .agg(F.sum(F.col("up") - F.col("down")).alias("_balance"), F.max(F.struct("_level", (-F.unix_micros("ts")).alias("_ago"))).alias("_peak"))
    )
    earlier = Window.partitionBy(*model).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_balance").over(earlier), F.lit(0))
    peaks = days.select(*model, F.lit(0).alias("aircraft"), F.struct((F.col("_peak._level") + carried).alias("n"), F.col("_peak._ago").alias("ago")).alias("peak"))
    fleet = flights.select(*model, "icao24").distinct().select(*model, F.lit(1).alias("aircraft"), F.lit(None).alias("peak"))
    return peaks.unionByName(fleet).groupBy(*model).agg(F.sum("aircraft").alias("aircraft"), F.max("peak").alias("peak")).select(
        *model, "aircraft", F.col("peak.n").alias("peak_aircraft"), F.timestamp_micros(-F.col("peak.ago")).alias("peak_ts"),
    )


def registered_owners(extract: DataFrame) -> DataFrame:
    """Address and owner of every aircraft in the keyed registry; a blank owner is null."""
    lines = with_address(extract.select("line_no", *(strip_to_null(c).alias(c) for c in ("mark", "owner_name"))))
    return lines.join(F.broadcast(first_lines(lines)), ["icao24", "line_no"]).select("icao24", "owner_name")


def owner_report(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner: aircraft that flew, stood idle or were never seen, time flown and utilization.

    ``owners`` has one row for each registered address.  Observations of other aircraft
    are dropped before any shuffle.
    """
    ours = rows.join(F.broadcast(owners.select("icao24")), "icao24", "left_semi")
    seen = distinct_facts(ours, ["icao24", "on_ground"]).groupBy("icao24").agg(F.count(F.lit(1)).alias("_rows"), airborne().alias("_up"))
    flown = flight_segments(ours).groupBy("icao24").agg(F.sum(F.unix_micros("end_ts") - F.unix_micros("start_ts")).alias("_micros"))
    each = owners.join(seen, "icao24", "left").join(flown, "icao24", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return each.groupBy("owner_name").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count("_micros").alias("flown"),
        F.count_if(F.col("_rows").isNotNull() & F.col("_micros").isNull()).alias("idle"),
        F.count_if(F.col("_rows").isNull()).alias("unseen"),
        (total("_micros") / 1e6).alias("flown_seconds"),
        total("_rows").alias("observations"),
        percent(total("_up"), total("_rows")).alias("utilization_pct"),
    )
