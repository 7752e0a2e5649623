"""Fleet utilization reports over observation facts.

Every function takes clean snapshot rows (or facts) and returns a small
DataFrame.  Counts of facts with the aircraft's first-row country are built
from per-aircraft rollups (see :mod:`fleetscope.operators.facts`), so the
shuffles carry at most one row per aircraft and grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.measures import (
    airborne,
    exact,
    mean_from_sum,
    grounded,
    percent,
    rounded_mean,
    short_label,
    utc_date,
    utc_hour,
)
from fleetscope.functions.text import prefix3
from fleetscope.operators.facts import (
    aircraft_rollup,
    distinct_facts,
    resolve_first_countries,
    with_aircraft_country,
)
from fleetscope.operators.joins import checked_broadcast
from fleetscope.session import materialize
from fleetscope.schemas import ALTITUDE_BANDS, DEFAULT_BOX


def global_volume(facts: DataFrame) -> DataFrame:
    """One row: distinct aircraft, observations and distinct snapshot times."""
    return facts.agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("snapshot_ts").alias("snapshots"),
    )


def aircraft_stats(facts: DataFrame) -> DataFrame:
    """Per aircraft: first-row country, observations, ground count, mean altitude."""
    rolled = aircraft_rollup(
        facts,
        {
            "observations": F.count(F.lit(1)),
            "on_ground_count": grounded(),
            "_alt_sum": F.sum(exact("baro_altitude")),
            "_alt_n": F.count("baro_altitude"),
        },
    )
    mean = mean_from_sum(F.col("_alt_sum"), F.col("_alt_n"))
    return rolled.withColumn("mean_altitude", mean).drop("_alt_sum", "_alt_n")


def top_aircraft(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most observed aircraft, ties by icao24."""
    return (
        aircraft_stats(facts)
        .orderBy(F.desc("observations"), F.asc("icao24"))
        .limit(top)
        .select("icao24", "origin_country", "observations", "on_ground_count", "mean_altitude")
    )


def country_utilization(facts: DataFrame, min_observations: int = 5) -> DataFrame:
    """Per first-row country: observations, airborne and airborne share."""
    per_aircraft = aircraft_rollup(facts, {"n": F.count(F.lit(1)), "up": airborne()})
    return (
        per_aircraft.groupBy("origin_country")
        .agg(F.sum("n").alias("observations"), F.sum("up").alias("airborne"))
        .where(F.col("observations") >= min_observations)
        .select(
            "origin_country",
            "observations",
            "airborne",
            percent("airborne", "observations").alias("utilization_pct"),
        )
        .orderBy(F.desc("observations"), F.asc("origin_country"))
    )


def snapshot_evolution(facts: DataFrame) -> DataFrame:
    """Per snapshot time: counts, mean ground speed and a ``dd/MM HH:mm`` label."""
    return (
        facts.groupBy("snapshot_ts")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            airborne().alias("airborne"),
            grounded().alias("on_ground"),
            rounded_mean("ground_speed").alias("mean_speed"),
        )
        .select(
            "snapshot_ts",
            short_label("snapshot_ts").alias("label"),
            "observations",
            "airborne",
            "on_ground",
            "mean_speed",
        )
        .orderBy("snapshot_ts")
    )


def canadian_prefix_rollup(
    facts: DataFrame, country: str = "Canada", by_day: bool = False
) -> DataFrame:
    """Per (callsign prefix, aircraft) of aircraft whose first-row country is ``country``.

    Columns: prefix, icao24, n (facts), up (airborne facts), and ``day`` (UTC)
    when ``by_day``.  Facts without a callsign still decide the aircraft's
    country, so they are rolled up too (prefix null) and dropped afterwards.
    """
    keys = [prefix3("callsign").alias("prefix")]
    if by_day:
        keys.append(utc_date("snapshot_ts").alias("day"))
    rolled = with_aircraft_country(facts, keys, {"n": F.count(F.lit(1)), "up": airborne()})
    return rolled.where(
        F.col("prefix").isNotNull() & (F.col("origin_country") == country)
    ).select("prefix", *(["day"] if by_day else []), "icao24", "n", "up")


def carrier_prefix_stats(
    facts: DataFrame, min_observations: int = 2, top: int = 15
) -> DataFrame:
    """Callsign prefixes of Canadian aircraft: observations and distinct aircraft."""
    return (
        canadian_prefix_rollup(facts)
        .groupBy("prefix")
        .agg(F.sum("n").alias("observations"), F.count(F.lit(1)).alias("aircraft"))
        .where(F.col("observations") >= min_observations)
        .orderBy(F.desc("observations"), F.asc("prefix"))
        .limit(top)
    )


def top_countries(facts: DataFrame, top: int = 8) -> DataFrame:
    """The ``top`` first-row countries by observations; no remainder row."""
    per_aircraft = aircraft_rollup(facts, {"n": F.count(F.lit(1))})
    return (
        per_aircraft.groupBy("origin_country")
        .agg(F.sum("n").alias("observations"))
        .orderBy(F.desc("observations"), F.asc("origin_country"))
        .limit(top)
    )


def name_carriers(prefixes: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier``: the lookup name of the exact prefix, else the prefix."""
    names = checked_broadcast(carriers.select("prefix", F.col("name").alias("_name")))
    return prefixes.join(names, "prefix", "left").withColumn(
        "carrier", F.coalesce("_name", "prefix")
    ).drop("_name")


def top_carriers(facts: DataFrame, carriers: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` Canadian callsign prefixes by observations, named by carrier."""
    ranked = (
        canadian_prefix_rollup(facts)
        .groupBy("prefix")
        .agg(F.sum("n").alias("observations"))
        .orderBy(F.desc("observations"), F.asc("prefix"))
        .limit(top)
    )
    return (
        name_carriers(ranked, carriers)
        .select("prefix", "carrier", "observations")
        .orderBy(F.desc("observations"), F.asc("prefix"))
    )


def carrier_name_lookup(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every prefix seen on Canadian aircraft, with its carrier name."""
    prefixes = canadian_prefix_rollup(facts).select("prefix").distinct()
    return name_carriers(prefixes, carriers).select("prefix", "carrier")


def utilization_by_carrier(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airborne share per Canadian callsign prefix, named by carrier."""
    per_prefix = (
        canadian_prefix_rollup(facts)
        .groupBy("prefix")
        .agg(F.sum("n").alias("observations"), F.sum("up").alias("airborne"))
    )
    return name_carriers(per_prefix, carriers).select(
        "prefix",
        "carrier",
        "observations",
        "airborne",
        percent("airborne", "observations").alias("utilization_pct"),
    )


def carrier_daily_utilization(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per UTC day and Canadian callsign prefix: observations and airborne share, named."""
    per_day = (
        canadian_prefix_rollup(facts, by_day=True)
        .groupBy("day", "prefix")
        .agg(F.sum("n").alias("observations"), F.sum("up").alias("airborne"))
    )
    return name_carriers(per_day, carriers).select(
        "day",
        "prefix",
        "carrier",
        "observations",
        "airborne",
        percent("airborne", "observations").alias("utilization_pct"),
    )


def fleet_utilization(facts: DataFrame) -> DataFrame:
    """One row: airborne facts over all facts, a ratio of totals."""
    return facts.agg(
        percent(airborne(), F.count(F.lit(1))).alias("utilization_pct")
    )


def airborne_altitudes(facts: DataFrame) -> DataFrame:
    """Altitude of every airborne fact that has one, out-of-range values kept."""
    return facts.where(
        (F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull()
    ).select(F.col("baro_altitude").alias("altitude"))


def altitude_histogram(facts: DataFrame) -> DataFrame:
    """Airborne facts in six right-closed altitude bands; empty bands give 0.

    All six counts come from one global aggregation (partial per task), then
    ``stack`` turns them into six rows, so no band table is joined.
    """
    alt = airborne_altitudes(facts).select("altitude")
    counts = alt.agg(
        *[
            F.count_if((F.col("altitude") > lo) & (F.col("altitude") <= hi)).alias(f"b{order}")
            for order, _, lo, hi in ALTITUDE_BANDS
        ]
    )
    stack_args = ", ".join(
        f"{order}, '{label}', b{order}" for order, label, _, _ in ALTITUDE_BANDS
    )
    return counts.selectExpr(
        f"stack({len(ALTITUDE_BANDS)}, {stack_args}) as (band_order, band, observations)"
    ).select(
        F.col("band_order").cast("int"), "band", F.col("observations").cast("bigint")
    )


def daily_fleet_kpis(facts: DataFrame) -> DataFrame:
    """Per UTC day: distinct aircraft, observations, snapshots and utilization."""
    return (
        facts.groupBy(utc_date("snapshot_ts").alias("day"))
        .agg(
            F.count_distinct("icao24").alias("aircraft"),
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("snapshot_ts").alias("snapshots"),
            airborne().alias("_up"),
        )
        .select(
            "day",
            "aircraft",
            "observations",
            "snapshots",
            percent("_up", "observations").alias("utilization_pct"),
        )
        .orderBy("day")
    )


def aircraft_daily_utilization(facts: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: observations, airborne, on ground, airborne share.

    Grouping by (aircraft, day) splits even the busiest address into one
    group per day, each aggregated partially on every task.
    """
    return (
        facts.groupBy("icao24", utc_date("snapshot_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            airborne().alias("airborne"),
            grounded().alias("on_ground"),
        )
        .select(
            "icao24",
            "day",
            "observations",
            "airborne",
            "on_ground",
            percent("airborne", "observations").alias("utilization_pct"),
        )
    )


def utilization_by_period(facts: DataFrame) -> DataFrame:
    """Airborne share per UTC hour and first-row country."""
    rolled = with_aircraft_country(
        facts,
        [utc_hour("snapshot_ts").alias("hour_start")],
        {"n": F.count(F.lit(1)), "up": airborne()},
    )
    return (
        rolled.groupBy("hour_start", "origin_country")
        .agg(F.sum("n").alias("observations"), F.sum("up").alias("airborne"))
        .select(
            "hour_start",
            "origin_country",
            "observations",
            "airborne",
            percent("airborne", "observations").alias("utilization_pct"),
        )
        .orderBy("hour_start", "origin_country")
    )


def in_box(rows: DataFrame, box: dict | None = None) -> DataFrame:
    """Rows whose position lies inside the box, bounds inclusive; nulls out."""
    b = {**DEFAULT_BOX, **(box or {})}
    return rows.where(
        F.col("latitude").between(b["lat_min"], b["lat_max"])
        & F.col("longitude").between(b["lon_min"], b["lon_max"])
    )


def utilization_in_box(clean_states: DataFrame, box: dict | None = None) -> DataFrame:
    """Utilization by country over the facts inside the collection box."""
    facts = distinct_facts(
        in_box(clean_states, box), ["icao24", "origin_country", "snapshot_ts", "on_ground"]
    )
    return country_utilization(facts)


def dimension_growth_by_day(facts: DataFrame) -> DataFrame:
    """Per UTC day: aircraft first met that day and the running total.

    The running total is a window over the per-day table, whose size is
    bounded by the number of days, not by the data.
    """
    per_day = (
        facts.groupBy("icao24")
        .agg(F.min("snapshot_ts").alias("first_ts"))
        .groupBy(utc_date("first_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_aircraft"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "day", "new_aircraft", F.sum("new_aircraft").over(running).alias("total_aircraft")
    )


def repeated_observations(facts: DataFrame) -> DataFrame:
    """(icao24, snapshot_ts) pairs with more than one fact."""
    return (
        facts.groupBy("icao24", "snapshot_ts")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("facts") > 1)
    )


def aircraft_country_conflicts(facts: DataFrame) -> DataFrame:
    """Aircraft reported under two or more countries, with the kept one.

    Facts are first rolled up per (aircraft, country) by hash aggregation;
    the country list of an aircraft is then collected from that rollup, so
    it holds each country once and is bounded by the number of countries.
    """
    per_country = materialize(
        facts.groupBy("icao24", "origin_country").agg(
            F.min("snapshot_ts").alias("_t"), F.count(F.lit(1)).alias("n")
        )
    )
    several = (
        per_country.groupBy("icao24")
        .agg(
            F.array_sort(F.collect_list("origin_country")).alias("countries"),
            F.sum("n").alias("observations"),
        )
        .where(F.size("countries") >= 2)
    )
    kept = resolve_first_countries(facts, per_country.select("icao24", "origin_country", "_t"))
    return several.join(kept.withColumnRenamed("origin_country", "kept_country"), "icao24").select(
        "icao24", "countries", "kept_country", "observations"
    )


def approx_distinct_aircraft(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft per UTC day and reported country.

    HyperLogLog++ sketches merge across tasks and streams; ``rsd`` 0.01
    keeps estimates well inside 5% (small counts are near exact).
    """
    return facts.groupBy(
        utc_date("snapshot_ts").alias("day"), "origin_country"
    ).agg(
        F.approx_count_distinct("icao24", rsd).alias("approx_aircraft"),
        F.count(F.lit(1)).alias("observations"),
    )


def latest_snapshot(clean_states: DataFrame) -> DataFrame:
    """Rows of the newest snapshot; raises when the table holds none.

    The newest time is fetched as one scalar so that the row filter is a
    literal comparison pushed into the Parquet scan (row groups whose
    statistics exclude it are skipped).
    """
    newest = clean_states.agg(F.max(F.unix_micros("snapshot_ts")).alias("m")).first()["m"]
    if newest is None:
        raise ValueError("the clean snapshot table holds no snapshot")
    return clean_states.where(F.col("snapshot_ts") == F.timestamp_micros(F.lit(newest)))
