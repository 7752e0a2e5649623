"""Observation facts and per-aircraft rollups.

A fact is one clean snapshot row; a file exported twice repeats its rows, so
facts are identified by ``(source_file, line_number)``.  An aircraft keeps the
country of its first fact by ``(snapshot_ts, source_file, line_number)``.

Reports that group facts by the aircraft's country never join the fact rows
to the aircraft: one address may carry a third of all rows, and a join on it
would pile them onto one task.  Instead the facts are rolled up per
(aircraft, reported country, grouping key) with hash aggregation and
map-side partial aggregation, each group keeping its earliest snapshot time.
The aircraft's first country is resolved on that small table; only aircraft
that report two countries in their first snapshot need the file and line
tie-break, which looks at just those rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.joins import counted_side
from fleetscope.session import materialize

FACT_ID = ["source_file", "line_number"]
FIRST_ROW_ORDER = ["snapshot_ts", "source_file", "line_number"]


def distinct_facts(clean_states: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(source_file, line_number)``; copies are identical.

    With ``columns`` only those columns (plus the fact identity) are kept
    and the rows are deduplicated with ``distinct``: since copies agree in
    every column, grouping by all kept columns gives the same rows, with a
    hash aggregation over a pruned shuffle instead of a sort-based one.
    """
    if columns is None:
        return clean_states.dropDuplicates(FACT_ID)
    keep = list(dict.fromkeys([*FACT_ID, *columns]))
    return clean_states.select(*keep).distinct()


def resolve_first_countries(
    facts: DataFrame, per_country: DataFrame, order: Sequence[str] = FIRST_ROW_ORDER
) -> DataFrame:
    """Each aircraft's first-row country from its per-country earliest times.

    ``per_country`` has one row per (icao24, origin_country) with ``_t``, the
    earliest time (``order[0]``) of that country's rows.  The country with
    the least ``_t`` wins; when several share it, the rows at that time
    decide by the rest of ``order``.  Windows here run per aircraft over its
    few reported countries.
    """
    time_col = order[0]
    per_aircraft = Window.partitionBy("icao24")
    earliest = (
        per_country.withColumn("_t0", F.min("_t").over(per_aircraft))
        .where(F.col("_t") == F.col("_t0"))
        .withColumn("_n", F.count(F.lit(1)).over(per_aircraft))
    )
    single = earliest.where(F.col("_n") == 1).select("icao24", "origin_country")
    tied = earliest.where(F.col("_n") > 1).select(
        "icao24", "origin_country", F.col("_t0").alias(time_col)
    )
    tied, ties = counted_side(tied)
    if not ties:
        return single
    # A first row without a country counts too, so countries are compared null-safely.
    rows, ties_at = facts.select("icao24", "origin_country", *order).alias("f"), tied.alias("t")
    same = (
        (F.col("f.icao24") == F.col("t.icao24"))
        & F.col("f.origin_country").eqNullSafe(F.col("t.origin_country"))
        & (F.col(f"f.{time_col}") == F.col(f"t.{time_col}"))
    )
    tie_rows = rows.join(ties_at, same).select("f.*")
    broken = tie_rows.groupBy("icao24").agg(
        F.min_by("origin_country", F.struct(*order)).alias("origin_country")
    )
    return single.unionByName(broken)


def aircraft_rollup(facts: DataFrame, measures: Mapping[str, Column] | None = None) -> DataFrame:
    """Per icao24: its first-row country plus the given measures.

    Each measure must be a count or sum aggregate: it is computed per
    (aircraft, reported country) and summed over the aircraft's countries.
    """
    return with_aircraft_country(facts, [], measures or {})


def with_aircraft_country(
    facts: DataFrame,
    keys: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Roll facts up per ``(icao24, *keys)`` and attach the aircraft's first country.

    ``measures`` maps output names to count or sum aggregates.  All passes
    over the facts are hash aggregations; the country resolution and the
    final join work on rollups with one row per aircraft and key.  Only
    aircraft whose first snapshot carries two countries send a second, much
    smaller pass over the facts.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    # The rollup is written once: the country resolution, the tie check and
    # the measures all read it, and it is small next to the facts.
    rolled = materialize(
        facts.groupBy("icao24", "origin_country", *key_cols).agg(
            F.min("snapshot_ts").alias("_t"), *[agg.alias(name) for name, agg in measures.items()]
        )
    )
    key_names = [c for c in rolled.columns if c not in ("icao24", "origin_country", "_t", *measures)]
    per_country = rolled.groupBy("icao24", "origin_country").agg(F.min("_t").alias("_t"))
    countries = resolve_first_countries(facts, per_country)
    if not key_names and not measures:
        return countries
    summed = rolled.groupBy("icao24", *key_names).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return summed.join(countries, "icao24")
