"""Civil registry: cleaning, keying by transponder address, and matching.

The keyed registry holds at most one row per address of the Canadian block,
so it never exceeds 35,152 rows whatever the size of the registry file.
That bound is what makes it safe to broadcast into joins with observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.identifiers import (
    icao24_to_mark,
    mark_to_icao24,
    normalized_mark,
)
from fleetscope.functions.measures import airborne, percent
from fleetscope.functions.text import strip_to_null
from fleetscope.operators.facts import aircraft_rollup

KEPT_FIELDS = ["mark", "manufacturer", "model", "category"]


def registry_clean(extract: DataFrame) -> DataFrame:
    """Strip the four kept fields; empty values become null.  No row removed."""
    return extract.select(
        "line_no", *[strip_to_null(F.col(c)).alias(c) for c in KEPT_FIELDS]
    )


def with_address(cleaned: DataFrame) -> DataFrame:
    """Add ``icao24``: the address of the row's mark, null when it has none."""
    return cleaned.withColumn("icao24", mark_to_icao24(F.col("mark")))


def first_lines(addressed: DataFrame) -> DataFrame:
    """Per address, the least line number (a hash aggregation).

    The result has at most one row per Canadian block address (35,152), a
    bound that makes it safe to broadcast.
    """
    return (
        addressed.where(F.col("icao24").isNotNull())
        .groupBy("icao24")
        .agg(F.min("line_no").alias("line_no"))
    )


def registry_keying(cleaned: DataFrame) -> DataFrame:
    """One row per address: the keyable row with the least line number."""
    addressed = with_address(cleaned).where(F.col("icao24").isNotNull())
    winners = F.broadcast(first_lines(addressed))
    return addressed.join(winners, ["icao24", "line_no"]).select(
        "icao24", "line_no", *KEPT_FIELDS
    )


def registry_rejects(cleaned: DataFrame) -> DataFrame:
    """Lines the keying drops, with the reason: no_address or duplicate_address."""
    addressed = with_address(cleaned)
    winners = first_lines(addressed).withColumnRenamed("line_no", "_keep")
    no_address = addressed.where(F.col("icao24").isNull()).select(
        "line_no", "mark", "icao24", F.lit("no_address").alias("reason")
    )
    duplicates = (
        addressed.where(F.col("icao24").isNotNull())
        .join(F.broadcast(winners), "icao24")
        .where(F.col("line_no") != F.col("_keep"))
        .select("line_no", "mark", "icao24", F.lit("duplicate_address").alias("reason"))
    )
    return no_address.unionByName(duplicates)


def registry_table(keyed: DataFrame) -> DataFrame:
    """The registry table's columns."""
    return keyed.select("icao24", "mark", "manufacturer", "model", "category")


REGISTRY_SCHEMA = "icao24 string, mark string, manufacturer string, model string, category string"


def registry_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Addresses that only one of two registry tables has, or with another manufacturer or model.

    Missing values equal each other.  Swapping the tables swaps ``new`` with ``removed``
    and the old with the new values.
    """
    sides = [
        t.select("icao24", F.struct("manufacturer", "model").alias(name)) for t, name in ((earlier, "old"), (later, "new"))
    ]
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides[0].join(sides[1], "icao24", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "icao24", change.alias("change"), F.col("old.manufacturer").alias("old_manufacturer"), F.col("old.model").alias("old_model"),
        F.col("new.manufacturer").alias("new_manufacturer"), F.col("new.model").alias("new_model"),
    )


def fleet_mark_resolution(clean_states: DataFrame) -> DataFrame:
    """Each distinct observed address with its Canadian mark (or null)."""
    return (
        clean_states.select("icao24")
        .distinct()
        .select("icao24", icao24_to_mark(F.col("icao24")).alias("mark"))
    )


def identifier_pair_audit(pairs: DataFrame) -> DataFrame:
    """Check (address, mark) pairs both ways; status OK or ECART."""
    decoded = icao24_to_mark(F.col("icao24"))
    encoded = mark_to_icao24(F.col("mark"))
    ok = (
        decoded.isNotNull()
        & (decoded == normalized_mark(F.col("mark")))
        & encoded.isNotNull()
        & (encoded == F.lower(F.col("icao24")))
    )
    return pairs.select(
        "icao24",
        "mark",
        decoded.alias("decoded_mark"),
        encoded.alias("encoded_icao24"),
        F.when(ok, F.lit("OK")).otherwise(F.lit("ECART")).alias("status"),
    )


def registry_match(clean_states: DataFrame, keyed: DataFrame) -> DataFrame:
    """Observed addresses found in the registry, with mark, maker and model."""
    observed = clean_states.select("icao24").distinct()
    return observed.join(
        F.broadcast(keyed.select("icao24", "mark", "manufacturer", "model")), "icao24"
    )


def registry_coverage(clean_states: DataFrame, keyed: DataFrame) -> DataFrame:
    """One row: registry size, observed aircraft matched, Canadian aircraft.

    The two sides are summed through a union of per-row indicator values,
    which gives the single row without joining two aggregates.
    """
    aircraft = aircraft_rollup(clean_states).join(
        F.broadcast(keyed.select("icao24", F.lit(1).alias("_in"))), "icao24", "left"
    )
    registry_side = keyed.select(
        F.lit(1).alias("r"), F.lit(0).alias("m"), F.lit(0).alias("c")
    )
    aircraft_side = aircraft.select(
        F.lit(0).alias("r"),
        F.coalesce("_in", F.lit(0)).alias("m"),
        (F.col("origin_country") == "Canada").cast("int").alias("c"),
    )
    return registry_side.unionByName(aircraft_side).agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("registry_rows"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("canadian"),
    )


def unmatched_canadian_aircraft(facts: DataFrame, keyed: DataFrame) -> DataFrame:
    """Canadian aircraft missing from the registry, and whether in the block."""
    aircraft = aircraft_rollup(facts, {"observations": F.count(F.lit(1))})
    return (
        aircraft.where(F.col("origin_country") == "Canada")
        .join(F.broadcast(keyed.select("icao24")), "icao24", "left_anti")
        .select(
            "icao24",
            icao24_to_mark(F.col("icao24")).isNotNull().alias("in_block"),
            "observations",
        )
    )


def enrich_with_registry(aircraft: DataFrame, keyed: DataFrame) -> DataFrame:
    """Left-join mark, manufacturer and model from the keyed registry."""
    return aircraft.join(
        F.broadcast(keyed.select("icao24", "mark", "manufacturer", "model")),
        "icao24",
        "left",
    )


def utilization_by_model(facts: DataFrame, keyed: DataFrame) -> DataFrame:
    """Airborne share per registered (manufacturer, model); unmatched form one group."""
    per_aircraft = aircraft_rollup(facts, {"n": F.count(F.lit(1)), "up": airborne()})
    return (
        per_aircraft.join(
            F.broadcast(keyed.select("icao24", "manufacturer", "model")), "icao24", "left"
        )
        .groupBy("manufacturer", "model")
        .agg(
            F.sum("n").alias("observations"),
            F.count(F.lit(1)).alias("aircraft"),
            F.sum("up").alias("airborne"),
        )
        .select(
            "manufacturer",
            "model",
            "observations",
            "aircraft",
            "airborne",
            percent("airborne", "observations").alias("utilization_pct"),
        )
    )
