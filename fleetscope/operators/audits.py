"""Integrity rules of the star schema, counted instead of enforced.

Parquet tables enforce no keys, so the warehouse's primary-key, unique,
not-null, foreign-key and length rules are audited as violation counts.
Each table is scanned once: all of its rules are aggregates of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.schemas import DIM_AIRCRAFT_LIMITS, FACT_LIMITS, REGISTRY_LIMITS


def _duplicated_rows(table: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that occur more than once, with their row count ``n``."""
    return table.groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def _rules_row(table_name: str, values: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row DataFrame of counts into (table, column, rule, violations) rows."""
    args = ", ".join(f"'{table_name}', '{c}', '{r}', CAST({alias} AS BIGINT)" for c, r, alias in rules)
    return values.selectExpr(
        f"stack({len(rules)}, {args}) AS (table_name, column_name, rule, violations)"
    )


def _too_long(col: str, limit: int) -> Column:
    return F.count_if(F.length(col) > limit)


def _unique_violations(table: DataFrame, col: str, alias: str) -> DataFrame:
    return _duplicated_rows(table, col).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias(alias)
    )


def star_integrity_audit(dim: DataFrame, facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Fourteen rules with their violation counts, zero included."""
    dim_counts = dim.agg(
        F.count_if(F.col("icao24").isNull()).alias("icao24_null"),
        _too_long("icao24", DIM_AIRCRAFT_LIMITS["icao24"]).alias("icao24_len"),
        _too_long("origin_country", DIM_AIRCRAFT_LIMITS["origin_country"]).alias("country_len"),
    )
    dim_key_dups = _unique_violations(dim, "aircraft_key", "v")
    dim_icao_dups = _unique_violations(dim.where(F.col("icao24").isNotNull()), "icao24", "v")

    # Facts are rolled up per aircraft key before meeting the dimension keys.
    per_key = facts.groupBy("aircraft_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("snapshot_ts").isNull()).alias("ts_null"),
        _too_long("callsign", FACT_LIMITS["callsign"]).alias("callsign_len"),
    )
    known = dim.select("aircraft_key", F.lit(True).alias("_known")).dropDuplicates(["aircraft_key"])
    fact_counts = per_key.join(known, "aircraft_key", "left").agg(
        F.coalesce(F.sum(F.when(F.col("aircraft_key").isNull(), F.col("n"))), F.lit(0)).alias("key_null"),
        F.coalesce(
            F.sum(F.when(F.col("aircraft_key").isNotNull() & F.col("_known").isNull(), F.col("n"))),
            F.lit(0),
        ).alias("key_fk"),
        F.coalesce(F.sum("ts_null"), F.lit(0)).alias("ts_null"),
        F.coalesce(F.sum("callsign_len"), F.lit(0)).alias("callsign_len"),
    )

    reg_counts = registry.agg(
        *[
            _too_long(c, n).alias(f"{c}_len")
            for c, n in REGISTRY_LIMITS.items()
        ]
    )
    reg_dups = _unique_violations(registry.where(F.col("icao24").isNotNull()), "icao24", "v")

    parts = [
        _rules_row("dim_aircraft", dim_key_dups, [("aircraft_key", "unique", "v")]),
        _rules_row("dim_aircraft", dim_counts, [("icao24", "not_null", "icao24_null")]),
        _rules_row("dim_aircraft", dim_icao_dups, [("icao24", "unique", "v")]),
        _rules_row(
            "dim_aircraft",
            dim_counts,
            [("icao24", "max_len_10", "icao24_len"), ("origin_country", "max_len_100", "country_len")],
        ),
        _rules_row(
            "fact_observation",
            fact_counts,
            [
                ("aircraft_key", "not_null", "key_null"),
                ("aircraft_key", "foreign_key", "key_fk"),
                ("snapshot_ts", "not_null", "ts_null"),
                ("callsign", "max_len_20", "callsign_len"),
            ],
        ),
        _rules_row("dim_registry", reg_dups, [("icao24", "unique", "v")]),
        _rules_row(
            "dim_registry",
            reg_counts,
            [
                ("mark", "max_len_10", "mark_len"),
                ("manufacturer", "max_len_60", "manufacturer_len"),
                ("model", "max_len_80", "model_len"),
                ("category", "max_len_60", "category_len"),
            ],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
