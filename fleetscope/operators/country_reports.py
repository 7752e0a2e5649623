"""Fleet reports for every country from a stored warehouse, in one pass over its facts.

The facts are first summed per aircraft, callsign prefix and altitude band.  Only these sums
meet the aircraft dimension and are ranked, so neither a busy address nor a large country
brings its facts to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.measures import airborne, percent
from fleetscope.functions.text import prefix3
from fleetscope.operators.joins import checked_broadcast
from fleetscope.operators.reports import name_carriers
from fleetscope.schemas import ALTITUDE_BANDS
from fleetscope.session import materialize

TOP = 10


def country_fleet_reports(
    facts: DataFrame,
    aircraft: DataFrame,
    carriers: DataFrame,
    countries: Sequence[str] | None = None,
    bands: Sequence[tuple] = ALTITUDE_BANDS,
) -> DataFrame:
    """Fleet total, top aircraft, top carriers and altitude bands of each country.

    ``facts`` and ``aircraft`` are a warehouse's tables; ``countries`` limits the reports to
    some; ``bands`` are (position, label, above, up to) in metres.
    """
    band = F.lit(None).cast("int")
    for order, _, low, high in bands:
        inside = (F.col("altitude") > low) & (F.col("altitude") <= high) & (F.col("on_ground") == F.lit(False))
        band = F.when(inside, order).otherwise(band)
    sums = facts.groupBy("aircraft_key", prefix3("callsign").alias("prefix"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), airborne().alias("up")
    )
    wanted = aircraft if countries is None else aircraft.where(F.col("origin_country").isin(list(countries)))
    rows = materialize(sums.join(checked_broadcast(wanted.select("aircraft_key", "icao24", "origin_country")), "aircraft_key"))

    def report(name: str, label, source: DataFrame) -> DataFrame:
        return source.groupBy("origin_country", label.alias("label")).agg(
            F.sum("n").alias("n"), F.sum("up").alias("up"), F.count_distinct("icao24").alias("aircraft")
        ).withColumn("report", F.lit(name))

    most = Window.partitionBy("origin_country", "report").orderBy(F.desc("n"), "label")
    ranked = report("aircraft", F.col("icao24"), rows).unionByName(report("carriers", F.col("prefix"), rows.where("prefix is not null")))
    top = ranked.withColumn("position", F.row_number().over(most)).where(F.col("position") <= TOP)
    named = name_carriers(top.withColumnRenamed("label", "prefix"), carriers).withColumn(
        "label", F.when(F.col("report") == "carriers", F.col("carrier")).otherwise(F.col("prefix"))
    )
    fleet = report("fleet", F.col("origin_country"), rows).withColumn("position", F.lit(1))
    # Every country has every band, so empty ones are rows of their own.
    every = F.explode(F.array(*(F.struct(F.lit(b[0]).alias("position"), F.lit(b[1]).alias("label")) for b in bands)))
    counted = report("altitudes", F.col("band"), rows.where("band is not null")).drop("report").withColumnRenamed("label", "position")
    altitudes = fleet.select("origin_country", every.alias("b")).select("origin_country", "b.*").join(counted, ["origin_country", "position"], "left")
    columns = ["origin_country", "report", "position", "label", "n", "up", "aircraft"]
    parts = [fleet, named, altitudes.withColumn("report", F.lit("altitudes"))]
    whole = parts[0].select(columns).unionByName(parts[1].select(columns)).unionByName(parts[2].select(columns))
    n = F.coalesce("n", F.lit(0))
    return whole.select(
        "origin_country", "report", F.col("position").cast("int"), "label", n.alias("observations"),
        F.coalesce("aircraft", F.lit(0)).alias("aircraft"), percent(F.coalesce("up", F.lit(0)), n).alias("utilization_pct"),
    )
