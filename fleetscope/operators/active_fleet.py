"""Active fleet by country from small stored daily summaries.

The distinct aircraft of a period cannot be added up from daily counts, since one seen on
several days would count each time.  A HyperLogLog sketch per UTC day and country can be
merged instead: it takes a few bytes to 16 KB whatever the number of observations, and
repeated rows leave it as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.measures import utc_date
from fleetscope.session import materialize
from fleetscope.sources.day_tables import read_days, replace_days

SUMMARY_SCHEMA = "origin_country string, sketch binary"
SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 %


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One sketch of the addresses seen per UTC day and reported country."""
    # Reduced to one row for each aircraft and day first, within the tasks that read them.
    seen = rows.select(utc_date("snapshot_ts").alias("day"), "origin_country", "icao24").distinct()
    # Sketches skip empty texts, so they are given hashes.
    return seen.groupBy("day", "origin_country").agg(F.hll_sketch_agg(F.xxhash64("icao24"), SKETCH_BITS).alias("sketch"))


def merge_summaries(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Add a batch of rows to the stored summaries of their days, however late they come."""
    new = materialize(daily_summaries(rows))
    stored = read_days(spark, path, SUMMARY_SCHEMA, new.select("day").distinct())
    both = stored.unionByName(new).groupBy("day", "origin_country").agg(F.hll_union_agg("sketch").alias("sketch"))
    replace_days(materialize(both), path)


def active_fleet(spark: SparkSession, path: str, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct aircraft per country and day, in periods of days that end with it.

    Days on which a country has no row count too, as long as the longest period still
    holds one and the table goes on.  Only stored summaries are read.
    """
    stored = read_days(spark, path, SUMMARY_SCHEMA)
    last = F.lit(stored.agg(F.max("day")).first()[0]).cast("date")
    ends = F.least(F.date_add("day", max(periods) - 1), last)
    calendar = stored.select("origin_country", F.explode(F.sequence("day", ends)).alias("day")).distinct()
    days = (
        stored.unionByName(calendar.withColumn("sketch", F.lit(None).cast("binary")))
        .groupBy("origin_country", "day").agg(F.any_value("sketch", True).alias("sketch"))
    )
    by_day = Window.partitionBy("origin_country").orderBy(F.unix_date("day"))
    return days.select(
        "day", "origin_country",
        *(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(by_day.rangeBetween(1 - n, 0))), F.lit(0)).alias(f"aircraft_{n}d") for n in periods),
    )
