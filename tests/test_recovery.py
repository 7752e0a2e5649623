"""Stores and loads with awkward values, failed first writes and rows without an address."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.functions.identifiers import icao24_to_mark, mark_to_icao24


def sample(spark, sf, rows=40):
    return spark.read.parquet(f"{sf}/clean_states.parquet").orderBy("source_file", "line_number").limit(rows)


def test_addresses_outside_the_form_have_no_mark(spark):
    rows = [("c" * 20,), ("",), (None,), ("xyz123",), ("c00001\n",), ("C00001",)]
    got = spark.createDataFrame(rows, "a string").select(icao24_to_mark(F.col("a"))).collect()
    assert [r[0] for r in got] == [None] * 5 + ["FAAA"]


def test_every_mark_round_trips(spark):
    address = F.format_string("%06x", F.col("id") + 0xC00001)
    marks = spark.range(35_152).select(address.alias("a"), icao24_to_mark(address).alias("m"))
    assert marks.where(mark_to_icao24(F.col("m")) == F.col("a")).count() == 35_152
