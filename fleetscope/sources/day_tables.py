"""Parquet tables of which single UTC days can be written anew.

Each write puts its days into a folder of its own; a small table of days then points
readers to the newest folder of each day.  A failed write leaves the earlier rows.
Rows carry their day in the column ``day``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.warehouse import append_table, read_or_empty

DAYS_SCHEMA = "day date, version bigint, folder string"


def replace_days(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the days they belong to; other days stay.

    ``rows`` is read twice, so pass a table that is written already.
    """
    spark = rows.sparkSession
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    rows.sortWithinPartitions("day").write.partitionBy("day").parquet(f"{path}/{folder}")
    version = (read_or_empty(spark, f"{path}/days", DAYS_SCHEMA).agg(F.max("version")).first()[0] or 0) + 1
    days = rows.select("day").distinct()
    append_table(days.select("day", F.lit(version).cast("bigint").alias("version"), F.lit(folder).alias("folder")), f"{path}/days")


def read_days(spark: SparkSession, path: str, schema: str, only: DataFrame | None = None) -> DataFrame:
    """The current rows of the table, of the days in ``only`` or of all; ``schema`` leaves out ``day``."""
    days = read_or_empty(spark, f"{path}/days", DAYS_SCHEMA)
    if only is not None:
        days = days.join(only, "day", "left_semi")
    newest = days.groupBy("day").agg(F.max(F.struct("version", "folder")).alias("v"))
    found = spark.createDataFrame([], f"{schema}, day date")
    folders: dict[str, list] = {}
    for row in newest.select("day", "v.folder").collect():  # one for each day
        folders.setdefault(row["folder"], []).append(row["day"])
    for folder, held in folders.items():
        part = spark.read.schema(f"{schema}, day date").parquet(f"{path}/{folder}")
        found = found.unionByName(part.where(F.col("day").isin(held)))
    return found
