"""Warehouse tables stored as Parquet folders.

Tables are created by their first write; appends add files and never
rewrite earlier ones; a replace overwrites the whole table.  JDBC targets
can be used instead by writing the same DataFrames with ``format("jdbc")``
and credentials supplied by the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_none(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None
) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty DataFrame of ``schema``.

    The schema is declared to the reader, so a folder that a failed first write left
    without files reads as an empty table.
    """
    table = read_or_none(spark, path, schema=schema)
    if table is None:
        return spark.createDataFrame([], schema)
    return table


def append_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows (creating the table on first write) and read it back."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


VERSIONS_SCHEMA = "version bigint, folder string"


def publish_version(df: DataFrame, path: str, version: int | None = None) -> int:
    """Make ``df`` the content of the versioned table at ``path``; return its version.

    The rows go to a folder of their own, and a line in the table's list of versions then
    switches readers to it.  A failed write leaves the earlier version as it is.  Old
    versions are kept.
    """
    spark = df.sparkSession
    if version is None:
        version = (read_or_empty(spark, f"{path}/versions", VERSIONS_SCHEMA).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{folder}")
    append_table(spark.createDataFrame([(version, folder)], VERSIONS_SCHEMA), f"{path}/versions")
    return version


def read_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest version of a versioned table (``before`` a given one), or no rows."""
    versions = read_or_empty(spark, f"{path}/versions", VERSIONS_SCHEMA)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.orderBy(F.desc("version"), "folder").first()
    return spark.createDataFrame([], schema) if newest is None else read_or_empty(spark, f"{path}/{newest['folder']}", schema)
