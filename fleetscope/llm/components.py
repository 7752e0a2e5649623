"""Connected components of a graph that lies in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is its smallest id.

    Alternates two steps until every component is a star: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Neighbourhoods are only
    reduced to their minimum, never gathered.  Every round is written to the shared folder;
    the first one reads ``links`` several times, so these should be a written table too.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least).distinct())
        if _all_stars(edges):
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour and no larger one, or only larger ones."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller + larger > 1 and smaller > 0").count() == 0
