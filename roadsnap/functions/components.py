"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsnap.functions.joins import join_groups
from roadsnap.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each `u` of the (u, v) links, the smallest of u and its partners,
    and how many links it has."""
    stars = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("links"))
    return materialize(stars.withColumn("m", F.least("u", "m")), "stars")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    `links` has two columns of whole numbers; their direction plays no part,
    and links of a node to itself or with a null end are ignored. Returns
    node and root, one row per node that has a link. Each round hangs larger
    neighbours, then smaller ones, under the smallest neighbour, so the
    number of rounds grows with the logarithm of the longest chain. A node's
    neighbours are never gathered: both steps are a minimum and a join, which
    leaves the links of a hub where they are.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    now, before = materialize(now, "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select("v", "v").distinct()
            )
        before = mark
        both = now.union(now.select("v", "u"))
        large = join_groups(both, _to_smallest(both), "u", "links").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.filter("u != v").distinct(), "links")
        least = _to_smallest(large)
        small = join_groups(large, least, "u", "links").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(small.union(least.select("u", "m")).filter("u != v").distinct(), "links")
