"""Profiling of trajectory points, road nodes and matches.

All of these are grouped aggregations with map-side partial aggregation;
none gathers a group's rows into a list except where the output itself is a
list (a node sequence per line, ids sharing a position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsnap.config import Bounds
from roadsnap.operators.cells import inside


def dataset_extent(points: DataFrame) -> DataFrame:
    """Bounding box of all point rows; nulls on empty input."""
    return points.agg(
        F.min("x").alias("min_x"), F.min("y").alias("min_y"),
        F.max("x").alias("max_x"), F.max("y").alias("max_y"),
    )


def dataset_profile(points: DataFrame) -> DataFrame:
    """Extent, point and trajectory counts, longest line, time range."""
    per_line = points.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
    longest = per_line.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_points"))
    overall = points.agg(
        F.min("x").alias("min_x"), F.min("y").alias("min_y"),
        F.max("x").alias("max_x"), F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("traj_id").alias("trajectories"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"),
    )
    return overall.crossJoin(longest).select(
        "min_x", "min_y", "max_x", "max_y", "points", "trajectories", "max_points",
        "min_time", "max_time",
    )


def trajectory_mbr(points: DataFrame) -> DataFrame:
    """Bounding rectangle, point rows and lines of each (batch, traj_id)."""
    return points.groupBy("batch", "traj_id").agg(
        F.min("x").alias("min_x"), F.min("y").alias("min_y"),
        F.max("x").alias("max_x"), F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("line_id").alias("lines"),
    )


def batch_extent(points: DataFrame, area: Bounds) -> DataFrame:
    """Per batch: bounding box, time range, rows and rows outside the area."""
    return points.groupBy("batch").agg(
        F.min("x").alias("min_x"), F.min("y").alias("min_y"),
        F.max("x").alias("max_x"), F.max("y").alias("max_y"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(~inside(area), 1)).alias("outside"),
    )


def point_id_collisions(points: DataFrame) -> DataFrame:
    """(batch, point_id) carried by several point rows."""
    return (
        points.groupBy("batch", "point_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("line_id").alias("lines"),
            F.count_distinct("x", "y", "time").alias("positions"),
        )
        .where(F.col("copies") > 1)
    )


def node_duplicates(nodes: DataFrame) -> DataFrame:
    """Positions shared by two or more nodes, with their ids ascending."""
    return (
        nodes.groupBy("lon", "lat")
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.min("node_id").alias("first_node"),
            F.sort_array(F.collect_list("node_id")).alias("node_ids"),
        )
        .where(F.col("nodes") > 1)
    )


def line_report(parsed: DataFrame, points: DataFrame) -> DataFrame:
    """Per batch: lines, valid and rejected lines, points, trajectories,
    repeated lines and colliding point ids."""
    valid = F.col("reason").isNull()
    per_batch = parsed.groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(~valid, 1)).alias("rejected_lines"),
        F.coalesce(F.sum(F.when(valid, F.size("pts"))), F.lit(0)).cast("long").alias("points"),
        F.count_distinct(F.when(valid, F.col("traj_id"))).alias("trajectories"),
        F.count_distinct(F.when(valid, F.col("value"))).alias("_distinct_values"),
    )
    colliding = (
        points.groupBy("batch", "point_id").agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .groupBy("batch").agg(F.count(F.lit(1)).alias("colliding_ids"))
    )
    return per_batch.join(colliding, "batch", "left").select(
        "batch", "lines", "valid_lines", "rejected_lines", "points", "trajectories",
        (F.col("valid_lines") - F.col("_distinct_values")).alias("repeated_lines"),
        F.coalesce("colliding_ids", F.lit(0)).cast("long").alias("colliding_ids"),
    )


def long_lines(lines: DataFrame, min_chars: int = 1000, limit: int = 1006) -> DataFrame:
    """First `limit` raw lines (by line_id) longer than `min_chars` code points.

    The limit is the operator's feature; it runs as a distributed top-k
    (each task keeps its first `limit`, then one small merge).
    """
    n = F.length("value")
    return (
        lines.where(n > min_chars)
        .select("line_id", "batch", "value", n.cast("int").alias("chars"))
        .orderBy("line_id")
        .limit(limit)
    )


def matched_node_sequence(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Per valid line: matched points and the node sequence without
    consecutive repeats, in seq order.

    The repeat test compares each point with the previous matched point of
    its line (a window over the line's own points); the sequence is then
    assembled from (seq, node) pairs sorted inside the line's array.
    """
    lines = points.select("line_id", "batch", "traj_id").dropDuplicates(["line_id"])
    hit = points.join(matches.select("batch", "point_id", "node_id"), ["batch", "point_id"])
    w = Window.partitionBy("line_id").orderBy("seq")
    hit = hit.withColumn("_prev", F.lag("node_id").over(w))
    agg = hit.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("_prev").isNull() | (F.col("_prev") != F.col("node_id")),
                    F.struct("seq", "node_id"),
                )
            )
        ).alias("_pairs"),
    )
    return lines.join(agg, "line_id", "left").select(
        "line_id", "batch", "traj_id",
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.transform("_pairs", lambda p: p["node_id"]),
                   F.array().cast("array<bigint>")).alias("nodes"),
    )
