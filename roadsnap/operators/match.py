"""Point-to-node and point-to-edge matching.

Partitioned matching: a point and a node (or segment) are candidates when
some widened cell of the model contains both (for a segment: its bounding
box touches the cell). Every point copy (point row x containing cell) looks
for the nearest candidate of its cell with the exact ring search of
`roadsnap.operators.nearest`, and the copies of a point id are reduced to
the closest pair with a partial (map-side) min aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsnap.config import MatchConfig
from roadsnap.session import materialize
from roadsnap.operators.assign import assign_points, assign_rects, containing_cells
from roadsnap.operators.nearest import (
    EUCLIDEAN,
    Metric,
    nearest,
    node_targets,
    segment_targets,
)


def closest(df: DataFrame, group_key: list[str], order: list[str],
            payload: list[str] | None = None) -> DataFrame:
    """Closest row per group: least distance, ties by `order` ascending.

    A min over a struct is deterministic and aggregates partially before
    the shuffle, unlike a window with row_number.
    """
    payload = [p for p in (payload or []) if p not in order]
    best = F.min(F.struct("distance", *order, *payload)).alias("_b")
    return df.groupBy(*group_key).agg(best).select(
        *group_key,
        *[F.col(f"_b.{c}").alias(c) for c in [*order, *payload]],
        F.col("_b.distance").alias("distance"),
    )


def free_nearest_nodes(points: DataFrame, nodes: DataFrame, keep: list[str],
                       metric: Metric = EUCLIDEAN) -> DataFrame:
    """Nearest of all nodes for every point row, with the node's position:
    keep, x, y, distance, node_id, lon, lat. It does not depend on the cells,
    so one result serves every cell model, parameter setting and the
    exhaustive benchmark (`closest` over it)."""
    return nearest(points.select(*keep, "x", "y"),
                   node_targets(nodes, metric, with_position=True), metric=metric)


def _restricted(points: DataFrame, cells: DataFrame, keep: list[str], shared,
                extent: Callable[[DataFrame], DataFrame], targets, metric: Metric,
                order: list[str], payload: list[str],
                free: DataFrame | None = None, settled=None) -> DataFrame:
    """Nearest candidate per point row under the partitioned rule.

    First the unrestricted nearest target of every point row (exact ring
    search). When some widened cell holding the point also holds that
    target (`shared`), it is the best candidate of the row: nothing nearer
    exists at all. That is the case for nearly every row; `settled` may be a
    condition that tells so without looking up cells. Only the remaining rows
    are copied to each of their widened cells and searched among the targets of
    that cell. `extent` gives, for those cells alone, the bounding box of their
    targets per pid: copies in cells without targets drop out there.
    """
    if free is None:
        # Points outside the model are the farthest from any target, and the
        # costliest to search for.
        box = cells.agg(F.min("x0"), F.min("y0"), F.max("x1"), F.max("y1")).first()
        within = F.col("x").between(box[0], box[2]) & F.col("y").between(box[1], box[3])
        free = nearest(points.select(*keep, "x", "y").where(within), targets(True), metric=metric)
        free = materialize(free, "free-nearest")
    out_cols = [*keep, "distance", *order, *payload]
    at_once = free.limit(0) if settled is None else free.where(settled)
    open_rows = free if settled is None else free.where(~settled)
    held = containing_cells(open_rows, cells).withColumn("_ok", F.exists("_cells", shared))
    held = materialize(held, "held")
    done = held.where("_ok").select(*out_cols).unionByName(at_once.select(*out_cols))
    left = held.where(~F.col("_ok"))
    if left.isEmpty():
        return done
    used = left.select(F.explode("_cells.pid").alias("pid")).distinct()
    used = materialize(cells.join(used, "pid", "left_semi"), "cells-left")
    rest = (
        left
        .select(*keep, "x", "y", F.explode("_cells").alias("_c"))
        .select(*keep, "x", "y", "_c.*")
        .join(extent(used), "pid")
    )
    found = nearest(rest, targets(False), rect=("x0", "y0", "x1", "y1"),
                    region=("_rx0", "_ry0", "_rx1", "_ry1"), metric=metric)
    return done.unionByName(found.select(*out_cols))


def _surely_shared(tiled: MatchConfig | None, packed: float | None, tx: Column, ty: Column) -> Column | None:
    """Whether the point and the position (tx, ty) surely lie in one widened
    cell. Where cells cover the bounds, that is so when a spot inside these is
    within ext of both; where they cover the points, when both are within ext."""
    if packed is not None:
        near = packed * (1 - 1e-6)
        return (F.abs(tx - F.col("x")) <= near) & (F.abs(ty - F.col("y")) <= near)
    if tiled is None:
        return None
    b, near = tiled.bounds, tiled.ext * (1 - 1e-6)

    def meet(v: Column, t: Column, low: float, high: float) -> Column:
        return F.greatest(v - near, t - near, F.lit(low)) <= F.least(v + near, t + near, F.lit(high))

    return meet(F.col("x"), tx, b.min_x, b.max_x) & meet(F.col("y"), ty, b.min_y, b.max_y)


def match_nodes(points: DataFrame, nodes: DataFrame, cells: DataFrame,
                group_key: tuple[str, ...] = ("batch", "point_id"),
                metric: Metric = EUCLIDEAN, keep: list[str] | None = None,
                free: DataFrame | None = None, tiled: MatchConfig | None = None,
                packed: float | None = None) -> DataFrame:
    """Nearest node per `group_key` among nodes sharing a widened cell.

    Columns: group_key, node_id, distance. Groups without any candidate
    (outside every cell, or only in cells without nodes) are absent.
    `free` may give `free_nearest_nodes` of the same points, nodes, keep
    and metric, computed once for several calls. `tiled` says that the cells,
    before they were widened by its ext, cover its bounds without gaps;
    `packed` that each point was in some cell before they were widened by it.
    """
    keep = keep or list(dict.fromkeys([*group_key]))

    # Bounding box of the nodes of a widened cell: the candidate region
    # of its point copies; copies in cells without nodes drop out here.
    def extent(used: DataFrame) -> DataFrame:
        return (
            assign_points(nodes.select("node_id", "lon", "lat"), used, x="lon", y="lat")
            .groupBy("pid")
            .agg(F.min("lon").alias("_rx0"), F.min("lat").alias("_ry0"),
                 F.max("lon").alias("_rx1"), F.max("lat").alias("_ry1"))
        )

    def shared(c):
        return ((F.col("lon") >= c["x0"]) & (F.col("lon") <= c["x1"])
                & (F.col("lat") >= c["y0"]) & (F.col("lat") <= c["y1"]))

    found = _restricted(points, cells, keep, shared, extent,
                        lambda pos: node_targets(nodes, metric, with_position=pos),
                        metric, ["node_id"], [], free,
                        _surely_shared(tiled, packed, F.col("lon"), F.col("lat")))
    return closest(found, list(group_key), ["node_id"])


def match_edges(points: DataFrame, edges: DataFrame, cells: DataFrame,
                group_key: tuple[str, ...] = ("batch", "point_id"),
                tiled: MatchConfig | None = None) -> DataFrame:
    """Nearest segment per `group_key` among segments sharing a widened cell.

    Columns: group_key, edge_id, node_id (src when the foot point is in the
    first half of the segment, else dst), px, py (foot point), distance.
    """
    seg = edges.select(
        F.least("ax", "bx").alias("_sx0"), F.least("ay", "by_").alias("_sy0"),
        F.greatest("ax", "bx").alias("_sx1"), F.greatest("ay", "by_").alias("_sy1"))

    def extent(used: DataFrame) -> DataFrame:
        return (
            assign_rects(seg, used, F.col("_sx0"), F.col("_sy0"), F.col("_sx1"), F.col("_sy1"))
            .groupBy("pid")
            .agg(F.min("_sx0").alias("_rx0"), F.min("_sy0").alias("_ry0"),
                 F.max("_sx1").alias("_rx1"), F.max("_sy1").alias("_ry1"))
        )

    def shared(c):
        return ((F.col("_sx0") <= c["x1"]) & (F.col("_sx1") >= c["x0"])
                & (F.col("_sy0") <= c["y1"]) & (F.col("_sy1") >= c["y0"]))

    keep = list(group_key)
    found = _restricted(points, cells, keep, shared, extent,
                        lambda box: segment_targets(edges, with_box=box), EUCLIDEAN,
                        ["way_id", "seq"], ["edge_id", "node_id", "px", "py"],
                        settled=_surely_shared(tiled, None, F.col("px"), F.col("py")))
    out = closest(found, keep, ["way_id", "seq"], ["edge_id", "node_id", "px", "py"])
    return out.select(*group_key, "edge_id", "node_id", "px", "py", "distance")


def match_exhaustive(points: DataFrame, nodes: DataFrame,
                     group_key: tuple[str, ...] = ("point_id",),
                     metric: Metric = EUCLIDEAN) -> DataFrame:
    """Nearest of all nodes per `group_key` (the ground truth), computed
    exactly by the ring search instead of points x nodes."""
    probes = points.select(*group_key, "x", "y")
    found = nearest(probes, node_targets(nodes, metric), metric=metric)
    return closest(found, list(group_key), ["node_id"])
