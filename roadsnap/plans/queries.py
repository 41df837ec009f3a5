"""The query catalogue: one function per query, each `(spark, data_dir)`.

`data_dir` is a folder holding the input tables as `<name>.parquet`
(track_lines, osm_text, gps_fixes, result_lines). Every function returns a
lazy DataFrame with the query's columns; the caller runs it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsnap.config import DEFAULT, STUDY_AREA, MatchConfig
from roadsnap.operators import cells as C
from roadsnap.operators import match as M
from roadsnap.operators import profile as PR
from roadsnap.operators.assign import assign_points, assign_rects, count_points
from roadsnap.operators.nearest import HAVERSINE
from roadsnap.operators.sample import sample_trajectories as draw_trajectories
from roadsnap.plans.inputs import Inputs
from roadsnap.session import materialize
from roadsnap.sources import fixes as FX
from roadsnap.sources import osm
from roadsnap.sources import results as RS
from roadsnap.sources.trajectories import POINT_COLUMNS, REJECT_COLUMNS, replicate

CELL_OUT = ["pid", "depth", "min_x", "min_y", "max_x", "max_y", "x0", "y0", "x1", "y1"]
MATCH_OUT = ["batch", "point_id", "node_id", "distance"]
FIX_KEY = ("fix_id", "traj_id", "seq")

# Defaults of the static grid model.
GRID_N = 32
GRID_M = 32

SWEEP_EXTS = (0.005, 0.01, 0.025, 0.05)
SWEEP_CAPACITIES = (100, 250, 500, 1000)


# ------------------------------------------------------------- text input


def explode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per GPS point of every readable trajectory line."""
    return Inputs(spark, data_dir, stage=False).points.select(*POINT_COLUMNS)


def reject_trajectory_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory lines that give no point, with the first reason found."""
    parsed = Inputs(spark, data_dir, stage=False).parsed
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def line_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines, valid and rejected, points, trajectories, repeated
    lines and colliding point ids."""
    inp = Inputs(spark, data_dir)
    return PR.line_report(inp.parsed, inp.points)


def replicate_trajectories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k renamed copies of every point row, for scale tests."""
    return replicate(Inputs(spark, data_dir, stage=False).points, k)


def sample_trajectories(spark: SparkSession, data_dir: str, n: int = 1000,
                        seed: int = 42) -> DataFrame:
    """All point rows of n trajectories drawn without replacement."""
    pts = Inputs(spark, data_dir).points
    return draw_trajectories(pts, n, seed).select(*POINT_COLUMNS)


# -------------------------------------------------------------- road map


def parse_osm_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road nodes: one row per node id."""
    return osm.parse_nodes(Inputs(spark, data_dir).osm_lines)


def parse_osm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road segments between consecutive distinct known refs of every way."""
    return osm.parse_edges(Inputs(spark, data_dir).osm_lines)


def osm_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: elements, refs, missing and repeated refs, segments."""
    return osm.parse_report(Inputs(spark, data_dir).osm_lines)


def osm_node_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions shared by several road nodes."""
    return PR.node_duplicates(Inputs(spark, data_dir).nodes)


# -------------------------------------------------------------- quadtree


def quadtree_cells(spark: SparkSession, data_dir: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Widened quadtree leaves built from all trajectory points."""
    return Inputs(spark, data_dir, cfg).leaves.select(*CELL_OUT)


def quadtree_plain_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadtree leaves without widening (ext 0)."""
    return quadtree_cells(spark, data_dir, DEFAULT.with_(ext=0.0))


def quadtree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf count, emptiness, deepest level, boundary, empty leaves."""
    leaves = Inputs(spark, data_dir).leaves
    return leaves.agg(
        F.count(F.lit(1)).alias("leaves"),
        (F.count(F.lit(1)) == 1).alias("empty"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("x0").alias("x0"), F.min("y0").alias("y0"),
        F.max("x1").alias("x1"), F.max("y1").alias("y1"),
        F.count(F.when(F.col("sample_points") == 0, 1)).alias("empty_leaves"),
    )


def quadtree_get_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every leaf by its path id, and the root 'r'."""
    inp = Inputs(spark, data_dir)
    leaves = inp.leaves
    root = spark.range(1).select(F.lit("r").alias("pid"))
    return C.quadtree_get_cell(leaves, inp.cfg, leaves.select("pid").unionByName(root))


def quadtree_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (point row, widened leaf containing it)."""
    inp = Inputs(spark, data_dir)
    return assign_points(inp.points.select("line_id", "seq", "point_id", "x", "y"),
                         inp.leaves).select("line_id", "seq", "point_id", "pid")


def quadtree_assign_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (node, widened leaf containing it)."""
    inp = Inputs(spark, data_dir)
    return assign_points(inp.nodes, inp.leaves, x="lon", y="lat").select("node_id", "pid")


def _assign_edges(edges: DataFrame, cells: DataFrame) -> DataFrame:
    return assign_rects(
        edges, cells,
        F.least("ax", "bx"), F.least("ay", "by_"), F.greatest("ax", "bx"), F.greatest("ay", "by_"),
    )


def quadtree_assign_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (segment, widened leaf its bounding box touches)."""
    inp = Inputs(spark, data_dir)
    return _assign_edges(inp.edges, inp.leaves).select("way_id", "seq", "edge_id", "pid")


def quadtree_is_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point row: is it within ext of a side of a widened leaf holding it."""
    inp = Inputs(spark, data_dir)
    e = F.lit(inp.cfg.ext)
    pts = inp.points.select("line_id", "seq", "point_id", "x", "y")
    # Leaves cover the bounds without gaps, so beyond each side of a point's own
    # leaf there is another one, except at the edge of the bounds. What is too
    # near a limit for rounded numbers to tell is looked up in all leaves.
    b, corners = inp.cfg.bounds, ("min_x", "min_y", "max_x", "max_y")
    home = C.home_leaves(pts, inp.leaves, inp.cfg, cell_cols=corners)
    gaps = [F.col("x") - F.col("min_x"), F.col("y") - F.col("min_y"), F.col("max_x") - F.col("x"), F.col("max_y") - F.col("y")]
    inner = [F.col("min_x") > b.min_x + 1e-9, F.col("min_y") > b.min_y + 1e-9,
             F.col("max_x") < b.max_x - 1e-9, F.col("max_y") < b.max_y - 1e-9]
    clear = F.least(*gaps, *[F.abs(g - e) for g in gaps]) > 1e-9
    near_side = reduce(or_, [side & (g <= e) for side, g in zip(inner, gaps)])
    home = home.select("line_id", "seq", "point_id", "x", "y", F.when(clear, near_side).alias("b"))
    home = materialize(home, "home-leaves")
    unclear = home.where("b is null").drop("b").unionByName(pts.where(~C.inside(b)))
    placed = assign_points(unclear, inp.leaves)
    band = (
        (F.col("x") - F.col("x0") <= e) | (F.col("x1") - F.col("x") <= e)
        | (F.col("y") - F.col("y0") <= e) | (F.col("y1") - F.col("y") <= e)
    )
    flags = placed.select("line_id", "seq", "point_id", band.alias("b")).unionByName(
        home.where("b").select("line_id", "seq", "point_id", "b")
    ).unionByName(
        pts.select("line_id", "seq", "point_id", F.lit(False).alias("b"))
    )
    return flags.groupBy("line_id", "seq", "point_id").agg(F.bool_or("b").alias("boundary"))


def quadtree_from_sample(spark: SparkSession, data_dir: str, n: int = 1000,
                         seed: int = 42) -> DataFrame:
    """Widened quadtree leaves built from n sampled trajectories."""
    inp = Inputs(spark, data_dir)
    sample = draw_trajectories(inp.points, n, seed)
    return C.build_quadtree(sample, inp.cfg).select(*CELL_OUT)


# ------------------------------------------------------------------ grid


def _grid(spark: SparkSession):
    return C.build_grid(spark, GRID_N, GRID_M, STUDY_AREA, DEFAULT.ext)


def _grid_assign(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    return C.grid_assign(df, STUDY_AREA, GRID_N, GRID_M, DEFAULT.ext, x, y)


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """n x m grid cells with widened rectangles and home-cell point counts."""
    pts = Inputs(spark, data_dir, stage=False).points
    i, j = C.grid_home(STUDY_AREA, GRID_N, GRID_M, F.col("x"), F.col("y"))
    homes = pts.select(i.alias("i"), j.alias("j")).where(F.col("i").isNotNull()).groupBy(
        "i", "j").agg(F.count(F.lit(1)).alias("points"))
    return _grid(spark).join(F.broadcast(homes), ["i", "j"], "left").select(
        "pid", "i", "j", "min_x", "min_y", "max_x", "max_y", "x0", "y0", "x1", "y1",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
    )


def grid_model_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widened grid boundary and point rows inside and outside it."""
    b = STUDY_AREA
    e = DEFAULT.ext
    x0, y0, x1, y1 = b.min_x - e, b.min_y - e, b.max_x + e, b.max_y + e
    pts = Inputs(spark, data_dir, stage=False).points
    inside = (F.col("x") >= x0) & (F.col("x") <= x1) & (F.col("y") >= y0) & (F.col("y") <= y1)
    counts = pts.agg(
        F.count(F.when(inside, 1)).alias("inside"),
        F.count(F.when(~inside, 1)).alias("outside"),
    )
    bound = C.model_boundary(_grid(spark))
    return bound.crossJoin(counts)


def grid_get_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home grid cell of every point row inside the bounds, by arithmetic."""
    b, n, m, e = STUDY_AREA, GRID_N, GRID_M, F.lit(DEFAULT.ext)
    pts = Inputs(spark, data_dir, stage=False).points
    i, j = C.grid_home(b, n, m, F.col("x"), F.col("y"))
    homes = pts.select("line_id", "seq", "point_id", i.alias("i"), j.alias("j")).where(
        F.col("i").isNotNull())
    homes = homes.select(
        "line_id", "seq", "point_id", C.grid_pid(F.col("i"), F.col("j")).alias("pid"), "i", "j",
        C.grid_edge(b.min_x, b.max_x, n, F.col("i")).alias("min_x"),
        C.grid_edge(b.min_y, b.max_y, m, F.col("j")).alias("min_y"),
        C.grid_edge(b.min_x, b.max_x, n, F.col("i") + 1).alias("max_x"),
        C.grid_edge(b.min_y, b.max_y, m, F.col("j") + 1).alias("max_y"),
    )
    return homes.select(
        "*", (F.col("min_x") - e).alias("x0"), (F.col("min_y") - e).alias("y0"),
        (F.col("max_x") + e).alias("x1"), (F.col("max_y") + e).alias("y1"),
    )


def grid_cell_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and widened cell size, cell count and replication of points."""
    b, e = STUDY_AREA, DEFAULT.ext
    pts = Inputs(spark, data_dir, stage=False).points
    per_point = _grid_assign(pts.select("line_id", "seq", "x", "y")).groupBy(
        "line_id", "seq").agg(F.count(F.lit(1)).alias("k"))
    stats = per_point.agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count(F.when(F.col("k") >= 2, 1)).alias("multi"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("assignments"),
    )
    width, height = b.width / GRID_N, b.height / GRID_M
    return stats.select(
        F.lit(width).alias("width"), F.lit(height).alias("height"),
        F.lit(width + 2 * e).alias("width_ext"), F.lit(height + 2 * e).alias("height_ext"),
        F.lit(GRID_N * GRID_M).cast("long").alias("cells"),
        "assigned", "multi", "assignments",
    )


def grid_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (point row, widened grid cell containing it)."""
    pts = Inputs(spark, data_dir, stage=False).points
    return _grid_assign(pts.select("line_id", "seq", "point_id", "x", "y")).select(
        "line_id", "seq", "point_id", "pid")


def grid_assign_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (node, widened grid cell containing it)."""
    nodes = Inputs(spark, data_dir, stage=False).nodes
    return _grid_assign(nodes, "lon", "lat").select("node_id", "pid")


def grid_is_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point row: within 2 ext of a side of its widened home cell."""
    b, n, m, e2 = STUDY_AREA, GRID_N, GRID_M, F.lit(2 * DEFAULT.ext)
    e = F.lit(DEFAULT.ext)
    pts = Inputs(spark, data_dir, stage=False).points
    i, j = C.grid_home(b, n, m, F.col("x"), F.col("y"))
    h = pts.select("line_id", "seq", "point_id", "x", "y", i.alias("i"), j.alias("j"))
    x0 = C.grid_edge(b.min_x, b.max_x, n, F.col("i")) - e
    x1 = C.grid_edge(b.min_x, b.max_x, n, F.col("i") + 1) + e
    y0 = C.grid_edge(b.min_y, b.max_y, m, F.col("j")) - e
    y1 = C.grid_edge(b.min_y, b.max_y, m, F.col("j") + 1) + e
    band = ((F.col("x") - x0 <= e2) | (x1 - F.col("x") <= e2)
            | (F.col("y") - y0 <= e2) | (y1 - F.col("y") <= e2))
    return h.select(
        "line_id", "seq", "point_id",
        F.when(F.col("i").isNotNull(), C.grid_pid(F.col("i"), F.col("j"))).alias("pid"),
        F.coalesce(F.when(F.col("i").isNotNull(), band), F.lit(False)).alias("boundary"),
    )


def grid_match_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest node among nodes sharing a widened grid cell."""
    inp = Inputs(spark, data_dir)
    return M.match_nodes(inp.points, inp.nodes, _grid(spark), tiled=inp.cfg).select(*MATCH_OUT)


def grid_cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell: assigned point rows and nodes."""
    inp = Inputs(spark, data_dir, stage=False)
    pc = _grid_assign(inp.points.select("x", "y")).groupBy("pid").agg(
        F.count(F.lit(1)).alias("points"))
    nc = _grid_assign(inp.nodes, "lon", "lat").groupBy("pid").agg(
        F.count(F.lit(1)).alias("nodes"))
    return _grid(spark).select("pid").join(pc, "pid", "left").join(nc, "pid", "left").select(
        "pid", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"),
    )


# -------------------------------------------------------- k-d and STR trees


def kdtree_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-d tree leaves over the points inside the bounds."""
    inp = Inputs(spark, data_dir)
    return C.build_kdtree(inp.points, inp.cfg)


def kdtree_match_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest node among nodes sharing a widened k-d tree leaf."""
    inp = Inputs(spark, data_dir)
    leaves = C.widen(materialize(C.build_kdtree(inp.points, inp.cfg), "kd-leaves"), inp.cfg.ext)
    return M.match_nodes(inp.points, inp.nodes, leaves, tiled=inp.cfg).select(*MATCH_OUT)


def strtree_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort-Tile-Recursive pages of the points."""
    inp = Inputs(spark, data_dir)
    return C.build_strtree(inp.points, inp.cfg.capacity, ["point_id", "line_id"])


def strtree_match_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest node among nodes sharing a widened STR page."""
    inp = Inputs(spark, data_dir)
    pages = materialize(C.build_strtree(inp.points, inp.cfg.capacity, ["point_id", "line_id"]), "pages")
    return M.match_nodes(inp.points, inp.nodes, C.widen(pages, inp.cfg.ext), packed=inp.cfg.ext).select(*MATCH_OUT)


# --------------------------------------------------------------- matching


def match_node(spark: SparkSession, data_dir: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Nearest node per (batch, point_id) among nodes sharing a widened leaf."""
    inp = Inputs(spark, data_dir, cfg)
    return M.match_nodes(inp.points, inp.nodes, inp.leaves, tiled=inp.cfg).select(*MATCH_OUT)


def match_node_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """As match_node with great-circle distance in metres."""
    inp = Inputs(spark, data_dir)
    return M.match_nodes(inp.points, inp.nodes, inp.leaves, metric=HAVERSINE, tiled=inp.cfg).select(*MATCH_OUT)


def match_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest road segment per (batch, point_id) sharing a widened leaf."""
    inp = Inputs(spark, data_dir)
    return M.match_edges(inp.points, inp.edges, inp.leaves, tiled=inp.cfg)


def match_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of all nodes per point_id, all batches together."""
    inp = Inputs(spark, data_dir)
    return M.match_exhaustive(inp.points, inp.nodes).select("point_id", "node_id", "distance")


def sorted_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """match_node with the rank of point_id inside its batch (binary order)."""
    from roadsnap.functions.ranking import rank_within

    m = match_node(spark, data_dir)
    return rank_within(m, "batch", ["point_id"], "pos").select(*MATCH_OUT, "pos")


def match_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest node per clean GPS fix among nodes sharing a widened leaf."""
    inp = Inputs(spark, data_dir)
    # fix_id is unique, so the other columns ride along in the key.
    return M.match_nodes(inp.clean, inp.nodes, inp.leaves, group_key=FIX_KEY, tiled=inp.cfg)


def match_fixes_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest road segment per clean GPS fix among those sharing a widened leaf."""
    return fixes_on_edges(Inputs(spark, data_dir), ["fix_id", "traj_id"])


def fixes_on_edges(inp: Inputs, keep: list[str]) -> DataFrame:
    """The match of clean fixes to road segments, with the columns `keep` and
    seq of the fix; fix_id has to be among them."""
    # Segments have a seq of their own.
    fixes = inp.clean.withColumnRenamed("seq", "fix_seq")
    m = M.match_edges(fixes, inp.edges, inp.leaves, group_key=(*keep, "fix_seq"), tiled=inp.cfg)
    return m.withColumnRenamed("fix_seq", "seq")


def trip_node_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip of clean fixes: the road nodes visited in order."""
    inp = Inputs(spark, data_dir)
    return FX.node_paths(inp.clean, M.match_nodes(inp.clean, inp.nodes, inp.leaves, group_key=FIX_KEY, tiled=inp.cfg))


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road node: its connected component and the component's size."""
    inp = Inputs(spark, data_dir)
    return osm.components(inp.nodes, inp.edges)


def device_node_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (device, node): matched fixes, trips and time span."""
    inp = Inputs(spark, data_dir)
    m = M.match_nodes(inp.clean, inp.nodes, inp.leaves, group_key=("fix_id", "device_id", "traj_id", "time"), tiled=inp.cfg)
    return m.groupBy("device_id", "node_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("traj_id").alias("trips"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )


# ------------------------------------------------------------- evaluation


KEY = ["batch", "point_id"]


def _free(inp: Inputs) -> DataFrame:
    """Nearest of all nodes per point row, stored once: the exhaustive
    benchmark and every partitioned match of the run start from it."""
    return materialize(M.free_nearest_nodes(inp.points, inp.nodes, KEY), "free-nearest")


def _benchmark(free: DataFrame) -> DataFrame:
    """Exhaustive nearest node per (batch, point_id)."""
    return M.closest(free, KEY, ["node_id"])


def matched_node_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid line: the ordered node sequence of its matched points."""
    inp = Inputs(spark, data_dir)
    m = M.match_nodes(inp.points, inp.nodes, inp.leaves, tiled=inp.cfg)
    return PR.matched_node_sequence(inp.points, m)


def ext_capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves, copies and accuracy for every (ext, capacity) setting."""
    inp = Inputs(spark, data_dir)
    free = _free(inp)
    bench = materialize(_benchmark(free), "sweep-benchmark")
    rows = []
    # The extension doesn't move the splits, so each capacity needs one tree.
    trees = {cap: inp.leaves_for(DEFAULT.with_(capacity=cap)) for cap in SWEEP_CAPACITIES}
    for ext in SWEEP_EXTS:
        for cap in SWEEP_CAPACITIES:
            cfg = DEFAULT.with_(ext=ext, capacity=cap)
            leaves = C.widen(trees[cap], ext)
            pc = count_points(inp.points, leaves).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("point_copies"))
            nc = count_points(inp.nodes, leaves, x="lon", y="lat").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("node_copies"))
            m = M.match_nodes(inp.points, inp.nodes, leaves, free=free, tiled=cfg)
            acc = m.join(bench.select("batch", "point_id", F.col("node_id").alias("_b")),
                         ["batch", "point_id"], "left").agg(
                F.count(F.lit(1)).alias("matched"),
                F.count(F.when(F.col("node_id") == F.col("_b"), 1)).alias("agree"))
            row = leaves.agg(F.count(F.lit(1)).alias("leaves")).crossJoin(pc).crossJoin(
                nc).crossJoin(acc).select(
                F.lit(ext).alias("ext"), F.lit(cap).cast("int").alias("capacity"), "*")
            rows.append(materialize(row, "sweep-row"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn(
        "ratio", F.when(F.col("matched") > 0, F.col("agree") / F.col("matched")))


# ------------------------------------------------------------- profiling


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of all point rows."""
    return PR.dataset_extent(Inputs(spark, data_dir, stage=False).points)


def trajectory_mbr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding rectangle, points and lines of each (batch, traj_id)."""
    return PR.trajectory_mbr(Inputs(spark, data_dir, stage=False).points)


def batch_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: bounding box, time range, rows outside the study area."""
    return PR.batch_extent(Inputs(spark, data_dir, stage=False).points, STUDY_AREA)


def point_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point ids several point rows of one batch share."""
    return PR.point_id_collisions(Inputs(spark, data_dir, stage=False).points)


# ------------------------------------------------------------- fix feed


def quarantine_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixes with an unusable position, with the reason."""
    return FX.quarantine_fixes(Inputs(spark, data_dir).fix_rows)


def fix_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: rows, fixes, copies, redeliveries, bad positions, late."""
    return FX.quality_report(Inputs(spark, data_dir).fix_rows)


def fix_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of fix time: fixes, late fixes, largest lag."""
    return FX.arrival_lag(Inputs(spark, data_dir).fix_rows)


def fix_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested trajectory record per trip of clean fixes."""
    return FX.trajectories(FX.clean_fixes(Inputs(spark, data_dir).fix_rows))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: size, bounding box, time range, largest time gap."""
    return FX.trip_summary(FX.clean_fixes(Inputs(spark, data_dir).fix_rows))


# ---------------------------------------------------------- result files


def read_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, point_id) of the stored result files."""
    return RS.read_match_results(Inputs(spark, data_dir).result_lines)


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: lines, counted and skipped lines, points, rewrites."""
    return RS.result_counts(Inputs(spark, data_dir).result_lines)
