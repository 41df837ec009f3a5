"""Spatial index models as small cells DataFrames.

A model is a DataFrame with one row per cell: `pid`, the tight rectangle
`min_x, min_y, max_x, max_y` and the widened one `x0, y0, x1, y1` (tight
rectangle plus `ext` on every side). Every builder here is a distributed
aggregation over the sample; no point is collected on the driver.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsnap.config import MAX_DEPTH, Bounds, MatchConfig
from roadsnap.functions.ranking import global_rank, nth_values
from roadsnap.session import materialize

CELL_COLUMNS = ["pid", "min_x", "min_y", "max_x", "max_y", "x0", "y0", "x1", "y1"]


def widen(cells: DataFrame, ext: float) -> DataFrame:
    """Add the widened rectangle x0, y0, x1, y1 (tight rectangle +/- ext)."""
    if ext < 0:
        raise ValueError(f"ext must be >= 0, got {ext}")
    e = F.lit(float(ext))
    return (
        cells.withColumn("x0", F.col("min_x") - e)
        .withColumn("y0", F.col("min_y") - e)
        .withColumn("x1", F.col("max_x") + e)
        .withColumn("y1", F.col("max_y") + e)
    )


def inside(bounds: Bounds, x: str = "x", y: str = "y") -> Column:
    """Closed containment in the bounds."""
    return (
        (F.col(x) >= F.lit(bounds.min_x))
        & (F.col(x) <= F.lit(bounds.max_x))
        & (F.col(y) >= F.lit(bounds.min_y))
        & (F.col(y) <= F.lit(bounds.max_y))
    )


def model_boundary(cells: DataFrame) -> DataFrame:
    """Widened boundary of a model: min x0, min y0, max x1, max y1."""
    return cells.agg(
        F.min("x0").alias("x0"), F.min("y0").alias("y0"),
        F.max("x1").alias("x1"), F.max("y1").alias("y1"),
    )


# ---------------------------------------------------------------- grid


def _grid_checks(n: int, m: int, ext: float) -> None:
    if n <= 0 or m <= 0:
        raise ValueError(f"grid size must be positive, got {n} x {m}")
    if ext < 0:
        raise ValueError(f"ext must be >= 0, got {ext}")


def grid_edge(lo: float, hi: float, k: int, idx: Column) -> Column:
    """Coordinate of grid line `idx` of `k` equal parts of [lo, hi]."""
    return F.lit(lo) + idx * F.lit(hi - lo) / F.lit(k)


def grid_home(bounds: Bounds, n: int, m: int, x: Column, y: Column) -> tuple[Column, Column]:
    """Home cell (i, j) of a position inside the closed bounds, else null."""
    ok = (x >= bounds.min_x) & (x <= bounds.max_x) & (y >= bounds.min_y) & (y <= bounds.max_y)
    i = F.least(F.floor((x - F.lit(bounds.min_x)) * F.lit(n) / F.lit(bounds.width)), F.lit(n - 1))
    j = F.least(F.floor((y - F.lit(bounds.min_y)) * F.lit(m) / F.lit(bounds.height)), F.lit(m - 1))
    return F.when(ok, i.cast("int")), F.when(ok, j.cast("int"))


def grid_pid(i: Column, j: Column) -> Column:
    return F.concat(F.lit("i"), i.cast("string"), F.lit("-j"), j.cast("string"))


def build_grid(spark: SparkSession, n: int, m: int, bounds: Bounds, ext: float) -> DataFrame:
    """n x m static grid, i left to right, j bottom up, widened by ext."""
    _grid_checks(n, m, ext)
    b = bounds
    cells = spark.range(n * m).select(
        (F.col("id") / m).cast("int").alias("i"), (F.col("id") % m).cast("int").alias("j")
    )
    cells = cells.select(
        grid_pid(F.col("i"), F.col("j")).alias("pid"),
        "i",
        "j",
        grid_edge(b.min_x, b.max_x, n, F.col("i")).alias("min_x"),
        grid_edge(b.min_y, b.max_y, m, F.col("j")).alias("min_y"),
        grid_edge(b.min_x, b.max_x, n, F.col("i") + 1).alias("max_x"),
        grid_edge(b.min_y, b.max_y, m, F.col("j") + 1).alias("max_y"),
    )
    return widen(cells, ext)


def parse_grid_pid(pid: str, n: int, m: int) -> tuple[int, int]:
    """(i, j) of a grid cell id `i<i>-j<j>`; anything else is an error."""
    match = re.fullmatch(r"i(\d+)-j(\d+)", pid)
    if not match:
        raise ValueError(f"not a grid cell id: {pid!r}")
    i, j = int(match.group(1)), int(match.group(2))
    check_grid_index(i, j, n, m)
    return i, j


def check_grid_index(i: int, j: int, n: int, m: int) -> None:
    if not (0 <= i < n and 0 <= j < m):
        raise ValueError(f"grid cell ({i}, {j}) outside 0..{n - 1} x 0..{m - 1}")


def grid_get_cell(cells: DataFrame, n: int, m: int, pid: str | None = None,
                  i: int | None = None, j: int | None = None) -> DataFrame:
    """The cell named by id or by (i, j); a malformed or out-of-range name
    raises ValueError."""
    if pid is not None:
        i, j = parse_grid_pid(pid, n, m)
    elif i is None or j is None:
        raise ValueError("give a cell id or both i and j")
    else:
        check_grid_index(i, j, n, m)
    return cells.where((F.col("i") == i) & (F.col("j") == j))


def grid_assign(points: DataFrame, bounds: Bounds, n: int, m: int, ext: float,
                x: str = "x", y: str = "y") -> DataFrame:
    """Every (point row, widened grid cell) with the point inside (closed).

    Candidate columns and rows come from arithmetic on the position (the
    cells touched by [x - ext, x + ext], plus one cell of slack on each side
    against rounding); the exact closed test on the cell's own rectangle
    expressions decides. No join and no shuffle.
    """
    _grid_checks(n, m, ext)
    b = bounds
    e = F.lit(float(ext))
    px, py = F.col(x), F.col(y)

    def rng(v: Column, lo: float, span: float, k: int) -> Column:
        a = F.floor((v - e - F.lit(lo)) * F.lit(k) / F.lit(span)) - 1
        z = F.floor((v + e - F.lit(lo)) * F.lit(k) / F.lit(span)) + 1
        a = F.greatest(a, F.lit(0)).cast("int")
        z = F.least(z, F.lit(k - 1)).cast("int")
        return F.when(a <= z, F.sequence(a, z)).otherwise(F.array().cast("array<int>"))

    df = points.withColumn("i", F.explode(rng(px, b.min_x, b.width, n)))
    df = df.withColumn("j", F.explode(rng(py, b.min_y, b.height, m)))
    x0 = grid_edge(b.min_x, b.max_x, n, F.col("i")) - e
    x1 = grid_edge(b.min_x, b.max_x, n, F.col("i") + 1) + e
    y0 = grid_edge(b.min_y, b.max_y, m, F.col("j")) - e
    y1 = grid_edge(b.min_y, b.max_y, m, F.col("j") + 1) + e
    df = df.where((px >= x0) & (px <= x1) & (py >= y0) & (py <= y1))
    return df.withColumn("pid", grid_pid(F.col("i"), F.col("j")))


# ------------------------------------------------------------ quadtree

_DIRS = {(0, 1): "nw", (1, 1): "ne", (0, 0): "sw", (1, 0): "se"}


def quad_pid(depth: Column, cx: Column, cy: Column) -> Column:
    """Path id 'r-nw-se...' of the depth-`depth` cell (cx, cy)."""

    def step(level: Column) -> Column:
        shift = depth - level
        bx = F.floor(cx / F.pow(F.lit(2.0), shift)) % 2
        by = F.floor(cy / F.pow(F.lit(2.0), shift)) % 2
        return F.concat(
            F.lit("-"),
            F.when((bx == 0) & (by == 1), F.lit("nw"))
            .when((bx == 1) & (by == 1), F.lit("ne"))
            .when((bx == 0) & (by == 0), F.lit("sw"))
            .otherwise(F.lit("se")),
        )

    path = F.array_join(F.transform(F.sequence(F.lit(1), depth), step), "")
    return F.when(depth == 0, F.lit("r")).otherwise(F.concat(F.lit("r"), path))


def quad_rect(bounds: Bounds, depth: Column, cx: Column, cy: Column) -> list[Column]:
    """Tight rectangle of a quadtree cell: X0 + cx * (X1 - X0) / 2^depth ..."""
    b = bounds
    size = F.pow(F.lit(2.0), depth)
    return [
        (F.lit(b.min_x) + cx * F.lit(b.width) / size).alias("min_x"),
        (F.lit(b.min_y) + cy * F.lit(b.height) / size).alias("min_y"),
        (F.lit(b.min_x) + (cx + 1) * F.lit(b.width) / size).alias("max_x"),
        (F.lit(b.min_y) + (cy + 1) * F.lit(b.height) / size).alias("max_y"),
    ]


def quad_position(cfg: MatchConfig, x: str = "x", y: str = "y") -> tuple[Column, Column]:
    """Column and row of the deepest possible cell that a position is in."""
    b, size = cfg.bounds, 2**cfg.depth

    def index(v: str, low: float, span: float) -> Column:
        return F.least(F.floor((F.col(v) - F.lit(low)) / F.lit(span) * F.lit(float(size))), F.lit(size - 1)).cast("long")

    return index(x, b.min_x, b.width), index(y, b.min_y, b.height)


def home_leaves(points: DataFrame, leaves: DataFrame, cfg: MatchConfig, x: str = "x", y: str = "y",
                cell_cols: tuple[str, ...] = ("pid",)) -> DataFrame:
    """Add `cell_cols` of the one leaf of the unwidened quadtree that a point is in.

    A leaf is known by its depth, column and row. A point knows its column and
    row at every depth, so it looks for its leaf at each depth that leaves
    have, by key. Points outside the bounds are absent.
    """
    b, size = cfg.bounds, F.pow(F.lit(2.0), F.col("depth"))
    keys = leaves.select(
        *cell_cols, F.col("depth").alias("_d"),
        F.round((F.col("min_x") - b.min_x) / b.width * size).cast("long").alias("_cx"),
        F.round((F.col("min_y") - b.min_y) / b.height * size).cast("long").alias("_cy"))
    depths = [F.lit(r["depth"]) for r in leaves.select("depth").distinct().collect()]
    ix, iy = quad_position(cfg, x, y)
    placed = points.where(inside(b, x, y)).withColumn("_ix", ix).withColumn("_iy", iy).withColumn("_d", F.explode(F.array(*depths)))
    placed = placed.withColumn("_cx", F.expr(f"shiftright(_ix, {cfg.depth} - _d)")).withColumn(
        "_cy", F.expr(f"shiftright(_iy, {cfg.depth} - _d)"))
    return placed.join(keys, ["_d", "_cx", "_cy"]).drop("_d", "_cx", "_cy", "_ix", "_iy")


def quad_level_counts(sample: DataFrame, cfg: MatchConfig, x: str = "x", y: str = "y") -> DataFrame:
    """Sample counts of every non-empty quadtree cell at every level.

    Points are first counted per deepest cell (one shuffle with map-side
    partial counts); coarser levels are sums over that small table.
    Columns: d, cx, cy, n.
    """
    D = cfg.depth
    ix, iy = quad_position(cfg, x, y)
    deepest = (
        sample.where(inside(cfg.bounds, x, y))
        .select(ix.alias("ix"), iy.alias("iy"))
        .groupBy("ix", "iy")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    levels = deepest.withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(D))))
    return (
        levels.select(
            F.col("d").cast("int").alias("d"),
            F.expr(f"shiftright(ix, {D} - d)").alias("cx"),
            F.expr(f"shiftright(iy, {D} - d)").alias("cy"),
            "n",
        )
        .groupBy("d", "cx", "cy")
        .agg(F.sum("n").alias("n"))
    )


def build_quadtree(sample: DataFrame, cfg: MatchConfig, x: str = "x", y: str = "y") -> DataFrame:
    """Widened quadtree leaves from prefix counts of the sample.

    Leaves are the root alone when it holds <= capacity points, else the
    four children (empty ones included) of every cell above capacity that
    is shallower than the maximum depth, where the child holds <= capacity
    or is at maximum depth. Columns: pid, depth, tight and widened
    rectangle, sample_points (points the split counted in the leaf).
    Raises ValueError on an empty sample.
    """
    counts = materialize(quad_level_counts(sample, cfg, x, y), "quad-counts")
    root = counts.where(F.col("d") == 0).select("n").first()
    if root is None:
        raise ValueError("empty sample: no point inside the bounds")
    C, D = cfg.capacity, cfg.depth
    over = counts.where((F.col("n") > C) & (F.col("d") < D))
    kids = over.select(
        (F.col("d") + 1).alias("d"),
        F.explode(
            F.array(*[F.struct(F.lit(bx).alias("bx"), F.lit(by).alias("by")) for bx, by in _DIRS])
        ).alias("k"),
        "cx",
        "cy",
    ).select(
        "d",
        (F.col("cx") * 2 + F.col("k.bx")).alias("cx"),
        (F.col("cy") * 2 + F.col("k.by")).alias("cy"),
    )
    # There is a count for nearly every sample point: too many to broadcast.
    kids = kids.join(counts.hint("merge"), on=["d", "cx", "cy"], how="left").select(
        "d", "cx", "cy", F.coalesce("n", F.lit(0)).alias("n")
    )
    leaves = kids.where((F.col("n") <= C) | (F.col("d") == D))
    if root["n"] <= C:
        leaves = counts.where(F.col("d") == 0).select("d", "cx", "cy", "n")
    cells = leaves.select(
        quad_pid(F.col("d"), F.col("cx"), F.col("cy")).alias("pid"),
        F.col("d").cast("int").alias("depth"),
        *quad_rect(cfg.bounds, F.col("d"), F.col("cx"), F.col("cy")),
        F.col("n").cast("long").alias("sample_points"),
    )
    return widen(cells, cfg.ext)


def quadtree_get_cell(leaves: DataFrame, cfg: MatchConfig, pids: DataFrame | list[str]) -> DataFrame:
    """Rows of the given path ids, a list or a column `pid`. 'r' is the
    widened root (the bounds widened by ext). An id naming no leaf raises
    ValueError, which names ten such ids at most."""
    if isinstance(pids, list):
        pids = leaves.sparkSession.createDataFrame([(p,) for p in pids], "pid string")
    pids = pids.select("pid").distinct()
    is_root = F.col("pid").eqNullSafe("r")
    wanted = pids.where(~is_root)
    missing = [r["pid"] for r in wanted.join(leaves.select("pid"), "pid", "left_anti").limit(10).collect()]
    if missing:
        raise ValueError(f"no quadtree leaf with id {missing}")
    b, e = cfg.bounds, cfg.ext
    root = {"min_x": b.min_x, "min_y": b.min_y, "max_x": b.max_x, "max_y": b.max_y,
            "x0": b.min_x - e, "y0": b.min_y - e, "x1": b.max_x + e, "y1": b.max_y + e}
    found = leaves.join(wanted, "pid", "left_semi").select("pid", "depth", *root)
    return found.unionByName(pids.where(is_root).select(
        "pid", F.lit(0).alias("depth"), *[F.lit(float(v)).alias(c) for c, v in root.items()]))


# --------------------------------------------------------------- k-d tree


def build_kdtree(sample: DataFrame, cfg: MatchConfig, x: str = "x", y: str = "y",
                 max_depth: int = MAX_DEPTH) -> DataFrame:
    """k-d tree leaves: split at the median, x at even depth, y at odd.

    m is the ceil(n/2)-th smallest coordinate of the cell's n points; the
    child '<pid>0' takes values <= m. A cell stops at <= capacity points,
    at max_depth, or when all its points share the split coordinate.
    One level per iteration: the medians of all its cells are found at once
    from counts, and the points of the cells that split are relabelled by a
    join with them. Points of finished cells are left behind.
    Columns: pid, depth, min_x, min_y, max_x, max_y, points.
    """
    b, C = cfg.bounds, cfg.capacity
    spark = sample.sparkSession
    pts = sample.where(inside(b, x, y)).select(
        F.lit("0").alias("pid"), F.col(x).alias("x"), F.col(y).alias("y")
    )
    pts = materialize(pts, "kd-points")
    cells = spark.createDataFrame(
        [("0", 0, b.min_x, b.min_y, b.max_x, b.max_y)],
        "pid string, depth int, min_x double, min_y double, max_x double, max_y double",
    )
    done = []
    depth = 0
    while True:
        stats = pts.groupBy("pid").agg(
            F.count(F.lit(1)).alias("points"),
            F.min("x").alias("lx"), F.max("x").alias("hx"),
            F.min("y").alias("ly"), F.max("y").alias("hy"),
        )
        cur = cells.join(stats, "pid", "left").withColumn(
            "points", F.coalesce("points", F.lit(0)).cast("long")
        )
        axis_x = depth % 2 == 0
        same = (F.col("lx") == F.col("hx")) if axis_x else (F.col("ly") == F.col("hy"))
        stop = (F.col("points") <= C) | F.lit(depth >= max_depth) | same
        cur = materialize(cur.withColumn("_stop", stop), "kd-level")
        done.append(cur.where("_stop").select(
            "pid", "depth", "min_x", "min_y", "max_x", "max_y", "points"))
        splitting = cur.where(~F.col("_stop"))
        if splitting.limit(1).count() == 0:
            break
        coord = "x" if axis_x else "y"
        ends = splitting.select("pid", F.ceil(F.col("points") / 2).alias("n"),
                                F.col(f"l{coord}").alias("low"), F.col(f"h{coord}").alias("high"))
        med = materialize(nth_values(pts, "pid", coord, ends).withColumnRenamed(coord, "m"), "kd-median")
        lo_col, hi_col = ("min_x", "max_x") if axis_x else ("min_y", "max_y")
        sp = splitting.join(med, "pid")
        left = sp.select(
            F.concat("pid", F.lit("0")).alias("pid"), F.lit(depth + 1).alias("depth"),
            *[(F.col("m") if c == hi_col else F.col(c)).alias(c)
              for c in ("min_x", "min_y", "max_x", "max_y")],
        )
        right = sp.select(
            F.concat("pid", F.lit("1")).alias("pid"), F.lit(depth + 1).alias("depth"),
            *[(F.col("m") if c == lo_col else F.col(c)).alias(c)
              for c in ("min_x", "min_y", "max_x", "max_y")],
        )
        cells = left.unionByName(right)
        pts = pts.join(med, "pid").select(
            F.concat("pid", F.when(F.col(coord) <= F.col("m"), "0").otherwise("1")).alias("pid"), "x", "y")
        pts = materialize(pts, "kd-points")
        depth += 1
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


# ------------------------------------------------------------- STR tree


def build_strtree(sample: DataFrame, capacity: int, key_cols: list[str]) -> DataFrame:
    """Sort-Tile-Recursive pages of at most `capacity` points.

    P = ceil(n / C) pages, S = ceil(sqrt(P)) slices. Points are ranked by
    (x, y, *key_cols); slice k takes ranks k*S*C .. (k+1)*S*C - 1; inside a
    slice points are ranked by (y, x, *key_cols) and pack j takes ranks
    j*C .. (j+1)*C - 1. Both ranks are global ranks from a range-partitioned
    sort (no single-partition window). Columns: pid, points and the
    bounding box of the page's points.
    """
    C = capacity
    n = sample.count()
    if n == 0:
        raise ValueError("empty sample")
    P = math.ceil(n / C)
    S = math.ceil(math.sqrt(P))
    pts = sample.select("x", "y", *key_cols)
    r1 = global_rank(pts, ["x", "y", *key_cols], "r1")
    r1 = r1.withColumn("k", (F.col("r1") / F.lit(S * C)).cast("long"))
    r2 = global_rank(r1, ["k", "y", "x", *key_cols], "r2")
    r2 = r2.withColumn("j", ((F.col("r2") - F.col("k") * F.lit(S * C)) / F.lit(C)).cast("long"))
    return (
        r2.groupBy("k", "j")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min("x").alias("min_x"), F.min("y").alias("min_y"),
            F.max("x").alias("max_x"), F.max("y").alias("max_y"),
        )
        .select(
            F.concat(F.lit("s"), F.col("k").cast("string"), F.lit("-p"),
                     F.col("j").cast("string")).alias("pid"),
            "points", "min_x", "min_y", "max_x", "max_y",
        )
    )
