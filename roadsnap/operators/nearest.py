"""Exact nearest-target search over a grid of several levels.

Targets (road nodes or segments) are keyed by the cells of a uniform grid
sized so that a cell holds a few targets on average. A probe (a point, or a
point copy restricted to the targets of one widened leaf) first meets the
targets of the 3 x 3 cells around its own cell, tile by tile. Its best candidate is final when it is strictly nearer than anything
outside the searched block can be. Probes where targets are sparse get a second
try with wider cells. The few left after that come down through coarser levels
of the grid, which hold occupied cells only: at each level a
probe keeps the cells that may still hold its nearest target, and at the last
one it meets the targets of those. So:

* no cross join and no all-pairs step: a probe meets a few cells at each
  level, however far away its nearest target is, and never an empty one;
* the answer is exact for any data: cells are left out by proof alone;
* the number of steps is that of the levels, which grows with the logarithm of
  the map's width.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsnap.operators.tiles import near_targets
from roadsnap.session import materialize

EARTH_RADIUS_M = 6_371_000.0
#: Only occupied cells take room, so this bounds nothing but the cell numbers.
MAX_CELLS_PER_AXIS = 1 << 29


@dataclass(frozen=True)
class Metric:
    name: str
    slack: float

    def dist(self, x: Column, y: Column, tx: Column, ty: Column) -> Column:
        if self.name == "euclidean":
            dx, dy = x - tx, y - ty
            return F.sqrt(dx * dx + dy * dy)
        return haversine(x, y, tx, ty)

    def apart(self, x: np.ndarray, y: np.ndarray, tx: np.ndarray, ty: np.ndarray) -> np.ndarray:
        """`dist` for arrays, equal to it but for rounding."""
        if self.name == "euclidean":
            return np.sqrt((x - tx) ** 2 + (y - ty) ** 2)
        p1, p2 = np.radians(y), np.radians(ty)
        a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(tx - x) / 2) ** 2
        return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1.0)))

    def rect_lower_bound(self, x: Column, y: Column, rx0: Column, ry0: Column, rx1: Column,
                         ry1: Column) -> Column:
        """A value <= the distance from (x, y) to any point of the rectangle."""
        dx = F.greatest(rx0 - x, F.lit(0.0), x - rx1)
        dy = F.greatest(ry0 - y, F.lit(0.0), y - ry1)
        if self.name == "euclidean":
            return F.sqrt(dx * dx + dy * dy)
        # hav(d) = hav(dlat) + cos(lat1) cos(lat2) hav(dlon); each term is
        # bounded below by its value at the nearest latitude / longitude
        # offset and the smaller cosine of the rectangle's latitude range.
        far_lon = F.greatest(F.abs(x - rx0), F.abs(x - rx1)) > 180
        hav_lat = F.pow(F.sin(F.radians(dy) / 2), 2)
        cos_min = F.least(F.cos(F.radians(ry0)), F.cos(F.radians(ry1)))
        hav_lon = F.when(far_lon, F.lit(0.0)).otherwise(F.pow(F.sin(F.radians(dx) / 2), 2))
        h = hav_lat + F.greatest(F.cos(F.radians(y)) * cos_min, F.lit(0.0)) * hav_lon
        return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


    def rect_upper_bound(self, x: Column, y: Column, rx0: Column, ry0: Column, rx1: Column, ry1: Column) -> Column:
        """A value >= the distance from (x, y) to any point of the rectangle."""
        dx, dy = F.greatest(F.abs(x - rx0), F.abs(x - rx1)), F.greatest(F.abs(y - ry0), F.abs(y - ry1))
        if self.name == "euclidean":
            return F.sqrt(dx * dx + dy * dy)
        cos_max = F.when((ry0 <= 0) & (ry1 >= 0), 1.0).otherwise(F.greatest(F.cos(F.radians(ry0)), F.cos(F.radians(ry1))))
        hav_lon = F.pow(F.sin(F.radians(F.least(dx, F.lit(180.0))) / 2), 2)
        h = F.pow(F.sin(F.radians(dy) / 2), 2) + F.cos(F.radians(y)) * cos_max * hav_lon
        return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def haversine(x: Column, y: Column, tx: Column, ty: Column) -> Column:
    """Great-circle distance in metres between (lon, lat) pairs in degrees."""
    p1, p2 = F.radians(y), F.radians(ty)
    dphi = F.radians(ty - y)
    dlam = F.radians(tx - x)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


EUCLIDEAN = Metric("euclidean", slack=1e-9)
HAVERSINE = Metric("haversine", slack=1e-4)


@dataclass(frozen=True)
class Grid:
    gx0: float
    gy0: float
    gx1: float
    gy1: float
    gw: float
    gh: float
    nx: int
    ny: int

    def cx(self, v: Column) -> Column:
        c = F.floor((v - F.lit(self.gx0)) / F.lit(self.gw))
        return F.least(F.greatest(c, F.lit(0)), F.lit(self.nx - 1)).cast("int")

    def cy(self, v: Column) -> Column:
        c = F.floor((v - F.lit(self.gy0)) / F.lit(self.gh))
        return F.least(F.greatest(c, F.lit(0)), F.lit(self.ny - 1)).cast("int")

    def left(self, i: Column) -> Column:
        return F.lit(self.gx0) + i * F.lit(self.gw)

    def bottom(self, j: Column) -> Column:
        return F.lit(self.gy0) + j * F.lit(self.gh)

    def wider(self, k: int) -> Grid:
        """The grid whose cells are made up of k x k cells of this one."""
        return replace(self, gw=self.gw * k, gh=self.gh * k, nx=-(-self.nx // k), ny=-(-self.ny // k))


def make_grid(extent, count: int, per_cell: float) -> Grid:
    x0, y0, x1, y1 = extent
    w, h = x1 - x0, y1 - y0
    cells = max(1.0, count / per_cell)
    if w > 0 and h > 0:
        g = math.sqrt(w * h / cells)
        nx, ny = math.ceil(w / g), math.ceil(h / g)
    elif w > 0:
        nx, ny = math.ceil(cells), 1
    elif h > 0:
        nx, ny = 1, math.ceil(cells)
    else:
        nx, ny = 1, 1
    nx = max(1, min(MAX_CELLS_PER_AXIS, nx))
    ny = max(1, min(MAX_CELLS_PER_AXIS, ny))
    gw = w / nx if w > 0 else 1.0
    gh = h / ny if h > 0 else 1.0
    return Grid(x0, y0, x1, y1, gw, gh, nx, ny)


PILOT_CELLS = 128
#: Times that cells are wider in the second try.
WIDER = 4


def adaptive_grid(targets: "Targets", extent, count: int, per_cell: float) -> Grid:
    """Grid whose cells hold about `per_cell` targets where targets are dense.

    Targets are counted on a coarse pilot grid (one small aggregation); the
    mean number of targets per pilot cell as seen from a target (sum of
    squared counts over sum of counts) gives the density of the crowded
    areas, where probes also crowd, and the cell size is scaled so that such
    a cell holds `per_cell` targets. Sparse regions simply need more rings.
    """
    pilot = make_grid(extent, PILOT_CELLS * PILOT_CELLS, 1.0)
    bx0, by0 = targets.bbox[0], targets.bbox[1]
    r = (
        targets.df.groupBy(pilot.cx(F.col(bx0)).alias("_px"), pilot.cy(F.col(by0)).alias("_py"))
        .agg(F.count(F.lit(1)).alias("_t"))
        .agg(F.sum(F.col("_t") * F.col("_t")).alias("tt"), F.sum("_t").alias("t"))
        .first()
    )
    if not r["t"]:
        return make_grid(extent, count, per_cell)
    seen = r["tt"] / r["t"]
    pilot_area = pilot.gw * pilot.gh
    cell_area = pilot_area * per_cell / seen
    total_area = max(pilot_area * pilot.nx * pilot.ny, 1e-300)
    return make_grid(extent, max(1.0, total_area / cell_area), 1.0)


@dataclass
class Targets:
    """What is searched for.

    df        target rows
    bbox      (x0, y0, x1, y1) column names of each target's bounding box
              (the same column twice for a point target)
    measure   (x, y, t) -> dict of output column -> expression over the
              target fields `t(name)`; must contain 'distance'
    order     tie-break columns after distance (smallest wins)
    payload   further target columns returned with the winner
    within    (rx0, ry0, rx1, ry1, t) -> condition for a target to be a
              candidate of a probe restricted to that rectangle

`t` maps a target column name to a Column, such as `F.col` on a joined row.
    is_point  targets are points (tighter lower bound from the candidate
              region's strips)
    prepare   (x, y, t) -> dict of helper fields computed once per candidate
              before `measure`, which reads them through `t`
    apart     (x, y, t) -> distances, all of them arrays; close to those of
              `measure`, which decides
    heights   (left, right) -> lowest and highest y that a target reaches
              between two values of x; without it, those of its bounding box
    """

    df: DataFrame
    bbox: tuple[str, str, str, str]
    measure: Callable[[Column, Column], dict[str, Column]]
    order: list[str]
    payload: list[str]
    within: Callable[[Column, Column, Column, Column], Column]
    is_point: bool
    apart: Callable[..., np.ndarray]
    prepare: Callable[..., dict[str, Column]] | None = None
    heights: Callable[[Column, Column], tuple[Column, Column]] | None = None


def node_targets(nodes: DataFrame, metric: Metric = EUCLIDEAN,
                 with_position: bool = False) -> Targets:
    """Road nodes (node_id, lon, lat) as targets; ties to the smallest id.
    With `with_position` the winner's lon and lat are returned as well. Of
    nodes at one position only that with the smallest id can win, so the
    others are left out, however many there are."""
    return Targets(
        df=nodes.groupBy("lon", "lat").agg(F.min("node_id").alias("node_id")).select("node_id", "lon", "lat"),
        bbox=("lon", "lat", "lon", "lat"),
        measure=lambda x, y, t: {"distance": metric.dist(x, y, t("lon"), t("lat"))},
        order=["node_id"],
        payload=["lon", "lat"] if with_position else [],
        within=lambda rx0, ry0, rx1, ry1, t: (t("lon") >= rx0) & (t("lon") <= rx1)
        & (t("lat") >= ry0) & (t("lat") <= ry1),
        is_point=True,
        apart=lambda x, y, t: metric.apart(x, y, t("lon"), t("lat")),
    )


def segment_fraction(x: Column, y: Column, t: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Position of the foot point of (x, y) along segment a-b, in [0, 1]."""
    ax, ay, bx, by = t("ax"), t("ay"), t("bx"), t("by_")
    vx, vy = bx - ax, by - ay
    len2 = vx * vx + vy * vy
    raw_f = ((x - ax) * vx + (y - ay) * vy) / len2
    f = F.when(len2 == 0, F.lit(0.0)).otherwise(F.least(F.greatest(raw_f, F.lit(0.0)), F.lit(1.0)))
    return {"_f": f}


def segment_measure(x: Column, y: Column, t: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Projection of (x, y) on segment a-b: foot point, distance, nearer node.
    Reads the fraction `_f` of `segment_fraction`."""
    ax, ay, bx, by = t("ax"), t("ay"), t("bx"), t("by_")
    vx, vy = bx - ax, by - ay
    f = t("_f")
    px = ax + f * vx
    py = ay + f * vy
    dx, dy = x - px, y - py
    return {
        "distance": F.sqrt(dx * dx + dy * dy),
        "px": px,
        "py": py,
        "node_id": F.when(f <= 0.5, t("src_id")).otherwise(t("dst_id")),
    }


def _segment_heights(left: Column, right: Column) -> tuple[Column, Column]:
    """Lowest and highest y of segment a-b between two values of x."""
    slope = (F.col("by_") - F.col("ay")) / F.nullif(F.col("bx") - F.col("ax"), F.lit(0.0))

    def at(x: Column) -> Column:
        return F.col("ay") + (F.least(F.greatest(x, F.col("_sx0")), F.col("_sx1")) - F.col("ax")) * slope

    low, high = F.least(at(left), at(right)), F.greatest(at(left), at(right))
    # A little more than the exact range, so that rounding loses no cell.
    return (F.coalesce(F.greatest(low - 1e-9, F.col("_sy0")), F.col("_sy0")),
            F.coalesce(F.least(high + 1e-9, F.col("_sy1")), F.col("_sy1")))


def _segment_apart(x: np.ndarray, y: np.ndarray, t: Callable[[str], np.ndarray]) -> np.ndarray:
    """Distances of positions to segments a-b."""
    ax, ay = t("ax"), t("ay")
    vx, vy, dx, dy = t("bx") - ax, t("by_") - ay, x - ax, y - ay
    len2 = vx * vx + vy * vy
    f = np.clip((dx * vx + dy * vy) / np.where(len2 == 0, 1.0, len2), 0.0, 1.0)
    return np.sqrt((dx - f * vx) ** 2 + (dy - f * vy) ** 2)


def segment_targets(edges: DataFrame, with_box: bool = False) -> Targets:
    """Road segments as targets; a segment is a candidate of a rectangle
    when its bounding box touches it; ties to the smallest (way_id, seq).
    With `with_box` the winner's bounding box (_sx0, _sy0, _sx1, _sy1) is
    returned as well."""
    df = edges.select(
        "way_id", "seq", "edge_id", "src_id", "dst_id", "ax", "ay", "bx", "by_",
        F.least("ax", "bx").alias("_sx0"), F.least("ay", "by_").alias("_sy0"),
        F.greatest("ax", "bx").alias("_sx1"), F.greatest("ay", "by_").alias("_sy1"),
    )
    return Targets(
        df=df,
        bbox=("_sx0", "_sy0", "_sx1", "_sy1"),
        measure=segment_measure,
        prepare=segment_fraction,
        heights=_segment_heights,
        order=["way_id", "seq"],
        payload=["edge_id", "node_id", "px", "py",
                 *(["_sx0", "_sy0", "_sx1", "_sy1"] if with_box else [])],
        within=lambda rx0, ry0, rx1, ry1, t: (t("_sx0") <= rx1) & (t("_sx1") >= rx0)
        & (t("_sy0") <= ry1) & (t("_sy1") >= ry0),
        is_point=False,
        apart=_segment_apart,
    )


def nearest(
    probes: DataFrame,
    targets: Targets,
    *,
    x: str = "x",
    y: str = "y",
    rect: tuple[str, str, str, str] | None = None,
    region: tuple[str, str, str, str] | None = None,
    metric: Metric = EUCLIDEAN,
    per_cell: float = 4.0,
) -> DataFrame:
    """For every probe row, the nearest target (ties by `targets.order`).

    With `rect`, a probe's candidates are only targets satisfying
    `targets.within` for the rectangle in those probe columns. `region`
    names probe columns of a rectangle known to contain every candidate of
    the probe (for instance the bounding box of the targets of its cell);
    the search then stops as soon as that region is covered; segments need one
    beside `rect`. Returns the
    probe columns plus `distance`, the order and payload columns. Probes
    without any candidate are absent.
    """
    bx0, by0, bx1, by1 = targets.bbox
    ext = targets.df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(bx0).alias("x0"), F.min(by0).alias("y0"),
        F.max(bx1).alias("x1"), F.max(by1).alias("y1"),
    ).first()
    probe_cols = probes.columns
    out_cols = ["distance", *targets.order, *[p for p in targets.payload if p not in targets.order]]
    if ext["n"] == 0:
        empty = probes.limit(0)
        for c in out_cols:
            empty = empty.withColumn(c, F.lit(None))
        return empty
    extent = (ext["x0"], ext["y0"], ext["x1"], ext["y1"])
    g = adaptive_grid(targets, extent, ext["n"], per_cell)

    def keyed(g: Grid, reach: int) -> DataFrame:
        """Targets with every grid cell (_tcx, _tcy) that lies at most `reach`
        cells beside one they pass through, column by column."""
        columns = F.sequence(g.cx(F.col(bx0)) - reach, g.cx(F.col(bx1)) + reach)
        rows = targets.df.withColumn("_target", F.monotonically_increasing_id()).withColumn("_tcx", F.explode(columns))
        low, high = F.col(by0), F.col(by1)
        if targets.heights:
            low, high = targets.heights(g.left(F.col("_tcx") - reach), g.left(F.col("_tcx") + reach + 1))
        return rows.withColumn("_tcy", F.explode(F.sequence(g.cy(low) - reach, g.cy(high) + reach)))

    px, py = F.col(x), F.col(y)
    bounded = region or rect
    if bounded:
        r0, r1, r2, r3 = (F.col(c) for c in bounded)
        qx0, qy0 = F.greatest(r0, F.lit(g.gx0)), F.greatest(r1, F.lit(g.gy0))
        qx1, qy1 = F.least(r2, F.lit(g.gx1)), F.least(r3, F.lit(g.gy1))
    else:
        qx0, qy0, qx1, qy1 = (F.lit(v) for v in (g.gx0, g.gy0, g.gx1, g.gy1))
    # A compact id per probe: candidates are grouped by this one long instead
    # of by all probe columns. It is stored, as several steps read it.
    p = probes.select(
        *probe_cols, qx0.alias("_qx0"), qy0.alias("_qy0"), qx1.alias("_qx1"), qy1.alias("_qy1"),
        F.monotonically_increasing_id().alias("_pk"),
    ).where((F.col("_qx0") <= F.col("_qx1")) & (F.col("_qy0") <= F.col("_qy1")) & px.isNotNull() & py.isNotNull())
    p = materialize(p, "probes")
    state_cols = p.columns

    def candidate(t: Callable[[str], Column]) -> Column:
        m = targets.measure(px, py, t)
        fields = [m["distance"].alias("distance")]
        fields += [t(c).alias(c) for c in targets.order]
        fields += [(m[c] if c in m else t(c)).alias(c)
                   for c in targets.payload if c not in targets.order]
        return F.struct(*fields)

    def candidates(joined: DataFrame) -> Column:
        ok = targets.within(*(F.col(c) for c in rect), F.col) if rect else F.lit(True)
        return F.when(F.col("_tcx").isNotNull() & ok, candidate(F.col))

    def best_of(joined: DataFrame, keep: list[str]) -> DataFrame:
        if targets.prepare:
            extra = targets.prepare(px, py, F.col)
            joined = joined.select("*", *[v.alias(k) for k, v in extra.items()])
        carried = [F.first(c).alias(c) for c in keep if c != "_pk"]
        return joined.groupBy("_pk").agg(F.min(candidates(joined)).alias("_best"), *carried)

    # The strip bound needs every candidate inside the candidate region: true
    # for point targets, and for any target when the region is the targets' own
    # extent or a given region.
    strips = targets.is_point or region is not None or rect is None

    def search_around(p: DataFrame, g: Grid) -> DataFrame:
        """The best target of the 3 x 3 cells around each probe, and whether it is final.

        Arrays find the targets that can be the nearest, mostly one. These alone
        are measured exactly, with their ties.
        """
        p = p.select(*state_cols, g.cx(px).alias("_hx"), g.cy(py).alias("_hy"))
        near = near_targets(p, keyed(g, 0), targets.apart, metric.slack, x, y, targets.within if rect else None, rect or ())

        columns = set(targets.df.columns)

        def prepared(c: Column) -> Column:
            extra = targets.prepare(px, py, c.getField) if targets.prepare else {}
            return F.struct(c.alias("_t"), *[v.alias(k) for k, v in extra.items()])

        def measured(c: Column) -> Column:
            return candidate(lambda name: c["_t"][name] if name in columns else c[name])

        best = F.array_min(F.transform(F.transform("_near", prepared), measured))
        state = near.select(
            *state_cols, "_hx", "_hy", best.alias("_best"), F.lit(1).alias("_R"),
            g.cx(F.col("_qx0")).alias("_qlx"), g.cx(F.col("_qx1")).alias("_qhx"),
            g.cy(F.col("_qy0")).alias("_qly"), g.cy(F.col("_qy1")).alias("_qhy"))
        return materialize(_settle(state, g, metric, strips, x, y).select(*state_cols, "_best", "_done"), "near-state")

    state = search_around(p, g)
    found, pending = state.where("_done"), state.where(~F.col("_done"))
    # A probe with a rectangle is mostly left because its candidates are far
    # away, where wider cells don't reach either.
    if not rect and not pending.isEmpty():
        state = search_around(pending.select(*state_cols), g.wider(WIDER))
        found, pending = found.unionByName(state.where("_done")), state.where(~F.col("_done"))
    found = found.select(*state_cols, "_best")
    if not pending.isEmpty():
        tcells = materialize(keyed(g, 0), "near-targets")
        near = _cells_in_reach(pending.select(*state_cols, "_best"), tcells, g, metric, px, py, rect)
        # Stored targets look small, but they are too many to broadcast.
        joined = near.join(tcells.hint("merge"), (F.col("_fx") == F.col("_tcx")) & (F.col("_fy") == F.col("_tcy")))
        found = found.unionByName(best_of(joined, state_cols).select(*state_cols, "_best"))
    found = found.where(F.col("_best").isNotNull())
    return found.select(*probe_cols, *[F.col(f"_best.{c}").alias(c) for c in out_cols])


def _cells_in_reach(probes: DataFrame, tcells: DataFrame, g: Grid, metric: Metric, px: Column, py: Column,
                    rect: tuple[str, str, str, str] | None) -> DataFrame:
    """The occupied grid cells (_fx, _fy) that may hold each probe's nearest target.

    Sixteen cells make up a cell of the next coarser level. From the coarsest
    level, a single cell, down to the grid, every probe goes on with those
    occupied parts that begin no farther away than some other part, or its
    best candidate so far, reaches.
    """
    occupied = materialize(tcells.select("_tcx", "_tcy").distinct(), "near-occupied")
    levels = (max(g.nx, g.ny) - 1).bit_length() + 1 >> 1
    # Results of grid arithmetic are exact to a part of a cell.
    dx, dy = g.gw * 1e-6, g.gh * 1e-6
    state = [c for c in probes.columns if c != "_best"]
    near = probes.withColumn("_ub", F.coalesce("_best.distance", F.lit(float("inf")))).drop("_best")
    near = near.withColumn("_fx", F.lit(0)).withColumn("_fy", F.lit(0))
    for k in range(levels - 1, -1, -1):
        part = occupied.select(F.shiftright("_tcx", 2 * k).alias("_cx"), F.shiftright("_tcy", 2 * k).alias("_cy")).distinct()
        part = part.withColumn("_fx", F.shiftright("_cx", 2)).withColumn("_fy", F.shiftright("_cy", 2))
        if ((g.nx >> 2 * k) + 1) * ((g.ny >> 2 * k) + 1) <= 50_000:
            part = F.broadcast(part)
        left, right = (g.left((F.col("_cx") + i) * F.lit(float(4**k))) for i in (0, 1))
        bottom, top = (g.bottom((F.col("_cy") + i) * F.lit(float(4**k))) for i in (0, 1))
        box = (left - dx, bottom - dy, right + dx, top + dy)
        near = near.join(part, ["_fx", "_fy"]).where(
            (box[0] <= F.col("_qx1")) & (box[2] >= F.col("_qx0")) & (box[1] <= F.col("_qy1")) & (box[3] >= F.col("_qy0")))
        reaches = metric.rect_upper_bound(px, py, *box)
        if rect:  # only what lies inside it surely has a candidate
            r = [F.col(c) for c in rect]
            reaches = F.when((box[0] >= r[0]) & (box[1] >= r[1]) & (box[2] <= r[2]) & (box[3] <= r[3]), reaches)
        near = near.withColumn("_lb", metric.rect_lower_bound(px, py, *box)).withColumn("_reach", reaches)
        least = F.least(F.col("_ub"), F.min("_reach").over(Window.partitionBy("_pk")))
        near = near.withColumn("_ub", least).where(F.col("_lb") <= F.col("_ub") * (1 + 1e-12) + metric.slack)
        near = near.select(*state, "_ub", F.col("_cx").alias("_fx"), F.col("_cy").alias("_fy"))
    return near


def _settle(state: DataFrame, g: Grid, metric: Metric, is_point: bool, x: str,
            y: str) -> DataFrame:
    """Mark probes whose best candidate is proven nearest (`_done`)."""
    px, py = F.col(x), F.col(y)
    R = F.col("_R")
    sx_lo = F.greatest(F.col("_hx") - R, F.col("_qlx"))
    sx_hi = F.least(F.col("_hx") + R, F.col("_qhx"))
    sy_lo = F.greatest(F.col("_hy") - R, F.col("_qly"))
    sy_hi = F.least(F.col("_hy") + R, F.col("_qhy"))
    complete = (sx_lo <= F.col("_qlx")) & (sx_hi >= F.col("_qhx")) & (
        sy_lo <= F.col("_qly")) & (sy_hi >= F.col("_qhy"))
    s_left, s_right = g.left(sx_lo), g.left(sx_hi + 1)
    s_bottom, s_top = g.bottom(sy_lo), g.bottom(sy_hi + 1)
    lb = metric.rect_lower_bound
    inf = F.lit(float("inf"))
    qx0, qy0, qx1, qy1 = F.col("_qx0"), F.col("_qy0"), F.col("_qx1"), F.col("_qy1")
    if is_point:
        # Unsearched candidates lie in the candidate region minus the block:
        # up to four strips.
        strips = [
            F.when(sx_lo > F.col("_qlx"), lb(px, py, qx0, qy0, s_left, qy1)),
            F.when(sx_hi < F.col("_qhx"), lb(px, py, s_right, qy0, qx1, qy1)),
            F.when(sy_lo > F.col("_qly"),
                   lb(px, py, F.greatest(qx0, s_left), qy0, F.least(qx1, s_right), s_bottom)),
            F.when(sy_hi < F.col("_qhy"),
                   lb(px, py, F.greatest(qx0, s_left), s_top, F.least(qx1, s_right), qy1)),
        ]
        bound = F.least(*[F.coalesce(s, inf) for s in strips])
    else:
        # An unsearched segment does not touch the searched block, so it is
        # at least as far as the block's boundary.
        in_block = (px >= s_left) & (px <= s_right) & (py >= s_bottom) & (py <= s_top)
        to_edge = F.least(px - s_left, s_right - px, py - s_bottom, s_top - py)
        if metric.name == "euclidean":
            bound = F.when(in_block, to_edge).otherwise(F.lit(0.0))
        else:
            bound = F.lit(0.0)
    best = F.col("_best.distance")
    proven = best.isNotNull() & (best < bound * F.lit(1 - 1e-12) - F.lit(metric.slack))
    return state.withColumn("_done", complete | proven)
