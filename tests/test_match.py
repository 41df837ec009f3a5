"""Partitioned, exhaustive and segment matching against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadsnap.config import Bounds, MatchConfig
from roadsnap.operators import cells as C
from roadsnap.operators import match as M
from roadsnap.operators.nearest import HAVERSINE, nearest, segment_targets
from roadsnap.session import materialize

BOUNDS = Bounds(min_x=0.0, min_y=0.0, max_x=1.0, max_y=1.0)
CFG = MatchConfig(bounds=BOUNDS, ext=0.04, capacity=6, depth=6)


def _points(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a dense cluster, a sparse rest and a few points off the bounds
        if i % 3 == 0:
            x, y = 0.3 + rnd.random() * 0.05, 0.6 + rnd.random() * 0.05
        elif i % 17 == 0:
            x, y = 1.0 + rnd.random() * 0.1, rnd.random()
        else:
            x, y = rnd.random(), rnd.random()
        rows.append(("b1", f"t{i // 5}_{i % 5 + 1}", round(x, 4), round(y, 4)))
    # a repeated point id with another position (reused trajectory id)
    rows.append(("b1", "t0_1", 0.9, 0.1))
    return rows


def _nodes(n, seed):
    rnd = random.Random(seed)
    rows = [(i + 1, round(rnd.random() * 0.9, 3), round(rnd.random() * 0.9, 3)) for i in range(n)]
    # stacked nodes: the same position under two ids
    rows.append((1000, rows[0][1], rows[0][2]))
    return rows


def _brute_nodes(points, nodes, leaves):
    best = {}
    for b, pid, x, y in points:
        holders = [c for c in leaves if c["x0"] <= x <= c["x1"] and c["y0"] <= y <= c["y1"]]
        for c in holders:
            for nid, lon, lat in nodes:
                if c["x0"] <= lon <= c["x1"] and c["y0"] <= lat <= c["y1"]:
                    d = math.sqrt((x - lon) ** 2 + (y - lat) ** 2)
                    key = (b, pid)
                    if key not in best or (d, nid) < best[key]:
                        best[key] = (d, nid)
    return {k: (v[1], v[0]) for k, v in best.items()}


def _frames(spark, points, nodes):
    p = spark.createDataFrame(points, "batch string, point_id string, x double, y double")
    n = spark.createDataFrame(nodes, "node_id long, lon double, lat double")
    return p, n


@pytest.mark.parametrize("seed", [1, 2])
def test_match_nodes_equals_brute_force(spark, seed):
    points, nodes = _points(150, seed), _nodes(40, seed + 10)
    p, n = _frames(spark, points, nodes)
    leaves = C.build_quadtree(p, CFG)
    want = _brute_nodes(points, nodes, [r.asDict() for r in leaves.collect()])
    got = {(r.batch, r.point_id): (r.node_id, r.distance)
           for r in M.match_nodes(p, n, leaves).collect()}
    assert got.keys() == want.keys()
    for k, (nid, d) in want.items():
        assert got[k][0] == nid, k
        assert got[k][1] == pytest.approx(d, abs=1e-12)


def test_match_nodes_on_a_grid_model(spark):
    points, nodes = _points(120, 5), _nodes(25, 6)
    p, n = _frames(spark, points, nodes)
    grid = C.build_grid(spark, 5, 4, BOUNDS, 0.03)
    want = _brute_nodes(points, nodes, [r.asDict() for r in grid.collect()])
    got = {(r.batch, r.point_id): (r.node_id, r.distance)
           for r in M.match_nodes(p, n, grid).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}


def test_match_exhaustive_equals_brute_force(spark):
    points, nodes = _points(100, 3), _nodes(30, 4)
    p, n = _frames(spark, points, nodes)
    got = {r.point_id: r.node_id for r in M.match_exhaustive(p, n).collect()}
    want = {}
    for _, pid, x, y in points:
        for nid, lon, lat in nodes:
            d = math.sqrt((x - lon) ** 2 + (y - lat) ** 2)
            if pid not in want or (d, nid) < want[pid]:
                want[pid] = (d, nid)
    assert got == {k: v[1] for k, v in want.items()}


def test_tie_goes_to_smallest_node_id(spark):
    p = spark.createDataFrame([("b", "a_1", 0.5, 0.5)], "batch string, point_id string, x double, y double")
    n = spark.createDataFrame([(2, 0.5, 0.6), (1, 0.6, 0.5)], "node_id long, lon double, lat double")
    leaves = C.build_quadtree(p, CFG.with_(ext=0.2))
    (row,) = M.match_nodes(p, n, leaves).collect()
    assert row.node_id == 1


def test_points_in_cells_without_nodes_are_absent(spark):
    p = spark.createDataFrame([("b", "a_1", 0.1, 0.1), ("b", "a_2", 0.9, 0.9)],
                              "batch string, point_id string, x double, y double")
    n = spark.createDataFrame([(7, 0.12, 0.1)], "node_id long, lon double, lat double")
    grid = C.build_grid(spark, 2, 2, BOUNDS, 0.0)
    got = [(r.point_id, r.node_id) for r in M.match_nodes(p, n, grid).collect()]
    assert got == [("a_1", 7)]


def test_haversine_matches_brute_force(spark):
    points, nodes = _points(60, 8), _nodes(20, 9)
    p, n = _frames(spark, points, nodes)
    leaves = C.build_quadtree(p, CFG)
    got = {(r.batch, r.point_id): r.node_id
           for r in M.match_nodes(p, n, leaves, metric=HAVERSINE).collect()}

    def hav(x, y, lon, lat):
        p1, p2 = math.radians(y), math.radians(lat)
        a = (math.sin(math.radians(lat - y) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon - x) / 2) ** 2)
        return 2 * 6_371_000.0 * math.asin(math.sqrt(min(a, 1.0)))

    rects = [r.asDict() for r in leaves.collect()]
    want = {}
    for b, pid, x, y in points:
        for c in rects:
            if not (c["x0"] <= x <= c["x1"] and c["y0"] <= y <= c["y1"]):
                continue
            for nid, lon, lat in nodes:
                if c["x0"] <= lon <= c["x1"] and c["y0"] <= lat <= c["y1"]:
                    d = hav(x, y, lon, lat)
                    if (b, pid) not in want or (d, nid) < want[(b, pid)]:
                        want[(b, pid)] = (d, nid)
    assert got == {k: v[1] for k, v in want.items()}


def test_match_edges_equals_brute_force(spark):
    rnd = random.Random(4)
    nodes = [(i + 1, round(rnd.random(), 3), round(rnd.random(), 3)) for i in range(30)]
    pos = {nid: (x, y) for nid, x, y in nodes}
    edges = []
    for w in range(10):
        ids = rnd.sample(range(1, 31), 3)
        for s, (a, b) in enumerate(zip(ids, ids[1:])):
            (ax, ay), (bx, by) = pos[a], pos[b]
            edges.append((w, s + 1, f"{w}-{s + 1}", a, b, ax, ay, bx, by))
    # a zero-length segment
    edges.append((99, 1, "99-1", 1, 1, pos[1][0], pos[1][1], pos[1][0], pos[1][1]))
    points = _points(80, 12)
    p = spark.createDataFrame(points, "batch string, point_id string, x double, y double")
    e = spark.createDataFrame(
        edges, "way_id long, seq int, edge_id string, src_id long, dst_id long, "
               "ax double, ay double, bx double, by_ double")
    leaves = C.build_quadtree(p, CFG)
    rects = [r.asDict() for r in leaves.collect()]
    want = {}
    for b, pid, x, y in points:
        for c in rects:
            if not (c["x0"] <= x <= c["x1"] and c["y0"] <= y <= c["y1"]):
                continue
            for w, s, eid, src, dst, ax, ay, bx, by in edges:
                if not (min(ax, bx) <= c["x1"] and max(ax, bx) >= c["x0"]
                        and min(ay, by) <= c["y1"] and max(ay, by) >= c["y0"]):
                    continue
                vx, vy = bx - ax, by - ay
                l2 = vx * vx + vy * vy
                t = 0.0 if l2 == 0 else min(max(((x - ax) * vx + (y - ay) * vy) / l2, 0.0), 1.0)
                px, py = ax + t * vx, ay + t * vy
                d = math.sqrt((x - px) ** 2 + (y - py) ** 2)
                node = src if t <= 0.5 else dst
                if (b, pid) not in want or (d, w, s) < want[(b, pid)][:3]:
                    want[(b, pid)] = (d, w, s, eid, node)
    got = {(r.batch, r.point_id): (r.edge_id, r.node_id) for r in M.match_edges(p, e, leaves).collect()}
    assert got == {k: (v[3], v[4]) for k, v in want.items()}


def test_result_does_not_depend_on_partitioning(spark):
    points, nodes = _points(90, 21), _nodes(25, 22)
    p, n = _frames(spark, points, nodes)
    leaves = C.build_quadtree(p, CFG)
    a = sorted(M.match_nodes(p, n, leaves).collect())
    b = sorted(M.match_nodes(p.repartition(7), n.repartition(3), leaves).collect())
    assert a == b
    assert M.match_nodes(p, n, leaves).groupBy("batch", "point_id").count().where(F.col("count") > 1).count() == 0


def test_stacked_nodes_on_a_wide_map(spark):
    # made-up towns far apart, one with thousands of nodes at one position
    rnd = random.Random(3)
    nodes = [(5000 - k, 10.0, 10.0) for k in range(4000)]
    nodes += [(10_000 + k, t + rnd.random() * 0.01, t + rnd.random() * 0.01) for t in (0.0, 10.0, 150.0) for k in range(60 * int(t), 60 * int(t) + 60)]
    points = [("b", f"p{k}", rnd.choice([0.0, 9.999, 150.0, 80.0]) + rnd.random() * 0.01, rnd.choice([0.0, 9.999, 150.0]) + rnd.random() * 0.01)
              for k in range(200)]
    got = {r.point_id: (r.node_id, r.distance) for r in M.match_exhaustive(*_frames(spark, points, nodes)).collect()}
    for _, p, x, y in points:
        d, n = min((math.sqrt((x - u) ** 2 + (y - v) ** 2), n) for n, u, v in nodes)
        assert got[p] == (n, pytest.approx(d, abs=1e-12))


def test_long_segments(spark):
    # made-up roads across the whole map, steep, flat and upright, and short ones
    rnd = random.Random(9)
    ends = [(0, 0, 1, 1), (0, 1, 1, 0), (0.5, 0, 0.5, 1), (0, 0.25, 1, 0.25), (0.3, 0.3, 0.3, 0.3)]
    ends += [(x, y, x + rnd.random() * 0.01, y - rnd.random() * 0.01) for x, y in ((rnd.random(), rnd.random()) for _ in range(800))]
    rows = [(k, 1, f"{k}-1", k, k + 1, *map(float, e), None) for k, e in enumerate(ends)]
    edges = spark.createDataFrame(rows, "way_id long, seq int, edge_id string, src_id long, dst_id long, ax double, ay double, bx double, by_ double, highway string")
    points = spark.createDataFrame([(k, rnd.random(), rnd.random()) for k in range(300)], "id long, x double, y double")
    got = nearest(points, segment_targets(edges)).collect()
    assert len(got) == 300
    for r in got:
        best = []
        for k, (ax, ay, bx, by) in enumerate(ends):
            size = (bx - ax) ** 2 + (by - ay) ** 2
            t = min(1, max(0, ((r.x - ax) * (bx - ax) + (r.y - ay) * (by - ay)) / size)) if size else 0
            best.append((math.hypot(r.x - ax - t * (bx - ax), r.y - ay - t * (by - ay)), k))
        assert (r.distance, r.way_id) == (pytest.approx(min(best)[0], abs=1e-12), min(best)[1])


def test_points_between_one_and_two_extensions_need_no_cells(spark, monkeypatch):
    # made-up points beside a single node, inside the bounds and just outside
    points = [("b", f"p{k}", 0.5 + 0.07 * math.cos(k), 0.5 + 0.07 * math.sin(k)) for k in range(40)]
    p, n = _frames(spark, points, [(1, 0.5, 0.5), (2, 1.0, 0.2)])
    outside = ("b", "q", 1.03, 0.25)
    p = p.union(spark.createDataFrame([outside], p.schema))
    leaves = C.build_quadtree(p, CFG)
    looked_up, real = [], M.containing_cells
    monkeypatch.setattr(M, "containing_cells", lambda rows, cells: looked_up.append(rows.count()) or real(rows, cells))
    got = {r.point_id: r.node_id for r in M.match_nodes(p, n, leaves, tiled=CFG).collect()}
    assert got == {k: v[0] for k, v in ((i[1], j) for i, j in _brute_nodes(
        [*points, outside], [(1, 0.5, 0.5), (2, 1.0, 0.2)], [r.asDict() for r in leaves.collect()]).items())}
    assert looked_up == [0]


@pytest.mark.parametrize("tree", ["quad", "kd", "str"])
def test_cells_that_leave_no_gaps(spark, tree):
    points, nodes = _points(200, 31), _nodes(30, 32)
    p, n = _frames(spark, points, nodes)
    known = {"tiled": CFG}
    if tree == "quad":
        leaves = C.build_quadtree(p, CFG)
    elif tree == "kd":
        leaves = C.widen(C.build_kdtree(p, CFG), CFG.ext)
    else:
        leaves, known = C.widen(C.build_strtree(p, CFG.capacity, ["point_id"]), CFG.ext), {"packed": CFG.ext}
    want = _brute_nodes(points, nodes, [r.asDict() for r in leaves.collect()])
    got = {(r.batch, r.point_id): r.node_id for r in M.match_nodes(p, n, leaves, **known).collect()}
    assert got == {k: v[0] for k, v in want.items()}


def test_crowded_targets_are_not_gathered(spark, monkeypatch):
    """Pairs of one crowded spot stay rows: nothing stored holds a cell's targets in an array."""
    from roadsnap.operators import nearest as N

    stored = []
    monkeypatch.setattr(N, "materialize", lambda df, label: stored.append(df) or materialize(df, label))
    roads = [(w, 0, f"{w}_0", 2 * w, 2 * w + 1, 0.5, 0.5, 0.5 + (w % 50) / 1e4, 0.51) for w in range(300)]
    roads.append((300, 0, "300_0", 600, 601, 0.0, 0.0, 1.0, 0.0))
    edges = spark.createDataFrame(
        roads, "way_id long, seq int, edge_id string, src_id long, dst_id long, ax double, ay double, bx double, by_ double")
    probes = spark.createDataFrame([(1, 0.5, 0.49), (2, 0.5, 0.505), (3, 0.2, 0.1)], "id int, x double, y double")
    got = {r.id: (r.way_id, r.distance) for r in nearest(probes, segment_targets(edges)).collect()}
    # All segments of the fan start at (0.5, 0.5); every fiftieth goes straight up.
    assert got == {1: (0, pytest.approx(0.01)), 2: (0, 0.0), 3: (300, pytest.approx(0.1))}
    assert stored and not [c for df in stored for c, kind in df.dtypes if kind.startswith("array")]


def test_few_points_between_sparse_nodes_go_through_all_levels(spark, monkeypatch):
    from roadsnap.operators import nearest as N

    left, real = [], N._cells_in_reach
    monkeypatch.setattr(N, "_cells_in_reach", lambda probes, *rest: left.append(probes.count()) or real(probes, *rest))
    rnd = random.Random(5)
    nodes = [(i, rnd.gauss(0.5, 0.1), rnd.gauss(0.5, 0.1)) if i % 3 else (i, rnd.random(), rnd.random()) for i in range(3000)]
    points = [("b", str(i), rnd.random(), rnd.random()) for i in range(400)]
    p, n = _frames(spark, points, nodes)
    got = {r.point_id: r.node_id for r in M.match_exhaustive(p, n).collect()}
    assert got == {i: min((math.sqrt((x - a) ** 2 + (y - b) ** 2), k) for k, a, b in nodes)[1] for _, i, x, y in points}
    assert sum(left) < 100


def test_tiles_find_the_nearest_targets_across_their_borders_and_in_parts(spark, monkeypatch):
    """Every probe gets the nearest targets of the 3 x 3 cells around it, ties
    included and each once, as from measuring all pairs."""
    from roadsnap.operators import tiles

    monkeypatch.setattr(tiles, "PROBES", 40)
    monkeypatch.setattr(tiles, "PAIRS", 30)
    draw = random.Random(8)
    spots = [(float(k), draw.randint(0, 280) / 4, draw.randint(0, 280) / 4) for k in range(900)]
    seekers = [(k, draw.randint(100, 160) / 4, draw.randint(100, 160) / 4) for k in range(300)]
    cell = lambda v: F.floor(v).cast("int")
    apart = lambda x, y, t: ((x - t("tx")) ** 2 + (y - t("ty")) ** 2) ** 0.5
    targets = spark.createDataFrame(spots, "id double, tx double, ty double").withColumn("_target", F.col("id").cast("long"))
    targets = targets.select("*", cell("tx").alias("_tcx"), cell("ty").alias("_tcy"))
    probes = spark.createDataFrame(seekers, "_pk long, x double, y double").select("*", cell("x").alias("_hx"), cell("y").alias("_hy"))
    near = tiles.near_targets(probes, targets.union(targets), apart, 1e-9, "x", "y")
    got = {r["_pk"]: sorted(t["id"] for t in r["_near"]) for r in near.collect()}
    for k, x, y in seekers:
        around = [(math.hypot(x - tx, y - ty), i) for i, tx, ty in spots if abs(int(tx) - int(x)) < 2 and abs(int(ty) - int(y)) < 2]
        least = min(around, default=(0.0, 0))[0]
        assert got[k] == sorted(i for d, i in around if d <= least + 1e-9)
