"""Grid and tree cells: edge cases, tiling and errors."""

import random

import pytest
from pyspark.sql import functions as F

from roadsnap.config import Bounds, MatchConfig
from roadsnap.operators import assign as A
from roadsnap.operators import cells as C
from roadsnap.functions.ranking import nth_values
from roadsnap.operators.assign import assign_points, bucket_grid, containing_cells, exploded_cells

SQUARE = Bounds(min_x=0.0, min_y=0.0, max_x=4.0, max_y=4.0)
SHIFTED = Bounds(min_x=0.5, min_y=0.0, max_x=4.5, max_y=4.0)


def _pt(spark, x, y):
    return spark.createDataFrame([("p", float(x), float(y))], "point_id string, x double, y double")


def _pids_by_arithmetic(spark, bounds, ext, x, y):
    return sorted(r.pid for r in C.grid_assign(_pt(spark, x, y), bounds, 4, 4, ext).collect())


def _pids_by_join(spark, bounds, ext, x, y):
    grid = C.build_grid(spark, 4, 4, bounds, ext)
    return sorted(r.pid for r in assign_points(_pt(spark, x, y), grid).collect())


@pytest.mark.parametrize("bounds, ext, x, y, want", [
    (SQUARE, 0.0, 2, 2.5, ["i1-j2", "i2-j2"]),  # on a shared edge
    (SQUARE, 0.0, 4, 4, ["i3-j3"]),  # corner of the model
    (SHIFTED, 0.0, 1, 2.5, ["i0-j2"]),  # origin not a multiple of the width
    (SQUARE, 0.0, 9, 9, []),  # outside
    (SQUARE, 1.2, 0.5, 0.5, ["i0-j0", "i0-j1", "i1-j0", "i1-j1"]),  # wide extension
])
def test_grid_assignment_edge_cases(spark, bounds, ext, x, y, want):
    assert _pids_by_arithmetic(spark, bounds, ext, x, y) == want
    assert _pids_by_join(spark, bounds, ext, x, y) == want


def test_grid_arithmetic_equals_range_join(spark):
    rnd = random.Random(3)
    rows = [(f"p{i}", rnd.uniform(-0.5, 4.5), rnd.uniform(-0.5, 4.5)) for i in range(400)]
    pts = spark.createDataFrame(rows, "point_id string, x double, y double")
    for ext in (0.0, 0.3, 1.1):
        grid = C.build_grid(spark, 4, 4, SQUARE, ext)
        a = sorted((r.point_id, r.pid) for r in C.grid_assign(pts, SQUARE, 4, 4, ext).collect())
        b = sorted((r.point_id, r.pid) for r in assign_points(pts, grid).collect())
        held = containing_cells(pts, grid).select("point_id", F.explode("_cells.pid").alias("pid"))
        c = sorted((r.point_id, r.pid) for r in held.collect())
        assert a == b == c


def test_grid_errors(spark):
    with pytest.raises(ValueError):
        C.build_grid(spark, 0, 3, SQUARE, 0.1)
    with pytest.raises(ValueError):
        C.build_grid(spark, 3, 3, SQUARE, -0.1)
    grid = C.build_grid(spark, 3, 3, SQUARE, 0.1)
    with pytest.raises(ValueError):
        C.grid_get_cell(grid, 3, 3, pid="i3-j0")
    with pytest.raises(ValueError):
        C.grid_get_cell(grid, 3, 3, pid="x1-y1")
    assert C.grid_get_cell(grid, 3, 3, pid="i2-j1").count() == 1


def _sample(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 2:
            rows.append((rnd.uniform(1.0, 1.2), rnd.uniform(2.0, 2.3)))
        else:
            rows.append((rnd.uniform(-0.2, 4.2), rnd.uniform(0, 4)))
    rows += [(3.0, 3.0)] * 30  # stacked points never split below capacity
    return spark.createDataFrame(rows, "x double, y double"), rows


def test_quadtree_tiles_the_bounds_and_counts_the_sample(spark):
    cfg = MatchConfig(bounds=SQUARE, ext=0.05, capacity=20, depth=8)
    df, rows = _sample(spark, 500, 1)
    leaves = C.build_quadtree(df, cfg).collect()
    area = sum((r.max_x - r.min_x) * (r.max_y - r.min_y) for r in leaves)
    assert area == pytest.approx(SQUARE.width * SQUARE.height)
    inside = sum(1 for x, y in rows if 0 <= x <= 4 and 0 <= y <= 4)
    assert sum(r.sample_points for r in leaves) == inside
    for r in leaves:
        assert r.sample_points <= cfg.capacity or r.depth == cfg.depth
        assert r.x0 == pytest.approx(r.min_x - cfg.ext) and r.y1 == pytest.approx(r.max_y + cfg.ext)
    assert len({r.pid for r in leaves}) == len(leaves)


def test_quadtree_root_only_and_errors(spark):
    cfg = MatchConfig(bounds=SQUARE, ext=0.0, capacity=10, depth=4)
    few = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0)], "x double, y double")
    (root,) = C.build_quadtree(few, cfg).collect()
    assert root.pid == "r" and root.depth == 0
    outside = spark.createDataFrame([(9.0, 9.0)], "x double, y double")
    with pytest.raises(ValueError):
        C.build_quadtree(outside, cfg)
    with pytest.raises(ValueError):
        MatchConfig(bounds=SQUARE, ext=-1.0)
    leaves = C.build_quadtree(few, cfg)
    with pytest.raises(ValueError):
        C.quadtree_get_cell(leaves, cfg, ["r-nw-xx"])


def test_quadtree_cells_by_a_table_of_ids(spark):
    cfg = MatchConfig(bounds=SQUARE, ext=0.5, capacity=1, depth=4)
    points = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.5, 0.5)], "x double, y double")
    leaves = C.build_quadtree(points, cfg)
    ids = leaves.select("pid").union(spark.createDataFrame([("r",), ("r",)], "pid string"))
    got = {r.pid: r for r in C.quadtree_get_cell(leaves, cfg, ids).collect()}
    assert set(got) == {r.pid for r in leaves.collect()} | {"r"}
    assert got["r"].depth == 0 and got["r"].x0 == got["r"].min_x - 0.5
    with pytest.raises(ValueError, match="r-nw-xx"):
        C.quadtree_get_cell(leaves, cfg, ids.union(spark.createDataFrame([("r-nw-xx",)], "pid string")))


def test_quadtree_path_ids(spark):
    cfg = MatchConfig(bounds=SQUARE, ext=0.0, capacity=1, depth=1)
    pts = spark.createDataFrame([(0.5, 3.5), (3.5, 3.5), (0.5, 0.5), (3.5, 0.5)] * 2, "x double, y double")
    got = {r.pid: (r.min_x, r.min_y) for r in C.build_quadtree(pts, cfg).collect()}
    assert got == {"r-nw": (0.0, 2.0), "r-ne": (2.0, 2.0), "r-sw": (0.0, 0.0), "r-se": (2.0, 0.0)}


def test_kdtree_and_strtree_cover_the_sample(spark):
    cfg = MatchConfig(bounds=SQUARE, ext=0.0, capacity=40, depth=12)
    df, rows = _sample(spark, 300, 2)
    inside = [(x, y) for x, y in rows if 0 <= x <= 4 and 0 <= y <= 4]
    kd = C.build_kdtree(df, cfg).collect()
    assert sum(r.points for r in kd) == len(inside)
    assert sum((r.max_x - r.min_x) * (r.max_y - r.min_y) for r in kd) == pytest.approx(16.0)
    keyed = df.withColumn("k", F.monotonically_increasing_id())
    pages = C.build_strtree(keyed, 40, ["k"]).collect()
    assert sum(r.points for r in pages) == len(rows)
    assert all(r.points <= 40 for r in pages)


def _halved(points, pid="0", depth=0, capacity=40):
    axis, n = depth % 2, len(points)
    values = sorted(p[axis] for p in points)
    if n <= capacity or values[0] == values[-1]:
        return {pid: n}
    middle = values[(n + 1) // 2 - 1]
    sides = [p for p in points if p[axis] <= middle], [p for p in points if p[axis] > middle]
    return {k: v for i, side in enumerate(sides) for k, v in _halved(side, f"{pid}{i}", depth + 1, capacity).items()}


def test_kdtree_splits_at_exact_medians(spark):
    df, rows = _sample(spark, 400, 5)
    got = C.build_kdtree(df, MatchConfig(bounds=SQUARE, ext=0.0, capacity=40)).collect()
    assert {r.pid: r.points for r in got} == _halved([(x, y) for x, y in rows if 0 <= x <= 4 and 0 <= y <= 4])


def test_nth_values_of_uneven_parts(spark):
    rnd = random.Random(8)
    parts = {
        "close": [1.0 + k * 2.0**-52 for k in range(50)],
        "equal": [3.5] * 9,
        "far": [-1e9, 0.0, 1e-9, 2e-9, 1e9],
        "many": [rnd.choice([rnd.gauss(0, 1), 0.25]) for _ in range(5000)],
        "one": [7.0],
    }
    rows = spark.createDataFrame([(p, v) for p, vs in parts.items() for v in vs], "part string, v double")
    for share in (0.0, 0.5, 0.77, 1.0):
        n = {p: max(1, round(share * len(vs))) for p, vs in parts.items()}
        wanted = spark.createDataFrame([(p, n[p], min(vs), max(vs)) for p, vs in parts.items()],
                                       "part string, n long, low double, high double")
        got = {r.part: r.v for r in nth_values(rows, "part", "v", wanted).collect()}
        assert got == {p: sorted(vs)[n[p] - 1] for p, vs in parts.items()}


def test_quadtree_counts_are_not_broadcast(spark):
    points = spark.range(3000).selectExpr("rand(1) x", "rand(2) y")
    leaves = C.build_quadtree(points, MatchConfig(bounds=Bounds(min_x=0.0, min_y=0.0, max_x=1.0, max_y=1.0), capacity=50, depth=8))
    assert leaves.agg({"sample_points": "sum"}).first()[0] == 3000
    leaves.collect()
    plan = leaves._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_overlapping_cells_have_few_buckets(spark):
    # 10,000 cells, each a fifth of the whole in width and height
    cells = spark.range(10_000).selectExpr("id pid", "id % 100 / 100 x0", "id div 100 / 100 y0").selectExpr("*", "x0 + 0.25 x1", "y0 + 0.25 y1")
    spread = exploded_cells(cells, bucket_grid(cells), ["pid", "x0", "y0", "x1", "y1"])
    assert spread.count() <= 36 * 10_000
    point = spark.createDataFrame([(0.5, 0.5)], "x double, y double")
    assert assign_points(point, cells).count() == cells.where("x0 <= 0.5 and x1 >= 0.5 and y0 <= 0.5 and y1 >= 0.5").count()


def test_points_are_counted_without_a_row_for_each_cell_that_holds_them(spark, monkeypatch):
    """Positions on the limits of cells, outside and twice in one place count as
    in the assignment; what is stored grows with points and cells, not with copies."""
    draw, stored = random.Random(5), []
    keep = A.materialize
    monkeypatch.setattr(A, "materialize", lambda df, label: stored.append(keep(df, label)) or stored[-1])
    cells = C.widen(C.build_grid(spark, 40, 30, SHIFTED, 0.0).drop("x0", "y0", "x1", "y1"), 0.75)
    rows = [("ab"[k % 2], draw.choice([draw.uniform(-1, 6), 0.5 + draw.randint(0, 40) / 10 - 0.75]),
             draw.choice([draw.uniform(-1, 5), 1.75, 4.75])) for k in range(1500)]
    points = spark.createDataFrame(rows + rows[:50] + [("a", None, 1.0)], "batch string, x double, y double")
    copies = assign_points(points, cells)
    got = A.count_points(points, cells, ("batch",))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, copies.groupBy("pid", "batch").count().collect()))
    assert sum(df.count() for df in stored) < copies.count() / 4
    whole = A.count_points(points, cells)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, copies.groupBy("pid").count().collect()))
