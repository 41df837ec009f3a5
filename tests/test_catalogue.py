"""Queries of the catalogue against plain versions over collected rows."""

import os
from collections import Counter, defaultdict
from math import floor, sqrt

import pytest

from roadsnap.config import DEFAULT, STUDY_AREA
from roadsnap.plans import queries as Q
from roadsnap.plans.inputs import Inputs

E = DEFAULT.ext


@pytest.fixture(scope="module")
def world(spark, data_root):
    """The folder, and its point rows, nodes, leaves and matches."""
    folder = os.path.join(data_root, "sf0.001")
    inp = Inputs(spark, folder)
    matches = {(r.batch, r.point_id): (r.node_id, r.distance) for r in Q.match_node(spark, folder).collect()}
    return folder, inp.points.collect(), inp.nodes.collect(), inp.leaves.collect(), matches


def rows(df):
    return Counter(map(repr, (tuple(r) for r in df.collect())))


def expect(df, want):
    assert rows(df) == Counter(map(repr, want))


def holds(c, x, y):
    return c.x0 <= x <= c.x1 and c.y0 <= y <= c.y1


def in_band(c, x, y, width):
    return x - c.x0 <= width or c.x1 - x <= width or y - c.y0 <= width or c.y1 - y <= width


def test_grid(spark, world):
    folder, points, nodes, *_ = world
    cells = {(c.i, c.j): c for c in Q.grid_cells(spark, folder).collect()}
    b = STUDY_AREA

    def home(p):
        if b.min_x <= p.x <= b.max_x and b.min_y <= p.y <= b.max_y:
            return cells[min(floor((p.x - b.min_x) * 32 / b.width), 31), min(floor((p.y - b.min_y) * 32 / b.height), 31)]

    homes = [(p, home(p)) for p in points]
    per_cell = Counter(c.pid for _, c in homes if c)
    assert len(cells) == 1024 and all(c.points == per_cell[c.pid] for c in cells.values())
    expect(Q.grid_get_cell(spark, folder), [(p.line_id, p.seq, p.point_id, *c[:-1]) for p, c in homes if c])
    expect(Q.grid_is_boundary(spark, folder), [
        (p.line_id, p.seq, p.point_id, c and c.pid, bool(c and in_band(c, p.x, p.y, 2 * E))) for p, c in homes])
    held = Counter(c.pid for c in cells.values() for p in points if holds(c, p.x, p.y))
    known = Counter(c.pid for c in cells.values() for n in nodes if holds(c, n.lon, n.lat))
    expect(Q.grid_cell_occupancy(spark, folder), [(c.pid, held[c.pid], known[c.pid]) for c in cells.values()])
    (whole,) = Q.grid_model_boundary(spark, folder).collect()
    assert tuple(whole)[:4] == pytest.approx((b.min_x - E, b.min_y - E, b.max_x + E, b.max_y + E))
    assert (whole.inside, whole.outside) == ((n := sum(holds(whole, p.x, p.y) for p in points)), len(points) - n)


def test_point_reports(spark, world):
    folder, points, nodes, *_ = world
    by_id, places = defaultdict(list), defaultdict(list)
    for p in points:
        by_id[p.batch, p.point_id].append(p)
    expect(Q.point_id_collisions(spark, folder), [
        (*k, len(ps), len({p.line_id for p in ps}), len({(p.x, p.y, p.time) for p in ps})) for k, ps in by_id.items() if len(ps) > 1])
    for n in nodes:
        places[n.lon, n.lat].append(n.node_id)
    expect(Q.osm_node_duplicates(spark, folder), [(*k, len(v), min(v), sorted(v)) for k, v in places.items() if len(v) > 1])
    expect(Q.replicate_trajectories(spark, folder, 2), [
        (c, p.line_id, p.seq, f"{p.traj_id}#{c}", f"{p.traj_id}#{c}_{p.seq}", p.batch, p.x, p.y, p.time) for p in points for c in (1, 2)])
    drawn = Q.sample_trajectories(spark, folder, n=5).collect()
    chosen = {p.traj_id for p in drawn}
    assert len(chosen) == 5 and len(drawn) == sum(p.traj_id in chosen for p in points)
    with pytest.raises(ValueError):
        Q.replicate_trajectories(spark, folder, 0)


def test_sweep(spark, world, monkeypatch):
    folder, points, nodes, leaves, matches = world
    monkeypatch.setattr(Q, "SWEEP_EXTS", (E, 0.05))
    monkeypatch.setattr(Q, "SWEEP_CAPACITIES", (500,))
    found = {r.ext: r for r in Q.ext_capacity_sweep(spark, folder).collect()}
    for ext, r in found.items():
        wide = lambda c, x, y: c.min_x - ext <= x <= c.max_x + ext and c.min_y - ext <= y <= c.max_y + ext
        assert (r.capacity, r.leaves) == (500, len(leaves))
        assert r.point_copies == sum(wide(c, p.x, p.y) for c in leaves for p in points)
        assert r.node_copies == sum(wide(c, n.lon, n.lat) for c in leaves for n in nodes)
        assert r.ratio == r.agree / r.matched
    assert found[E].matched == len(matches) <= found[0.05].matched


def test_boundary_flags_come_from_the_own_leaf(spark, world, monkeypatch):
    folder, points = world[:2]
    looked_up, real = [], Q.assign_points
    monkeypatch.setattr(Q, "assign_points", lambda rows, cells: looked_up.append(rows.count()) or real(rows, cells))
    assert Q.quadtree_is_boundary(spark, folder).count() == len(points)
    assert sum(looked_up) * 10 < len(points)
