"""Properties across entry points: shared work gives the same answer, the
stream gives the batch answer, certified matches are the exhaustive ones."""

import os

from pyspark.sql import functions as F

from roadsnap.operators import match as M
from roadsnap.plans import queries as Q
from roadsnap.plans.inputs import Inputs
from roadsnap.streaming import pipelines as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_precomputed_free_search_gives_the_same_match(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    free = M.free_nearest_nodes(inp.points, inp.nodes, ["batch", "point_id"])
    a = M.match_nodes(inp.points, inp.nodes, inp.leaves)
    b = M.match_nodes(inp.points, inp.nodes, inp.leaves, free=free)
    assert _rows(a) == _rows(b)


def test_stream_of_lines_equals_batch_match(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    cols = ["batch", "point_id", "node_id", "distance"]
    assert _rows(S.stream_match_lines(spark, d).select(*cols)) == _rows(Q.match_node(spark, d).select(*cols))


def test_matches_within_ext_of_an_inside_point_are_exhaustive(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    inp = Inputs(spark, d)
    ext = inp.cfg.ext
    b = inp.cfg.bounds
    part = Q.match_node(spark, d)
    truth = M.match_exhaustive(inp.points, inp.nodes, group_key=("batch", "point_id"))
    inside = inp.points.where(
        (F.col("x") >= b.min_x) & (F.col("x") <= b.max_x)
        & (F.col("y") >= b.min_y) & (F.col("y") <= b.max_y)
    ).select("batch", "point_id").distinct()
    j = part.join(inside, ["batch", "point_id"]).where(F.col("distance") <= ext).join(
        truth.select("batch", "point_id", F.col("node_id").alias("best")), ["batch", "point_id"])
    assert j.count() > 0
    assert j.where(F.col("node_id") != F.col("best")).count() == 0
