"""Connected components against a plain union of sets."""

import random
from collections import Counter

import pytest

from roadsnap.functions import joins
from roadsnap.functions.components import connected_components
from roadsnap.sources.osm import components


def _plain(links):
    root = {}

    def find(a):
        while root.setdefault(a, a) != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {a: find(a) for a in list(root)}


@pytest.mark.parametrize("hot", [4, 1000])
def test_random_links_and_a_long_chain(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "HOT", hot)
    rnd = random.Random(4)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(180)]
    links += [(1000 + k, 1001 + k) for k in range(40)] + [(2000, 2000 + k) for k in range(1, 60)]
    links = [(a, b) for a, b in links if a != b]
    given = spark.createDataFrame([*links, (7, 7), (5, None)], "x long, y long")
    rows = connected_components(given).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.root for r in rows} == _plain(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nodes_without_segments_stand_alone(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,), (9,)], "node_id long")
    edges = spark.createDataFrame([(3, 2), (2, 3)], "src_id long, dst_id long")
    got = sorted((r.node_id, r.component, r.nodes) for r in components(nodes, edges).collect())
    assert got == [(1, 1, 1), (2, 2, 2), (3, 2, 2), (9, 9, 1)]


def test_groups_of_all_sizes_are_joined_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT", 3)
    keys = [1] * 50 + [2] * 40 + [3] * 5 + [4, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k long")
    groups = spark.createDataFrame([(k, n, f"g{k}") for k, n in Counter(keys).items() if k != 4], "k long, n long, name string")
    got = joins.join_groups(rows, groups, "k", "n").collect()
    assert sorted((r.id, r.k, r.name) for r in got) == [(i, k, f"g{k}") for i, k in enumerate(keys) if k not in (4, None)]


def test_groups_are_joined_without_a_broadcast(spark, tmp_path):
    # Stored groups take little room, so Spark would send them all through its driver.
    spark.range(2000).selectExpr("id k", "1L n").write.parquet(str(tmp_path / "groups"))
    groups = spark.read.parquet(str(tmp_path / "groups"))
    joined = joins.join_groups(groups.select("k"), groups, "k", "n")
    assert joined.count() == 2000
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
