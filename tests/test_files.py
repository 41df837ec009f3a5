"""Jobs that read trajectory and map files."""

import os

import pytest
from pyspark.errors import AnalysisException

from roadsnap.plans import jobs
from roadsnap.sources.trajectories import Layout

MAP = """<osm>
<node id="1" lat="39.9000" lon="116.4000" version="1"/>
<node id="2" lat="39.9000" lon="116.4100" version="1"/>
<node id="3" lat="39.9050" lon="116.4050" version="1"/>
<way id="7" version="1">
<nd ref="1"/>
<nd ref="2"/>
<tag k="highway" v="primary"/>
</way>
</osm>
"""


def _write(root, name, text):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture()
def folders(tmp_path):
    _write(tmp_path, "map/a.osm", MAP)
    _write(tmp_path, "sample/day 1/x.csv", "s,116.4,39.9,1\ns2,116.41,39.9,2\n")
    _write(tmp_path, "data/2026-03-02/p0.csv", "a,116.4001,39.9002,1,116.4050,39.9040,2\r\nbroken,1\n")
    _write(tmp_path, "data/2026-03-02/p1.csv", "b,116.4090,39.9001,1\n")
    _write(tmp_path, "data/other+day/p.csv", "b,116.4051,39.9049,1\n")
    return tmp_path


def _run(spark, root, *techniques):
    found = jobs.run_file_match(spark, f"{root}/data", f"{root}/sample", f"{root}/map", f"{root}/out", techniques)
    return {(r.technique, r.batch, r.point_id): (r.node_id, round(r.distance, 6)) for r in found.collect()}


def test_match_files_by_both_techniques(spark, folders):
    nodes = {("2026-03-02", "a_1"): (1, 0.000224), ("2026-03-02", "a_2"): (3, 0.001), ("2026-03-02", "b_1"): (2, 0.001005),
             ("other+day", "b_1"): (3, 0.000141)}
    edges = {("2026-03-02", "a_1"): (1, 0.0002), ("2026-03-02", "a_2"): (1, 0.004), ("2026-03-02", "b_1"): (2, 0.0001),
             ("other+day", "b_1"): (2, 0.0049)}
    want = {(jobs.NODES, *k): v for k, v in nodes.items()} | {(jobs.EDGES, *k): v for k, v in edges.items()}
    assert _run(spark, folders, jobs.NODES, jobs.EDGES) == want
    assert spark.read.parquet(f"{folders}/out/quarantine").count() == 1
    lines = spark.read.text(f"{folders}/out/results/{jobs.NODES}/batch=2026-03-02").collect()
    assert [r.value.split(",")[:2] for r in lines] == [["a_1", "1"], ["a_2", "3"], ["b_1", "2"]]
    # The same lines in one file give the same rows.
    os.rename(f"{folders}/data/2026-03-02/p1.csv", f"{folders}/p1.csv")
    with open(f"{folders}/data/2026-03-02/p0.csv", "a", encoding="utf-8") as f:
        f.write("b,116.4090,39.9001,1\n")
    assert _run(spark, folders, jobs.NODES, jobs.EDGES) == want


def test_errors_write_nothing(spark, folders):
    with pytest.raises(ValueError, match="technique"):
        _run(spark, folders, "POINT-TO-TREE")
    _write(folders, "empty/x.csv", "only-an-id\n")
    with pytest.raises(ValueError, match="no point"):
        jobs.run_file_match(spark, f"{folders}/data", f"{folders}/empty", f"{folders}/map", f"{folders}/out")
    for missing in range(3):
        paths = [f"{folders}/{'missing' if k == missing else name}" for k, name in enumerate(("data", "sample", "map"))]
        with pytest.raises(AnalysisException):
            jobs.run_file_match(spark, *paths, f"{folders}/out")
    assert not os.path.exists(f"{folders}/out")


def test_layouts(spark, tmp_path):
    _write(tmp_path, "a/d1/x.txt", '"i;""d";5;39.912345;116.000005;9;-1.5;116.1;\nplain;7;1.000015;-0.000025;\nbad;1;2\n')
    _write(tmp_path, "b/d1/x.txt", 'i;"d\t116.000005\t39.912345\tfast\t5\t116.1\t-1.5\t\t9\nplain\t-0.000025\t1.000015\t\t7\n')
    layouts = {"a": (f"{tmp_path}/a", Layout(";", ("t", "y", "x"), 5, True)),
               "b": (f"{tmp_path}/b", Layout("\t", ("x", "y", "speed", "t"), 5, True))}
    got = jobs.run_layout_import(spark, layouts, f"{tmp_path}/out").collect()
    want = [("d1", 'i;"d', 1, 116.00001, 39.91235, 5), ("d1", 'i;"d', 2, 116.1, -1.5, 9), ("d1", "plain", 1, -0.00003, 1.00002, 7)]
    for name in "ab":
        assert sorted(tuple(r)[1:] for r in got if r.layout == name) == want
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1
    with pytest.raises(ValueError, match="layout"):
        Layout(order=("x", "y"))
