"""Readers of the raw inputs on small hand-made rows, odd ones included."""

import datetime as dt

from roadsnap.sources import fixes as FX
from roadsnap.sources import osm
from roadsnap.sources import results as RS
from roadsnap.sources.trajectories import explode_points, reject_lines

LINE_SCHEMA = "line_id long, batch string, file string, value string"


def test_trajectory_lines_and_rejects(spark):
    # made-up trajectory text lines, some deliberately malformed
    rows = [
        (1, "d1", "f", "a,116.1,39.9,100,116.2,39.8,200"),
        (2, "d1", "f", "b, 116.3, 39.7, 300\r"),
        (3, "d1", "f", "c,116.4,39.6,400,"),
        (4, "d1", "f", ""),
        (5, "d1", "f", "d"),
        (6, "d1", "f", "e,116.1,39.9"),
        (7, "d1", "f", "f,NaN,39.9,100"),
        (8, "d1", "f", "g,116.1,,100"),
        (9, "d2", "f", "a,-116.1,-39.9,5"),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    pts = sorted((r.batch, r.point_id, r.seq, r.x, r.y, r.time) for r in explode_points(lines).collect())
    assert pts == [
        ("d1", "a_1", 1, 116.1, 39.9, 100),
        ("d1", "a_2", 2, 116.2, 39.8, 200),
        ("d1", "b_1", 1, 116.3, 39.7, 300),
        ("d1", "c_1", 1, 116.4, 39.6, 400),
        ("d2", "a_1", 1, -116.1, -39.9, 5),
    ]
    rejected = {r.line_id: r.reason for r in reject_lines(lines).collect()}
    assert rejected == {4: "empty", 5: "no_points", 6: "field_count", 7: "bad_number",
                        8: "bad_number"}


def _osm(spark, text):
    rows = [(i + 1, "tile.osm", i + 1, v) for i, v in enumerate(text.strip("\n").split("\n"))]
    return spark.createDataFrame(rows, "line_id long, file string, line_no int, value string")


OSM = """<?xml version='1.0' encoding='UTF-8'?>
<osm version="0.6">
 <bounds minlat="39.9" minlon="116.3" maxlat="40.0" maxlon="116.5"/>
 <node id="1" lat="39.91" lon="116.31" version="1"/>
 <!-- a comment line -->
 <node lon='116.32' id='2' lat='39.92' version='2'>
  <tag k="name" v="A &amp; B"/>
 </node>
 <node id="3" version="1" lat="39.93" lon="116.33"/>
 <node id="4" lat="39.93" lon="116.33" version="1"/>
 <way id="10" version="1">
  <nd ref="1"/>
  <nd ref="2"/>
  <nd ref="2"/>
  <nd ref="99"/>
  <nd ref="3"/>
  <tag k="highway" v="primary"/>
 </way>
 <way id="11" version="1">
  <nd ref="4"/>
 </way>
 <relation id="5" version="1"/>
</osm>
"""


def test_osm_nodes(spark):
    got = sorted((r.node_id, r.lon, r.lat) for r in osm.parse_nodes(_osm(spark, OSM)).collect())
    assert got == [(1, 116.31, 39.91), (2, 116.32, 39.92), (3, 116.33, 39.93), (4, 116.33, 39.93)]


def test_osm_edges_skip_repeats_missing_and_single_refs(spark):
    edges = osm.parse_edges(_osm(spark, OSM)).collect()
    pairs = sorted((r.way_id, r.src_id, r.dst_id) for r in edges)
    assert (10, 1, 2) in pairs
    assert all(r.src_id != r.dst_id for r in edges)
    assert all(99 not in (r.src_id, r.dst_id) for r in edges)
    assert all(r.way_id != 11 for r in edges)
    e12 = [r for r in edges if (r.src_id, r.dst_id) == (1, 2)][0]
    assert (e12.ax, e12.ay, e12.bx, e12.by_) == (116.31, 39.91, 116.32, 39.92)


def test_result_lines_last_written_wins(spark):
    # made-up result file lines, with a header, blanks and padding
    rows = [
        (1, "exhaustive", "exhaustive/part-00000", "point_id,node_id,distance"),
        (2, "exhaustive", "exhaustive/part-00000", "a_1,5,0.001"),
        (3, "exhaustive", "exhaustive/part-00000", ""),
        (4, "exhaustive", "exhaustive/part-00000", " a_2 , 6 , 0.002 "),
        (5, "exhaustive", "exhaustive/part-00000", "a_3"),
        (6, "exhaustive", "exhaustive/part-00000", "a_1,7,0.003"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, run string, file string, value string")
    got = sorted((r.point_id, r.node_id, r.distance) for r in RS.read_match_results(lines).collect())
    assert got == [("a_1", 7, 0.003), ("a_2", 6, 0.002)]
    (c,) = RS.result_counts(lines).collect()
    assert (c.lines, c.counted, c.points) == (6, 3, 2)


def test_result_lines_with_an_exponent_count(spark):
    # made-up result file lines, as programs write very short distances
    rows = [(1, "exhaustive", "a_1,5,1.13e-05"), (2, "exhaustive", "a_2,6,9.5E-4"), (3, "exhaustive", "a_3,7,1e"),
            (4, "exhaustive", "a_4,7,1e999"), (5, "exhaustive", "a_5,7,NaN")]
    lines = spark.createDataFrame(rows, "line_id long, run string, value string")
    got = sorted((r.point_id, r.node_id, r.distance) for r in RS.read_match_results(lines).collect())
    assert got == [("a_1", 5, 1.13e-05), ("a_2", 6, 9.5e-4)]


def test_fixes_dedupe_and_quarantine(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    later = dt.datetime(2026, 3, 2, 12, 0, 0)
    # made-up device fixes: a redelivery, an exact copy and unusable positions
    rows = [
        (1, "B1", "B1-0000001", 1, 116.4, 39.9, 1772438400, 30.0, t0),
        (1, "B1", "B1-0000001", 1, 116.4, 39.9, 1772438400, 30.0, later),
        (2, "B1", "B1-0000001", 2, 116.5, 39.9, 1772438460, None, t0),
        (2, "B1", "B1-0000001", 2, 116.5, 39.9, 1772438460, None, t0),
        (3, "B1", "B1-0000001", 3, None, None, 1772438520, 10.0, t0),
        (4, "B2", "B2-0000001", 1, 0.0, 0.0, 1772438400, 10.0, t0),
        (5, "B2", "B2-0000001", 2, 39.9, 116.4, 1772438460, 10.0, t0),
    ]
    df = spark.createDataFrame(
        rows, "fix_id long, device_id string, traj_id string, seq int, x double, y double, "
              "time long, speed_kmh float, received_at timestamp")
    clean = {r.fix_id: r for r in FX.clean_fixes(df).collect()}
    assert sorted(clean) == [1, 2]
    assert clean[1].deliveries == 2 and clean[1].received_at == t0
    bad = {r.fix_id: r.reason for r in FX.quarantine_fixes(df).collect()}
    assert bad == {3: "no_position", 4: "zero", 5: "out_of_area"}
