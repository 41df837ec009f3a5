"""End-to-end jobs that read inputs, write their outputs and return them.

Every job takes an output folder. The `(spark, data_dir)` forms below put it
under the shared checkpoint folder of the session (`spark.checkpoint.dir`),
which on a cluster is shared storage, and return the rows read back from
what was written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsnap.config import DEFAULT, MAX_DEPTH, MatchConfig
from roadsnap.operators import cells as C
from roadsnap.operators import evaluate as EV
from roadsnap.operators import match as M
from roadsnap.operators import profile as PR
from roadsnap.plans.inputs import Inputs
from roadsnap.plans.queries import fixes_on_edges
from roadsnap.session import materialize, scratch_path
from roadsnap.sources import fixes as FX
from roadsnap.sources import osm
from roadsnap.sources import results as RS
from roadsnap.sources import sinks
from roadsnap.sources.files import read_map_files, read_trajectory_files
from roadsnap.sources.trajectories import REJECT_COLUMNS, Layout, explode_parsed, explode_points, parse_lines

log = logging.getLogger("roadsnap.jobs")

MATCH_OUT = ["batch", "point_id", "node_id", "distance"]
MATCH_SCHEMA = "point_id string, node_id bigint, distance double, batch string"


def _quarantine_lines(inp: Inputs, out_dir: str) -> None:
    rejected = inp.parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def run_batch_match(spark: SparkSession, data_dir: str, out_dir: str,
                    cfg: MatchConfig = DEFAULT, batches: list[str] | None = None) -> DataFrame:
    """Quarantine unreadable lines, build and keep the index, match every
    batch on its own and write one sorted result folder per batch.

    With `batches`, only those batch folders are (re)written; the others
    are left as they are.
    """
    inp = Inputs(spark, data_dir, cfg)
    _quarantine_lines(inp, out_dir)
    leaves = inp.leaves
    leaves.write.mode("overwrite").parquet(f"{out_dir}/index")
    points = inp.points
    if batches:
        points = points.where(F.col("batch").isin(batches))
    matches = M.match_nodes(points, inp.nodes, leaves, tiled=cfg).select(*MATCH_OUT)
    sinks.write_batches(matches, f"{out_dir}/matches", batches=batches)
    # With a given schema the day-named folders read as text, not as dates.
    everything = spark.read.schema(MATCH_SCHEMA).parquet(f"{out_dir}/matches")
    stored = everything.where(F.col("batch").isin(batches)) if batches else everything
    sinks.write_batch_results(stored, f"{out_dir}/results", batches=batches)
    for row in EV.match_summary(points, inp.nodes, leaves, stored).collect():
        log.info("match summary %s", row.asDict())
    return everything.select(*MATCH_OUT)


NODES, EDGES = "POINT-TO-NODE", "POINT-TO-EDGE"


def run_file_match(spark: SparkSession, data: str, sample: str, road_map: str, out_dir: str,
                   techniques: tuple[str, ...] = (NODES,), cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Match trajectory files to the roads of map extract files.

    Each folder of `data` is a batch. The index is built from the
    trajectories below `sample` alone. Every technique gives one result folder
    per batch. An unknown technique, a missing path or a sample without points
    is an error, and nothing is written then. Returns technique, batch,
    point_id, node_id and distance.
    """
    if unknown := set(techniques) - {NODES, EDGES}:
        raise ValueError(f"unknown techniques: {sorted(unknown)}")
    lines, drawn, extract = read_trajectory_files(spark, data), read_trajectory_files(spark, sample), read_map_files(spark, road_map)
    leaves = materialize(C.build_quadtree(materialize(explode_points(drawn), "sample-points"), cfg), "leaves")
    if not leaves.agg(F.sum("sample_points")).first()[0]:
        raise ValueError(f"no points to build the index from: {sample}")
    parsed = materialize(parse_lines(lines), "parsed-lines")
    parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    points, nodes = materialize(explode_parsed(parsed), "points"), materialize(osm.parse_nodes(extract), "nodes")
    for technique in techniques:
        if technique == NODES:
            matches = M.match_nodes(points, nodes, leaves, tiled=cfg)
        else:
            segments = materialize(osm.edges_from(osm.way_members(extract), nodes), "edges")
            matches = M.match_edges(points, segments, leaves, tiled=cfg)
        sinks.write_batches(matches.select(*MATCH_OUT), f"{out_dir}/matches/technique={technique}")
        stored = spark.read.schema(MATCH_SCHEMA).parquet(f"{out_dir}/matches/technique={technique}")
        sinks.write_batch_results(stored, f"{out_dir}/results/{technique}")
    everything = spark.read.schema(f"{MATCH_SCHEMA}, technique string").parquet(f"{out_dir}/matches")
    return everything.where(F.col("technique").isin(*techniques)).select("technique", *MATCH_OUT)


def run_layout_import(spark: SparkSession, folders: dict[str, tuple[str, Layout]], out_dir: str) -> DataFrame:
    """Read trajectory files by their layouts and store their points.

    `folders` has a path and a layout for each layout's name. Lines that can't
    be read go to the quarantine. Returns layout, batch, traj_id, seq, x, y
    and time; repeated lines and reused ids give rows of their own.
    """
    for name, (path, layout) in folders.items():
        parsed = materialize(parse_lines(read_trajectory_files(spark, path), layout=layout), "parsed-lines")
        parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/layout={name}")
        explode_parsed(parsed).select("batch", "traj_id", "seq", "x", "y", "time").write.mode("overwrite").parquet(
            f"{out_dir}/points/layout={name}")
    schema = "batch string, traj_id string, seq int, x double, y double, time bigint, layout string"
    stored = spark.read.schema(schema).parquet(f"{out_dir}/points").where(F.col("layout").isin(*folders))
    return stored.select("layout", "batch", "traj_id", "seq", "x", "y", "time")


def run_serial_match(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """All batches as one dataset, exhaustive match, one sorted folder."""
    inp = Inputs(spark, data_dir)
    _quarantine_lines(inp, out_dir)
    m = M.match_exhaustive(inp.points, inp.nodes).select("point_id", "node_id", "distance")
    m.write.mode("overwrite").parquet(f"{out_dir}/matches")
    stored = spark.read.parquet(f"{out_dir}/matches")
    sinks.write_sorted_results(stored, f"{out_dir}/results")
    return stored


def run_edge_match(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Point-to-edge match per batch, with a report of ways that reference
    missing nodes and per-batch result folders (node and distance)."""
    inp = Inputs(spark, data_dir)
    _quarantine_lines(inp, out_dir)
    members = osm.way_members(inp.osm_lines)
    refs = osm.refs_of(members)
    missing = refs.join(inp.nodes.select(F.col("node_id").alias("ref")), "ref", "left_anti")
    missing.groupBy("file", "way_id").agg(F.count(F.lit(1)).alias("missing_refs")).write.mode(
        "overwrite").parquet(f"{out_dir}/ways_with_missing_refs")
    m = M.match_edges(inp.points, inp.edges, inp.leaves, tiled=inp.cfg)
    m.write.mode("overwrite").parquet(f"{out_dir}/matches")
    stored = spark.read.parquet(f"{out_dir}/matches")
    sinks.write_batch_results(stored, f"{out_dir}/results")
    return stored.select("batch", "point_id", "edge_id", "node_id", "px", "py", "distance")


def run_index_build(spark: SparkSession, data_dir: str, out_dir: str,
                    cfg: MatchConfig = DEFAULT, batches: list[str] | None = None) -> DataFrame:
    """Validate parameters, build the widened quadtree from the sample
    batches and write it as a cells table. Nothing is written on error."""
    if cfg.ext < 0 or not 0 <= cfg.depth <= MAX_DEPTH:
        raise ValueError(f"invalid index parameters: {cfg}")
    inp = Inputs(spark, data_dir, cfg)
    sample = inp.points
    if batches:
        sample = sample.where(F.col("batch").isin(batches))
    leaves = C.build_quadtree(sample, cfg)
    cols = ["pid", "depth", "min_x", "min_y", "max_x", "max_y", "x0", "y0", "x1", "y1"]
    leaves.select(*cols).write.mode("overwrite").parquet(f"{out_dir}/cells")
    return spark.read.parquet(f"{out_dir}/cells")


def run_results_roundtrip(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write match_node as per-batch result text and read it back."""
    inp = Inputs(spark, data_dir)
    m = M.match_nodes(inp.points, inp.nodes, inp.leaves, tiled=inp.cfg).select(*MATCH_OUT)
    sinks.write_batch_results(m, f"{out_dir}/results")
    lines = sinks.read_batch_results(spark, f"{out_dir}/results")
    for row in RS.result_counts(lines).collect():
        log.info("result counts %s", row.asDict())
    back = RS.read_match_results(lines)
    return back.select(F.col("run").alias("batch"), "point_id", "node_id", "distance")


def run_long_extract(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Lines over 1000 characters, first 1006 by line_id, into one file."""
    kept = PR.long_lines(Inputs(spark, data_dir).lines)
    kept.write.mode("overwrite").parquet(f"{out_dir}/kept")
    stored = spark.read.parquet(f"{out_dir}/kept")
    # At most 1006 rows by construction, so one output file is one small task.
    stored.orderBy("line_id").select("value").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/output")
    return stored


def run_clean_fixes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the clean fixes table and the quarantine of rejected fixes."""
    fixes = materialize(FX.fixes_by_id(Inputs(spark, data_dir).fix_rows), "fixes")
    usable = F.col("reason").isNull()
    fixes.where(~usable).select(*FX.QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    fixes.where(usable).select(*FX.CLEAN_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def run_segment_speeds(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Quarantine unusable fixes, match the others to road segments and write
    the traffic of every segment and hour."""
    inp = Inputs(spark, data_dir)
    FX.quarantine_fixes(inp.fix_rows).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    fixes = fixes_on_edges(inp, ["fix_id", "traj_id", "device_id", "time", "speed_kmh"])
    speeds = FX.segment_hours(fixes).join(inp.edges.select("edge_id", "way_id", "highway"), "edge_id")
    speeds.select("edge_id", "hour", "way_id", "highway", "fixes", "devices", "trips", "mean_speed").write.mode(
        "overwrite").parquet(f"{out_dir}/speeds")
    return spark.read.parquet(f"{out_dir}/speeds")


def run_fix_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean fixes as trajectory text lines, one folder per day."""
    lines = FX.trajectory_lines(FX.clean_fixes(Inputs(spark, data_dir).fix_rows))
    lines.write.mode("overwrite").parquet(f"{out_dir}/lines")
    stored = spark.read.parquet(f"{out_dir}/lines")
    stored.select("day", "line").write.mode("overwrite").partitionBy("day").text(
        f"{out_dir}/text")
    return stored


# ------------------------------------------------- (spark, data_dir) forms


def batch_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end partitioned batch match."""
    return run_batch_match(spark, data_dir, scratch_path(spark, "batch-match"))


def serial_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end exhaustive match."""
    return run_serial_match(spark, data_dir, scratch_path(spark, "serial-match"))


def edge_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end point-to-edge match."""
    return run_edge_match(spark, data_dir, scratch_path(spark, "edge-match"))


def index_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the widened quadtree index."""
    return run_index_build(spark, data_dir, scratch_path(spark, "index"))


def results_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write match results as text and read them back."""
    return run_results_roundtrip(spark, data_dir, scratch_path(spark, "roundtrip"))


def long_trajectory_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract long trajectory lines into one file."""
    return run_long_extract(spark, data_dir, scratch_path(spark, "long-lines"))


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent, counts, longest line and time range of the points."""
    return PR.dataset_profile(Inputs(spark, data_dir, stage=False).points)


def clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fix with a usable position; the others are quarantined."""
    return run_clean_fixes(spark, data_dir, scratch_path(spark, "clean-fixes"))


def segment_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vehicle counts and speeds per road segment."""
    return run_segment_speeds(spark, data_dir, scratch_path(spark, "segment-speeds"))


def fixes_to_trajectory_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fixes written back as trajectory text lines."""
    return run_fix_lines(spark, data_dir, scratch_path(spark, "fix-lines"))
