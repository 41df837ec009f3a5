"""Structured Streaming versions of the ingest and matching jobs.

Inputs arrive as files (the stored tables, or any folder of parquet files
with the same schema) and are processed in micro-batches with
`foreachBatch`. Each micro-batch writes its output to its own folder
`epoch=<id>` with overwrite, so a micro-batch replayed after a stop rewrites
the same folder: no loss, no duplicates. Progress lives in the checkpoint
folder of the query.

Keyed tables (clean fixes, fix matches, point matches) are kept as logs of
per-micro-batch partial results; the table is the merge of its log by key
(`resolve_*`), which equals an upsert: a fix seen again in a later
micro-batch adds its deliveries, keeps its earliest arrival, and never
gives a second row. Static inputs (road nodes, index leaves) are computed
once before the stream starts and stored.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsnap.config import DEFAULT, MatchConfig
from roadsnap.operators import cells as C
from roadsnap.operators import match as M
from roadsnap.plans.inputs import Inputs
from roadsnap.session import materialize, scratch_path
from roadsnap.sources import fixes as FX
from roadsnap.sources.trajectories import POINT_COLUMNS, REJECT_COLUMNS, explode_parsed, parse_lines

MATCH_OUT = ["batch", "point_id", "node_id", "distance"]
FIX_MATCH_OUT = ["fix_id", "traj_id", "seq", "node_id", "distance"]


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = 64) -> DataFrame:
    """The table `<data_dir>/<name>.parquet` as a stream of its files, at most
    `max_files` of them a micro-batch. The table is a folder, as Spark writes
    it, or a single file. A stream can only watch folders, so a single file is
    picked out of the one around it."""
    path = os.path.join(data_dir, f"{name}.parquet")
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files)
    files = table.inputFiles()
    if len(files) == 1 and files[0].split("/")[-2:-1] != [f"{name}.parquet"]:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, however long it
    takes. A failing micro-batch raises its error."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


POINTS_LOG_SCHEMA = ("line_id bigint, traj_id string, seq int, point_id string, x double, "
                     "y double, time bigint, epoch int, batch string")


def _epoch(path: str, epoch: int) -> str:
    return f"{path}/epoch={epoch}"


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log folder, or an empty frame when no micro-batch wrote to it.
    The schema is given so that folder values (batch, epoch) keep their
    types instead of being inferred (a day-named batch would read as a date)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ------------------------------------------------------ trajectory lines


def explode_lines_stream(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Append points (by batch) and rejected lines of every micro-batch."""

    def handle(df: DataFrame, epoch: int) -> None:
        parsed = parse_lines(df)
        explode_parsed(parsed).write.mode("overwrite").partitionBy("batch").parquet(
            _epoch(f"{out_dir}/points", epoch))
        parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode(
            "overwrite").parquet(_epoch(f"{out_dir}/quarantine", epoch))

    run_stream(lines, handle, f"{out_dir}/_checkpoint")


def match_lines_stream(spark: SparkSession, lines: DataFrame, nodes: DataFrame,
                       leaves: DataFrame, out_dir: str, tiled: MatchConfig | None = None) -> None:
    """Match every micro-batch against static nodes and leaves; keep the
    closest pair per (batch, point_id) of the micro-batch."""

    def handle(df: DataFrame, epoch: int) -> None:
        parsed = parse_lines(df)
        parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode(
            "overwrite").parquet(_epoch(f"{out_dir}/quarantine", epoch))
        pts = explode_parsed(parsed)
        m = M.match_nodes(pts, nodes, leaves, tiled=tiled).select(*MATCH_OUT)
        m.write.mode("overwrite").partitionBy("batch").parquet(_epoch(f"{out_dir}/matches", epoch))

    run_stream(lines, handle, f"{out_dir}/_checkpoint")


def resolve_point_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The match table: closest pair per (batch, point_id) over all
    micro-batches (ids shared by lines of different micro-batches meet)."""
    log = _read_log(spark, f"{out_dir}/matches",
                    "batch string, point_id string, node_id bigint, distance double, epoch int")
    return M.closest(log, ["batch", "point_id"], ["node_id"]).select(*MATCH_OUT)


# ------------------------------------------------------------- fix feed


def _fix_partials(df: DataFrame) -> DataFrame:
    first = F.min(F.struct("received_at", "device_id", "traj_id", "seq", "x", "y", "time",
                           "speed_kmh")).alias("f")
    return df.groupBy("fix_id").agg(first, F.count(F.lit(1)).alias("deliveries"))


def clean_fixes_stream(spark: SparkSession, rows: DataFrame, out_dir: str) -> None:
    """Log per-micro-batch partial aggregates of every fix."""

    def handle(df: DataFrame, epoch: int) -> None:
        _fix_partials(df).write.mode("overwrite").parquet(_epoch(f"{out_dir}/fix_log", epoch))

    run_stream(rows, handle, f"{out_dir}/_checkpoint")


def resolve_fixes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge the fix log by fix_id: earliest delivery, all deliveries."""
    log = spark.read.parquet(f"{out_dir}/fix_log")
    merged = log.groupBy("fix_id").agg(
        F.min("f").alias("f"), F.sum("deliveries").alias("deliveries"))
    out = merged.select(
        "fix_id",
        *[F.col(f"f.{c}").alias(c) for c in
          ("device_id", "traj_id", "seq", "x", "y", "time", "speed_kmh", "received_at")],
        F.col("deliveries").cast("long").alias("deliveries"),
    )
    return out.withColumn("reason", FX.position_reason(F.col("x"), F.col("y")))


def store_fixes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the clean fixes table and the quarantine as the log has them now,
    each fix once in one of the two; returns the clean fixes."""
    fixes = materialize(resolve_fixes(spark, out_dir), "resolved-fixes")
    usable = F.col("reason").isNull()
    fixes.where(usable).select(*FX.CLEAN_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/clean")
    fixes.where(~usable).select(*FX.QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")


def match_fixes_stream(spark: SparkSession, rows: DataFrame, nodes: DataFrame,
                       leaves: DataFrame, out_dir: str, tiled: MatchConfig | None = None) -> None:
    """Validate each micro-batch, log bad fixes, match the usable ones.

    The log has a row for every fix of the micro-batch, matched or not, with
    its arrival time, so that a later delivery can't take an earlier one's
    place.
    """

    def handle(df: DataFrame, epoch: int) -> None:
        fixes = materialize(FX.fixes_by_id(df), "micro-batch")
        fixes.where(F.col("reason").isNotNull()).select(*FX.QUARANTINE_COLUMNS).write.mode(
            "overwrite").parquet(_epoch(f"{out_dir}/quarantine_log", epoch))
        m = M.match_nodes(fixes.where(F.col("reason").isNull()), nodes, leaves, group_key=("fix_id",), tiled=tiled)
        fixes.select("fix_id", "received_at", "traj_id", "seq").join(m, "fix_id", "left").write.mode(
            "overwrite").parquet(_epoch(f"{out_dir}/match_log", epoch))

    run_stream(rows, handle, f"{out_dir}/_checkpoint")


def resolve_fix_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The match of every fix's earliest delivery, if that has one. Rows of
    one arrival time are copies of each other."""
    log = _read_log(spark, f"{out_dir}/match_log",
                    "fix_id bigint, received_at timestamp, traj_id string, seq int, node_id bigint, "
                    "distance double, epoch int")
    first = log.groupBy("fix_id").agg(
        F.min(F.struct("received_at", "traj_id", "seq", "node_id", "distance")).alias("b"))
    return first.where("b.node_id is not null").select(*[F.col(c if c == "fix_id" else f"b.{c}") for c in FIX_MATCH_OUT])


# ------------------------------------------------- (spark, data_dir) forms


def _static_index(inp: Inputs, out_dir: str, cfg: MatchConfig) -> tuple[DataFrame, DataFrame]:
    spark = inp.spark
    inp.nodes.write.mode("overwrite").parquet(f"{out_dir}/static/nodes")
    C.build_quadtree(inp.points, cfg).write.mode("overwrite").parquet(f"{out_dir}/static/leaves")
    return (spark.read.parquet(f"{out_dir}/static/nodes"),
            spark.read.parquet(f"{out_dir}/static/leaves"))


def stream_explode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory lines as a stream into the points table and quarantine."""
    out = scratch_path(spark, "stream-points")
    explode_lines_stream(spark, table_stream(spark, data_dir, "track_lines"), out)
    return _read_log(spark, f"{out}/points", POINTS_LOG_SCHEMA).select(*POINT_COLUMNS)


def stream_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory lines as a stream, matched against static nodes and leaves."""
    out = scratch_path(spark, "stream-match-lines")
    nodes, leaves = _static_index(Inputs(spark, data_dir), out, DEFAULT)
    match_lines_stream(spark, table_stream(spark, data_dir, "track_lines"), nodes, leaves, out, DEFAULT)
    return resolve_point_matches(spark, out)


def stream_clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fix feed as a stream into the clean fixes table (and quarantine)."""
    out = scratch_path(spark, "stream-clean-fixes")
    clean_fixes_stream(spark, table_stream(spark, data_dir, "gps_fixes"), out)
    return store_fixes(spark, out)


def stream_match_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fix feed as a stream, matched continuously, one match per fix."""
    out = scratch_path(spark, "stream-match-fixes")
    nodes, leaves = _static_index(Inputs(spark, data_dir), out, DEFAULT)
    match_fixes_stream(spark, table_stream(spark, data_dir, "gps_fixes"), nodes, leaves, out, DEFAULT)
    return resolve_fix_matches(spark, out)
