"""Stored match result files: `point_id,node_id,distance` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsnap.sources.trajectories import INTEGER_PATTERN, NUMBER_PATTERN, bind


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Add point_id, node_id, distance and `counts` (the line is readable:
    exactly three trimmed fields, a non-empty id, an integer node and a
    finite distance, with or without an exponent)."""
    fields = F.transform(F.split(F.col("value"), ","), lambda f: F.regexp_replace(
        f, r"^\s+|\s+$", ""))

    def read(f):
        ok = (
            (F.size(f) == 3)
            & (F.get(f, 0) != F.lit(""))
            & F.get(f, 1).rlike(INTEGER_PATTERN)
            & F.get(f, 2).rlike(NUMBER_PATTERN)
        )
        node = F.get(f, 1).try_cast("bigint")
        dist = F.get(f, 2).try_cast("double")
        counts = ok & node.isNotNull() & dist.isNotNull() & ~F.isnan(dist) & (
            F.abs(dist) != F.lit(float("inf")))
        return F.struct(
            counts.alias("counts"),
            F.when(counts, F.get(f, 0)).alias("point_id"),
            F.when(counts, node).alias("node_id"),
            F.when(counts, dist).alias("distance"),
        )

    return lines.withColumn("_r", bind(fields, read)).select(
        *lines.columns, "_r.counts", "_r.point_id", "_r.node_id", "_r.distance"
    )


def read_match_results(lines: DataFrame, run_col: str = "run") -> DataFrame:
    """One row per (run, point_id): the counting line with the highest
    line_id wins."""
    parsed = parse_result_lines(lines).where("counts")
    last = F.max(F.struct("line_id", "node_id", "distance")).alias("l")
    return parsed.groupBy(run_col, "point_id").agg(last).select(
        F.col(run_col).alias("run"), "point_id",
        F.col("l.node_id").alias("node_id"), F.col("l.distance").alias("distance"),
    )


def result_counts(lines: DataFrame) -> DataFrame:
    """Per run: lines, counted and skipped lines, points, rewritten points
    and points whose lines name different nodes."""
    parsed = parse_result_lines(lines)
    per_run = parsed.groupBy("run").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("counts"), 1)).alias("counted"),
    )
    per_point = parsed.where("counts").groupBy("run", "point_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("node_id").alias("nodes")
    ).groupBy("run").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("n") > 1, 1)).alias("rewritten"),
        F.count(F.when(F.col("nodes") > 1, 1)).alias("changed"),
    )
    out = per_run.join(per_point, "run", "left")
    return out.select(
        "run", "lines", "counted", (F.col("lines") - F.col("counted")).alias("skipped"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("points", "rewritten", "changed")],
    )
