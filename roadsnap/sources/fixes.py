"""GPS fix feed: validation, deduplication, quarantine, trips.

A fix is every row sharing a fix_id; its rows differ only in delivery
time. Deduplication is one grouped aggregation per fix_id (partial
aggregation before the shuffle); the attributes of a fix are taken from its
earliest delivery, which also fixes them deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsnap.config import STUDY_AREA, Bounds

CLEAN_COLUMNS = ["fix_id", "device_id", "traj_id", "seq", "x", "y", "time", "speed_kmh",
                 "received_at", "deliveries"]
QUARANTINE_COLUMNS = ["fix_id", "device_id", "traj_id", "seq", "x", "y", "received_at",
                      "reason"]
LATE_SECONDS = 3600


def position_reason(x: Column, y: Column, area: Bounds = STUDY_AREA) -> Column:
    """Why a position is unusable ('no_position', 'zero', 'out_of_area'), or
    null when it lies in the closed study area."""
    inside = (x >= area.min_x) & (x <= area.max_x) & (y >= area.min_y) & (y <= area.max_y)
    return (
        F.when(x.isNull() | y.isNull(), F.lit("no_position"))
        .when((x == 0) & (y == 0), F.lit("zero"))
        .when(~inside, F.lit("out_of_area"))
    )


def fixes_by_id(rows: DataFrame) -> DataFrame:
    """One row per fix_id: attributes of the earliest delivery, earliest
    received_at, number of rows, distinct delivery times."""
    first = F.min(
        F.struct("received_at", "device_id", "traj_id", "seq", "x", "y", "time", "speed_kmh")
    ).alias("f")
    agg = rows.groupBy("fix_id").agg(
        first,
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("received_at").alias("delivery_times"),
    )
    return agg.select(
        "fix_id",
        *[F.col(f"f.{c}").alias(c) for c in
          ("device_id", "traj_id", "seq", "x", "y", "time", "speed_kmh", "received_at")],
        "deliveries", "delivery_times",
    ).withColumn("reason", position_reason(F.col("x"), F.col("y")))


def clean_fixes(rows: DataFrame) -> DataFrame:
    """Fixes with a usable position, one row per fix_id."""
    return fixes_by_id(rows).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantine_fixes(rows: DataFrame) -> DataFrame:
    """Fixes whose position is unusable, with the reason."""
    return fixes_by_id(rows).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def lag_seconds(received_at: Column, time: Column) -> Column:
    """Whole seconds between fix time and arrival, rounded down."""
    return F.floor(
        (F.unix_micros(received_at) - time * F.lit(1_000_000)) / F.lit(1_000_000)
    ).cast("long")


def quality_report(rows: DataFrame) -> DataFrame:
    """Per device: rows, fixes, exact copies, redelivered fixes, bad
    positions by reason and late fixes."""
    per_row = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fix_id", "received_at").alias("_deliveries"),
    )
    f = fixes_by_id(rows)
    late = lag_seconds(F.col("received_at"), F.col("time")) > LATE_SECONDS
    per_fix = f.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(F.col("delivery_times") > 1, 1)).alias("redelivered"),
        F.count(F.when(F.col("reason") == "no_position", 1)).alias("no_position"),
        F.count(F.when(F.col("reason") == "zero", 1)).alias("zero"),
        F.count(F.when(F.col("reason") == "out_of_area", 1)).alias("out_of_area"),
        F.count(F.when(late, 1)).alias("late"),
    )
    out = per_row.join(per_fix, "device_id", "left")
    return out.select(
        "device_id", "rows",
        F.coalesce("fixes", F.lit(0)).cast("long").alias("fixes"),
        (F.col("rows") - F.col("_deliveries")).alias("copies"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("redelivered", "no_position", "zero", "out_of_area", "late")],
    )


def hour_of(time: Column) -> Column:
    """Start of the UTC hour of epoch seconds, in any session time zone."""
    return F.timestamp_seconds(time - F.pmod(time, F.lit(3600)))


def arrival_lag(rows: DataFrame) -> DataFrame:
    """Per UTC hour of fix time: fixes, late fixes, largest lag, redelivered."""
    f = fixes_by_id(rows)
    lag = lag_seconds(F.col("received_at"), F.col("time"))
    return f.groupBy(hour_of(F.col("time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(lag > LATE_SECONDS, 1)).alias("late"),
        F.max(lag).alias("max_lag"),
        F.count(F.when(F.col("delivery_times") > 1, 1)).alias("redelivered"),
    )


def trajectories(clean: DataFrame) -> DataFrame:
    """One nested record per trip: its fixes ordered by seq."""
    return clean.groupBy("traj_id").agg(
        F.first("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("seq", "x", "y", "time"))).alias("points"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
    )


def trip_summary(clean: DataFrame) -> DataFrame:
    """Per trip: size, bounding box, time range and largest time gap
    between fixes adjacent in seq order."""
    w = Window.partitionBy("traj_id").orderBy("seq")
    gaps = clean.withColumn("_gap", F.col("time") - F.lag("time").over(w))
    return gaps.groupBy("traj_id").agg(
        F.first("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("fixes"),
        F.min("x").alias("min_x"), F.min("y").alias("min_y"),
        F.max("x").alias("max_x"), F.max("y").alias("max_y"),
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("max_gap"),
    )


def trajectory_lines(clean: DataFrame) -> DataFrame:
    """One text line per trip, `traj_id,x,y,t,...` in seq order, with x and
    y written with six decimals; day = UTC date of the trip's first time."""
    def fmt(v: Column) -> Column:
        return F.format_string("%.6f", v)

    trips = clean.groupBy("traj_id").agg(
        F.first("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("points"),
        F.min("time").alias("_t0"),
        F.sort_array(F.collect_list(
            F.struct("seq", F.concat_ws(",", fmt(F.col("x")), fmt(F.col("y")),
                                        F.col("time").cast("string")).alias("s"))
        )).alias("_pts"),
    )
    return trips.select(
        "traj_id", "device_id",
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("_t0") / 86400).cast("int"))
        .cast("string").alias("day"),
        "points",
        F.concat_ws(",", F.col("traj_id"), F.array_join(F.transform("_pts", lambda p: p["s"]), ","))
        .alias("line"),
    )


def node_paths(clean: DataFrame, matches: DataFrame) -> DataFrame:
    """Per trip: its fixes, how many have a matched node, and those nodes in
    order of seq (ties: fix_id), without a node that repeats the one before."""
    visits = F.sort_array(F.collect_list(F.struct("seq", "fix_id", "node_id")))
    trips = matches.groupBy("traj_id").agg(visits.alias("v"))
    nodes = F.transform("v", lambda r: r["node_id"])
    moved = F.filter(F.col("n"), lambda n, i: (i == 0) | (n != F.get(F.col("n"), i - 1)))
    paths = trips.select("traj_id", F.size("v").cast("long").alias("matched"), nodes.alias("n")).select(
        "traj_id", "matched", moved.alias("nodes"))
    counts = clean.groupBy("traj_id").agg(F.count(F.lit(1)).alias("fixes"))
    return counts.join(paths, "traj_id", "left").select(
        "traj_id", "fixes", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("nodes", F.array().cast("array<bigint>")).alias("nodes"))


def segment_hours(fixes: DataFrame) -> DataFrame:
    """Per road segment and UTC hour of fix time: fixes, devices, trips and
    the mean of the reported speeds, null without any."""
    speed = F.col("speed_kmh").cast("double")
    return fixes.groupBy("edge_id", hour_of(F.col("time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("traj_id").alias("trips"),
        F.avg(F.when(~F.isnan(speed), speed)).alias("mean_speed"),
    )
