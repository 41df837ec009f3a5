"""Jobs and streams over hand-made inputs, several files and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from roadsnap.plans import jobs, queries
from roadsnap.plans.inputs import Inputs
from roadsnap.session import checkpoint_dir
from roadsnap.sources import fixes as FX
from roadsnap.streaming import pipelines

FIX = ("fix_id long, device_id string, traj_id string, seq int, x double, y double, time long, "
       "speed_kmh float, received_at timestamp")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _in_arrival_order(spark, data_dir, folder, parts):
    """The fix feed as several files, cut by arrival time."""
    rows = spark.read.parquet(os.path.join(data_dir, "gps_fixes.parquet"))
    cuts = rows.select(F.percentile_approx("received_at", [k / parts for k in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        part = rows
        if a is not None:
            part = part.where(F.col("received_at") > F.lit(a))
        if b is not None:
            part = part.where(F.col("received_at") <= F.lit(b))
        part.coalesce(1).write.parquet(f"{folder}/part{k}")
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fix_streams_in_several_micro_batches_equal_the_batch(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    rows = _in_arrival_order(spark, data_dir, f"{tmp_path}/feed", 4)
    inp = Inputs(spark, data_dir)

    def stream():
        return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(f"{tmp_path}/feed")

    pipelines.match_fixes_stream(spark, stream(), inp.nodes, inp.leaves, f"{tmp_path}/match")
    pipelines.match_fixes_stream(spark, stream(), inp.nodes, inp.leaves, f"{tmp_path}/match")  # nothing new
    assert len(os.listdir(tmp_path / "match" / "match_log")) >= 4
    assert _rows(pipelines.resolve_fix_matches(spark, f"{tmp_path}/match")) == _rows(queries.match_fixes(spark, data_dir))
    pipelines.clean_fixes_stream(spark, stream(), f"{tmp_path}/clean")
    assert _rows(pipelines.store_fixes(spark, f"{tmp_path}/clean")) == _rows(FX.clean_fixes(rows))
    assert _rows(spark.read.parquet(f"{tmp_path}/clean/quarantine")) == _rows(FX.quarantine_fixes(rows))


def test_streams_read_tables_of_several_files(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ("track_lines", "gps_fixes", "osm_text"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream, batch in [(pipelines.stream_explode_points, queries.explode_points),
                          (pipelines.stream_match_lines, queries.match_node),
                          (pipelines.stream_clean_fixes, jobs.clean_fixes),
                          (pipelines.stream_match_fixes, queries.match_fixes)]:
        want = _rows(batch(spark, data_dir))
        assert want and _rows(stream(spark, str(tmp_path))) == want == _rows(stream(spark, data_dir))


def test_first_delivery_decides(spark, tmp_path):
    # made-up fix that is unusable at first and delivered again with a position
    at = dt.datetime(2026, 3, 2, 8)
    first = [(1, "B1", "B1-0000001", 1, None, None, 1772438400, 3.0, at)]
    again = [(1, "B1", "B1-0000001", 1, 116.4, 39.9, 1772438400, 3.0, at + dt.timedelta(hours=1))]
    for k, rows in enumerate((first, again)):
        spark.createDataFrame(rows, FIX).coalesce(1).write.parquet(f"{tmp_path}/feed/{k}")
    nodes = spark.createDataFrame([(1, 116.4, 39.9)], "node_id long, lon double, lat double")
    leaves = spark.createDataFrame([("r", 115.0, 39.0, 118.0, 41.0)], "pid string, x0 double, y0 double, x1 double, y1 double")
    stream = spark.readStream.schema(FIX).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True)
    pipelines.match_fixes_stream(spark, stream.parquet(f"{tmp_path}/feed"), nodes, leaves, f"{tmp_path}/out")
    assert pipelines.resolve_fix_matches(spark, f"{tmp_path}/out").count() == 0


def test_a_failing_micro_batch_raises(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/in")

    def fail(df, epoch):
        raise ValueError("broken")

    with pytest.raises(Exception, match="broken"):
        pipelines.run_stream(spark.readStream.schema("id long").parquet(f"{tmp_path}/in"), fail, f"{tmp_path}/ckpt")


def test_hours_and_days_are_utc_in_any_session(spark):
    # made-up fix, an hour before midnight UTC
    rows = spark.createDataFrame([(1, "B1", "B1-1", 1, 116.4, 39.9, 1772492400 + 1799, 3.0, dt.datetime(2026, 3, 3))], FIX)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hour = FX.arrival_lag(rows).select(F.unix_timestamp("hour").alias("h")).first().h
        day = FX.trajectory_lines(rows).first().day
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (hour, day) == (1772492400, "2026-03-02")


def test_segment_hours(spark):
    # made-up fixes on two segments around a full hour
    rows = [("e1", "d1", "t1", 7199, 10.0), ("e1", "d1", "t2", 7200, 20.0), ("e1", "d2", "t3", 7300, None),
            ("e1", "d2", "t3", 7400, float("nan")), ("e2", "d1", "t1", 0, None)]
    fixes = spark.createDataFrame(rows, "edge_id string, device_id string, traj_id string, time long, speed_kmh float")
    got = FX.segment_hours(fixes).withColumn("hour", F.unix_timestamp("hour"))
    assert sorted(map(tuple, got.collect())) == [("e1", 3600, 1, 1, 1, 10.0), ("e1", 7200, 3, 2, 2, 20.0), ("e2", 0, 1, 1, 1, None)]


def test_node_path_collapses_repeats(spark):
    clean = spark.createDataFrame([(k, "t") for k in range(1, 7)] + [(9, "u")], "fix_id long, traj_id string")
    matches = spark.createDataFrame(
        [(1, "t", 1, 5), (2, "t", 2, 5), (4, "t", 4, 5), (3, "t", 3, 6), (6, "t", 6, 5), (5, "t", 6, 7)],
        "fix_id long, traj_id string, seq int, node_id long")
    got = {r.traj_id: (r.fixes, r.matched, r.nodes) for r in FX.node_paths(clean, matches).collect()}
    assert got == {"t": (6, 6, [5, 6, 5, 7, 5]), "u": (1, 0, [])}


def test_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="checkpoint"):
        checkpoint_dir(Session())
