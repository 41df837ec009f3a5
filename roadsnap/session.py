"""Session helpers: table loading, shared work folder, lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    A local session without one gets a fresh folder. On a cluster that would
    be a folder of one machine, which the others don't see, so there the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        current = tempfile.mkdtemp(prefix="roadsnap-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write `df` to the shared folder as parquet and read it back.

    Used between iterations of loops (tree levels, search rounds) so that the
    plan of the next round starts from stored rows instead of replaying the
    whole lineage, and so that a lost executor costs one stage, not the loop.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
