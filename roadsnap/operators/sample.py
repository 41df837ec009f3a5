"""Reproducible sampling of whole trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_trajectories(points: DataFrame, n: int, seed: int) -> DataFrame:
    """Every point row of exactly min(n, trajectories) trajectory ids.

    Ids are ranked by a seeded 64-bit hash (ties by the id itself) and the
    first n are kept: a uniform draw without replacement that the same seed
    repeats on the same input. The top-n runs as a distributed take-ordered
    (each task keeps n candidates); the chosen ids then semi-join the points.
    """
    if n < 1:
        raise ValueError(f"n must be >= 1, got {n}")
    ids = points.select("traj_id").distinct()
    chosen = ids.orderBy(F.xxhash64(F.lit(seed), "traj_id"), "traj_id").limit(n)
    return points.join(chosen, "traj_id", "left_semi")
