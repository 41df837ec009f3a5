"""Assignment of points and segments to every widened cell containing them.

Spark has no fast strategy for `x BETWEEN x0 AND x1` joins: without an
equality it falls back to a nested-loop join. Here both sides are keyed by a
coarse bucket grid laid over the cells: every cell is exploded to the
buckets its widened rectangle overlaps, every point gets the one bucket it
falls in, the sides meet in an equi-join on the bucket, and the exact closed
rectangle test runs as a residual predicate. The bucket grid has about as
many buckets as there are cells, so the exploded cells table stays a small
multiple of the cells table. Spark broadcasts it when it is small enough in
bytes; otherwise both sides shuffle on the bucket, and hot ones are split.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsnap.session import materialize


@dataclass(frozen=True)
class BucketGrid:
    x0: float
    y0: float
    bw: float
    bh: float
    nx: int
    ny: int
    x1: float
    y1: float

    def bx(self, x: Column) -> Column:
        return F.floor((x - F.lit(self.x0)) / F.lit(self.bw))

    def by(self, y: Column) -> Column:
        return F.floor((y - F.lit(self.y0)) / F.lit(self.bh))

    def clamp_x(self, c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0)), F.lit(self.nx - 1)).cast("int")

    def clamp_y(self, c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0)), F.lit(self.ny - 1)).cast("int")


def bucket_grid(cells: DataFrame) -> BucketGrid:
    """Bucket grid over the cells' widened extent, about one bucket per cell.

    Where cells overlap a lot there are fewer: buckets are at least a quarter as
    wide as the average widened cell. So a cell has few buckets, however many
    cells there are.
    """
    r = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x0").alias("x0"), F.min("y0").alias("y0"),
        F.max("x1").alias("x1"), F.max("y1").alias("y1"),
        F.avg(F.col("x1") - F.col("x0")).alias("w"), F.avg(F.col("y1") - F.col("y0")).alias("h"),
    ).first()
    n = r["n"]
    if n == 0:
        return BucketGrid(0.0, 0.0, 1.0, 1.0, 1, 1, 0.0, 0.0)
    side = max(1, math.ceil(math.sqrt(n)))
    w = r["x1"] - r["x0"]
    h = r["y1"] - r["y0"]
    nx, ny = (min(side, math.ceil(4 * whole / one)) if one > 0 else side for whole, one in ((w, r["w"]), (h, r["h"])))
    bw = w / nx if w > 0 else 1.0
    bh = h / ny if h > 0 else 1.0
    return BucketGrid(r["x0"], r["y0"], bw, bh, nx, ny, r["x1"], r["y1"])


def _explode_rect(df: DataFrame, g: BucketGrid, x0: Column, y0: Column, x1: Column,
                  y1: Column) -> DataFrame:
    """One row per bucket a rectangle overlaps (clamped to the grid)."""
    lo_x, hi_x = g.clamp_x(g.bx(x0)), g.clamp_x(g.bx(x1))
    lo_y, hi_y = g.clamp_y(g.by(y0)), g.clamp_y(g.by(y1))
    return df.withColumn("_bx", F.explode(F.sequence(lo_x, hi_x))).withColumn(
        "_by", F.explode(F.sequence(lo_y, hi_y))
    )


def exploded_cells(cells: DataFrame, g: BucketGrid, cell_cols: list[str]) -> DataFrame:
    c = cells.select(*cell_cols)
    return _explode_rect(c, g, F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))


def assign_points(points: DataFrame, cells: DataFrame, x: str = "x", y: str = "y",
                  cell_cols: list[str] | None = None) -> DataFrame:
    """Every (point row, cell) with x0 <= x <= x1 and y0 <= y <= y1.

    Returns the point columns plus `cell_cols` (default pid and the widened
    rectangle). A point in no widened cell is absent.
    """
    cell_cols = cell_cols or ["pid", "x0", "y0", "x1", "y1"]
    for needed in ("x0", "y0", "x1", "y1"):
        if needed not in cell_cols:
            cell_cols = [*cell_cols, needed]
    g = bucket_grid(cells)
    ex = exploded_cells(cells, g, cell_cols)
    px, py = F.col(x), F.col(y)
    inside = (
        (px >= F.lit(g.x0)) & (px <= F.lit(g.x1)) & (py >= F.lit(g.y0)) & (py <= F.lit(g.y1))
    )
    keyed = points.where(inside).withColumn("_bx", g.clamp_x(g.bx(px))).withColumn(
        "_by", g.clamp_y(g.by(py))
    )
    joined = keyed.join(ex, on=["_bx", "_by"], how="inner")
    return joined.where(
        (px >= F.col("x0")) & (px <= F.col("x1")) & (py >= F.col("y0")) & (py <= F.col("y1"))
    ).drop("_bx", "_by")


def assign_rects(rects: DataFrame, cells: DataFrame, ax0: Column, ay0: Column, ax1: Column,
                 ay1: Column, cell_cols: list[str] | None = None) -> DataFrame:
    """Every (rectangle row, cell) whose closed rectangles overlap.

    Both sides are exploded to buckets; a pair met in several buckets is
    kept only in the bucket holding the lower-left corner of the overlap,
    so each pair appears once without a distinct.
    """
    cell_cols = cell_cols or ["pid", "x0", "y0", "x1", "y1"]
    g = bucket_grid(cells)
    ex = exploded_cells(cells, g, cell_cols)
    r = rects.withColumn("_rx0", ax0).withColumn("_ry0", ay0).withColumn(
        "_rx1", ax1).withColumn("_ry1", ay1)
    r = _explode_rect(r, g, F.col("_rx0"), F.col("_ry0"), F.col("_rx1"), F.col("_ry1"))
    joined = r.join(ex, on=["_bx", "_by"], how="inner")
    overlap = (
        (F.col("_rx0") <= F.col("x1")) & (F.col("_rx1") >= F.col("x0"))
        & (F.col("_ry0") <= F.col("y1")) & (F.col("_ry1") >= F.col("y0"))
    )
    ref_x = g.clamp_x(g.bx(F.greatest(F.col("_rx0"), F.col("x0"))))
    ref_y = g.clamp_y(g.by(F.greatest(F.col("_ry0"), F.col("y0"))))
    return joined.where(overlap & (F.col("_bx") == ref_x) & (F.col("_by") == ref_y)).drop(
        "_bx", "_by", "_rx0", "_ry0", "_rx1", "_ry1"
    )


def containing_cells(points: DataFrame, cells: DataFrame, x: str = "x", y: str = "y",
                     cell_cols: list[str] | None = None, name: str = "_cells") -> DataFrame:
    """Every point row with the array of widened cells containing it.

    The same closed test as `assign_points`, but the cells of a bucket are
    gathered into one array per bucket, so a point row stays one row: a
    caller that only needs to test the containing cells (and explodes the
    array for the rare rows that need one row per cell) saves the copies.
    Point rows in no widened cell are absent.
    """
    cell_cols = cell_cols or ["pid", "x0", "y0", "x1", "y1"]
    for needed in ("x0", "y0", "x1", "y1"):
        if needed not in cell_cols:
            cell_cols = [*cell_cols, needed]
    g = bucket_grid(cells)
    px, py = F.col(x), F.col(y)
    inside = (
        (px >= F.lit(g.x0)) & (px <= F.lit(g.x1)) & (py >= F.lit(g.y0)) & (py <= F.lit(g.y1))
    )
    keyed = points.where(inside).withColumn("_bx", g.clamp_x(g.bx(px))).withColumn(
        "_by", g.clamp_y(g.by(py))
    )
    # Only buckets that have points gather their cells.
    ex = exploded_cells(cells, g, cell_cols).join(keyed.select("_bx", "_by").distinct(), ["_bx", "_by"], "left_semi")
    per_bucket = ex.groupBy("_bx", "_by").agg(
        F.collect_list(F.struct(*cell_cols)).alias("_bucket_cells"))
    joined = keyed.join(per_bucket, on=["_bx", "_by"], how="inner")
    held = F.filter(
        "_bucket_cells",
        lambda c: (px >= c["x0"]) & (px <= c["x1"]) & (py >= c["y0"]) & (py <= c["y1"]),
    )
    out = joined.withColumn(name, held).drop("_bx", "_by", "_bucket_cells")
    return out.where(F.size(name) > 0)


#: Columns that make up a wider one, as a power of two.
JOINED_BITS = 3


def _numbering(cells: DataFrame, low: str, high: str) -> tuple[Callable[[DataFrame, str, str], DataFrame], int]:
    """A function that numbers positions along one axis, and the largest number.

    The limits `low` and `high` of all cells have numbers of their own, and so
    have the gaps between them. Comparing numbers thus tells exactly whether a
    position is within the limits of a cell. Positions have to lie within the
    outermost limits.
    """
    limits = cells.select(F.explode(F.array(low, high)).alias("_v")).distinct()
    r = limits.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).first()
    step = (r["high"] - r["low"]) / r["n"] or 1.0

    def stretch(v: str) -> Column:
        return F.floor((F.col(v) - F.lit(r["low"])) / F.lit(step))

    known = materialize(limits.groupBy(stretch("_v").alias("_s")).agg(F.collect_list("_v").alias("_limits")), "limits")
    room = 2 * known.agg(F.max(F.size("_limits"))).first()[0] + 1

    def number(df: DataFrame, v: str, name: str) -> DataFrame:
        below = F.size(F.filter("_limits", lambda e: e < F.col(v))) * 2
        part = below + F.array_contains("_limits", F.col(v)).cast("int")
        placed = df.withColumn("_s", stretch(v)).join(known, "_s", "left")
        part = F.when(F.col("_limits").isNotNull(), part).otherwise(0)
        return placed.withColumn(name, F.col("_s") * room + part).drop("_s", "_limits")

    return number, (r["n"] + 2) * room


def count_points(points: DataFrame, cells: DataFrame, by: tuple[str, ...] = (), x: str = "x", y: str = "y") -> DataFrame:
    """How many point rows each widened cell contains: pid, by, n.

    The same counts as those of `assign_points` per pid and `by`, without its
    rows, of which a point has very many where cells are much smaller than
    their extension. Points are counted in columns between the limits of the
    cells, and in wider columns made up of these. A cell is the sum of a few
    columns, and its part of a column is the difference of two running totals.
    Cells without points, and points with a null in `by`, are absent.
    """
    box = cells.agg(F.min("x0"), F.min("y0"), F.max("x1"), F.max("y1")).first()
    if box[0] is None:
        return points.select(F.lit("").alias("pid"), *by, F.lit(0).cast("long").alias("n")).limit(0)
    (across, last), (up, _) = _numbering(cells, "x0", "x1"), _numbering(cells, "y0", "y1")
    within = F.col(x).between(box[0], box[2]) & F.col(y).between(box[1], box[3])
    counted = up(across(points.where(within).select(*by, F.col(x).alias("_x"), F.col(y).alias("_y")), "_x", "_cx"), "_y", "_cy")
    counted = counted.groupBy(*by, "_cx", "_cy").agg(F.count(F.lit(1)).alias("n"))

    levels = -(-last.bit_length() // JOINED_BITS)
    widened = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: F.struct(
        k.alias("_level"), F.floor(F.col("_cx") / F.pow(F.lit(2.0), k * JOINED_BITS)).alias("_column")))
    column = ["_level", "_column"]

    def columns(a: Column, b: Column, level: int) -> Column:
        whole = F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(whole, lambda c: F.struct(F.lit(level).alias("_level"), c.alias("_column")))

    # The widest columns between the limits of a cell, and narrower ones at both ends.
    parts, first, end = [], F.col("_x0"), F.col("_x1") + 1
    for level in range(levels):
        size = 1 << JOINED_BITS * (level + 1)
        a, b = F.ceil(F.col("_x0") / size), F.floor((F.col("_x1") + 1) / size)
        parts += [columns(first, F.when(a < b, a * (1 << JOINED_BITS)).otherwise(end), level),
                  columns(F.when(a < b, b * (1 << JOINED_BITS)).otherwise(end), end, level)]
        first, end = a, b
    placed = cells.select("pid", "x0", "y0", "x1", "y1")
    for number, v, name in ((across, "x0", "_x0"), (across, "x1", "_x1"), (up, "y0", "_y0"), (up, "y1", "_y1")):
        placed = number(placed, v, name)
    # A total up to the upper limit, less one up to just below the lower one.
    ends = F.array(F.struct(F.col("_y1").alias("_cy"), F.lit(1).alias("_sign")), F.struct((F.col("_y0") - 1).alias("_cy"), F.lit(-1).alias("_sign")))
    asked = placed.select("pid", F.explode(F.concat(*parts)).alias("_c"), ends.alias("_e")).select("pid", "_c.*", "_e")
    asked = materialize(asked, "cell-columns")
    counted = counted.select(*by, "_cy", "n", F.explode(widened).alias("_c")).select(*by, "_cy", "n", "_c.*")
    counted = counted.join(asked.select(*column).distinct(), column, "left_semi")
    counted = materialize(counted.groupBy(*column, *by, "_cy").agg(F.sum("n").alias("n")), "column-counts")
    asked = asked.join(counted.select(*column, *by).distinct(), column).select(*column, *by, "pid", F.explode("_e").alias("_e"))
    asked = asked.select(*column, *by, "_e._cy", F.lit(0).cast("long").alias("n"), "pid", "_e._sign")
    upwards = Window.partitionBy(*column, *by).orderBy("_cy").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = asked.unionByName(counted, allowMissingColumns=True).withColumn("n", F.sum("n").over(upwards))
    found = totals.where(F.col("_sign").isNotNull()).groupBy("pid", *by).agg(F.sum(F.col("n") * F.col("_sign")).alias("n"))
    return found.where("n > 0")
