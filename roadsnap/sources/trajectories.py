"""Trajectory text lines: parse, validate, explode into points.

A line is `traj_id,x1,y1,t1,x2,y2,t2,...` (x = longitude, y = latitude,
t = epoch seconds). Parsing is done with built-in array and string
expressions, so every line is handled inside the JVM by the task that reads
it; lines of tens of thousands of characters are processed whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text forms accepted for a coordinate (a finite decimal) and for a time.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A number as programs write it, with an exponent where it is very small or large.
NUMBER_PATTERN = DECIMAL_PATTERN[:-1] + r"([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

POINT_TYPE = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("time", T.LongType()),
    ]
)

POINT_COLUMNS = ["line_id", "batch", "traj_id", "seq", "point_id", "x", "y", "time"]
REJECT_COLUMNS = ["line_id", "batch", "file", "value", "reason"]


@dataclass(frozen=True)
class Layout:
    """How a line of a trajectory file is laid out.

    delimiter  text between fields
    order      the fields of a point: x, y and t; others are skipped
    decimals   digits after the point that coordinates keep; None: all
    quoted     the id stands in double quotes if it needs to, a quote in it doubled
    """

    delimiter: str = ","
    order: tuple[str, ...] = ("x", "y", "t")
    decimals: int | None = None
    quoted: bool = False

    def __post_init__(self) -> None:
        if not self.delimiter or any(self.order.count(f) != 1 for f in "xyt"):
            raise ValueError(f"a layout needs a delimiter and each of x, y and t once: {self}")


STANDARD = Layout()


def bind(value: Column, body) -> Column:
    """Evaluate `value` once per row and pass it to `body` as a lambda variable.

    Catalyst inlines a projected column into every expression that uses it;
    for a split line used inside per-element lambdas that would split the
    line again for each field. Binding it as the argument of a one-element
    `transform` keeps it to a single evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def fields(value: Column, layout: Layout = STANDARD) -> Column:
    """Trimmed fields of a line, without one final empty field."""
    def cut(text: Column) -> Column:
        parts = F.split(text, f"\\Q{layout.delimiter}\\E")
        return F.transform(parts, lambda f: F.regexp_replace(f, r"^\s+|\s+$", ""))

    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    raw = cut(trimmed)
    if layout.quoted:
        id_ = F.regexp_extract(trimmed, r'^"((?:[^"]++|"")*+)"', 1)
        rest = F.regexp_replace(trimmed, r'^"(?:[^"]++|"")*+"', "")
        raw = F.when(trimmed.startswith('"'), F.concat(F.array(F.replace(id_, F.lit('""'), F.lit('"'))),
                                                       F.slice(cut(rest), 2, 1 << 30))).otherwise(raw)
    return bind(
        raw,
        lambda r: F.when(
            (F.size(r) > 0) & (F.element_at(r, -1) == F.lit("")), F.slice(r, 1, F.size(r) - 1)
        ).otherwise(r),
    )


def format_line(traj_id: Column, points: Column, layout: Layout) -> Column:
    """A line of the given layout from an id and an array of points whose
    fields x, y and t are text; other fields of the layout stay empty."""
    d = F.lit(layout.delimiter)
    if layout.quoted:
        needed = traj_id.contains(layout.delimiter) | traj_id.startswith('"')
        escaped = F.concat(F.lit('"'), F.replace(traj_id, F.lit('"'), F.lit('""')), F.lit('"'))
        traj_id = F.when(needed, escaped).otherwise(traj_id)
    one = lambda p: F.concat(*[F.concat(d, p[f] if f in ("x", "y", "t") else F.lit("")) for f in layout.order])
    return F.concat(traj_id, F.array_join(F.transform(points, one), ""))


def _coordinate(text: Column, decimals: int | None) -> Column:
    """A coordinate as a number; halves are rounded away from zero, as the
    first digit that isn't kept says."""
    number = text.try_cast("double")
    if decimals is None:
        return number
    shown = F.regexp_extract(text, rf"^[+-]?[0-9]*(\.[0-9]{{0,{decimals + 1}}})?", 0)
    return F.coalesce(F.round(shown.try_cast(f"decimal(38,{decimals + 1})"), decimals).cast("double"), number)


def _typed_points(f: Column, n_points: Column, layout: Layout) -> Column:
    """Array of (x, y, time) for the fields after the id; a value that does
    not read as required is null."""
    x, y, t = (layout.order.index(name) + 1 for name in ("x", "y", "t"))
    width = len(layout.order)
    return F.transform(
        F.sequence(F.lit(0), n_points - 1),
        lambda i: bind(
            F.struct(
                F.get(f, i * width + x).alias("xs"),
                F.get(f, i * width + y).alias("ys"),
                F.get(f, i * width + t).alias("ts"),
            ),
            lambda p: F.struct(
                F.when(p["xs"].rlike(DECIMAL_PATTERN), _coordinate(p["xs"], layout.decimals)).alias("x"),
                F.when(p["ys"].rlike(DECIMAL_PATTERN), _coordinate(p["ys"], layout.decimals)).alias("y"),
                F.when(p["ts"].rlike(INTEGER_PATTERN), p["ts"].try_cast("bigint")).alias("time"),
            ),
        ),
    )


def _is_bad(p: Column) -> Column:
    return (
        p["x"].isNull()
        | p["y"].isNull()
        | p["time"].isNull()
        | F.isnan(p["x"])
        | F.isnan(p["y"])
        | (F.abs(p["x"]) == F.lit(float("inf")))
        | (F.abs(p["y"]) == F.lit(float("inf")))
    )


def _parse(f: Column, layout: Layout) -> Column:
    """Struct (traj_id, reason, pts) of one line's field array."""
    n_fields, width = F.size(f), len(layout.order)
    shape_ok = (n_fields > 1) & (F.get(f, 0) != F.lit("")) & (((n_fields - 1) % width) == 0)
    typed = F.when(shape_ok, _typed_points(f, ((n_fields - 1) / width).cast("int"), layout))
    return bind(
        typed,
        lambda t: F.struct(
            F.when(n_fields > 0, F.get(f, 0)).alias("traj_id"),
            F.when(n_fields == 0, F.lit("empty"))
            .when((n_fields == 1) | (F.get(f, 0) == F.lit("")), F.lit("no_points"))
            .when(((n_fields - 1) % width) != 0, F.lit("field_count"))
            .when(F.exists(t, _is_bad), F.lit("bad_number"))
            .alias("reason"),
            t.alias("pts"),
        ),
    )


def parse_lines(lines: DataFrame, value_col: str = "value", layout: Layout = STANDARD) -> DataFrame:
    """Add `traj_id`, `reason` (null for a readable line) and `pts`.

    `pts` is the array of points of a readable line, in line order; it is
    null for a rejected line. Reasons, first that applies: 'empty',
    'no_points', 'field_count', 'bad_number'. The whole parse is one
    expression over the line, evaluated once per row.
    """
    parsed = lines.withColumn("_p", bind(fields(F.col(value_col), layout), lambda f: _parse(f, layout)))
    return parsed.select(
        *[c for c in lines.columns],
        F.col("_p.traj_id").alias("traj_id"),
        F.col("_p.reason").alias("reason"),
        F.when(F.col("_p.reason").isNull(), F.col("_p.pts"))
        .cast(T.ArrayType(POINT_TYPE))
        .alias("pts"),
    )


def explode_parsed(parsed: DataFrame) -> DataFrame:
    """One row per point of every readable parsed line."""
    # A rejected line has null `pts`. The outer explode keeps it as one row
    # with a null position, dropped after the generator: an inner explode
    # would make Catalyst infer `size(pts) > 0` below it and parse twice.
    return (
        parsed.select("line_id", "batch", "traj_id", F.posexplode_outer("pts").alias("pos", "p"))
        .where(F.col("pos").isNotNull())
        .select(
            "line_id",
            "batch",
            "traj_id",
            (F.col("pos") + 1).cast("int").alias("seq"),
            F.concat(F.col("traj_id"), F.lit("_"), (F.col("pos") + 1).cast("string")).alias(
                "point_id"
            ),
            F.col("p.x").alias("x"),
            F.col("p.y").alias("y"),
            F.col("p.time").alias("time"),
        )
    )


def explode_points(lines: DataFrame) -> DataFrame:
    """Points of every readable trajectory line (nothing deduplicated).

    Columns: line_id, batch, traj_id, seq (from 1), point_id
    (`<traj_id>_<seq>`), x, y, time.
    """
    return explode_parsed(parse_lines(lines))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that give no point, with the first reason found."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def replicate(points: DataFrame, k: int) -> DataFrame:
    """k renamed copies of every point: traj_id becomes `<traj_id>#<copy>`.

    Copies are produced by a per-row explode, so the work stays with the
    task holding the row and no shuffle is needed.
    """
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    copied = points.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(k))))
    copied = copied.withColumn("copy", F.col("copy").cast("int"))
    new_traj = F.concat(F.col("traj_id"), F.lit("#"), F.col("copy").cast("string"))
    return copied.select(
        "copy",
        "line_id",
        "seq",
        new_traj.alias("traj_id"),
        F.concat(new_traj, F.lit("_"), F.col("seq").cast("string")).alias("point_id"),
        "batch",
        "x",
        "y",
        "time",
    )
