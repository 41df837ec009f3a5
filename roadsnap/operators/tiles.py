"""The targets nearest to many probes, found tile by tile with arrays.

A tile is a square of grid cells. It meets the targets of its own cells and of
those around it, so every probe sees all targets of the 3 x 3 cells around it.
Crowded tiles are dealt to several tasks, each with some of the probes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from roadsnap.session import materialize

#: Cells along the side of a tile, as a power of two.
TILE_BITS = 5
#: Probes that a task looks at together, and pairs that it measures at once:
#: few enough for their arrays to stay in the processor's cache.
PROBES, PAIRS = 50_000, 10_000


def near_targets(probes: DataFrame, targets: DataFrame, apart: Callable, slack: float, x: str, y: str,
                 within: Callable | None = None, rect: tuple[str, ...] = ()) -> DataFrame:
    """Add `_near` to the probes: the nearest targets of the 3 x 3 cells around.

    These are the nearest one and those that are at most `slack` farther, so
    that the caller can tell ties exactly. Probes have their cell in `_hx` and
    `_hy` and a number in `_pk`; targets have a row for every cell (`_tcx`,
    `_tcy`) that they are in, all with the same number in `_target`. `apart(x, y, t)` gives distances for arrays, where
    `t` gives a column of the targets. With `within`, only targets that satisfy
    it for the rectangle in the probe columns `rect` count.
    """
    key, wide = ["_tx", "_ty"], (1 << TILE_BITS) + 2
    dealt = probes.withColumn("_tx", F.shiftright("_hx", TILE_BITS)).withColumn("_ty", F.shiftright("_hy", TILE_BITS))
    parts = materialize(dealt.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PROBES).cast("int").alias("_parts")), "tiles")
    dealt = dealt.join(parts, key).withColumn("_part", F.pmod("_pk", F.col("_parts")).cast("int")).drop("_parts")

    def tiles(cell: str):
        return F.explode(F.sequence(F.shiftright(F.col(cell) - 1, TILE_BITS), F.shiftright(F.col(cell) + 1, TILE_BITS)))

    copies = targets.withColumn("_tx", tiles("_tcx")).withColumn("_ty", tiles("_tcy")).join(parts, key)
    copies = copies.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    kept, found = probes.columns, [c for c in targets.columns if c not in ("_tcx", "_tcy", "_target")]

    def search(p: pa.Table, t: pa.Table) -> pa.Table:
        hx, hy, n = p["_hx"].to_numpy(), p["_hy"].to_numpy(), p.num_rows
        picked, rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if n and t.num_rows:
            left, bottom = ((int(h[0]) >> TILE_BITS << TILE_BITS) - 1 for h in (hx, hy))
            cell = (t["_tcx"].to_numpy() - left) * wide + t["_tcy"].to_numpy() - bottom
            order = np.argsort(cell, kind="stable")
            t, begin = t.take(pa.array(order)), np.searchsorted(cell[order], np.arange(wide * wide + 1))
            # The three cells of a column follow each other.
            lowest = (hx[:, None] + np.array([-1, 0, 1]) - left) * wide + hy[:, None] - 1 - bottom
            first, length = begin[lowest], begin[lowest + 3] - begin[lowest]
            total = length.sum(1)
            ends, fields, same = np.cumsum(total), {}, np.unique(t["_target"].to_numpy(), return_inverse=True)[1]
            at_x, at_y, *sides = (p[c].to_numpy() for c in (x, y, *rect))
            cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS)), n])
            for low, high in zip(cuts[:-1], cuts[1:]):
                size, many = length[low:high].ravel(), total[low:high]
                at = np.repeat(first[low:high].ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
                row = np.repeat(np.arange(low, high), many)

                def target(name: str) -> np.ndarray:
                    if name not in fields:
                        fields[name] = t[name].to_numpy()
                    return fields[name][at]

                distance = apart(at_x[row], at_y[row], target)
                if within:
                    distance = np.where(within(*(side[row] for side in sides), target), distance, np.inf)
                least, some = np.full(high - low, np.inf), many > 0
                if some.any():
                    least[some] = np.minimum.reduceat(distance, (np.cumsum(many) - many)[some])
                near = (distance <= least[row - low] * (1 + 1e-9) + slack) & (distance < np.inf)
                at, row = at[near], row[near]
                # A target may be in several of the cells.
                once = np.unique(row * len(same) + same[at], return_index=True)[1]
                picked.append(at[once])
                rows.append(row[once])
        ends = np.r_[0, np.cumsum(np.bincount(np.concatenate(rows), minlength=n))].astype(np.int32)
        best = t.select(found).take(pa.array(np.concatenate(picked))).combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in best.columns]
        return p.select(kept).append_column("_near", pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, found)))

    near = ArrayType(StructType([targets.schema[c] for c in found]))
    schema = StructType([*probes.schema.fields, StructField("_near", near)])
    each = [*key, "_part"]
    return dealt.groupBy(*each).cogroup(copies.groupBy(*each)).applyInArrow(search, schema)
