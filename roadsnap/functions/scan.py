"""Ordered prefix scans that stay distributed.

A running value over a whole file ("the last way element opened before this
line", "how many <nd> lines so far") would put the file into one window
partition and so into one task. Instead the order key is cut into fixed
blocks: a window runs inside each (partition, block), a second window runs
over the per-block summaries (one row per block), and the two are combined.
No window group ever holds more than one block of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def blocked_prefix(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    max_cols: dict[str, str] | None = None,
    sum_cols: dict[str, str] | None = None,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Inclusive running max / sum along `order_col` within `part_cols`.

    max_cols maps an output name to an input column holding an orderable
    value (for example a struct whose first field is the order key, so that
    the running max is "the latest marker so far"); nulls are skipped.
    sum_cols maps an output name to a numeric input column.
    `order_col` must be an integer column.
    """
    max_cols = max_cols or {}
    sum_cols = sum_cols or {}
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    df = df.withColumn("_blk", blk)
    inner = (
        Window.partitionBy(*part_cols, "_blk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for out, src in max_cols.items():
        df = df.withColumn(f"_in_{out}", F.max(src).over(inner))
    for out, src in sum_cols.items():
        df = df.withColumn(f"_in_{out}", F.sum(src).over(inner))

    summary_aggs = [F.max(src).alias(f"_b_{out}") for out, src in max_cols.items()] + [
        F.sum(src).alias(f"_b_{out}") for out, src in sum_cols.items()
    ]
    summary = df.groupBy(*part_cols, "_blk").agg(*summary_aggs)
    before = (
        Window.partitionBy(*part_cols)
        .orderBy("_blk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select(
        *part_cols,
        "_blk",
        *[F.max(f"_b_{out}").over(before).alias(f"_c_{out}") for out in max_cols],
        *[F.sum(f"_b_{out}").over(before).alias(f"_c_{out}") for out in sum_cols],
    )
    df = df.join(carried, on=[*part_cols, "_blk"], how="left")
    for out in max_cols:
        df = df.withColumn(out, F.greatest(F.col(f"_c_{out}"), F.col(f"_in_{out}")))
    for out in sum_cols:
        df = df.withColumn(out, F.coalesce(F.col(f"_c_{out}"), F.lit(0)) + F.col(f"_in_{out}"))
    drop = ["_blk"] + [f"_in_{o}" for o in [*max_cols, *sum_cols]]
    drop += [f"_c_{o}" for o in [*max_cols, *sum_cols]]
    return df.drop(*drop)
