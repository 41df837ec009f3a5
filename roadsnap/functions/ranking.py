"""Global ranks and exact order statistics without a single-partition window.

`row_number()` over an unpartitioned window moves every row to one task.
Here rows are range-partitioned and sorted by the order key, numbered inside
each partition, and offset by the counts of the partitions before them (a
table with one row per partition, so its size is bounded by the partition
count and it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsnap.session import materialize

#: Steps into which a pass of `nth_values` divides the range of a part.
BINS = 1024


def global_rank(df: DataFrame, order_cols: list[str], out: str,
                partitions: int | None = None) -> DataFrame:
    """Add `out`: 0-based rank of each row by `order_cols` (ascending).

    The order key should be unique; equal keys get distinct ranks in an
    unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pp", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "rank")
    per_part = ranged.groupBy("_pp").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    rows = sorted(per_part.collect(), key=lambda r: r["_pp"])
    base, offsets = 0, []
    for r in rows:
        offsets.append((r["_pp"], base, r["_first"]))
        base += r["_n"]
    off = spark.createDataFrame(offsets, "_pp int, _base long, _first long")
    ranked = ranged.join(F.broadcast(off), "_pp")
    return ranked.withColumn(
        out, F.col("_base") + F.col("_mid") - F.col("_first")
    ).drop("_pp", "_mid", "_base", "_first")


def rank_within(df: DataFrame, part_col: str, order_cols: list[str], out: str) -> DataFrame:
    """Add `out`: 1-based rank by `order_cols` inside each `part_col` value.

    A global rank over (part, order) is offset by the number of rows of the
    parts before; the offsets come from one row per part, so no part is
    ever ranked inside a single window task however large it is.
    """
    ranked = global_rank(df, [part_col, *order_cols], "_g")
    sizes = ranked.groupBy(part_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(part_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part_col, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    return ranked.join(starts, part_col).withColumn(
        out, (F.col("_g") - F.col("_start") + 1).cast("long")
    ).drop("_g", "_start")


def nth_values(rows: DataFrame, part: str, value: str, wanted: DataFrame) -> DataFrame:
    """The exact n-th smallest `value` of each `part` of `rows`, without a sort.

    `wanted` has a row for each part: part, n (from 1), and low and high, the
    least and greatest value there. Each pass counts the values between both
    in BINS equal steps and goes on with the step that holds the n-th, until
    all values left are equal. So a pass moves BINS counts a part, however
    many rows there are, and the range shrinks by that factor. Values must be
    finite. Returns part and value.
    """
    low, high, x = F.col("low"), F.col("high"), F.col(value)
    step = F.least(F.floor((x - low) / (high - low) * BINS), F.lit(BINS - 1))
    upto = F.sum("_size").over(Window.partitionBy(part).orderBy("_step"))
    found, left = [], wanted.select(part, "n", "low", "high")
    while True:
        found.append(left.where(low == high).select(part, low.alias(value)))
        left = left.where(low < high)
        if left.isEmpty():
            break
        steps = rows.select(part, value).join(left, part).where(x.between(low, high)).groupBy(part, "n", step.alias("_step")).agg(
            F.count(F.lit(1)).alias("_size"), F.min(x).alias("low"), F.max(x).alias("high"))
        steps = steps.withColumn("n", F.col("n") - upto + F.col("_size"))
        left = materialize(steps.where("n between 1 and _size").select(part, "n", "low", "high"), "value-ranges")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
