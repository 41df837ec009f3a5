"""Mix the sources of a corpus to target weights by repeating documents.

Sizes are summed per source. Each source gets a share of the wanted total by
its weight, at most `max_rate` times its own size; what a full source leaves
over goes to the others by weight. The share divided by the source's size is
its repetition rate: every document is taken floor(rate) times, and once more
with a probability of the fraction, drawn from a hash of the document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsnap.functions.ranking import global_rank
from roadsnap.session import materialize

#: Draws tried per source; the one whose total comes nearest the target is used.
DRAWS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and line breaks; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, sorted by code point with null last, the weights in turn."""
    ranked = global_rank(
        sources.select("source", F.col("source").isNull().alias("_last")), ["_last", "source"], "_k"
    )
    table = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select("source", table[(F.col("_k") % len(weights)).cast("int")].alias("weight"))


def source_targets(sources: DataFrame, total_rate: float, max_rate: float) -> DataFrame:
    """Add `target` to rows of source, source_size and weight.

    A target is weight times a common level, or the source's cap where that
    is less. The level rises until the targets add up to the wanted total; a
    round costs one aggregate of three numbers, however many sources there
    are.
    """
    cap = F.col("source_size") * F.lit(float(max_rate))
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        size, used, free = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not free:
            break
        above = (total_rate * (size or 0) - (used or 0.0)) / free
        if above <= level:
            break
        level = above
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _uniform(key: Column, draw: Column | int) -> Column:
    """A number in [0, 1) that depends on the document and the draw alone."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(draw) if isinstance(draw, int) else draw), 11)
    return bits / F.lit(float(1 << 53))


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    sizes = docs.select(
        docs[id_col].alias("id"),
        F.xxhash64(docs[id_col], docs[text_col]).alias("key"),
        docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"),
    )
    return materialize(sizes, "mix-sizes")


def _copies() -> Column:
    """How often a document is taken, by its key and its source's rate and draw."""
    extra = _uniform(F.col("key"), F.col("draw")) < F.col("rate") - F.floor("rate")
    return (F.floor("rate") + extra.cast("int")).cast("int").alias("copies")


def source_rates(sizes: DataFrame, weights: list[float], total_rate: float = 1.5, max_rate: float = 2.0) -> DataFrame:
    """One row per source: _source, source_size, target, rate and draw.

    `sizes` has a row (key, source, size) per document. Null sources form one
    source of their own. Of DRAWS sets of random numbers, `draw` names the one
    with which the source's total comes nearest its target.
    """
    if not weights or min(weights) <= 0 or not math.isfinite(sum(weights)):
        raise ValueError("weights must be positive numbers")
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    weighted = cyclic_weights(totals, weights)
    same = totals["source"].eqNullSafe(weighted["source"])
    weighted = materialize(totals.join(weighted, same).select(totals["*"], "weight"), "mix-weights")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rates = source_targets(weighted, total_rate, max_rate).select(
        F.col("source").alias("_source"), "source_size", "target", F.least(rate, F.lit(float(max_rate))).alias("rate")
    )
    rated = sizes.join(rates, sizes["source"].eqNullSafe(rates["_source"]))
    fraction = F.col("rate") - F.floor("rate")
    drawn = rated.groupBy("_source", "source_size", "target", "rate").agg(
        *[F.sum(F.when(_uniform(F.col("key"), k) < fraction, F.col("size")).otherwise(0)).alias(f"_{k}")
          for k in range(DRAWS)]
    )
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.least(*[F.struct(F.abs(F.col(f"_{k}") - missing).alias("off"), F.lit(k).alias("draw"))
                        for k in range(DRAWS)])
    return materialize(drawn.select("_source", "source_size", "target", "rate", nearest["draw"].alias("draw")), "mix-rates")


def plan_mix(docs: DataFrame, weights: list[float], total_rate: float = 1.5, max_rate: float = 2.0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Say for every document how often the mix takes it.

    Returns one row per input row: id, source, size, source_size, target and
    copies. Texts without words have size 0, and repeated rows are taken
    alike. An empty table gives an empty plan.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    rates = source_rates(sizes, weights, total_rate, max_rate)
    return sizes.join(rates, sizes["source"].eqNullSafe(rates["_source"])).select(
        "id", "source", "size", "source_size", "target", _copies()
    )


def mix_documents(docs: DataFrame, weights: list[float], total_rate: float = 1.5, max_rate: float = 2.0,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as plan_mix says.

    Texts without words are repeated at their source's rate like any other.
    Repeated rows are taken equally often, and an empty table stays empty.
    """
    rates = source_rates(_sizes(docs, id_col, text_col, source_col), weights, total_rate, max_rate)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[source_col].alias("source"),
        F.xxhash64(docs[id_col], docs[text_col]).alias("key"),
    )
    taken = rows.join(rates, rows["source"].eqNullSafe(rates["_source"])).select("row", _copies()).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
