"""A Merkle manifest: digests that prove each document of a dataset.

Every source has a tree of its own. Its leaves, ascending by document id, are
digests of whole rows; three neighbours at a time are hashed to a node of the
next level, until one is left. The trees' roots, in order of the sources,
make up one more tree, whose root stands for the dataset.

A tree is built in aligned blocks of WIDTH leaves, each by one task, which
appends nodes to a log in the order in which they are completed: a node right
after its last child. So a node's place in the log follows from sizes of
complete subtrees alone, and nobody has to search for it. The roots of the
blocks are the leaves of the next tier, which is built in the same way. To
prove a document, its siblings are read from the log of its block by their
places; what lies above the block is the same for all of its documents and
kept beside the log.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsnap.functions.ranking import global_rank
from roadsnap.session import materialize

#: Children of a node.
FAN = 3
#: Levels that one task builds, and the leaves that these cover.
LEVELS = 8
#: Characters of a digest.
HEX = 64
#: The columns of a document that its digest covers, in this order.
ROW = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(docs: DataFrame, columns: Iterable[str] = ROW) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it; - for null."""
    parts = []
    for name in columns:
        value = docs[name].cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height(leaves: int, most: int) -> int:
    """Levels above the leaves of a tree, but no more than `most`."""
    levels, size = 0, 1
    while size < leaves and levels < most:
        levels, size = levels + 1, size * FAN
    return levels


def place(level: int, node: int, leaves: int) -> int:
    """Where the log of a tree holds a node: after all that was completed
    before the node's last leaf, and after that leaf's own ancestors below."""
    last = min((node + 1) * FAN**level, leaves) - 1
    before, rest = last, last
    while rest := rest // FAN:
        before += rest
    return before + level


def write_log(leaves: Iterable[str], levels: int) -> list[str]:
    """The digests of a tree in the order in which its nodes are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)

    def close(level: int) -> None:
        parent = digest("".join(waiting[level]))
        waiting[level].clear()
        add(parent, level + 1)

    for leaf in leaves:
        add(leaf, 0)
        for level in range(levels):
            if len(waiting[level]) < FAN:
                break
            close(level)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def siblings(log: str, leaf: int, leaves: int, levels: int) -> Iterator[tuple[str, str]]:
    """Per level, the digests beside the node above `leaf`: before and after it."""
    for level in range(levels):
        node, nodes = leaf // FAN**level, -(-leaves // FAN**level)
        first = node - node % FAN
        yield tuple(
            "".join(log[HEX * p : HEX * (p + 1)] for p in (place(level, k, leaves) for k in run))
            for run in (range(first, node), range(node + 1, min(first + FAN, nodes)))
        )


def fold(leaf: str, proof: Iterable[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in proof:
        leaf = digest(before + leaf + after)
    return leaf


# ------------------------------------------------------------- building


def _build_tier(nodes: DataFrame, levels: int) -> DataFrame:
    """Logs of all blocks of (tree, index, leaves, digest): tree, block,
    leaves of the whole tree, the log and its last digest."""
    width = FAN**levels

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        leaves = block.column("leaves")[0].as_py()
        log = write_log(block.column("digest").to_pylist(), height(leaves, levels))
        own = block.slice(0, 1).select(["tree", "block", "leaves"])
        return own.append_column("log", pa.array(["".join(log)])).append_column("top", pa.array([log[-1]]))

    blocks = nodes.select("tree", F.floor(F.col("index") / width).alias("block"), "index", "leaves", "digest")
    return blocks.groupBy("tree", "block").applyInArrow(build, "tree long, block long, leaves long, log string, top string")


def _grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The tiers of all trees over (tree, index, leaves, digest), lowest first."""
    width, tiers = FAN**levels, []
    while True:
        tiers.append(materialize(_build_tier(nodes, levels), "manifest-tier"))
        open_ = tiers[-1].filter(F.col("leaves") > width)
        if open_.isEmpty():
            return tiers
        nodes = open_.select("tree", F.col("block").alias("index"), F.ceil(F.col("leaves") / width).alias("leaves"),
                             F.col("top").alias("digest"))


def _roots(tiers: list[DataFrame], levels: int) -> DataFrame:
    found = [t.filter(F.col("leaves") <= FAN**levels).select("tree", "top") for t in tiers]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def _leaf_proofs(blocks: DataFrame, levels: int) -> DataFrame:
    """(tree, index, above) for every leaf of blocks that know what is above them."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["block"] * FAN**levels
                size = min(FAN**levels, row["leaves"] - start)
                beyond = [(p["before"], p["after"]) for p in row["above"]]
                up = height(row["leaves"], levels)
                for first in range(0, size, 500):
                    some = range(first, min(first + 500, size))
                    proofs = [[*siblings(row["log"], k, size, up), *beyond] for k in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["tree"]] * len(some)), pa.array([start + k for k in some]), _proof_array(proofs)],
                        ["tree", "index", "above"])

    return blocks.select("tree", "block", "leaves", "log", "above").mapInArrow(prove, f"tree long, index long, above {PROOF}")


def _proof_array(proofs: list[list[tuple[str, str]]]) -> pa.ListArray:
    """Proofs as an Arrow column."""
    bounds, flat = [0], []
    for proof in proofs:
        flat += proof
        bounds.append(len(flat))
    pairs = [pa.array([pair[k] for pair in flat], pa.string()) for k in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(pairs, ["before", "after"]))


def _with_above(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The blocks of the lowest tier with the proof of each from there on.

    `tops` has the proof of each tree's root in `above`.
    """
    width, upper = FAN**levels, None
    for tier in reversed(tiers):
        blocks = tier.filter(F.col("leaves") <= width).join(tops, "tree")
        if upper is not None:
            inner = upper.withColumnRenamed("index", "block")
            blocks = blocks.unionByName(tier.filter(F.col("leaves") > width).join(inner, ["tree", "block"]))
        blocks = materialize(blocks, "manifest-blocks")
        upper = _leaf_proofs(blocks, levels)
    return blocks


class Manifest(NamedTuple):
    """entries: key, nth, place and leaf digest of each document; trees: source
    and root of each tree, and the root of them all; blocks: the logs of nodes,
    each with the proof of its last node."""

    entries: DataFrame
    trees: DataFrame
    blocks: DataFrame


def _keyed(docs: DataFrame, leaf: str, id_col: str) -> DataFrame:
    """Add what a document is looked up by: its id, or its digest if it has
    none, and its number among rows that share that."""
    key = F.coalesce(docs[id_col].cast("string"), F.col(leaf))
    keyed = docs.withColumn("key", key)
    return keyed.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy(leaf)))


def write_manifest(docs: DataFrame, path: str, id_col: str = "doc_id", source_col: str = "source",
                   columns: Iterable[str] = ROW, levels: int = LEVELS) -> None:
    """Build the manifest of all documents and write it below `path`.

    The digest of a document covers `columns`. Null sources form a tree of
    their own, before all others. Null ids come first in their tree; rows of
    equal ids stand in order of their digests, and all are kept. An empty
    table has a manifest without rows.
    """
    spark = docs.sparkSession
    leaves = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), row_digest(docs, columns).alias("leaf"))
    ranked = materialize(global_rank(leaves, ["source", "id", "leaf"], "rank"), "manifest-leaves")
    # Sources in order: as the ranks of their first documents.
    sizes = ranked.groupBy("source").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("leaves"))
    trees = materialize(global_rank(sizes, ["start"], "tree"), "manifest-trees")
    same = ranked["source"].eqNullSafe(trees["source"])
    placed = ranked.join(trees, same).select(
        "id", "tree", (F.col("rank") - F.col("start")).alias("index"), "leaves", "leaf")
    entries = _keyed(placed, "leaf", "id").withColumn("block", F.floor(F.col("index") / FAN**levels))
    entries.select("key", "nth", "tree", "block", "index", "leaf").write.parquet(f"{path}/entries")
    tiers = _grow(placed.withColumnRenamed("leaf", "digest"), levels)
    roots = materialize(_roots(tiers, levels), "manifest-roots")
    tops = _grow(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
                              F.lit(roots.count()).cast("long").alias("leaves"), F.col("top").alias("digest")), levels)
    top_blocks = _with_above(tops, _roots(tops, levels).select("tree", F.array().cast(PROOF).alias("above")), levels)
    above = _leaf_proofs(top_blocks, levels).select(F.col("index").alias("tree"), "above")
    _with_above(tiers, above, levels).withColumn("levels", F.lit(levels)).write.parquet(f"{path}/blocks")
    root = _roots(tops, levels).first()
    trees.join(roots, "tree").select(
        "tree", "source", F.col("top").alias("subroot"), F.lit(root and root["top"]).cast("string").alias("root")
    ).write.parquet(f"{path}/trees")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """A manifest that `write_manifest` wrote."""
    return Manifest(*(spark.read.parquet(f"{path}/{name}") for name in Manifest._fields))


# ------------------------------------------------------------ verifying


def verify(docs: DataFrame, manifest: Manifest, id_col: str = "doc_id", columns: Iterable[str] = ROW) -> DataFrame:
    """Check documents against a manifest of the same `columns`.

    Returns one row per input row: id; leaf, the digest that the manifest has
    of it; subroot, the root of its source; root; proof, the siblings of each
    level below the root; folded_root, where the document as it is now leads
    with them; verified, whether that is the root. Documents are looked up by
    id. A document that the manifest doesn't have gives nulls and is not
    verified. Rows without an id are looked up by their content, and the rows
    of an id that repeats are compared in order of their digests.
    """
    seen = docs.select(docs[id_col].alias("id"), row_digest(docs, columns).alias("seen"))
    kind = seen.schema["id"].dataType.simpleString()
    found = _keyed(seen, "seen", "id").join(manifest.entries, ["key", "nth"], "left")
    found = materialize(found.select("id", "seen", "tree", "block", "index", "leaf"), "manifest-seen")
    missing = found.filter("tree is null").select(
        "id", "leaf", "tree", F.lit(None).cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("folded_root"))

    def check(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        start, up = block["block"] * FAN ** block["levels"], height(block["leaves"], block["levels"])
        size = min(FAN ** block["levels"], block["leaves"] - start)
        beyond = [(p["before"], p["after"]) for p in block["above"]]
        proofs = [[*siblings(block["log"], k - start, size, up), *beyond] for k in rows.column("index").to_pylist()]
        roots = [fold(leaf, proof) for leaf, proof in zip(rows.column("seen").to_pylist(), proofs)]
        return rows.select(["id", "leaf", "tree"]).append_column("proof", _proof_array(proofs)).append_column(
            "folded_root", pa.array(roots, pa.string()))

    placed = found.filter("tree is not null")
    needed = manifest.blocks.join(placed.select("tree", "block").distinct(), ["tree", "block"], "left_semi")
    checked = placed.groupBy("tree", "block").cogroup(needed.groupBy("tree", "block")).applyInArrow(
        check, f"id {kind}, leaf string, tree long, proof {PROOF}, folded_root string")
    return checked.union(missing).join(manifest.trees, "tree", "left").select(
        "id", "leaf", "subroot", "root", "proof", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
