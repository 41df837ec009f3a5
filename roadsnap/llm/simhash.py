"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit for each bit position that is set in over half of
the hashes of a text's word shingles. Two fingerprints that differ in at most
`d` bits differ in at most `d // s` bits in one of their `s` segments. So
every fingerprint is stored once per segment, and looked up by each value
in the small Hamming ball around each of its segments; what a lookup finds
counts only if the whole distance is within `d`. All this runs on distinct
fingerprints: copies of a text never meet each other, and documents of very
large groups get their verdict where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsnap.functions.components import connected_components
from roadsnap.functions.joins import join_groups
from roadsnap.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The 64-bit fingerprint of a text in UTF-8, A-Z taken as lower case.

    A text of fewer than `width` words is one shingle; one without words, or
    null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """One row (id, key, fingerprint) per document; key stands for id and text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(found.view(np.int64))], ["id", "key", "fingerprint"]
            )

    rows = docs.select(
        docs[id_col].alias("id"),
        F.xxhash64(docs[id_col], docs[text_col]).alias("key"),
        docs[text_col].cast("binary").alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(add, f"id {kind}, key long, fingerprint long")


def near_pairs(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """All pairs (a, b) of the distinct `fingerprint` values within `max_bits`.

    A fingerprint has at most as many partners as its Hamming ball has
    points, so the pairs grow in proportion to the fingerprints.
    """
    if segments < 2 or BITS % segments:
        raise ValueError(f"segments must be a divisor of {BITS}, 2 at least")
    size, radius = BITS // segments, max_bits // segments
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(size), r)]
    part = lambda k: F.shiftrightunsigned("fingerprint", k * size).bitwiseAND(F.lit((1 << size) - 1))
    stored = prints.select(
        F.col("fingerprint").alias("b"), F.posexplode(F.array(*[part(k) for k in range(segments)])).alias("segment", "value")
    )
    # Of the two values that a flip turns into each other, only the one with
    # the flip's lowest bit unset looks the other up.
    probes = (
        stored.select(F.col("b").alias("a"), "segment", "value", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip"))
        .filter(F.col("value").bitwiseAND(F.col("flip")).bitwiseAND(-F.col("flip")) == 0)
        .select("a", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("same"))
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Each fingerprint has dozens of probes, which take little room when stored
    # and much in memory: a merge join keeps them from being broadcast.
    met = probes.hint("merge").join(stored, ["segment", "value"]).filter(near & (~F.col("same") | (F.col("a") < F.col("b"))))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every document with its group of near-duplicates.

    Returns one row per input row: id, key, fingerprint, component_id (the
    smallest id that links reach) and kept_key (the key of the document that
    stands for the group). Null and empty texts share fingerprint 0. Null
    ids are never the smallest unless a group has no other.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, width), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first")
    distinct = materialize(prints.groupBy("fingerprint").agg(first, F.count("*").alias("copies")), "distinct-fingerprints")
    roots = materialize(connected_components(near_pairs(distinct.select("fingerprint"), max_bits)), "components")
    rooted = materialize(distinct.join(roots.hint("merge"), distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "copies", "first", F.coalesce("root", "fingerprint").alias("root")
    ), "rooted-fingerprints")
    firsts = materialize(rooted.groupBy("root").agg(F.min("first").alias("first"), F.count("*").alias("members")), "roots")
    groups = materialize(join_groups(rooted.drop("first"), firsts, "root", "members"), "groups")
    return join_groups(prints, groups, "fingerprint", "copies").select(
        "id", "key", "fingerprint", F.col("first.id").alias("component_id"), F.col("first.key").alias("kept_key")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of each group of near-duplicates, with the columns of `docs`.

    That of the smallest id stays, and one of rows that repeat it. Null and
    empty texts are near-duplicates of each other, so one of them is left. An
    empty table stays empty.
    """
    kept = near_duplicates(docs, width, max_bits, id_col, text_col).filter("key = kept_key").select("key").distinct()
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(docs[id_col], docs[text_col]).alias("key")
    )
    return rows.join(kept.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
