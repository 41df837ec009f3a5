"""Exact deduplication by a tree merge of sorted digest runs.

Every document is reduced to a SHA-256 digest of its normalised text. The
digests start as one sorted run per input partition and are merged in rounds.
A run sits in a slot, a number of `ROUNDS` digits. The runs of the first
round take their slot from the partition that they come from; each round
replaces one digit of the slot by a digit of the digest and merges the up to
`FAN_IN` runs that then meet. After the last round a slot holds all entries
of its digests and every digest once. A digest that a third of all documents
share shrinks to one entry per run before each exchange. Documents of such
large groups get their verdict where they are, so no task ever sees the group
whole.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsnap.functions.joins import join_groups
from roadsnap.session import materialize

FAN_IN = 16
ROUNDS = 2
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def digest_groups(signatures: DataFrame, keep: str = "largest") -> DataFrame:
    """Merge (id, digest, n_bytes) rows into one entry per digest.

    Returns digest, keep_id and group_size. Entries only merge when digest
    and byte length both agree. `keep` says whether the largest or the
    smallest id of a group stays.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    best = F.max if keep == "largest" else F.min
    slots = FAN_IN**ROUNDS
    runs = signatures.select(
        "digest",
        "n_bytes",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        (F.spark_partition_id() % slots).alias("slot"),
    )
    for k in range(ROUNDS):
        unit = FAN_IN**k
        old = F.floor(F.col("slot") / unit) % FAN_IN
        new = F.conv(F.substring("digest", k + 1, 1), 16, 10).cast("int")
        runs = (
            runs.withColumn("slot", (F.col("slot") + (new - old) * unit).cast("int"))
            .groupBy("slot", "digest", "n_bytes")
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .sortWithinPartitions("slot", "digest")
        )
        runs = materialize(runs, f"digest-runs-{k}")
    return runs.select("digest", "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """Label every document with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z only; null equals
    the empty text. Returns one row per input row: the id column, keep_id,
    group_size, kept and text_sha256. Rows that repeat the kept id share its
    verdict; a group without any id has a null keep_id and is kept whole.
    Other columns of `docs` play no part, whatever their names.
    """
    text = normalised(docs[text_col])
    signatures = materialize(
        docs.select(
            docs[id_col].alias("id"),
            F.sha2(text, 256).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
        ),
        "digests",
    )
    return join_groups(signatures, digest_groups(signatures, keep), "digest", "group_size").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "largest") -> DataFrame:
    """One whole row of each group of equal texts, with the columns of `docs`.

    The row with the kept id stays; of rows repeating that id and text, one.
    The join is on digest and id together, so a large group is dealt out
    evenly.
    """
    text = normalised(docs[text_col])
    signatures = materialize(
        docs.select(
            docs[id_col].alias("id"),
            F.sha2(text, 256).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
        ),
        "digests",
    )
    winners = digest_groups(signatures, keep).select("digest", "keep_id")
    row = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("id"),
        F.sha2(text, 256).alias("digest"),
    )
    same = (row["digest"] == winners["digest"]) & row["id"].eqNullSafe(winners["keep_id"])
    return row.join(winners, same, "left_semi").dropDuplicates(["digest", "id"]).select("row.*")
