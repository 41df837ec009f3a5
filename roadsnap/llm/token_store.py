"""Token ids as Parquet list columns, for reading some columns or rows only.

Documents are written in ascending id order, one row each. Token lists are
dictionary encoded; ids and positions, which grow steadily, are delta
encoded. Row groups and pages have a set size, and their indexes hold the
least and greatest id and position: a reader that wants a range of documents
or metadata without tokens skips the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsnap.llm.bpe import load, slices

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_tokens(docs: DataFrame, spec: str, path: str, end_id: int, metadata: list[str] | None = None,
                 partitions: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` and write the documents to `path`.

    Null texts count as empty. Rows with equal ids are all written, in the
    order of their texts; null ids come first. `metadata` names further
    columns of `docs` to store; they must not be called like the store's own:
    part, id, part_start, n_tokens and tokens.
    """
    metadata = metadata or []
    if clash := {"part", "id", "part_start", "n_tokens", "tokens", "text"} & set(metadata):
        raise ValueError(f"metadata columns clash with the store's own: {sorted(clash)}")
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        docs[id_col].alias("id"), *[docs[c] for c in metadata], F.coalesce(docs[text_col], F.lit("")).alias("text")
    )
    rows = rows.repartitionByRange(n, "id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    rows = rows.select(F.spark_partition_id().alias("part"), *rows.columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end, start = load(spec), np.array([end_id], "<u4").tobytes(), 0
        for batch in slices(batches):
            codes = [c + end for c in bpe.encode(batch.column("text").to_pylist())]
            bounds = np.cumsum([0, *(len(c) // 4 for c in codes)])
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
            own = [pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), tokens]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *own], [*batch.schema.names[:-1], "part_start", "n_tokens", "tokens"])
            start += int(bounds[-1])

    stored = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    rows.mapInArrow(encode, f"{stored}, part_start long, n_tokens long, tokens array<int>").write.options(**{
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#id": "false",
        "parquet.enable.dictionary#part_start": "false",
    }).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with `start`, the number of token ids before each.

    Selecting columns leaves the token lists unread. The position of a part
    is the sum of the parts before it, of which there is one row each.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before", "part_start", "part")


def with_checksum(stored: DataFrame) -> DataFrame:
    """Replace the token lists by `ids_crc32`, the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    others = [c for c in stored.columns if c != "tokens"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            values, bounds = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            found = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(found, pa.int64())], [*others, "ids_crc32"])

    kept = ", ".join(f"`{c}` {stored.schema[c].dataType.simpleString()}" for c in others)
    return stored.mapInArrow(add, f"{kept}, ids_crc32 long")
