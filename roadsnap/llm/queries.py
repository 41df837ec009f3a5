"""Corpus queries: functions of (spark, data folder) over the tables
`documents` and `labels`, each one operator with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsnap.llm import (
    bpe,
    exact_dedup,
    language,
    merge_replay,
    middle,
    mixing,
    outliers,
    personal_data,
    rule_ensemble,
    simhash,
    substring_dedup,
    token_store,
)
from roadsnap.session import load_table, scratch_path

#: Source weights, dealt in turn to the sources in code point order.
MIX_WEIGHTS = [3.0, 1.0, 2.0]
#: Token id that ends a document in stored tokens.
END_ID = 2
#: Least score of a document that counts as good.
GOOD = 0.3


def _remainder(n: int) -> Column:
    """Deals documents to n parts, for holding some back from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = language.train(language.draw_passages(docs.filter(~held_out)))
    found = language.identify(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    counted = rule_ensemble.with_statistics(load_table(spark, data_dir, "documents"))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    labels = load_table(spark, data_dir, "labels").filter(~held_out)
    model = rule_ensemble.learn(counted, rule_ensemble.draw_labels(labels, "quality"))
    return rule_ensemble.score_quality(counted, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and the verdict of the quality rules."""
    return outliers.quality_rules(load_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that repeat."""
    left = substring_dedup.remove_repeats(load_table(spark, data_dir, "documents"), width=35)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.exact_duplicates(load_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the weighted mix takes from it."""
    plan = mixing.plan_mix(load_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return plan.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicates(load_table(spark, data_dir, "documents"), width=3, max_bits=3)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("key") == F.col("kept_key")).alias("kept"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text that they decode to, as digests."""
    spec = bpe.read_spec()
    coded = bpe.encode_documents(load_table(spark, data_dir, "documents"), spec)
    return bpe.decode_documents(coded, spec).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token lists; per document, what the files hold."""
    path = scratch_path(spark, "tokens")
    docs = load_table(spark, data_dir, "documents")
    token_store.write_tokens(docs, bpe.read_spec(), path, END_ID, metadata=["lang", "source"])
    stored = token_store.read_tokens(spark, path).select("id", "start", "n_tokens", "tokens")
    return token_store.with_checksum(stored).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data in it."""
    docs = load_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_field(docs))
    return found.select(
        F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone",
        F.sha2("base_spans", 256).alias("base_sha256"), "spans",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level token ids and the bytes that they decode to, as digests."""
    ranks = merge_replay.read_ranks()
    coded = merge_replay.encode_documents(load_table(spark, data_dir, "documents"), ranks)
    return merge_replay.decode_documents(coded, ranks).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle part moved to the end, and moved back."""
    moved = middle.move_middle(load_table(spark, data_dir, "documents"))
    return moved.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
