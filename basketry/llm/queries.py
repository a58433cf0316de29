"""Ready-made jobs over the tables ``documents`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    decontamination,
    filter_audit,
    html_text,
    line_dedup,
    near_duplicates,
    neighbours,
    pieces,
    quality,
    sharding,
    source_divergence,
    substring_dedup,
    token_counts,
    toxicity,
)
from basketry.llm.storage import saved
from basketry.session import work_path
from basketry.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document's text after removing lines that three or more documents share."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.repeated_line_bitmaps(documents)
    kept = line_dedup.with_kept_lines(documents, bitmaps)
    return kept.select(
        "doc_id",
        F.col("_n_lines").cast("long").alias("n_lines"),
        F.col("_n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of near equal bytes."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = sharding.in_slots(documents).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))).drop("text")
    slotted = saved(sized, "slotted-documents")
    maps = work_path(spark, "llm/slot-map")
    dealt = sharding.first_map(24)
    sharding.write_map(spark, maps, 0, dealt)
    sharding.write_map(spark, maps, 1, sharding.rebalanced(dealt, sharding.slot_loads(slotted), 24))
    placed = sharding.in_shards(slotted, sharding.read_map(spark, maps, 1))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    texts = pieces.encoded(read_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "by_library",
    )


def _held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is kept from training: those whose id has a CRC-32 divisible by 5."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one document in five is held out of training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = toxicity_weights(documents, read_table(spark, tables_dir, "labels"))
    return toxicity.toxicity_scores(documents, weights).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_weights(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn from ``labels`` (doc_id, toxic) outside the held-out fifth; the prior is their toxic share."""
    known = labels.where(~_held_out())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return toxicity.learn(documents.where(~_held_out()), known.where("toxic = 1"), prior)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one document in five is held out of training."""
    measured = saved(quality.with_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out() & F.col("quality").isin(0, 1))
    model = quality.fit(measured.join(labels.select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id"))
    return quality.quality_scores(measured, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of documents and benchmark items that they repeat, verbatim or with new values."""
    return decontamination.contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by 3-word shingles at 85%; the smallest doc_id of each is kept."""
    groups = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 20 = 0"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document after removing passages of 20 words and more that occurred earlier."""
    kept = substring_dedup.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extracted(read_table(spark, tables_dir, "pages"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order of the filters."""
    return filter_audit.filter_interactions(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def vocabulary_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of terms, and in which terms."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
