"""From raw documents to token ids: the stages of a training-text pipeline in order.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last one returns their tokens.  Rows without text or
without doc_id pass every stage, and so do rows given twice.  ``run`` writes every
stage's result to the session's shared folder, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.decontamination import contaminated
from basketry.llm.line_dedup import repeated_line_bitmaps, with_kept_lines
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.pieces import encoded
from basketry.llm.queries import toxicity_weights
from basketry.llm.storage import saved
from basketry.llm.toxicity import without_toxic
from basketry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return without_toxic(docs, toxicity_weights(docs, read_table(spark, sf_dir, "labels")))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that three or more documents share from all but one of them."""
    before, dropped = (_unused(docs, name) for name in ("n_lines", "n_dropped"))
    kept = with_kept_lines(docs, repeated_line_bitmaps(docs), before, dropped)
    if "n_chars" in docs.columns:
        changed = F.when(F.col(dropped) > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near duplicates.

    Rows that share a doc_id are one document; it stays if one of its texts is the first of a group.
    """
    leads = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
    others = leads.where(~F.col("first")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items, also with new numbers, names or units."""
    found = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with the SentencePiece vocabulary in TOKENIZER_DIR; ``decoded`` is the way back."""
    tokens = encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir`` and return the tokens of what is kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
