"""Prepares raw documents for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, is written as
Parquet and read again, so a lost executor never costs more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.llm.mixing import in_training_order, plan_mix
from boxcast.llm.near_copies import drop_near_copies
from boxcast.llm.pieces import encode_pieces
from boxcast.llm.quality import keep_good
from boxcast.llm.scratch import written
from boxcast.llm.secrets import redact
from boxcast.llm.text import n_words
from boxcast.sources.tables import load


def quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(documents)


def near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(documents)


def secret_scan(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets masked."""
    return redact(documents).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as the mix takes it."""
    return in_training_order(plan_mix(documents, n_words(F.col("text"))))


def piece_ids(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with the SentencePiece ids of their texts."""
    return encode_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    documents = load(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
