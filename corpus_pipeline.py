"""From raw documents to packed training sequences.

Each stage reads what the one before kept and stored. The first four return
documents with their own columns, the last one the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontaminate import remove_contaminated
from starforge.llm.line_dedup import drop_repeated_passages
from starforge.llm.ngram_join import ngram_classes
from starforge.llm.packing import pack_documents
from starforge.llm.quality import drop_poor_documents
from starforge.llm.storage import stored, unused
from starforge.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learned from ``labels`` reject."""
    return drop_poor_documents(docs, read_table(spark, sf_dir, "labels"))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each passage in its first document; drop documents of which nothing is left."""
    removed = unused(docs, "_removed")
    told = drop_repeated_passages(docs, count=removed)
    changed = F.col(removed) > 0
    told = told.where(~changed | (F.trim("text") != ""))
    return told.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    others = ngram_classes(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat items of ``benchmark``."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_passages),
    ("near duplicates", near_duplicates),
    ("decontamination", benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
