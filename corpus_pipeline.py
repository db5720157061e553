"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.llm.line_dedup import drop_repeated
from stagewise.llm.near_dedup import keep_one
from stagewise.llm.packing import pack_documents
from stagewise.llm.quality_rules import keep_good
from stagewise.llm.secret_scan import mask_secrets
from stagewise.session import bound_batches, run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the rules on their text or come from a rejected host."""
    bound_batches(spark)
    return keep_good(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops longer lines that came before, in the same or an earlier document."""
    bound_batches(spark)
    return drop_repeated(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    bound_batches(spark)
    return keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets."""
    return mask_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    bound_batches(spark)
    return pack_documents(docs, "$TOKENIZER_DIR/byte_bpe_50k.json")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near dedup", distinct_documents),
    ("secret scan", clean_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`, each written before the next one reads it."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
