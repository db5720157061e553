"""Jobs over the tables `documents` and `embeddings` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.bpe import decode_ids, encode_texts
from stagewise.llm.divergence import source_divergence
from stagewise.llm.near_dedup import near_classes
from stagewise.llm.nearest import top_k, whole_vectors
from stagewise.llm.packing import pack_documents
from stagewise.llm.quality_model import learn, scored
from stagewise.llm.quality_rules import quality_report
from stagewise.llm.secret_scan import secret_report
from stagewise.llm.sharding import shard_rows
from stagewise.llm.token_files import read_token_files, with_checksum, write_token_files
from stagewise.session import run_dir, work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    work_dir(spark)  # the operators write checkpoints
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents to 40 shards, and to 41."""
    return shard_rows(documents(spark, folder))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of every document."""
    return quality_report(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 token ids, and the checksum of its ids."""
    packed = pack_documents(documents(spark, folder), "$TOKENIZER_DIR/byte_bpe_50k.json")
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    tokenizer = "$TOKENIZER_DIR/word_bpe_49k.json"
    coded = decode_ids(encode_texts(documents(spark, folder), tokenizer), tokenizer)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings most like each one whose id is divisible by 100."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_classes(documents(spark, folder)).select("doc_id", "class_id", "class_size")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = documents(spark, folder)
    model = learn(docs, table(spark, folder, "labels"), ~held_out)
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to files and returns place, number and checksum of those read back."""
    path = run_dir(spark, "tokens")
    write_token_files(documents(spark, folder), "$TOKENIZER_DIR/word_bpe_49k.json", path, end=1)
    return with_checksum(read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words stand out in each."""
    return source_divergence(documents(spark, folder))
