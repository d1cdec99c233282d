"""The operators applied to a folder of Parquet tables: each a function of (spark, folder).

Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm import (decontaminate, language_crf, license_scan, line_dedup, mixing, perspectives, quality_cascade, simhash, token_counts,
                              token_shards, vector_codes, warc)
from streamlytics.session import run_dir
from streamlytics.tables import load

# Longest text, in tokens, that fits a training sequence.
TOKEN_LIMIT = 512
END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words and which benchmark items its benchmark passages hold."""
    return decontaminate.contamination_report(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a training sequence."""
    counts = token_counts.token_counts(load(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), run_dir(spark, "token_counts"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards and list where each one stands in them."""
    path = run_dir(spark, "token_shards")
    token_shards.write_shards(load(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=END_OF_TEXT)
    return token_shards.token_index(spark, path).withColumnRenamed("id", "doc_id")


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's perspective."""
    return perspectives.perspectives(load(spark, base_dir, "conversations"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a compressed web archive and list its records."""
    path = run_dir(spark, "warc")
    warc.write_archive(load(spark, base_dir, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words to take of each document so that sources reach their target weights."""
    return mixing.mix_report(load(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold, and the lines deleted."""
    return line_dedup.remove_repeated_passages(load(spark, base_dir, "documents").select("doc_id", "text"), count_col="deleted_lines")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-copies."""
    return simhash.near_copy_groups(load(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out of training."""
    docs = load(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_crf.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_crf.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each document and whether all rules keep it."""
    return quality_cascade.quality_report(load(spark, base_dir, "documents"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding as a code of 16 bytes, with the error of the code."""
    return vector_codes.code_report(load(spark, base_dir, "embeddings"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that each document names or states."""
    return license_scan.license_report(load(spark, base_dir, "documents"))
