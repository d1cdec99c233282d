"""From raw documents to training tokens.

Documents whose language can't be told go, one of each group of near-copies stays, documents
with benchmark passages go, sources are mixed to their target weights, and what remains is
written as token shards. Each stage's result is stored and read back before the next one, so
a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlytics.llm import decontaminate, language_crf, mixing, simhash, token_shards
from streamlytics.llm.common import written
from streamlytics.llm.queries import END_OF_TEXT, tokenizer_file
from streamlytics.session import run_dir
from streamlytics.tables import load


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows by their text, labelled or not; it learns from
    labelled ones of every language."""
    return language_crf.keep_identified(docs, language_crf.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_near_copies(docs, shingle=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontaminate.remove_documents(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards; returns where each document stands in them."""
    path = run_dir(spark, "token_shards")
    token_shards.write_shards(docs, tokenizer_file("word_bpe_49k.json"), path, end_id=END_OF_TEXT)
    return token_shards.token_index(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
