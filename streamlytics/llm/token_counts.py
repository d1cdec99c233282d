"""Token counts with a digest cache.

Each text is known by the SHA-256 of its normalised form (null as empty, otherwise
unchanged, as these tokenizers see every character) and each tokenizer by the SHA-256 of
its file. Counts stored under both are looked up; of the texts without one, each distinct
text is encoded once and its count is appended to the cache.

Defined cases: a null text counts as empty; every input row gets a row, also rows that
repeat or lack an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from streamlytics.llm.encoding import encoder, read_spec, text_slices, version_of

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def _cached(spark, path: str, version: str) -> DataFrame:
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.where(F.col("tokenizer") == version).select("digest", "n_tokens")


def token_counts(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of every text. ``tokenizer`` is a tokenizer file,
    ``cache`` a folder that all executors reach; runs may share it."""
    spark, spec = docs.sparkSession, read_spec(tokenizer)
    version = version_of(spec)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    # One row stands for each distinct text that the cache lacks.
    missing = (keyed.groupBy("digest").agg(F.min("id").alias("first_id"))
               .join(_cached(spark, cache, version), "digest", "left_anti")
               .select(F.col("digest").alias("new_digest"), "first_id"))
    texts = keyed.join(missing, (F.col("digest") == F.col("new_digest")) & F.col("id").eqNullSafe(F.col("first_id")), "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec).encode
        for batch in batches:
            digests, values = batch.column(0), batch.column(1).to_pylist()
            for a, b in text_slices(values):
                n = [len(ids) // 4 for ids in encode(values[a:b])]
                yield pa.RecordBatch.from_arrays([digests.slice(a, b - a), pa.array(n, pa.int64())], ["digest", "n_tokens"])

    counted = texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens bigint")
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    # Runs that share the cache at the same time may both store a text.
    counts = _cached(spark, cache, version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (keyed.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest")
            .join(counts, "digest", "left").select("id", "n_bytes", "n_tokens"))
