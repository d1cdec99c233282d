"""Token ids in shards, each a wavelet matrix.

A shard holds the ids of consecutive documents as bit planes, highest bit first; after each
plane, ids with a 0 move before those with a 1. With counts of ones stored every 512 bits,
a reader finds the id at a position, counts an id or finds its k-th occurrence without
unpacking the shard; ``tokens_at``, ``count_tokens`` and ``find_token`` ask this of all shards.
Shards are rows of Parquet files, so Spark commits them whole and a
reader loads only the columns it needs.

Defined cases: a null text is empty and yields only the end id; documents without an id
come first; repeated rows are all written; an empty table gives no shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.llm.encoding import encoder, read_spec, text_slices

# Ids after which a shard is closed; a longer document makes a larger shard.
SHARD_TOKENS = 1 << 22
BLOCK = 512


class WaveletMatrix:
    """Ids as bit planes with rank and select."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n, self.width = n, len(planes)
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]  # ones before each block, then all
        self.zeros = [n - int(r[-1]) for r in self.ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Planes and ranks of ``ids``."""
        width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, ranks = [], []
        for bit in range(width - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            plane = np.packbits(ones, bitorder="little")
            planes.append(plane.tobytes())
            words = np.zeros(-(-len(plane) // (BLOCK // 8)) * (BLOCK // 64), np.uint64)
            words.view(np.uint8)[:len(plane)] = plane
            in_block = np.bitwise_count(words).reshape(-1, BLOCK // 64).sum(axis=1)
            ranks.append(np.concatenate([[0], np.cumsum(in_block)]).astype(np.uint32).tobytes())
            moved, zeros = np.empty_like(ids), len(ids) - int(in_block.sum())
            np.compress(~ones, ids, out=moved[:zeros])
            np.compress(ones, ids, out=moved[zeros:])
            ids = moved
        return planes, ranks

    def unpack(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint16 if self.width <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]  # quicker than assigning by a mask
            before[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = before
        return ids

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, plane = i // BLOCK, self.planes[level]
        bits = np.unpackbits(plane[block * BLOCK // 8:-(-i // 8)], bitorder="little")[:i - block * BLOCK]
        return int(self.ranks[level][block]) + int(bits.sum())

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level in range(self.width):
            one = int(self.planes[level][i // 8]) >> (i % 8) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if one else i - ones
            value = value << 1 | one
        return value

    def _range(self, token: int, i: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before position ``i`` stand after the last plane."""
        start = 0
        for level in range(self.width):
            a, b = self._ones(level, start), self._ones(level, i)
            if token >> (self.width - 1 - level) & 1:
                start, i = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, i = start - a, i - b
        return start, i

    def rank(self, token: int, i: int) -> int:
        """Occurrences of ``token`` before position ``i``."""
        if token >> self.width:
            return 0
        start, end = self._range(token, i)
        return end - start

    def count(self, token: int) -> int:
        return self.rank(token, self.n)

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        at = self._range(token, self.n)[0] + k
        for level in range(self.width - 1, -1, -1):
            one = token >> (self.width - 1 - level) & 1
            rank = at - self.zeros[level] if one else at
            low, high = 0, self.n  # the shortest prefix with rank + 1 such bits ends at the sought one
            while low < high:
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > rank else (mid + 1, high)
            at = low
        return at


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None, id_col: str = "doc_id",
                 text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts, each followed by ``end_id`` if given, into shards below ``path`` in
    ascending id order."""
    spec = read_spec(tokenizer)
    end = np.array([] if end_id is None else [end_id], np.uint32).tobytes()
    id_type = docs.schema[id_col].dataType
    kind = pa.string() if id_type.simpleString() == "string" else pa.int64()
    names = ["part", "shard", "ids", "lengths", "n_tokens", "planes", "ranks"]
    schema = (f"part int, shard int, ids array<{'string' if kind == pa.string() else 'bigint'}>, lengths array<int>, "
              "n_tokens bigint, planes array<binary>, ranks array<binary>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, ids, lengths, tokens, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def packed():
            planes, ranks = WaveletMatrix.pack(np.frombuffer(b"".join(tokens), np.uint32))
            values = [part, shard, ids, lengths, size, planes, ranks]
            types = [pa.int32(), pa.int32(), pa.list_(kind), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in text_slices(texts):
                for key, found in zip(keys[a:b], encoder(spec).encode([t or "" for t in texts[a:b]])):
                    ids.append(key)
                    tokens += [found, end]
                    lengths.append((len(found) + len(end)) // 4)
                    size += lengths[-1]
                    if size >= shard_tokens:
                        yield packed()
                        shard, ids, lengths, tokens, size = shard + 1, [], [], [], 0
        if ids:
            yield packed()

    rows = docs.select(F.col(id_col).cast("string" if kind == pa.string() else "bigint").alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id"), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, schema)
     .write.option("compression", "zstd").parquet(path))


def _documents(spark: SparkSession, path: str) -> DataFrame:
    """Unpacked documents with their shard and their place in it."""
    shards = spark.read.parquet(path)
    id_type = shards.schema["ids"].dataType.elementType

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                part, shard, keys, lengths, n, planes, ranks = [c[0] for c in row.columns]
                tokens = WaveletMatrix(n.as_py(), planes.as_py(), ranks.as_py()).unpack().astype("<u4").view(np.uint8)
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                for a in range(0, len(sizes), 2000):
                    own = slice(a, a + 2000)
                    first = int(ends[a] - sizes[a])
                    cuts = np.concatenate([[0], ends[own] - first]).astype(np.int32) * 4
                    values = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(
                        np.ascontiguousarray(tokens[first * 4:int(ends[own][-1]) * 4]))])
                    m = len(cuts) - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.as_py()] * m, pa.int32()), pa.array([shard.as_py()] * m, pa.int32()),
                         keys.values.slice(a, m), pa.array(ends[own] - sizes[own]), pa.array(sizes[own].astype(np.int64)), values],
                        ["part", "shard", "id", "at", "n_tokens", "tokens"])

    return shards.select("part", "shard", "ids", "lengths", "n_tokens", "planes", "ranks").mapInArrow(
        documents, f"part int, shard int, id {id_type.simpleString()}, at bigint, n_tokens bigint, tokens binary")


def _shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Each shard (``p, s``) with ``offset``, the number of ids in the shards before it."""
    return spark.read.parquet(path).select(
        F.col("part").alias("p"), F.col("shard").alias("s"), F.coalesce(F.sum("n_tokens").over(
            Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))


def _placed(found: DataFrame, path: str, *columns: str) -> DataFrame:
    """``found`` with ``start``, from the sizes of the shards before."""
    offsets = _shard_starts(found.sparkSession, path)
    return (found.join(offsets, (F.col("part") == F.col("p")) & (F.col("shard") == F.col("s")))
            .select("id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", *columns))


def _ask(spark: SparkSession, path: str, answer: Callable[[WaveletMatrix, int], list[tuple[int, int]]], wanted: Column | None = None) -> DataFrame:
    """``answer(matrix, offset)`` of every shard, or of those that are ``wanted`` by ``offset`` and
    ``n_tokens``: rows of ``offset, asked, found``. Shards stay packed."""
    shards = spark.read.parquet(path).join(_shard_starts(spark, path), (F.col("part") == F.col("p")) & (F.col("shard") == F.col("s")))

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, n, planes, ranks in zip(*(c for c in batch.columns)):
                offset = offset.as_py()
                rows = [(offset, *row) for row in answer(WaveletMatrix(n.as_py(), planes.as_py(), ranks.as_py()), offset)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["offset", "asked", "found"])

    return (shards if wanted is None else shards.where(wanted)).select("offset", "n_tokens", "planes", "ranks").mapInArrow(
        answers, "offset bigint, asked bigint, found bigint")


def tokens_at(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """``position, token``: the ids at ``positions``, counted over all shards in order. Only shards
    that hold one of them are read; positions beyond the end have no row."""
    def answer(matrix: WaveletMatrix, offset: int) -> list[tuple[int, int]]:
        return [(p, matrix.access(p - offset)) for p in positions if offset <= p < offset + matrix.n]

    held = F.exists(F.array(*map(F.lit, positions)).cast("array<bigint>"), lambda p: (p >= F.col("offset")) & (p < F.col("offset") + F.col("n_tokens")))
    return _ask(spark, path, answer, held).select(F.col("asked").alias("position"), F.col("found").alias("token"))


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``token, n``: how often each of ``tokens`` occurs; those that don't have no row."""
    found = _ask(spark, path, lambda matrix, _: [(t, matrix.count(t)) for t in set(tokens)])
    return found.groupBy(F.col("asked").alias("token")).agg(F.sum("found").alias("n")).where("n > 0")


def find_token(spark: SparkSession, path: str, token: int, k: int = 0) -> int | None:
    """Position of the ``k``-th occurrence of ``token``, from 0, over all shards; None if there are fewer."""
    counts = _ask(spark, path, lambda matrix, _: [(token, matrix.count(token))])
    upto = F.sum("found").over(Window.orderBy("offset"))
    shard = counts.where("found > 0").select("offset", (upto - F.col("found")).alias("before"), upto.alias("upto")).where(
        (F.col("before") <= k) & (F.col("upto") > k)).first()
    if shard is None or k < 0:
        return None
    own = _ask(spark, path, lambda matrix, offset: [(k, offset + matrix.select(token, k - shard["before"]))],
               (F.col("offset") == shard["offset"]) & (F.col("n_tokens") > 0))
    return own.first()["found"]


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the shards: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens`` (32-bit little-endian ids)."""
    return _placed(_documents(spark, path), path, "tokens")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_shards`` with the CRC-32 of each document's ids in place of the ids."""
    found = _documents(spark, path).select("part", "shard", "id", "at", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
    return _placed(found, path, "ids_crc32")
