"""Vectors compressed to short codes, one codebook entry for each part of a vector.

A vector is cut into equal parts, and each part position has a codebook of its own, fitted with
ball k-means: the parts that share an entry form a ball around it. Entries further away than
twice the ball's radius can't be nearest to any of its parts, so only the others are its
neighbours. A part closer to its entry than half the way to the nearest neighbour lies in the
ball's stable core and is done. The rest lie in rings, each bounded by half the way to one more
neighbour, and are compared with the neighbours up to their own ring. Each batch of rows forms
its own balls, so nothing but the codebooks is sent to the tasks. All arithmetic is in integers:
results don't depend on how the rows are split.

Defined cases: vectors that are null or have a null or non-finite component are left out, and so
are those of another length than most; equal distances go to the lower entry; unused entries
stay as they are; rows equal in id are rows of their own, and those without one come last; a table with fewer rows than entries
gets smaller codebooks, and an empty one has no codes. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.llm import vectors
from streamlytics.llm.common import written


def nearest_entries(parts: np.ndarray, entries: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries`` and the squared distance to it.
    ``held``: the entry each part has so far; any will do, a near one saves work."""
    own = ((parts - entries[held]) ** 2).sum(axis=1)
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    order = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, order, axis=1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, held, own)
    neighbours = (apart <= 4 * radius[:, None]).sum(axis=1)  # in order of distance, the entry itself among them
    best, least = held.copy(), own.copy()
    ring = np.arange(len(parts))
    for k in range(int(neighbours.max(initial=0))):
        ring = ring[(neighbours[held[ring]] > k)]
        ring = ring[apart[held[ring], k] <= 4 * own[ring]]
        entry = order[held[ring], k]
        away = ((parts[ring] - entries[entry]) ** 2).sum(axis=1)
        closer = (away < least[ring]) | (away == least[ring]) & (entry < best[ring])
        best[ring[closer]], least[ring[closer]] = entry[closer], away[closer]
    return best, least


def _assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` (id, label, vector, code) with the nearest entries as ``code`` and the squared
    distances to them summed as ``error``. ``books``: part, entry, component."""
    parts, _, size = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = vectors.steps(batch.column(2), parts * size)
            held = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(len(whole), parts).astype(np.int64)
            found = [nearest_entries(whole[:, p * size:(p + 1) * size], books[p], held[:, p]) for p in range(parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(least for _, least in found))],
                ["id", "label", "vector", "code", "error"])

    types = dict(rows.dtypes)
    return rows.select("id", "label", "vector", "code").mapInArrow(
        assign, f"id {types['id']}, label {types['label']}, vector {types['vector']}, code binary, error bigint")


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each used entry at the mean of its parts, rounded down."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            whole = vectors.steps(batch.column(0), parts * size).reshape(-1, size)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            place = (codes + np.arange(parts) * entries).ravel()
            np.add.at(total, place, np.hstack([whole, np.ones((len(whole), 1), np.int64)]))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], ["place", *names])

    names = [f"s{i}" for i in range(size)] + ["n"]
    sums = rows.select("vector", "code").mapInArrow(add, "place bigint, " + ", ".join(f"{c} bigint" for c in names))
    out = books.copy()
    for r in sums.groupBy("place").agg(*[F.sum(c).alias(c) for c in names]).collect():
        out[r["place"] // entries, r["place"] % entries] = [r[c] // r["n"] for c in names[:-1]]
    return out


def compress(df: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all whole vectors (``id, label, vector, code, error``) and the codebooks, as integers
    by part, entry and component. A code has one byte per part; there are 256 entries at most.

    The codebooks start as the parts of the vectors with the smallest ids and are moved
    ``rounds`` times."""
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(vectors.whole(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length")).limit(1).collect()
    width = lengths[0]["length"] if lengths else parts
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == width).withColumn("code", F.lit(bytes(parts)))
    first = rows.orderBy(F.asc_nulls_last("id"), F.col("vector").cast("string")).limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = vectors.steps(first, width).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    if not len(first):
        return rows.withColumn("error", F.lit(0).cast("bigint")), books
    for _ in range(rounds):
        rows = written(_assigned(rows, books), "vector_codes")
        books = _moved(rows, books)
    return written(_assigned(rows, books), "vector_codes"), books


def decompress(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that ``code`` stands for."""
    return np.concatenate([books[p, entry] for p, entry in enumerate(code)]) / vectors.SCALE


def code_report(df: DataFrame, **kw) -> DataFrame:
    """Per vector its code in hex digits, its error, that of all vectors with its label, and the
    SHA-256 of the codebooks."""
    rows, books = compress(df, **kw)
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
