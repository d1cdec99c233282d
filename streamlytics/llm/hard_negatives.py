"""Hard negatives for training embeddings: rows of other labels that score nearly as high as a
row of the anchor's own label.

Anchors and candidates are dealt into tiles, and each pair of tiles is one task's work: the
scores of all its pairs are one matrix product, made by Strassen's recursive multiplication over
64-bit integers. It adds and subtracts exactly, so it gives the same scores as the plain product.
From each tile an anchor keeps short heaps of its best rows, and heaps of several tiles merge into
one. A first pass over the tiles finds each anchor's positives, a second one, for each positive,
the best negatives within a window of scores below it.

Defined cases: rows with a null label, a null vector or a null or non-finite component take no
part; ids are integers, and of rows with one id that with the least label and vector takes part;
equal scores go by id; where vectors differ in length, missing components count as 0; positives
with a score below 0 have an empty window. Other columns are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.llm import vectors
from streamlytics.llm.common import written

# Rows in a tile.
TILE_ANCHORS, TILE_ROWS = 1024, 8192
# Rows of a tile that are scored at once.
STRIP = 2048
# Matrices with a side up to this length are multiplied plainly.
PLAIN = 16
POSITIVE = pa.schema([(c, pa.int64()) for c in ("anchor_id", "id", "score")])
NEGATIVE = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "id", "score")])


def multiply(a: np.ndarray, b: np.ndarray, plain: int = PLAIN) -> np.ndarray:
    """``a @ b`` over 64-bit integers by Strassen's seven products of quarters, odd sides being
    padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= plain:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]
    p1 = multiply(a11 + a22, b11 + b22, plain)
    p2 = multiply(a21 + a22, b11, plain)
    p3 = multiply(a11, b12 - b22, plain)
    p4 = multiply(a22, b21 - b11, plain)
    p5 = multiply(a11 + a12, b22, plain)
    p6 = multiply(a21 - a11, b11 + b12, plain)
    p7 = multiply(a12 - a22, b21 + b22, plain)
    out = np.empty((2 * i, 2 * h), np.int64)
    out[:i, :h] = p1 + p4 - p5 + p7
    out[:i, h:] = p3 + p5
    out[i:, :h] = p2 + p4
    out[i:, h:] = p1 - p2 + p3 + p6
    return out[:m, :n]


def best_of(line: np.ndarray, ids: np.ndarray, free: np.ndarray, size: int) -> list[tuple[int, int]]:
    """A heap of the first ``size`` of the places ``free``, as (score downwards, id); ``ids`` rise."""
    found = line[free]
    if len(found) > size:
        least = np.partition(found, len(found) - size)[len(found) - size]
        above = np.flatnonzero(found > least)
        free = free[np.concatenate([above, np.flatnonzero(found == least)[:size - len(above)]])]
    return sorted(zip((-line[free]).tolist(), ids[free].tolist()))


def merged(heap: list[tuple[int, int]], other: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The first ``size`` of two heaps."""
    return list(islice(heapq.merge(heap, other), size))


def strips(a: pa.Table, b: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All rows of ``b`` by id, a strip at a time: their ids, labels and scores with each row of ``a``."""
    if len(a) and len(b):
        b = b.sort_by("id")
        width = max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (a, b))
        left = _matrix(a, width)
        for at in range(0, len(b), STRIP):
            part = b.slice(at, STRIP)
            yield part.column("id").to_numpy(), part.column("label").to_numpy(), multiply(left, np.ascontiguousarray(_matrix(part, width).T))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    return vectors.steps(table.column("vector").combine_chunks(), width)


def _tile_pairs(anchors: DataFrame, rows: DataFrame, of, schema: str) -> DataFrame:
    """``of(anchors, rows)`` for each pair of tiles, as Arrow tables; every row meets every anchor
    once. Copies for the other side's tiles are made only where there are several."""
    sides = []
    sizes = [(anchors, anchors.count(), TILE_ANCHORS), (rows, rows.count(), TILE_ROWS)]
    tiles = [max(1, -(-n // size)) for _, n, size in sizes]
    for at, (side, *_) in enumerate(sizes):
        own, other = ("a", "b") if at == 0 else ("b", "a")
        copies = F.explode(F.sequence(F.lit(0), F.lit(tiles[1 - at] - 1))).alias(other)
        sides.append(side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(tiles[at])).cast("int")).select("*", copies).groupBy("a", "b"))
    return sides[0].cogroup(sides[1]).applyInArrow(of, schema)


def _first(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Merge the tiles' heaps: the first ``size`` rows per key by score downwards, then id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per anchor (rows where ``anchor`` holds), its ``positives`` best rows of its own label and,
    for each of them, the ``negatives`` best rows of other labels that score at least
    ``least_percent`` percent of it and no more than it does."""
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = rows.where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & vectors.whole(F.col("row.vector")))
    rows = written(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "hard_negatives")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def same_label(a: pa.Table, b: pa.Table) -> pa.Table:
        own, labels = a.column("id").to_pylist(), a.column("label").to_pylist()
        heaps: list[list] = [[] for _ in own]
        for ids, others, scores in strips(a, b):
            for i, line in enumerate(scores):
                free = np.flatnonzero((others == labels[i]) & (ids != own[i]))
                heaps[i] = merged(heaps[i], best_of(line, ids, free, positives), positives)
        return pa.Table.from_pylist([{"anchor_id": own[i], "id": other, "score": -score} for i, heap in enumerate(heaps) for score, other in heap], POSITIVE)

    def in_window(a: pa.Table, b: pa.Table) -> pa.Table:
        own, labels, pairs = (a.column(c).to_pylist() for c in ("id", "label", "positives"))
        windows = [[(p, -(-least_percent * p["score"] // 100)) for p in found] for found in pairs]
        heaps: list[list] = [[[] for _ in found] for found in pairs]
        for ids, others, scores in strips(a, b):
            for i, line in enumerate(scores):
                near = np.flatnonzero((others != labels[i]) & (line <= max(p["score"] for p, _ in windows[i])) & (line >= min(low for _, low in windows[i])))
                for k, (p, low) in enumerate(windows[i]):
                    free = near[(line[near] <= p["score"]) & (line[near] >= low)]
                    heaps[i][k] = merged(heaps[i][k], best_of(line, ids, free, negatives), negatives)
        return pa.Table.from_pylist([{"anchor_id": own[i], "positive_id": p["id"], "positive_score": p["score"], "id": other, "score": -score}
                                     for i, found in enumerate(pairs) for k, p in enumerate(found) for score, other in heaps[i][k]], NEGATIVE)

    best = _first(_tile_pairs(anchors, rows, same_label, "anchor_id bigint, id bigint, score bigint"), ["anchor_id"], positives)
    pairs = best.groupBy(F.col("anchor_id").alias("of")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = written(anchors.join(pairs, F.col("id") == F.col("of")).drop("of"), "positives")
    found = _tile_pairs(known, rows, in_window, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    return _first(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
