"""Near-copies by SimHash.

A fingerprint has 64 bits, each set if it is set in over half of the hashes of the text's
word shingles. Fingerprints within ``radius`` bits are linked and links form groups.

Candidates: 64 bits in ``radius + 3`` blocks; fingerprints within the radius agree on at
least three whole blocks, so each choice of three gives a key and only rows that share a
key are compared. A key with many rows is cut into tiles, and every two tiles meet in a
task of their own. Within a task the bits stand in 64 vertical planes: one operation
compares a bit of 64 pairs, carry-save counters add up the differing bits, and words whose
pairs all exceed the radius are left out from then on.

Each task returns a spanning tree of its links, not all pairs, and groups are joined across
tasks on Spark.

Defined cases: a null text has no words; a text without words has fingerprint 0 and is
linked like any other; one with fewer words than a shingle is one shingle; rows without an
id get their group's smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.common import written

SEED = 42
# Rows of a key that one task compares with each other or with as many others.
TILE = 1024
# Rows a task gathers before it compares them.
ROWS_AT_ONCE = 200_000


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The text's fingerprint as a signed 64-bit integer."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint_of(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return F.pandas_udf(of, "bigint")(text)


def block_masks(radius: int) -> list[int]:
    """Bit masks such that values within ``radius`` bits agree under at least one."""
    cuts = np.linspace(0, 64, radius + 4).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def link_within_groups(groups: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each row the row that stands for its set of linked rows. Rows of a group are
    adjacent; rows are linked if their values differ in at most ``radius`` bits."""
    roots = np.arange(len(values))
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    sizes = np.diff(edges)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 1]
    if not len(order):
        return roots
    sizes = sizes[order]
    ends = np.cumsum(sizes)
    # Rows of larger groups first: at distance k only a prefix still has partners.
    rows = np.repeat(edges[order] - (ends - sizes), sizes) + np.arange(ends[-1])
    group = np.repeat(np.arange(len(order)), sizes)
    n = len(rows)
    bits = np.unpackbits(values[rows].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((64, n // 64 + 2), np.uint64)
    planes.view(np.uint8)[:, :-(-n // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    label, width = np.arange(n), max(1, radius.bit_length())

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for k in range(1, int(sizes[0])):
        m = int(ends[np.searchsorted(-sizes, -k, "left") - 1])
        same = np.packbits(group[:m - k] == group[k:m], bitorder="little")
        near = np.zeros(-(-len(same) // 8), np.uint64)
        near.view(np.uint8)[:len(same)] = same
        words, skip, shift = np.arange(len(near)), k // 64, np.uint64(k % 64)
        counters, over = [np.zeros_like(near) for _ in range(width)], np.zeros_like(near)
        for b, plane in enumerate(planes):
            if b % 8 == 0 and b:
                alive = (near & ~over) != 0
                if not alive.all():
                    words, near, over, counters = words[alive], near[alive], over[alive], [c[alive] for c in counters]
                if not len(words):
                    break
            other = plane[words + skip] >> shift
            if shift:
                other |= plane[np.minimum(words + skip + 1, len(plane) - 1)] << (np.uint64(64) - shift)
            carry = plane[words] ^ other
            for j, c in enumerate(counters):
                counters[j], carry = c ^ carry, c & carry
            over |= carry
        if not len(words):
            continue
        for count in range(radius + 1, 1 << width):
            exact = np.full(len(words), ~np.uint64(0))
            for j, c in enumerate(counters):
                exact &= c if count >> j & 1 else ~c
            over |= exact
        found = np.unpackbits((near & ~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, bit = np.nonzero(found)
        left = words[word] * 64 + bit
        apart = label[left] != label[left + k]
        if apart.any():
            for i in left[apart].tolist():
                a, b = root(i), root(i + k)
                label[max(a, b)] = min(a, b)
            while (label[label] != label).any():
                label = label[label]
    roots[rows] = rows[label]
    return roots


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all values of the column ``fingerprint`` (each once) within
    ``radius`` bits, directly or over others."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
                     for i, mask in enumerate(block_masks(radius))])
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > TILE).select(
        F.col("key").alias("large_key"), F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    meets = F.when(F.col("tiles").isNull(), F.array(F.col("key"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.xxhash64("key", F.least(t, tile), F.greatest(t, tile))))
    dealt = (keyed.join(large, F.col("key") == F.col("large_key"), "left")
             .select("fingerprint", F.explode(meets).alias("place")).repartition("place").sortWithinPartitions("place"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(places, values):
            ends = values[link_within_groups(places, values.view(np.uint64), radius)]
            differ = values != ends
            return pa.RecordBatch.from_arrays([pa.array(values[differ]), pa.array(ends[differ])], ["a", "b"])

        values, places = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            values = np.concatenate([values, batch.column(0).to_numpy()])
            places = np.concatenate([places, batch.column(1).to_numpy()])
            if len(places) >= ROWS_AT_ONCE:
                last = int(np.searchsorted(places, places[-1], "left"))
                yield links(places[:last], values[:last])
                values, places = values[last:], places[last:]
        if len(places):
            yield links(places, values)

    return dealt.mapInArrow(link, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches over ``links`` (a, b).

    Each round hangs a node's larger neighbours, then its smaller ones, below the smallest;
    rounds follow the logarithm of the longest chain."""
    edges, seen = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("k")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.join(least, F.col("u") == F.col("k")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
        joined = hung.join(least, F.col("u") == F.col("k"))
        edges = written(joined.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                                      .alias("e")).select("e.*").where("u <> v").distinct(), "links")


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """Each ``fingerprint`` once with the ``root`` fingerprint of its group."""
    distinct = prints.select("fingerprint").distinct()
    roots = components(near_links(distinct, radius))
    return distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_copy_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of its group."""
    prints = written(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    roots = _grouped(prints, radius)
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).join(roots, "fingerprint")
    groups = least.groupBy("root").agg(F.min("least_id").alias("component_id"))
    ids = least.join(groups, "root").select(F.col("fingerprint").alias("f"), "component_id")
    return prints.join(ids, F.col("fingerprint") == F.col("f")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, any of those that
    repeat it; rows without an id give way to others. Columns unchanged."""
    rows = written(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("n"),
                               fingerprint(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    rank = F.struct(F.col(f"row.{id_col}").isNull().alias("none"), F.col(f"row.{id_col}").alias("id"), "n")
    least = rows.groupBy("fingerprint").agg(F.min(rank).alias("least")).join(_grouped(rows, radius), "fingerprint")
    kept = least.groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.n").alias("kept"))
    return rows.join(kept, F.col("n") == F.col("kept"), "left_semi").select("row.*")
