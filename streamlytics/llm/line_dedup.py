"""Repeated passages, found by aligning documents line by line.

Each line, each two consecutive lines and each whole text point to the first document that
holds them, and a document is compared with these documents only, however many repeat it. Two
lines in a row lead to a document that has them in this order, where the first holder of the
single lines may have them in another.
A pair is aligned with a patience diff: passages that occur once in both documents and stand in
the same order are anchors, and the other shared lines are matched between them. Runs of
matched lines are deleted from the later document, or only those of ``min_words`` words or more.

Earlier and later go by id, then by a hash of the text. Lines are compared without white
space at their ends; blank lines neither match nor interrupt a run, and go with it.

Defined cases: null texts stay null; rows without an id come first; rows that are equal in id
and text count as one document, and all of them change alike; a document whose lines all
stand in earlier ones keeps its row with an empty text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.common import written


def numbered_passages(text: str) -> list[tuple[int, int, bytes, bool]]:
    """Each line that isn't blank, each two in a row and all of them: the first one's number among
    those lines, how many there are, a 128-bit hash of the passage and of how often it came before,
    and whether the text has it once."""
    lines, out = [s.encode() for line in text.split("\n") if (s := line.strip())], []
    for size in sorted({1, 2, len(lines)}):
        passages = [b"\n".join(lines[i:i + size]) for i in range(len(lines) - size + 1)] if lines else []
        total, seen = Counter(passages), Counter()
        for i, passage in enumerate(passages):
            out.append((i, size, xxhash.xxh3_128_digest(passage, seen[passage]), total[passage] == 1))
            seen[passage] += 1
    return out


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest choice of pairs that rises in both numbers. They are sorted by the first number
    and, where that is equal, by the second one downwards, so that no line is chosen twice."""
    tails, ends, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        tails[at:at + 1], ends[at:at + 1] = [b], [i]
        before.append(ends[at - 1] if at else None)
    chosen, i = [], ends[-1] if ends else None
    while i is not None:
        chosen.append(pairs[i])
        i = before[i]
    return chosen[::-1]


def align(matches: list[tuple[int, int, bool]]) -> list[int]:
    """Patience diff over shared lines (number in the later text, in the earlier one, whether once
    in both): the later text's lines that are aligned."""
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))
    anchors = [(-1, -1), *_in_order([(a, b) for a, b, once in matches if once]), (1 << 60, 1 << 60)]
    aligned, i = [a for a, _ in anchors[1:-1]], 0
    rest = [(a, b) for a, b, once in matches if not once]
    for (a0, b0), (a1, b1) in zip(anchors, anchors[1:]):
        between = []
        while i < len(rest) and rest[i][0] < a1:
            if a0 < rest[i][0] and b0 < rest[i][1] < b1:
                between.append(rest[i])
            i += 1
        aligned += [a for a, _ in _in_order(between)]
    return sorted(aligned)


def cut_runs(text: str, aligned: set[int], min_words: int) -> tuple[str, int]:
    """``text`` without runs of aligned lines of ``min_words`` words or more, and how many lines
    were deleted."""
    lines, gone, run, words, number = text.split("\n"), set(), [], 0, 0
    for i, line in enumerate([*lines, "end"]):
        if i < len(lines) and not line.strip():
            if run:
                run.append(i)
            continue
        if number in aligned and i < len(lines):
            run.append(i)
            words += len(line.split())
        else:
            if words >= min_words:
                gone.update(run)
            run, words = [], 0
        number += 1
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def remove_repeated_passages(docs: DataFrame, min_words: int = 0, id_col: str = "doc_id", text_col: str = "text",
                             count_col: str | None = None) -> DataFrame:
    """``docs`` with passages of earlier documents deleted from the texts; with ``count_col``, also
    the number of deleted lines."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [(row, *own) for row, text in enumerate(part.column(2).to_pylist()) for own in numbered_passages(text or "")]
                row, number, size, passage, once = zip(*found) if found else ((), (), (), (), ())
                owner = pa.array(row, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), pa.array(number, pa.int32()), pa.array(size, pa.int32()),
                     pa.array(passage, pa.binary()), pa.array(once, pa.bool_())],
                    ["id", "h", "number", "size", "passage", "once"])

    found = written(texts.mapInArrow(passages, f"id {kind}, h bigint, number int, size int, passage binary, once boolean"), "passages")
    first = found.groupBy(F.col("passage").alias("shared")).agg(F.min(F.struct("id", "h", "number", "once")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = found.join(first, F.col("passage") == F.col("shared")).where(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("h") == F.col("first.h"))))
    shared = pairs.groupBy("id", "h", F.col("first.id").alias("first_id"), F.col("first.h").alias("first_h")).agg(
        F.collect_set(F.struct("number", "size", F.col("first.number").alias("at"), (F.col("once") & F.col("first.once")).alias("once"))).alias("matches"))

    def aligned(matches: pd.Series) -> pd.Series:
        return pd.Series([align([(m["number"] + i, m["at"] + i, m["once"]) for m in row for i in range(m["size"])]) for row in matches])

    runs = shared.select("id", "h", F.pandas_udf(aligned, "array<int>")("matches").alias("aligned")).groupBy(
        F.struct("id", "h").alias("later")).agg(F.flatten(F.collect_list("aligned")).alias("aligned"))

    def cut(texts: pd.Series, aligned: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if a is None or t is None else cut_runs(t, set(a.tolist()), min_words) for t, a in zip(texts, aligned)],
                            columns=["text", "deleted"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h")).alias("own"))
    done = rows.join(runs, F.col("own") == F.col("later"), "left").select(
        "row", F.pandas_udf(cut, "text string, deleted int")(F.col("row")[text_col], F.col("aligned")).alias("cut"))
    kept = [F.col("cut.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return done.select(*kept, *([F.col("cut.deleted").alias(count_col)] if count_col else []))
