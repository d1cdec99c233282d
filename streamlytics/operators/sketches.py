"""Frequent items from summaries of bounded size.

A summary keeps a number of counters. When there are more items than that, the least of them go and
all others are lowered by as much, so a count falls short by no more than a fixed share of all
items, however many different ones there are. Summaries of separate parts are merged by adding
their counters, and their errors add up to the same share.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counters that a task holds for all its groups before it passes them on.
MOST_COUNTERS = 2_000_000


def trimmed(counts: Counter, size: int) -> Counter:
    """At most ``size`` counters: those above the next largest one, lowered by it."""
    if len(counts) <= size:
        return counts
    cut = heapq.nlargest(size + 1, counts.values())[-1]
    return Counter({item: n - cut for item, n in counts.items() if n > cut})


def frequent_items(df: DataFrame, group: Column, items: Column, share: float, error: float) -> DataFrame:
    """Items that make up at least ``share`` of their group: ``group, item, count, total``.

    ``items`` is an array of strings per row. A count is at most ``error`` of the total below the
    true one. No item below ``share - error`` is listed, and none from ``share`` on is missing."""
    size = round(1 / error)
    rows = df.select(group.alias("group"), items.alias("items"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, found, totals = None, {}, Counter()

        def passed_on() -> pa.RecordBatch:
            out = [(g, item, n) for g, counts in found.items() for item, n in trimmed(counts, size).items()] + [(g, None, n) for g, n in totals.items()]
            found.clear()
            totals.clear()
            columns = zip(*out) if out else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.string(), pa.int64()))], ["group", "item", "count"])

        for batch in batches:
            kind = batch.column(0).type
            for g, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own:
                    counts = found.setdefault(g, Counter())
                    counts.update(own)
                    totals[g] += len(own)
                    if len(counts) > 2 * size:
                        found[g] = trimmed(counts, size)
            if sum(map(len, found.values())) > MOST_COUNTERS:
                yield passed_on()
        if found:
            yield passed_on()

    parts = rows.mapInArrow(summarise, f"group {dict(rows.dtypes)['group']}, item string, count bigint")
    sums = parts.groupBy("group", "item").agg(F.sum("count").alias("count"))
    totals = parts.where(F.col("item").isNull()).groupBy(F.col("group").alias("of")).agg(F.sum("count").alias("total"))
    return sums.where(F.col("item").isNotNull()).join(totals, F.col("group").eqNullSafe(F.col("of"))).drop("of").where(
        F.col("count") >= F.col("total") * (share - error))
