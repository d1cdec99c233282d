"""Merging inputs: union of same-typed inputs and co-mapping of differently typed ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Union by name keeping duplicates; the inputs must have identical schemas
    (Spark would silently widen mismatched types)."""
    first = frames[0]
    for other in frames[1:]:
        a = {f.name: f.dataType for f in first.schema.fields}
        b = {f.name: f.dataType for f in other.schema.fields}
        if a != b:
            raise TypeError(f"union of different schemas: {first.schema} vs {other.schema}")
    return reduce(lambda x, y: x.unionByName(y), frames)


def co_map(left: DataFrame, right: DataFrame, left_cols: dict, right_cols: dict) -> DataFrame:
    """Map two differently typed inputs to one type (each with its own column
    expressions, same output names) and merge them."""
    if list(left_cols) != list(right_cols):
        raise ValueError("both sides must produce the same columns")
    return union_all(left.select(*[c.alias(n) for n, c in left_cols.items()]),
                     right.select(*[c.alias(n) for n, c in right_cols.items()]))
