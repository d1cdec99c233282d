"""Vectors from Arrow batches as matrices of integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components are counted in steps of 1 / SCALE. Beyond LIMIT steps they stay at LIMIT, so that
# squares and products of them fit 64 bits.
SCALE = 256
LIMIT = 1 << 28


def whole(vector: Column) -> Column:
    """Whether ``vector`` is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def steps(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole vectors as rows of ``width`` integers, ``floor(SCALE * x)`` each; what a shorter
    vector lacks is 0, and what a longer one has beyond ``width`` is left out."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.clip(np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out
