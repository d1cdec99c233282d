"""Top-k per group.

``top_k`` filters ``row_number() <= k`` over a ranking window; Catalyst turns that into
a ``WindowGroupLimit`` so each task keeps only k rows per group before and after the
shuffle, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups, order, k: int, rank: str = "rnk") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (columns, descending ones
    given as ``F.desc(..)``), numbering them 1..k in column ``rank``; ``order`` must
    break every tie for a stable answer."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
