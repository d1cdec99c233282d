"""Running aggregates: per key, the aggregate of all rows up to each row in arrival order.

A plain ``Window.partitionBy(key).orderBy(order)`` sorts every key in one task, so a
key holding a third of the input would put a third of the input in one task. Here the
arrival order is cut into blocks of bounded size and the work is done in two levels:

1. within ``(key, block)``, a window gives the running aggregate inside the block;
2. a per-``(key, block)`` summary, prefixed over the key's earlier blocks, gives what
   came before the block;
3. the two are joined on ``(key, block)`` and combined.

Only associative aggregates qualify (sum, count, min, max, and min/max of structs,
which give ``max_by``/``min_by`` with explicit tie-breaks). The summary has one row per
``(key, block)``, so the prefix windows stay small even for a hot key. When the input
fits in one block the plan is a single window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.functions.timecols import floor_div

# Target rows per block: large enough that block summaries stay small, small enough
# that one (key, block) window partition fits comfortably in one task.
DEFAULT_ROWS_PER_BLOCK = 1 << 20
# Most blocks for which the global prefix table is broadcast (a few MB at most).
MAX_BROADCAST_BLOCKS = 200_000

# Aggregates that combine from parts, and what combines them.
AGGREGATES = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
MERGES = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


# Shares of the rows at which the order column is looked up before it is cut; closer
# together at both ends, where single values may lie far from the others.
SHARES = sorted({i / 16 for i in range(1, 16)} | {s for k in range(5, 14) for s in (2.0 ** -k, 1 - 2.0 ** -k)})


@dataclass(frozen=True)
class Blocking:
    """How the leading order column is cut: ``blocks`` of equal ``width`` from ``origin`` on, up
    to where ``later`` takes over and numbers on."""

    origin: int
    width: int
    blocks: int
    later: Blocking | None = None

    @property
    def total(self) -> int:
        return self.blocks + (self.later.total if self.later else 0)

    def number(self, order: Column, first: int = 0) -> Column:
        """The block of each row, rising with ``order``."""
        own = floor_div(order - F.lit(self.origin), self.width) + F.lit(first)
        if not self.later:
            return own
        return F.when(order < self.later.origin, own).otherwise(self.later.number(order, first + self.blocks))


# For rows that need no cut, as their keys hold few rows each.
ONE_BLOCK = Blocking(0, 1, 1)


def plan_blocks(df: DataFrame, lead: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                min_blocks: int = 1) -> Blocking:
    """Cut the leading order column into blocks of about as many rows each.

    Runs one small aggregate (a single result row).
    """
    lo, hi, n, values = df.agg(F.min(lead), F.max(lead), F.count(F.lit(1)), F.percentile_approx(lead, SHARES, 1 << 15)).first()
    return plan_blocks_from(lo, hi, n, min_blocks, rows_per_block, values)


def plan_blocks_from(lo, hi, n, min_blocks: int = 1, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     values=None) -> Blocking:
    """Blocking from known smallest and largest order values and row count, and the order
    column's ``values`` at SHARES of the rows; without them blocks have equal width."""
    if not n or lo is None:
        return Blocking(0, 1, 1)
    lo, hi = int(lo), int(hi)
    blocks = max(1, min_blocks, -(-n // rows_per_block))
    starts = [(lo, 0.0)]
    for value, share in zip(values or [], SHARES):
        if value > starts[-1][0] and share - starts[-1][1] >= 1 / blocks:
            starts.append((int(value), share))
    found = None
    for (start, share), (end, end_share) in reversed(list(zip(starts, [*starts[1:], (hi + 1, 1.0)]))):
        width = max(1, -(-(end - start) // math.ceil(blocks * (end_share - share))))
        found = Blocking(start, width, -(-(end - start) // width), found)
    return found


def _combine(kind: str, inner: Column, before: Column) -> Column:
    if kind == "count":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(before, F.lit(0))
    if kind == "sum":
        return F.when(inner.isNull(), before).when(before.isNull(), inner).otherwise(inner + before)
    if kind == "min":
        return F.least(inner, before)
    return F.greatest(inner, before)


def running(df: DataFrame, keys, order, aggs: dict, *, exclusive: bool = False,
            rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
            blocking: Blocking | None = None, min_blocks: int | None = None) -> DataFrame:
    """Add running aggregate columns.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of sum, count,
    min, max. ``order`` lists the ordering columns; the first must be integral and,
    together with the rest, must order each key's rows uniquely. With ``exclusive``
    the frame stops before the current row (aggregates of *earlier* rows).

    Without keys the blocks are also the unit of parallelism, so at least
    ``min_blocks`` are used (default: the shuffle partition count). ``blocking`` may be
    planned by the caller, for example from a cheaper scan of the order column.
    """
    keys, order = list(keys), list(order)
    for kind, _ in aggs.values():
        if kind not in AGGREGATES:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    lead = order[0]
    names = list(aggs)
    inputs = {f"__in{i}": expr for i, (_, expr) in enumerate(aggs.values())}
    kinds = [kind for kind, _ in aggs.values()]
    kept = [c for c in df.columns if c not in aggs]
    base = df.withColumns(inputs)
    frame_end = -1 if exclusive else Window.currentRow
    if blocking is None:
        if not keys and min_blocks is None:
            min_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocking = plan_blocks(df, lead, rows_per_block, min_blocks or 1)

    if blocking.total <= 1:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
        return base.select(*kept, *[
            AGGREGATES[k](F.col(f"__in{i}")).over(w).alias(n) for i, (n, k) in enumerate(zip(names, kinds))])

    # One struct column holds the keys: it compares nulls as equal, so the window and the
    # plain equality join below use the same partitioning and rows are shuffled once.
    key = ["__key"] if keys else []
    if keys:
        base = base.withColumn("__key", F.struct(*keys))
    base = base.withColumn("__blk", blocking.number(F.col(lead)))
    w_in = Window.partitionBy(*key, "__blk").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    inner = base.select(*kept, *key, "__blk", *[
        AGGREGATES[k](F.col(f"__in{i}")).over(w_in).alias(f"__r{i}") for i, k in enumerate(kinds)])

    summary = base.groupBy(*key, "__blk").agg(*[
        AGGREGATES[k](F.col(f"__in{i}")).alias(f"__s{i}") for i, k in enumerate(kinds)])
    w_pre = Window.partitionBy(*key).orderBy("__blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *[F.col(k).alias("__pkey") for k in key],
        F.col("__blk").alias("__pblk"),
        *[MERGES[k](F.col(f"__s{i}")).over(w_pre).alias(f"__p{i}") for i, k in enumerate(kinds)])
    if not keys and blocking.total <= MAX_BROADCAST_BLOCKS:
        prefix = F.broadcast(prefix)
    cond = [F.col(k) == F.col("__pkey") for k in key]
    cond.append(F.col("__blk") == F.col("__pblk"))
    joined = inner.join(prefix, on=cond, how="left")
    return joined.select(*kept, *[
        _combine(k, F.col(f"__r{i}"), F.col(f"__p{i}")).alias(n)
        for i, (n, k) in enumerate(zip(names, kinds))])


def row_index(df: DataFrame, order, *, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
              name: str = "row_index") -> DataFrame:
    """0-based global position of each row in ``order`` (unique ordering), without
    moving all rows through one task."""
    out = running(df, [], order, {name: ("count", F.lit(1))}, rows_per_block=rows_per_block)
    return out.withColumn(name, F.col(name) - 1)


# Named running operators ------------------------------------------------------------
#
# Each emits one row per input row; ``order`` must order each key's rows uniquely.

def running_sum(df: DataFrame, keys, value: str, order, name: str | None = None, **kw) -> DataFrame:
    """The key's sum of ``value`` so far (nulls skipped; null while none seen)."""
    return running(df, keys, order, {name or f"running_{value}": ("sum", F.col(value))}, **kw)


def running_max(df: DataFrame, keys, value: str, order, name: str | None = None, **kw) -> DataFrame:
    """The key's largest ``value`` so far."""
    return running(df, keys, order, {name or f"max_{value}": ("max", F.col(value))}, **kw)


def running_min(df: DataFrame, keys, value: str, order, name: str | None = None, **kw) -> DataFrame:
    """The key's smallest ``value`` so far."""
    return running(df, keys, order, {name or f"min_{value}": ("min", F.col(value))}, **kw)


def _record_so_far(df, keys, value, order, cols, prefix, largest, **kw):
    lead = list(order)[0]
    tie = (-F.col(lead)) if largest else F.col(lead)
    rec = F.struct(F.col(value).alias("__v"), tie.alias("__t"), *[F.col(c).alias(c) for c in cols])
    out = running(df.where(F.col(value).isNotNull()), keys, order,
                  {"__rec": ("max" if largest else "min", rec)}, **kw)
    return out.select(*df.columns, *[F.col(f"__rec.{c}").alias(f"{prefix}_{c}") for c in cols])


def running_max_by(df: DataFrame, keys, value: str, order, cols, prefix: str = "best", **kw) -> DataFrame:
    """After every row (null ``value`` rows left out), the whole record (``cols``) with
    the largest ``value`` so far; the earliest record wins ties."""
    return _record_so_far(df, keys, value, order, cols, prefix, True, **kw)


def running_min_by(df: DataFrame, keys, value: str, order, cols, prefix: str = "worst", **kw) -> DataFrame:
    """After every row, the whole record with the smallest ``value`` so far; the
    earliest record wins ties."""
    return _record_so_far(df, keys, value, order, cols, prefix, False, **kw)


def running_reduce(df: DataFrame, keys, order, sums, label: str | None = None,
                   label_value: str = "Sum", **kw) -> DataFrame:
    """A running fold that adds ``sums`` columns: a key's first row passes unchanged;
    every later row carries the totals so far and, if given, ``label`` set to
    ``label_value``."""
    aggs = {f"__s_{c}": ("sum", F.col(c)) for c in sums}
    aggs["__n"] = ("count", F.lit(1))
    out = running(df, keys, order, aggs, **kw)
    first = F.col("__n") == 1
    replaced = {c: F.when(first, F.col(c).cast("bigint")).otherwise(F.col(f"__s_{c}")) for c in sums}
    if label:
        replaced[label] = F.when(first, F.col(label)).otherwise(F.lit(label_value))
    return out.withColumns(replaced).select(*df.columns)


def count_window_avg(df: DataFrame, keys, value: str, order, size: int = 2,
                     name: str = "avg", **kw) -> DataFrame:
    """Per key, the mean of every ``size`` consecutive non-null values, numbered by
    ``block``; an incomplete last block gives nothing."""
    kept = df.where(F.col(value).isNotNull())
    numbered = running(kept, keys, order, {"__n": ("count", F.lit(1))}, **kw)
    block = (F.floor((F.col("__n") - 1) / size) + 1).cast("int")
    return (numbered.withColumn("block", block).groupBy(*keys, "block")
            .agg(F.count(F.lit(1)).alias("__size"), F.avg(value).alias(name))
            .where(F.col("__size") == size).drop("__size"))
