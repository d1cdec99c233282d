"""Time windows: tumbling (optionally offset), sliding and session windows.

Tumbling and sliding windows are aggregated with partial (map-side) aggregation, so a
shuffle carries at most one row per key and window per task. Windows are aligned to
the epoch plus an optional offset and are half-open ``[start, end)``; empty windows
produce nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.functions.timecols import floor_to
from streamlytics.operators.running import AGGREGATES, DEFAULT_ROWS_PER_BLOCK, running


def window_agg(df: DataFrame, keys, time: str, size: str, aggs, slide: str | None = None,
               offset: str | None = None) -> DataFrame:
    """Aggregate per key and time window of a timestamp column.

    Tumbling when ``slide`` is None, sliding otherwise; ``offset`` shifts the window
    starts (``"-8 hours"`` gives days starting at midnight UTC+8). Windows are aligned
    to the epoch and half-open. ``aggs`` maps output names to aggregate columns.
    Output: keys, ``window_start``, ``window_end``, then the aggregates. Works on
    streams too (add ``withWatermark`` to bound the state).
    """
    if slide or offset:
        w = F.window(time, size, slide or size, offset)
    else:
        w = F.window(time, size)
    return (df.groupBy(*keys, w.alias("__w")).agg(*[c.alias(n) for n, c in aggs.items()])
            .select(*keys, F.col("__w.start").alias("window_start"),
                    F.col("__w.end").alias("window_end"), *aggs))


def tumbling(df: DataFrame, keys, time: str, size: str, aggs, offset: str | None = None) -> DataFrame:
    """Aggregate per key and tumbling window of a timestamp column (see ``window_agg``)."""
    return window_agg(df, keys, time, size, aggs, offset=offset)


def session_window_agg(df: DataFrame, keys, time: str, gap: str, aggs) -> DataFrame:
    """Spark's native session windows (rows up to ``gap`` apart share a session), for
    streams with a watermark; in batch ``sessions`` splits hot keys into blocks."""
    w = F.session_window(time, gap)
    return (df.groupBy(*keys, w.alias("__s")).agg(*[c.alias(n) for n, c in aggs.items()])
            .select(*keys, F.col("__s.start").alias("session_start"),
                    F.col("__s.end").alias("session_end"), *aggs))


def sliding_ms(df: DataFrame, keys, time_ms: str, size_ms: int, slide_ms: int, aggs) -> DataFrame:
    """Aggregate per key over windows ``[s, s + size)`` for every ``s`` that is a multiple
    of ``slide``. ``aggs`` maps output names to ``(kind, column)`` as in ``running``.

    Rows are first aggregated per key and slide. These sums are then read in order of time, each
    with those up to a window's length before it, and give the windows that end before the next one:
    a task sorts sums, not their copies in ``size / slide`` windows."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    panes = df.groupBy(*keys, floor_to(F.col(time_ms), slide_ms).alias("__pane")).agg(
        *[AGGREGATES[kind](c).alias(n) for n, (kind, c) in aggs.items()]).where(F.col("__pane").isNotNull())
    reach, by_time = size_ms - slide_ms, Window.partitionBy(*keys).orderBy("__pane")
    held = F.collect_list(F.struct("__pane", *aggs)).over(by_time.rangeBetween(-reach, Window.currentRow))
    # ``least`` skips the null after a key's last sum.
    starts = F.sequence(F.col("__pane") - reach, F.least("__pane", F.lead("__pane").over(by_time) - size_ms), F.lit(slide_ms))
    windows = panes.select(*keys, held.alias("__held"), starts.alias("__starts")).select(
        *keys, "__held", F.explode("__starts").alias("window_start_ms"))
    inside = F.filter("__held", lambda pane: pane["__pane"] >= F.col("window_start_ms"))
    return (windows.withColumn("__held", inside)
            .select(*keys, "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    *[_merged(F.col("__held")[n], kind).alias(n) for n, (kind, _) in aggs.items()]))


def _merged(values: Column, kind: str) -> Column:
    """Partial results of an aggregate in an array as one; nulls are left out."""
    if kind in ("min", "max"):
        return (F.array_min if kind == "min" else F.array_max)(values)
    return F.reduce(F.slice(values, 2, F.size(values)), values[0], lambda total, value: F.coalesce(total + value, total, value))


def sessions(df: DataFrame, keys, time: str, gap_seconds: int, order: str,
             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Session windows: a row starts a new session when it is more than ``gap`` after
    the previous row of its key; rows exactly ``gap`` apart share a session.

    Returns keys, ``session_start``, ``session_end`` (last time plus the gap) and
    ``lines``. Built from two running passes (previous time, then current session
    start) so a hot key is split into blocks rather than sorted in one task.
    """
    keys = list(keys)
    gap_us = gap_seconds * 1_000_000
    timed = df.select(*keys, order, F.unix_micros(F.col(time)).alias("__t"))
    prev = running(timed, keys, ["__t", order], {"__prev": ("max", F.col("__t"))},
                   exclusive=True, rows_per_block=rows_per_block)
    starts = prev.withColumn(
        "__start", F.when(F.col("__prev").isNull() | (F.col("__t") - F.col("__prev") > gap_us),
                          F.col("__t")))
    current = running(starts, keys, ["__t", order], {"__session": ("max", F.col("__start"))},
                      rows_per_block=rows_per_block)
    return (current.groupBy(*keys, "__session")
            .agg(F.max("__t").alias("__last"), F.count(F.lit(1)).alias("lines"))
            .select(*keys, F.timestamp_micros("__session").alias("session_start"),
                    F.timestamp_micros(F.col("__last") + F.lit(gap_us)).alias("session_end"),
                    "lines"))
