"""Event time with a watermark, allowed lateness and a side output for late rows.

The watermark seen by a row is the largest event time among all *earlier* rows (in
arrival order, over every key) less the delay, less 1 ms; it is null for the first row.
Each row is judged against its own window ``[start, end)``:

* ``on_time``       the watermark is null or ``wm < end - 1``
* ``allowed_late``  ``end - 1 <= wm < end - 1 + lateness``
* ``too_late``      ``wm >= end - 1 + lateness``

The watermark is a global prefix maximum. It is computed with the two-level running
operator: per-block maxima are prefixed on a table with one row per block, and rows
are sorted only within their block, so no task sees more than one block of rows.

The firing log of a window: firing 0 carries the total of its on-time rows (if any);
every allowed-late row, in arrival order, adds firing k = 1, 2, ... carrying the
on-time total plus the allowed-late counts up to it. Rows too late go to a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.functions.timecols import floor_to
from streamlytics.operators.running import DEFAULT_ROWS_PER_BLOCK, Blocking, running

ON_TIME, ALLOWED_LATE, TOO_LATE = "on_time", "allowed_late", "too_late"


def assign_watermark(rows: DataFrame, *, time_ms: str, order: str, delay_ms: int,
                     initial_max: int | None = None, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     blocking: Blocking | None = None, name: str = "wm") -> DataFrame:
    """Add the watermark each row sees on arrival: the largest ``time_ms`` of earlier
    rows (over all keys) less ``delay_ms`` less 1; null for the first row."""
    with_wm = running(rows, [], [order], {"__prev_max": ("max", F.col(time_ms))},
                      exclusive=True, rows_per_block=rows_per_block, blocking=blocking)
    prev = F.col("__prev_max")
    if initial_max is not None:
        prev = F.greatest(prev, F.lit(initial_max).cast("bigint"))
    return with_wm.withColumn(name, prev - F.lit(delay_ms + 1)).drop("__prev_max")


def stamp(rows: DataFrame, *, time_ms: str, order: str, size_ms: int, delay_ms: int,
          lateness_ms: int = 0, offset_ms: int = 0, initial_max: int | None = None,
          rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocking: Blocking | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``wm`` and ``status`` to each row.

    ``initial_max`` is the largest event time of rows that came before ``rows`` (for
    example earlier micro-batches of a stream). ``blocking`` cuts the arrival order
    into blocks (see ``operators.running``).
    """
    with_wm = assign_watermark(rows, time_ms=time_ms, order=order, delay_ms=delay_ms,
                               initial_max=initial_max, rows_per_block=rows_per_block,
                               blocking=blocking)
    start = floor_to(F.col(time_ms), size_ms, offset_ms)
    last = F.col("window_end_ms") - 1
    status = (F.when(F.col("wm").isNull() | (F.col("wm") < last), F.lit(ON_TIME))
              .when(F.col("wm") < last + F.lit(lateness_ms), F.lit(ALLOWED_LATE))
              .otherwise(F.lit(TOO_LATE)))
    return (with_wm
            .withColumns({"window_start_ms": start, "window_end_ms": start + F.lit(size_ms)})
            .withColumn("status", status))


def firings(stamped: DataFrame, keys, value: str, order: str) -> DataFrame:
    """The firing log: ``keys, window_start_ms, window_end_ms, firing, total``.

    The watermark never falls, so a window's on-time rows all come before its late ones and
    one running total per window gives every firing: the rows are read and shuffled once.
    """
    win = [*keys, "window_start_ms", "window_end_ms"]
    rows = stamped.where(F.col("status") != TOO_LATE).withColumn("__late", F.col("status") == ALLOWED_LATE)
    w = Window.partitionBy(*win).orderBy("__late", order)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = rows.select(*win, "__late", F.lead("__late", 1, True).over(w).alias("__last"),
                      F.count_if("__late").over(so_far).cast("int").alias("firing"),
                      F.sum(value).over(so_far).alias("total"))
    return log.where(F.col("__late") | F.col("__last")).select(*win, "firing", "total")


def closed_totals(stamped: DataFrame, keys, value: str) -> DataFrame:
    """Totals of on-time rows per key and window (what a window emits with no lateness)."""
    keys = list(keys)
    return (stamped.where(F.col("status") == ON_TIME)
            .groupBy(*keys, "window_start_ms", "window_end_ms")
            .agg(F.sum(value).alias("total")))


def late_side_output(stamped: DataFrame) -> DataFrame:
    """Rows too late even for the allowed lateness."""
    return stamped.where(F.col("status") == TOO_LATE)
