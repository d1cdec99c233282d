"""Live traffic counts: event-time windows with a watermark, allowed lateness and a
late-row side table, equal to the batch answer whatever the micro-batching.

Spark's own watermark moves only between micro-batches and silently drops late rows,
so its totals depend on batching and late rows cannot be returned. Here each
micro-batch is classified with the batch classifier (``operators.lateness.stamp``),
seeded with the largest event time of all earlier batches, and the per-window state
lives in versioned tables below ``state_root``:

* ``meta``     the largest event time seen so far (a small JSON document per
               version, written atomically without a Spark job);
* ``windows``  open windows: on-time total, firings so far, allowed-late total.

Batch n reads version n-1 and writes version n, so a retried batch recomputes the same
result. Outputs are logs keyed by batch id: the firing log (firing 0 is re-written
with the window's current on-time total whenever it changes; firings 1, 2, ... are
appended once) and the side table of too-late rows. A window leaves the state once
the watermark has passed its end plus the lateness: no later row can change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.operators import lateness
from streamlytics.operators.records import signal_rows
from streamlytics.operators.running import plan_blocks_from
from streamlytics.streaming import sinks
from streamlytics.streaming.jobs import stream_writer, table_stream

WIN = ["light_id", "window_start_ms", "window_end_ms"]
WINDOWS_SCHEMA = ("light_id string, window_start_ms bigint, window_end_ms bigint, "
                  "on_total bigint, firings int, late_total bigint")


def _sum_nullable(a, b):
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def process_batch(batch: DataFrame, batch_id: int, *, firings_table: str, late_table: str,
                  state_root: str, size_ms: int, delay_ms: int, lateness_ms: int) -> None:
    """Classify one micro-batch of raw signal lines and update state and outputs."""
    spark = batch.sparkSession
    meta_root, windows_root = f"{state_root}/meta", f"{state_root}/windows"
    prev_meta = sinks.newest_json_before(spark, meta_root, batch_id)
    prev_max = prev_meta["max_event_ms"] if prev_meta else None

    # blocks of the arrival order need no parsed line
    lo, hi, n = batch.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
    blocking = plan_blocks_from(lo, hi, n, int(spark.conf.get("spark.sql.shuffle.partitions")))
    good = signal_rows(batch.select("seq", "line"))
    stamped = lateness.stamp(good, time_ms="event_ms", order="seq", size_ms=size_ms,
                             delay_ms=delay_ms, lateness_ms=lateness_ms,
                             initial_max=prev_max, blocking=blocking).drop("wm").persist()
    merged = None
    try:
        batch_max = stamped.agg(F.max("event_ms")).first()[0]
        state = sinks.read_version_before(spark, windows_root, batch_id, WINDOWS_SCHEMA)
        late = stamped.where(F.col("status") == lateness.ALLOWED_LATE).select(*WIN, "seq", "count")

        # state after this batch, before expiry: the state's rows and the batch's in one grouping
        counts = stamped.where(F.col("status") != lateness.TOO_LATE).select(
            *WIN, F.when(F.col("status") == lateness.ON_TIME, F.col("count")).alias("on_count"),
            F.when(F.col("status") == lateness.ALLOWED_LATE, F.col("count")).alias("late_count"))
        merged = (state.unionByName(counts, allowMissingColumns=True).groupBy(*WIN)
                  .agg(F.sum("on_total").alias("on_before"), F.sum("on_count").alias("on_batch"),
                       F.coalesce(F.sum("firings"), F.lit(0)).alias("prev_firings"),
                       F.coalesce(F.sum("late_total"), F.lit(0)).alias("prev_late"),
                       F.count("late_count").alias("late_n"), F.sum("late_count").alias("late_sum"))
                  .select(*WIN, _sum_nullable(F.col("on_before"), F.col("on_batch")).alias("on_total"),
                          (F.col("prev_firings") + F.col("late_n")).cast("int").alias("firings"),
                          (F.col("prev_late") + F.coalesce("late_sum", F.lit(0))).alias("late_total"),
                          "on_batch", "late_n", "prev_late", "prev_firings")).persist()

        # firing 0 carries the window's on-time total whenever it changed
        first = merged.where(F.col("on_batch").isNotNull()).select(
            *WIN, F.lit(0).alias("firing"), F.col("on_total").alias("total"))
        # every allowed-late row adds a firing on top of the state's earlier firings
        w = Window.partitionBy(*WIN).orderBy("seq")
        corrected = (late.withColumns({"__rn": F.row_number().over(w),
                                       "__run": F.sum("count").over(
                                           w.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
                     .join(merged.where(F.col("late_n") > 0).select(*WIN, "on_total", "prev_late", "prev_firings"), WIN)
                     .select(*WIN, (F.col("prev_firings") + F.col("__rn")).cast("int").alias("firing"),
                             (F.coalesce("on_total", F.lit(0)) + F.col("prev_late") + F.col("__run")).alias("total")))
        sinks.write_batch(first.unionByName(corrected), firings_table, batch_id)
        sinks.write_batch(stamped.where(F.col("status") == lateness.TOO_LATE)
                          .select("seq", "light_id", "count", "event_ms"), late_table, batch_id)

        new_max = max((v for v in (prev_max, batch_max) if v is not None), default=None)
        keep = merged
        if new_max is not None:
            wm = new_max - delay_ms - 1
            keep = merged.where(F.lit(wm) < F.col("window_end_ms") - 1 + F.lit(lateness_ms))
        sinks.write_version(keep.select(*[c.split()[0] for c in WINDOWS_SCHEMA.split(", ")]),
                            windows_root, batch_id)
        sinks.write_small_json(spark, meta_root, batch_id, {"max_event_ms": new_max})
    finally:
        if merged is not None:
            merged.unpersist()
        stamped.unpersist()


def start_traffic_counts(spark: SparkSession, landing: str, firings_table: str, late_table: str,
                         state_root: str, checkpoint: str, *, size_ms: int = 5000,
                         delay_ms: int = 3000, lateness_ms: int = 3000,
                         files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Run the live traffic job over raw signal lines landing as files in seq order."""
    raw = table_stream(spark, landing, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, firings_table=firings_table, late_table=late_table,
                      state_root=state_root, size_ms=size_ms, delay_ms=delay_ms,
                      lateness_ms=lateness_ms)

    return stream_writer(raw, checkpoint, trigger).foreachBatch(write).start()


def read_firings(spark: SparkSession, firings_table: str) -> DataFrame:
    """The firing log: firing 0 as last written, later firings as appended."""
    log = sinks.read_log(spark, firings_table)
    w = Window.partitionBy(*WIN, "firing").orderBy(F.desc(sinks.BATCH))
    return (log.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .select(*WIN, "firing", "total"))


def read_late_rows(spark: SparkSession, late_table: str) -> DataFrame:
    return sinks.read_log(spark, late_table).drop(sinks.BATCH)
