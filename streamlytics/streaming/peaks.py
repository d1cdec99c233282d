"""The busiest minute of every traffic light and day, kept up to date on a stream.

Overlapping windows start every few seconds, and a report counts in all that hold it. What is stored
is one sum per light and step for each batch, not per window. A batch reads back the sums of its own
lights and days only and reports their peaks anew. Counts are never negative, so a window's sum only
grows: the greatest sum ever reported is the day's peak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.functions.timecols import MS_PER_DAY, floor_to
from streamlytics.streaming import sinks
from streamlytics.streaming.jobs import stream_writer

# What a faulty sensor reports.
FAULT_COUNT = 99_999


SUMS_SCHEMA = f"light_id string, day date, step bigint, total bigint, {sinks.BATCH} bigint"


def day_peaks(sums: DataFrame, size_ms: int, step_ms: int) -> DataFrame:
    """Each light's busiest window per day from its sums per step (``light_id, day, step, total``).

    Only windows that end with a step that has reports are looked at, or start the day: any other
    has an earlier one with no smaller sum."""
    reach = size_ms - step_ms
    whole = sums.groupBy("light_id", "day", "step").agg(F.sum("total").alias("total"))
    ending = Window.partitionBy("light_id", "day").orderBy("step").rangeBetween(-reach, Window.currentRow)
    start = F.greatest(F.col("step") - reach, floor_to(F.col("step"), MS_PER_DAY))
    return _peaks(whole.select("light_id", "day", start.alias("start"), F.sum("total").over(ending).alias("total")))


def start_peak_minutes(signals: DataFrame, table: str, checkpoint: str, size_ms: int = 60_000, step_ms: int = 10_000,
                       trigger: dict | None = None) -> StreamingQuery:
    """Signals (``light_id, count, event_ms``) to each light's busiest window per day so far, however
    late they come. ``read_peak_minutes`` gives the current peaks."""
    if size_ms % step_ms or MS_PER_DAY % step_ms:
        raise ValueError("window size and day must be multiples of the step")
    rows = signals.where((F.col("count") >= 0) & (F.col("count") != FAULT_COUNT))
    stored = f"{table}_sums"

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.col("step") / MS_PER_DAY).cast("int"))
        sums = batch.groupBy("light_id", floor_to(F.col("event_ms"), step_ms).alias("step")).agg(F.sum("count").alias("total"))
        sinks.write_batch(sums.select("light_id", day.alias("day"), "step", "total"), stored, batch_id)
        known = sinks.read_log(batch.sparkSession, stored, SUMS_SCHEMA).where(F.col(sinks.BATCH) <= batch_id)
        own = known.where(F.col(sinks.BATCH) == batch_id)
        first, last = (F.lit(step).cast("bigint") for step in own.agg(F.min("step"), F.max("step")).first())
        near = known.where(F.col("step").between(floor_to(first, MS_PER_DAY), floor_to(last, MS_PER_DAY) + MS_PER_DAY - 1))
        touched = near.join(own.select("light_id", "day").distinct(), ["light_id", "day"], "left_semi")
        sinks.write_batch(day_peaks(touched, size_ms, step_ms), table, batch_id)

    return stream_writer(rows, checkpoint, trigger).foreachBatch(write).start()


def _peaks(sums: DataFrame) -> DataFrame:
    """Per light and day the greatest total, of equal ones the earliest."""
    peak = F.max(F.struct("total", (-F.col("start")).alias("before"))).alias("peak")
    return sums.groupBy("light_id", "day").agg(peak).select("light_id", "day", (-F.col("peak.before")).alias("start"), "peak.total")


def read_peak_minutes(spark: SparkSession, table: str) -> DataFrame:
    return _peaks(sinks.read_log(spark, table)).withColumnRenamed("start", "peak_start_ms")
