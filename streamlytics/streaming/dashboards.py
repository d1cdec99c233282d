"""The live sales dashboard: a report for every second, driven by a clock and not by orders.

The clock is a stream of its own, so time passes while no order arrives: each batch reports the
seconds since the last one, in which idle categories keep their totals. A late order corrects the
seconds from its own on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.functions.timecols import MS_PER_DAY, MS_PER_SECOND, epoch_ms
from streamlytics.plans import sales
from streamlytics.streaming import sinks
from streamlytics.streaming.jobs import new_orders, stream_writer

SUMS_SCHEMA = f"category string, sec_ms bigint, c bigint, {sinks.BATCH} bigint, day_start_ms bigint"


def wall_clock(spark: SparkSession) -> DataFrame:
    """A tick each second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("tick"))


def start_sales_dashboard(orders: DataFrame, clock: DataFrame, table: str, state_root: str, checkpoint: str, top: int = 3,
                          trigger: dict | None = None) -> StreamingQuery:
    """Orders and a clock (``tick``: the time it is) to the ``top`` categories and the total of the
    local day for every second that has passed. ``read_sales_dashboard`` gives the current reports.

    The state is the sales per second and category, in a folder per batch and day. A batch reads
    only the days that it reports, so its work is bounded by the length of a day."""
    stream = orders.select("order_id", "category", "price", "created_at", F.lit(None).cast("timestamp").alias("tick")).unionByName(
        clock.select("tick"), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        report_batch(batch, batch_id, table, state_root, top)

    return stream_writer(stream, checkpoint, trigger).foreachBatch(write).start()


def report_batch(batch: DataFrame, batch_id: int, table: str, state_root: str, top: int) -> None:
    """Store a batch's sales and write the reports that are due or corrected."""
    spark = batch.sparkSession
    before = (sinks.newest_json_before(spark, f"{state_root}/clock", batch_id) or {}).get("reported_ms")
    ticks = batch.agg(F.max(epoch_ms("tick"))).first()[0]
    now = before if ticks is None else max(before or 0, ticks // MS_PER_SECOND * MS_PER_SECOND - MS_PER_SECOND)

    fresh = new_orders(batch.where(F.col("tick").isNull()).drop("tick"), f"{state_root}/orders", batch_id)
    stored = f"{state_root}/seconds"
    sales.second_sums(fresh).write.mode("overwrite").partitionBy("day_start_ms").parquet(f"{stored}/{sinks.BATCH}={batch_id}")
    sums = sinks.read_log(spark, stored, SUMS_SCHEMA).where(F.col(sinks.BATCH) <= batch_id)
    changed = {r[0]: r[1] for r in sums.where(F.col(sinks.BATCH) == batch_id).groupBy("day_start_ms").agg(F.min("sec_ms")).collect()}
    if now is not None:
        due = 0 if before is None else before + MS_PER_SECOND
        first = F.lit(due)
        for day, second in changed.items():
            first = F.when(F.col("day_start_ms") == day, min(due, second)).otherwise(first)
        days = F.col("day_start_ms").isin(list(changed)) | F.col("day_start_ms").between(due - MS_PER_DAY + 1, now)
        per_second = sums.where(days).groupBy("day_start_ms", "category", "sec_ms").agg(F.sum("c").alias("c"))
        sinks.write_batch(sales.ranked_ticks(sales.second_snapshots(per_second, first, now), top), table, batch_id)
    sinks.write_small_json(spark, f"{state_root}/clock", batch_id, {"reported_ms": now})


def read_sales_dashboard(spark: SparkSession, table: str) -> DataFrame:
    """The last report of each second: ``tick, rnk, category, cents, total_cents``."""
    return sinks.read_latest(spark, table, ["tick", "rnk"]).select("tick", "rnk", "category", "cents", "total_cents")
