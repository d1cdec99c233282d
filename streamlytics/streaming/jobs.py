"""Structured Streaming jobs.

Every job reads a landing folder (files arriving in order), keeps its progress and
state in a checkpoint, and writes a table exactly once: either through Spark's file
sink or through ``foreachBatch`` writes keyed by the batch id (see ``sinks``). Each
``start_*`` function returns the running query; ``trigger`` is passed straight to
``DataStreamWriter.trigger`` (for example ``{"processingTime": "1 second"}`` live, or
``{"availableNow": True}`` to drain what has landed and stop).

Readers of the results use the ``read_*`` helpers, which apply the merge-on-read rule
of the table concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.functions.text import space_tokens, word_list
from streamlytics.operators.records import parse_signal
from streamlytics.plans import sales as sales_plans
from streamlytics.sources.files import line_stream, number_split_lines
from streamlytics.streaming import sinks, stateful

DEFAULT_TRIGGER = {"availableNow": True}


def table_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                 schema=None) -> DataFrame:
    """Parquet files landing in ``landing`` as a stream, oldest first."""
    schema = schema or spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stream_writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    """A ``DataStreamWriter`` with the checkpoint, output mode and trigger set."""
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)))


# Ingest ---------------------------------------------------------------------------

def start_line_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None, trigger: dict | None = None,
                      final_line: bool = False) -> StreamingQuery:
    """Text files landing in a folder, appended to a table as numbered lines
    (``source, line_no, line``), each file exactly once: the source checkpoints the
    files it delivered and each micro-batch's lines are written under its batch id.
    Large files are read in splits by many tasks; ``final_line`` as in ``sources.files``.
    ``read_log`` reads the table."""
    lines = line_stream(spark, landing, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(number_split_lines(batch, final_line), target, batch_id)

    return stream_writer(lines, checkpoint, trigger).foreachBatch(write).start()


def start_signal_ingest(spark: SparkSession, landing: str, target: str, quarantine: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Raw signal lines (``seq, received_at, line``) to a typed table and a quarantine
    table, both written per batch id so a retried batch writes nothing twice."""
    raw = table_stream(spark, landing, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_signal(batch).persist()
        try:
            sinks.write_batch(parsed.where(F.col("reject_reason").isNull())
                              .select("seq", "light_id", "count", "event_ms"), target, batch_id)
            sinks.write_batch(parsed.where(F.col("reject_reason").isNotNull())
                              .select("seq", "received_at", "line", "reject_reason"), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return stream_writer(raw, checkpoint, trigger).foreachBatch(write).start()


# Running operators with per-key state -------------------------------------------

# Hash buckets of keys for the running stream operators (see ``stateful``): each
# micro-batch makes one Python call per bucket.
STATE_BUCKETS = 256


def start_running_word_count(spark: SparkSession, landing: str, target: str, checkpoint: str,
                             files_per_batch: int | None = None, trigger: dict | None = None,
                             buckets: int | None = STATE_BUCKETS) -> StreamingQuery:
    """Landed line rows (``line_id, line``) to one row per non-empty token with the
    word's count so far, continuing across micro-batches and restarts. With
    ``buckets`` None there is one Python call per word, else per hash bucket of words."""
    lines = table_stream(spark, landing, files_per_batch)
    tokens = (lines.select("line_id", F.posexplode(space_tokens("line")).alias("pos", "word"))
              .where(F.col("word") != ""))
    if buckets:
        counted = stateful.bucketed_running_count(tokens, "word", ["line_id", "pos"],
                                                  ["line_id", "pos", "word"], buckets)
    else:
        counted = stateful.running_count_stream(tokens, "word", ["line_id", "pos"], ["line_id", "pos", "word"])
    return start_keyed_fold(counted, target, checkpoint, trigger)


def start_keyed_fold(stream: DataFrame, target: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write the output of a ``stateful`` operator to a table (file sink)."""
    with stateful.keyed_state(stream.sparkSession):
        return stream_writer(stream, checkpoint, trigger).format("parquet").start(target)


# Upserted aggregates ---------------------------------------------------------------

def start_upserted_aggregate(aggregated: DataFrame, table: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """A streaming aggregate in update mode: each micro-batch's changed rows are
    appended to the table's log; ``sinks.read_latest`` gives the current table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return stream_writer(aggregated, checkpoint, trigger, mode="update").foreachBatch(write).start()


def key_totals_stream(pairs: DataFrame) -> DataFrame:
    """One unending window per key: total of values and rows so far."""
    return pairs.groupBy("k").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("rows"))


# Partial-aggregate logs ------------------------------------------------------------

_PARTIAL = {"count": F.count, "sum": F.sum, "min": F.min}


def start_window_aggregates(rows: DataFrame, keys, time: str, size: str, aggs: dict, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Aggregates per key and tumbling window over a stream. ``aggs``: name to (count, sum or
    min, column). Each micro-batch writes its partial aggregates under its batch id and
    ``read_window_aggregates`` merges them, so rows count however late they come."""
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(*keys, F.window(time, size).alias("__w"))
                   .agg(*[_PARTIAL[kind](F.col(c)).alias(name) for name, (kind, c) in aggs.items()]))
        sinks.write_batch(partial.select(*keys, F.col("__w.start").alias("window_start"),
                                         F.col("__w.end").alias("window_end"), *aggs), table, batch_id)

    return stream_writer(rows, checkpoint, trigger).foreachBatch(write).start()


def read_window_aggregates(spark: SparkSession, table: str, keys, aggs: dict) -> DataFrame:
    """The current aggregates of a table that ``start_window_aggregates`` writes."""
    keys = [*keys, "window_start", "window_end"]
    return (sinks.read_dealt(spark, table, keys).groupBy(*keys)
            .agg(*[(F.min if kind == "min" else F.sum)(name).alias(name) for name, (kind, _) in aggs.items()]))


def start_signal_window_sums(spark: SparkSession, landing: str, table: str, quarantine: str,
                             checkpoint: str, files_per_batch: int | None = None,
                             trigger: dict | None = None, size: str = "5 seconds") -> StreamingQuery:
    """Raw signal lines to vehicles per light and processing-time window.

    Each micro-batch writes its partial sums and its bad lines under its batch id;
    ``read_window_sums`` adds the partials, so the answer does not depend on batching.
    """
    raw = table_stream(spark, landing, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_signal(batch).persist()
        try:
            good = parsed.where(F.col("reject_reason").isNull())
            partial = (good.groupBy("light_id", F.window("received_at", size).alias("__w"))
                       .agg(F.sum("count").alias("total"))
                       .select("light_id", F.col("__w.start").alias("window_start"),
                               F.col("__w.end").alias("window_end"), "total"))
            sinks.write_batch(partial, table, batch_id)
            sinks.write_batch(parsed.where(F.col("reject_reason").isNotNull())
                              .select("seq", "received_at", "line", "reject_reason"), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return stream_writer(raw, checkpoint, trigger).foreachBatch(write).start()


def read_window_sums(spark: SparkSession, table: str) -> DataFrame:
    keys = ["light_id", "window_start", "window_end"]
    return sinks.read_dealt(spark, table, keys).groupBy(*keys).agg(F.sum("total").alias("total"))


# Sales ---------------------------------------------------------------------------

TOTALS_SCHEMA = "day_start_ms bigint, category string, cents bigint, orders bigint"


def new_orders(batch: DataFrame, stored: str, batch_id: int) -> DataFrame:
    """The orders of a batch that no earlier batch had, each once, with their local day.

    Order ids are stored in a folder per batch and day, and only those of the batch's own days are
    read back. Copies of an order are identical, so they fall on one day."""
    spark = batch.sparkSession
    rows = sales_plans.clean_orders(batch).persist()
    try:
        ids = rows.select("order_id", "day_start_ms")
        ids.write.mode("overwrite").partitionBy("day_start_ms").parquet(f"{stored}/{sinks.BATCH}={batch_id}")
        days = [r[0] for r in ids.select("day_start_ms").distinct().collect()]
    finally:
        rows.unpersist()
    known = (sinks.read_log(spark, stored, f"order_id bigint, {sinks.BATCH} bigint, day_start_ms bigint")
             .where((F.col(sinks.BATCH) < batch_id) & F.col("day_start_ms").isin(days)).select("order_id"))
    return rows.join(known, "order_id", "left_anti")


def start_sales_totals(spark: SparkSession, landing: str, totals_root: str, report_root: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Orders to a keyed table of day-to-date sales per local day and category, merged
    after every micro-batch, and the top 3 report re-ranked from it.

    Orders delivered twice are dropped by comparing each micro-batch with the ids that
    earlier ones stored for the same days, so an order counts once however late it or
    its copy arrives. Version n of the totals is version n-1 plus the batch: a retried
    batch rewrites the same version and leaves its own stored ids out.
    """
    orders = table_stream(spark, landing, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_sales_batch(new_orders(batch, f"{totals_root}_orders", batch_id), batch_id, totals_root, report_root)

    return stream_writer(orders, checkpoint, trigger).foreachBatch(write).start()


def merge_sales_batch(batch: DataFrame, batch_id: int, totals_root: str, report_root: str) -> None:
    """Merge one micro-batch of de-duplicated orders into the day-to-date totals
    (version n = version n-1 plus the batch) and re-rank the top 3 report."""
    spark = batch.sparkSession
    fresh = (sales_plans.with_cents_and_day(batch).groupBy("day_start_ms", "category")
             .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("orders")))
    before = sinks.read_version_before(spark, totals_root, batch_id, TOTALS_SCHEMA)
    merged = (before.unionByName(fresh).groupBy("day_start_ms", "category")
              .agg(F.sum("cents").alias("cents"), F.sum("orders").alias("orders")))
    sinks.write_version(merged, totals_root, batch_id)
    current = spark.read.schema(TOTALS_SCHEMA).parquet(f"{totals_root}/v={batch_id}")
    sinks.write_version(sales_plans.rank_totals(current), report_root, batch_id)


def read_sales_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    return sinks.read_newest_version(spark, totals_root, TOTALS_SCHEMA)


def read_sales_report(spark: SparkSession, report_root: str) -> DataFrame:
    return sinks.read_newest_version(
        spark, report_root, "day_start_ms bigint, category string, cents bigint, total_cents bigint, rnk int")


def start_order_delivery(spark: SparkSession, landing: str, store: str, checkpoint: str,
                         group_size: int = 100, files_per_batch: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Deliver every order row to a store folder in groups of ``group_size`` rows
    (a Parquet row group each), rows unchanged, copies kept."""
    orders = table_stream(spark, landing, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_in_groups(batch, store, batch_id, group_size,
                              ["order_id", "created_at", "category", "price"])

    return stream_writer(orders, checkpoint, trigger).foreachBatch(write).start()


# Words -----------------------------------------------------------------------------

def word_stream(lines: DataFrame) -> DataFrame:
    """One row per normalised word of a line stream, with the line's arrival."""
    return lines.select("arrived_at", F.explode(word_list("line")).alias("word"))


# Message-log topic ---------------------------------------------------------------

def start_topic_word_count(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Word counts over the records of a topic that is read by offset (``sources.topic_log``).

    The source gives each position to one batch, with its copies if the log stores any, so copies
    are dropped within the batch and no position is remembered. Each micro-batch writes its own
    counts, which ``read_topic_word_count`` adds up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value").cast("string"))).dropDuplicates(["partition", "offset"])
        words = kept.select(F.explode(space_tokens(F.col("value").cast("string"))).alias("word")).where(F.col("word") != "")
        sinks.write_batch(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")), table, batch_id)

    return stream_writer(records, checkpoint, trigger).foreachBatch(write).start()


def read_topic_word_count(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_dealt(spark, table, ["word"]).groupBy("word").agg(F.sum("count").alias("count"))


def topic_token_stream(records: DataFrame, topic: str, buckets: int | None = STATE_BUCKETS) -> DataFrame:
    """Records in the message-log schema (a Kafka subscription or landed records) to
    one row per non-empty token with the word's count so far.

    Positions stored twice count once, however far apart the copies arrive: the state
    keeps every position seen. Values that are null or not valid UTF-8 are left out.
    """
    lines = (records.where(F.col("topic") == topic)
             .dropDuplicates(["partition", "offset"])
             .where(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))
             .select("partition", "offset", F.col("value").cast("string").alias("line")))
    tokens = (lines.select("partition", "offset", F.posexplode(space_tokens("line")).alias("pos", "word"))
              .where(F.col("word") != ""))
    order, out_cols = ["partition", "offset", "pos"], ["partition", "offset", "pos", "word"]
    if buckets:
        return stateful.bucketed_running_count(tokens, "word", order, out_cols, buckets)
    return stateful.running_count_stream(tokens, "word", order, out_cols)
