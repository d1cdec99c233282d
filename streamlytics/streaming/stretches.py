"""Stretches of activity per key on a stream: user sessions and alarms for silent devices.

A stretch is a run of a key's rows with no gap longer than ``gap_ms``. Rows of one batch are
joined to short stretches before they are shuffled, so a busy key sends few rows. Sessions and
silences are kept in stored logs, and rows may come in any order and however late: one that falls
between two stretches extends, joins or adds to them. What a batch changes is written as
corrections to what was reported before. Joins and windows follow the keys of the batch.

Silence is noticed without a row of the silent key: each batch compares the last row of every key
with the latest of all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.streaming import sinks
from streamlytics.streaming.jobs import stream_writer

MS_PER_DAY = 86_400_000


def short_stretches(rows: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """``rows`` as stretches (``key, start, end, n``) within each batch that a task reads; ``time`` is a number."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column(0).dictionary_encode()
            codes, times = names.indices.to_numpy(), batch.column(1).to_numpy()
            order = np.lexsort((times, codes))
            codes, times = codes[order], times[order]
            first = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (times[1:] - times[:-1] > gap)]))
            last = np.append(first[1:], len(times)) - 1
            yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(codes[first])), *map(pa.array, (times[first], times[last], last - first + 1))],
                                             ["key", "start", "end", "n"])

    return rows.select(F.col(key).alias("key"), F.col(time).alias("time")).mapInArrow(join, "key string, start bigint, end bigint, n bigint")


def add_stretch(stretches: list[tuple[int, int, int]], new: tuple[int, int, int], gap: int) -> None:
    """Add (start, end, rows) to sorted ``stretches``, joining all within ``gap`` of it."""
    start, end, n = new
    a = bisect_left(stretches, start - gap, key=lambda s: s[1])
    b = a
    while b < len(stretches) and stretches[b][0] <= end + gap:
        start, end, n = min(start, stretches[b][0]), max(end, stretches[b][1]), n + stretches[b][2]
        b += 1
    stretches[a:b] = [(start, end, n)]


# Sessions ---------------------------------------------------------------------------

SESSION = ["key", "start", "end", "n"]
SESSIONS_SCHEMA = f"key string, start bigint, end bigint, n bigint, change bigint, {sinks.BATCH} bigint"


def joined_stretches(stretches: DataFrame, gap: int) -> DataFrame:
    """Stretches (``key, start, end, n``) with those of a key that lie within ``gap`` joined."""
    by_start = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    numbered = stretches.select(*SESSION, F.coalesce(F.col("start") - reached > gap, F.lit(True)).alias("first")).withColumn(
        "number", F.count_if("first").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("key", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")).select(*SESSION)


def session_changes(new: DataFrame, log: DataFrame, gap: int) -> DataFrame:
    """Sessions that ``new`` stretches lead to (change 1) in place of earlier ones (change -1);
    ``log``: the changes so far, of which only those of the same keys are used."""
    own = log.join(new.select("key").distinct(), "key", "left_semi")
    before = own.groupBy(*SESSION).agg(F.sum("change").alias("change")).where(F.col("change") > 0).select(*SESSION)
    after = joined_stretches(before.unionByName(new), gap)
    both = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return both.groupBy(*SESSION).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def start_session_lengths(actions: DataFrame, table: str, checkpoint: str, gap_seconds: int = 300, trigger: dict | None = None) -> StreamingQuery:
    """Action lines (``user_id, received_at``) to how many sessions of each length there are per
    day, open ones among them. Each batch writes by how much the numbers change;
    ``read_session_lengths`` adds the changes up. The sessions themselves are stored beside the
    table, as changes too."""
    gap, stored = gap_seconds * 1_000_000, f"{table}_sessions"
    timed = actions.select("user_id", F.unix_micros("received_at").alias("at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, short_stretches(batch, "user_id", "at", gap).persist()
        try:
            log = sinks.read_log(spark, stored, SESSIONS_SCHEMA).where(F.col(sinks.BATCH) < batch_id) if batch_id else spark.createDataFrame([], SESSIONS_SCHEMA)
            sinks.write_batch(session_changes(new, log.drop(sinks.BATCH), gap), stored, batch_id)
        finally:
            new.unpersist()
        changes = spark.read.parquet(f"{stored}/{sinks.BATCH}={batch_id}")
        minutes = F.floor((F.col("end") - F.col("start")) / 60_000_000)
        lengths = F.explode(F.create_map(F.lit("lines"), F.col("n"), F.lit("minutes"), minutes)).alias("measure", "length")
        day = F.date_from_unix_date(F.floor(F.col("start") / (MS_PER_DAY * 1000)).cast("int")).alias("day")
        sinks.write_batch(changes.select(day, "change", lengths).groupBy("day", "measure", "length").agg(F.sum("change").alias("sessions")), table, batch_id)

    return stream_writer(timed, checkpoint, trigger).foreachBatch(write).start()


def read_session_lengths(spark: SparkSession, table: str) -> DataFrame:
    """The current number of sessions per ``day, measure, length``."""
    return (sinks.read_log(spark, table).groupBy("day", "measure", "length").agg(F.sum("sessions").alias("sessions"))
            .where(F.col("sessions") != 0))


# Alarms -----------------------------------------------------------------------------

LIGHTS_SCHEMA = "key string, first bigint, last bigint, alarmed boolean"
SILENCES_SCHEMA = f"key string, silent_from bigint, back bigint, change int, {sinks.BATCH} bigint"


def silence_changes(new: DataFrame, lights: DataFrame, silences: DataFrame, limit: int) -> DataFrame:
    """Ended silences that ``new`` stretches lead to (change 1) in place of earlier ones (change -1).

    ``lights``: each light's first and last report so far; ``silences``: its ended silences. A stretch
    matters where it reaches into a silence, or into the time before the first or after the last
    report. There, what lies between the stretches is silence again if it is longer than ``limit``."""
    placed = new.join(lights.select("key", "first", "last"), "key", "left")
    never = F.lit(None).cast("bigint")
    outer = F.array_compact(F.array(
        F.when(F.col("first").isNull() | (F.col("start") < F.col("first")), F.struct(never.alias("silent_from"), F.col("first").alias("back"))),
        F.when(F.col("end") > F.col("last"), F.struct(F.col("last").alias("silent_from"), never.alias("back")))))
    late = placed.where(F.col("start") < F.col("last")).select("key", "start", "end").join(silences, "key").where(
        (F.col("end") > F.col("silent_from")) & (F.col("start") < F.col("back")))
    hits = placed.select("key", "start", "end", F.inline(outer)).unionByName(late)

    by_start = Window.partitionBy("key", "silent_from", "back").orderBy("start", "end")
    reached = F.greatest("silent_from", F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
    covered = F.greatest("silent_from", F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = hits.select("key", "silent_from", "back", "start", reached.alias("reached"), covered.alias("covered"),
                         F.lead("start").over(by_start).isNull().alias("final"))

    def change(when, start, end, by):
        return F.when(when, F.struct(F.col(start).alias("silent_from"), F.col(end).alias("back"), F.lit(by).alias("change")))

    return pieces.select("key", F.inline(F.array_compact(F.array(
        change(F.col("start") - F.col("reached") > limit, "reached", "start", 1),
        change(F.col("final") & (F.col("back") - F.col("covered") > limit), "covered", "back", 1),
        change(F.col("final") & F.col("silent_from").isNotNull() & F.col("back").isNotNull(), "silent_from", "back", -1)))))


def start_outage_alarms(signals: DataFrame, table: str, checkpoint: str, limit_ms: int = 600_000, trigger: dict | None = None) -> StreamingQuery:
    """Signals (``light_id, event_ms``) to alarms for lights that are silent for longer than
    ``limit_ms``, measured by the latest signal of any light. Each batch writes the alarms that it
    raises (change 1) and those that it ends, shortens or withdraws (change -1);
    ``read_outage_alarms`` gives the current ones. Each light's first and last report are stored
    beside the table."""
    stored = f"{table}_lights"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, short_stretches(batch, "light_id", "event_ms", limit_ms).persist()
        before = sinks.read_version_before(spark, stored, batch_id, LIGHTS_SCHEMA)
        try:
            low, high = new.agg(F.min("start"), F.max("end")).first()
            now = F.lit(max((t for t in (high, before.agg(F.max("last")).first()[0]) if t is not None), default=None)).cast("bigint")
            # Both parts of a correction have the same times, so files of other times can be skipped.
            log = sinks.read_log(spark, table, SILENCES_SCHEMA) if batch_id else spark.createDataFrame([], SILENCES_SCHEMA)
            near = log.where((F.col(sinks.BATCH) < batch_id) & (F.col("back") > F.lit(low)) & (F.col("silent_from") < F.lit(high)))
            silences = near.groupBy("key", "silent_from", "back").agg(F.sum("change").alias("change")).where(F.col("change") > 0).drop("change")
            ended = silence_changes(new, before, silences, limit_ms)

            own = new.groupBy("key").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            last = F.greatest("last", "end")
            lights = before.join(own, "key", "full_outer").select(
                "key", F.least("first", "start").alias("first"), last.alias("last"), (now - last > limit_ms).alias("alarmed"),
                F.when(F.col("alarmed"), F.col("last")).alias("was")).persist()
            since = F.when(F.col("alarmed"), F.col("last"))
            open_changes = lights.where(~since.eqNullSafe(F.col("was"))).select("key", F.inline(F.array(
                F.struct(since.alias("silent_from"), F.lit(1).alias("change")), F.struct(F.col("was").alias("silent_from"), F.lit(-1).alias("change")))))
            open_changes = open_changes.where(F.col("silent_from").isNotNull()).withColumn("back", F.lit(None).cast("bigint"))
            sinks.write_batch(ended.unionByName(open_changes), table, batch_id)
            sinks.write_version(lights.drop("was"), stored, batch_id)
            lights.unpersist()
        finally:
            new.unpersist()

    return stream_writer(signals.select("light_id", "event_ms"), checkpoint, trigger).foreachBatch(write).start()


def read_outage_alarms(spark: SparkSession, table: str) -> DataFrame:
    """The current silences, those that still last measured up to the latest signal."""
    now = sinks.read_newest_version(spark, f"{table}_lights", LIGHTS_SCHEMA).agg(F.max("last").alias("now"))
    current = sinks.read_log(spark, table, SILENCES_SCHEMA).groupBy("key", "silent_from", "back").agg(F.sum("change").alias("change")).where(F.col("change") > 0)
    return current.crossJoin(F.broadcast(now)).select(
        F.col("key").alias("light_id"), F.col("silent_from").alias("silent_from_ms"), F.col("back").alias("back_ms"),
        (F.coalesce("back", "now") - F.col("silent_from")).alias("silent_ms"))
