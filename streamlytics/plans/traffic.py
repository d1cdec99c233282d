"""Traffic jobs over raw signal lines (``seq, received_at, line``).

Lines parse to ``light_id, count, event_ms``; bad lines go to quarantine. Event-time
jobs judge every row against one watermark shared by all lights (see
``operators.lateness``); processing-time jobs window ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.functions.timecols import floor_to, utc_date_of_ms
from streamlytics.operators import lateness
from streamlytics.operators.layout import balanced_shards, key_partition, random_shards, rebalance, route
from streamlytics.operators.ranking import top_k
from streamlytics.operators.records import signal_rejects, signal_rows
from streamlytics.operators.running import DEFAULT_ROWS_PER_BLOCK, ONE_BLOCK, Blocking, plan_blocks, running
from streamlytics.operators.windows import sliding_ms, tumbling
from streamlytics.tables import load

# The traffic job's event-time settings, in milliseconds: 5 s windows, a watermark
# 3 s behind the largest event time seen, windows kept open 3 s past the watermark.
WINDOW_MS = 5000
DELAY_MS = 3000
LATENESS_MS = 3000
HOUR_MS = 3_600_000
# Seed of the reproducible shard hash.
SHARD_SEED = 42


def parsed(spark, base_dir) -> DataFrame:
    """Good signal rows of the folder's ``signal_lines`` table."""
    return signal_rows(load(spark, base_dir, "signal_lines"))


def arrival_blocks(spark, base_dir, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Blocking:
    """Blocks of the arrival order, planned from the raw ``seq`` column alone (a pruned
    scan, no parsing); good rows are a subset, so blocks stay within bounds."""
    raw = load(spark, base_dir, "signal_lines").select("seq")
    return plan_blocks(raw, "seq", rows_per_block, int(spark.conf.get("spark.sql.shuffle.partitions")))


def stamped(rows: DataFrame, lateness_ms: int = LATENESS_MS,
            rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocking: Blocking | None = None) -> DataFrame:
    return lateness.stamp(rows, time_ms="event_ms", order="seq", size_ms=WINDOW_MS,
                          delay_ms=DELAY_MS, lateness_ms=lateness_ms,
                          rows_per_block=rows_per_block, blocking=blocking)


def traffic_firings(rows: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                    blocking: Blocking | None = None) -> DataFrame:
    """Firing log per light and 5 s event-time window, with late corrections."""
    st = stamped(rows, rows_per_block=rows_per_block, blocking=blocking)
    return lateness.firings(st, ["light_id"], "count", "seq") \
        .select("light_id", "window_start_ms", "window_end_ms", "firing", "total")


def late_rows(rows: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
              blocking: Blocking | None = None) -> DataFrame:
    """Rows too late even for the allowed lateness, as parsed."""
    st = stamped(rows, rows_per_block=rows_per_block, blocking=blocking)
    return lateness.late_side_output(st) \
        .select("seq", "light_id", "count", "event_ms")


def labelled_output(rows: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                    blocking: Blocking | None = None) -> DataFrame:
    """Main firings and late rows in one table, told apart by ``label``."""
    st = stamped(rows, rows_per_block=rows_per_block, blocking=blocking)
    main = (lateness.firings(st, ["light_id"], "count", "seq")
            .select(F.lit("main").alias("label"), "light_id", "window_start_ms", "window_end_ms",
                    "firing", "total", F.lit(None).cast("bigint").alias("seq"),
                    F.lit(None).cast("int").alias("count")))
    late = (lateness.late_side_output(st)
            .select(F.lit("late").alias("label"), "light_id", "window_start_ms", "window_end_ms",
                    F.lit(None).cast("int").alias("firing"), F.lit(None).cast("bigint").alias("total"),
                    "seq", "count"))
    return main.unionByName(late)


def write_labelled(rows: DataFrame, path: str) -> None:
    """Write main and late outputs as one table partitioned by label."""
    labelled_output(rows).write.mode("overwrite").partitionBy("label").parquet(path)


def disorder_profile(rows: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """Per hour of arrival: rows on time, allowed late and too late."""
    st = stamped(rows, blocking=blocking)
    return (st.groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
            .agg(*[F.count(F.when(F.col("status") == s, 1)).alias(s)
                   for s in (lateness.ON_TIME, lateness.ALLOWED_LATE, lateness.TOO_LATE)]))


def hot_keys(rows: DataFrame) -> DataFrame:
    """Rows and share per light, ranked by rows (ties by light id).

    Lights with equally many rows are ranked among themselves, behind all lights with more;
    only the table of distinct row counts is ordered as a whole.
    """
    per_light = rows.groupBy("light_id").agg(F.count(F.lit(1)).alias("rows"))
    sizes = per_light.groupBy(F.col("rows").alias("size")).agg(F.count(F.lit(1)).alias("lights"))
    above = Window.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("size", F.coalesce(F.sum("lights").over(above), F.lit(0)).alias("ahead"),
                         F.sum(F.col("size") * F.col("lights")).over(Window.partitionBy()).alias("all"))
    place = F.row_number().over(Window.partitionBy("rows").orderBy("light_id"))
    return per_light.join(ahead, F.col("rows") == F.col("size")).select(
        "light_id", "rows", (F.col("rows") / F.col("all")).alias("share"), (F.col("ahead") + place).cast("int").alias("rnk"))


def against_usual(rows: DataFrame) -> DataFrame:
    """Per light and hour of event time: vehicles, the median over the light's hours, and the
    difference. A jam, a closure or a faulty sensor shows as a large deviation."""
    hour = floor_to(F.col("event_ms"), HOUR_MS)
    totals = rows.groupBy("light_id", hour.alias("hour_start_ms")).agg(F.sum("count").alias("total"))
    usual = F.median("total").over(Window.partitionBy("light_id"))
    return totals.withColumn("usual", usual).withColumn("deviation", F.col("total") - F.col("usual"))


def lateness_per_light(rows: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """Per light: good rows, rows allowed late, rows too late and the late share."""
    st = stamped(rows, blocking=blocking)
    counts = st.groupBy("light_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status") == lateness.ALLOWED_LATE, 1)).alias("allowed_late"),
        F.count(F.when(F.col("status") == lateness.TOO_LATE, 1)).alias("too_late"))
    return counts.withColumn("late_share", (F.col("allowed_late") + F.col("too_late")) / F.col("rows"))


def outages(rows: DataFrame, gap_ms: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per light, every stretch of event time longer than ``gap_ms`` with no report:
    the previous report's time, the next one's, and the silence between them."""
    timed = rows.select("light_id", "seq", "event_ms")
    prev = running(timed, ["light_id"], ["event_ms", "seq"], {"__prev": ("max", F.col("event_ms"))},
                   exclusive=True, rows_per_block=rows_per_block)
    silence = F.col("event_ms") - F.col("__prev")
    return (prev.where(silence > gap_ms)
            .select("light_id", F.col("__prev").alias("gap_start_ms"),
                    F.col("event_ms").alias("gap_end_ms"), silence.alias("gap_ms")))


def busiest_per_day(rows: DataFrame, k: int = 5) -> DataFrame:
    """The k lights with the largest vehicle totals per UTC day of event time."""
    daily = (rows.withColumn("day", utc_date_of_ms("event_ms"))
             .groupBy("day", "light_id").agg(F.sum("count").alias("total")))
    return top_k(daily, ["day"], [F.desc("total"), F.asc("light_id")], k) \
        .select("day", "rnk", "light_id", "total")


# Jobs over a folder of tables -------------------------------------------------------

def signal_line_parse(spark, base_dir):
    """Typed signal rows; bad lines are left to the quarantine table."""
    return parsed(spark, base_dir).select("seq", "received_at", "light_id", "count", "event_ms")


def signal_line_quarantine(spark, base_dir):
    """Malformed signal lines, unchanged, with the reason: too few fields, or a count
    or event time that is not an integer."""
    return signal_rejects(load(spark, base_dir, "signal_lines"))


# A light silent for longer than this (in event time) is reported as an outage.
OUTAGE_GAP_MS = 10 * 60 * 1000


def light_outage_report(spark, base_dir):
    """Per light, stretches of more than 10 minutes of event time without a report."""
    return outages(parsed(spark, base_dir), OUTAGE_GAP_MS)


def traffic_against_usual(spark, base_dir):
    """Per light and hour, vehicles counted compared with the light's usual hour."""
    return against_usual(parsed(spark, base_dir))


def late_rows_per_light(spark, base_dir):
    """Per light, how many of its rows arrived allowed late or too late."""
    return lateness_per_light(parsed(spark, base_dir), blocking=arrival_blocks(spark, base_dir))


def write_parsed_signals(spark, base_dir, typed_path: str, quarantine_path: str) -> None:
    """Write the typed table and the quarantine table."""
    signal_line_parse(spark, base_dir).write.mode("overwrite").parquet(typed_path)
    signal_line_quarantine(spark, base_dir).write.mode("overwrite").parquet(quarantine_path)


def hot_key_report(spark, base_dir):
    """Key skew report for the signal feed."""
    return hot_keys(parsed(spark, base_dir))


def signal_window_sum(spark, base_dir):
    """Vehicles per light per 5-second window of arrival time."""
    return tumbling(parsed(spark, base_dir), ["light_id"], "received_at", "5 seconds",
                    {"total": F.sum("count")})


def event_window_sum(spark, base_dir):
    """Vehicles per light per 5 s event-time window; late rows dropped (no lateness)."""
    st = stamped(parsed(spark, base_dir), lateness_ms=0, blocking=arrival_blocks(spark, base_dir))
    return lateness.closed_totals(st, ["light_id"], "count") \
        .select("light_id", "window_start_ms", "window_end_ms", "total")


def signal_watermarks(spark, base_dir):
    """Each row's window end, the watermark on its arrival and its status."""
    return stamped(parsed(spark, base_dir), blocking=arrival_blocks(spark, base_dir)).select(
        "seq", "light_id", "event_ms", "window_end_ms", "wm", "status")


def traffic_counts(spark, base_dir):
    """Vehicles per light per 5 s event-time window with corrections for late rows."""
    return traffic_firings(parsed(spark, base_dir), blocking=arrival_blocks(spark, base_dir))


def traffic_late_rows(spark, base_dir):
    """The traffic job's side output of rows too late for allowed lateness."""
    return late_rows(parsed(spark, base_dir), blocking=arrival_blocks(spark, base_dir))


def labelled_traffic_output(spark, base_dir):
    """Main and late traffic outputs in one labelled table."""
    return labelled_output(parsed(spark, base_dir), blocking=arrival_blocks(spark, base_dir))


def sliding_signal_counts(spark, base_dir):
    """Vehicles and lines per light over 1-minute event-time windows sliding by 10 s."""
    return sliding_ms(parsed(spark, base_dir), ["light_id"], "event_ms", 60_000, 10_000,
                      {"total": ("sum", F.col("count")), "lines": ("count", F.lit(1))})


def daily_top_lights(spark, base_dir):
    """Busiest five lights per UTC day of event time."""
    return busiest_per_day(parsed(spark, base_dir), 5)


def signal_disorder_profile(spark, base_dir):
    """Hourly counts of on-time, allowed-late and too-late rows."""
    return disorder_profile(parsed(spark, base_dir), blocking=arrival_blocks(spark, base_dir))


def key_partitioning(spark, base_dir):
    """Signal rows laid out so each light's rows share one partition."""
    return key_partition(parsed(spark, base_dir).select("seq", "light_id", "count", "event_ms"),
                         ["light_id"])


def rebalanced_signals(spark, base_dir, partitions: int = 16):
    """Signal rows spread over 16 partitions differing by at most one row."""
    return rebalance(parsed(spark, base_dir).select("seq", "light_id", "count", "event_ms"),
                     partitions, ["seq"])


def random_signal_shards(spark, base_dir, shards: int = 32, seed: int = SHARD_SEED):
    """Each signal row in one of 32 reproducible pseudo-random shards (and partitions)."""
    return random_shards(parsed(spark, base_dir).select("seq", "light_id"), shards, "seq", seed)



def balanced_light_shards(spark, base_dir, shards: int = 16):
    """Signals in shards of nearly equal size that keep each light together, but for the busiest."""
    rows = parsed(spark, base_dir).select("seq", "light_id", "count", "event_ms")
    return route(balanced_shards(rows, "light_id", "seq", shards), shards, "shard")


def stuck_stretches(signals: DataFrame, least: int = 5, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Stretches of at least ``least`` neighbouring reports of a light with the same count. Reports
    sent again count once.

    Time is cut into blocks, so that many tasks share a busy light. Reports move once, to their light's
    block. Of each stretch that is long enough, or lies at an edge of its block and may go on in the
    next one, only the first and the last report move on.
    """
    block = plan_blocks(signals, "event_ms", rows_per_block).number(F.col("event_ms"))
    by_time = Window.partitionBy("light_id", "block").orderBy("event_ms", "count")

    def alike(first: int, last: int) -> Column:
        near = by_time.rowsBetween(first, last)
        return F.min("count").over(near) == F.max("count").over(near)

    marked = signals.select("light_id", "event_ms", "count", block.alias("block")).select(
        "*", F.dense_rank().over(by_time).alias("place"), F.lag("count").over(by_time).alias("previous"), F.lead("count").over(by_time).alias("next"),
        alike(0, least - 1).alias("lasts"), alike(1 - least, 0).alias("lasted"))
    count = F.col("count")
    ends = marked.select("light_id", "event_ms", "count", "block", "place",
                         (F.col("previous").isNull() | (F.col("lasts") & (F.col("previous") != count))).alias("first"),
                         (F.col("next").isNull() | (F.col("lasted") & (F.col("next") != count))).alias("last")).where("first or last")

    order = ["event_ms", "count", "last", "block"]
    found = running(ends, ["light_id"], order, {"before": ("max", F.struct(*order))}, exclusive=True, blocking=ONE_BLOCK)
    goes_on = F.coalesce((F.col("before.block") != F.col("block")) & (F.col("before.count") == count), F.lit(False))
    runs = running(found, ["light_id"], order, {"run": ("sum", (F.col("first") & ~goes_on).cast("int"))}, blocking=ONE_BLOCK)
    reports = F.sum(F.when(F.col("last"), F.col("place")).otherwise(0) - F.when(F.col("first"), F.col("place") - 1).otherwise(0))
    return runs.groupBy("light_id", "run").agg(
        F.min("event_ms").alias("from_ms"), F.max("event_ms").alias("to_ms"), F.first("count").alias("count"), reports.alias("reports")).where(
        F.col("reports") >= least).drop("run")


def stuck_light_sensors(spark, base_dir):
    """Stretches in which a light reports the same count over and over."""
    return stuck_stretches(parsed(spark, base_dir))


# DuckDB SQL of the expected results over the same tables, used by the tests

# Good signal rows: at least 3 fields after dropping trailing empty ones, integer
# count and event time written as sign and ASCII digits.
SIGNAL_ROWS_SQL = """
SELECT seq, received_at, f[1] AS light_id, TRY_CAST(f[2] AS INTEGER) AS count,
       TRY_CAST(f[3] AS BIGINT) AS event_ms
FROM (SELECT seq, received_at,
             CASE WHEN line = '' THEN ['']
                  WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM signal_lines)
WHERE len(f) >= 3
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

# Watermark and status of each good row: 5 s windows, 3 s delay, 3 s lateness.
STAMPED_SQL = f"""
SELECT *, CASE WHEN wm IS NULL OR wm < window_end_ms - 1 THEN 'on_time'
               WHEN wm < window_end_ms - 1 + 3000 THEN 'allowed_late'
               ELSE 'too_late' END AS status,
          CASE WHEN wm IS NULL OR wm < window_end_ms - 1 THEN 'on_time'
               ELSE 'too_late' END AS status_no_lateness
FROM (SELECT seq, received_at, light_id, count, event_ms,
             event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start_ms,
             event_ms - (event_ms % 5000 + 5000) % 5000 + 5000 AS window_end_ms,
             max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm
      FROM ({SIGNAL_ROWS_SQL}))
"""

SIGNAL_PARSE_SQL = f"SELECT seq, received_at, light_id, count, event_ms FROM ({SIGNAL_ROWS_SQL})"

WATERMARKS_SQL = f"SELECT seq, light_id, event_ms, window_end_ms, wm, status FROM ({STAMPED_SQL})"

FIRINGS_SQL = f"""
SELECT light_id, window_start_ms, window_end_ms, 0 AS firing, sum(count)::BIGINT AS total
FROM ({STAMPED_SQL}) WHERE status = 'on_time' GROUP BY ALL
UNION ALL
SELECT l.light_id, l.window_start_ms, l.window_end_ms, l.firing::INTEGER,
       (coalesce(o.total, 0) + l.late_total)::BIGINT
FROM (SELECT light_id, window_start_ms, window_end_ms,
             row_number() OVER w AS firing, sum(count) OVER w AS late_total
      FROM ({STAMPED_SQL}) WHERE status = 'allowed_late'
      WINDOW w AS (PARTITION BY light_id, window_start_ms ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) l
LEFT JOIN (SELECT light_id, window_start_ms, sum(count) AS total FROM ({STAMPED_SQL})
           WHERE status = 'on_time' GROUP BY ALL) o USING (light_id, window_start_ms)
"""

LATE_ROWS_SQL = f"SELECT seq, light_id, count, event_ms FROM ({STAMPED_SQL}) WHERE status = 'too_late'"

LABELLED_OUTPUT_SQL = f"""
SELECT 'main' AS label, light_id, window_start_ms, window_end_ms, firing::INTEGER AS firing, total,
       NULL::BIGINT AS seq, NULL::INTEGER AS count FROM ({FIRINGS_SQL})
UNION ALL
SELECT 'late', light_id, window_start_ms, window_end_ms, NULL::INTEGER, NULL::BIGINT, seq, count
FROM ({STAMPED_SQL}) WHERE status = 'too_late'
"""

CLOSED_WINDOW_TOTALS_SQL = f"""
SELECT light_id, window_start_ms, window_end_ms, sum(count)::BIGINT AS total
FROM ({STAMPED_SQL}) WHERE status_no_lateness = 'on_time' GROUP BY ALL
"""

ARRIVAL_WINDOW_TOTALS_SQL = f"""
SELECT light_id, make_timestamp(b * 5000000) AS window_start, make_timestamp(b * 5000000 + 5000000) AS window_end,
       sum(count)::BIGINT AS total
FROM (SELECT light_id, count, epoch_us(received_at) // 5000000 AS b FROM ({SIGNAL_ROWS_SQL}))
GROUP BY light_id, b
"""

SLIDING_TOTALS_SQL = f"""
SELECT light_id, s AS window_start_ms, s + 60000 AS window_end_ms, sum(count)::BIGINT AS total,
       count(*)::BIGINT AS lines
FROM (SELECT light_id, count, unnest(range(event_ms - (event_ms % 10000 + 10000) % 10000 - 50000,
                                           event_ms - (event_ms % 10000 + 10000) % 10000 + 1, 10000)) AS s
      FROM ({SIGNAL_ROWS_SQL}))
GROUP BY light_id, s
"""

DAILY_TOP_LIGHTS_SQL = f"""
SELECT day, rnk::INTEGER AS rnk, light_id, total FROM (
  SELECT day, light_id, sum(count)::BIGINT AS total,
         row_number() OVER (PARTITION BY day ORDER BY sum(count) DESC, light_id) AS rnk
  FROM (SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, light_id, count
        FROM ({SIGNAL_ROWS_SQL}))
  GROUP BY day, light_id) WHERE rnk <= 5
"""

DISORDER_PROFILE_SQL = f"""
SELECT make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) FILTER (WHERE status = 'on_time')::BIGINT AS on_time,
       count(*) FILTER (WHERE status = 'allowed_late')::BIGINT AS allowed_late,
       count(*) FILTER (WHERE status = 'too_late')::BIGINT AS too_late
FROM ({STAMPED_SQL}) GROUP BY 1
"""

HOT_KEYS_SQL = f"""
SELECT light_id, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, light_id)::INTEGER AS rnk
FROM ({SIGNAL_ROWS_SQL}) GROUP BY light_id
"""

AGAINST_USUAL_SQL = f"""
SELECT *, total - usual AS deviation FROM (
  SELECT *, median(total) OVER (PARTITION BY light_id)::DOUBLE AS usual FROM (
    SELECT light_id, event_ms - ((event_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms, sum(count)::BIGINT AS total
    FROM ({SIGNAL_ROWS_SQL}) GROUP BY ALL))
"""

SIGNAL_LAYOUT_ROWS_SQL = f"SELECT seq, light_id, count, event_ms FROM ({SIGNAL_ROWS_SQL})"

QUARANTINE_SQL = """
SELECT seq, received_at, line,
       CASE WHEN len(f) < 3 THEN 'fields'
            WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false)
            THEN 'count' ELSE 'event_ms' END AS reject_reason
FROM (SELECT seq, received_at, line,
             CASE WHEN line = '' THEN ['']
                  WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM signal_lines)
WHERE seq NOT IN (SELECT seq FROM (""" + SIGNAL_ROWS_SQL + """))
"""

LATENESS_PER_LIGHT_SQL = f"""
SELECT light_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE status = 'allowed_late')::BIGINT AS allowed_late,
       count(*) FILTER (WHERE status = 'too_late')::BIGINT AS too_late,
       count(*) FILTER (WHERE status <> 'on_time') / count(*) AS late_share
FROM ({STAMPED_SQL}) GROUP BY light_id
"""

OUTAGES_SQL = f"""
SELECT light_id, prev AS gap_start_ms, event_ms AS gap_end_ms, event_ms - prev AS gap_ms FROM (
  SELECT light_id, event_ms,
         max(event_ms) OVER (PARTITION BY light_id ORDER BY event_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ({SIGNAL_ROWS_SQL}))
WHERE event_ms - prev > 600000
"""

STUCK_SQL = f"""
SELECT light_id, min(event_ms) AS from_ms, max(event_ms) AS to_ms, min(count) AS count, count(*)::BIGINT AS reports FROM (
  SELECT *, row_number() OVER (PARTITION BY light_id ORDER BY event_ms, count) - row_number() OVER (PARTITION BY light_id, count ORDER BY event_ms) AS run
  FROM (SELECT DISTINCT light_id, count, event_ms FROM ({SIGNAL_ROWS_SQL})))
GROUP BY light_id, count, run HAVING count(*) >= 5
"""
