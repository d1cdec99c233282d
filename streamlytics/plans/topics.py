"""Message-log jobs over records in the usual topic schema
(``key, value, topic, partition, offset, timestamp, timestampType``).

A record is identified by its stored position ``(topic, partition, offset)``; a log
may store a record twice (identical copies), so every job counts each position once.
Values and keys are bytes: decoding checks UTF-8 validity explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.functions.text import space_tokens
from streamlytics.tables import load

POSITION = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def as_text(binary) -> F.Column:
    """Bytes as a string, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(binary).cast("string"))


def is_utf8(binary) -> F.Column:
    return F.is_valid_utf8(F.col(binary).cast("string"))


def dedup_positions(records: DataFrame) -> DataFrame:
    """One row per stored position; copies are identical, so any copy."""
    return records.dropDuplicates(POSITION)


def decode_lines(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic with a valid UTF-8 value, once per position, decoded to
    ``partition, offset, timestamp, device, line``."""
    one = records.where(F.col("topic") == topic)
    kept = dedup_positions(one).where(F.col("value").isNotNull() & is_utf8("value"))
    return kept.select("partition", "offset", "timestamp",
                       F.when(F.col("key").isNotNull(), as_text("key")).alias("device"),
                       F.col("value").cast("string").alias("line"))


def undecodable(records: DataFrame, topic: str) -> DataFrame:
    """Quarantine: positions of the topic whose value is not valid UTF-8."""
    one = records.where(F.col("topic") == topic)
    return dedup_positions(one).where(F.col("value").isNotNull() & ~is_utf8("value"))


def topic_token_counts(records: DataFrame, topic: str) -> DataFrame:
    lines = decode_lines(records, topic)
    return (lines.select(F.explode(space_tokens("line")).alias("word"))
            .where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Per consumer group and topic partition, the offset that the group reads next: that of its
    latest commit, also where an earlier one was higher."""
    return commits.groupBy("group_id", "topic", "partition").agg(F.max_by("next_offset", "commit_id").alias("next_offset"))


def hourly_device_counts(records: DataFrame) -> DataFrame:
    """Messages per topic, device and epoch-aligned hour, once per position."""
    rows = dedup_positions(records.select(*POSITION, "key", "timestamp"))
    return (rows.groupBy("topic", F.when(F.col("key").isNotNull(), as_text("key")).alias("device"),
                         F.window("timestamp", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages")))


def partition_health(records: DataFrame) -> DataFrame:
    """Per topic partition: positions, stored copies, redeliveries, offset range and
    gaps, tombstones and undecodable values. Two aggregation levels, both map-side
    combined: per position, then per partition."""
    per_position = (records.groupBy(*POSITION)
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.max(F.col("value").isNull().cast("int")).alias("tomb"),
                         F.max((F.col("value").isNotNull() & ~is_utf8("value")).cast("int")).alias("bad")))
    agg = (per_position.groupBy("topic", "partition")
           .agg(F.count(F.lit(1)).alias("records"), F.sum("copies").alias("stored"),
                F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                F.sum("tomb").cast("bigint").alias("tombstones"),
                F.sum("bad").cast("bigint").alias("bad_utf8")))
    return agg.select("topic", "partition", "records", "stored",
                      (F.col("stored") - F.col("records")).alias("redelivered"),
                      "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                      "tombstones", "bad_utf8")


# Jobs over a folder of tables -------------------------------------------------------

LINES_TOPIC = "feed.lines"


def _records(spark, base_dir):
    return load(spark, base_dir, "topic_messages")


def topic_redelivery_dedup(spark, base_dir):
    """One record per stored position."""
    return dedup_positions(_records(spark, base_dir)).select(*RECORD_COLUMNS)


def topic_line_decode(spark, base_dir):
    """Text lines of the lines topic, once per position; undecodable values quarantined."""
    return decode_lines(_records(spark, base_dir), LINES_TOPIC)


def topic_undecodable_values(spark, base_dir):
    """Quarantine of the lines topic: positions whose value is not valid UTF-8."""
    return undecodable(_records(spark, base_dir), LINES_TOPIC).select(*RECORD_COLUMNS)


def topic_word_count(spark, base_dir):
    """Word count over the lines topic, once per position."""
    return topic_token_counts(_records(spark, base_dir), LINES_TOPIC)


def device_message_counts(spark, base_dir):
    """Messages per device per hour and topic."""
    return hourly_device_counts(_records(spark, base_dir))


def topic_partition_summary(spark, base_dir):
    """Health summary per topic partition."""
    return partition_health(_records(spark, base_dir))


# DuckDB SQL of the expected results over the same tables, used by the tests

DEDUP_RECORDS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", timestamp, timestampType
FROM topic_messages
"""

DECODED_LINES_SQL = f"""
SELECT partition, "offset", timestamp, decode(key) AS device, decode(value) AS line
FROM ({DEDUP_RECORDS_SQL})
WHERE topic = 'feed.lines' AND value IS NOT NULL AND TRY(decode(value)) IS NOT NULL
"""

TOPIC_TOKEN_COUNTS_SQL = f"""
SELECT tok AS word, count(*)::BIGINT AS count FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS tok
  FROM ({DECODED_LINES_SQL})) WHERE tok <> '' GROUP BY tok
"""

PARTITION_HEALTH_SQL = """
SELECT topic, partition, count(DISTINCT "offset")::BIGINT AS records, count(*)::BIGINT AS stored,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS gaps,
       count(DISTINCT "offset") FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       count(DISTINCT "offset") FILTER (WHERE value IS NOT NULL AND TRY(decode(value)) IS NULL)::BIGINT AS bad_utf8
FROM topic_messages GROUP BY topic, partition
"""

UNDECODABLE_SQL = f"""
SELECT * FROM ({DEDUP_RECORDS_SQL})
WHERE topic = 'feed.lines' AND value IS NOT NULL AND TRY(decode(value)) IS NULL
"""


def topic_consumer_lag(spark, base_dir):
    """Per consumer group and topic partition, how many stored records are still to be read;
    null where nothing is stored."""
    commits = committed_offsets(load(spark, base_dir, "offset_commits"))
    newest = load(spark, base_dir, "topic_messages").groupBy("topic", "partition").agg(F.max("offset").alias("newest_offset"))
    return commits.join(newest, ["topic", "partition"], "left").select(
        "group_id", "topic", "partition", "next_offset", "newest_offset",
        (F.col("newest_offset") + 1 - F.col("next_offset")).alias("lag"))


CONSUMER_LAG_SQL = """
SELECT c.group_id, c.topic, c.partition, c.next_offset, m.newest_offset, m.newest_offset + 1 - c.next_offset AS lag
FROM (SELECT group_id, topic, partition, arg_max(next_offset, commit_id) AS next_offset FROM offset_commits GROUP BY ALL) c
LEFT JOIN (SELECT topic, partition, max("offset") AS newest_offset FROM topic_messages GROUP BY ALL) m
  ON c.topic = m.topic AND c.partition = m.partition
"""
