"""Typed records from raw text lines: traffic signal reports and user feed lines.

Each parser adds typed columns and a ``reject_reason`` (null for good lines), so one
pass splits the input into a typed table and a quarantine table that together hold
every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.functions.parse import field, split_fields, strict_decimal, strict_int


def parse_signal(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``light_id,count,event_ms`` lines.

    A line is good when it has at least three fields (trailing empty fields dropped),
    ``count`` is an int and ``event_ms`` a bigint, both written as an optional sign and
    ASCII digits. ``light_id`` is the first field as written; extra fields are ignored.

    Only the first three fields decide, so the line is cut once at its first three
    commas (a good line's third field is non-empty, hence it has three fields whatever
    follows). The full field split runs only to name the reason of a bad line.
    """
    head = F.split(F.col(line), ",", 4)
    parsed = df.withColumns({
        "light_id": field(head, 1),
        "count": strict_int(field(head, 2), "int"),
        "event_ms": strict_int(field(head, 3), "bigint"),
    })
    fields = split_fields(F.col(line))
    reason = (F.when(F.col("count").isNotNull() & F.col("event_ms").isNotNull(), F.lit(None))
              .when(F.size(fields) < 3, F.lit("fields"))
              .when(F.col("count").isNull(), F.lit("count"))
              .otherwise(F.lit("event_ms")))
    return parsed.withColumn("reject_reason", reason)


def signal_rows(df: DataFrame, line: str = "line") -> DataFrame:
    """Good signal rows only: input columns except the line, plus light_id, count, event_ms.

    The fields come from a generator, which the filter can't be pushed below, so each line is
    cut and parsed once and not again for the filter.
    """
    kept = [c for c in df.columns if c != line]
    head = F.col("__head")
    typed = df.withColumn("__head", F.split(F.col(line), ",", 4)).select(*kept, F.inline(F.array(F.struct(
        field(head, 1).alias("light_id"),
        strict_int(field(head, 2), "int").alias("count"),
        strict_int(field(head, 3), "bigint").alias("event_ms")))))
    return typed.where(F.col("count").isNotNull() & F.col("event_ms").isNotNull())


def signal_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Quarantined signal lines: the input row unchanged plus the reason."""
    parsed = parse_signal(df, line)
    return parsed.where(F.col("reject_reason").isNotNull()) \
        .select(*df.columns, "reject_reason")


# How field 2 of each feed is read. Actions accept any text.
FEED_VALUE_KINDS = {"actions": "text", "scores": "int", "amounts": "decimal"}


def parse_feed(df: DataFrame, line: str = "line", feed: str = "feed") -> DataFrame:
    """Parse ``user_id,value`` feed lines into user_id, action, score, amount and a reason.

    Two fields are needed (trailing empty fields dropped); user_id is field 1 as
    written. Scores must be integers, amounts decimal numbers; later fields are ignored.
    """
    fields = split_fields(F.col(line))
    parsed = df.withColumn("__f", fields)
    value = field(F.col("__f"), 2)
    kind = F.col(feed)
    reason = (F.when(F.size("__f") < 2, F.lit("fields"))
              .when((kind == "scores") & strict_int(value).isNull(), F.lit("number"))
              .when((kind == "amounts") & strict_decimal(value).isNull(), F.lit("number")))
    return parsed.withColumns({
        "user_id": field(F.col("__f"), 1),
        "action": F.when(kind == "actions", value),
        "score": F.when(kind == "scores", strict_int(value)),
        "amount": F.when(kind == "amounts", strict_decimal(value)),
        "reject_reason": reason,
    }).drop("__f")


def feed_rows(df: DataFrame, which: str, line: str = "line", feed: str = "feed") -> DataFrame:
    """Good lines of one feed, typed."""
    parsed = parse_feed(df.where(F.col(feed) == which), line, feed)
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def feed_rejects(df: DataFrame, line: str = "line", feed: str = "feed") -> DataFrame:
    """Feed lines that cannot be parsed for their feed, with the reason."""
    parsed = parse_feed(df, line, feed)
    return parsed.where(F.col("reject_reason").isNotNull()) \
        .select(*df.columns, F.col("reject_reason").alias("reason"))
