"""Message-log decoding against Python's UTF-8 decoder, on made-up byte strings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streamlytics.plans import topics

UTC = dt.timezone.utc

# Made-up keys: valid text, a lone invalid byte, truncated two- and three-byte
# sequences, an encoded surrogate, and a null key.
KEYS = [b"dev-1", b"\xff", b"dev\xc3", b"\xe2\x82", b"a\xed\xa0\x80b", None, "café".encode()]


def test_keys_decode_like_python_with_replacement(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "key binary")
    got = [r.t for r in df.select(F.when(F.col("key").isNotNull(), topics.as_text("key")).alias("t")).collect()]
    want = [None if k is None else k.decode("utf-8", "replace") for k in KEYS]
    assert got == want


def test_device_message_counts_match_a_python_count(spark):
    t0 = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [(k, b"v", "feed.lines", 0, i, t0 + dt.timedelta(minutes=50 * i), 0) for i, k in enumerate(KEYS)]
    rows.append(rows[0])  # a position stored twice counts once
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    def order(row):
        return (row[0] is None, row[0] or "", row[1])

    got = sorted(((r.device, r.hour_start, r.messages) for r in topics.hourly_device_counts(df).collect()),
                 key=order)
    want = {}
    for key, _, _, _, offset, ts, _ in set(rows):
        device = None if key is None else key.decode("utf-8", "replace")
        hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        want[(device, hour)] = want.get((device, hour), 0) + 1
    assert got == sorted(((d, h, n) for (d, h), n in want.items()), key=order)
