"""A stored log is read from offsets without loss or repeats, and committed tables hold each batch
once."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from streamlytics.sources import topic_log
from streamlytics.streaming import committed
from tests.test_streaming import T0, rows_of

# Made-up records: key, value, topic, partition, offset, seconds. "b" is removed at last, "c" has a
# late older record, "d" has bytes that are no text, and one position is stored twice.
FIRST = [(b"a", b"one", "t", 0, 0, 1), (b"b", b"two", "t", 0, 1, 2), (b"c", b"new", "t", 1, 0, 9), (b"a", b"x", "other", 0, 0, 50), (None, b"y", "t", 1, 1, 3)]
SECOND = [(b"a", b"", "t", 0, 2, 4), (b"b", None, "t", 0, 3, 5), (b"c", b"old", "t", 1, 2, 8), (b"d", b"\xff", "t", 1, 3, 8), (b"b", b"two", "t", 0, 1, 2)]


def log_of(spark, rows):
    from datetime import timedelta

    return spark.createDataFrame([(k, v, t, p, o, T0 + timedelta(seconds=s), 0) for k, v, t, p, o, s in rows], topic_log.SCHEMA)


def test_topic_is_resumed_from_its_offsets(spark, tmp_path):
    root, out, ck = (str(tmp_path / n) for n in ("log", "out", "ck"))

    def run(starts):
        committed.start_committed(topic_log.stored_topic_stream(spark, root, "t", starts).select("partition", "offset"), out, ck).awaitTermination()
        return [r[:2] for r in rows_of(committed.read_committed(spark, out, "partition int, offset bigint"))]

    topic_log.append_records(log_of(spark, FIRST), root, 0)
    assert run({0: 1}) == [(0, 1), (1, 0), (1, 1)]
    topic_log.append_records(log_of(spark, SECOND), root, 1)
    # An append that isn't complete is not read yet.
    topic_log.append_records(log_of(spark, [(b"a", b"z", "t", 0, 9, 1)]), root, 2)
    os.rename(f"{root}/batch_id=2/_SUCCESS", f"{root}/batch_id=2/.waiting")
    assert run({0: 1}) == [(0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]
    os.rename(f"{root}/batch_id=2/.waiting", f"{root}/batch_id=2/_SUCCESS")
    assert run({0: 1})[3] == (0, 9)


def test_latest_line_per_device(spark, tmp_path):
    root, out, ck = (str(tmp_path / n) for n in ("log", "out", "ck"))
    seen = []
    for number, rows in enumerate((FIRST, SECOND)):
        topic_log.append_records(log_of(spark, rows), root, number)
        committed.start_device_latest_line(topic_log.stored_topic_stream(spark, root, "t"), out, ck).awaitTermination()
        seen.append([(r["device"], r["line"], r["offset"]) for r in committed.read_device_latest_line(spark, out).orderBy("device").collect()])
    assert seen == [[("a", "one", 0), ("b", "two", 1), ("c", "new", 0)], [("a", "", 2), ("c", "new", 0)]]


def test_aborted_and_repeated_batches_leave_no_copies(tmp_path):
    writer = committed.CommittedWriter(str(tmp_path))
    rows = [pa.record_batch({"x": [1, 2]})]
    writer.commit([writer.write(iter(rows)), writer.write(iter([]))], 0)
    assert len(os.listdir(tmp_path / "data")) == 1
    writer.commit([writer.write(iter(rows))], 0)
    writer.abort([writer.write(iter(rows)), None], 1)

    def broken():
        yield rows[0]
        raise OSError("lost")

    with pytest.raises(OSError):
        writer.write(broken())
    assert len(os.listdir(tmp_path / "data")) == 1 and os.listdir(tmp_path / "batches") == ["0.json"]
