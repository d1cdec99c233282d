"""A table that streams write with commit and abort, and live tables of latest rows built on it.

Each task writes a file of its own. A batch's files become part of the table together, when the
list of them is published under the batch's number; an aborted batch deletes its files, and a
repeated one finds its list published and deletes its copies. Readers take listed files only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from streamlytics.plans.topics import is_utf8
from streamlytics.sources.topic_log import file_system
from streamlytics.streaming.jobs import stream_writer
from streamlytics.streaming.stateful import keyed_state


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None  # None for a task without rows


class CommittedWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, root = file_system(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        hidden = f"{root}/data/.{name}"
        try:
            for batch in iterator:
                if batch.num_rows:
                    if writer is None:
                        system.create_dir(f"{root}/data")
                        writer = pq.ParquetWriter(hidden, batch.schema, filesystem=system)
                    writer.write_batch(batch)
        except BaseException:
            if writer is not None:
                writer.close()
                system.delete_file(hidden)
            raise
        if writer is None:
            return WrittenFile(None)
        writer.close()
        system.move(hidden, f"{root}/data/{name}")
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        system, root = file_system(self.path)
        listed = f"{root}/batches/{batchId}.json"
        if system.get_file_info(listed).type != fs.FileType.NotFound:
            return self.abort(messages, batchId)
        system.create_dir(f"{root}/batches")
        hidden = f"{root}/batches/.{uuid.uuid4().hex}"
        with system.open_output_stream(hidden) as out:
            for m in messages:
                if m and m.name:
                    out.write(json.dumps({"file": m.name, "batch": batchId}).encode() + b"\n")
        system.move(hidden, listed)

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        system, root = file_system(self.path)
        for m in messages:
            if m and m.name:
                system.delete_file(f"{root}/data/{m.name}")


class CommittedTable(DataSource):
    """Option ``path``: the table's folder."""

    @classmethod
    def name(cls) -> str:
        return "committed_table"

    def streamWriter(self, schema, overwrite: bool) -> CommittedWriter:
        return CommittedWriter(self.options["path"])


def start_committed(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream to a table of committed batches."""
    stream.sparkSession.dataSource.register(CommittedTable)
    return stream_writer(stream, checkpoint, trigger).format("committed_table").start(path)


def read_committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all committed batches, with the ``batch`` they came in."""
    listed = spark.read.schema("file string, batch bigint").json(f"{path}/batches")
    rows = spark.read.schema(schema).parquet(f"{path}/data").withColumn("file", F.col("_metadata.file_name"))
    return rows.join(listed, "file").drop("file")


# Latest line per device ---------------------------------------------------------------

LATEST_SCHEMA = "device string, line string, at bigint, partition int, offset bigint"
NEWEST = ["at", "partition", "offset"]


class LatestRecord(StatefulProcessor):
    """Passes on a device's newest record of a batch if it is newer than all before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "at bigint, partition int, offset bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last = pd.concat(list(rows)).sort_values(NEWEST).tail(1)
        place = tuple(last[NEWEST].iloc[0].tolist())
        known = self.newest.get()
        if known is None or place > tuple(known):
            self.newest.update(place)
            yield last

    def close(self) -> None:
        pass


def newest_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The newest record of each device in what a task reads at once, so that a busy one sends few."""
    for batch in batches:
        yield batch.sort_values(NEWEST).drop_duplicates("device", keep="last")


def start_device_latest_line(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Records of a topic to a live table with the latest line of each device. A record without a
    value removes its device. Only devices in a batch are touched, and a record read late or twice
    changes nothing that is newer."""
    kept = records.where(F.col("key").isNotNull() & is_utf8("key") & (F.col("value").isNull() | is_utf8("value"))).select(
        F.col("key").cast("string").alias("device"), F.col("value").cast("string").alias("line"), F.unix_micros("timestamp").alias("at"), "partition", "offset")
    latest = kept.mapInPandas(newest_of_each, LATEST_SCHEMA).groupBy("device").transformWithStateInPandas(LatestRecord(), LATEST_SCHEMA, "append", "none")
    with keyed_state(records.sparkSession):
        return start_committed(latest, path, checkpoint, trigger=trigger)


def read_device_latest_line(spark: SparkSession, path: str) -> DataFrame:
    """The live table: a row per device whose latest record has a line."""
    row = F.struct("line", F.timestamp_micros("at").alias("timestamp"), "partition", "offset")
    last = read_committed(spark, path, LATEST_SCHEMA).groupBy("device").agg(F.max_by(row, "batch").alias("last"))
    return last.where(F.col("last.line").isNotNull()).select("device", "last.*")
