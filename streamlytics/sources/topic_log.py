"""A message log stored as files, read as a stream with an offset per partition.

``append_records`` adds records to a log; ``stored_topic_stream`` reads one topic of it from the
offsets a consumer group has reached. A query's checkpoint holds the next offset of every partition,
so a restart resumes there, and a record that the log stores again later is not read again: its
offset lies behind. The state is one number per partition, however long the topic is.

An append counts once it is complete, so a reader never steps over records that are still being
written. A batch takes all that is stored when it starts, a file or less to a task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from streamlytics.streaming.sinks import BATCH

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
COLUMNS = ["key", "value", "offset", "timestamp", "timestampType"]
SEGMENT = re.compile(rf"({BATCH}=[^/]+)/topic=([^/]+)/partition=(\d+)/[^/._][^/]*$")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def append_records(records: DataFrame, root: str, number: int) -> None:
    """Add records (connector's schema) to the log at ``root`` as its append ``number``; running it
    again replaces the same append."""
    (records.repartitionByRange("topic", "partition", "offset").sortWithinPartitions("topic", "partition", "offset")
     .write.mode("overwrite").option("parquet.block.size", 16 << 20).partitionBy("topic", "partition").parquet(f"{root}/{BATCH}={number}"))


class TopicReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root, self.topic = options["path"], options["topic"]
        self.starts = json.loads(options.get("startingoffsets", "{}"))
        self.segments: dict[str, tuple[str, int, int]] = {}  # file to partition, first and last offset

    def _stored(self) -> dict[str, tuple[str, int, int]]:
        """All files of complete appends; each footer is read once."""
        system, root = file_system(self.root)
        files = [f.path for f in system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)) if f.is_file]
        complete = {path.rsplit("/", 2)[1] for path in files if path.endswith("/_SUCCESS")}
        for path in files:
            found = SEGMENT.search(path)
            if path not in self.segments and found and found[1] in complete and unquote(found[2]) == self.topic:
                footer = pq.read_metadata(path, filesystem=system)
                at = footer.schema.to_arrow_schema().get_field_index("offset")
                ranges = [footer.row_group(i).column(at).statistics for i in range(footer.num_row_groups)]
                self.segments[path] = found[3], min(r.min for r in ranges), max(r.max for r in ranges)
        return self.segments

    def initialOffset(self) -> dict:
        return {str(partition): offset for partition, offset in self.starts.items()}

    def latestOffset(self) -> dict:
        latest = self.initialOffset()
        for partition, _, last in self._stored().values():
            latest[partition] = max(latest.get(partition, 0), last + 1)
        return latest

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        wanted = []
        for path, (partition, first, last) in sorted(self._stored().items()):
            a, b = start.get(partition, 0), end.get(partition, 0)
            if first < b and last >= a:
                wanted.append(InputPartition((path, int(partition), a, b)))
        return wanted

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, number, start, end = partition.value
        system, _ = file_system(self.root)
        with system.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=COLUMNS):
                offsets = batch.column("offset").to_numpy()
                batch = batch.filter(pa.array((offsets >= start) & (offsets < end)))
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").cast(pa.binary()), batch.column("value").cast(pa.binary()), pa.array([self.topic] * n, pa.string()),
                    pa.array([number] * n, pa.int32()), batch.column("offset"), batch.column("timestamp").cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC")),
                    batch.column("timestampType").cast(pa.int32())], ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"])


class TopicLog(DataSource):
    """Options: ``path`` of the log, ``topic``, and ``startingOffsets`` as JSON (partition to offset;
    others are read from their first record)."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options)


def stored_topic_stream(spark: SparkSession, root: str, topic: str, starts: dict[int, int] | None = None) -> DataFrame:
    """Records of one topic of a stored log, in the connector's schema."""
    spark.dataSource.register(TopicLog)
    return spark.readStream.format("topic_log").option("topic", topic).option("startingOffsets", json.dumps(starts or {})).load(root)
