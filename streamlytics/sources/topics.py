"""Message-log (Kafka) input: subscribe to one topic and decode record values.

``topic_stream`` is the live source: it needs the Kafka connector on the classpath and
a reachable broker, both supplied by the deployment (broker list and any security
settings come from the caller). With ``startingOffsets="committed"`` semantics the
stream resumes from the offsets recorded in its checkpoint, and a first run starts
from ``starting_offsets``. Everything downstream works on rows in the connector's
schema (``key, value, topic, partition, offset, timestamp, timestampType``), so the
same decoding runs on a stored copy of a log, as in ``plans.topics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, *,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """Records of one topic as a stream in the connector's schema."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
