"""Exactly-once building blocks for ``foreachBatch`` sinks.

A micro-batch may be retried after a failure, so every write here is keyed by the
batch id and overwrites its own folder: running a batch twice leaves one copy.

* ``write_batch``      append-only log: ``<table>/batch_id=<n>/`` per micro-batch.
* ``read_latest``      merge-on-read upsert view: the newest row per key wins;
                       ``compact_log`` snapshots it so reads skip older batches.
* ``read_log``         the whole log without the batch column.
* ``read_dealt``       the log dealt by keys for merging, so many rows to a task.
* versioned tables     state that a batch reads (version n-1) and rewrites
                       (version n); a retry reads the same input and writes the
                       same output. Old versions this run wrote are pruned.
* ``write_in_groups``  delivers a batch in groups of at most ``size`` rows, one Parquet
                       row group each, the last group possibly short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.operators.running import row_index

BATCH = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of the log table (idempotent)."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch``, with the batch id column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table)


# Rows of a log that a task merges, about.
MERGE_ROWS = 250_000


def read_dealt(spark: SparkSession, table: str, keys) -> DataFrame:
    """The log dealt by ``keys`` over a partition for every MERGE_ROWS rows. Grouping it by the
    same keys moves no row again, and a task's memory doesn't grow with the table."""
    log = read_log(spark, table)
    return log.repartition(max(1, -(-log.count() // MERGE_ROWS)), *keys)


def _snapshot_root(table: str) -> str:
    return f"{table.rstrip('/')}__snapshots"


def _newest_snapshot(spark: SparkSession, table: str) -> int | None:
    root = _snapshot_root(table)
    p, fs = _jvm_fs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return max(done) if done else None


def read_latest(spark: SparkSession, table: str, keys) -> DataFrame:
    """Upsert view of a log table: per key, the row of the latest batch. Reading
    starts from the newest snapshot written by ``compact_log``, if any, and only the
    log partitions written after it."""
    log = read_log(spark, table)
    upto = _newest_snapshot(spark, table)
    if upto is not None:
        snapshot = (spark.read.parquet(f"{_snapshot_root(table)}/upto={upto}")
                    .withColumn(BATCH, F.lit(upto).cast(log.schema[BATCH].dataType)))
        log = snapshot.unionByName(log.where(F.col(BATCH) > upto))
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return (log.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .drop("__rn", BATCH))


def compact_log(spark: SparkSession, table: str, keys) -> int | None:
    """Write the current upsert view of ``table`` as a snapshot next to it (stamped
    with the newest batch id); later reads start from the snapshot instead of the
    whole log. Returns the batch id covered, or None for an empty log."""
    log = read_log(spark, table)
    upto = log.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    read_latest(spark, table, keys).write.mode("overwrite").parquet(f"{_snapshot_root(table)}/upto={upto}")
    return int(upto)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> list[int]:
    p, fs = _jvm_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and \
                fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version_before(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """The newest complete version written by an earlier batch, or an empty table."""
    earlier = [v for v in _versions(spark, root) if v < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={earlier[-1]}")


# Versions written by this process, per versioned table: only these may be pruned.
_WRITTEN: dict[str, set[int]] = {}


def write_version(df: DataFrame, root: str, batch_id: int, keep: int = 2) -> None:
    """Write version ``batch_id`` of a versioned table, then prune versions older than
    the newest ``keep`` that this same run wrote (a retry of batch n needs only
    version n-1; versions left by earlier runs are never touched)."""
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    _prune(df.sparkSession, root, batch_id, keep)


def _prune(spark: SparkSession, root: str, batch_id: int, keep: int = 2, suffix: str = "") -> None:
    """Note version ``batch_id`` as written and delete older ones of this run but ``keep``."""
    mine = _WRITTEN.setdefault(root, set())
    mine.add(batch_id)
    for old in sorted(mine)[:-keep]:
        p, fs = _jvm_fs(spark, f"{root}/v={old}{suffix}")
        if fs.exists(p):
            fs.delete(p, True)
        mine.discard(old)


def read_newest_version(spark: SparkSession, root: str, schema) -> DataFrame:
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={versions[-1]}")


def write_small_json(spark: SparkSession, root: str, batch_id: int, value: dict) -> None:
    """Write a small JSON document (a scalar of job state) as version ``batch_id`` below
    ``root``, through the cluster's file system; older versions go as in ``write_version``.
    A retried batch overwrites its own version; later batches read only versions of
    batches that completed, so a torn write is never read."""
    import json

    p, fs = _jvm_fs(spark, f"{root}/v={batch_id}.json")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(value).encode("utf-8")))
    finally:
        out.close()
    _prune(spark, root, batch_id, suffix=".json")


def read_small_json(spark: SparkSession, path: str) -> dict | None:
    import json

    p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def newest_json_before(spark: SparkSession, root: str, batch_id: int) -> dict | None:
    """The newest ``v=<n>.json`` below ``root`` with n < batch_id."""
    p, fs = _jvm_fs(spark, root)
    if not fs.exists(p):
        return None
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name.endswith(".json"):
            n = int(name[2:-5])
            if n < batch_id:
                found.append(n)
    return read_small_json(spark, f"{root}/v={max(found)}.json") if found else None


def write_in_groups(df: DataFrame, target: str, batch_id: int, size: int, order,
                    tasks: int | None = None) -> None:
    """Deliver one micro-batch to ``target`` in groups of at most ``size`` rows.

    Rows are numbered in ``order`` and group g holds rows ``g*size .. g*size+size-1``.
    Whole groups are spread over at most ``tasks`` tasks (default: the shuffle
    partition count) and sorted by group. Each group is a Parquet row group, so files
    follow the tasks, not the rows, and only the micro-batch's last group may be short.
    Re-running the batch rewrites the same folder.
    """
    spark = df.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = row_index(df, order, name="__i")
    grouped = numbered.withColumn("__g", F.floor(F.col("__i") / size).cast("long"))
    (grouped.repartition(tasks, "__g").sortWithinPartitions("__g", "__i").drop("__i", "__g")
     .write.mode("overwrite").option("parquet.block.row.count.limit", size)
     .parquet(f"{target}/{BATCH}={batch_id}"))
