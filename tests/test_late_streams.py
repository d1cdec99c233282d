"""Streams count rows however far they lie behind earlier ones. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamlytics.operators.layout import shard_of
from streamlytics.operators.running import Blocking, running_sum
from streamlytics.sources import topic_log
from streamlytics.streaming import jobs, peaks, sinks


def land(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/part={i}")


def at(hour, minute=0):
    return dt.datetime(2024, 3, 4, hour, minute)


@pytest.mark.parametrize("split", [[1, 1, 1, 1, 1], [2, 3], [5]])
def test_late_and_repeated_orders_count_once(spark, tmp_path, split):
    orders = [(1, "toys", 1.0, at(9)), (2, "toys", 1.0, at(12)), (3, "toys", 1.0, at(5)), (1, "toys", 1.0, at(9)), (4, "books", 1.0, at(12))]
    batches = []
    for n in split:
        batches.append(orders[:n])
        orders = orders[n:]
    land(spark, tmp_path / "in", batches, "order_id bigint, category string, price double, created_at timestamp")
    jobs.start_sales_totals(spark, str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "report"),
                            str(tmp_path / "checkpoint"), files_per_batch=1).awaitTermination()
    got = {r["category"]: (r["cents"], r["orders"]) for r in jobs.read_sales_totals(spark, str(tmp_path / "totals")).collect()}
    assert got == {"toys": (300, 3), "books": (100, 1)}


def test_late_rows_reach_their_window(spark, tmp_path):
    schema = "user_id string, value int, time timestamp"
    land(spark, tmp_path / "in", [[("a", 5, at(9))], [("a", 7, at(12))], [("a", 3, at(9)), ("b", None, at(1))]], schema)
    aggs = {"n": ("count", "user_id"), "least": ("min", "value"), "total": ("sum", "value")}
    jobs.start_window_aggregates(jobs.table_stream(spark, str(tmp_path / "in"), 1), ["user_id"], "time", "1 minute", aggs,
                                 str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    rows = jobs.read_window_aggregates(spark, str(tmp_path / "table"), ["user_id"], aggs).collect()
    assert {(r["user_id"], r["window_start"].hour, r["n"], r["least"], r["total"]) for r in rows} == {
        ("a", 9, 2, 3, 8), ("a", 12, 1, 7, 7), ("b", 1, 1, None, None)}


def test_topic_words_count_each_position_once_from_the_given_offsets(spark, tmp_path):
    # Made-up records; position 5 is stored again after it was read.
    first = [("lines", 0, 5, b"a b"), ("lines", 0, 5, b"a b"), ("lines", 0, 3, b"early"), ("other", 0, 6, b"a"), ("lines", 1, 0, b"a  a\tb")]
    second = [("lines", 0, 5, b"a b"), ("lines", 0, 6, b"b"), ("lines", 0, 7, None), ("lines", 0, 8, b"\xff"), ("lines", 0, 9, b"")]
    for i, rows in enumerate((first, second)):
        records = spark.createDataFrame([(None, value, topic, partition, offset, None, 0) for topic, partition, offset, value in rows], topic_log.SCHEMA)
        topic_log.append_records(records, str(tmp_path / "log"), i)
        jobs.start_topic_word_count(topic_log.stored_topic_stream(spark, str(tmp_path / "log"), "lines", {0: 4}), str(tmp_path / "table"),
                                    str(tmp_path / "checkpoint")).awaitTermination()
    assert dict(map(tuple, jobs.read_topic_word_count(spark, str(tmp_path / "table")).collect())) == {"a": 2, "b": 2, "a\tb": 1}


def test_largest_hash_stays_in_the_last_shard(spark):
    row = spark.range(1).select(*[shard_of(F.lit(670803588491370468), 32, seed).alias(f"s{seed}") for seed in range(50)]).first()
    assert all(0 <= shard < 32 for shard in row)


def test_keyed_blocks_shuffle_rows_once_for_window_and_join(spark):
    previous = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"), F.col("id").alias("seq"), F.lit(1).alias("v"))
        out = running_sum(rows, ["k"], "v", ["seq"], blocking=Blocking(0, 10, 10))
        plan = out._jdf.queryExecution().executedPlan().toString()
        # Rows once; the summary by key and block, by key, and by key and block for the join.
        assert plan.count("Exchange hashpartitioning") <= 4, plan
        assert {r["k"]: r["m"] for r in out.groupBy("k").agg(F.max("running_v").alias("m")).collect()} == {None: 34, 1: 33, 2: 33}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_late_lines_correct_the_peak_minute(spark, tmp_path):
    # Made-up reports: the peak moves to an earlier window of equal sum, then grows; one is at midnight.
    schema, day = "light_id string, count int, event_ms bigint", 86_400_000
    seen = []
    for i, rows in enumerate(([("a", 5, 100_000), ("a", 4, 130_000), ("a", -1, 0), ("b", 1, day - 1)], [("a", 9, 20_000), ("a", 99_999, 5), ("b", 3, day)], [("a", 1, 25_000)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/part={i}")
        peaks.start_peak_minutes(jobs.table_stream(spark, str(tmp_path / "in"), 1), str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
        seen.append({(r["light_id"], r["day"].day, r["peak_start_ms"], r["total"]) for r in peaks.read_peak_minutes(spark, str(tmp_path / "table")).collect()})
    late = {("b", 1, day - 60_000, 1), ("b", 2, day, 3)}
    assert seen == [{("a", 1, 80_000, 9), ("b", 1, day - 60_000, 1)}, {("a", 1, 0, 9), *late}, {("a", 1, 0, 10), *late}]


def test_peak_minutes_store_a_sum_per_step(spark, tmp_path):
    # Made-up reports over two minutes before and after midnight, in two batches of any order.
    rng, day = random.Random(5), 86_400_000
    rows = [(rng.choice("ab"), rng.randint(0, 3), day + rng.randint(-120_000, 119_999)) for _ in range(60)]
    for i in range(2):
        spark.createDataFrame(rows[i::2], "light_id string, count int, event_ms bigint").coalesce(1).write.parquet(f"{tmp_path}/in/part={i}")
        peaks.start_peak_minutes(jobs.table_stream(spark, str(tmp_path / "in"), 1), str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    sums = {}
    for light, count, at in rows:
        for start in range(at // 10_000 * 10_000 - 50_000, at + 1, 10_000):
            if start // day == at // day == (start + 59_999) // day:
                sums[light, start] = sums.get((light, start), 0) + count
    want = {(light, d): max((n, -start) for (own, start), n in sums.items() if own == light and start // day == d) for light in "ab" for d in (0, 1)}
    got = {(r["light_id"], r["day"].day - 1): (r["total"], -r["peak_start_ms"]) for r in peaks.read_peak_minutes(spark, str(tmp_path / "table")).collect()}
    assert got == want
    assert spark.read.parquet(str(tmp_path / "table_sums")).count() == sum(len({(light, at // 10_000) for light, _, at in rows[i::2]}) for i in range(2))


def test_merged_windows_take_more_tasks_as_their_log_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_ROWS", 4)
    start = F.timestamp_seconds(F.lit(0))
    for batch in (0, 1):
        rows = spark.range(10).select(F.col("id").alias("word"), start.alias("window_start"), start.alias("window_end"), F.lit(2).alias("n"))
        sinks.write_batch(rows, str(tmp_path / "table"), batch)
    merged = jobs.read_window_aggregates(spark, str(tmp_path / "table"), ["word"], {"n": ("count", "word")})
    assert merged.rdd.getNumPartitions() == 5
    assert {(r.word, r.n) for r in merged.collect()} == {(i, 4) for i in range(10)}
