"""Streams over small landed files equal the batch answer whatever the batching, and
survive a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamlytics.operators.records import signal_rows
from streamlytics.plans import keyed, sales, traffic, words
from streamlytics.streaming import jobs, sinks, stateful
from streamlytics.streaming import lateness as live
from tests.test_small_cases import TRACE

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, tzinfo=UTC)


def land(folder, table: pa.Table, sizes, first=0):
    """Write consecutive slices of ``table`` as parquet files with increasing mtimes."""
    os.makedirs(folder, exist_ok=True)
    start, index = 0, first
    for size in sizes:
        path = os.path.join(folder, f"part-{index:04d}.parquet")
        pq.write_table(table.slice(start, size), path)
        os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))
        start, index = start + size, index + 1
    return index


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up lines with odd cases: empty, only spaces, repeated and trailing-space words.
LINES = ["a b a", "", "   ", "b  a ", "c", "a\tb a", "b b b", " a"]


def lines_table():
    return pa.table({"line_id": pa.array([i * 10 for i in range(len(LINES))], pa.int64()),
                     "line": pa.array(LINES, pa.string())})


@pytest.mark.parametrize("sizes,buckets", [([8], None), ([3, 3, 2], None), ([1] * 8, 4), ([3, 3, 2], 2)])
def test_running_word_count_stream_equals_batch(spark, tmp_path, sizes, buckets):
    land(str(tmp_path / "in"), lines_table(), sizes)
    q = jobs.start_running_word_count(spark, str(tmp_path / "in"), str(tmp_path / "out"),
                                      str(tmp_path / "ck"), files_per_batch=1, buckets=buckets)
    q.awaitTermination()
    batch = words.running_token_counts(spark.createDataFrame(lines_table().to_pandas()))
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == rows_of(batch)


def test_running_word_count_resumes_after_stop(spark, tmp_path):
    table = lines_table()
    args = (spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    nxt = land(str(tmp_path / "in"), table.slice(0, 5), [2, 3])
    jobs.start_running_word_count(*args, files_per_batch=1).awaitTermination()
    land(str(tmp_path / "in"), table.slice(5), [3], first=nxt)
    jobs.start_running_word_count(*args, files_per_batch=1).awaitTermination()
    batch = words.running_token_counts(spark.createDataFrame(table.to_pandas()))
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == rows_of(batch)


def trace_table():
    return pa.table({"seq": pa.array(range(1, len(TRACE) + 1), pa.int64()),
                     "received_at": pa.array([T0] * len(TRACE), pa.timestamp("us", tz="UTC")),
                     "line": pa.array([f"{a},{c},{t}" for a, c, t in TRACE] , pa.string())})


@pytest.mark.parametrize("sizes", [[10], [3, 4, 3], [1] * 10])
def test_live_traffic_counts_equal_batch(spark, tmp_path, sizes):
    land(str(tmp_path / "in"), trace_table(), sizes)
    live.start_traffic_counts(spark, str(tmp_path / "in"), str(tmp_path / "firings"), str(tmp_path / "late"),
                              str(tmp_path / "state"), str(tmp_path / "ck"), files_per_batch=1).awaitTermination()
    rows = signal_rows(spark.createDataFrame(trace_table().to_pandas()))
    assert rows_of(live.read_firings(spark, str(tmp_path / "firings"))) == rows_of(traffic.traffic_firings(rows))
    assert rows_of(live.read_late_rows(spark, str(tmp_path / "late"))) == rows_of(traffic.late_rows(rows))


def orders_table():
    # made-up orders: a copy delivered again in a later file, null category and price
    data = [(1, "toys", 1.10, 0), (2, "books", 2.20, 1), (3, "toys", 0.30, 2), (4, None, 5.0, 3),
            (5, "books", None, 4), (2, "books", 2.20, 1), (6, "baby", 9.99, 60_000), (7, "toys", 0.0, 70_000)]
    return pa.table({"order_id": pa.array([d[0] for d in data], pa.int64()),
                     "category": pa.array([d[1] for d in data], pa.string()),
                     "price": pa.array([d[2] for d in data], pa.float64()),
                     "created_at": pa.array([T0 + dt.timedelta(seconds=d[3]) for d in data],
                                            pa.timestamp("us", tz="UTC"))})


@pytest.mark.parametrize("sizes", [[8], [2, 3, 3], [1] * 8])
def test_sales_totals_stream_equals_batch(spark, tmp_path, sizes):
    land(str(tmp_path / "in"), orders_table(), sizes)
    jobs.start_sales_totals(spark, str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "report"),
                            str(tmp_path / "ck"), files_per_batch=1).awaitTermination()
    orders = spark.createDataFrame(orders_table().to_pandas())
    assert rows_of(jobs.read_sales_totals(spark, str(tmp_path / "totals"))) == \
        rows_of(sales.day_category_totals(orders))
    assert rows_of(jobs.read_sales_report(spark, str(tmp_path / "report"))) == rows_of(sales.day_top3(orders))


def scores_table():
    data = [(1, 7, "english", 50), (2, 8, "math", 70), (3, 7, "Math", 50), (4, 7, "art", None),
            (5, 7, "art", 90), (6, 8, "math ", 60), (7, 9, "english", 10), (8, 7, "x", 90)]
    return pa.table({"seq": pa.array([d[0] for d in data], pa.int64()),
                     "student_id": pa.array([d[1] for d in data], pa.int64()),
                     "course": pa.array([d[2] for d in data], pa.string()),
                     "score": pa.array([d[3] for d in data], pa.int32())})


@pytest.mark.parametrize("buckets", [None, 2])
@pytest.mark.parametrize("sizes", [[8], [3, 2, 3], [1] * 8])
def test_student_folds_equal_batch(spark, tmp_path, sizes, buckets):
    land(str(tmp_path / "in"), scores_table(), sizes)
    scores = spark.createDataFrame(scores_table().to_pandas())
    cases = [
        ("totals", stateful.course_totals_stream, stateful.bucketed_course_totals, keyed.course_totals(scores)),
        ("best", stateful.best_record_stream, stateful.bucketed_best_record,
         keyed.record_so_far(scores, True, "best")),
    ]
    for name, per_key, bucketed, expected in cases:
        stream = jobs.table_stream(spark, str(tmp_path / "in"), 1).where(F.col("score").isNotNull())
        folded = bucketed(stream, buckets) if buckets else per_key(stream)
        jobs.start_keyed_fold(folded, str(tmp_path / name), str(tmp_path / f"ck_{name}")).awaitTermination()
        assert rows_of(spark.read.parquet(str(tmp_path / name))) == rows_of(expected), name


@pytest.mark.parametrize("buckets", [None, 3])
def test_pair_means_stream_keeps_leftovers_in_state(spark, tmp_path, buckets):
    values = [(1, 1, 3), (2, 1, 5), (3, 2, 1), (4, 1, 7), (5, 1, None), (6, 1, 4), (7, 2, 2), (8, 1, 2)]
    table = pa.table({"seq": pa.array([v[0] for v in values], pa.int64()),
                      "k": pa.array([v[1] for v in values], pa.int64()),
                      "v": pa.array([v[2] for v in values], pa.int64())})
    land(str(tmp_path / "in"), table, [1, 2, 1, 4])
    stream = jobs.table_stream(spark, str(tmp_path / "in"), 1).where(F.col("v").isNotNull())
    folded = stateful.bucketed_pair_means(stream, buckets) if buckets else stateful.pair_means_stream(stream)
    jobs.start_keyed_fold(folded, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    expected = keyed.count_window_means(spark.createDataFrame(table.to_pandas()))
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == rows_of(expected)


def test_keys_share_state_entries(spark, tmp_path, monkeypatch):
    """Many keys in one slot keep their own state, also those without rows in a batch, and a
    bucket asks the state store for slots, not for keys."""
    monkeypatch.setattr(stateful, "SLOTS", 2)
    rows = [(n, n % 40 if n < 80 else n % 7, n * 37 % 11) for n in range(160)]
    rows += [(n, n % 40, 5) for n in range(160, 200)]
    table = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()), "student_id": pa.array([r[1] for r in rows], pa.int64()),
                      "course": ["math"] * 200, "score": pa.array([r[2] for r in rows], pa.int32())})
    land(str(tmp_path / "in"), table, [80, 80, 40])
    best = stateful.bucketed_best_record(jobs.table_stream(spark, str(tmp_path / "in"), 1), 2)
    query = jobs.start_keyed_fold(best, str(tmp_path / "out"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == rows_of(keyed.record_so_far(spark.createDataFrame(table.to_pandas()), True, "best"))
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= 4


def test_upserted_key_totals_equal_batch(spark, tmp_path):
    table = pa.table({"seq": pa.array(range(9), pa.int64()), "k": pa.array([1, 2, 1, 3, 1, 2, 3, 3, 1], pa.int64()),
                      "v": pa.array([1, None, 2, None, 3, 5, None, None, 4], pa.int64())})
    land(str(tmp_path / "in"), table, [2, 3, 4])
    totals = jobs.key_totals_stream(jobs.table_stream(spark, str(tmp_path / "in"), 1))
    jobs.start_upserted_aggregate(totals, str(tmp_path / "t"), str(tmp_path / "ck")).awaitTermination()
    got = sinks.read_latest(spark, str(tmp_path / "t"), ["k"]).select("k", "total", "rows")
    assert rows_of(got) == rows_of(keyed.totals(spark.createDataFrame(table.to_pandas())))


def test_groups_of_at_most_100_rows_and_retry(spark, tmp_path):
    df = spark.range(250).select(F.col("id").alias("order_id"), F.lit("x").alias("category"))
    store = str(tmp_path / "store")
    sinks.write_in_groups(df, store, 0, 100, ["order_id"], tasks=2)
    sinks.write_in_groups(df, store, 0, 100, ["order_id"], tasks=2)  # the same batch again
    files = sorted(p for p in os.listdir(os.path.join(store, "batch_id=0")) if p.endswith(".parquet"))
    assert len(files) <= 2  # files follow the tasks
    stored = [pq.ParquetFile(os.path.join(store, "batch_id=0", p)) for p in files]
    tables = [f.read_row_group(i) for f in stored for i in range(f.num_row_groups)]
    assert sorted(t.num_rows for t in tables) == [50, 100, 100]
    # each row group holds one run of consecutive ids
    for t in tables:
        ids = sorted(t.column("order_id").to_pylist())
        assert ids == list(range(ids[0], ids[0] + len(ids))) and ids[0] % 100 == 0
    assert sinks.read_log(spark, store).count() == 250


def test_signal_ingest_splits_typed_and_quarantine(spark, tmp_path):
    lines = ["1,2,3", "bad", "4,5,6,extra", "7,x,9", ""]
    table = pa.table({"seq": pa.array(range(5), pa.int64()),
                      "received_at": pa.array([T0] * 5, pa.timestamp("us", tz="UTC")),
                      "line": pa.array(lines, pa.string())})
    land(str(tmp_path / "in"), table, [2, 3])
    jobs.start_signal_ingest(spark, str(tmp_path / "in"), str(tmp_path / "typed"), str(tmp_path / "bad"),
                             str(tmp_path / "ck"), files_per_batch=1).awaitTermination()
    typed = rows_of(sinks.read_log(spark, str(tmp_path / "typed")).drop(sinks.BATCH))
    bad = sorted(r.seq for r in sinks.read_log(spark, str(tmp_path / "bad")).collect())
    assert typed == [(0, "1", 2, 3), (2, "4", 5, 6)]
    assert bad == [1, 3, 4]


def test_topic_word_count_stream_final_counts_equal_batch(spark, tmp_path):
    from streamlytics.plans import topics

    t = [T0 + dt.timedelta(seconds=i) for i in range(7)]
    # made-up records: a copy stored twice, a tombstone, undecodable bytes, another topic
    records = [(b"d1", b"a b a", "feed.lines", 0, 0, t[0]), (None, b"b  c", "feed.lines", 1, 0, t[1]),
               (b"d1", b"a b a", "feed.lines", 0, 0, t[0]), (b"d2", None, "feed.lines", 0, 1, t[2]),
               (b"d2", b"\xff\xfe a", "feed.lines", 1, 1, t[3]), (b"d3", b"a z", "feed.audit", 0, 0, t[4]),
               (b"d1", b"c a ", "feed.lines", 0, 2, t[5]), (None, b"", "feed.lines", 1, 2, t[6])]
    table = pa.table({"key": pa.array([r[0] for r in records], pa.binary()),
                      "value": pa.array([r[1] for r in records], pa.binary()),
                      "topic": pa.array([r[2] for r in records], pa.string()),
                      "partition": pa.array([r[3] for r in records], pa.int32()),
                      "offset": pa.array([r[4] for r in records], pa.int64()),
                      "timestamp": pa.array([r[5] for r in records], pa.timestamp("ms", tz="UTC")),
                      "timestampType": pa.array([0] * len(records), pa.int32())})
    land(str(tmp_path / "in"), table, [2, 3, 3])
    counted = jobs.topic_token_stream(jobs.table_stream(spark, str(tmp_path / "in"), 1), "feed.lines", buckets=2)
    jobs.start_keyed_fold(counted, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    final = spark.read.parquet(str(tmp_path / "out")).groupBy("word").agg(F.max("count").alias("count"))
    batch = topics.topic_token_counts(spark.read.parquet(str(tmp_path / "in")), "feed.lines")
    assert rows_of(final) == rows_of(batch) == [("a", 3), ("b", 2), ("c", 2)]


def test_retried_batches_write_nothing_twice(spark, tmp_path):
    """Each foreachBatch step run twice for the same batch id leaves one result."""
    trace = spark.createDataFrame(trace_table().to_pandas())
    first, second = trace.where("seq <= 6"), trace.where("seq > 6")
    paths = dict(firings_table=str(tmp_path / "firings"), late_table=str(tmp_path / "late"),
                 state_root=str(tmp_path / "state"), size_ms=5000, delay_ms=3000, lateness_ms=3000)
    for batch_id, batch in [(0, first), (0, first), (1, second), (1, second)]:
        live.process_batch(batch, batch_id, **paths)
    rows = signal_rows(trace)
    assert rows_of(live.read_firings(spark, paths["firings_table"])) == rows_of(traffic.traffic_firings(rows))
    assert rows_of(live.read_late_rows(spark, paths["late_table"])) == rows_of(traffic.late_rows(rows))

    orders = spark.createDataFrame(orders_table().to_pandas())
    clean = orders.where("category IS NOT NULL AND price IS NOT NULL").dropDuplicates(["order_id"])
    a, b = clean.where("order_id <= 3"), clean.where("order_id > 3")
    for batch_id, batch in [(0, a), (0, a), (1, b), (1, b)]:
        jobs.merge_sales_batch(batch, batch_id, str(tmp_path / "totals"), str(tmp_path / "report"))
    assert rows_of(jobs.read_sales_totals(spark, str(tmp_path / "totals"))) == \
        rows_of(sales.day_category_totals(orders))
    assert rows_of(jobs.read_sales_report(spark, str(tmp_path / "report"))) == rows_of(sales.day_top3(orders))


def test_compacted_upsert_table_keeps_its_answer(spark, tmp_path):
    table = pa.table({"seq": pa.array(range(12), pa.int64()),
                      "k": pa.array([1, 2, 1, 3, 1, 2, 3, 3, 1, 4, 2, 1], pa.int64()),
                      "v": pa.array([1, None, 2, None, 3, 5, None, None, 4, 7, 1, -2], pa.int64())})
    args = (str(tmp_path / "t"), str(tmp_path / "ck"))
    nxt = land(str(tmp_path / "in"), table.slice(0, 7), [3, 4])
    totals = jobs.key_totals_stream(jobs.table_stream(spark, str(tmp_path / "in"), 1))
    jobs.start_upserted_aggregate(totals, *args).awaitTermination()
    assert sinks.compact_log(spark, args[0], ["k"]) is not None
    land(str(tmp_path / "in"), table.slice(7), [2, 3], first=nxt)
    totals = jobs.key_totals_stream(jobs.table_stream(spark, str(tmp_path / "in"), 1))
    jobs.start_upserted_aggregate(totals, *args).awaitTermination()
    got = sinks.read_latest(spark, args[0], ["k"]).select("k", "total", "rows")
    assert rows_of(got) == rows_of(keyed.totals(spark.createDataFrame(table.to_pandas())))
    sinks.compact_log(spark, args[0], ["k"])
    again = sinks.read_latest(spark, args[0], ["k"]).select("k", "total", "rows")
    assert rows_of(again) == rows_of(got)


def test_signal_lines_are_cut_once(spark, capsys):
    lines = spark.range(3).select(F.col("id").alias("seq"), F.lit("a,1,5").alias("line"))
    signal_rows(lines.withColumn("line", F.concat("line", F.col("seq").cast("string")))).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1, plan
