"""Callers' functions give what a plain Python or built-in computation gives."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from streamlytics.operators.custom import flat_map, window_udf
from streamlytics.operators.records import feed_rows, signal_rows
from streamlytics.plans import custom
from streamlytics.tables import load


def test_value_bands_match_builtin(spark, sf001):
    got = custom.map_udf_apply(spark, sf001)
    edges = custom.VALUE_BAND_EDGES
    expected = F.when(F.col("v").isNull(), None)
    for i, e in reversed(list(enumerate(edges))):
        expected = expected.when(F.col("v") >= e, i + 1)
    expected = expected.otherwise(0)
    bad = got.where(~got.band.eqNullSafe(expected))
    assert bad.count() == 0
    assert got.count() == load(spark, sf001, "key_values").count()


def test_sentences_match_python(spark, sf001):
    lines = load(spark, sf001, "text_lines").select("line_id", "line").collect()
    want = []
    for r in lines:
        parts = [p.strip() for p in re.split(r"[.!?]+", r.line)]
        want += [(r.line_id, i, s, len(s.split())) for i, s in enumerate(p for p in parts if p)]
    got = [tuple(r) for r in custom.flat_map_udtf_apply(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_decayed_fold_matches_sequential_walk(spark, sf001):
    rows = sorted(load(spark, sf001, "key_values").select("seq", "k", "v").collect())
    state, want = {}, {}
    for seq, k, v in rows:
        if v is not None:
            state[k] = float(v) if state.get(k) is None else state[k] / 2 + v
        want[seq] = state.get(k)
    got = {r.seq: r.decayed for r in custom.running_custom_fold(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for seq, value in want.items():
        assert (value is None and got[seq] is None) or abs(got[seq] - value) <= 1e-9 * max(1, abs(value))


def test_mergeable_aggregate_matches_builtin(spark, sf001):
    amounts = feed_rows(load(spark, sf001, "feed_lines"), "amounts")
    w = F.window("received_at", "2 minutes")
    builtin = (amounts.groupBy("user_id", w.start.alias("window_start"), w.end.alias("window_end"))
               .agg(F.count(F.lit(1)).alias("lines"), F.avg("amount").alias("avg_amount"),
                    F.max("amount").alias("max_amount")))
    got = {(r.user_id, r.window_start): (r.lines, round(r.avg_amount, 9), r.max_amount)
           for r in custom.aggregate_udaf_apply(spark, sf001).collect()}
    want = {(r.user_id, r.window_start): (r.lines, round(r.avg_amount, 9), r.max_amount)
            for r in builtin.collect()}
    assert got == want


def test_window_report_matches_builtin(spark, sf001):
    rows = signal_rows(load(spark, sf001, "signal_lines"))
    w = F.window("received_at", "5 seconds")
    delay = F.unix_millis("received_at") - F.col("event_ms")
    builtin = (rows.groupBy("light_id", w.start.alias("window_start"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("count").alias("total"),
                    F.max("count").alias("max_count"), F.median(delay).alias("median_delay_ms")))
    want = {(r.light_id, r.window_start): (r.lines, r.total, r.max_count, r.median_delay_ms)
            for r in builtin.collect()}
    got = {(r.light_id, r.window_start): (r.lines, r.total, r.max_count, r.median_delay_ms)
           for r in custom.window_udf_report(spark, sf001).collect()}
    assert got == want


def test_flat_map_and_single_windows(spark):
    rows = spark.createDataFrame([("a", 0, 2), ("a", 3, 1), ("a", 7, 4), ("b", 1, 0)], "k string, at int, n int")
    repeated = flat_map(rows, lambda word, row: [(row.k + word, i) for i in range(row.n)], "k string, i int", setup=lambda: "!")
    assert sorted(map(tuple, repeated.collect())) == [("a!", i) for i in (0, 0, 0, 1, 1, 2, 3)]
    timed = rows.withColumn("at", F.timestamp_seconds("at"))
    top = window_udf(timed, ["k"], "at", "5 seconds", lambda w: w.nlargest(1, "n")[["k", "n"]], "k string, n int")
    assert sorted(map(tuple, top.collect())) == [("a", 2), ("a", 4), ("b", 0)]
