"""Small hand-built inputs with odd rows: tokenising, strict parsing, ties, rounding,
day edges, per-second snapshots, sessions and the watermark trace."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from streamlytics.functions.text import space_tokens, word_list
from streamlytics.operators import lateness
from streamlytics.operators.records import parse_feed, parse_signal, signal_rows
from streamlytics.operators.windows import sessions, sliding_ms, tumbling
from streamlytics.plans import keyed, sales, traffic

UTC = dt.timezone.utc


def _ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_space_tokens_follow_jvm_split(spark):
    rows = [(" a  b  ",), ("",), ("   ",), ("x\ty\r",), ("a b",)]
    got = [r.t for r in spark.createDataFrame(rows, "line string").select(space_tokens("line").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty\r"], ["a", "b"]]


def test_word_list_is_ascii_words_lower_cased(spark):
    rows = [("Café it's A_b",), ("",), ("--",), ("ÉCOLE école",)]
    got = [r.w for r in spark.createDataFrame(rows, "line string").select(word_list("line").alias("w")).collect()]
    assert got == [["caf", "it", "s", "a_b"], [], [], ["cole", "cole"]]


def test_signal_lines_parse_strictly(spark):
    lines = ["1001,3", "1001,x,1000", "1001,3,1000,extra", "1001,3,1000,,,", " 5,3,1000", "7,3,1000\r",
             ",3,1000", "7,3,1000.0", "7;3;1000", "", "7,99999999999,1", "7, 3,1000", "7,+3,-1000", ",,,"]
    df = spark.createDataFrame([(i, _ts(2024, 3, 4), line) for i, line in enumerate(lines)],
                               "seq bigint, received_at timestamp, line string")
    parsed = {r.seq: (r.light_id, r["count"], r.event_ms, r.reject_reason) for r in parse_signal(df).collect()}
    assert parsed[0][3] == "fields"
    assert parsed[1][3] == "count"
    assert parsed[2] == ("1001", 3, 1000, None)
    assert parsed[3] == ("1001", 3, 1000, None)
    assert parsed[4] == (" 5", 3, 1000, None)
    assert parsed[5][3] == "event_ms"
    assert parsed[6] == ("", 3, 1000, None)
    assert parsed[7][3] == "event_ms"
    assert parsed[8][3] == "fields"
    assert parsed[9][3] == "fields"
    assert parsed[10][3] == "count"
    assert parsed[11][3] == "count"
    assert parsed[12] == ("7", 3, -1000, None)
    assert parsed[13][3] == "fields"
    good = {r.seq for r in signal_rows(df).collect()}
    assert good == {s for s, v in parsed.items() if v[3] is None}


def test_feed_lines_parse_per_feed(spark):
    rows = [(1, "actions", "u1,login"), (2, "actions", "u2,"), (3, "scores", "u3,+7"), (4, "scores", "u4,7.5"),
            (5, "amounts", "u5, 2.50 "), (6, "amounts", "u6,1e3"), (7, "amounts", "u7,n/a"),
            (8, "actions", "u8,,x"), (9, "scores", "u9;5"), (10, "actions", "")]
    df = spark.createDataFrame([(s, f, _ts(2024, 3, 4), line) for s, f, line in rows],
                               "seq bigint, feed string, received_at timestamp, line string")
    got = {r.seq: (r.user_id, r.action, r.score, r.amount, r.reject_reason) for r in parse_feed(df).collect()}
    assert got[1] == ("u1", "login", None, None, None)
    assert got[2][4] == "fields"
    assert got[3][2] == 7 and got[3][4] is None
    assert got[4][4] == "number"
    assert got[5][3] == 2.5 and got[5][4] is None
    assert got[6][3] == 1000.0
    assert got[7][4] == "number"
    assert got[8] == ("u8", "", None, None, None)
    assert got[9][4] == "fields"
    assert got[10][4] == "fields"


def test_record_so_far_ties_go_to_the_earliest(spark):
    rows = [(1, 7, "a", 5), (2, 7, "b", 5), (3, 7, "c", 1), (4, 7, "d", 1), (5, 8, "x", None), (6, 8, "y", 3)]
    df = spark.createDataFrame(rows, "seq bigint, student_id bigint, course string, score int")
    best = {r.seq: (r.best_seq, r.best_course) for r in keyed.record_so_far(df, True, "best").collect()}
    worst = {r.seq: (r.worst_seq, r.worst_course) for r in keyed.record_so_far(df, False, "worst").collect()}
    assert best == {1: (1, "a"), 2: (1, "a"), 3: (1, "a"), 4: (1, "a"), 6: (6, "y")}
    assert worst == {1: (1, "a"), 2: (1, "a"), 3: (3, "c"), 4: (3, "c"), 6: (6, "y")}


def test_course_totals_relabel_later_rows(spark):
    rows = [(1, 7, "history", 41), (2, 9, "physics", 67), (3, 7, "physics", 12), (4, 9, "history", 30), (5, 7, "art", 5)]
    df = spark.createDataFrame(rows, "seq bigint, student_id bigint, course string, score int")
    got = sorted(tuple(r) for r in keyed.course_totals(df).collect())
    assert got == [(1, 7, "history", 41), (2, 9, "physics", 67), (3, 7, "Sum", 53), (4, 9, "Sum", 97), (5, 7, "Sum", 58)]


def test_pairs_of_values_average(spark):
    rows = [(1, 1, 3), (2, 1, 5), (3, 1, None), (4, 1, 7), (5, 1, 4), (6, 1, 2), (7, 2, 9)]
    df = spark.createDataFrame(rows, "seq bigint, k bigint, v bigint")
    got = sorted(tuple(r) for r in keyed.count_window_means(df).collect())
    assert got == [(1, 1, 4.0), (1, 2, 5.5)]


def test_mean_rounds_half_up(spark):
    rows = [("u", _ts(2024, 3, 4, 0, 0, 1), 0.12), ("u", _ts(2024, 3, 4, 0, 0, 2), 0.13)]
    df = spark.createDataFrame(rows, "user_id string, received_at timestamp, amount double")
    got = tumbling(df, ["user_id"], "received_at", "2 minutes",
                   {"r": F.round(F.avg("amount"), 2), "m": F.avg("amount")}).collect()
    assert [(r.r, round(r.m, 9)) for r in got] == [(0.13, 0.125)]


def test_local_days_start_at_16_utc(spark):
    rows = [(1, "a", 1.0, _ts(2024, 3, 4, 15, 59, 59)), (2, "a", 2.0, _ts(2024, 3, 4, 16, 0, 0))]
    df = spark.createDataFrame(rows, "order_id bigint, category string, price double, created_at timestamp")
    days = sorted((r.day_start, r.cents) for r in sales.day_totals(df).collect())
    assert [c for _, c in days] == [100, 200]
    assert days[1][0] == dt.datetime(2024, 3, 4, 16, 0)


def test_snapshots_keep_idle_categories_and_rank(spark):
    base = _ts(2024, 3, 4, 0, 0, 0)
    rows = [(1, "a", 0.10, base), (2, "b", 0.20, base), (3, "c", 0.20, base), (4, "d", 0.05, base),
            (5, "d", 0.30, base + dt.timedelta(seconds=1)), (5, "d", 0.30, base + dt.timedelta(seconds=1)),
            (6, None, 9.0, base), (7, "e", None, base)]
    df = spark.createDataFrame(rows, "order_id bigint, category string, price double, created_at timestamp")
    board = sales.dashboard(df).where(F.col("tick") <= dt.datetime(2024, 3, 4, 0, 0, 2)).collect()
    by_tick = {}
    for r in board:
        by_tick.setdefault(r.tick, []).append((r.rnk, r.category, r.cents, r.total_cents))
    t0, t1 = dt.datetime(2024, 3, 4, 0, 0, 0), dt.datetime(2024, 3, 4, 0, 0, 1)
    assert sorted(by_tick[t0]) == [(1, "b", 20, 55), (2, "c", 20, 55), (3, "a", 10, 55)]
    assert sorted(by_tick[t1]) == [(1, "d", 35, 85), (2, "b", 20, 85), (3, "c", 20, 85)]
    snaps = sales.category_snapshot_rows(df)
    # every tick to the end of the local day (16:00 UTC) reports all four categories
    assert snaps.where(F.col("tick") == dt.datetime(2024, 3, 4, 15, 59, 59)).count() == 4
    assert snaps.where(F.col("tick") >= dt.datetime(2024, 3, 4, 16, 0, 0)).count() == 0


def test_sessions_split_on_more_than_the_gap(spark):
    base = _ts(2024, 3, 4)
    rows = [(i, "u", base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 5, 11])]
    rows += [(10, "v", base)]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, received_at timestamp")
    got = sorted((r.user_id, r.session_start, r.session_end, r.lines)
                 for r in sessions(df, ["user_id"], "received_at", 5, "seq").collect())
    t = dt.datetime(2024, 3, 4)
    s = dt.timedelta(seconds=1)
    assert got == [("u", t, t + 10 * s, 2), ("u", t + 11 * s, t + 16 * s, 1), ("v", t, t + 5 * s, 1)]


# Made-up signals (id, count, event ms) for 5 s windows, 3 s delay and 3 s lateness: two windows
# get a correction, one row comes too late for it, and one window is never corrected.
TRACE = [("21", 4, 12500), ("22", 1, 14000), ("21", 6, 17500), ("22", 2, 13000), ("21", 1, 18200),
         ("21", 7, 11000), ("22", 9, 25500), ("22", 5, 14500), ("21", 3, 19000), ("22", 2, 26500)]


def _trace(spark):
    return spark.createDataFrame([(i + 1, _ts(2024, 3, 4), f"{a},{c},{t}") for i, (a, c, t) in enumerate(TRACE)],
                                 "seq bigint, received_at timestamp, line string")


def test_trace_watermarks_and_status(spark):
    st = {r.seq: (r.wm, r.status) for r in traffic.stamped(signal_rows(_trace(spark)), rows_per_block=3).collect()}
    assert [st[i][0] for i in range(1, 11)] == [
        None, 9499, 10999, 14499, 14499, 15199, 15199, 22499, 22499, 22499]
    statuses = [st[i][1] for i in range(1, 11)]
    assert statuses == ["on_time"] * 5 + ["allowed_late", "on_time", "too_late", "allowed_late", "on_time"]


def test_trace_firings_and_side_output(spark):
    rows = signal_rows(_trace(spark))
    got = sorted(tuple(r) for r in traffic.traffic_firings(rows, rows_per_block=4).collect())
    assert got == [("21", 10000, 15000, 0, 4), ("21", 10000, 15000, 1, 11), ("21", 15000, 20000, 0, 7),
                   ("21", 15000, 20000, 1, 10), ("22", 10000, 15000, 0, 3), ("22", 25000, 30000, 0, 11)]
    late = sorted(r.seq for r in traffic.late_rows(rows).collect())
    assert late == [8]
    no_lateness = traffic.stamped(rows, lateness_ms=0)
    closed = sorted(tuple(r) for r in lateness.closed_totals(no_lateness, ["light_id"], "count").collect())
    assert closed == [("21", 10000, 15000, 4), ("21", 15000, 20000, 7), ("22", 10000, 15000, 3),
                      ("22", 25000, 30000, 11)]
    final = {}
    for light, start, end, firing, total in got:
        if firing >= final.get((light, start), (-1, 0))[0]:
            final[(light, start)] = (firing, total)
    side = sum(r["count"] for r in traffic.late_rows(rows).collect())
    assert sum(t for _, t in final.values()) + side == sum(c for _, c, _ in TRACE)


def test_sliding_windows_are_not_shuffled_again(spark):
    # Made-up rows with null keys, times and values; sparse, so that windows begin and end between them.
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(-90, 300, 7)]), rng.choice([None, 1, 2, 5])) for _ in range(60)]
    kinds = {"total": ("sum", F.col("v")), "n": ("count", F.col("v")), "least": ("min", F.col("v")), "most": ("max", F.col("v"))}
    out = sliding_ms(spark.createDataFrame(rows, "k string, t bigint, v int"), ["k"], "t", 60, 10, kinds)
    held = {}
    for k, t, v in rows:
        for start in range(t // 10 * 10 - 50, t + 1, 10) if t is not None else []:
            held.setdefault((k, start, start + 60), []).append(v)
    want = {w: (sum(some) if (some := [v for v in vs if v is not None]) else None, len(some), min(some, default=None), max(some, default=None)) for w, vs in held.items()}
    got = out.collect()
    assert len(got) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in got} == want
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "Generate" in plan.split("Window")[0] and "HashAggregate" not in plan.split("Window")[0], plan


@pytest.mark.parametrize("rows_per_block", [40, 300, 100_000])
def test_stuck_sensors_across_blocks(spark, rows_per_block):
    # Made-up reports, some of them sent again, some of a light without a name. Stretches begin, end and go on at edges of blocks.
    rng = random.Random(8)
    reports = [(light, rng.randint(0, 60), rng.choice([0, 3, 3, 3, 3, t // 20])) for light in [*map(str, range(40)), None] for t in range(60)]
    reports += rng.sample(reports, 500)
    want = []
    for light in {light for light, *_ in reports}:
        own = sorted({(t, count) for name, t, count in reports if name == light})
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[1])]
        want += [(light, run[0][0], run[-1][0], run[0][1], len(run)) for run in runs if len(run) >= 5]
    found = traffic.stuck_stretches(spark.createDataFrame(reports, "light_id string, event_ms bigint, count int"), rows_per_block=rows_per_block)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert want and sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
