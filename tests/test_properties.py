"""Properties against short sequential models, on small generated inputs: split
semantics, block-split running aggregates and watermark lateness (ties, single-row
keys, window edges, negative times)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlytics.functions.parse import split_fields
from streamlytics.functions.text import space_tokens
from streamlytics.operators import lateness
from streamlytics.operators.running import running

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def jvm_split(text: str, sep: str) -> list[str]:
    """String.split with a one-character separator: trailing empty parts dropped, and
    an empty input gives one empty part."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet=" a\tb,\r", max_size=8), min_size=1, max_size=12))
def test_splits_follow_the_jvm(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: (r.t, r.f) for r in df.select("i", space_tokens("s").alias("t"),
                                                split_fields("s").alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == (jvm_split(s, " "), jvm_split(s, ",")), s


rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40)


@SETTINGS
@given(rows_strategy, st.integers(1, 12), st.booleans())
def test_running_matches_a_sequential_walk(spark, rows, rows_per_block, exclusive):
    data = [(i * 7 - 50, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k bigint, v bigint")
    out = running(df, ["k"], ["seq"], {"s": ("sum", F.col("v")), "c": ("count", F.lit(1)),
                                       "hi": ("max", F.struct(F.col("v"), -F.col("seq")))},
                  exclusive=exclusive, rows_per_block=rows_per_block)
    got = {r.seq: (r.s, r.c, None if r.hi is None or r.hi[0] is None and r.hi[1] is None else tuple(r.hi))
           for r in out.collect()}
    state = {}
    for seq, k, v in data:
        s, c, hi = state.get(k, (None, 0, None))
        before = (s, c, hi)
        if v is not None:
            s = v if s is None else s + v
        c += 1
        cand = (v, -seq)
        order = (lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
        hi = cand if hi is None or order(cand) > order(hi) else hi
        state[k] = (s, c, hi)
        want = before if exclusive else state[k]
        assert got[seq][:2] == want[:2], (seq, got[seq], want)
        if want[2] is not None:
            assert got[seq][2] == want[2]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 4), st.integers(-12_000, 12_000)),
                min_size=1, max_size=30),
       st.sampled_from([1000, 5000]), st.integers(0, 4000), st.integers(0, 4000), st.integers(1, 9))
def test_lateness_matches_a_sequential_walk(spark, rows, size, delay, allowed, rows_per_block):
    data = [(i + 1, light, count, t) for i, (light, count, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, light_id string, count int, event_ms bigint")
    stamped = lateness.stamp(df, time_ms="event_ms", order="seq", size_ms=size, delay_ms=delay,
                             lateness_ms=allowed, rows_per_block=rows_per_block)
    got_status = {r.seq: (r.wm, r.status) for r in stamped.collect()}
    got_firings = sorted(tuple(r) for r in lateness.firings(stamped, ["light_id"], "count", "seq").collect())

    top, on_totals, late_runs, firings = None, {}, {}, []
    for seq, light, count, t in data:
        wm = None if top is None else top - delay - 1
        start = t - (t % size)
        end = start + size
        if wm is None or wm < end - 1:
            status = "on_time"
            on_totals[(light, start)] = on_totals.get((light, start), 0) + count
        elif wm < end - 1 + allowed:
            status = "allowed_late"
            late_runs.setdefault((light, start), []).append(count)
        else:
            status = "too_late"
        assert got_status[seq] == (wm, status), (seq, got_status[seq], wm, status)
        top = t if top is None else max(top, t)
    for (light, start), total in on_totals.items():
        firings.append((light, start, start + size, 0, total))
    for (light, start), counts in late_runs.items():
        base = on_totals.get((light, start), 0)
        for k in range(len(counts)):
            firings.append((light, start, start + size, k + 1, base + sum(counts[:k + 1])))
    assert got_firings == sorted(firings)
