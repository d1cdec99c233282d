"""The block-split running operator equals a plain sequential model, also when keys
span many blocks, and jobs built on it keep their answers with small blocks."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlytics.operators.running import plan_blocks, running, row_index
from streamlytics.plans import feeds, keyed, sales, traffic, words
from streamlytics.tables import load
from tests.conftest import assert_same_rows


def _sequential(rows):
    """Sequential model: walk rows in seq order keeping per-key state."""
    state, out = {}, {}
    for seq, k, v in rows:
        s, c, mx, mn = state.get(k, (None, 0, None, None))
        if v is not None:
            s = v if s is None else s + v
            mn = v if mn is None else min(mn, v)
            mx = v if mx is None else max(mx, v)
        c += 1
        state[k] = (s, c, mx, mn)
        out[seq] = state[k]
    return out


@pytest.mark.parametrize("rows_per_block", [1 << 20, 50, 7])
def test_running_matches_sequential_model(spark, rows_per_block):
    rnd = random.Random(7)
    # one hot key (k=1) holds about half the rows; values include nulls and negatives
    rows = [(i * 3 + rnd.randint(0, 2), rnd.choice([1, 1, 1, 2, 3, None]),
             rnd.choice([None, 5, -3, 7, 7, 0])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    out = running(df, ["k"], ["seq"], {
        "s": ("sum", F.col("v")), "c": ("count", F.lit(1)),
        "mx": ("max", F.col("v")), "mn": ("min", F.col("v"))}, rows_per_block=rows_per_block)
    got = {r.seq: (r.s, r.c, r.mx, r.mn) for r in out.collect()}
    assert got == _sequential(sorted(rows))


@pytest.mark.parametrize("rows_per_block", [1 << 20, 13])
def test_exclusive_global_prefix(spark, rows_per_block):
    rows = [(i, (i * 7919) % 101 - 50) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, t long")
    out = running(df, [], ["seq"], {"m": ("max", F.col("t"))}, exclusive=True,
                  rows_per_block=rows_per_block)
    got = {r.seq: r.m for r in out.collect()}
    best = None
    for seq, t in rows:
        assert got[seq] == best
        best = t if best is None else max(best, t)


# Order values made up for the test: evenly spread, one far below, one far above, and dense at one end.
@pytest.mark.parametrize("values", [
    [i * 100 for i in range(5000)], [0, *range(10**9, 10**9 + 4999)], [*range(4999), 10**12], [i**3 for i in range(5000)]])
def test_blocks_hold_near_equal_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    b = plan_blocks(df, "seq", rows_per_block=100)
    rows = [(r.seq, r.block) for r in df.select("seq", b.number(F.col("seq")).alias("block")).collect()]
    assert [block for _, block in sorted(rows)] == sorted(block for _, block in rows)
    assert min(block for _, block in rows) == 0 and max(block for _, block in rows) == b.total - 1
    assert b.origin == min(values) and b.total <= 120
    assert max(Counter(block for _, block in rows).values()) <= 200


def test_row_index_is_dense(spark):
    df = spark.createDataFrame([(i * 5 + 1,) for i in range(257)], "seq long")
    got = sorted(r.row_index for r in row_index(df, ["seq"], rows_per_block=10).collect())
    assert got == list(range(257))


SMALL = 500


@pytest.mark.parametrize("build,sql", [
    (lambda s, d: traffic.traffic_firings(traffic.parsed(s, d), rows_per_block=SMALL), traffic.FIRINGS_SQL),
    (lambda s, d: keyed.course_totals(load(s, d, "exam_scores"), rows_per_block=SMALL), keyed.COURSE_TOTALS_SQL),
    (lambda s, d: keyed.record_so_far(load(s, d, "exam_scores"), True, "best", rows_per_block=SMALL),
     keyed.BEST_SO_FAR_SQL),
    (lambda s, d: keyed.count_window_means(load(s, d, "key_values"), 2, rows_per_block=SMALL),
     keyed.PAIR_MEANS_SQL),
    (lambda s, d: words.running_token_counts(load(s, d, "text_lines"), rows_per_block=SMALL),
     words.RUNNING_TOKEN_COUNTS_SQL),
    (lambda s, d: sales.largest_so_far(load(s, d, "shop_orders"), rows_per_block=SMALL),
     sales.LARGEST_SO_FAR_SQL),
    (lambda s, d: traffic.outages(traffic.parsed(s, d), traffic.OUTAGE_GAP_MS, rows_per_block=SMALL),
     traffic.OUTAGES_SQL),
    (lambda s, d: traffic.stuck_stretches(traffic.parsed(s, d), rows_per_block=SMALL), traffic.STUCK_SQL),
])
def test_jobs_with_small_blocks(spark, sf001, duck_sf001, build, sql):
    assert_same_rows(build(spark, sf001), duck_sf001, sql)


def test_sessions_with_small_blocks(spark, sf001, duck_sf001):
    from streamlytics.operators.records import feed_rows
    from streamlytics.operators.windows import sessions
    actions = feed_rows(load(spark, sf001, "feed_lines"), "actions")
    out = sessions(actions, ["user_id"], "received_at", 300, "seq", rows_per_block=SMALL)
    assert_same_rows(out, duck_sf001, feeds.ACTION_SESSIONS_SQL)
