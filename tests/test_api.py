"""Public helpers: the command-line job registry, offset windows, session windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streamlytics.__main__ import jobs, main
from streamlytics.operators.windows import session_window_agg, sessions, window_agg
from streamlytics.plans import sales

UTC = dt.timezone.utc


def test_command_line_lists_and_runs_jobs(spark, sf001, tmp_path, capsys):
    registry = jobs()
    assert {"word_count", "traffic_counts", "sales_day_top3", "user_sessions"} <= set(registry)
    main(["--list"])
    assert "traffic_counts" in capsys.readouterr().out
    out = str(tmp_path / "top3")
    main(["sales_day_top3", "--tables", sf001, "--out", out])
    assert spark.read.parquet(out).count() == sales.sales_day_top3(spark, sf001).count()


def test_offset_day_windows_match_local_days(spark, sf001):
    orders = sales.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    by_window = window_agg(orders, [], "created_at", "1 day", {"cents": F.sum("cents")}, offset="-8 hours")
    got = sorted((r.window_start, r.cents) for r in by_window.collect())
    want = sorted((r.day_start, r.cents) for r in sales.local_day_order_totals(spark, sf001).collect())
    assert got == want


def test_native_session_windows_agree_with_block_sessions(spark):
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    offsets = {"u": [0, 100, 400, 700, 1100, 1101], "v": [50], "w": [0, 300, 601]}
    rows = [(i, user, base + dt.timedelta(seconds=s))
            for i, (user, s) in enumerate((u, s) for u, ss in offsets.items() for s in ss)]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, received_at timestamp")
    native = session_window_agg(df, ["user_id"], "received_at", "5 minutes", {"lines": F.count(F.lit(1))})
    split = sessions(df, ["user_id"], "received_at", 300, "seq", rows_per_block=2)
    assert sorted(tuple(r) for r in native.collect()) == sorted(tuple(r) for r in split.collect())
