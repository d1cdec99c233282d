"""The live dashboard reports every second of the clock and ends up equal to the batch dashboard."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pytest

from streamlytics.plans import sales
from streamlytics.streaming import dashboards, jobs
from tests.test_streaming import T0, land, rows_of

TIME = pa.timestamp("us", tz="UTC")


def clock_table(*ticks):
    return pa.table({"tick": pa.array(ticks, TIME)})


@pytest.mark.parametrize("seed", [1, 2])
def test_dashboard_follows_the_clock(spark, tmp_path, seed):
    # Made-up orders in the last minutes of a local day and the first of the next, some late, some
    # delivered twice, some without a price.
    rng, end = random.Random(seed), T0 + dt.timedelta(hours=16)
    rows = [(i, rng.choice(["toys", "books", "baby", "garden", None]), rng.choice([0.0, 1.1, 2.25, 9.99, None]),
             end + dt.timedelta(seconds=rng.uniform(-200, 100) + (90 if i % 3 else 0))) for i in range(40)]
    rows += rng.sample(rows, 5)
    orders = pa.table({"order_id": pa.array([r[0] for r in rows], pa.int64()), "category": pa.array([r[1] for r in rows]),
                       "price": pa.array([r[2] for r in rows], pa.float64()), "created_at": pa.array([r[3] for r in rows], TIME)})

    def run():
        streams = [jobs.table_stream(spark, str(tmp_path / name), 1) for name in ("orders", "clock")]
        dashboards.start_sales_dashboard(*streams, str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ck")).awaitTermination()
        return rows_of(dashboards.read_sales_dashboard(spark, str(tmp_path / "out")))

    want = lambda part, upto: [r for r in rows_of(sales.dashboard(spark.createDataFrame(part.to_pandas()))) if r[0].replace(tzinfo=dt.timezone.utc) < upto]
    land(str(tmp_path / "orders"), orders.slice(0, 25), [10, 15])
    land(str(tmp_path / "clock"), clock_table(end - dt.timedelta(seconds=30)), [1])
    assert run() == want(orders.slice(0, 25), end - dt.timedelta(seconds=30))
    # Time passes without an order.
    land(str(tmp_path / "clock"), clock_table(end + dt.timedelta(seconds=50)), [1], first=1)
    assert run() == want(orders.slice(0, 25), end + dt.timedelta(seconds=50))
    land(str(tmp_path / "orders"), orders.slice(25), [20], first=2)
    land(str(tmp_path / "clock"), clock_table(end + dt.timedelta(seconds=300)), [1], first=2)
    assert run() == want(orders, end + dt.timedelta(seconds=300))
