"""Shop order jobs (``order_id, category, price, created_at``): day totals, running
totals, per-second dashboard snapshots and the top 3 categories.

Orders delivered twice are identical rows, so each ``order_id`` counts once; rows
with no category or no price are left out. Money is summed as exact integer cents.
Local days start at midnight UTC+8, i.e. 16:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.functions.timecols import MS_PER_DAY, MS_PER_HOUR, MS_PER_SECOND, cents, epoch_ms, floor_to
from streamlytics.operators.ranking import top_k
from streamlytics.operators.running import DEFAULT_ROWS_PER_BLOCK, running
from streamlytics.tables import load

# Local days begin at 16:00 UTC (midnight at UTC+8).
DAY_OFFSET_MS = 16 * MS_PER_HOUR


def with_cents_and_day(orders: DataFrame) -> DataFrame:
    """Add exact ``cents`` and the local ``day_start_ms`` of ``created_at``."""
    return orders.withColumns({"cents": cents("price"),
                               "day_start_ms": floor_to(epoch_ms("created_at"), MS_PER_DAY, DAY_OFFSET_MS)})


def clean_orders(orders: DataFrame) -> DataFrame:
    """Each order once, with category and price present, plus ``cents`` and the local
    ``day_start_ms``."""
    kept = orders.where(F.col("category").isNotNull() & F.col("price").isNotNull())
    return with_cents_and_day(kept.dropDuplicates(["order_id"]))


def day_category_totals(orders: DataFrame) -> DataFrame:
    """Cents and distinct orders per local day and category."""
    return (clean_orders(orders).groupBy("day_start_ms", "category")
            .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("orders")))


def day_top3(orders: DataFrame, k: int = 3) -> DataFrame:
    """Per local day, the k categories with the most sales and the day's total."""
    totals = day_category_totals(orders).withColumn(
        "total_cents", F.sum("cents").over(Window.partitionBy("day_start_ms")))
    return top_k(totals, ["day_start_ms"], [F.desc("cents"), F.asc("category")], k) \
        .select("day_start_ms", "category", "cents", "total_cents", "rnk")


def rank_totals(totals: DataFrame, k: int = 3) -> DataFrame:
    """Top k of a (day_start_ms, category, cents) table with the day's total."""
    with_total = totals.withColumn("total_cents", F.sum("cents").over(Window.partitionBy("day_start_ms")))
    return top_k(with_total, ["day_start_ms"], [F.desc("cents"), F.asc("category")], k) \
        .select("day_start_ms", "category", "cents", "total_cents", "rnk")


def day_totals(orders: DataFrame) -> DataFrame:
    """Per local day: cents, distinct orders and distinct categories."""
    per_cat = day_category_totals(orders)
    return (per_cat.groupBy("day_start_ms")
            .agg(F.sum("cents").alias("cents"), F.sum("orders").alias("orders"),
                 F.count(F.lit(1)).alias("categories"))
            .select(F.timestamp_millis("day_start_ms").alias("day_start"),
                    "cents", "orders", "categories"))


def running_totals(orders: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per category, in order_id order: cents and orders so far."""
    clean = clean_orders(orders).select("order_id", "category", "cents")
    return running(clean, ["category"], ["order_id"],
                   {"running_cents": ("sum", F.col("cents")), "orders": ("count", F.lit(1))},
                   rows_per_block=rows_per_block).select("order_id", "category", "running_cents", "orders")


def largest_so_far(orders: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per category, in order_id order: the order with the highest price so far
    (smallest order_id among equal prices)."""
    clean = clean_orders(orders).select("order_id", "category", "price")
    best = F.struct(F.col("price").alias("p"), (-F.col("order_id")).alias("o"))
    out = running(clean, ["category"], ["order_id"], {"best": ("max", best)},
                  rows_per_block=rows_per_block)
    return out.select("order_id", "category", (-F.col("best.o")).alias("best_order_id"),
                      F.col("best.p").alias("best_price"))


def second_sums(clean: DataFrame) -> DataFrame:
    """Clean orders summed per day, category and second."""
    return (clean.withColumn("sec_ms", floor_to(epoch_ms("created_at"), MS_PER_SECOND))
            .groupBy("day_start_ms", "category", "sec_ms").agg(F.sum("cents").alias("c")))


def second_snapshots(sums: DataFrame, first_ms: Column | None = None, last_ms: int | None = None) -> DataFrame:
    """Day-to-date cents per category for every second, from sums per second; only the seconds
    from ``first_ms`` to ``last_ms`` if given.

    Each sum covers the ticks up to the category's next selling second, so the output is
    generated by an ``explode`` bounded by the day length and the number of categories, with no
    join."""
    w = Window.partitionBy("day_start_ms", "category").orderBy("sec_ms")
    until = F.coalesce(F.lead("sec_ms").over(w), F.col("day_start_ms") + F.lit(MS_PER_DAY)) - F.lit(MS_PER_SECOND)
    cum = sums.withColumns({"cents": F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "until": until})
    if last_ms is not None:
        cum = cum.withColumns({"sec_ms": F.greatest("sec_ms", first_ms), "until": F.least("until", F.lit(last_ms))}).where("sec_ms <= until")
    return cum.select("day_start_ms", "category", "cents",
                      F.explode(F.sequence("sec_ms", "until", F.lit(MS_PER_SECOND))).alias("tick_ms"))


def snapshots(orders: DataFrame) -> DataFrame:
    """Every second of each local day, from the second of its first order to the day's
    end: each category's day-to-date cents, for every category that has sold by then
    (idle ones keep reporting)."""
    return second_snapshots(second_sums(clean_orders(orders)))


def category_snapshot_rows(orders: DataFrame) -> DataFrame:
    return snapshots(orders).select(F.timestamp_millis("tick_ms").alias("tick"), "category", "cents")


def dashboard(orders: DataFrame, k: int = 3) -> DataFrame:
    """Per tick: the day-to-date total over all categories and the top k categories."""
    return ranked_ticks(snapshots(orders), k)


def ranked_ticks(snap: DataFrame, k: int = 3) -> DataFrame:
    """The top k categories of each tick of ``second_snapshots``, with the total of all."""
    per_tick = Window.partitionBy("tick_ms")
    ranked = snap.withColumn("total_cents", F.sum("cents").over(per_tick))
    return top_k(ranked, ["tick_ms"], [F.desc("cents"), F.asc("category")], k) \
        .select(F.timestamp_millis("tick_ms").alias("tick"), "rnk", "category", "cents", "total_cents")


def hourly_category_sales(orders: DataFrame) -> DataFrame:
    """Per local day, hour and category: the hour's cents and orders, and the
    category's day-to-date cents at the end of the hour."""
    clean = clean_orders(orders).withColumn("hour_start_ms", floor_to(epoch_ms("created_at"), MS_PER_HOUR))
    hourly = clean.groupBy("day_start_ms", "category", "hour_start_ms").agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("day_start_ms", "category").orderBy("hour_start_ms") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select(F.timestamp_millis("hour_start_ms").alias("hour_start"), "category", "cents",
                         "orders", F.sum("cents").over(w).alias("day_cents"))


# Jobs over a folder of tables -------------------------------------------------------

def _orders(spark, base_dir):
    return load(spark, base_dir, "shop_orders")


def sales_day_top3(spark, base_dir):
    """End-of-day summary: top 3 categories per local day with the day's total."""
    return day_top3(_orders(spark, base_dir))


def local_day_order_totals(spark, base_dir):
    """Sales, orders and categories per local day (UTC+8)."""
    return day_totals(_orders(spark, base_dir))


def running_order_totals(spark, base_dir):
    """Per category, sales so far after every order."""
    return running_totals(_orders(spark, base_dir))


def largest_order_so_far(spark, base_dir):
    """Per category, the largest order so far after every order."""
    return largest_so_far(_orders(spark, base_dir))


def category_snapshots(spark, base_dir):
    """Each second, every category's day-to-date sales."""
    return category_snapshot_rows(_orders(spark, base_dir))


def category_hourly_sales(spark, base_dir):
    """Sales per local hour and category with the category's day-to-date total."""
    return hourly_category_sales(_orders(spark, base_dir))


def sales_dashboard(spark, base_dir):
    """Each second: day-to-date total and the top 3 categories of the local day."""
    return dashboard(_orders(spark, base_dir))


# DuckDB SQL of the expected results over the same tables, used by the tests

# Each order once, with integer cents and the local (UTC+8) day start in epoch ms.
CLEAN_ORDERS_SQL = """
SELECT DISTINCT order_id, category, price, created_at, round(price * 100)::BIGINT AS cents,
       epoch_us(created_at) // 1000 AS ms,
       (epoch_us(created_at) // 1000) - (((epoch_us(created_at) // 1000) - 57600000) % 86400000 + 86400000) % 86400000 AS day_start_ms
FROM shop_orders WHERE category IS NOT NULL AND price IS NOT NULL
"""

DAY_TOP3_SQL = f"""
SELECT day_start_ms, category, cents, total_cents, rnk::INTEGER AS rnk FROM (
  SELECT day_start_ms, category, sum(cents)::BIGINT AS cents,
         sum(sum(cents)) OVER (PARTITION BY day_start_ms)::BIGINT AS total_cents,
         row_number() OVER (PARTITION BY day_start_ms ORDER BY sum(cents) DESC, category) AS rnk
  FROM ({CLEAN_ORDERS_SQL}) GROUP BY day_start_ms, category) WHERE rnk <= 3
"""

DAY_TOTALS_SQL = f"""
SELECT make_timestamp(day_start_ms * 1000) AS day_start, sum(cents)::BIGINT AS cents,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT category)::BIGINT AS categories
FROM ({CLEAN_ORDERS_SQL}) GROUP BY day_start_ms
"""

RUNNING_CATEGORY_TOTALS_SQL = f"""
SELECT order_id, category,
       sum(cents) OVER w::BIGINT AS running_cents, count(*) OVER w::BIGINT AS orders
FROM ({CLEAN_ORDERS_SQL})
WINDOW w AS (PARTITION BY category ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LARGEST_SO_FAR_SQL = f"""
SELECT order_id, category, -(b[2]) AS best_order_id, b[1] AS best_price FROM (
  SELECT order_id, category,
         max([price, -order_id::DOUBLE]) OVER (PARTITION BY category ORDER BY order_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM ({CLEAN_ORDERS_SQL}))
"""

# Per-second snapshots: every tick of the day from its first order's second; each
# category from its first sale onwards, with its cents so far.
SNAPSHOTS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
days AS (SELECT day_start_ms, min(ms - (ms % 1000)) AS first_ms FROM o GROUP BY day_start_ms),
ticks AS (SELECT day_start_ms, unnest(range(first_ms, day_start_ms + 86400000, 1000)) AS tick_ms FROM days),
cats AS (SELECT DISTINCT day_start_ms, category FROM o),
per_sec AS (SELECT day_start_ms, category, ms - (ms % 1000) AS sec_ms, sum(cents) AS c FROM o GROUP BY ALL),
cum AS (SELECT day_start_ms, category, sec_ms,
               sum(c) OVER (PARTITION BY day_start_ms, category ORDER BY sec_ms) AS cents FROM per_sec)
SELECT t.tick_ms, c.category, cum.cents::BIGINT AS cents
FROM ticks t JOIN cats c USING (day_start_ms)
ASOF JOIN cum ON cum.day_start_ms = t.day_start_ms AND cum.category = c.category AND cum.sec_ms <= t.tick_ms
"""

CATEGORY_SNAPSHOTS_SQL = f"SELECT make_timestamp(tick_ms * 1000) AS tick, category, cents FROM ({SNAPSHOTS_SQL})"

DASHBOARD_SQL = f"""
SELECT make_timestamp(tick_ms * 1000) AS tick, rnk::INTEGER AS rnk, category, cents, total_cents FROM (
  SELECT tick_ms, category, cents, sum(cents) OVER (PARTITION BY tick_ms)::BIGINT AS total_cents,
         row_number() OVER (PARTITION BY tick_ms ORDER BY cents DESC, category) AS rnk
  FROM ({SNAPSHOTS_SQL})) WHERE rnk <= 3
"""

DAY_CATEGORY_TOTALS_SQL = f"""
SELECT day_start_ms, category, sum(cents)::BIGINT AS cents, count(*)::BIGINT AS orders
FROM ({CLEAN_ORDERS_SQL}) GROUP BY day_start_ms, category
"""

HOURLY_CATEGORY_SALES_SQL = f"""
SELECT make_timestamp(hour_ms * 1000) AS hour_start, category, cents, orders,
       sum(cents) OVER (PARTITION BY day_start_ms, category ORDER BY hour_ms
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS day_cents
FROM (SELECT day_start_ms, category, ms - (ms % 3600000) AS hour_ms, sum(cents)::BIGINT AS cents,
             count(*)::BIGINT AS orders
      FROM ({CLEAN_ORDERS_SQL}) GROUP BY ALL)
"""
