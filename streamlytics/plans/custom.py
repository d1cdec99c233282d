"""Jobs running callers' own functions through ``operators.custom``.

Each job pairs a small caller function with the operator that runs it at scale:

* value bands      a per-row map with per-task setup (the band edges are built once
                   per task), over keyed pairs;
* sentences        a table function: each text line to zero or more sentences;
* decayed values   an ordered, non-associative fold per key (``d = d / 2 + v``);
* amount summary   a mergeable aggregate (count, sum, max) per user and window;
* window report    a window function seeing every row of a light's 5-second window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.operators import table_functions
from streamlytics.operators.custom import Aggregate, aggregate_udaf, map_udf, ordered_fold, window_udf
from streamlytics.operators.records import feed_rows, signal_rows
from streamlytics.tables import load

# Upper edges of the value bands: band b holds values v with EDGES[b-1] <= v < EDGES[b]
# (band 0 below the first edge, the last band at or above the last edge).
VALUE_BAND_EDGES = [0, 10, 100, 1000, 1_000_000]


def _band_edges():
    return np.asarray(VALUE_BAND_EDGES, dtype="float64")


def value_band(edges: np.ndarray, v: pd.Series) -> pd.Series:
    bands = pd.Series(np.searchsorted(edges, v.to_numpy(dtype="float64", na_value=np.nan), side="right"),
                      index=v.index, dtype="Int32")
    return bands.mask(v.isna())


def value_bands(pairs: DataFrame) -> DataFrame:
    return map_udf(pairs.select("seq", "k", "v"), value_band, ["v"], "band", "int", setup=_band_edges)


def line_sentences(lines: DataFrame) -> DataFrame:
    table_functions.register(lines.sparkSession)
    return lines.sparkSession.sql("SELECT line_id, s.* FROM {lines}, LATERAL sentences(line) s", lines=lines)


def decay_step(state, row):
    """Halve the running value, then add the new one; a null value changes nothing."""
    if row.v is not None and not pd.isna(row.v):
        state = float(row.v) if state is None else state / 2 + float(row.v)
    v = None if row.v is None or pd.isna(row.v) else int(row.v)
    return state, (row.seq, row.k, v, state)


def decayed_values(pairs: DataFrame) -> DataFrame:
    return ordered_fold(pairs.select("k", "seq", "v"), ["k"], ["seq"], lambda key: None, decay_step,
                        "seq bigint, k bigint, v bigint, decayed double")


AMOUNT_SUMMARY = Aggregate(
    create=lambda: (0, 0.0, None),
    add=lambda acc, rows: (acc[0] + len(rows), acc[1] + float(rows["amount"].sum()),
                           max([x for x in (acc[2], float(rows["amount"].max())) if x is not None])),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1],
                        max([x for x in (a[2], b[2]) if x is not None and not pd.isna(x)], default=None)),
    result=lambda acc: (acc[0], acc[1] / acc[0] if acc[0] else None, acc[2]),
    acc_schema="n bigint, total double, top double",
    result_schema="lines bigint, avg_amount double, max_amount double",
)


def amount_summary(amounts: DataFrame, size: str = "2 minutes") -> DataFrame:
    w = F.window("received_at", size)
    framed = amounts.select("user_id", w.start.alias("window_start"), w.end.alias("window_end"), "amount")
    return aggregate_udaf(framed, ["user_id", "window_start", "window_end"], AMOUNT_SUMMARY)


def light_window_report(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per light and window: lines, vehicles, busiest report and the median
    delay between event time and arrival. Called on many whole windows at a time."""
    g = rows.groupby(["light_id", "window_start", "window_end"], sort=False)
    return g.agg(lines=("count", "size"), total=("count", "sum"), max_count=("count", "max"),
                 median_delay_ms=("delay_ms", "median")).reset_index()


def light_reports(rows: DataFrame) -> DataFrame:
    """Reports of all lights, an hour of windows at a time, in enough buckets of lights to keep
    the average group below 50,000 rows."""
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.date_trunc("hour", "received_at")).alias("hours")).first()
    framed = rows.select("light_id", "received_at", "count",
                         (F.unix_millis("received_at") - F.col("event_ms")).alias("delay_ms"))
    return window_udf(framed, ["light_id"], "received_at", "5 seconds", light_window_report,
                      "light_id string, window_start timestamp, window_end timestamp, lines bigint, "
                      "total bigint, max_count int, median_delay_ms double",
                      columns=["count", "delay_ms"], together="1 hour", buckets=1 + size["n"] // (50_000 * max(1, size["hours"])))


# Jobs over a folder of tables -------------------------------------------------------

def map_udf_apply(spark, base_dir):
    """Value band of every keyed pair, by a function with per-task setup."""
    return value_bands(load(spark, base_dir, "key_values"))


def flat_map_udtf_apply(spark, base_dir):
    """Every text line split into its sentences (zero or more per line)."""
    return line_sentences(load(spark, base_dir, "text_lines"))


def running_custom_fold(spark, base_dir):
    """Per key, in arrival order, the decayed running value after every row."""
    return decayed_values(load(spark, base_dir, "key_values"))


def aggregate_udaf_apply(spark, base_dir):
    """Lines, mean and largest amount per user and 2-minute window, by a mergeable aggregate."""
    return amount_summary(feed_rows(load(spark, base_dir, "feed_lines"), "amounts"))


def window_udf_report(spark, base_dir):
    """Per light and 5-second arrival window, a report computed from all its rows."""
    return light_reports(signal_rows(load(spark, base_dir, "signal_lines")))
