"""Tables that jobs write to a path hold the rows the jobs return, also when written twice."""

from __future__ import annotations

from collections import Counter

from streamlytics.operators.custom import filter_udf
from streamlytics.plans import feeds, traffic
from streamlytics.tables import load


def same(spark, path, df):
    written = spark.read.parquet(str(path)).select(*df.columns)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, df.collect()))


def test_labelled_output_is_one_folder_per_label(spark, odd, tmp_path):
    rows = traffic.parsed(spark, odd)
    for _ in range(2):
        traffic.write_labelled(rows, str(tmp_path / "out"))
    same(spark, tmp_path / "out", traffic.labelled_output(rows))
    labels = {r[0] for r in traffic.labelled_output(rows).select("label").distinct().collect()}
    assert {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()} == {f"label={label}" for label in labels}


def test_typed_signals_and_their_quarantine(spark, odd, tmp_path):
    traffic.write_parsed_signals(spark, odd, str(tmp_path / "typed"), str(tmp_path / "rejects"))
    same(spark, tmp_path / "typed", traffic.signal_line_parse(spark, odd))
    same(spark, tmp_path / "rejects", traffic.signal_line_quarantine(spark, odd))


def test_rejected_feed_lines(spark, odd, tmp_path):
    feeds.write_feed_rejects(spark, odd, str(tmp_path / "rejects"))
    same(spark, tmp_path / "rejects", feeds.feed_line_rejects(spark, odd))


def test_filter_by_a_callers_predicate(spark, odd):
    pairs = load(spark, odd, "key_values").where("v IS NOT NULL")
    kept = filter_udf(pairs, lambda least, v, k: (v >= least) & (k != 1), ["v", "k"], setup=lambda: 500)
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, pairs.where("v >= 500 AND k <> 1").collect()))
