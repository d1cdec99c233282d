"""Shards, merged files and frequent phrases keep what they promise, for any split of the rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlytics.operators.layout import balanced_shards
from streamlytics.operators.packing import pack_neighbours
from streamlytics.operators.records import signal_rows
from streamlytics.operators.sketches import frequent_items, trimmed
from streamlytics.plans import traffic, words
from streamlytics.tables import load
from tests.conftest import rows_of_spark


def check_shards(rows, shards):
    """``rows``: (key, shard) of each row."""
    mean, loads, keys = len(rows) / shards, Counter(s for _, s in rows), {}
    assert max(loads.values()) <= -(-11 * len(rows) // (10 * shards)) and set(loads) <= set(range(shards))
    for key, shard in rows:
        keys.setdefault(key, []).append(shard)
    for own in keys.values():
        assert len(set(own)) <= (1 if len(own) <= mean / 10 else int(len(own) / mean + 2))


def test_balanced_shards(spark, sf001):
    rng = random.Random(2)
    keys = ["hot"] * 900 + ["warm"] * 150 + [f"k{rng.randint(0, 200)}" for _ in range(2000)] + [None] * 5
    df = spark.createDataFrame(list(enumerate(keys)), "seq long, light string").where("light IS NOT NULL")
    first = {r["seq"]: (r["light"], r["shard"]) for r in balanced_shards(df, "light", "seq", 8, rows_per_block=100).collect()}
    assert len(first) == 3050
    check_shards(list(first.values()), 8)
    again = balanced_shards(df.orderBy(F.rand(1)).repartition(7), "light", "seq", 8)
    assert {r["seq"]: (r["light"], r["shard"]) for r in again.collect()} == first
    jobs = traffic.balanced_light_shards(spark, sf001).withColumn("at", F.spark_partition_id()).collect()
    check_shards([(r["light_id"], r["shard"]) for r in jobs], 16)
    assert all(r["at"] == r["shard"] for r in jobs)
    assert len(jobs) == signal_rows(load(spark, sf001, "signal_lines")).count()


def packed(sizes, limit):
    out, number, room = {}, 0, -1
    for name, size in sorted(sizes.items(), key=lambda x: x[0].encode()):
        if size > room:
            number, room = number + 1, limit
        room -= size
        out[name] = number
    return out


@pytest.mark.parametrize("per_block", [7, 1000])
def test_neighbouring_files_are_packed(spark, per_block):
    rng = random.Random(per_block)
    sizes = {f"{rng.choice('aBé')}{i}": rng.choice([1, 5, 30, 99, 100, 101, 250]) for i in range(60)} | {f"z{i}": 1 for i in range(40)}
    df = spark.createDataFrame(list(sizes.items()), "name string, size long")
    assert {r["name"]: r["pack"] for r in pack_neighbours(df, "name", "size", 100, files_per_block=per_block).collect()} == packed(sizes, 100)


def test_merged_files_hold_all_lines(spark, sf001, duck_sf001, tmp_path):
    manifest = {r["source"]: r for r in words.landed_file_compaction(spark, sf001, str(tmp_path / "m")).collect()}
    sizes = {source: (lines, size) for source, lines, size in duck_sf001.execute(words.FILE_SIZES_SQL).fetchall()}
    assert {s: (r["lines"], r["bytes"]) for s, r in manifest.items()} == sizes
    assert {s: r["merged_file"] for s, r in manifest.items()} == packed({s: b for s, (_, b) in sizes.items()}, 1 << 20)
    want = {}
    for source, line in duck_sf001.execute("SELECT source, line FROM text_lines ORDER BY source, line_id").fetchall():
        want.setdefault(manifest[source]["merged_file"], []).append(line)
    for number, lines in want.items():
        (file,) = (tmp_path / "m" / f"merged_file={number}" / "part=0").glob("part-*")
        assert file.read_bytes().decode() == "".join(line + "\n" for line in lines)


def test_summaries_stay_within_their_error():
    rng = random.Random(5)
    items = [min(int(rng.paretovariate(1)), 500) for _ in range(5000)]
    summary = Counter()
    for at in range(0, 5000, 100):
        summary = trimmed(summary + Counter(items[at:at + 100]), 20)
        assert len(summary) <= 20
    true = Counter(items)
    assert all(0 <= n - summary[item] <= 5000 / 20 for item, n in true.items())


def test_frequent_items_in_parts(spark):
    rng = random.Random(6)
    rows = [(i % 2, [str(min(int(rng.paretovariate(0.7)), 3000)) for _ in range(rng.randint(0, 30))]) for i in range(2000)]
    df = spark.createDataFrame(rows, "day int, words array<string>")
    for parts in (1, 9):
        found = {(r["group"], r["item"]): (r["count"], r["total"]) for r in frequent_items(df.repartition(parts), F.col("day"), F.col("words"), 0.02, 0.002).collect()}
        for day in (0, 1):
            true = Counter(w for d, own in rows if d == day for w in own)
            total = sum(true.values())
            assert {w for w, n in true.items() if n >= 0.02 * total} <= {w for d, w in found if d == day}
            for (d, word), (count, n) in found.items():
                assert d != day or (n == total and true[word] >= 0.018 * total and 0 <= true[word] - count <= 0.002 * total)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_frequent_phrases(spark, request, tables):
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    found = {(r[0], r[1]): r[2:] for r in rows_of_spark(words.frequent_phrases(spark, request.getfixturevalue(tables)))}
    true = {(day, phrase): (n, total) for day, phrase, n, total in con.execute(words.PHRASE_COUNTS_SQL).fetchall()}
    assert found and {k for k, (n, total) in true.items() if n >= total / 1000} <= set(found)
    assert all(true[k][1] == total and true[k][0] >= 0.9 * total / 1000 and abs(true[k][0] - n) <= total / 10_000 for k, (n, total) in found.items())
