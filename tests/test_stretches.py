"""Live sessions and alarms equal a plain recount, whatever the order and batching of the rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pytest

from streamlytics.operators.records import feed_rows, signal_rows
from streamlytics.streaming import jobs, stretches
from tests.test_streaming import T0, land, rows_of

GAP_S, LIMIT_MS = 300, 600_000


def runs(times, gap):
    """Sorted times as runs without a larger gap."""
    out = []
    for t in sorted(times):
        if out and t - out[-1][-1] <= gap:
            out[-1].append(t)
        else:
            out.append([t])
    return out


def test_add_stretch_joins_what_it_reaches():
    rng = random.Random(1)
    for _ in range(200):
        times, found = [rng.randint(0, 60) for _ in range(25)], []
        for t in times:
            stretches.add_stretch(found, (t, t, 1), 3)
        assert found == [(r[0], r[-1], len(r)) for r in runs(times, 3)]


def test_session_changes_touch_the_keys_of_the_batch_only(spark):
    # Made-up stretches; what is joined by Spark equals what is joined one by one.
    rng = random.Random(2)
    log = [(key, t, t + 2, 1, 1) for key in "ab" for t in range(0, 100, 20)]
    new = [("a", t, t + rng.randint(0, 9), 1) for t in rng.sample(range(120), 6)]
    changes = stretches.session_changes(spark.createDataFrame(new, "key string, start bigint, end bigint, n bigint"),
                                        spark.createDataFrame(log, "key string, start bigint, end bigint, n bigint, change int"), 5).collect()
    before = [row[1:4] for row in log if row[0] == "a"]
    after = list(before)
    for row in new:
        stretches.add_stretch(after, row[1:], 5)
    assert sorted(tuple(r) for r in changes) == sorted([("a", *s, -1) for s in set(before) - set(after)] + [("a", *s, 1) for s in set(after) - set(before)])


@pytest.mark.parametrize("stops", [[60], [20, 40]])
def test_live_session_lengths(spark, tmp_path, stops):
    # Made-up action lines around midnight, in no order of time.
    rng = random.Random(len(stops))
    lines = [(rng.choice("aab"), T0 + dt.timedelta(seconds=rng.randint(-9000, 9000))) for _ in range(57)]
    lines += [("c", T0), ("c", T0 + dt.timedelta(seconds=600)), ("c", T0 + dt.timedelta(seconds=300))]
    table = pa.table({"seq": pa.array(range(60), pa.int64()), "feed": ["actions"] * 60, "received_at": pa.array([t for _, t in lines], pa.timestamp("us", tz="UTC")),
                      "line": [f"{user},view" for user, _ in lines]})
    at = 0
    for size in stops:
        land(str(tmp_path / "in"), table.slice(at, size), [size // 2, size - size // 2], first=at)
        at += size
        stream = feed_rows(jobs.table_stream(spark, str(tmp_path / "in"), 1), "actions")
        stretches.start_session_lengths(stream, str(tmp_path / "out"), str(tmp_path / "ck"), GAP_S).awaitTermination()
        want = Counter()
        for user in "abc":
            for run in runs([t for u, t in lines[:at] if u == user], dt.timedelta(seconds=GAP_S)):
                want[run[0].date(), "lines", len(run)] += 1
                want[run[0].date(), "minutes", (run[-1] - run[0]) // dt.timedelta(minutes=1)] += 1
        assert rows_of(stretches.read_session_lengths(spark, str(tmp_path / "out"))) == sorted((*k, n) for k, n in want.items())


def alarms(reports):
    """Silences longer than the limit, the last one up to the latest report of all."""
    now, out = max(t for _, t in reports), []
    for light in {light for light, _ in reports}:
        found = runs([t for own, t in reports if own == light], LIMIT_MS)
        out += [(light, a[-1], b[0], b[0] - a[-1]) for a, b in zip(found, found[1:])]
        if now - found[-1][-1] > LIMIT_MS:
            out.append((light, found[-1][-1], None, now - found[-1][-1]))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [4, 5])
def test_silences_change_by_joins(spark, seed):
    # Made-up reports; correcting the earlier silences gives those of all reports.
    rng = random.Random(seed)
    old, new = ([(rng.choice(lights), rng.randint(0, 400)) for _ in range(60)] for lights in ("abc", "abd"))

    def silences(reports):
        found = {light: runs([t for own, t in reports if own == light], 9) for light in "abcd"}
        return {(light, a[-1], b[0]) for light, own in found.items() for a, b in zip(own, own[1:])}

    times = {light: [t for own, t in old if own == light] for light in "abc"}
    lights = spark.createDataFrame([(light, min(own), max(own), False) for light, own in times.items()], stretches.LIGHTS_SCHEMA)
    changes = stretches.silence_changes(spark.createDataFrame([(light, t, t) for light, t in new], "key string, start bigint, end bigint"), lights,
                                        spark.createDataFrame(sorted(silences(old)), "key string, silent_from bigint, back bigint"), 9)
    total = Counter(silences(old))
    for *silence, change in changes.collect():
        total[tuple(silence)] += change
    assert {silence: n for silence, n in total.items() if n} == dict.fromkeys(silences(old + new), 1)


def test_live_outage_alarms(spark, tmp_path):
    # Made-up reports; light 1 falls silent and an alarm rises as time passes at the others. Then
    # late lines split its silence and end it, and one lies exactly at the limit.
    first = [("1", 0), ("2", 0), ("2", 599_000), ("2", 600_000)]
    second = [("2", 1_100_000), ("3", 1_150_000)]
    late = [("1", 650_000), ("1", 300_000), ("2", 5_000_000), ("2", 5_000_000), ("3", 4_400_000), ("1", 1_900_000)]
    rng, at = random.Random(3), 0
    more = [(rng.choice("1234"), rng.randint(0, 9_000_000)) for _ in range(40)]
    seen = []
    for part in (first, second, late, more[:25], more[25:]):
        seen += part
        land(str(tmp_path / "in"), pa.table({"seq": pa.array(range(len(part)), pa.int64()), "received_at": pa.array([T0] * len(part), pa.timestamp("us", tz="UTC")),
                                             "line": [f"{light},1,{t}" for light, t in part]}), [len(part)], first=at)
        at += 1
        stream = signal_rows(jobs.table_stream(spark, str(tmp_path / "in"), 1))
        stretches.start_outage_alarms(stream, str(tmp_path / "out"), str(tmp_path / "ck"), LIMIT_MS).awaitTermination()
        assert sorted(map(tuple, stretches.read_outage_alarms(spark, str(tmp_path / "out")).collect()), key=str) == alarms(seen)
