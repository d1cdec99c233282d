"""Table functions called from SQL."""

from __future__ import annotations

import itertools
import random

from streamlytics.operators.table_functions import register


def test_sentences_in_a_lateral_join(spark):
    register(spark)
    lines = spark.createDataFrame([(1, "One two. Three!"), (2, None), (3, " ?. "), (4, "no end")], "id int, line string")
    found = spark.sql("SELECT id, s.* FROM {lines}, LATERAL sentences(line) s", lines=lines)
    assert sorted(map(tuple, found.collect())) == [(1, 0, "One two", 2), (1, 1, "Three", 1), (4, 0, "no end", 2)]
    none = spark.sql("SELECT id, s.* FROM {lines}, LATERAL sentences(line) s", lines=lines.limit(0))
    assert none.collect() == []


def test_value_runs_equal_a_plain_walk(spark):
    register(spark)
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), at, rng.choice([1.5, 2.5, None])) for at in range(200)]
    want = []
    for key in ("a", "b", None):
        own = [r for r in rows if r[0] == key]
        for value, run in itertools.groupby(own, key=lambda r: r[2]):
            places = [r[1] for r in run]
            want.append((key, value, places[0], places[-1], len(places)))
    table = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "k string, at bigint, v double").repartition(3)
    table.createOrReplaceTempView("readings")
    found = spark.sql("SELECT * FROM value_runs(TABLE(readings), 'k', 'at', 'v')")
    assert found.schema.simpleString() == "struct<key:string,value:double,first:bigint,last:bigint,n:bigint>"
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    table.limit(0).createOrReplaceTempView("readings")
    assert spark.sql("SELECT * FROM value_runs(TABLE(readings), 'k', 'at', 'v')").collect() == []
