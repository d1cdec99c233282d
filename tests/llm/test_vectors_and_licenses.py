"""Vector codes, hard negatives and license wordings against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from streamlytics.llm import hard_negatives, license_scan, license_texts, vector_codes

# "code", "error" and "id" clash with names the operators use inside.
SCHEMA = "vec_id bigint, embedding array<float>, label int, code int, error int, id int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i * 3, [rng.uniform(-0.5, 0.5) for _ in range(8)], rng.choice([0, 0, 0, 1, 2, None]), 1, 2, 3) for i in range(150)]
    made += [(1000 + i, made[i % 7][1], i % 3, 1, 2, 3) for i in range(40)]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] * 8, [0.1] * 3]
    return made + [(2000 + i, v, 1, 1, 2, 3) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def whole(rows, sizes=(8,)):
    return [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if v is not None and len(v) in sizes and all(x is not None and math.isfinite(x) for x in v)]


def test_nearest_entries_are_exact():
    rng = np.random.default_rng(2)
    for _ in range(30):
        parts, entries = rng.integers(-9, 9, (200, 3)), rng.integers(-9, 9, (rng.integers(1, 20), 3))
        away = ((parts[:, None] - entries) ** 2).sum(axis=2)
        best, least = vector_codes.nearest_entries(parts, entries, rng.integers(0, len(entries), 200))
        assert (best == away.argmin(axis=1)).all() and (least == away.min(axis=1)).all()


def test_vector_codes(rows, table):
    kept = sorted(whole(rows))
    cut = lambda v: [v[p * 2:p * 2 + 2] for p in range(4)]
    books = [[cut(v)[p] for _, v, _ in kept[:10]] for p in range(4)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p in range(4):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(cut(v)[p], books[p])[1], []).append(cut(v)[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    codes = {i: [nearest(part, books[p]) for p, part in enumerate(cut(v))] for i, v, _ in kept}
    total = {}
    for i, _, label in kept:
        total[label] = total.get(label, 0) + sum(d for d, _ in codes[i])
    want = [(i, "".join(f"{k:02x}" for _, k in codes[i]), sum(d for d, _ in codes[i]), total[label], digest) for i, _, label in kept]
    assert sorted(map(tuple, vector_codes.code_report(table, parts=4, entries=10).collect())) == want


def test_codes_give_vectors_back(spark, rows, table):
    codes, books = vector_codes.compress(table, parts=4, entries=200)
    made = {r["id"]: vector_codes.decompress(bytes(r["code"]), books) for r in codes.collect()}
    assert max(abs(made[i] - np.array(v) / 256).max() for i, v, _ in whole(rows)) < 0.5
    assert vector_codes.code_report(table.limit(0)).count() == 0
    same = spark.createDataFrame([(1, [0.5] * 4, None)] * 3, "vec_id int, embedding array<float>, label int")
    assert [tuple(r)[:4] for r in vector_codes.code_report(same, parts=2).collect()] == [(1, "0000", 0, 0)] * 3


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 64, 50), (40, 17, 41)])
def test_strassen_product(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    a, b = rng.integers(-2**28, 2**28, (m, k)), rng.integers(-2**28, 2**28, (k, n))
    assert (hard_negatives.multiply(a, b, plain=4) == a @ b).all()


def test_hard_negatives(rows, table, monkeypatch):
    kept = [(i, v + [0] * (8 - len(v)), label) for i, v, label in whole(rows, (3, 8)) if label is not None]
    want = []
    for i, v, label in kept:
        if i % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in kept if j != i)
        for s, j, _ in [r for r in scored if r[2] == label][:5]:
            window = [(t, k) for t, k, other in scored if other != label and -80 * s <= -100 * t <= -100 * s][:5]
            want += [(i, j, n + 1, k, -s, -t) for n, (t, k) in enumerate(window)]
    assert want and sorted(map(tuple, hard_negatives.hard_negatives(table, table.vec_id % 10 == 0).collect())) == sorted(want)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 50)
    assert sorted(map(tuple, hard_negatives.hard_negatives(table, table.vec_id % 10 == 0).collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), table.vec_id % 10 == 0).count() == 0


def test_templates_accept_what_they_allow():
    scan = license_scan.TemplateAutomaton(["a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> d", "x <<var;name=n;words=1-2>> y", "p <<var;name=n;match=q r|s>>"])
    found = lambda text: [(n, text.split()[a:b]) for n, a, b in scan.places(text.split())]
    assert found("a d a b d a b c d a c d") == [(0, ["a", "d"]), (0, ["a", "b", "d"]), (0, ["a", "b", "c", "d"])]
    assert found("x y . x 1 y . x 1 2 y . x 1 2 3 y") == [(1, ["x", "1", "y"]), (1, ["x", "1", "2", "y"])]
    assert found("p q p q r p s") == [(2, ["p", "q", "r"]), (2, ["p", "s"])]
    with pytest.raises(ValueError):
        license_scan.TemplateAutomaton(["<<beginOptional>>a<<endOptional>>"])


def test_license_report(spark):
    mit = license_texts.MIT
    for mark, text in (("<<var;name=holder;words=0-20>>", "(c) 2020 Ann"), ("<<var;name=parties;words=1-20>>", "the authors")):
        mit = mit.replace(mark, text)
    mit = license_scan.MARK.sub("", mit)
    made = [(1, mit, 9), (2, mit.replace("WITHOUT", "WITH"), 9), (3, None, 9), (4, "", 9), (5, "See the Apache  License; the apache-license, MIT licenses", 9),
            (6, "Licensed under CC BY-NC 4.0.", 9), (7, "word " * 50_000 + "This work is licensed under the GNU General Public License, version 3.", 9), (7, "mit license mit license", 9)]
    out = sorted(map(tuple, license_scan.license_report(spark.createDataFrame(made, "doc_id int, text string, places int")).collect()), key=str)
    n = len(license_scan.words_of(mit))
    assert out == sorted([
        (1, n, 2, 1, 3, "mit", "mit", 1.0), (2, n, 2, 1, 3, "mit", "mit", 0.5), (3, 0, 0, None, None, "", "", 0.0), (4, 0, 0, None, None, "", "", 0.0),
        (5, 9, 2, 2, 5, "apache", "apache", 0.5), (6, 7, 0, None, None, "", "cc-by-nc", 1.0), (7, 50_012, 1, 50_007, 50_007, "gpl", "gpl,gpl-3.0", 1.0),
        (7, 4, 2, 0, 2, "mit", "mit", 0.5)], key=str)
