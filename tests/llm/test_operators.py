"""The corpus operators against brute force on small tables made up here, with null, empty,
repeated and clashing rows and columns."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from streamlytics.llm import (common, decontaminate, encoding, language_crf, line_dedup, mixing, perspectives, quality_cascade, simhash,
                              token_counts, token_shards, warc)

WORDS = "the of and red blue ten Straße éte x1 don't #tag 日本 go".split()
# "words", "pos" and "size" clash with names the operators use inside.
SCHEMA = "doc_id bigint, text string, source string, words int, pos int, size int"


def make_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", "\n", "  ", ", "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [make_text(rng, rng.randint(0, 80)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + "tail", None, None, "", " \n ", "!!", make_text(rng, 30_000)]
    made = [(i, t, rng.choice(["a", "b", "c", None]), 1, 2, 3) for i, t in enumerate(texts)]
    return [*made, (None, texts[7], "a", 1, 2, 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def ascii_lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_decontamination(spark, rows, docs, empty):
    items = [(1, " ".join(rows[0][1].split()[:14])), (2, "Red, BLUE"), (2, "go go go"), (3, None), (4, "..."), (None, "ten ten")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(t))
    grams = {}
    for item, text in items:
        words = split(text)
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            grams.setdefault(tuple(words[i:i + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in rows:
        words, hit, ids = split(text), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(words) - size + 1):
                if own := grams.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    ids |= own - {None}
        names = sorted(map(str, ids))
        want.append((doc_id, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    assert found(decontaminate.contamination_report(docs, bench)) == sorted(want, key=str)
    clean = decontaminate.remove_documents(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not w[5] for w in want)
    cut = decontaminate.remove_spans(docs, spark.createDataFrame(items[:1], bench.schema))
    assert cut.count() == len(rows) and cut.columns == docs.columns
    assert decontaminate.remove_documents(docs, bench.limit(0)).count() == len(rows)
    assert decontaminate.contamination_report(empty, bench).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng, parts = random.Random(1), [*"abAB'sté 12.,ÀÿÜ×µ\n\t \x1c\x85　́Σσ日👍", "<|endoftext|>", "'ll", " the", "İ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(2000)]
    whole = Tokenizer.from_file(path)
    want = [array("I", whole.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert encoding.Encoder(encoding.read_spec(path)).encode(texts) == want


def test_long_pieces_are_not_remembered():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        coder = encoding.Encoder(encoding.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name)))
        texts = ["日本" * 500, "x" * 900, "short words", "<|endoftext|>" + "y " * 300]
        assert coder.encode(texts) == coder.encode(texts)
        assert coder.known and max(map(len, coder.known)) <= encoding.CACHED_LENGTH


def test_merged_spans(spark):
    rng = random.Random(3)
    made = [[(a := rng.randint(0, 60), a + rng.randint(1, 9)) for _ in range(rng.randint(0, 12))] for _ in range(200)]
    made.append([(3 * i, 3 * i + 1) for i in range(100_000)])  # quick only if the work is linear
    got = spark.createDataFrame([(i, s) for i, s in enumerate(made)], "i int, spans array<struct<start:int,end:int>>").select(
        "i", common.merged_spans(F.col("spans")).alias("spans")).collect()
    for i, spans in got:
        want = []
        for start, end in sorted(made[i]):
            if want and start <= want[-1][1]:
                want[-1][1] = max(end, want[-1][1])
            else:
                want.append([start, end])
        assert list(map(list, spans)) == want


def test_token_counts_reuse_the_cache(spark, rows, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    whole = Tokenizer.from_file(path)
    want = sorted(((i, len((t or "").encode()), len(whole.encode(t or "").ids)) for i, t, *_ in rows), key=str)
    assert found(token_counts.token_counts(docs, path, cache)) == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for _, t, *_ in rows})
    assert found(token_counts.token_counts(docs, path, cache)) == want and spark.read.parquet(cache).count() == stored
    assert token_counts.token_counts(empty, path, cache).count() == 0


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 900, 3000).astype(np.uint32)
    matrix = token_shards.WaveletMatrix(len(ids), *token_shards.WaveletMatrix.pack(ids))
    assert (matrix.unpack() == ids).all() and all(matrix.access(i) == ids[i] for i in range(0, 3000, 71))
    places = np.flatnonzero(ids == ids[5]).tolist()
    assert [matrix.select(int(ids[5]), k) for k in range(matrix.count(int(ids[5])))] == places
    assert matrix.rank(int(ids[5]), 1000) == sum(p < 1000 for p in places) and matrix.count(5000) == 0


def test_token_shards_round_trip(spark, rows, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, start, want = Tokenizer.from_file(path), 0, []
    token_shards.write_shards(docs, path, str(tmp_path / "shards"), end_id=2, shard_tokens=500)
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = array("I", whole.encode(text or "", add_special_tokens=False).ids + [2])
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found(token_shards.token_index(spark, str(tmp_path / "shards"))) == sorted(want, key=str)
    stored = str(tmp_path / "shards")
    ids = [i for r in sorted(token_shards.read_shards(spark, stored).collect(), key=lambda r: r["start"]) for i in array("I", r["tokens"])]
    assert found(token_shards.tokens_at(spark, stored, [0, 777, start - 1, start])) == sorted([(p, ids[p]) for p in (0, 777, start - 1)], key=str)
    assert found(token_shards.count_tokens(spark, stored, [2, ids[5], 48_999, 2])) == sorted(
        [(t, n) for t in {2, ids[5], 48_999} if (n := ids.count(t))], key=str)
    ends = [p for p, i in enumerate(ids) if i == 2]
    assert [token_shards.find_token(spark, stored, 2, k) for k in (0, 20, len(ends) - 1, len(ends), -1)] == [ends[0], ends[20], ends[-1], None, None]
    token_shards.write_shards(empty, path, str(tmp_path / "none"))
    assert token_shards.token_index(spark, str(tmp_path / "none")).count() == 0


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "?"), (None, 1, "ann", "alone")]
    made = perspectives.perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    by = {(r["conversation"], r["assistant"]): r for r in made}
    assert set(by) == {(1, "ann"), (1, "bob"), (None, "ann")}
    ann = by[1, "ann"]
    assert ann["text"] == ("<|system|>\nBe kind<|end|>\n<|assistant|>\nhi < |end|><|end|>\n<|user:bob|>\n<|end|>\n<|user:unknown|>\n?<|end|>\n")
    assert [ann["text"][s["start"]:s["end"]] for s in ann["loss"]] == ["hi < |end|><|end|>"]
    # Made-up turns of a dialogue in three parts; ann speaks in the first one only.
    long = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi"), (1, 600, "bob", "yes"), (1, 1100, "bob", "no")]
    made = perspectives.perspectives(spark.createDataFrame(long, "conv_id int, turn int, role string, text string")).collect()
    by = {(r["part"], r["assistant"]): r for r in made}
    assert len(made) == 6 and set(by) == {(part, name) for part in range(3) for name in ("ann", "bob")}
    assert by[1, "ann"]["text"] == "<|system|>\nBe kind<|end|>\n<|user:bob|>\nyes<|end|>\n" and by[1, "ann"]["loss"] == []
    assert by[2, "bob"]["text"] == "<|system|>\nBe kind<|end|>\n<|assistant|>\nno<|end|>\n"


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages; one holds the separator that ends records in the files.
    pages = [(i, f"http://h/{i}\r\nX: 1", html) for i, html in enumerate(["<p>a</p>", "<p>a</p>", None, "", "é" * 9000, warc.SEPARATOR.decode() * 3])]
    warc.write_archive(spark.createDataFrame(pages, "page_id int, url string, html string"), str(tmp_path / "w"))
    keeper = {}
    for i, _, html in pages:
        keeper[html or ""] = i
    want = []
    for i, _, html in pages:
        data, first = (html or "").encode(), keeper[html or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if i == first else "revisit", None if i == first else first))
    read = warc.read_archive(spark, str(tmp_path / "w"))
    assert found(read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) == sorted(want, key=str)
    warc.write_archive(spark.createDataFrame([], "page_id int, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_routing_repeats_as_little_as_it_can():
    flow = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 1}, {"a": 10, "b": 11})
    assert flow == {("a",): {"a": 10}, ("a", "b"): {"a": 0, "b": 10}, ("b",): {"b": 1}}
    assert mixing.share_targets({"a": 1, "b": 50, "c": 49}, {"a": 1, "b": 1, "c": 2}, 100) == {"a": 3, "b": pytest.approx(97 / 3), "c": pytest.approx(194 / 3)}


def test_mix(docs, rows, empty):
    first = mixing.mix_report(docs).collect()
    assert len(first) == len(rows) and found(mixing.mix_report(docs.repartition(5))) == sorted(map(tuple, first), key=str)
    assert sum(r["size"] for r in first) == sum(len((t or "").encode().split()) for _, t, *_ in rows)
    assert all(r["taken"] <= 3 * r["size"] for r in first) and mixing.mix_report(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_reaches_targets(spark):
    # One source has no name, one is named like a separator, and one has three documents only.
    rng = random.Random(4)
    made = [(i, "w " * rng.randint(1, 60), source) for i, source in enumerate([None, "\x01", "b", "c"] * 100)]
    made += [(1000 + i, "w " * n, "few") for i, n in enumerate((420, 198, 827))] + [(2000, "w w", "tiny"), (2001, None, "none")]
    docs = spark.createDataFrame(made, "doc_id int, text string, source string")
    report = mixing.mix_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(report) == len(made) and all(r["taken"] % max(1, r["size"]) == 0 and r["taken"] <= 3 * r["size"] for r in report)
    taken, target = Counter(), {}
    for r in report:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    sizes = Counter()
    for _, text, source in made:
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert target == pytest.approx(mixing.share_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values())))
    assert all(abs(taken[s] - target[s]) <= (1 if s in (None, "\x01", "b", "c") else 210) for s in names), (taken, target)
    kept = Counter(r["source"] for r in mixing.mixed_documents(docs).collect())
    assert all(kept[s] for s in names if sizes[s])


def test_repeated_passages(spark, empty):
    one, two = "a b c d e f\ng h i j k l", "m n o p q r s t u v"
    made = [(1, f"{one}\nx"), (2, f"new\n{one.replace(chr(10), chr(10) * 2)}\nend"), (3, f"{two}\n{one}"), (4, two), (5, None)]
    out = dict(map(tuple, line_dedup.remove_repeated_passages(spark.createDataFrame(made, "doc_id int, text string")).collect()))
    assert out == {1: f"{one}\nx", 2: "new\nend", 3: two, 4: "", 5: None}
    short = spark.createDataFrame([(1, "a b\nc"), (2, "d\na b")], "doc_id int, text string")
    assert dict(map(tuple, line_dedup.remove_repeated_passages(short).collect())) == {1: "a b\nc", 2: "d"}
    assert dict(map(tuple, line_dedup.remove_repeated_passages(short, min_words=3).collect())) == {1: "a b\nc", 2: "d\na b"}
    # The first document has the lines in another order, so only a later one shows each text whole.
    moved = [(1, "b\na"), (2, "a\nb"), (3, "a\nb"), (4, "f\ng\nd\ne"), (5, "x\nd\ne\nf\ng"), (6, "d\ne\nf\ng"), (7, "d\ne\nf\ng")]
    out = dict(map(tuple, line_dedup.remove_repeated_passages(spark.createDataFrame(moved, "doc_id int, text string")).collect()))
    assert out[3] == out[7] == ""
    assert line_dedup.align([(0, 5, True), (1, 0, True), (2, 1, True), (3, 2, False)]) == [1, 2, 3]
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_simhash_groups(docs, rows, empty):
    def fingerprint(text):
        words = [w.encode() for w in re.findall("[^\x20\x09-\x0d]+", ascii_lower(text))]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t, *_ in rows]
    groups = []
    for i, value in prints:
        near = [g for g in groups if any((value ^ v).bit_count() <= 2 for _, v in g)]
        groups = [g for g in groups if g not in near] + [[(i, value), *(x for g in near for x in g)]]
    want = [(i, f"{v:016x}", min(x for x, _ in g if x is not None)) for g in groups for i, v in g]
    assert found(simhash.near_copy_groups(docs)) == sorted(want, key=str)
    assert simhash.drop_near_copies(docs).count() == len(groups) and simhash.near_copy_groups(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_links(radius):
    rng = random.Random(radius)
    values = sorted({rng.getrandbits(64) ^ 0 for _ in range(20)})
    values = list({v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for v in values for _ in range(12)})
    groups = sorted(rng.randint(0, 3) for _ in values)
    sets = {i: {i} for i in range(len(values))}
    for i in range(len(values)):
        for j in range(i):
            if groups[i] == groups[j] and (values[i] ^ values[j]).bit_count() <= radius and sets[i] is not sets[j]:
                sets[i] |= sets[j]
                for k in sets[j]:
                    sets[k] = sets[i]
    roots = simhash.link_within_groups(np.array(groups), np.array(values, np.uint64), radius)
    assert len({(id(sets[i]), int(r)) for i, r in enumerate(roots)}) == len({id(s) for s in sets.values()}) == len(set(roots.tolist()))


def test_languages(spark, empty):
    # Made-up languages of different syllables; a quarter of the rows is held out.
    rng, parts = random.Random(3), {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    word = lambda lang: "".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 4)))
    made = [(i, " ".join(word(lang) for _ in range(rng.randint(5, 300))), lang) for i in range(80) for lang in [rng.choice(["aa", "bb"])]]
    df = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 !", "bb"), (902, "kato", None)], "doc_id int, text string, lang string")
    model = language_crf.train(df.where("doc_id % 4 > 0"))
    out = {r["doc_id"]: r["p"] for r in df.select("doc_id", language_crf.language(df.text, model).alias("p")).collect()}
    held = [(lang, out[i]["lang"]) for i, _, lang in made if i % 4 == 0]
    assert sum(a == b for a, b in held) >= 0.95 * len(held) and all(0 <= p["score"] <= 1 for p in out.values())
    assert out[900]["lang"] == out[901]["lang"] == "und" and out[902]["lang"] == "aa"
    assert [x for _, x in model.label_words("katomi tomika mikato schunger ungersch erung")] == ["aa"] * 3 + ["bb"] * 3
    # Made-up texts: two in one known language or both, and junk and another script that go.
    odd = [(1, "katomi tomika mito"), (2, "katomi tomika schunger ungersch"), (3, "qxzv wvqjx zzkq pfvw"), (4, "сегодня мы пошли гулять")]
    kept = language_crf.keep_identified(spark.createDataFrame(odd, "doc_id int, text string"), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    # Without spaces, what follows the first letters counts as well.
    assert model.predict(["katomi" * 10 + "schunger" * 40])[0] == ["bb"]
    # Nothing is labelled, so nothing can be told apart.
    untaught = language_crf.train(empty.selectExpr("doc_id", "text", "source AS lang"))
    assert language_crf.keep_identified(df, untaught).count() == 81 and language_crf.keep_identified(empty, untaught).count() == 0


def test_rare_languages_are_learned(spark):
    # Made-up languages; the rare one has 3 labelled rows in 6,000, another a single one.
    rng = random.Random(8)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(40))
    made = [(i, text(["ka", "to", "mi"]), "aa") for i in range(6000)] + [(7000 + i, text(["sch", "ung", "er"]), "bb") for i in range(3)]
    made += [(8000, text(["ozh", "vy", "iq"]), "cc"), (8001, text(["sch", "ung", "er"]), None), (8002, "1 2 3", "aa")]
    docs = spark.createDataFrame(made, "doc_id int, text string, lang string")
    model = language_crf.train(docs)
    assert model.labels == ["aa", "bb", "cc"] and model.predict([text(["sch", "ung", "er"])])[0] == ["bb"]
    gone = docs.exceptAll(language_crf.keep_identified(docs, model, lang_col="lang")).collect()
    assert [r["doc_id"] for r in gone] == [8002]


def test_pipeline_judges_labelled_documents_by_their_text(spark):
    # Made-up languages, one with 3 rows, and junk labelled as a language; the junk's ids are ones
    # that the training sample of about half the rows leaves out.
    rng = random.Random(9)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(40))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col("id").cast("int")), F.lit(1 << 32))
    junk = [r["id"] for r in spark.range(9000, 9100).where(place > 3 << 30).limit(3).collect()]
    made = [(i, text(["ka", "to", "mi"]), "aa") for i in range(6000)] + [(7000 + i, text(["sch", "ung", "er"]), "bb") for i in range(3)]
    docs = spark.createDataFrame([*made, *[(i, text(["qx", "zv", "wj"]), "aa") for i in junk]], "doc_id int, text string, lang string")
    gone = docs.exceptAll(corpus_pipeline.identify_languages(spark, docs, "")).collect()
    assert sorted(r["doc_id"] for r in gone) == junk


def test_quality(docs, rows, empty):
    want = []
    for i, text, *_ in rows:
        text = text or ""
        words, lines = re.findall("[^\x20\x09-\x0d]+", text), [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        want.append((i, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
                     len(words) < 50 or 100 * len(hit) > 50 * len(words)))
    out = found(quality_cascade.quality_report(docs))
    assert [r[:7] for r in out] == sorted(want, key=str) and not any(r[6] and r[7] for r in out)
    assert quality_cascade.keep_good(docs).count() == sum(r[7] for r in out)
    assert quality_cascade.quality_report(empty).count() == 0
