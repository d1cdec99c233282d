"""Benchmark decontamination: find and remove benchmark passages in training texts.

The benchmark's word windows form a broadcast hash table. Every document word starts a
candidate window; its hash probes the table and a hit counts only if the window's words
equal the benchmark's. All of it is DataFrame code.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with A to Z in
lower case. A window is ``n`` words of an item; an item of fewer words is one window.

Defined cases: a null text has no words; an item without words matches nothing; an item
without an id marks words but is not listed; items that share an id count once; every
input row gets its own result row, also repeated rows and rows without an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.common import lower_ascii, merged_spans, span_total, split_words

# What separates words once A to Z are in lower case, and in the text as written.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
RAW_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Most windows broadcast at once (about 100 bytes each); more go in several scans.
MAX_WINDOWS_PER_SCAN = 500_000


def normal_words(text: Column) -> Column:
    return split_words(lower_ascii(text), BREAKS + "+")


def _window_hashes(words: Column, length: int) -> Column:
    """For every word, the hash of the ``length`` words from it on."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, length)]))


def benchmark_windows(benchmark: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows with their length in words and the ids (as text) of their items."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), normal_words(F.col(text_col)).alias("words"))
    size = F.least(F.size("words"), F.lit(n))
    starts = items.where(F.size("words") > 0).select(
        "item", "words", size.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
    return (starts.select("item", "length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("gram"))
            .groupBy("gram", "length").agg(F.collect_set("item").alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, n: int = 10, id_col: str = "doc_id", text_col: str = "text",
              item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_hash`` (64 bits), ``n_words``, ``spans``
    (word positions covered by benchmark windows, merged) and ``items`` (sorted ids)."""
    grams = benchmark_windows(benchmark, n, item_id, item_text)
    counts = {r["length"]: r["count"] for r in grams.groupBy("length").count().collect()}
    lengths = sorted(counts) or [n]
    scans = -(-max(1, sum(counts.values())) // MAX_WINDOWS_PER_SCAN)

    hashed = grams.withColumn("w", F.split("gram", " ")).select(
        "gram", "length", "items",
        F.coalesce(*[F.when(F.col("length") == k, F.xxhash64(*[F.get("w", F.lit(i)) for i in range(k)])) for k in lengths])
        .alias("window_hash"))
    # One more candidate per document meets this row, so documents without hits keep a row.
    marker = docs.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("gram"), F.lit(0).alias("length"),
        F.array().cast("array<string>").alias("items"), F.lit(0).cast("bigint").alias("window_hash"))

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        normal_words(F.col(text_col)).alias("words"))
    probes = texts.select("id", "text_hash", "words", F.size("words").alias("n_words"), F.concat(
        *[_window_hashes(F.col("words"), k) for k in lengths], F.array(F.lit(0).cast("bigint"))).alias("hashes"))
    hits = None
    for scan in range(scans):
        table = hashed.where(F.pmod("window_hash", F.lit(scans)) == scan) if scans > 1 else hashed
        table = table.unionByName(marker) if scan == 0 else table
        # The outer form, as the plain one adds a filter that would compute the arrays again.
        candidates = probes.select("id", "text_hash", "words", "n_words",
                                   F.posexplode_outer("hashes").alias("i", "window_hash"))
        at = F.col("i") % F.col("n_words")
        span = F.coalesce(*[F.when(F.floor(F.col("i") / F.col("n_words")) == j, F.lit(k)) for j, k in enumerate(lengths)])
        is_marker = (F.col("length") == 0) & (F.col("i") == F.col("n_words") * len(lengths))
        same = (F.col("n_words") > 0) & (F.col("length") == span) \
            & (F.array_join(F.slice("words", at + 1, F.col("length")), " ") == F.col("gram"))
        found = candidates.join(F.broadcast(table), "window_hash").where(is_marker | same).select(
            "id", "text_hash", "n_words", "items", F.when(F.col("length") > 0, F.struct(
                at.cast("int").alias("start"), (at + F.col("length")).cast("int").alias("end"))).alias("span"))
        hits = found if hits is None else hits.unionByName(found)
    per_doc = hits.groupBy("id", "text_hash", "n_words").agg(
        F.count_if(F.col("span").isNull()).alias("copies"), F.collect_list("span").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return per_doc.select("id", "text_hash", "n_words", merged_spans(F.col("spans")).alias("spans"), "items",
                          F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def remove_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **kw) -> DataFrame:
    """``docs`` without the rows that hold any benchmark window; columns unchanged."""
    hit = find_hits(docs, benchmark, id_col=id_col, text_col=text_col, **kw).where(F.size("spans") > 0) \
        .select(F.struct("id", "text_hash").alias("_hit")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_row"),
                       F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("_key"))
    return rows.join(hit, F.col("_key") == F.col("_hit"), "left_anti").select("_row.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **kw) -> DataFrame:
    """``docs`` with the benchmark passages cut out of the texts, each with the breaks before
    it; other rows and columns unchanged."""
    hit = find_hits(docs, benchmark, id_col=id_col, text_col=text_col, **kw).where(F.size("spans") > 0) \
        .select(F.struct("id", "text_hash").alias("_hit"), F.col("spans").alias("_spans")).dropDuplicates(["_hit"])
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"),
                       F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("_key"))
    joined = rows.join(hit, F.col("_key") == F.col("_hit"), "left").select(
        "_row", "_text", "_spans",
        F.when(F.col("_spans").isNotNull(), F.regexp_extract_all(
            "_text", F.lit(RAW_BREAKS + "*" + RAW_BREAKS.replace("[", "[^", 1) + "+"), F.lit(0))).alias("_words"))
    starts = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda s: s["end"]))
    ends = F.concat(F.transform("_spans", lambda s: s["start"]), F.array(F.size("_words")))
    kept = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice("_words", a + 1, b - a), ""))
    cut = F.concat(F.array_join(kept, ""), F.regexp_extract("_text", RAW_BREAKS + r"*\z", 0))
    text = F.when(F.col("_spans").isNull(), F.col("_text")).otherwise(cut)
    return joined.select(*[text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])


def contamination_report(docs: DataFrame, benchmark: DataFrame, **kw) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    found = find_hits(docs, benchmark, **kw)
    n_hit = span_total(F.col("spans"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
