"""Quality rules as a short-circuit cascade.

Each rule looks at texts and says which it rejects. On a sample the cascade measures every
rule's time and share of rejections, then runs rules in the order of rejections per second;
a text that one rule rejects is not shown to the later ones. The verdict does not depend on
the order, so timing never changes a result.

Defined cases: a null text has no words and fails; an empty table gives an empty result;
repeated rows are judged one by one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.common import drawn_rows
from streamlytics.llm.encoding import text_slices

Rule = Callable[[pa.Array], np.ndarray]
# Rows on which costs and rejections are measured.
SAMPLE_ROWS = 1000
SYMBOLS = "[#*$%&|<>]"


def _parts(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Text number and value of every element."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten()


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    owner, words = _parts(pc.ascii_split_whitespace(texts))
    full = pc.not_equal(words, "")
    return owner[full.to_numpy(zero_copy_only=False)], words.filter(full)


def _lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lines that hold a word."""
    owner, lines = _parts(pc.split_pattern(texts, "\n"))
    full = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    return owner[full.to_numpy(zero_copy_only=False)], lines.filter(full)


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _share(owner: np.ndarray, chosen: pa.Array, n: int) -> np.ndarray:
    """Per text the share of its parts that are chosen; 0 without parts."""
    return np.bincount(owner, chosen.to_numpy(zero_copy_only=False), n) / np.maximum(1, np.bincount(owner, minlength=n))


def repeated_before(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which elements equal an earlier, and which a later one of the same text."""
    order = np.argsort(codes, kind="stable")
    same = (codes[order][1:] == codes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier, later = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines, and words inside three-word
    windows that occur more than once."""
    n = len(texts)
    owner, words = _words(texts)
    codes = _codes(words)
    kinds = int(codes.max(initial=0)) + 1
    pairs = codes[:-2] * kinds + codes[1:-1] if len(codes) > 2 else codes[:0]
    if kinds > 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * kinds + codes[2:]
    inside = owner[:-2] == owner[2:] if len(codes) > 2 else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    earlier, later = repeated_before(owner[at], windows[at])
    hit = np.zeros(len(codes), bool)
    for k in range(3):
        hit[at[earlier | later] + k] = True
    line_owner, lines = _lines(texts)
    count = lambda where: np.bincount(where, minlength=n)
    return {
        "n_words": count(owner), "word_chars": np.bincount(owner, pc.utf8_length(words).to_numpy(), n).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
        "n_dup_lines": count(line_owner[repeated_before(line_owner, _codes(lines))[0]]), "n_repeat_words": count(owner[hit])}


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or over half of the words in repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """Mean word length below 2 or above 15 characters."""
    owner, words = _words(texts)
    mean = np.bincount(owner, pc.utf8_length(words).to_numpy(), len(texts)) / np.maximum(1, np.bincount(owner, minlength=len(texts)))
    return (mean < 2) | (mean > 15)


def many_symbols(texts: pa.Array) -> np.ndarray:
    """Over one symbol to five words."""
    owner, _ = _words(texts)
    return pc.count_substring_regex(texts, SYMBOLS).to_numpy() * 5 > np.bincount(owner, minlength=len(texts))


def few_letters(texts: pa.Array) -> np.ndarray:
    """Less than half of the characters are letters or spaces."""
    return pc.count_substring_regex(texts, r"[\p{L}\s]").to_numpy() * 2 < pc.utf8_length(texts).to_numpy()


def bullet_lines(texts: pa.Array) -> np.ndarray:
    """Over nine tenths of the lines are list items."""
    owner, lines = _lines(texts)
    return _share(owner, pc.match_substring_regex(lines, r"^\s*[-*•‣]"), len(texts)) > 0.9


def cut_lines(texts: pa.Array) -> np.ndarray:
    """Over half of the lines end in an ellipsis."""
    owner, lines = _lines(texts)
    return _share(owner, pc.match_substring_regex(lines, r"(\.\.\.|…)\s*$"), len(texts)) > 0.5


RULES: dict[str, Rule] = {f.__name__: f for f in (odd_word_length, many_symbols, few_letters, bullet_lines, cut_lines)}


def plan_order(docs: DataFrame, rules: dict[str, Rule] = RULES, id_col: str = "doc_id", text_col: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, most rejections per second first, measured on about ``sample_rows``
    rows drawn by a hash of their id."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            spent, out = [], []
            for rule in rules.values():
                start = time.perf_counter()
                out.append(int(rule(texts).sum()))
                spent.append(time.perf_counter() - start)
            yield pa.RecordBatch.from_arrays([pa.array(list(rules)), pa.array(spent), pa.array(out, pa.int64())], ["rule", "spent", "rejected"])

    sample = drawn_rows(docs, sample_rows, id_col).select(F.col(text_col).alias("text"))
    found = sample.mapInArrow(measure, "rule string, spent double, rejected bigint").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("spent")).alias("worth"), F.sum("spent").alias("spent")).collect()
    worth = {r["rule"]: (-r["worth"], r["spent"]) for r in found}
    return sorted(rules, key=lambda name: worth.get(name, (0, 0)))


def judge(texts: pa.Array, rules: list[Rule], asked: np.ndarray) -> np.ndarray:
    """Which of the ``asked`` texts every rule accepts; a rule sees only those still in."""
    left = np.flatnonzero(asked)
    for rule in rules:
        if len(left):
            left = left[~rule(texts.take(pa.array(left)))]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def quality_report(docs: DataFrame, rules: dict[str, Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the measures, ``base_failed`` and ``kept``."""
    ordered = [rules[name] for name in plan_order(docs, rules, id_col, text_col)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for a, b in text_slices(texts.to_pylist()):
                part = texts.slice(a, b - a)
                m = measures(part)
                failed = base_failed(m)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *[pa.array(m[c]) for c in names], pa.array(failed), pa.array(judge(part, ordered, ~failed))],
                    ["doc_id", *names, "base_failed", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(report, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in names)}, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that the base measures or any rule reject; columns unchanged."""
    ordered = [rules[name] for name in plan_order(docs, rules, id_col, text_col)]

    def good(texts: pd.Series) -> pd.Series:
        values = pa.array(texts.fillna(""), pa.string())
        return pd.Series(judge(values, ordered, ~base_failed(measures(values))))

    return docs.where(F.pandas_udf(good, "boolean")(F.col(text_col)))
