"""Helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII white space: space, and tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: it is computed once, and a
    lost executor costs a re-read, not a recomputation."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn_rows(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; never more than twice as many."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1 << 32)) < int((1 << 32) * share)).limit(2 * rows)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def split_words(text: Column, breaks: str = SPACES) -> Column:
    """The text's words between runs of ``breaks``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks, -1), "")


def merged_spans(spans: Column) -> Column:
    """Half-open integer spans ``(start, end)`` in any order, as sorted spans that neither
    overlap nor touch. Starts and ends are sorted apart: a merged span begins where a start lies
    beyond the end before it, so the work grows with the number of spans, not its square."""
    def joined(sorted_ends):
        starts, ends = sorted_ends["starts"], sorted_ends["ends"]
        first = F.filter(starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1)))
        last = F.filter(ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True)))
        return F.zip_with(first, last, lambda start, end: F.named_struct(F.lit("start"), start, F.lit("end"), end))

    both = F.named_struct(F.lit("starts"), F.sort_array(F.transform(spans, lambda s: s["start"])),
                          F.lit("ends"), F.sort_array(F.transform(spans, lambda s: s["end"])))
    return F.get(F.transform(F.array(both), joined), F.lit(0))  # sorted once, as a lambda's argument


def span_total(spans: Column) -> Column:
    """Positions that ``spans`` cover, none counted twice if they are merged."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
