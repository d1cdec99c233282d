"""License wordings in texts, whatever fills their replaceable parts.

Each wording is a template with optional and replaceable regions (see ``license_texts``). All of
them are compiled into one automaton over words, which reads a text once, word by word. It accepts
a place where every mandatory word of a template stands as written, in order, with nothing between
but what the template allows. Plain phrases that name a license run through the same automaton and
tell where a text only mentions one.

Defined cases: a null or empty text has no words and no license; a text may hold several, and
places of one license may overlap; of the readings of a template from one word on, the longest
counts. Rows are judged one by one, so repeated ones all get the same answer. Other columns stay
out of the way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.common import LOWER, UPPER
from streamlytics.llm.license_texts import PHRASES, WORDINGS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARK = re.compile(r"<<(beginOptional|endOptional|var)((?:;\w+=[^;>]*)*)>>")
TO_LOWER = str.maketrans(UPPER, LOWER)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(TO_LOWER))


class TemplateAutomaton:
    """Finds all places of many templates in one pass over a text's words."""

    def __init__(self, templates: list[str]):
        self.words: list[dict[str, list[int]]] = []  # by state: the next states after a word
        self.any: list[list[int]] = []  # the next states after any word
        self.skips: list[list[int]] = []  # states reached without a word
        self.ends: dict[int, int] = {}
        start = self._state()
        for number, template in enumerate(templates):
            first = self._state()
            self.skips[start].append(first)
            self.ends[self._template(first, template)] = number
        closures = [self._closure(state) for state in range(len(self.skips))]
        if any(end in closures[start] for end in self.ends):
            raise ValueError("a template needs a mandatory word")
        self.words = [{w: sorted({c for t in to for c in closures[t]}) for w, to in arcs.items()} for arcs in self.words]
        self.any = [sorted({c for t in to for c in closures[t]}) for to in self.any]
        self.start: dict[str, list[int]] = defaultdict(list)
        for state in closures[start]:
            if self.any[state]:
                raise ValueError("a template must not begin with any words")
            for word, to in self.words[state].items():
                self.start[word] += to
        self.start = dict(self.start)

    def _state(self) -> int:
        self.words.append(defaultdict(list))
        self.any.append([])
        self.skips.append([])
        return len(self.skips) - 1

    def _wording(self, state: int, text: str) -> int:
        for word in words_of(text):
            after = self._state()
            self.words[state][word].append(after)
            state = after
        return state

    def _template(self, state: int, template: str) -> int:
        opened, at = [], 0
        for mark in MARK.finditer(template):
            state = self._wording(state, template[at:mark.start()])
            at = mark.end()
            options = dict(x.split("=", 1) for x in mark[2].split(";")[1:])
            if mark[1] == "beginOptional":
                opened.append(state)
            elif mark[1] == "endOptional":
                after = self._state()
                self.skips[state].append(after)
                self.skips[opened.pop()].append(after)
                state = after
            elif "match" in options:
                ends, after = [self._wording(state, text) for text in options["match"].split("|")], self._state()
                for end in ends:
                    self.skips[end].append(after)
                state = after
            else:
                least, most = map(int, options["words"].split("-"))
                out = self._state()
                for n in range(most + 1):
                    if n >= least:
                        self.skips[state].append(out)
                    if n < most:
                        after = self._state()
                        self.any[state].append(after)
                        state = after
                state = out
        if opened:
            raise ValueError("an optional part has no end")
        return self._wording(state, template[at:])

    def _closure(self, state: int) -> set[int]:
        found, open_ = {state}, [state]
        while open_:
            for after in self.skips[open_.pop()]:
                if after not in found:
                    found.add(after)
                    open_.append(after)
        return found

    def places(self, words: list[str]) -> list[tuple[int, int, int]]:
        """Where templates stand: (template, first word, word after the last)."""
        found: dict[tuple[int, int], int] = {}
        active: dict[int, int] = {}  # state to the first word of the reading that led there
        starts = self.start
        for i, word in enumerate(words):
            if not active and word not in starts:
                continue
            after: dict[int, int] = {}
            for state, first in active.items():
                for to in (self.words[state].get(word, ()), self.any[state]):
                    for c in to:
                        if first < after.get(c, i + 1):
                            after[c] = first
            for c in starts.get(word, ()):
                after.setdefault(c, i)
            for state in after.keys() & self.ends.keys():
                found[self.ends[state], after[state]] = i + 1
            active = after
        return sorted((number, first, end) for (number, first), end in found.items())


def license_places(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", wordings: list[tuple[str, str]] = WORDINGS,
                   phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """Per row its ``id``, ``n_words`` and ``places``: each license's label, first word, the word
    after its last, and whether it is a full wording or a mere phrase."""
    labels = [label for label, _ in [*wordings, *phrases]]
    templates = [text for _, text in [*wordings, *phrases]]
    place = "struct<label:string,start:bigint,end:bigint,full:boolean>"
    place_type = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("full", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton(templates)
        for batch in batches:
            sizes, places = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                places.append([{"label": labels[n], "start": a, "end": b, "full": n < len(wordings)} for n, a, b in automaton.places(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place_type))], ["id", "n_words", "places"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {dict(rows.dtypes)['id']}, n_words bigint, places array<{place}>")


def license_report(df: DataFrame, **kw) -> DataFrame:
    """Per document how often and where phrases name a license, the labels they give, those of all
    places, and how sure they are: 1 with a full wording, 0.5 with phrases alone."""
    found = license_places(df, **kw).withColumn("named", F.filter("places", lambda p: ~p["full"]))
    label = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("named", lambda p: p["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("named").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        label("named").alias("base_labels"), label("places").alias("labels"),
        F.when(F.exists("places", lambda p: p["full"]), 1.0).when(F.size("places") > 0, 0.5).otherwise(0.0).alias("score"))
