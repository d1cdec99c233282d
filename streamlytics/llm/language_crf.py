"""Language identification with a linear-chain conditional random field.

Every word of a text gets a probability per language. A word's own evidence comes from
features: the word itself (lexicon), its first and last one to three letters (affixes) and
its letter pairs and triples (n-grams). Learned transitions say how likely the language
changes from one word to the next, and forward-backward combines both, so texts that switch
languages are labelled word by word. A text's language is the one with the highest mean
probability over its words.

A score says which of the learned languages fits best, not whether any does, and it is low where
languages mix. What tells junk and other languages apart is how many words are familiar: those
with ``FAMILIAR`` of their features among the learned ones, of whichever language.

Training uses a bounded sample of labelled rows. As each has one language, runs of words from
different rows are joined to sequences that switch.

Scripts without spaces write long runs of letters; such a run counts as several words of up to
``PIECE`` letters, so all of it is scored.

Chains are cut every ``CHAIN`` words, which bounds memory; no word is left out.

Defined cases: texts that are null or hold no letter, and all texts if there is nothing to
learn from, are ``und`` with score 0; repeated rows are labelled one by one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.encoding import text_slices

PIECE = 28
WORD = re.compile(rf"[^\W\d_]{{1,{PIECE}}}")
UNKNOWN = "und"
CHAIN = 128
# Labelled rows to learn from (about as many are drawn), and words taken of each.
SAMPLE_ROWS, SAMPLE_WORDS = 3000, 128
# Rows to learn from of a language with few.
LEAST_ROWS = 100
FEATURES = 1 << 18
ROUNDS = 40
CACHED_WORDS = 400_000
# Share of a familiar word's features that are learned, and the least share of familiar words in a
# text, as part of what nearly all labelled rows have.
FAMILIAR, LEAST_FAMILIAR = 0.8, 0.45


def features(word: str) -> list[int]:
    """Numbers of a lower-case word's features."""
    w = f"^{word}$".encode()
    parts = [b"w" + w, *[b"p" + w[:k] for k in (2, 3, 4)], *[b"s" + w[-k:] for k in (2, 3, 4)],
             *[w[i:i + 2] for i in range(len(w) - 1)], *[w[i:i + 3] for i in range(len(w) - 2)]]
    return [zlib.crc32(p) % FEATURES for p in parts]


def _sums(values: np.ndarray, sizes: list[int]) -> np.ndarray:
    return np.add.reduceat(values, np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64), axis=0)


def familiar_words(learned: np.ndarray, flat: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Whether enough features of each word are learned; ``flat``: the words' features in a row."""
    return _sums(learned[flat].astype(np.int64), sizes) >= FAMILIAR * np.array(sizes)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities per word of ``scores`` (chain, word, label) and expected label changes;
    ``moves``: exponents of the transition weights. Words beyond a chain's length get 0."""
    chains, steps, labels = scores.shape
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a = (ahead[:, t - 1] @ moves) * own[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (own[:, t + 1] * back[:, t + 1]) @ moves.T
        back[:, t] = np.where((t + 1 < lengths)[:, None], b / b.sum(axis=1, keepdims=True), 1)
    inside = np.arange(steps) < lengths[:, None]
    found = ahead * back
    found = found / found.sum(axis=2, keepdims=True) * inside[:, :, None]
    pairs = np.zeros((labels, labels))
    for t in range(1, steps):
        p = ahead[:, t - 1, :, None] * moves * (own[:, t] * back[:, t])[:, None, :]
        pairs += (p / p.sum(axis=(1, 2), keepdims=True))[inside[:, t]].sum(axis=0)
    return found, pairs


@dataclass
class LanguageModel:
    """Weights per feature and language, and per change of language; which features are learned, and
    the share of familiar words that a text in these languages has at least."""

    labels: list[str]
    weights: np.ndarray
    changes: np.ndarray
    learned: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, bool))
    least_familiar: float = 0.0
    known: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None
    familiar: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "table": None, "familiar": None}

    def _rows(self, texts: list[list[str]]) -> np.ndarray:
        """Row in the table of word scores for each word; -1 for words without a letter."""
        if self.table is None or len(self.known) > CACHED_WORDS:
            self.known, self.table, self.familiar = {}, np.zeros((0, len(self.labels)), np.float32), np.zeros(0, bool)
        new = list({w for words in texts for w in words if w not in self.known})
        letters = [w for w in new if any(map(str.isalpha, w))]
        self.known |= dict.fromkeys(new, -1)
        for at in range(0, len(letters), 20_000):
            part = letters[at:at + 20_000]
            own = [features(w) for w in part]
            flat, sizes = np.fromiter((f for fs in own for f in fs), np.int64), [len(fs) for fs in own]
            scores = _sums(self.weights[flat], sizes)
            self.known |= {w: len(self.table) + i for i, w in enumerate(part)}
            self.table = np.concatenate([self.table, scores])
            self.familiar = np.concatenate([self.familiar, familiar_words(self.learned, flat, sizes)])
        return np.fromiter((i for words in texts for i in map(self.known.__getitem__, words)), np.int64, sum(map(len, texts)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its mean probability and the share of familiar words of each text."""
        words = [WORD.findall((t or "").lower()) for t in texts]
        if not self.labels or not any(words):
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        rows, owner = self._rows(words), np.repeat(np.arange(len(texts)), [len(w) for w in words])
        owner, rows = owner[rows >= 0], rows[rows >= 0]
        sizes = np.bincount(owner, minlength=len(texts))
        at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        per_text = -(-sizes // CHAIN)
        chain = np.repeat(np.cumsum(per_text) - per_text, sizes) + at // CHAIN
        total = np.zeros((len(texts), len(self.labels)))
        lengths = np.bincount(chain) if len(chain) else np.zeros(0, int)
        text_of = np.repeat(np.arange(len(texts)), per_text)
        starts = np.cumsum(lengths) - lengths
        for a in range(0, len(lengths), 2048):
            own = slice(a, a + 2048)
            n = lengths[own]
            words_in = slice(int(starts[a]), int(starts[a] + n.sum()))
            scores = np.zeros((len(n), CHAIN, len(self.labels)), np.float32)
            scores[chain[words_in] - a, at[words_in] % CHAIN] = self.table[rows[words_in]]
            found = self._label(scores, n)
            np.add.at(total, text_of[own], found.sum(axis=1))
        share = total / np.maximum(1, sizes)[:, None]
        best = share.argmax(axis=1)
        familiar = np.bincount(owner, self.familiar[rows], len(texts)) / np.maximum(1, sizes)
        return ([self.labels[b] if n else UNKNOWN for b, n in zip(best, sizes)], np.where(sizes > 0, np.minimum(1, share.max(axis=1)), 0), familiar)

    def _label(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        moves = np.exp(self.changes).astype(np.float32)
        own = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2).copy()
        back = np.ones_like(own)
        for t in range(CHAIN - 2, -1, -1):
            b = (own[t + 1] * back[t + 1]) @ moves.T
            b /= b.sum(axis=1, keepdims=True)
            b[t + 1 >= lengths] = 1
            back[t] = b
        ahead = own[0]
        for t in range(CHAIN):
            if t:
                ahead = (ahead @ moves) * own[t]
            ahead = ahead / ahead.sum(axis=1, keepdims=True)
            found = ahead * back[t]
            back[t] = found / found.sum(axis=1, keepdims=True) * (t < lengths)[:, None]
        return back.transpose(1, 0, 2)

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word, or piece of a long one, with its most likely language."""
        words = WORD.findall(text)
        rows, out = self._rows([[w.lower() for w in words]]), []
        for a in range(0, len(words), CHAIN):
            scores = np.zeros((1, CHAIN, len(self.labels)), np.float32)
            part = rows[a:a + CHAIN]
            scores[0, :len(part)] = np.where(part[:, None] >= 0, self.table[part], 0)
            best = self._label(scores, np.array([len(part)]))[0].argmax(axis=1)
            out += [(w, self.labels[b]) for w, b in zip(words[a:a + CHAIN], best)]
        return out


def fit(samples: list[tuple[str, list[str]]], rounds: int = ROUNDS, seed: int = 0) -> LanguageModel:
    """Learn from (language, lower-case words) by gradient steps on the chains' likelihood."""
    labels = sorted({lang for lang, _ in samples})
    if not labels:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    draw, runs, texts = np.random.default_rng(seed), [], [words for _, words in samples if words]
    for lang, words in sorted(samples):
        while words:
            n = int(draw.integers(8, 65))
            runs.append((labels.index(lang), words[:n]))
            words = words[n:]
    stream = [(label, w) for i in draw.permutation(len(runs)) for label, w in [(runs[i][0], w) for w in runs[i][1]]]
    names: dict[str, int] = {}
    word = np.array([names.setdefault(w, len(names)) for _, w in stream])
    truth = np.array([label for label, _ in stream])
    own = [np.array(features(w), np.int32) for w in names]
    sizes, flat = [len(f) for f in own], np.concatenate(own) if own else np.zeros(0, np.int32)
    holder = np.repeat(np.arange(len(own), dtype=np.int32), sizes)
    # A labelled row is judged by what the other rows teach, as a new text would be.
    holders = np.zeros(FEATURES, np.int64)
    for words in texts:
        holders[np.unique(np.concatenate([own[names[w]] for w in set(words)]))] += 1
    taught = familiar_words(holders > 1, flat, sizes)
    least = LEAST_FAMILIAR * float(np.quantile([taught[[names[w] for w in words]].mean() for words in texts], 0.01))
    chains = -(-len(stream) // CHAIN)
    lengths = np.full(chains, CHAIN)
    lengths[-1] = len(stream) - CHAIN * (chains - 1)
    k = len(labels)
    weights, changes = np.zeros((FEATURES, k)), np.zeros((k, k))
    inside = (np.arange(len(stream) - 1) + 1) % CHAIN != 0
    count = len(own)
    del own
    seen = np.bincount((truth[:-1] * k + truth[1:])[inside], minlength=k * k).reshape(k, k)
    right = np.eye(k)[truth]
    speed = [np.full_like(weights, 1e-8), np.full_like(changes, 1e-8)]
    for _ in range(rounds):
        scores = np.zeros((chains * CHAIN, k))
        scores[:len(stream)] = _sums(weights[flat], sizes)[word]
        found, pairs = forward_backward(scores.reshape(chains, CHAIN, k), lengths, np.exp(changes))
        miss = right - found.reshape(-1, k)[:len(stream)]
        per_word = np.stack([np.bincount(word, miss[:, j], count) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, per_word[holder, j], FEATURES) for j in range(k)], axis=1) - 0.01 * weights
        for value, gradient, power in ((weights, slope, speed[0]), (changes, seen - pairs - 0.01 * changes, speed[1])):
            power += gradient ** 2
            value += 0.3 * gradient / np.sqrt(power)
    return LanguageModel(labels, weights.astype(np.float32), changes, holders > 0, least)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on about ``sample_rows`` rows of ``labelled``, but ``LEAST_ROWS`` or more of each
    language that has them, drawn by a hash of their id, and up to ``SAMPLE_WORDS`` words from a
    drawn place in each."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.lit("sample"), id_col).alias("place"), F.xxhash64(id_col).alias("draw"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    total = sum(counts.values())
    shares = [(lang, min(1.0, max(sample_rows / total, LEAST_ROWS / n))) for lang, n in counts.items()]
    cuts = labelled.sparkSession.createDataFrame([(lang, int(share * (1 << 32))) for lang, share in shares], "of string, cut bigint")
    chosen = rows.join(F.broadcast(cuts), F.col("lang") == F.col("of")).where(F.pmod("place", F.lit(1 << 32)) < F.col("cut")).select(
        "lang", "text", F.pmod("draw", F.lit(1 << 32)).alias("draw"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = batch.column(0), []
            for text, draw in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = WORD.findall(text.lower())
                start = draw % max(1, len(own) - SAMPLE_WORDS + 1)
                found.append(own[start:start + SAMPLE_WORDS])
            yield pa.RecordBatch.from_arrays([langs, pa.array(found, pa.list_(pa.string()))], ["lang", "words"])

    sample = chosen.mapInArrow(words, "lang string, words array<string>").collect()
    return fit([(r["lang"], list(r["words"])) for r in sample])


def language(text: Column, model: LanguageModel) -> Column:
    """The text's language, score and share of familiar words as a struct (lang, score, familiar)."""

    def of(texts: pd.Series) -> pd.DataFrame:
        values, langs, scores, familiar = texts.tolist(), [], [], []
        for a, b in text_slices(values):
            found, score, share = model.predict(values[a:b])
            langs += found
            scores += score.tolist()
            familiar += share.tolist()
        return pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float), "familiar": pd.Series(familiar, dtype=float)})

    return F.pandas_udf(of, "lang string, score double, familiar double")(text)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.0, text_col: str = "text", min_familiar: float | None = None,
                    lang_col: str | None = None) -> DataFrame:
    """``docs`` without texts that have no letter, and without those in no language that the model
    knows: with a smaller share of familiar words than ``min_familiar``, by default what the
    labelled rows suggest. Texts that mix known languages stay, unless ``min_score`` is given: their
    scores are low. Rows that carry a label in ``lang_col`` need no judgement and stay, and so do
    all texts where the model has learned nothing, as no row was labelled."""
    least = model.least_familiar if min_familiar is None else min_familiar
    labelled = F.col("row")[lang_col].isNotNull() if lang_col else F.lit(False)
    if not model.labels:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("row"), language(F.col(text_col), model).alias("found"))
    known = (F.col("found.score") >= min_score) & (F.col("found.familiar") >= least)
    return found.where((F.col("found.lang") != UNKNOWN) & (labelled | known)).select("row.*")
