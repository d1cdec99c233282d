"""Mixing sources to target weights when documents may belong to several sources.

Documents with the same set of sources form one pattern. A flow network carries words from
patterns to the sources' quotas: a pattern's first pass over its documents is free, each
further pass costs one more, and the flow of least cost fills the quotas with as little
repetition as it can. Then documents are drawn in the order of a seeded hash: full passes
take all, the last one takes documents until its words are reached.

Only one row per pattern reaches the driver. Sources are the few named collections of a
corpus; more than ``MAX_PATTERNS`` sets of them are an error, not a shorter result.

Defined cases: a null text has no words; rows without a source form a source of their own,
last in order; repeated rows are drawn like others, rows equal in id and text together; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamlytics.llm.common import split_words, written

MAX_PATTERNS = 10_000
# Most passes over a document.
MAX_PASSES = 3
# Times that what is missing of a quota is filled with smaller documents.
FILLS = 3


def share_targets(sizes: dict, weights: dict, total: float, passes: int = MAX_PASSES) -> dict:
    """Words per source: ``total`` by weight, none above ``passes`` times its size; what a
    capped source can't take goes to the others by weight."""
    targets, open_, rest = {}, [s for s in sizes], float(total)
    while open_:
        weight = sum(weights[s] for s in open_)
        over = [s for s in open_ if rest * weights[s] / weight > passes * sizes[s]]
        if not over:
            targets |= {s: rest * weights[s] / weight for s in open_}
            break
        targets |= {s: float(passes * sizes[s]) for s in over}
        rest -= sum(targets[s] for s in over)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(patterns: dict[tuple, int], quotas: dict, passes: int = MAX_PASSES) -> dict[tuple, dict]:
    """Words from each pattern to each of its sources: most words, then least repetition.

    Every augmenting path enters at a pattern and leaves at a quota, and only passes cost,
    so opening the passes one after the other and filling each gives the least cost."""
    flow = {p: dict.fromkeys(p, 0.0) for p in patterns}
    holders: dict = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)
    room, supply = dict(quotas), dict.fromkeys(patterns, 0.0)
    for _ in range(passes):
        for start in patterns:
            supply[start] += patterns[start]
            while supply[start] > 1e-6:
                came, queue, end = {start: None}, deque([start]), None
                while queue and end is None:
                    p = queue.popleft()
                    for s in p:
                        if s in came:
                            continue
                        came[s] = p
                        if room[s] > 1e-6:
                            end = s
                            break
                        for q in holders[s]:  # words of q may move from s to another source
                            if q not in came and flow[q][s] > 1e-6:
                                came[q] = s
                                queue.append(q)
                if end is None:
                    break
                path, node = [], end
                while node is not None:
                    path.append(node)
                    node = came[node]
                steps = path[::-1]  # pattern, source, pattern, ..., source
                amount = min([supply[start], room[end], *[flow[steps[i + 1]][steps[i]] for i in range(1, len(steps) - 1, 2)]])
                for i in range(0, len(steps), 2):
                    flow[steps[i]][steps[i + 1]] += amount
                    if i:
                        flow[steps[i]][steps[i - 1]] -= amount
                supply[start] -= amount
                room[end] -= amount
    return flow


def _cuts(rows: DataFrame, quotas: dict[int, tuple]) -> dict[int, int]:
    """Per pattern the hash up to which its open rows, in hash order, fit its quota.

    ``quotas``: pattern to (words, hash behind which rows are open, largest open size)."""
    spark = rows.sparkSession
    table = F.broadcast(spark.createDataFrame([(p, *q) for p, q in quotas.items()], "p int, quota double, after bigint, most bigint"))
    open_ = rows.join(table, F.col("pattern") == F.col("p")).where("draw > after and size <= most").select("p", "quota", "draw", "size")
    # Sums per slice of the hash range find the slice where the quota ends; only its rows are ordered.
    slices = open_.groupBy("p", "quota", F.shiftright("draw", 48).alias("slice")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("p").orderBy("slice"))
    last = slices.select("p", "quota", "slice", (upto - F.col("size")).alias("before"), upto.alias("upto"))
    edge = last.where("before <= quota").groupBy("p").agg(F.max_by(F.struct("slice", "before"), "slice").alias("e")).select(
        F.col("p").alias("q"), "e.slice", "e.before")
    near = open_.join(F.broadcast(edge), (F.col("p") == F.col("q")) & (F.shiftright("draw", 48) == F.col("slice")))
    sums = near.groupBy("p", "quota", "slice", "before", "draw").agg(F.sum("size").alias("size"))
    fits = F.col("before") + F.sum("size").over(Window.partitionBy("p").orderBy("draw")) <= F.col("quota")
    cut = sums.select("p", "slice", "draw", fits.alias("fits")).groupBy("p", "slice").agg(
        F.max(F.when(F.col("fits"), F.col("draw"))).alias("cut"))
    return {r["p"]: r["cut"] if r["cut"] is not None else (r["slice"] << 48) - 1 for r in cut.collect()}


def _closest(rows: DataFrame, patterns: set[int], rests: dict[int, float]) -> dict[int, int]:
    """Per pattern the hash of the open rows that bring it closest to its quota, if any come closer
    than what is taken so far."""
    table = rows.sparkSession.createDataFrame([(p, rests[p]) for p in patterns], "q int, missing double")
    open_ = rows.join(F.broadcast(table), F.col("pattern") == F.col("q")).where(~F.col("extra") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("missing")))
    sums = open_.groupBy("q", "missing", "draw").agg(F.sum("size").alias("size")).where(F.col("size") < 2 * F.col("missing"))
    closest = sums.groupBy("q").agg(F.min(F.struct(F.abs(F.col("size") - F.col("missing")), "draw")).alias("best"))
    return {r["q"]: r["best"]["draw"] for r in closest.collect()}


def mix(docs: DataFrame, weights: dict | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: ``id``, ``text_hash``, ``sources``, ``size`` in words, ``copies`` to
    take, and for its first source ``source_size`` and ``target``.

    ``source_col`` holds a source or an array of them. ``weights`` by source; by default the
    sources in code point order weigh 1, 2, 3, repeating."""
    spark = docs.sparkSession
    source = F.col(source_col)
    if docs.schema[source_col].dataType.typeName() != "array":
        source = F.array(source)
    source = F.when(F.size(source) > 0, F.array_sort(F.array_distinct(source))).otherwise(F.array(F.lit(None).cast("string")))
    rows = written(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), source.alias("sources"),
        F.size(split_words(F.col(text_col))).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")), "mix")
    found = rows.groupBy("sources").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} sets of sources; name the collections that documents come from")
    names = sorted({s for r in found for s in r["sources"]}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    patterns = {tuple(number[s] for s in r["sources"]): r["size"] for r in found}
    sizes = {i: sum(n for p, n in patterns.items() if i in p) for i in number.values()}
    targets = share_targets(sizes, {i: weights[s] if weights else i % 3 + 1 for s, i in number.items()}, sum(patterns.values()))
    flow = route(patterns, targets)

    plans = []
    for i, (p, size) in enumerate(patterns.items()):
        words = sum(flow[p].values())
        full = min(MAX_PASSES, int(words / size + 1e-9)) if size else 0
        plans.append((i, [names[s] for s in p], full, max(0.0, words - full * size), sizes[p[0]], targets[p[0]]))
    table = F.broadcast(spark.createDataFrame(plans, "pattern int, of array<string>, passes int, rest double, source_size bigint, target double"))
    known = rows.join(table, F.col("sources") == F.col("of")).drop("of")

    # What the last drawn document leaves of a quota is filled with smaller ones behind it, and in
    # the end with one that exceeds it if that comes closer.
    quotas = {i: (rest, -(1 << 63), (1 << 63) - 1) for i, _, _, rest, _, _ in plans if rest >= 1}
    rules: dict[int, list] = {i: [] for i in quotas}
    rests = {i: rest for i, (rest, *_) in quotas.items()}
    for _ in range(FILLS):
        if not quotas:
            break
        cuts = _cuts(known, quotas)
        for i, cut in cuts.items():
            rules[i].append((quotas[i][1], cut, quotas[i][2]))
        taken = {r["pattern"]: r["words"] for r in _with_extra(known, rules).where("extra").groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
        rests = {i: rest - taken.get(i, 0) for i, _, _, rest, _, _ in plans}
        quotas = {i: (rests[i], cuts[i], int(rests[i])) for i in cuts if rests[i] >= 1}
    for i, draw in _closest(_with_extra(known, rules), {i for i in rules if rests[i] >= 1}, rests).items():
        rules[i].append((draw - 1, draw, (1 << 63) - 1))
    return _with_extra(known, rules).select("id", "text_hash", "sources", "size", (F.col("passes") + F.col("extra").cast("int")).alias("copies"),
                                            "source_size", "target")


def _with_extra(rows: DataFrame, rules: dict[int, list]) -> DataFrame:
    """``rows`` with ``extra``: whether the last pass takes the row, by its pattern's rules
    (after, upto, largest size)."""
    table = rows.sparkSession.createDataFrame(list(rules.items()), "p int, rules array<struct<after:bigint,upto:bigint,most:bigint>>")
    taken = F.exists("rules", lambda r: (F.col("draw") > r["after"]) & (F.col("draw") <= r["upto"]) & (F.col("size") <= r["most"]))
    return rows.join(F.broadcast(table), F.col("pattern") == F.col("p"), "left").withColumn("extra", F.coalesce(taken, F.lit(False)))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **kw) -> DataFrame:
    """``docs`` as mixed: each row as often as it is taken; columns unchanged."""
    chosen = mix(docs, id_col=id_col, text_col=text_col, **kw).where("copies > 0").groupBy("id", "text_hash").agg(F.max("copies").alias("copies")).select(
        F.struct("id", "text_hash").alias("key"), "copies")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("own"))
    return (rows.join(chosen, F.col("own") == F.col("key"))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def mix_report(docs: DataFrame, id_col: str = "doc_id", **kw) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken of it."""
    return mix(docs, id_col=id_col, **kw).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
