"""Per-key running operators on streams, one output row per input row.

Spark rejects analytic windows on streams and an update-mode ``groupBy`` emits one
row per key per micro-batch, not one per record. These operators use
``applyInPandasWithState``: per key and micro-batch, the key's rows (possibly in
several Arrow chunks, in no particular order) are gathered, sorted by the arrival
column and folded with vectorised pandas operations, continuing from the state stored
in the checkpoint. Order across micro-batches is the order files land in.

A key's rows in one micro-batch are bounded by the batch size (``maxFilesPerTrigger``
/ ``maxOffsetsPerTrigger``), so a hot key costs one bounded group per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupStateTimeout


def _gather(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="mergesort", ignore_index=True)


def keyed_fold(stream: DataFrame, keys: list[str], order: list[str],
               step: Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]],
               output_schema: str, state_schema: str) -> DataFrame:
    """Run ``step(key, sorted_rows, state) -> (output_rows, new_state)`` per key and
    micro-batch, with ``state`` None for a new key. Output in append mode."""

    def apply(key, chunks, state):
        rows = _gather(chunks, order)
        if rows.empty:
            return
        previous = state.get if state.exists else None
        out, new_state = step(key, rows, previous)
        state.update(new_state)
        if len(out):
            yield out

    return stream.groupBy(*keys).applyInPandasWithState(
        apply, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_count_stream(stream: DataFrame, key: str, order: list[str], out_cols: list[str],
                         name: str = "count") -> DataFrame:
    """After every row, the number of rows of its key so far."""
    def step(_key, rows, state):
        start = state[0] if state else 0
        rows[name] = start + pd.RangeIndex(1, len(rows) + 1)
        return rows[out_cols + [name]], (int(start + len(rows)),)

    schema_of = dict(stream.dtypes)
    output = ", ".join(f"{c} {schema_of[c]}" for c in out_cols) + f", {name} bigint"
    return keyed_fold(stream, [key], order, step, output, "n bigint")


def course_totals_stream(stream: DataFrame) -> DataFrame:
    """Per student: the first record unchanged, later ones ``Sum`` with the total so far."""
    def step(_key, rows, state):
        n0, s0 = state if state else (0, 0)
        scores = rows["score"].astype("int64")
        totals = s0 + scores.cumsum()
        first = (n0 + pd.RangeIndex(1, len(rows) + 1)) == 1
        out = pd.DataFrame({
            "seq": rows["seq"].astype("int64"),
            "student_id": rows["student_id"].astype("int64"),
            "course": rows["course"].where(first, "Sum"),
            "score": totals.where(~first, scores),
        })
        return out, (int(n0 + len(rows)), int(totals.iloc[-1]))

    return keyed_fold(stream, ["student_id"], ["seq"], step,
                      "seq bigint, student_id bigint, course string, score bigint",
                      "n bigint, total bigint")


def best_record_stream(stream: DataFrame) -> DataFrame:
    """Per student, after every record, the record with the highest score so far; the
    earliest wins ties (a later record must be strictly higher to replace it)."""
    def step(_key, rows, state):
        scores = rows["score"].to_numpy(dtype="int64")
        before = state[2] if state else np.iinfo("int64").min
        # a row becomes the best when it beats every earlier score (state included)
        earlier_max = np.maximum.accumulate(np.concatenate([[before], scores]))[:-1]
        newest = np.where(scores > earlier_max, np.arange(len(scores)), -1)
        pick = np.maximum.accumulate(newest)
        from_state = pick < 0
        pick = np.where(from_state, 0, pick)
        best_seq = np.where(from_state, state[0] if state else 0, rows["seq"].to_numpy()[pick])
        best_score = np.where(from_state, before, scores[pick])
        courses = rows["course"].to_numpy(dtype=object)[pick]
        if state:
            courses = np.where(from_state, state[1], courses)
        out = pd.DataFrame({"seq": rows["seq"].astype("int64"),
                            "student_id": rows["student_id"].astype("int64"),
                            "best_seq": best_seq.astype("int64"),
                            "best_course": courses,
                            "best_score": best_score.astype("int32")})
        last = out.iloc[-1]
        return out, (int(last["best_seq"]), last["best_course"], int(last["best_score"]))

    return keyed_fold(stream, ["student_id"], ["seq"], step,
                      "seq bigint, student_id bigint, best_seq bigint, best_course string, best_score int",
                      "seq bigint, course string, score int")


def pair_means_stream(stream: DataFrame, size: int = 2) -> DataFrame:
    """Per key, the mean of every ``size`` consecutive values; a leftover value waits
    in state (count and partial sum) for the next micro-batch."""
    def step(key, rows, state):
        n0, s0 = state if state else (0, 0)
        values = rows["v"].to_numpy(dtype="int64")
        positions = n0 + np.arange(1, len(values) + 1)
        blocks = (positions - 1) // size + 1
        sums = pd.Series(values).groupby(blocks).sum()
        first = n0 // size + 1
        if first in sums.index:
            sums.loc[first] += s0
        total = n0 + len(values)
        full = sums[sums.index * size <= total]
        out = pd.DataFrame({"k": np.full(len(full), key[0], dtype="int64"),
                            "block": full.index.to_numpy().astype("int32"),
                            "avg_v": full.to_numpy().astype("float64") / size})
        partial = int(sums.iloc[-1]) if total % size else 0
        return out, (int(total), partial)

    return keyed_fold(stream, ["k"], ["seq"], step, "k bigint, block int, avg_v double",
                      "n bigint, partial bigint")


def state_machine_stream(stream: DataFrame, keys: list[str], order: list[str],
                         init: Callable[[tuple], tuple], step: Callable[[tuple, object], tuple],
                         output_schema: str, state_schema: str) -> DataFrame:
    """Run a caller's per-key state machine over a stream.

    ``step(state, row) -> (state, outputs)`` sees the key's rows one by one in
    ``order`` (as named tuples) and returns its new state (a tuple matching
    ``state_schema``) and a list of output tuples (matching ``output_schema``).
    ``init(key)`` gives a new key's first state. The state is kept in the checkpoint,
    so it persists across micro-batches and restarts.
    """
    names = [part.split()[0] for part in output_schema.split(",")]

    def fold(key, rows, state):
        current = tuple(state) if state is not None else init(key)
        out = []
        for row in rows.itertuples(index=False):
            current, emitted = step(current, row)
            out.extend(emitted)
        return pd.DataFrame.from_records(out, columns=names), tuple(current)

    return keyed_fold(stream, keys, order, fold, output_schema, state_schema)


def count_average_step(size: int = 2):
    """A state machine keeping (count, sum): every ``size``-th value emits the mean of
    the last ``size`` values and resets; a leftover value stays in state."""
    def step(state, row):
        count, total = state[0] + 1, state[1] + int(row.v)
        if count == size:
            return (0, 0), [(int(row.k), int(row.seq), total / size)]
        return (count, total), []
    return step


# Bucketed keys --------------------------------------------------------------------
#
# With many small keys per micro-batch, one Python call per key dominates. These
# variants group keys into ``buckets`` hash buckets: one call per bucket, in which the
# per-key work is vectorised with pandas group operations. The state is a map from hash
# slots to the few keys in each: every entry costs a round trip to the state store, so many
# keys share one, and a micro-batch reads and writes the slots of its own keys only. It
# needs ``keyed_state`` around the start of the query.

# Slots of each bucket.
SLOTS = 256


@contextmanager
def keyed_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which map state and timers need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


class _BucketStep(StatefulProcessor):
    """Calls ``step`` with a bucket's rows of one micro-batch and the state of their keys."""

    def __init__(self, step: Callable, keys: list[tuple[str, str]], fields: list[tuple[str, str]], order: list[str]):
        self.step, self.types, self.order = step, keys + fields, order
        self.keys = [name for name, _ in keys]
        self.schema = ", ".join(f"{name} array<{kind}>" for name, kind in self.types)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getMapState("known", "slot int", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = _gather(rows, self.keys + self.order)
        if rows.empty:
            return
        own = rows[[*self.keys, "slot_of_key"]].drop_duplicates()
        slots = dict(zip(zip(*(_plain(own[name], kind) for name, kind in self.types[:len(self.keys)])), own["slot_of_key"].tolist()))
        stored = {slot: self._entries(slot) for slot in set(slots.values())}
        previous = pd.DataFrame([(*k, *stored[slot][k]) for k, slot in slots.items() if k in stored[slot]], columns=[name for name, _ in self.types])
        out, state = self.step(rows, previous)
        for record in zip(*(_plain(state[name], kind) for name, kind in self.types)):
            k = record[:len(self.keys)]
            stored[slots[k]][k] = record[len(self.keys):]
        for slot, entries in stored.items():
            self.known.updateValue((slot,), tuple(map(list, zip(*(k + value for k, value in entries.items())))))
        if len(out):
            yield out

    def _entries(self, slot: int) -> dict[tuple, tuple]:
        """The keys of a slot with their state."""
        columns, n = self.known.getValue((slot,)), len(self.keys)
        return {record[:n]: record[n:] for record in zip(*columns)} if columns else {}

    def close(self) -> None:
        pass


def _bucket_fold(stream: DataFrame, keys: list[str], order: list[str], buckets: int,
                 step: Callable[[pd.DataFrame, pd.DataFrame], tuple[pd.DataFrame, pd.DataFrame]],
                 output_schema: str, state_fields: list[tuple[str, str]]) -> DataFrame:
    """``step(rows, previous) -> (output, new_state)``; rows are sorted by keys then
    order; ``previous`` / ``new_state`` are frames with one row for each key of these
    rows that has state (columns: the keys and the ``state_fields``)."""
    types = dict(stream.dtypes)
    code = F.xxhash64(*keys)
    bucketed = stream.withColumns({"__bucket": F.pmod(code, F.lit(buckets)), "slot_of_key": F.pmod(F.shiftrightunsigned(code, 40), F.lit(SLOTS)).cast("int")})
    return bucketed.groupBy("__bucket").transformWithStateInPandas(
        _BucketStep(step, [(k, types[k]) for k in keys], state_fields, order), output_schema, "append", "none")


_NUMPY_KINDS = {"bigint": "int64", "int": "int32", "double": "float64"}


def _plain(column: pd.Series, kind: str) -> list:
    """A state column as a list of plain Python values."""
    if kind in _NUMPY_KINDS:
        return column.astype(_NUMPY_KINDS[kind]).tolist()
    return [None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v) for v in column]


def _previous(rows: pd.DataFrame, previous: pd.DataFrame, key: str, column: str, default):
    lookup = dict(zip(previous[key], previous[column])) if len(previous) else {}
    return rows[key].map(lookup).fillna(default) if lookup else pd.Series(default, index=rows.index)


def bucketed_running_count(stream: DataFrame, key: str, order: list[str], out_cols: list[str],
                           buckets: int, name: str = "count") -> DataFrame:
    """``running_count_stream`` with bucketed state."""
    types = dict(stream.dtypes)

    def step(rows, previous):
        before = _previous(rows, previous, key, "n", 0).astype("int64")
        rows[name] = before + rows.groupby(key, sort=False).cumcount() + 1
        totals = rows.groupby(key, sort=False)[name].max()
        return rows[out_cols + [name]], totals.rename("n").reset_index()

    output = ", ".join(f"{c} {types[c]}" for c in out_cols) + f", {name} bigint"
    return _bucket_fold(stream, [key], order, buckets, step, output, [("n", "bigint")])


def bucketed_course_totals(stream: DataFrame, buckets: int) -> DataFrame:
    """``course_totals_stream`` with bucketed state."""
    def step(rows, previous):
        g = rows.groupby("student_id", sort=False)
        n = _previous(rows, previous, "student_id", "n", 0).astype("int64") + g.cumcount() + 1
        total = _previous(rows, previous, "student_id", "total", 0).astype("int64") \
            + g["score"].cumsum().astype("int64")
        first = n == 1
        out = pd.DataFrame({"seq": rows["seq"].astype("int64"),
                            "student_id": rows["student_id"].astype("int64"),
                            "course": rows["course"].where(first, "Sum"),
                            "score": total.where(~first, rows["score"].astype("int64"))})
        last = pd.DataFrame({"student_id": rows["student_id"], "n": n, "total": total}) \
            .groupby("student_id", sort=False).last()
        return out, last.reset_index()

    return _bucket_fold(stream, ["student_id"], ["seq"], buckets, step,
                        "seq bigint, student_id bigint, course string, score bigint",
                        [("n", "bigint"), ("total", "bigint")])


def bucketed_best_record(stream: DataFrame, buckets: int, largest: bool = True) -> DataFrame:
    """``best_record_stream`` with bucketed state: the state's best record of each key
    leads the key's rows, then a grouped running maximum picks the earliest record
    holding each new maximum. Without ``largest``, the record with the lowest score."""
    sign = 1 if largest else -1

    def step(rows, previous):
        batch = rows[["student_id", "seq", "course", "score"]].assign(__carried=False)
        if len(previous):
            carried = previous.rename(columns={"best_seq": "seq", "best_course": "course",
                                               "best_score": "score"})
            batch = pd.concat([carried.assign(__carried=True), batch], ignore_index=True)
            batch = batch.sort_values(["student_id", "__carried", "seq"], ascending=[True, False, True],
                                      kind="mergesort", ignore_index=True)
        score = batch["score"].astype("int64") * sign
        g = score.groupby(batch["student_id"], sort=False)
        earlier = g.cummax().groupby(batch["student_id"], sort=False).shift()
        fresh = earlier.isna() | (score > earlier)
        pick = pd.Series(np.where(fresh, np.arange(len(batch)), np.nan)) \
            .groupby(batch["student_id"].to_numpy(), sort=False).ffill().astype("int64").to_numpy()
        best = pd.DataFrame({"student_id": batch["student_id"].astype("int64"),
                             "seq": batch["seq"].astype("int64"),
                             "best_seq": batch["seq"].to_numpy()[pick].astype("int64"),
                             "best_course": batch["course"].to_numpy()[pick],
                             "best_score": (score * sign).to_numpy()[pick].astype("int32"),
                             "__carried": batch["__carried"]})
        out = best[~best["__carried"]].drop(columns="__carried")
        last = best.groupby("student_id", sort=False)[["best_seq", "best_course", "best_score"]].last()
        return out[["seq", "student_id", "best_seq", "best_course", "best_score"]], last.reset_index()

    return _bucket_fold(stream, ["student_id"], ["seq"], buckets, step,
                        "seq bigint, student_id bigint, best_seq bigint, best_course string, best_score int",
                        [("best_seq", "bigint"), ("best_course", "string"), ("best_score", "int")])


def bucketed_pair_means(stream: DataFrame, buckets: int, size: int = 2) -> DataFrame:
    """``pair_means_stream`` with bucketed state (count and partial sum per key)."""
    def step(rows, previous):
        g = rows.groupby("k", sort=False)
        n0 = _previous(rows, previous, "k", "n", 0).astype("int64")
        s0 = _previous(rows, previous, "k", "partial", 0).astype("int64")
        position = n0 + g.cumcount() + 1
        block = (position - 1) // size + 1
        # the carried partial sum belongs to the key's first block of this batch
        first_of_key = g.cumcount() == 0
        value = rows["v"].astype("int64") + s0.where(first_of_key & (n0 % size != 0), 0)
        frame = pd.DataFrame({"k": rows["k"].astype("int64"), "block": block, "value": value,
                              "total": n0 + g["v"].transform("size")})
        sums = frame.groupby(["k", "block"], sort=False).agg(s=("value", "sum"), total=("total", "first"))
        sums = sums.reset_index()
        full = sums[sums["block"] * size <= sums["total"]]
        out = pd.DataFrame({"k": full["k"].astype("int64"), "block": full["block"].astype("int32"),
                            "avg_v": full["s"].astype("float64") / size})
        tail = sums.groupby("k", sort=False).last()
        last = pd.DataFrame({"n": tail["total"].astype("int64"),
                             "partial": np.where(tail["total"] % size != 0, tail["s"], 0).astype("int64")},
                            index=tail.index)
        return out, last.reset_index()

    return _bucket_fold(stream, ["k"], ["seq"], buckets, step, "k bigint, block int, avg_v double",
                        [("n", "bigint"), ("partial", "bigint")])


def bucketed_running_values(stream: DataFrame, buckets: int) -> DataFrame:
    """After every row (``seq, k, v``), the sum, largest and smallest value of its key so far;
    null values are skipped, and a key without any other value yet has nulls."""
    low, high = np.iinfo("int64").min, np.iinfo("int64").max
    parts = {"running_sum": (0, "cumsum", np.add), "running_max": (low, "cummax", np.maximum), "running_min": (high, "cummin", np.minimum)}

    def step(rows, previous):
        keys = rows["k"].astype("int64")
        known = previous.set_index("k")

        def upto(values, name, start, fold, merge):
            before = known[name].reindex(keys, fill_value=start).to_numpy("int64")
            return merge(getattr(pd.Series(values).groupby(keys.to_numpy()), fold)().to_numpy("int64"), before)

        seen, v = rows["seen"].to_numpy("int64"), rows["v"].to_numpy("int64")
        n = upto(seen, "n", 0, "cumsum", np.add)
        found = {name: upto(np.where(seen > 0, v, start), name, start, fold, merge) for name, (start, fold, merge) in parts.items()}
        state = pd.DataFrame({"k": keys, "n": n, **found}).groupby("k", sort=False, as_index=False).last()
        out = pd.DataFrame({"seq": rows["seq"], "k": keys, **{
            name: pd.arrays.IntegerArray(values, n == 0) for name, values in found.items()}})
        return out, state

    rows = stream.select("seq", "k", F.coalesce("v", F.lit(0)).cast("bigint").alias("v"), F.col("v").isNotNull().cast("int").alias("seen"))
    return _bucket_fold(rows, ["k"], ["seq"], buckets, step, "seq bigint, k bigint, running_sum bigint, running_max bigint, running_min bigint",
                        [("n", "bigint"), *[(name, "bigint") for name in parts]])
