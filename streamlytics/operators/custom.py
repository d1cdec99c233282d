"""Callers' own logic: per-row maps and predicates, flat maps, ordered folds, mergeable
aggregates and window functions.

Everything built in runs JVM-side; these are the Python paths, all Arrow-batched:

* ``map_udf``       a vectorised per-batch function with per-task setup
                    (iterator ``pandas_udf``), as a column or a predicate;
* ``flat_map``      zero or more output rows per input row (``mapInPandas``);
* ``ordered_fold``  a caller's fold per key in arrival order, emitting every step. The
                    rows are range-sorted within partitions and streamed through the
                    fold batch by batch, carrying state across batches, so a key of any
                    size needs no more memory than one Arrow batch;
* ``aggregate_udaf``  create/add/merge/result: accumulators are built per partition
                    and key (map side), shuffled as one row per partition and key, then
                    merged, so a hot key costs one small row per partition;
* ``window_udf``    a caller's function of (key, window bounds, all rows of the window).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType


def map_udf(df: DataFrame, fn: Callable[..., pd.Series], inputs: list[str], output: str,
            return_type: str, setup: Callable[[], Any] | None = None) -> DataFrame:
    """Add ``output = fn(context, *input_series)`` computed per Arrow batch, with
    ``context = setup()`` run once per task (load a model, build a lookup table)."""
    if len(inputs) == 1:
        @pandas_udf(return_type)
        def apply_one(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            context = setup() if setup else None
            for series in batches:
                yield fn(context, series)
        udf = apply_one
    else:
        @pandas_udf(return_type)
        def apply_many(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            context = setup() if setup else None
            for columns in batches:
                yield fn(context, *columns)
        udf = apply_many
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


def filter_udf(df: DataFrame, predicate: Callable[..., pd.Series], inputs: list[str],
               setup: Callable[[], Any] | None = None) -> DataFrame:
    """Keep rows where the caller's vectorised predicate is true."""
    flagged = map_udf(df, predicate, inputs, "__keep", "boolean", setup)
    return flagged.where(F.col("__keep")).drop("__keep")


def flat_map(df: DataFrame, fn: Callable[[Any], Any], schema: str | StructType,
             setup: Callable[[], Any] | None = None) -> DataFrame:
    """Zero or more output rows per input row: ``fn(context, row)`` yields tuples in the
    order of ``schema``; rows are handed over as named tuples, batch by batch."""
    names = [f.name for f in (schema.fields if isinstance(schema, StructType)
                              else df.sparkSession.createDataFrame([], schema).schema.fields)]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup() if setup else None
        for batch in batches:
            out = [t for row in batch.itertuples(index=False) for t in fn(context, row)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(apply, schema)


def ordered_fold(df: DataFrame, keys: list[str], order: list[str],
                 init: Callable[[tuple], Any], step: Callable[[Any, Any], tuple[Any, tuple]],
                 schema: str, partitions: int | None = None) -> DataFrame:
    """Apply ``step(state, row) -> (state, output_tuple)`` to each key's rows in
    ``order``, starting from ``init(key)``; one output row per input row.

    Rows are hash-partitioned by key and sorted within partitions (Spark's external
    sort spills), then streamed through the fold; state carries across Arrow batches.
    """
    laid_out = (df.repartition(partitions, *keys) if partitions else df.repartition(*keys)) \
        .sortWithinPartitions(*keys, *order)
    key_count = len(keys)
    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema.fields]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                key = tuple(row[:key_count])
                if key != current:
                    current, state = key, init(key)
                state, emitted = step(state, row)
                out.append(emitted)
            yield pd.DataFrame.from_records(out, columns=names)

    return laid_out.select(*keys, *[c for c in df.columns if c not in keys]).mapInPandas(apply, schema)


@dataclass
class Aggregate:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, rows: DataFrame) -> acc``
    (vectorised over a chunk of one group's rows), ``merge(a, b) -> acc``,
    ``result(acc) -> tuple``. Accumulators are tuples matching ``acc_schema``."""

    create: Callable[[], tuple]
    add: Callable[[tuple, pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]
    result: Callable[[tuple], tuple]
    acc_schema: str
    result_schema: str


def aggregate_udaf(df: DataFrame, keys: list[str], agg: Aggregate, held_keys: int = 100_000) -> DataFrame:
    """Per key: partial accumulators per partition, then merged per key. A task passes its
    accumulators on once it holds ``held_keys`` of them."""
    spark = df.sparkSession
    key_fields = [f for f in df.schema.fields if f.name in keys]
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    acc_names = [f.name for f in spark.createDataFrame([], agg.acc_schema).schema.fields]
    partial_schema = f"{key_ddl}, {agg.acc_schema}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame():
            return pd.DataFrame.from_records([(*k, *a) for k, a in accs.items()], columns=[*keys, *acc_names])

        accs: dict = {}
        for batch in batches:
            for key, rows in batch.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                accs[key] = agg.add(accs[key] if key in accs else agg.create(), rows)
            if len(accs) >= held_keys:  # keys seen again start over; the merge adds the parts up
                yield frame()
                accs = {}
        if accs:
            yield frame()

    result_names = [f.name for f in spark.createDataFrame([], agg.result_schema).schema.fields]
    out_names = [*keys, *result_names]
    key_count = len(keys)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Merge each key's partial accumulators; rows arrive sorted by key, and
        accumulators are plain tuples, so records are merged without per-group frames."""
        current, acc, out = None, None, []
        for batch in batches:
            for record in batch.itertuples(index=False, name=None):
                key, part = record[:key_count], record[key_count:]
                if key != current:
                    if current is not None:
                        out.append((*current, *agg.result(acc)))
                    current, acc = key, agg.merge(agg.create(), part)
                else:
                    acc = agg.merge(acc, part)
            if out:
                yield pd.DataFrame.from_records(out, columns=out_names)
                out = []
        if current is not None:
            yield pd.DataFrame.from_records([(*current, *agg.result(acc))], columns=out_names)

    out_schema = f"{key_ddl}, {agg.result_schema}"
    partials = df.mapInPandas(partial, partial_schema)
    return (partials.repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, *acc_names).mapInPandas(final, out_schema))


def window_udf(df: DataFrame, keys: list[str], time: str, size: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str, columns: list[str] | None = None, together: str | None = None, buckets: int = 1) -> DataFrame:
    """Call ``fn(rows)`` with all rows of a key's tumbling window (columns: keys,
    ``window_start``, ``window_end``, the rest); it returns any number of rows.

    With many small windows a call each is slow. ``together``, a multiple of ``size``, hands
    over all whole windows of that much time at once, for one of ``buckets`` hash buckets of
    keys; ``fn`` then groups them itself. Choose both so that a group fits a task."""
    w = F.window(time, size)
    cols = columns or [c for c in df.columns if c not in keys]
    framed = df.select(*keys, w.start.alias("window_start"), w.end.alias("window_end"), *cols)
    if together is None:
        return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)
    groups = F.window("window_start", together).start, F.pmod(F.xxhash64(*keys), F.lit(buckets))
    return framed.groupBy(*groups).applyInPandas(lambda rows: fn(rows), schema)
