"""Table functions for SQL, in Python.

After ``register(spark)`` any query can call

* ``sentences(text)``: the sentences of a text, for a lateral join;
* ``value_runs(TABLE(t), key, position, value)``: per ``key`` and in the order of ``position``,
  the stretches in which ``value`` stays the same. The arguments name columns of the table, and
  the function takes its partitioning, order and column types from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn

SENTENCE_END = re.compile(r"[.!?]+")


class Sentences:
    """Text between ``.``, ``!`` or ``?`` marks, stripped and numbered from 0; none for null."""

    def eval(self, text: str) -> Iterator[tuple]:
        parts = (part.strip() for part in SENTENCE_END.split(text or ""))
        for number, sentence in enumerate(part for part in parts if part):
            yield number, sentence, len(sentence.split())


class ValueRuns:
    """Stretches of equal values; nulls equal each other. One run is held at a time."""

    @staticmethod
    def analyze(rows: AnalyzeArgument, key: AnalyzeArgument, position: AnalyzeArgument, value: AnalyzeArgument) -> AnalyzeResult:
        kind = {name: rows.dataType[name].dataType for name in (key.value, position.value, value.value)}
        columns = {"key": kind[key.value], "value": kind[value.value], "first": kind[position.value], "last": kind[position.value], "n": LongType()}
        return AnalyzeResult(StructType([StructField(name, own) for name, own in columns.items()]),
                             partitionBy=[PartitioningColumn(key.value)], orderBy=[OrderingColumn(position.value)])

    def __init__(self):
        self.run = None

    def eval(self, row: Row, key: str, position: str, value: str) -> Iterator[tuple]:
        if self.run and self.run[1] == row[value]:
            self.run[3:] = row[position], self.run[4] + 1
            return
        if self.run:
            yield tuple(self.run)
        self.run = [row[key], row[value], row[position], row[position], 1]

    def terminate(self) -> Iterator[tuple]:
        if self.run:
            yield tuple(self.run)


def register(spark: SparkSession) -> None:
    """Make the functions known to the session's SQL."""
    spark.udtf.register("sentences", udtf(Sentences, returnType="sentence_no int, sentence string, words int"))
    spark.udtf.register("value_runs", udtf(ValueRuns))
