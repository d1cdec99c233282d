"""Keyed-value jobs over ``key_values`` (``seq, k, v``) and exam scores
(``seq, student_id, course, score``), all in arrival (``seq``) order.

Running aggregates go through ``operators.running``, which splits hot keys into
blocks, so a key holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.operators.layout import route
from streamlytics.operators.running import (DEFAULT_ROWS_PER_BLOCK, count_window_avg, running, running_max_by,
                                            running_min_by, running_reduce)
from streamlytics.tables import load


def totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("k").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("rows"))


def running_value(pairs: DataFrame, kind: str, name: str,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    return running(pairs.select("seq", "k", "v"), ["k"], ["seq"], {name: (kind, F.col("v"))},
                   rows_per_block=rows_per_block).select("seq", "k", name)


def count_window_means(pairs: DataFrame, size: int = 2,
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per key, the mean of each consecutive block of ``size`` non-null values in
    arrival order; a final incomplete block gives nothing."""
    return count_window_avg(pairs.select("seq", "k", "v"), ["k"], "v", ["seq"], size, "avg_v",
                            rows_per_block=rows_per_block).select("k", "block", "avg_v")


def course_totals(scores: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per student: the first row as is, later rows relabelled ``Sum`` with the total so far."""
    kept = scores.where(F.col("score").isNotNull()).select("seq", "student_id", "course", "score")
    return running_reduce(kept, ["student_id"], ["seq"], ["score"], label="course",
                          rows_per_block=rows_per_block)


def record_so_far(scores: DataFrame, best: bool, prefix: str,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per student, after every record, the whole record with the highest (``best``)
    or lowest score so far; the earliest record wins ties."""
    kept = scores.select("seq", "student_id", "course", "score")
    pick = running_max_by if best else running_min_by
    out = pick(kept, ["student_id"], "score", ["seq"], ["seq", "course", "score"], prefix,
               rows_per_block=rows_per_block)
    return out.select("seq", "student_id", f"{prefix}_seq", f"{prefix}_course", f"{prefix}_score")


# Routing rule of exam rows: exactly 'english' to 0, exactly 'math' to 1, else 2.
def course_partition(course="course"):
    c = F.col(course)
    return F.when(c == "english", 0).when(c == "math", 1).otherwise(2)


def routed_scores(scores: DataFrame) -> DataFrame:
    return route(scores.withColumn("partition", course_partition()), 3, "partition")


# Jobs over a folder of tables -------------------------------------------------------

def _pairs(spark, base_dir):
    return load(spark, base_dir, "key_values")


def _scores(spark, base_dir):
    return load(spark, base_dir, "exam_scores")


def key_totals(spark, base_dir):
    """Final sum and row count per key."""
    return totals(_pairs(spark, base_dir))


def running_value_sum(spark, base_dir):
    """Per key, the sum of values so far after every row."""
    return running_value(_pairs(spark, base_dir), "sum", "running_sum")


def running_value_max(spark, base_dir):
    """Per key, the largest value so far after every row."""
    return running_value(_pairs(spark, base_dir), "max", "running_max")


def running_value_min(spark, base_dir):
    """Per key, the smallest value so far after every row."""
    return running_value(_pairs(spark, base_dir), "min", "running_min")


def increment_values(spark, base_dir):
    """Every pair's value plus one."""
    return _pairs(spark, base_dir).select("seq", "k", (F.col("v") + 1).alias("v_plus_one"))


def filter_values_above(spark, base_dir, threshold: int = 3):
    """Pairs whose value is above 3."""
    return _pairs(spark, base_dir).where(F.col("v") > threshold).select("seq", "k", "v")


def count_window_average(spark, base_dir):
    """Per key, the mean of every two consecutive values."""
    return count_window_means(_pairs(spark, base_dir), 2)


def course_score_totals(spark, base_dir):
    """Per student, running score totals; later rows labelled Sum."""
    return course_totals(_scores(spark, base_dir))


def best_score_so_far(spark, base_dir):
    """Per student, the record with the highest score so far."""
    return record_so_far(_scores(spark, base_dir), True, "best")


def worst_score_so_far(spark, base_dir):
    """Per student, the record with the lowest score so far."""
    return record_so_far(_scores(spark, base_dir), False, "worst")


def route_scores_by_course(spark, base_dir):
    """Exam rows placed in partitions by course rule (english 0, math 1, else 2)."""
    return routed_scores(_scores(spark, base_dir)).select(
        "seq", "student_id", "course", "score", "partition")


def route_partition_profile(spark, base_dir):
    """Rows landed per partition under the course routing rule."""
    return _scores(spark, base_dir).groupBy(course_partition().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


# DuckDB SQL of the expected results over the same tables, used by the tests

KEY_TOTALS_SQL = "SELECT k, sum(v)::BIGINT AS total, count(*)::BIGINT AS rows FROM key_values GROUP BY k"


def _running_value_sql(agg: str, name: str) -> str:
    return f"""
SELECT seq, k, {agg}(v) OVER (PARTITION BY k ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS {name}
FROM key_values
"""


RUNNING_SUM_SQL = _running_value_sql("sum", "running_sum")
RUNNING_MAX_SQL = _running_value_sql("max", "running_max")
RUNNING_MIN_SQL = _running_value_sql("min", "running_min")

RUNNING_VALUES_SQL = """
SELECT seq, k, sum(v) OVER w::BIGINT AS running_sum, max(v) OVER w AS running_max, min(v) OVER w AS running_min
FROM key_values WINDOW w AS (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

INCREMENTED_VALUES_SQL = "SELECT seq, k, v + 1 AS v_plus_one FROM key_values"
VALUES_ABOVE_3_SQL = "SELECT seq, k, v FROM key_values WHERE v > 3"

PAIR_MEANS_SQL = """
SELECT k, ((n + 1) // 2)::INTEGER AS block, avg(v) AS avg_v FROM (
  SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY seq) AS n FROM key_values WHERE v IS NOT NULL)
GROUP BY k, (n + 1) // 2 HAVING count(*) = 2
"""

COURSE_TOTALS_SQL = """
SELECT seq, student_id, CASE WHEN n = 1 THEN course ELSE 'Sum' END AS course,
       CASE WHEN n = 1 THEN score ELSE s END::BIGINT AS score
FROM (SELECT seq, student_id, course, score,
             row_number() OVER w AS n, sum(score) OVER w AS s
      FROM exam_scores WHERE score IS NOT NULL
      WINDOW w AS (PARTITION BY student_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

BEST_SO_FAR_SQL = """
SELECT seq, student_id, -(b.q) AS best_seq, b.c AS best_course, b.s AS best_score FROM (
  SELECT seq, student_id, max({'s': score, 'q': -seq, 'c': course}) OVER (PARTITION BY student_id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM exam_scores WHERE score IS NOT NULL)
"""

WORST_SO_FAR_SQL = """
SELECT seq, student_id, b.q AS worst_seq, b.c AS worst_course, b.s AS worst_score FROM (
  SELECT seq, student_id, min({'s': score, 'q': seq, 'c': course}) OVER (PARTITION BY student_id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM exam_scores WHERE score IS NOT NULL)
"""

ROUTED_SCORES_SQL = """
SELECT seq, student_id, course, score,
       CASE WHEN course = 'english' THEN 0 WHEN course = 'math' THEN 1 ELSE 2 END AS partition
FROM exam_scores
"""

ROUTE_PROFILE_SQL = f"SELECT partition, count(*)::BIGINT AS rows FROM ({ROUTED_SCORES_SQL}) GROUP BY partition"
