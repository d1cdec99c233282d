"""Students table jobs (``id, name, age``): profile, replication and a database scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.operators.layout import replicate
from streamlytics.tables import load


def age_profile(students: DataFrame) -> DataFrame:
    """Per age (null age one group): students and students with a name."""
    return students.groupBy("age").agg(F.count(F.lit(1)).alias("students"),
                                       F.count("name").alias("named"))


def students_by_age(spark, base_dir):
    """Profile of the students table by age."""
    return age_profile(load(spark, base_dir, "students"))


def replicated_students(spark, base_dir, copies: int = 3):
    """Every student row copied to each of 3 partitions (replica r in partition r)."""
    return replicate(load(spark, base_dir, "students").select("id", "name", "age"), copies)


# DuckDB SQL of the expected results over the same tables, used by the tests

AGE_PROFILE_SQL = "SELECT age, count(*)::BIGINT AS students, count(name)::BIGINT AS named FROM students GROUP BY age"

REPLICATED_STUDENTS_SQL = "SELECT id, name, age, r::INTEGER AS replica FROM students, range(3) t(r)"


def student_report_cards(spark, base_dir):
    """Per student and course: exams, best and mean score and place in the course by mean.

    Places are counted over the distinct means of a course, which are few, not over its
    students."""
    course = F.lower(F.trim("course"))
    cards = load(spark, base_dir, "exam_scores").where("score IS NOT NULL").groupBy("student_id", course.alias("course")).agg(
        F.count(F.lit(1)).alias("exams"), F.max("score").alias("best_score"), F.avg("score").alias("avg_score"))
    better = Window.partitionBy("c").orderBy(F.desc("mean")).rowsBetween(Window.unboundedPreceding, -1)
    places = cards.groupBy(F.col("course").alias("c"), F.col("avg_score").alias("mean")).agg(F.count(F.lit(1)).alias("n")).select(
        "c", "mean", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("rnk"))
    names = load(spark, base_dir, "students").select(F.col("id").alias("student_id"), "name")
    return (cards.join(places, (F.col("course") == F.col("c")) & (F.col("avg_score") == F.col("mean")))
            .join(names, "student_id", "left")
            .select("student_id", "name", "course", "exams", "best_score", "avg_score", "rnk"))


REPORT_CARDS_SQL = """
SELECT student_id, name, course, exams, best_score, avg_score, rank() OVER (PARTITION BY course ORDER BY avg_score DESC) AS rnk
FROM (SELECT student_id, lower(trim(course, ' ')) AS course, count(*) AS exams, max(score) AS best_score, avg(score) AS avg_score
      FROM exam_scores WHERE score IS NOT NULL GROUP BY ALL) LEFT JOIN students ON id = student_id
"""
