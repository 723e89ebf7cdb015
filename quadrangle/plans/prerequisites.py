"""Prerequisite chains: transitive closure, longest chain depth and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.graph import (closure, cycle_members, gathered_sketches, longest_chain, peeled,
                                        prerequisite_edges)
from quadrangle.sources.tables import read_raw


def prerequisite_closure(courses: DataFrame) -> DataFrame:
    """Every course reachable by following prerequisite links, with the fewest steps."""
    return closure(prerequisite_edges(courses)).select(
        F.col("src").alias("course_id"), F.col("dst").alias("ancestor_id"),
        F.col("steps").cast("int").alias("steps"))


# Walks up to as many steps as there are courses: no shortest path, and in an
# acyclic part no chain, is longer.
_WALKS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT course_id AS src, prerequisite_id AS dst FROM courses
                     WHERE course_id IS NOT NULL AND prerequisite_id IS NOT NULL),
n AS (SELECT count(*) AS k FROM (SELECT src FROM e UNION SELECT dst FROM e)),
r(src, dst, steps) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.src, e.dst, r.steps + 1 FROM r JOIN e ON r.dst = e.src
  WHERE r.steps < (SELECT k FROM n))
"""

PREREQUISITE_CLOSURE_SQL = _WALKS_SQL + """
SELECT src AS course_id, dst AS ancestor_id, CAST(min(steps) AS INTEGER) AS steps
FROM r GROUP BY src, dst
"""

PREREQUISITE_DEPTH_SQL = _WALKS_SQL + """,
cyc AS (SELECT DISTINCT src AS c FROM r WHERE src = dst),
bad AS (SELECT c FROM cyc UNION SELECT r.src FROM r JOIN cyc ON r.dst = cyc.c)
SELECT c.course_id,
       CASE WHEN c.course_id IN (SELECT c FROM bad) THEN NULL
            ELSE CAST(coalesce((SELECT max(steps) FROM r WHERE r.src = c.course_id), 0) AS INTEGER)
       END AS depth
FROM (SELECT DISTINCT course_id FROM courses WHERE course_id IS NOT NULL) c
"""

PREREQUISITE_CYCLES_SQL = _WALKS_SQL + """,
m AS (SELECT src, dst, min(steps) AS steps FROM r GROUP BY src, dst)
SELECT a.src AS course_id, CAST(a.steps AS INTEGER) AS cycle_length,
       (SELECT min(x.dst) FROM m x JOIN m y ON x.dst = y.src AND y.dst = x.src
        WHERE x.src = a.src) AS cycle_id
FROM m a WHERE a.src = a.dst
"""


def run_prerequisite_closure(spark: SparkSession, root: str) -> DataFrame:
    return prerequisite_closure(read_raw(spark, root, "courses"))


def prerequisite_depth(courses: DataFrame) -> DataFrame:
    """Longest prerequisite chain below each course; NULL where a cycle can be reached."""
    edges = prerequisite_edges(courses)
    nodes = courses.filter(F.col("course_id").isNotNull()).select("course_id").distinct()
    return longest_chain(edges, nodes)


def run_prerequisite_depth(spark: SparkSession, root: str) -> DataFrame:
    return prerequisite_depth(read_raw(spark, root, "courses"))


def prerequisite_cycles(courses: DataFrame) -> DataFrame:
    """Courses that are their own prerequisite after one or more steps, grouped by cycle.

    ``cycle_id`` is the smallest course among those mutually reachable with it.
    """
    endless = peeled(prerequisite_edges(courses)).filter(F.col("steps").isNull())
    reach = closure(endless.select("src", "dst"))
    members = cycle_members(reach)
    back = reach.select(F.col("src").alias("_b_src"), F.col("dst").alias("_b_dst"))
    mutual = (reach.join(back, (F.col("src") == F.col("_b_dst")) & (F.col("dst") == F.col("_b_src")))
              .groupBy("src").agg(F.min("dst").alias("_low")))
    return (members.join(mutual, members.course_id == mutual.src, "left")
            .select("course_id", F.col("cycle_length").cast("int").alias("cycle_length"),
                    F.least("course_id", "_low").alias("cycle_id")))


def run_prerequisite_cycles(spark: SparkSession, root: str) -> DataFrame:
    return prerequisite_cycles(read_raw(spark, root, "courses"))


#: Sketches of 2**14 registers are within 5 % of the true count at six standard deviations.
SKETCH_BITS = 14


def course_cancellation_impact(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """How many other courses and how many students are affected if a course is no longer taught.

    Affected are the courses that need it, directly or through others, and the students enrolled in
    it or in any of those. Both are estimates within 5 % (and exact for small numbers); a course never
    counts as depending on itself, not even in a cycle.
    """
    ids = courses.filter(F.col("course_id").isNotNull()).select("course_id").distinct()
    students = enrollments.filter(F.col("student_id").isNotNull()).groupBy("course_id").agg(
        F.hll_sketch_agg("student_id", SKETCH_BITS).alias("students"))
    itself = ids.groupBy("course_id").agg(F.hll_sketch_agg(F.col("course_id").cast("string"), SKETCH_BITS).alias("courses"))
    sketches = itself.join(students, "course_id", "left").withColumnRenamed("course_id", "node")
    gathered = gathered_sketches(prerequisite_edges(courses), sketches)
    return gathered.select(F.col("node").alias("course_id"), (F.hll_sketch_estimate("courses") - 1).alias("n_courses"),
                           F.coalesce(F.hll_sketch_estimate("students"), F.lit(0)).cast("bigint").alias("n_students"))


def run_course_cancellation_impact(spark: SparkSession, root: str) -> DataFrame:
    return course_cancellation_impact(read_raw(spark, root, "courses"), read_raw(spark, root, "enrollments"))
