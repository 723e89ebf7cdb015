"""Course catalogue and enrollment analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.session import staged
from quadrangle.sources.tables import read_raw


def duplicate_enrollments(enrollments: DataFrame) -> DataFrame:
    """Student-course pairs enrolled more than once, with their score range."""
    pairs = enrollments.filter(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
    return (pairs.groupBy("student_id", "course_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("score").alias("n_scores"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"))
            .filter(F.col("n_rows") >= 2))


DUPLICATE_ENROLLMENTS_SQL = """
SELECT student_id, course_id, count(*) AS n_rows, count(DISTINCT score) AS n_scores,
       min(score) AS min_score, max(score) AS max_score
FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY student_id, course_id HAVING count(*) >= 2
"""


def run_duplicate_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_enrollments(read_raw(spark, root, "enrollments"))


def course_enrollment_counts(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per catalogued course: enrollment rows, distinct students, mean score (0 rows included)."""
    catalog = courses.filter(F.col("course_id").isNotNull()).select("course_id").distinct()
    per_course = enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("student_id").alias("_s"),
        F.avg("score").alias("avg_score"))
    return (catalog.join(per_course, "course_id", "left")
            .select("course_id", F.coalesce("_n", F.lit(0)).alias("n_enrollments"),
                    F.coalesce("_s", F.lit(0)).alias("n_students"), "avg_score"))


COURSE_ENROLLMENT_COUNTS_SQL = """
SELECT c.course_id, count(e.course_id) AS n_enrollments,
       count(DISTINCT e.student_id) AS n_students, avg(e.score) AS avg_score
FROM (SELECT DISTINCT course_id FROM courses WHERE course_id IS NOT NULL) c
LEFT JOIN enrollments e ON e.course_id = c.course_id
GROUP BY c.course_id
"""


def run_course_enrollment_counts(spark: SparkSession, root: str) -> DataFrame:
    return course_enrollment_counts(read_raw(spark, root, "courses"),
                                    read_raw(spark, root, "enrollments"))


def faculty_teaching_load(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per teacher: courses taught, enrollment rows in them and distinct students.

    Enrollments are first reduced per course (row counts) and to distinct
    (course, student) pairs, so the join to teachers carries pre-aggregated rows.
    """
    taught = (courses.filter(F.col("faculty_id").isNotNull() & F.col("course_id").isNotNull())
              .select("faculty_id", "course_id").distinct())
    per_course = enrollments.groupBy("course_id").agg(F.count(F.lit(1)).alias("_rows"))
    learners = (enrollments.filter(F.col("student_id").isNotNull())
                .select("course_id", "student_id").distinct())
    loads = (taught.join(per_course, "course_id", "left").groupBy("faculty_id")
             .agg(F.count(F.lit(1)).alias("n_courses"),
                  F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_enrollments")))
    students = (taught.join(learners, "course_id", "inner").groupBy("faculty_id")
                .agg(F.count_distinct("student_id").alias("n_students")))
    return (loads.join(students, "faculty_id", "left")
            .select("faculty_id", "n_courses", "n_enrollments",
                    F.coalesce("n_students", F.lit(0)).alias("n_students")))


FACULTY_TEACHING_LOAD_SQL = """
WITH t AS (SELECT DISTINCT faculty_id, course_id FROM courses
           WHERE faculty_id IS NOT NULL AND course_id IS NOT NULL)
SELECT t.faculty_id, count(DISTINCT t.course_id) AS n_courses, count(e.course_id) AS n_enrollments,
       count(DISTINCT e.student_id) AS n_students
FROM t LEFT JOIN enrollments e ON e.course_id = t.course_id
GROUP BY t.faculty_id
"""


def run_faculty_teaching_load(spark: SparkSession, root: str) -> DataFrame:
    return faculty_teaching_load(read_raw(spark, root, "courses"),
                                 read_raw(spark, root, "enrollments"))


def missing_prerequisite_enrollments(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollments whose student has no enrollment in the course's direct prerequisite."""
    catalog = courses.filter(F.col("course_id").isNotNull()).select(
        F.col("course_id").alias("_known")).distinct()
    links = (courses.filter(F.col("prerequisite_id").isNotNull())
             .join(catalog, F.col("prerequisite_id") == F.col("_known"), "left_semi")
             .select(F.col("course_id").alias("_cid"), "prerequisite_id").distinct())
    needs = (enrollments.filter(F.col("student_id").isNotNull())
             .select("student_id", "course_id").distinct()
             .join(links, F.col("course_id") == F.col("_cid"), "inner")
             .select("student_id", "course_id", "prerequisite_id"))
    taken = enrollments.select(F.col("student_id").alias("_sid"), F.col("course_id").alias("_took"))
    return needs.join(taken, (F.col("student_id") == F.col("_sid"))
                      & (F.col("prerequisite_id") == F.col("_took")), "left_anti")


MISSING_PREREQUISITE_ENROLLMENTS_SQL = """
SELECT DISTINCT e.student_id, e.course_id, c.prerequisite_id
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
WHERE e.student_id IS NOT NULL AND c.prerequisite_id IS NOT NULL
  AND c.prerequisite_id IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM enrollments x
                  WHERE x.student_id = e.student_id AND x.course_id = c.prerequisite_id)
"""


def run_missing_prerequisite_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return missing_prerequisite_enrollments(read_raw(spark, root, "enrollments"),
                                            read_raw(spark, root, "courses"))


def approx_score_quantiles(enrollments: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles of scores per course from mergeable quantile summaries.

    ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy``; summaries are built per task and merged, never sorted whole.
    """
    scored = enrollments.filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (scored.groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("_q"))
            .select("course_id", "n_scores", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def run_approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_score_quantiles(read_raw(spark, root, "enrollments"))


def course_capacity_pressure(courses: DataFrame, enrollments: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each course's distinct students against the seats of its room; above 1 the room is overfull.

    A course with two rooms is compared with each. Unknown rooms, and rooms without seats, have
    no pressure.
    """
    placed = courses.select("course_id", "room_id").dropna().distinct()
    taken = enrollments.groupBy("course_id").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.count_distinct("student_id").alias("_s"))
    return (placed.join(taken, "course_id", "left")
            .join(rooms.select("room_id", F.col("capacity").alias("seats")), "room_id", "left")
            .select("course_id", "room_id", F.coalesce("_n", F.lit(0)).alias("n_enrollments"),
                    F.coalesce("_s", F.lit(0)).alias("n_students"), "seats")
            .withColumn("pressure", F.try_divide(F.col("n_students").cast("double"), F.col("seats"))))


COURSE_CAPACITY_PRESSURE_SQL = """
SELECT c.course_id, c.room_id, count(e.course_id) AS n_enrollments, count(DISTINCT e.student_id) AS n_students,
       r.capacity AS seats, count(DISTINCT e.student_id) / nullif(r.capacity, 0) AS pressure
FROM (SELECT DISTINCT course_id, room_id FROM courses WHERE course_id IS NOT NULL AND room_id IS NOT NULL) c
LEFT JOIN enrollments e ON e.course_id = c.course_id LEFT JOIN rooms r ON r.room_id = c.room_id
GROUP BY c.course_id, c.room_id, r.capacity
"""


def run_course_capacity_pressure(spark: SparkSession, root: str) -> DataFrame:
    return course_capacity_pressure(*(read_raw(spark, root, t) for t in ("courses", "enrollments", "rooms")))


#: Pairs of courses that one task counts.
PAIRS_PER_TASK = 2_000_000


def course_companions(enrollments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other courses that most of a course's students also take.

    ``share`` is the part of the course's students who take the companion. Equal numbers of
    shared students rank by the smaller companion first.
    """
    taken = staged(enrollments.select("student_id", "course_id").dropna().groupBy("student_id")
                   .agg(F.sort_array(F.collect_set("course_id")).alias("courses")), "courses-taken")
    sizes = taken.select(F.explode("courses").alias("course_id")).groupBy("course_id").agg(F.count(F.lit(1)).alias("_size"))
    n_pairs = taken.agg(F.sum(F.expr("size(courses) * (size(courses) - 1L) div 2"))).first()[0] or 0
    # as many tasks as keep the counts of each small, however many pairs there are
    shared = (taken.select("courses", F.posexplode("courses").alias("_at", "course_id"))
              .select("course_id", F.explode(F.expr("slice(courses, _at + 2, size(courses))")).alias("companion_id"))
              .repartition(1 + n_pairs // PAIRS_PER_TASK, "course_id", "companion_id")
              .groupBy("course_id", "companion_id").agg(F.count(F.lit(1)).alias("n_shared")))
    # each pair is counted once and then listed for both of its courses
    both = shared.select("n_shared", F.explode(F.array(
        F.struct(F.col("course_id").alias("a"), F.col("companion_id").alias("b")),
        F.struct(F.col("companion_id").alias("a"), F.col("course_id").alias("b")))).alias("p"))
    best = Window.partitionBy("course_id").orderBy(F.desc("n_shared"), "companion_id")
    top = (both.select(F.col("p.a").alias("course_id"), F.col("p.b").alias("companion_id"), "n_shared")
           .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
    return top.join(sizes, "course_id").select("course_id", "companion_id", "n_shared",
                                               (F.col("n_shared") / F.col("_size")).alias("share"), "rank")


COURSE_COMPANIONS_SQL = """
WITH t AS (SELECT DISTINCT student_id, course_id FROM enrollments
           WHERE student_id IS NOT NULL AND course_id IS NOT NULL)
SELECT a.course_id, b.course_id AS companion_id, count(*) AS n_shared,
       count(*) / (SELECT count(*) FROM t WHERE t.course_id = a.course_id) AS share,
       CAST(row_number() OVER (PARTITION BY a.course_id ORDER BY count(*) DESC, b.course_id) AS INTEGER) AS rank
FROM t a JOIN t b ON a.student_id = b.student_id AND a.course_id <> b.course_id
GROUP BY a.course_id, b.course_id QUALIFY rank <= 10
"""


def run_course_companions(spark: SparkSession, root: str) -> DataFrame:
    return course_companions(read_raw(spark, root, "enrollments"))
