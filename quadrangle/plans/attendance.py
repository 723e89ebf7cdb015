"""Attendance analytics over present (P) and absent (A) marks.

Attendance is the largest table, and one course holds about a tenth of it.
Every job here aggregates with partial (map-side) aggregation before the
shuffle, and windows are partitioned by student *and* course, so no task ever
holds a whole course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.columns import attendance_pct, monday_of
from quadrangle.sources.tables import read_raw


def counted_marks(attendance: DataFrame) -> DataFrame:
    """Marks whose status is exactly 'P' or 'A'; other and NULL statuses are ignored."""
    return attendance.filter(F.col("status").isin("P", "A"))


def _present_absent():
    return (F.count(F.when(F.col("status") == "P", F.lit(1))).alias("present"),
            F.count(F.when(F.col("status") == "A", F.lit(1))).alias("absent"))


def student_course_attendance(attendance: DataFrame) -> DataFrame:
    """Present, absent and percentage present per (student, course)."""
    return (counted_marks(attendance).groupBy("student_id", "course_id").agg(*_present_absent())
            .withColumn("pct_present", attendance_pct("present", "absent")))


STUDENT_COURSE_ATTENDANCE_SQL = """
WITH c AS (SELECT student_id, course_id, count(*) FILTER (WHERE status = 'P') AS present,
                  count(*) FILTER (WHERE status = 'A') AS absent
           FROM attendance WHERE status IN ('P', 'A') GROUP BY student_id, course_id)
SELECT student_id, course_id, present, absent,
       CAST(CAST((20000 * present + (present + absent)) // (2 * (present + absent))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_present
FROM c
"""


def run_student_course_attendance(spark: SparkSession, root: str) -> DataFrame:
    return student_course_attendance(read_raw(spark, root, "attendance"))


def student_attendance_rates(attendance: DataFrame) -> DataFrame:
    """Each student's courses, present and absent marks and percentage present."""
    return (counted_marks(attendance).groupBy("student_id")
            .agg(F.count_distinct("course_id").alias("n_courses"), *_present_absent())
            .withColumn("pct_present", attendance_pct("present", "absent")))


STUDENT_ATTENDANCE_RATES_SQL = """
WITH c AS (SELECT student_id, count(DISTINCT course_id) AS n_courses,
                  count(*) FILTER (WHERE status = 'P') AS present,
                  count(*) FILTER (WHERE status = 'A') AS absent
           FROM attendance WHERE status IN ('P', 'A') GROUP BY student_id)
SELECT student_id, n_courses, present, absent,
       CAST(CAST((20000 * present + (present + absent)) // (2 * (present + absent))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_present
FROM c
"""


def run_student_attendance_rates(spark: SparkSession, root: str) -> DataFrame:
    return student_attendance_rates(read_raw(spark, root, "attendance"))


def chronic_absentees(attendance: DataFrame, threshold: float = 0.30,
                      min_marks: int = 10) -> DataFrame:
    """Students whose absent share reaches ``threshold`` over at least ``min_marks`` marks."""
    per_student = (counted_marks(attendance).filter(F.col("student_id").isNotNull())
                   .groupBy("student_id").agg(*_present_absent()))
    share = F.col("absent") / (F.col("present") + F.col("absent"))
    return (per_student.withColumn("absent_share", share)
            .filter((F.col("present") + F.col("absent") >= min_marks)
                    & (F.col("absent_share") >= F.lit(threshold))))


CHRONIC_ABSENTEES_SQL = """
WITH c AS (SELECT student_id, count(*) FILTER (WHERE status = 'P') AS present,
                  count(*) FILTER (WHERE status = 'A') AS absent
           FROM attendance WHERE status IN ('P', 'A') AND student_id IS NOT NULL
           GROUP BY student_id)
SELECT student_id, present, absent, absent / (present + absent) AS absent_share
FROM c WHERE present + absent >= 10 AND absent / (present + absent) >= 0.30
"""


def run_chronic_absentees(spark: SparkSession, root: str) -> DataFrame:
    return chronic_absentees(read_raw(spark, root, "attendance"))


def absence_streaks(attendance: DataFrame) -> DataFrame:
    """Longest run of consecutive absent sessions per (student, course).

    A session is a distinct date with a counted mark; it is absent when it has
    an A mark and no P mark. Runs are numbered with one ordered window per
    (student, course): a new run starts wherever the session kind changes, so
    one shuffle and one sort serve both the change test and the running count.
    """
    pair = ["student_id", "course_id"]
    sessions = (counted_marks(attendance).filter(F.col("date").isNotNull())
                .groupBy(*pair, "date")
                .agg(F.max(F.when(F.col("status") == "P", 1).otherwise(0)).alias("_p"),
                     F.max(F.when(F.col("status") == "A", 1).otherwise(0)).alias("_a")))
    sessions = sessions.withColumn("_absent", (F.col("_a") == 1) & (F.col("_p") == 0))
    by_pair = Window.partitionBy(*pair).orderBy("date")
    changed = F.coalesce(F.lag("_absent").over(by_pair) != F.col("_absent"), F.lit(True))
    runs = (sessions.withColumn("_change", changed.cast("int"))
            .withColumn("_run", F.sum("_change").over(
                by_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*pair, "_run")
            .agg(F.first("_absent").alias("_absent"), F.count(F.lit(1)).alias("_len"),
                 F.min("date").alias("_start")))
    # Smallest (-length, start) is the longest run, earliest on ties; present
    # runs contribute (0, NULL) so a pair without absences gets 0 and NULL.
    best = F.min(F.struct(F.when(F.col("_absent"), -F.col("_len")).otherwise(0).alias("neg"),
                          F.when(F.col("_absent"), F.col("_start")).alias("start")))
    return (runs.groupBy(*pair).agg(best.alias("_best"))
            .select(*pair, (-F.col("_best.neg")).cast("int").alias("longest_absent_run"),
                    F.col("_best.start").alias("run_start")))


ABSENCE_STREAKS_SQL = """
WITH s AS (
  SELECT student_id, course_id, date,
         bool_or(status = 'A') AND NOT bool_or(status = 'P') AS absent
  FROM attendance WHERE status IN ('P', 'A') AND date IS NOT NULL
  GROUP BY student_id, course_id, date),
i AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY date)
          - row_number() OVER (PARTITION BY student_id, course_id, absent ORDER BY date) AS island
  FROM s),
r AS (
  SELECT student_id, course_id, absent, island, count(*) AS len, min(date) AS start
  FROM i GROUP BY ALL),
b AS (
  SELECT student_id, course_id,
         max(CASE WHEN absent THEN len ELSE 0 END) AS longest
  FROM r GROUP BY student_id, course_id)
SELECT b.student_id, b.course_id, CAST(b.longest AS INTEGER) AS longest_absent_run,
       (SELECT min(r.start) FROM r WHERE r.absent AND r.len = b.longest
          AND r.student_id IS NOT DISTINCT FROM b.student_id
          AND r.course_id IS NOT DISTINCT FROM b.course_id) AS run_start
FROM b
"""


def run_absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    return absence_streaks(read_raw(spark, root, "attendance"))


def weekly_attendance_trend(attendance: DataFrame) -> DataFrame:
    """Weekly present and absent counts and percentage present per course (Monday weeks)."""
    marks = counted_marks(attendance).filter(F.col("date").isNotNull())
    return (marks.groupBy("course_id", monday_of("date").alias("week_start"))
            .agg(*_present_absent())
            .withColumn("pct_present", attendance_pct("present", "absent")))


WEEKLY_ATTENDANCE_TREND_SQL = """
WITH c AS (SELECT course_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
                  count(*) FILTER (WHERE status = 'P') AS present,
                  count(*) FILTER (WHERE status = 'A') AS absent
           FROM attendance WHERE status IN ('P', 'A') AND date IS NOT NULL GROUP BY ALL)
SELECT course_id, week_start, present, absent,
       CAST(CAST((20000 * present + (present + absent)) // (2 * (present + absent))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_present
FROM c
"""


def run_weekly_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    return weekly_attendance_trend(read_raw(spark, root, "attendance"))


def attendance_sample(attendance: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the marks, the same share of every course.

    ``attendance`` is a table read from Parquet files. Whether a mark is drawn depends only on
    its place in them and on ``seed``, not on how the files are split into tasks.
    """
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return attendance.filter(F.pmod(place, F.lit(1_000_000_007)) < int(fraction * 1_000_000_007))


def run_attendance_sample(spark: SparkSession, root: str) -> DataFrame:
    return attendance_sample(read_raw(spark, root, "attendance"))


def approx_distinct_students_per_course(attendance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct students per course by HyperLogLog++ sketches merged across tasks."""
    return attendance.groupBy("course_id").agg(
        F.approx_count_distinct("student_id", rsd).cast("bigint").alias("n_students_est"))


def run_approx_distinct_students_per_course(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_students_per_course(read_raw(spark, root, "attendance"))
