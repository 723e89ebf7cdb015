"""Bulk jobs that change records: GPA updates, enrollment requests and upserts.

Each job returns the new snapshot as a DataFrame; ``write_snapshot`` writes it
to a fresh folder and reads it back, because a Parquet table cannot be
overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.merge import latest_per_key, update_by_key, upsert
from quadrangle.session import work_dir


def write_snapshot(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new snapshot under the shared working folder and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def update_gpa(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply GPA changes (netid, gpa, seq): the last change per netid wins.

    Every row with that netid takes the new GPA, NULL included; unknown netids
    change nothing. GPA is then decimal(3,2), rounded half up, NULL on overflow.
    """
    winners = latest_per_key(changes, ["netid"], "seq", ["gpa"])
    updated = update_by_key(students, winners, ["netid"], ["gpa"])
    return updated.withColumn("gpa", F.col("gpa").try_cast("decimal(3,2)"))


def enroll_students(requests: DataFrame, students: DataFrame,
                    courses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted requests (student_id, course_id) as new enrollments with score 0, and the others.

    Only the two links are checked: no duplicate, capacity or prerequisite check.
    """
    known_students = students.select(F.col("netid").alias("_s")).distinct()
    known_courses = courses.select(F.col("course_id").alias("_c")).distinct()
    checked = (requests.join(known_students, F.col("student_id") == F.col("_s"), "left")
               .join(known_courses, F.col("course_id") == F.col("_c"), "left"))
    known = F.col("_s").isNotNull() & F.col("_c").isNotNull()
    return (checked.filter(known).select("student_id", "course_id", F.lit(0.0).alias("score")),
            checked.filter(~known).select(requests.columns))


def append_enrollments(requests: DataFrame, students: DataFrame, courses: DataFrame,
                       folder: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted requests to ``folder``/accepted and rejected ones to ``folder``/rejected.

    Only the new rows are written. Returns both as read back.
    """
    out = []
    for rows, name in zip(enroll_students(requests, students, courses), ("accepted", "rejected")):
        rows.write.mode("append").parquet(f"{folder}/{name}")
        out.append(requests.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    return out[0], out[1]


def enrollment_score_upsert(enrollments: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge (student_id, course_id, score, seq): the largest seq per pair wins.

    Every target row of a matching pair takes the winning score; pairs not yet
    enrolled are inserted once. Rows with NULL keys are never matched.
    """
    winners = latest_per_key(batch, ["student_id", "course_id"], "seq", ["score"])
    return upsert(enrollments, winners, ["student_id", "course_id"], ["score"])


def student_snapshot_merge(students: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert student records by netid; the batch row with the largest id wins.

    Matched rows take every winner column except ``id``; new netids are inserted
    with their own id.
    """
    values = [c for c in students.columns if c not in ("netid",)]
    winners = latest_per_key(batch.withColumn("_order", F.col("id")), ["netid"], "_order", values)
    return upsert(students, winners, ["netid"], [v for v in values if v != "id"], inserted=["id"])
