"""The campus reports: rankings, directories, bills and daily attendance.

Each report is a function from input DataFrames to a result DataFrame, so a
caller can feed it catalog tables, raw files or stream micro-batches. The
``run_*`` functions read the raw tables under a folder and apply the report
with its default parameters. Every join is an equi-join that Spark plans as a
broadcast hash join when its size estimate of one side is under the broadcast
threshold, and as a shuffled sort-merge join (with skew splitting) otherwise.
Reference SQL constants state the same results for checking against another
engine over tables registered under their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.columns import full_name, pct_half_up
from quadrangle.operators.ranking import dense_rank_desc, rank_desc
from quadrangle.sources.tables import read_raw

HOT_COURSE = Decimal("101.01")
# Department names the faculty report filters on by default.
DEFAULT_DEPARTMENT_NAMES = ("MIS", "Computer Science", "Biology")


def _course(value) -> F.Column:
    return F.lit(Decimal(str(value))).cast("decimal(7,2)")


# --- course_prerequisites -------------------------------------------------

def course_prerequisites(courses: DataFrame) -> DataFrame:
    """Each course's name beside its direct prerequisite's name (one hop)."""
    c, p = courses.alias("c"), courses.alias("p")
    return (c.join(p, F.col("c.prerequisite_id") == F.col("p.course_id"), "inner")
            .select(F.col("c.name").alias("course"), F.col("p.name").alias("prerequisite")))


COURSE_PREREQUISITES_SQL = """
SELECT c.name AS course, p.name AS prerequisite
FROM courses c JOIN courses p ON c.prerequisite_id = p.course_id
"""


def run_course_prerequisites(spark: SparkSession, root: str) -> DataFrame:
    return course_prerequisites(read_raw(spark, root, "courses"))


# --- course leaderboards --------------------------------------------------

def _scored_people(enrollments: DataFrame, users: DataFrame) -> DataFrame:
    people = users.select("netid", full_name().alias("full_name"))
    return enrollments.join(people, enrollments.student_id == people.netid, "inner").drop("netid")


def course_leaderboard(enrollments: DataFrame, users: DataFrame,
                       course_id=HOT_COURSE) -> DataFrame:
    """Dense rank of one course's enrollments by score, highest first, NULL scores last.

    ``course_id=None`` ranks every course within itself (``course_leaderboard_all``).
    """
    if course_id is None:
        return course_leaderboard_all(enrollments, users)
    rows = _scored_people(enrollments.filter(F.col("course_id") == _course(course_id)), users)
    return (dense_rank_desc(rows.select("student_id", "full_name", "score"), "score")
            .select("student_id", "full_name", "score", "rank"))


COURSE_LEADERBOARD_SQL = """
SELECT e.student_id, u.first_name || ' ' || u.last_name AS full_name, e.score,
       CAST(dense_rank() OVER (ORDER BY e.score DESC NULLS LAST) AS INTEGER) AS rank
FROM enrollments e JOIN users u ON u.netid = e.student_id
WHERE e.course_id = 101.01
"""


def run_course_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return course_leaderboard(read_raw(spark, root, "enrollments"), read_raw(spark, root, "users"))


def course_leaderboard_all(enrollments: DataFrame, users: DataFrame) -> DataFrame:
    """Dense rank of every course's enrollments by score within the course."""
    rows = _scored_people(enrollments, users).select("course_id", "student_id", "full_name", "score")
    return (dense_rank_desc(rows, "score", by=["course_id"])
            .select("course_id", "student_id", "full_name", "score", "rank"))


COURSE_LEADERBOARD_ALL_SQL = """
SELECT e.course_id, e.student_id, u.first_name || ' ' || u.last_name AS full_name, e.score,
       CAST(dense_rank() OVER (PARTITION BY e.course_id ORDER BY e.score DESC NULLS LAST)
            AS INTEGER) AS rank
FROM enrollments e JOIN users u ON u.netid = e.student_id
"""


def run_course_leaderboard_all(spark: SparkSession, root: str) -> DataFrame:
    return course_leaderboard_all(read_raw(spark, root, "enrollments"),
                                  read_raw(spark, root, "users"))


# --- manufacturer_spend ---------------------------------------------------

def manufacturer_spend(assets: DataFrame) -> DataFrame:
    """Spend per manufacturer, ranked with gaps after ties, largest first."""
    totals = assets.groupBy("manufacturer").agg(F.sum("cost").cast("bigint").alias("total_cost"))
    return (rank_desc(totals, "total_cost")
            .select("manufacturer", "total_cost", "rank")
            .orderBy(F.col("total_cost").desc_nulls_last()))


# --- faculty in departments -------------------------------------------------

def _named(departments: DataFrame, names: Sequence[str]) -> DataFrame:
    folded = F.collate(F.col("name"), "UNICODE_CI_AI")
    return departments.filter(folded.isin([F.lit(n) for n in names]))


def _faculty_people(appointments: DataFrame, users: DataFrame) -> DataFrame:
    faculty = appointments.filter(F.upper("role") == "FACULTY")
    people = users.select(F.col("netid").alias("_netid"), full_name().alias("full_name"))
    return faculty.join(people, faculty.netid == people._netid, "inner")


def faculty_in_departments(appointments: DataFrame, users: DataFrame, departments: DataFrame,
                           names: Sequence[str] = DEFAULT_DEPARTMENT_NAMES,
                           match_ids: bool = False) -> DataFrame:
    """Faculty appointments with names and levels, sorted by level.

    By default the department filter is the existence test ``department_id IN
    (SELECT department_id FROM departments WHERE name IN names)``, whose
    ``department_id`` binds to the appointment itself: every appointment with a
    department is kept as soon as any department has one of the names, and none
    otherwise. ``match_ids=True`` keeps only appointments in the named departments.
    """
    rows = _faculty_people(appointments, users)
    named = _named(departments, names)
    if match_ids:
        rows = rows.join(named.select(F.col("id").alias("_dept")),
                         rows.department_id == F.col("_dept"), "left_semi")
    else:
        # Existence of a matching department: the distinct constant has at most
        # one row, so the semi join broadcasts a single row, not a table.
        any_named = named.select(F.lit(1).alias("_one")).distinct()
        rows = rows.filter(F.col("department_id").isNotNull()).join(any_named, how="left_semi")
    return (rows.select(F.col("netid"), "full_name", "level_num")
            .orderBy(F.col("level_num").asc_nulls_first()))


FACULTY_IN_DEPARTMENTS_SQL = """
SELECT a.netid, u.first_name || ' ' || u.last_name AS full_name, a.level_num
FROM appointments a JOIN users u ON a.netid = u.netid
WHERE upper(a.role) = 'FACULTY' AND a.department_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM departments d
              WHERE lower(strip_accents(d.name)) IN ('mis', 'computer science', 'biology'))
ORDER BY a.level_num NULLS FIRST
"""

FACULTY_IN_NAMED_DEPARTMENTS_SQL = """
SELECT a.netid, u.first_name || ' ' || u.last_name AS full_name, a.level_num
FROM appointments a JOIN users u ON a.netid = u.netid
WHERE upper(a.role) = 'FACULTY'
  AND a.department_id IN (SELECT d.id FROM departments d
              WHERE lower(strip_accents(d.name)) IN ('mis', 'computer science', 'biology'))
ORDER BY a.level_num NULLS FIRST
"""


def run_faculty_in_departments(spark: SparkSession, root: str) -> DataFrame:
    return faculty_in_departments(*(read_raw(spark, root, t)
                                    for t in ("appointments", "users", "departments")))


def run_faculty_in_named_departments(spark: SparkSession, root: str) -> DataFrame:
    return faculty_in_departments(*(read_raw(spark, root, t)
                                    for t in ("appointments", "users", "departments")),
                                  match_ids=True)


# --- score_vs_course_average ------------------------------------------------

def score_vs_course_average(enrollments: DataFrame, courses: DataFrame,
                            users: DataFrame) -> DataFrame:
    """Every enrollment's score beside its course mean, taken before any join."""
    averages = enrollments.groupBy("course_id").agg(F.avg("score").alias("course_avg"))
    catalog = courses.select(F.col("course_id").alias("_cid"))
    people = users.select(F.col("netid").alias("_netid"), full_name().alias("full_name"))
    return (enrollments.join(averages, "course_id", "inner")
            .join(catalog, F.col("course_id") == F.col("_cid"), "inner")
            .join(people, F.col("student_id") == F.col("_netid"), "inner")
            .select("student_id", "full_name", "course_id", "score", "course_avg"))


SCORE_VS_COURSE_AVERAGE_SQL = """
WITH averages AS (SELECT course_id, avg(score) AS course_avg FROM enrollments GROUP BY course_id)
SELECT e.student_id, u.first_name || ' ' || u.last_name AS full_name, c.course_id, e.score,
       a.course_avg
FROM enrollments e JOIN averages a ON e.course_id = a.course_id
JOIN courses c ON c.course_id = e.course_id
JOIN users u ON u.netid = e.student_id
"""


def run_score_vs_course_average(spark: SparkSession, root: str) -> DataFrame:
    return score_vs_course_average(*(read_raw(spark, root, t)
                                     for t in ("enrollments", "courses", "users")))


# --- advisor_pairs ------------------------------------------------------------

def advisor_pairs(advisors: DataFrame, users: DataFrame) -> DataFrame:
    """Names both ends of every student-advisor link; repeated links stay repeated."""
    s = users.select(F.col("netid").alias("_s"), full_name().alias("student_name"))
    f = users.select(F.col("netid").alias("_f"), full_name().alias("faculty_name"))
    return (advisors.join(s, advisors.student_id == F.col("_s"), "inner")
            .join(f, F.col("faculty_id") == F.col("_f"), "inner")
            .select("student_name", "faculty_name"))


# --- attendance summaries -------------------------------------------------------

def _daily_counts(marks: DataFrame, keys: Sequence[str], fill_missing: bool) -> DataFrame:
    # One aggregation with conditional counts; a sum over no matching row is NULL.
    present = F.sum(F.when(F.col("status") == "P", F.lit(1)))
    absent = F.sum(F.when(F.col("status") == "A", F.lit(1)))
    counts = marks.groupBy(*keys).agg(present.cast("bigint").alias("present"),
                                      absent.cast("bigint").alias("absent"))
    if fill_missing:
        counts = counts.select(*keys, F.coalesce("present", F.lit(0)).alias("present"),
                               F.coalesce("absent", F.lit(0)).alias("absent"))
    total = F.col("present") + F.col("absent")
    return counts.select(*keys, "present", "absent", total.alias("total"),
                         pct_half_up("present", total).alias("pct_present"))


def attendance_summary(attendance: DataFrame, course_id=HOT_COURSE,
                       fill_missing: bool = False) -> DataFrame:
    """Daily present and absent counts, total and percentage present.

    ``course_id=None`` covers every course and adds ``course_id`` to the key.
    Without ``fill_missing`` a day with no P (or no A) mark has NULL counts,
    total and percentage (counts are re-aggregated per status, and a missing
    status has no count); with it they are 0.
    """
    if course_id is None:
        return _daily_counts(attendance, ["course_id", "date"], fill_missing)
    marks = attendance.filter(F.col("course_id") == _course(course_id))
    return _daily_counts(marks, ["date"], fill_missing)


ATTENDANCE_SUMMARY_SQL = """
WITH c AS (
  SELECT date, sum(CASE WHEN status = 'P' THEN 1 END) AS present,
         sum(CASE WHEN status = 'A' THEN 1 END) AS absent
  FROM attendance WHERE course_id = 101.01 GROUP BY date)
SELECT date, CAST(present AS BIGINT) AS present, CAST(absent AS BIGINT) AS absent,
       CAST(present + absent AS BIGINT) AS total,
       CAST(CAST((20000 * present + (present + absent)) // (2 * (present + absent))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_present
FROM c
"""

ATTENDANCE_SUMMARY_ALL_COURSES_SQL = """
WITH c AS (
  SELECT course_id, date, sum(CASE WHEN status = 'P' THEN 1 END) AS present,
         sum(CASE WHEN status = 'A' THEN 1 END) AS absent
  FROM attendance GROUP BY course_id, date)
SELECT course_id, date, CAST(present AS BIGINT) AS present, CAST(absent AS BIGINT) AS absent,
       CAST(present + absent AS BIGINT) AS total,
       CAST(CAST((20000 * present + (present + absent)) // (2 * (present + absent))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_present
FROM c
"""

ATTENDANCE_SUMMARY_FILLED_SQL = """
WITH c AS (
  SELECT date, count(*) FILTER (WHERE status = 'P') AS present,
         count(*) FILTER (WHERE status = 'A') AS absent
  FROM attendance WHERE course_id = 101.01 GROUP BY date)
SELECT date, CAST(present AS BIGINT) AS present, CAST(absent AS BIGINT) AS absent,
       CAST(present + absent AS BIGINT) AS total,
       CASE WHEN present + absent > 0 THEN
       CAST(CAST((20000 * present + (present + absent)) // (2 * (present + absent))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS pct_present
FROM c
"""


def run_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    return attendance_summary(read_raw(spark, root, "attendance"))


def run_attendance_summary_all_courses(spark: SparkSession, root: str) -> DataFrame:
    return attendance_summary(read_raw(spark, root, "attendance"), course_id=None)


def run_attendance_summary_filled(spark: SparkSession, root: str) -> DataFrame:
    return attendance_summary(read_raw(spark, root, "attendance"), fill_missing=True)


# --- top_states, building_capacity ------------------------------------------------

def top_states(addresses: DataFrame, limit: int = 3, offset: int = 1) -> DataFrame:
    """One page of states by address count, most common first, ties by state."""
    counts = addresses.groupBy("state").agg(F.count(F.lit(1)).alias("n_addresses"))
    return (counts.orderBy(F.col("n_addresses").desc(), F.col("state").asc_nulls_first())
            .offset(offset).limit(limit))


def building_capacity(rooms: DataFrame) -> DataFrame:
    """Total seats per building, sorted by building name."""
    return (rooms.groupBy("building_name")
            .agg(F.sum("capacity").cast("bigint").alias("total_capacity"))
            .orderBy(F.col("building_name").asc_nulls_first()))


# --- faculty_per_level, department_payroll ------------------------------------------

def faculty_per_level(appointments: DataFrame, levels: DataFrame) -> DataFrame:
    """Faculty appointments per pay grade; grades without appointments are absent."""
    faculty = appointments.filter(F.upper("role") == "FACULTY")
    return (faculty.join(levels, faculty.level_num == levels.level, "inner")
            .groupBy("level").agg(F.count(F.lit(1)).alias("n_appointments")))


FACULTY_PER_LEVEL_SQL = """
SELECT l.level, count(*) AS n_appointments
FROM appointments a JOIN levels l ON a.level_num = l.level
WHERE upper(a.role) = 'FACULTY' GROUP BY l.level
"""


def run_faculty_per_level(spark: SparkSession, root: str) -> DataFrame:
    return faculty_per_level(read_raw(spark, root, "appointments"), read_raw(spark, root, "levels"))


def department_payroll(appointments: DataFrame, levels: DataFrame,
                       departments: DataFrame) -> DataFrame:
    """Appointments and salary cost per department, from pay grades."""
    grades = levels.select(F.col("level").alias("_level"), "salary")
    depts = departments.select(F.col("id").alias("_dept"), F.col("name").alias("department_name"))
    joined = (appointments.join(grades, F.col("level_num") == F.col("_level"), "inner")
              .join(depts, F.col("department_id") == F.col("_dept"), "inner"))
    return (joined.groupBy("department_id", "department_name")
            .agg(F.count(F.lit(1)).alias("n_appointments"),
                 F.sum("salary").cast("bigint").alias("total_salary")))


DEPARTMENT_PAYROLL_SQL = """
SELECT a.department_id, d.name AS department_name, count(*) AS n_appointments,
       CAST(sum(l.salary) AS BIGINT) AS total_salary
FROM appointments a JOIN levels l ON l.level = a.level_num
JOIN departments d ON d.id = a.department_id
GROUP BY a.department_id, d.name
"""


def run_department_payroll(spark: SparkSession, root: str) -> DataFrame:
    return department_payroll(*(read_raw(spark, root, t)
                                for t in ("appointments", "levels", "departments")))


# --- fees and bills -------------------------------------------------------------------

def student_fees(students: DataFrame, credit_fees: DataFrame) -> DataFrame:
    """Every student record with the fee for its exact credit load."""
    fees = credit_fees.select(F.col("credits").alias("_credits"), "fee")
    return (students.join(fees, students.credit_hours == F.col("_credits"), "inner")
            .select(*students.columns, "fee"))


STUDENT_FEES_SQL = """
SELECT s.*, f.fee FROM students s JOIN credit_fees f ON s.credit_hours = f.credits
"""


def run_student_fees(spark: SparkSession, root: str) -> DataFrame:
    return student_fees(read_raw(spark, root, "students"), read_raw(spark, root, "credit_fees"))


def tuition_bills(students: DataFrame, users: DataFrame, credit_fees: DataFrame) -> DataFrame:
    """A named bill per student record: credit load and its fee."""
    people = users.select(F.col("netid").alias("_netid"), full_name().alias("full_name"))
    fees = credit_fees.select(F.col("credits").alias("_credits"), "fee")
    return (students.join(people, students.netid == F.col("_netid"), "inner")
            .join(fees, F.col("credit_hours") == F.col("_credits"), "inner")
            .select("netid", "full_name", "credit_hours", "fee"))


TUITION_BILLS_SQL = """
SELECT s.netid, u.first_name || ' ' || u.last_name AS full_name, s.credit_hours, f.fee
FROM students s JOIN users u ON s.netid = u.netid JOIN credit_fees f ON f.credits = s.credit_hours
"""


def run_tuition_bills(spark: SparkSession, root: str) -> DataFrame:
    return tuition_bills(*(read_raw(spark, root, t) for t in ("students", "users", "credit_fees")))


def tuition_revenue_by_load(students: DataFrame, users: DataFrame,
                            credit_fees: DataFrame) -> DataFrame:
    """Bills and total fees per credit load, over the tuition bills."""
    return (tuition_bills(students, users, credit_fees).groupBy("credit_hours")
            .agg(F.count(F.lit(1)).alias("n_bills"), F.sum("fee").cast("bigint").alias("total_fee")))


TUITION_REVENUE_BY_LOAD_SQL = """
SELECT s.credit_hours, count(*) AS n_bills, CAST(sum(f.fee) AS BIGINT) AS total_fee
FROM students s JOIN users u ON s.netid = u.netid JOIN credit_fees f ON f.credits = s.credit_hours
GROUP BY s.credit_hours
"""


def run_tuition_revenue_by_load(spark: SparkSession, root: str) -> DataFrame:
    return tuition_revenue_by_load(*(read_raw(spark, root, t)
                                     for t in ("students", "users", "credit_fees")))


def students_without_fee(students: DataFrame, credit_fees: DataFrame) -> DataFrame:
    """Student records whose credit load has no fee row (NULL loads included)."""
    fees = credit_fees.select(F.col("credits").alias("_credits"))
    return (students.join(fees, students.credit_hours == F.col("_credits"), "left_anti")
            .select("id", "netid", "credit_hours"))


STUDENTS_WITHOUT_FEE_SQL = """
SELECT s.id, s.netid, s.credit_hours FROM students s
WHERE NOT EXISTS (SELECT 1 FROM credit_fees f WHERE f.credits = s.credit_hours)
"""


def run_students_without_fee(spark: SparkSession, root: str) -> DataFrame:
    return students_without_fee(read_raw(spark, root, "students"),
                                read_raw(spark, root, "credit_fees"))


# --- directories ----------------------------------------------------------------------

def staff_directory(users: DataFrame, appointments: DataFrame, departments: DataFrame,
                    levels: DataFrame) -> DataFrame:
    """One line per staff appointment: person, designation and department."""
    staff = appointments.filter(F.upper("role") == "STAFF").select(
        F.col("netid").alias("_netid"), "department_id", "level_num")
    depts = departments.select(F.col("id").alias("_dept"), F.col("name").alias("department_name"))
    grades = levels.select(F.col("level").alias("_level"), "designation")
    return (users.join(staff, users.netid == F.col("_netid"), "inner")
            .join(depts, F.col("department_id") == F.col("_dept"), "inner")
            .join(grades, F.col("level_num") == F.col("_level"), "inner")
            .select("netid", full_name().alias("full_name"), "designation", "department_name"))


STAFF_DIRECTORY_SQL = """
SELECT u.netid, u.first_name || ' ' || u.last_name AS full_name, l.designation,
       d.name AS department_name
FROM users u JOIN appointments a ON u.netid = a.netid AND upper(a.role) = 'STAFF'
JOIN departments d ON d.id = a.department_id
JOIN levels l ON a.level_num = l.level
"""


def run_staff_directory(spark: SparkSession, root: str) -> DataFrame:
    return staff_directory(*(read_raw(spark, root, t)
                             for t in ("users", "appointments", "departments", "levels")))


def asset_checkouts(assets: DataFrame, asset_uses: DataFrame) -> DataFrame:
    """The checkout log with asset names."""
    names = assets.select(F.col("asset_id").alias("_asset"), "asset")
    return (names.join(asset_uses, F.col("_asset") == asset_uses.asset_id, "inner")
            .select("asset_id", "asset", "owner_id", "out_time", "in_time"))


def student_courses(students: DataFrame, enrollments: DataFrame, courses: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Who takes which course: name, course id and course name per enrollment."""
    s = students.select(F.col("netid").alias("_snetid"))
    c = courses.select(F.col("course_id").alias("_cid"), F.col("name").alias("course_name"))
    u = users.select(F.col("netid").alias("_unetid"), full_name().alias("full_name"))
    return (enrollments.join(s, enrollments.student_id == F.col("_snetid"), "inner")
            .join(c, F.col("course_id") == F.col("_cid"), "inner")
            .join(u, F.col("_snetid") == F.col("_unetid"), "inner")
            .select("full_name", "course_id", "course_name"))


STUDENT_COURSES_SQL = """
SELECT u.first_name || ' ' || u.last_name AS full_name, e.course_id, c.name AS course_name
FROM students s JOIN enrollments e ON s.netid = e.student_id
JOIN courses c ON e.course_id = c.course_id
JOIN users u ON s.netid = u.netid
"""


def run_student_courses(spark: SparkSession, root: str) -> DataFrame:
    return student_courses(*(read_raw(spark, root, t)
                             for t in ("students", "enrollments", "courses", "users")))


def library_loans(books: DataFrame, loans: DataFrame, users: DataFrame) -> DataFrame:
    """Loans with book title, borrower name and email, and the stored dates."""
    titles = books.select(F.col("book_id").alias("_book"), "title")
    people = users.select(F.col("netid").alias("_netid"), full_name().alias("full_name"), "email")
    return (loans.join(titles, loans.book_id == F.col("_book"), "inner")
            .join(people, F.col("borrower_id") == F.col("_netid"), "inner")
            .select("book_id", "borrower_id", "full_name", "email", "title",
                    "borrow_date", "due_date"))


# --- department heads, attendance by modality ------------------------------------------

def department_heads(departments: DataFrame, appointments: DataFrame,
                     users: DataFrame, levels: DataFrame) -> DataFrame:
    """Each department with its head's name and pay grade designation.

    ``head_id`` points at an appointment id; departments without a head, or
    whose head appointment, person or grade is unknown, keep NULLs (left joins).
    Appointment ids and netids may repeat, which multiplies rows.
    """
    heads = appointments.select(F.col("id").alias("_aid"), F.col("netid").alias("head_netid"),
                                F.col("level_num").alias("_lvl"))
    people = users.select(F.col("netid").alias("_netid"), full_name().alias("head_name"))
    grades = levels.select(F.col("level").alias("_level"), F.col("designation").alias(
        "head_designation"))
    return (departments.join(heads, departments.head_id == F.col("_aid"), "left")
            .join(people, F.col("head_netid") == F.col("_netid"), "left")
            .join(grades, F.col("_lvl") == F.col("_level"), "left")
            .select(F.col("id").alias("department_id"), F.col("name").alias("department_name"),
                    "school", "head_netid", "head_name", "head_designation"))


DEPARTMENT_HEADS_SQL = """
SELECT d.id AS department_id, d.name AS department_name, d.school, a.netid AS head_netid,
       u.first_name || ' ' || u.last_name AS head_name, l.designation AS head_designation
FROM departments d LEFT JOIN appointments a ON d.head_id = a.id
LEFT JOIN users u ON a.netid = u.netid
LEFT JOIN levels l ON a.level_num = l.level
"""


def run_department_heads(spark: SparkSession, root: str) -> DataFrame:
    return department_heads(*(read_raw(spark, root, t)
                              for t in ("departments", "appointments", "users", "levels")))


def attendance_by_modality(attendance: DataFrame, courses: DataFrame) -> DataFrame:
    """Present and absent marks and percentage present per course term and modality.

    Marks are first reduced to counts per course (a partial aggregation), and
    only those counts meet the catalogue, whose codes are upper-cased; a course
    listed twice counts under each of its rows. Marks of unknown courses drop out.
    """
    per_course = (attendance.filter(F.col("status").isin("P", "A")).groupBy("course_id")
                  .agg(F.count(F.when(F.col("status") == "P", 1)).alias("_p"),
                       F.count(F.when(F.col("status") == "A", 1)).alias("_a")))
    catalog = courses.select(F.col("course_id").alias("_cid"), F.upper("term").alias("term"),
                             F.upper("modality").alias("modality"))
    totals = (per_course.join(catalog, F.col("course_id") == F.col("_cid"), "inner")
              .groupBy("term", "modality")
              .agg(F.sum("_p").cast("bigint").alias("present"),
                   F.sum("_a").cast("bigint").alias("absent")))
    return totals.withColumn("pct_present", pct_half_up("present", F.col("present")
                                                         + F.col("absent")))


ATTENDANCE_BY_MODALITY_SQL = """
WITH p AS (SELECT course_id, count(*) FILTER (WHERE status = 'P') AS p,
                  count(*) FILTER (WHERE status = 'A') AS a
           FROM attendance WHERE status IN ('P', 'A') GROUP BY course_id),
t AS (SELECT upper(c.term) AS term, upper(c.modality) AS modality, sum(p.p) AS present,
             sum(p.a) AS absent
      FROM p JOIN courses c ON p.course_id = c.course_id GROUP BY ALL)
SELECT term, modality, CAST(present AS BIGINT) AS present, CAST(absent AS BIGINT) AS absent,
       CASE WHEN present + absent > 0 THEN
       CAST(CAST((20000 * present + (present + absent)) // (2 * (present + absent))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS pct_present
FROM t
"""


def run_attendance_by_modality(spark: SparkSession, root: str) -> DataFrame:
    return attendance_by_modality(read_raw(spark, root, "attendance"),
                                  read_raw(spark, root, "courses"))
