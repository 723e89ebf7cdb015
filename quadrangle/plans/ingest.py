"""Validated loading of the raw campus tables.

Each ``check_*`` function takes a raw batch and the keys of already accepted
parent rows and returns one row per input row, normalized, with a
``reject_reason`` (NULL when the row is accepted): the first failing rule in
the table's rule order. ``load`` then writes accepted rows to the target table
and rejected rows to a quarantine table, or, in all-or-nothing mode, writes
nothing when any row fails. ``load_campus`` loads every table, parents first,
reading each written parent table back as the key source of its children, which
also cuts the lineage between stages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.ids import assign_ids
from quadrangle.operators.rules import (REASON, any_null, coerce_decimal, first_reason,
                                        flag_known, flag_repeated_keys, not_in_domain, orphan,
                                        too_long)
from quadrangle.plans.lending import loan_days
from quadrangle.sources.schemas import STORED
from quadrangle.sources.tables import read_raw
from quadrangle.session import staged, work_dir

# The campus e-mail domain and the shortest password, in bytes, the users rule accepts.
EMAIL_DOMAIN = "@email.com"
MIN_PASSWORD_BYTES = 6
ROLES = ("FACULTY", "STAFF")
TERMS = ("FALL", "SPRING", "SUMMER")
MODALITIES = ("IN-PERSON", "ONLINE", "HYBRID")
STATUSES = ("A", "P")


class IngestError(RuntimeError):
    """A batch failed its rules in all-or-nothing mode; nothing was written."""

    def __init__(self, table: str, n_rejected: int, n_rows: int):
        super().__init__(f"{table}: {n_rejected} of {n_rows} rows failed validation; "
                         f"nothing was written")
        self.table, self.n_rejected, self.n_rows = table, n_rejected, n_rows


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A written table, or an empty one with the declared schema when none exists yet."""
    if path_exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return _empty(spark, ddl)


def _keys(df: DataFrame | None, col: str, spark: SparkSession) -> DataFrame:
    if df is None:
        return _empty(spark, f"{col} string")
    return df.select(col)


# --- users -------------------------------------------------------------------------

USER_LIMITS = {"netid": 8, "password": 20, "first_name": 30, "last_name": 30, "email": 40,
               "phone": 15, "category": 1}
USER_COLUMNS = ["netid", "first_name", "last_name", "email", "address_id", "phone", "dob",
                "category"]


def email_lacks_domain(email: str = "email", domain: str = EMAIL_DOMAIN,
                       accents: bool = False) -> F.Column:
    """The e-mail does not contain the domain anywhere, ignoring case (and accents)."""
    if accents:
        hay = F.collate(F.col(email), "UNICODE_CI_AI")
        return F.col(email).isNotNull() & (F.instr(hay, domain) == 0)
    return F.col(email).isNotNull() & (F.instr(F.lower(F.col(email)), domain.lower()) == 0)


def password_too_short(password: str = "password", min_bytes: int = MIN_PASSWORD_BYTES) -> F.Column:
    """Fewer than ``min_bytes`` bytes in UTF-8; NULL passes."""
    return F.col(password).isNotNull() & (F.octet_length(F.col(password)) < min_bytes)


def normalized_users(batch: DataFrame) -> DataFrame:
    return batch.withColumn("netid", F.lower("netid")).withColumn("category", F.upper("category"))


def user_rules() -> list[tuple[str, F.Column]]:
    """The users rules that need no other row: lengths, e-mail domain, password, required columns, a key."""
    return [
        ("too_long", too_long(USER_LIMITS)),
        ("bad_email_domain", email_lacks_domain()),
        ("short_password", password_too_short()),
        ("null_required", any_null(["password", "first_name", "last_name", "email", "dob",
                                    "category"])),
        ("null_key", F.col("netid").isNull()),
    ]


def check_users(batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``user_rules``, then a key that no other row of the batch and no existing person has."""
    spark = batch.sparkSession
    rows = flag_repeated_keys(normalized_users(batch), "netid", "_dup")
    rows = flag_known(rows, "netid", _keys(existing, "netid", spark), "_exists")
    reason = first_reason([*user_rules(), ("duplicate_key", F.col("_dup")), ("existing_key", F.col("_exists"))])
    return rows.select(*USER_COLUMNS, reason.alias(REASON))


# --- students ----------------------------------------------------------------------

STUDENT_COLUMNS = ["id", "netid", "gpa", "degree", "major_id", "minor_id", "current_year",
                   "completion_year", "credit_hours"]


def check_students(batch: DataFrame, people: DataFrame | None,
                   existing: DataFrame | None = None) -> DataFrame:
    """Students rules: GPA fits decimal(3,2), lengths, id key, person link; new ids."""
    spark = batch.sparkSession
    rows = (batch.withColumn("netid", F.lower("netid"))
            .withColumn("_gpa", coerce_decimal("gpa", 3, 2)))
    rows = flag_repeated_keys(rows, "id", "_dup")
    rows = flag_known(rows, "id", _keys(existing, "id", spark), "_exists")
    rows = flag_known(rows, "netid", _keys(people, "netid", spark), "_person")
    reason = first_reason([
        ("bad_number", F.col("gpa").isNotNull() & F.col("_gpa").isNull()),
        ("too_long", too_long({"netid": 7, "degree": 5})),
        ("duplicate_key", F.col("_dup")),
        ("existing_key", F.col("_exists")),
        ("missing_parent", orphan("netid", "_person")),
    ])
    checked = rows.select(*[F.col("_gpa").alias("gpa") if c == "gpa" else F.col(c)
                            for c in STUDENT_COLUMNS], reason.alias(REASON))
    return assign_ids(checked, "id", None if existing is None else existing.select("id"))


# --- appointments --------------------------------------------------------------------

APPOINTMENT_COLUMNS = ["id", "netid", "role", "degree", "department_id", "level_num", "office"]


def check_appointments(batch: DataFrame, people: DataFrame | None, departments: DataFrame,
                       levels: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Appointment rules: lengths, role code, id key, person, department and level links."""
    spark = batch.sparkSession
    rows = batch.withColumn("netid", F.lower("netid")).withColumn("role", F.upper("role"))
    rows = flag_repeated_keys(rows, "id", "_dup")
    rows = flag_known(rows, "id", _keys(existing, "id", spark), "_exists")
    rows = flag_known(rows, "netid", _keys(people, "netid", spark), "_person")
    rows = flag_known(rows, "department_id", departments.select("id"), "_dept")
    rows = flag_known(rows, "level_num", levels.select("level"), "_level")
    reason = first_reason([
        ("too_long", too_long({"netid": 7, "degree": 5})),
        ("bad_enum", not_in_domain("role", ROLES)),
        ("duplicate_key", F.col("_dup")),
        ("existing_key", F.col("_exists")),
        ("missing_parent", orphan("netid", "_person") | orphan("department_id", "_dept")
         | orphan("level_num", "_level")),
    ])
    checked = rows.select(*APPOINTMENT_COLUMNS, reason.alias(REASON))
    return assign_ids(checked, "id", None if existing is None else existing.select("id"))


# --- courses -------------------------------------------------------------------------

COURSE_COLUMNS = ["course_id", "name", "faculty_id", "term", "modality", "credits", "room_id",
                  "prerequisite_id"]


def check_courses(batch: DataFrame, faculty_netids: DataFrame | None,
                  existing: DataFrame | None = None) -> DataFrame:
    """Course rules: lengths, term and modality codes, course key, teacher link."""
    spark = batch.sparkSession
    rows = (batch.withColumn("faculty_id", F.lower("faculty_id"))
            .withColumn("term", F.upper("term")).withColumn("modality", F.upper("modality")))
    rows = flag_repeated_keys(rows, "course_id", "_dup")
    known = (_empty(spark, "course_id decimal(7,2)") if existing is None
             else existing.select("course_id"))
    rows = flag_known(rows, "course_id", known, "_exists")
    rows = flag_known(rows, "faculty_id", _keys(faculty_netids, "netid", spark), "_teacher")
    reason = first_reason([
        ("too_long", too_long({"name": 40, "faculty_id": 7})),
        ("bad_enum", not_in_domain("term", TERMS) | not_in_domain("modality", MODALITIES)),
        ("null_key", F.col("course_id").isNull()),
        ("duplicate_key", F.col("_dup")),
        ("existing_key", F.col("_exists")),
        ("missing_parent", orphan("faculty_id", "_teacher")),
    ])
    return rows.select(*COURSE_COLUMNS, reason.alias(REASON))


# --- enrollments ---------------------------------------------------------------------

def check_enrollments(batch: DataFrame, student_netids: DataFrame,
                      course_ids: DataFrame) -> DataFrame:
    """Enrollment rules: score fits decimal(5,2), id length, student and course links."""
    rows = (batch.withColumn("student_id", F.lower("student_id"))
            .withColumn("_score", coerce_decimal("score", 5, 2)))
    rows = flag_known(rows, "student_id", student_netids.select("netid"), "_student")
    rows = flag_known(rows, "course_id", course_ids.select("course_id"), "_course")
    reason = first_reason([
        ("bad_number", F.col("score").isNotNull() & F.col("_score").isNull()),
        ("too_long", too_long({"student_id": 7})),
        ("missing_parent", orphan("student_id", "_student") | orphan("course_id", "_course")),
    ])
    return rows.select("student_id", "course_id", F.col("_score").alias("score"),
                       reason.alias(REASON))


# --- attendance ----------------------------------------------------------------------

def flag_enrolled(marks: DataFrame, enrollments: DataFrame, flag: str = "_enrolled") -> DataFrame:
    """Add ``flag``: the mark's (student_id, course_id) is an enrollment pair.

    Pairs are made distinct first, so a student enrolled twice never
    multiplies marks; a NULL in either key never matches.
    """
    pairs = (enrollments.select(F.col("student_id").alias("_es"), F.col("course_id").alias("_ec"))
             .distinct().withColumn(flag, F.lit(True)))
    return (marks.join(pairs, (F.col("student_id") == F.col("_es"))
                       & (F.col("course_id") == F.col("_ec")), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_es", "_ec"))


def check_attendance(batch: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Attendance rules: id length, status code, enrollment check.

    ``enrollments`` are accepted ones, so their students and courses exist: a mark that is
    enrolled has both parents, and no separate link check is needed.
    """
    rows = batch.withColumn("student_id", F.lower("student_id")).withColumn("status",
                                                                             F.upper("status"))
    rows = flag_enrolled(rows, enrollments)
    reason = first_reason([
        ("too_long", too_long({"student_id": 7})),
        ("bad_enum", not_in_domain("status", STATUSES)),
        ("not_enrolled", ~F.col("_enrolled")),
    ])
    return rows.select("student_id", "course_id", "date", "status", reason.alias(REASON))


# --- loans ---------------------------------------------------------------------------

def check_loans(batch: DataFrame, people: DataFrame, as_of: dt.date) -> DataFrame:
    """Loan rules: stamp dates by borrower category, id length, borrower link.

    ``people`` are accepted users (netids unique), so the category lookup is one
    row per netid and never multiplies loans.
    """
    cats = people.select(F.col("netid").alias("_netid"),
                         F.upper("category").alias("_category")).dropDuplicates(["_netid"])
    day = F.lit(as_of).cast("date")
    rows = (batch.withColumn("borrower_id", F.lower("borrower_id"))
            .join(cats, F.col("borrower_id") == F.col("_netid"), "left")
            .withColumn("_known", F.col("_netid").isNotNull())
            .withColumn("borrow_date", day)
            .withColumn("due_date", F.date_add(day, loan_days(F.col("_category")))))
    reason = first_reason([
        ("too_long", too_long({"borrower_id": 7})),
        ("missing_parent", orphan("borrower_id", "_known")),
    ])
    return rows.select("borrower_id", "book_id", "borrow_date", "due_date", reason.alias(REASON))


# --- bus schedule --------------------------------------------------------------------

BUS_COLUMNS = ["source", "route", "start_secs", "stop_name", "offset_secs"]


def check_bus_schedule(departures: DataFrame, stops: DataFrame) -> DataFrame:
    """Departures and stops are keyless; only stop names over 30 characters fail."""
    d = departures.select(F.lit("departures").alias("source"), "route", "start_secs",
                          F.lit(None).cast("string").alias("stop_name"),
                          F.lit(None).cast("int").alias("offset_secs"),
                          F.lit(None).cast("string").alias(REASON))
    s = stops.select(F.lit("stops").alias("source"), "route",
                     F.lit(None).cast("int").alias("start_secs"), "stop_name", "offset_secs",
                     first_reason([("too_long", too_long({"stop_name": 30}))]).alias(REASON))
    return d.unionByName(s)


# --- writing -------------------------------------------------------------------------

def stored_columns(df: DataFrame, table: str) -> DataFrame:
    """The columns that ``table`` stores, in its types and order."""
    cols = [f.strip().split(" ", 1) for f in STORED[table].split(", ")]
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in cols])


def accepted_path(table_root: str) -> str:
    return f"{table_root}/outcome=accepted"


def rejected_path(table_root: str) -> str:
    return f"{table_root}/outcome=rejected"


def load(checked: DataFrame, table: str, table_root: str, on_error: str = "quarantine",
         batch_id: str | None = None) -> dict:
    """Write a checked batch under ``table_root``: accepted rows and quarantined rejects.

    With a ``batch_id`` the rows go to a ``batch=<id>`` partition of each outcome.
    Re-running a batch replaces both partitions, an outcome without rows included,
    so no row of the earlier run is left in either.

    Accepted rows land in ``outcome=accepted`` (the loaded table, stored columns)
    and rejects with their reason in ``outcome=rejected``. In quarantine mode one
    partitioned write does both, so validation runs once; counts are observed
    during that write. With ``on_error="raise"`` the checked batch is
    staged in the shared folder first and any reject raises ``IngestError``
    before anything is written to ``table_root``.
    """
    if on_error == "raise":
        checked = staged(checked, f"checked-{table}")
        counts = checked.agg(F.count(F.lit(1)).alias("n"),
                             F.count(F.col(REASON)).alias("bad")).first()
        if counts["bad"]:
            raise IngestError(table, counts["bad"], counts["n"])
        accepted = stored_columns(checked, table)
        if batch_id is None:
            accepted.write.mode("append").parquet(accepted_path(table_root))
        else:
            accepted.write.mode("overwrite").parquet(f"{accepted_path(table_root)}/batch={batch_id}")
        return {"table": table, "n_read": counts["n"], "n_rejected": 0}
    status = F.when(F.col(REASON).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    typed = dict(f.strip().split(" ", 1) for f in STORED[table].split(", "))
    cols = ([F.col(c).cast(t).alias(c) for c, t in typed.items()]
            + [F.col(c) for c in checked.columns if c not in typed] + [status.alias("outcome")])
    if batch_id is not None:
        rows = staged(checked.select(*cols), f"checked-{table}")
        for outcome, folder in (("accepted", accepted_path(table_root)), ("rejected", rejected_path(table_root))):
            (rows.filter(F.col("outcome") == outcome).drop("outcome").write.mode("overwrite")
             .parquet(f"{folder}/batch={batch_id}"))
        counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(REASON)).alias("bad")).first()
        return {"table": table, "n_read": counts["n"], "n_rejected": counts["bad"]}
    tally = Observation(f"load-{table}")
    observed = checked.select(*cols).observe(
        tally, F.count(F.lit(1)).alias("n"), F.count(F.col(REASON)).alias("bad"))
    observed.write.mode("append").partitionBy("outcome").parquet(table_root)
    counts = tally.get
    return {"table": table, "n_read": counts["n"], "n_rejected": counts["bad"]}


@dataclass
class CampusLoad:
    """Where one load run writes: ``root/<table>/outcome=accepted|rejected``."""

    root: str
    as_of: dt.date = field(default_factory=dt.date.today)
    on_error: str = "quarantine"
    batch_id: str | None = None
    stats: dict = field(default_factory=dict)

    def table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def target(self, table: str) -> str:
        return accepted_path(self.table_root(table))

    def quarantine(self, table: str) -> str:
        return rejected_path(self.table_root(table))

    def table(self, spark: SparkSession, table: str) -> DataFrame:
        """Every accepted row of ``table`` so far, this batch included (parent keys)."""
        return read_table(spark, self.target(table), STORED[table])

    def existing(self, spark: SparkSession, table: str) -> DataFrame:
        """Accepted rows of earlier batches only, for the existing-key rules.

        A re-run batch must not find its own earlier output as existing keys.
        """
        if self.batch_id is None:
            return self.table(spark, table)
        rows = read_table(spark, self.target(table), f"{STORED[table]}, batch string")
        return rows.filter(F.col("batch").isNull() | (F.col("batch") != self.batch_id)).drop(
            "batch")

    def rejected(self, spark: SparkSession, table: str, ddl: str) -> DataFrame:
        return read_table(spark, self.quarantine(table), ddl)


def new_load(spark: SparkSession, as_of: dt.date | None = None, on_error: str = "quarantine",
             root: str | None = None, batch_id: str | None = None) -> CampusLoad:
    """A load run writing under ``root`` (a fresh shared folder when not given).

    Give a ``batch_id`` when loading into a long-lived root, so a re-run of the
    same batch replaces its output rather than appending it twice.
    """
    return CampusLoad(root or work_dir(spark, "campus-load"), as_of or dt.date.today(),
                      on_error, batch_id)


# Order of a full load: every parent table before its children.
LOAD_ORDER = ["users", "students", "appointments", "courses", "enrollments", "attendance",
              "loans", "bus"]


#: Where raw tables come from: a folder, or a function from a table's name to its rows.
RawTables = str | Callable[[str], DataFrame]


def check_table(spark: SparkSession, raw: Callable[[str], DataFrame], run: CampusLoad, table: str) -> DataFrame:
    """The rows that ``raw`` gives for ``table``, checked against the tables already loaded in ``run``."""
    if table == "users":
        return check_users(raw("users"), run.existing(spark, "users"))
    if table == "students":
        return check_students(raw("students"), run.table(spark, "users"), run.existing(spark, "students"))
    if table == "appointments":
        return check_appointments(raw("appointments"), run.table(spark, "users"), raw("departments"), raw("levels"),
                                  run.existing(spark, "appointments"))
    if table == "courses":
        faculty = run.table(spark, "appointments").filter(F.col("role") == "FACULTY")
        return check_courses(raw("courses"), faculty, run.existing(spark, "courses"))
    if table == "enrollments":
        return check_enrollments(raw("enrollments"), run.table(spark, "students"), run.table(spark, "courses"))
    if table == "attendance":
        return check_attendance(raw("attendance"), run.table(spark, "enrollments"))
    if table == "loans":
        return check_loans(raw("loans"), run.table(spark, "users"), run.as_of)
    raise ValueError(f"unknown table {table}")


def load_step(spark: SparkSession, raw_tables: RawTables, run: CampusLoad, table: str) -> dict:
    """Validate and write one raw table against the tables already loaded in ``run``."""
    def raw(name: str) -> DataFrame:
        return raw_tables(name) if callable(raw_tables) else read_raw(spark, raw_tables, name)

    if table == "bus":
        checked = check_bus_schedule(raw("departures"), raw("stops"))
        stats = {}
        for source in ("departures", "stops"):
            part = checked.filter(F.col("source") == source)
            stats[source] = load(part, source, run.table_root(source), run.on_error,
                                 run.batch_id)
        run.stats.update(stats)
        return stats
    stats = load(check_table(spark, raw, run, table), table, run.table_root(table), run.on_error, run.batch_id)
    run.stats[table] = stats
    return stats


def load_campus(spark: SparkSession, raw_tables: RawTables, run: CampusLoad,
                upto: str | None = None) -> CampusLoad:
    """Load the raw tables in parent-first order, stopping after ``upto`` if given."""
    for table in LOAD_ORDER:
        load_step(spark, raw_tables, run, table)
        if table == upto:
            break
    return run


# Output columns of each table's checked rows (before the reject reason).
CHECKED_COLUMNS = {
    "users": "netid string, first_name string, last_name string, email string, "
             "address_id bigint, phone string, dob date, category string",
    "students": "id bigint, netid string, gpa decimal(3,2), degree string, major_id bigint, "
                "minor_id bigint, current_year int, completion_year int, credit_hours int",
    "appointments": "id bigint, netid string, role string, degree string, department_id bigint, "
                    "level_num bigint, office int",
    "courses": "course_id decimal(7,2), name string, faculty_id string, term string, "
               "modality string, credits int, room_id bigint, prerequisite_id decimal(7,2)",
    "enrollments": "student_id string, course_id decimal(7,2), score decimal(5,2)",
    "attendance": "student_id string, course_id decimal(7,2), date date, status string",
    "loans": "borrower_id string, book_id bigint, borrow_date date, due_date date",
    "bus": "source string, route bigint, start_secs int, stop_name string, offset_secs int",
}


def loaded_rows(spark: SparkSession, run: CampusLoad, table: str) -> DataFrame:
    """What one load wrote for ``table``: accepted rows (NULL reason) plus quarantined rows."""
    ddl = CHECKED_COLUMNS[table]
    with_reason = f"{ddl}, {REASON} string"
    names = [f.strip().split(" ", 1)[0] for f in ddl.split(", ")]
    if table == "bus":
        parts = []
        for source in ("departures", "stops"):
            kept = run.table(spark, source).withColumn("source", F.lit(source))
            for name, dtype in [f.strip().split(" ", 1) for f in ddl.split(", ")]:
                if name not in kept.columns:
                    kept = kept.withColumn(name, F.lit(None).cast(dtype))
            parts.append(kept.select(*names, F.lit(None).cast("string").alias(REASON)))
            parts.append(run.rejected(spark, source, with_reason).select(*names, REASON))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
    kept = run.table(spark, table).select(*names, F.lit(None).cast("string").alias(REASON))
    return kept.unionByName(run.rejected(spark, table, with_reason).select(*names, REASON))


def run_ingest(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Load ``table`` (and its parents first) into a fresh folder; return what was written."""
    run = load_campus(spark, raw_root, new_load(spark), upto=table)
    return loaded_rows(spark, run, table)


def run_ingest_users(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, "users")


def run_ingest_students(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, "students")


def run_ingest_appointments(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, "appointments")


def run_ingest_courses(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, "courses")


def run_ingest_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, "enrollments")


def run_ingest_attendance(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, "attendance")


def run_ingest_loans(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, "loans")


def run_ingest_bus_schedule(spark: SparkSession, root: str) -> DataFrame:
    run = new_load(spark)
    load_step(spark, root, run, "bus")
    return loaded_rows(spark, run, "bus")


def quarantine_summary(spark: SparkSession, run: CampusLoad) -> DataFrame:
    """Rejected rows per table and reason over a finished load, with their share of input."""
    parts = []
    for table in ("users", "students", "appointments", "courses", "enrollments", "attendance",
                  "loans", "departures", "stops"):
        n_read = run.stats[table]["n_read"]
        ddl = CHECKED_COLUMNS["bus" if table in ("departures", "stops") else table]
        rejected = run.rejected(spark, table, f"{ddl}, {REASON} string")
        parts.append(rejected.groupBy(REASON).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), F.col(REASON), "n_rows",
                             (F.col("n_rows") / F.lit(n_read)).alias("share")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    run = load_campus(spark, root, new_load(spark))
    return quarantine_summary(spark, run)


def ingest_all_or_nothing(spark: SparkSession, raw_root: str, run: CampusLoad) -> DataFrame:
    """Load attendance as one all-or-nothing batch into ``run``; describe the attempt.

    The parents must already be loaded in ``run``. On failure ``IngestError`` is
    caught here only to report it: the target is read back to show it is untouched.
    """
    run.on_error = "raise"
    failed = False
    try:
        stats = load_step(spark, raw_root, run, "attendance")
        batch_rows, rejected_rows = stats["n_read"], stats["n_rejected"]
    except IngestError as err:
        failed, batch_rows, rejected_rows = True, err.n_rows, err.n_rejected
    written = run.table(spark, "attendance").count()
    return spark.createDataFrame(
        [(batch_rows, rejected_rows, written, failed)],
        "batch_rows bigint, rejected_rows bigint, written_rows bigint, failed boolean")


def run_ingest_batch_all_or_nothing(spark: SparkSession, root: str) -> DataFrame:
    run = load_campus(spark, root, new_load(spark), upto="enrollments")
    return ingest_all_or_nothing(spark, root, run)


# --- reference SQL for the load rules ----------------------------------------------------
# Common table expressions restating each table's rules over the raw tables, for
# checking the loads against another engine. Each ``*_checked`` relation has the
# normalized columns and ``reject_reason``.

_USERS_CTE = """
u_n AS (SELECT lower(netid) AS netid, password, first_name, last_name, email, address_id, phone,
               dob, upper(category) AS category FROM users),
u_d AS (SELECT netid, count(*) AS c FROM u_n WHERE netid IS NOT NULL GROUP BY netid),
users_checked AS (
  SELECT u_n.netid, first_name, last_name, email, address_id, phone, dob, category,
    CASE WHEN length(u_n.netid) > 8 OR length(password) > 20 OR length(first_name) > 30
              OR length(last_name) > 30 OR length(email) > 40 OR length(phone) > 15
              OR length(category) > 1 THEN 'too_long'
         WHEN email IS NOT NULL AND NOT contains(lower(email), '@email.com')
           THEN 'bad_email_domain'
         WHEN password IS NOT NULL AND octet_length(encode(password)) < 6 THEN 'short_password'
         WHEN password IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
              OR dob IS NULL OR category IS NULL THEN 'null_required'
         WHEN u_n.netid IS NULL THEN 'null_key'
         WHEN u_d.c > 1 THEN 'duplicate_key'
    END AS reject_reason
  FROM u_n LEFT JOIN u_d ON u_n.netid = u_d.netid),
users_ok AS (SELECT * FROM users_checked WHERE reject_reason IS NULL)"""

_STUDENTS_CTE = """
s_n AS (SELECT id, lower(netid) AS netid, gpa, degree, major_id, minor_id, current_year,
               completion_year, credit_hours,
               CASE WHEN abs(gpa) < 9.995 THEN
                 CAST(round(CAST(CAST(gpa AS VARCHAR) AS DECIMAL(38,30)), 2) AS DECIMAL(3,2))
               END AS gpa_dec FROM students),
s_d AS (SELECT id, count(*) AS c FROM s_n WHERE id IS NOT NULL GROUP BY id),
students_checked AS (
  SELECT s_n.*,
    CASE WHEN gpa IS NOT NULL AND gpa_dec IS NULL THEN 'bad_number'
         WHEN length(netid) > 7 OR length(degree) > 5 THEN 'too_long'
         WHEN s_d.c > 1 THEN 'duplicate_key'
         WHEN netid IS NOT NULL AND netid NOT IN (SELECT netid FROM users_ok) THEN 'missing_parent'
    END AS reject_reason
  FROM s_n LEFT JOIN s_d ON s_n.id = s_d.id),
students_ok AS (SELECT * FROM students_checked WHERE reject_reason IS NULL)"""

_APPOINTMENTS_CTE = """
a_n AS (SELECT id, lower(netid) AS netid, upper(role) AS role, degree, department_id, level_num,
               office FROM appointments),
a_d AS (SELECT id, count(*) AS c FROM a_n WHERE id IS NOT NULL GROUP BY id),
appointments_checked AS (
  SELECT a_n.*,
    CASE WHEN length(netid) > 7 OR length(degree) > 5 THEN 'too_long'
         WHEN role IS NOT NULL AND role NOT IN ('FACULTY', 'STAFF') THEN 'bad_enum'
         WHEN a_d.c > 1 THEN 'duplicate_key'
         WHEN (netid IS NOT NULL AND netid NOT IN (SELECT netid FROM users_ok))
           OR (department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments))
           OR (level_num IS NOT NULL AND level_num NOT IN (SELECT level FROM levels))
           THEN 'missing_parent'
    END AS reject_reason
  FROM a_n LEFT JOIN a_d ON a_n.id = a_d.id),
appointments_ok AS (SELECT * FROM appointments_checked WHERE reject_reason IS NULL)"""

_COURSES_CTE = """
c_n AS (SELECT course_id, name, lower(faculty_id) AS faculty_id, upper(term) AS term,
               upper(modality) AS modality, credits, room_id, prerequisite_id FROM courses),
c_d AS (SELECT course_id, count(*) AS c FROM c_n WHERE course_id IS NOT NULL GROUP BY course_id),
courses_checked AS (
  SELECT c_n.*,
    CASE WHEN length(name) > 40 OR length(faculty_id) > 7 THEN 'too_long'
         WHEN (term IS NOT NULL AND term NOT IN ('FALL', 'SPRING', 'SUMMER'))
           OR (modality IS NOT NULL AND modality NOT IN ('IN-PERSON', 'ONLINE', 'HYBRID'))
           THEN 'bad_enum'
         WHEN c_n.course_id IS NULL THEN 'null_key'
         WHEN c_d.c > 1 THEN 'duplicate_key'
         WHEN faculty_id IS NOT NULL AND faculty_id NOT IN
              (SELECT netid FROM appointments_ok WHERE role = 'FACULTY' AND netid IS NOT NULL)
           THEN 'missing_parent'
    END AS reject_reason
  FROM c_n LEFT JOIN c_d ON c_n.course_id = c_d.course_id),
courses_ok AS (SELECT * FROM courses_checked WHERE reject_reason IS NULL)"""

_ENROLLMENTS_CTE = """
e_n AS (SELECT lower(student_id) AS student_id, course_id, score,
               CASE WHEN abs(score) < 999.995 THEN
                 CAST(round(CAST(CAST(score AS VARCHAR) AS DECIMAL(38,30)), 2) AS DECIMAL(5,2))
               END AS score_dec FROM enrollments),
enrollments_checked AS (
  SELECT student_id, course_id, score_dec AS score,
    CASE WHEN score IS NOT NULL AND score_dec IS NULL THEN 'bad_number'
         WHEN length(student_id) > 7 THEN 'too_long'
         WHEN (student_id IS NOT NULL AND student_id NOT IN
               (SELECT netid FROM students_ok WHERE netid IS NOT NULL))
           OR (course_id IS NOT NULL AND course_id NOT IN
               (SELECT course_id FROM courses_ok WHERE course_id IS NOT NULL))
           THEN 'missing_parent'
    END AS reject_reason
  FROM e_n),
enrollments_ok AS (SELECT * FROM enrollments_checked WHERE reject_reason IS NULL)"""

_ATTENDANCE_CTE = """
t_n AS (SELECT lower(student_id) AS student_id, course_id, date, upper(status) AS status
        FROM attendance),
pairs AS (SELECT DISTINCT student_id, course_id FROM enrollments_ok),
attendance_checked AS (
  SELECT t_n.*,
    CASE WHEN length(t_n.student_id) > 7 THEN 'too_long'
         WHEN status IS NOT NULL AND status NOT IN ('A', 'P') THEN 'bad_enum'
         WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.student_id = t_n.student_id
                          AND p.course_id = t_n.course_id) THEN 'not_enrolled'
         WHEN (t_n.student_id IS NOT NULL AND t_n.student_id NOT IN
               (SELECT netid FROM students_ok WHERE netid IS NOT NULL))
           OR (t_n.course_id IS NOT NULL AND t_n.course_id NOT IN
               (SELECT course_id FROM courses_ok WHERE course_id IS NOT NULL))
           THEN 'missing_parent'
    END AS reject_reason
  FROM t_n)"""

_LOANS_CTE = """
l_n AS (SELECT lower(borrower_id) AS borrower_id, book_id FROM loans),
loans_checked AS (
  SELECT l_n.borrower_id, l_n.book_id, current_date AS borrow_date,
    CAST(current_date + CASE upper(u.category) WHEN 'S' THEN 7 WHEN 'A' THEN 10 ELSE 5 END
         AS DATE) AS due_date,
    CASE WHEN length(l_n.borrower_id) > 7 THEN 'too_long'
         WHEN l_n.borrower_id IS NOT NULL AND u.netid IS NULL THEN 'missing_parent'
    END AS reject_reason
  FROM l_n LEFT JOIN users_ok u ON l_n.borrower_id = u.netid)"""

_BUS_CTE = """
bus_checked AS (
  SELECT 'departures' AS source, route, start_secs, CAST(NULL AS VARCHAR) AS stop_name,
         CAST(NULL AS INTEGER) AS offset_secs, CAST(NULL AS VARCHAR) AS reject_reason
  FROM departures
  UNION ALL
  SELECT 'stops', route, NULL, stop_name, offset_secs,
         CASE WHEN length(stop_name) > 30 THEN 'too_long' END FROM stops)"""

_CHAIN = [_USERS_CTE, _STUDENTS_CTE, _APPOINTMENTS_CTE, _COURSES_CTE, _ENROLLMENTS_CTE,
          _ATTENDANCE_CTE, _LOANS_CTE, _BUS_CTE]


def with_load_rules(upto: int, select: str) -> str:
    """A statement over the first ``upto`` checked relations of the load rules."""
    return "WITH " + ",".join(_CHAIN[:upto]) + "\n" + select


INGEST_USERS_SQL = with_load_rules(1, "SELECT * FROM users_checked")
INGEST_COURSES_SQL = with_load_rules(
    4, "SELECT course_id, name, faculty_id, term, modality, credits, room_id, prerequisite_id, "
       "reject_reason FROM courses_checked")
INGEST_ENROLLMENTS_SQL = with_load_rules(5, "SELECT * FROM enrollments_checked")
INGEST_ATTENDANCE_SQL = with_load_rules(6, "SELECT * FROM attendance_checked")
INGEST_LOANS_SQL = with_load_rules(1, _LOANS_CTE.replace("\nl_n AS", ", l_n AS", 1)
                               + "\nSELECT * FROM loans_checked")
INGEST_BUS_SCHEDULE_SQL = "WITH " + _BUS_CTE + "\nSELECT * FROM bus_checked"
QUARANTINE_SUMMARY_SQL = with_load_rules(8, """
SELECT table_name, reject_reason, count(*) AS n_rows,
       count(*) / max(n_total) AS share
FROM (
  SELECT 'users' AS table_name, reject_reason, (SELECT count(*) FROM users) AS n_total
    FROM users_checked
  UNION ALL SELECT 'students', reject_reason, (SELECT count(*) FROM students) FROM students_checked
  UNION ALL SELECT 'appointments', reject_reason, (SELECT count(*) FROM appointments)
    FROM appointments_checked
  UNION ALL SELECT 'courses', reject_reason, (SELECT count(*) FROM courses) FROM courses_checked
  UNION ALL SELECT 'enrollments', reject_reason, (SELECT count(*) FROM enrollments)
    FROM enrollments_checked
  UNION ALL SELECT 'attendance', reject_reason, (SELECT count(*) FROM attendance)
    FROM attendance_checked
  UNION ALL SELECT 'loans', reject_reason, (SELECT count(*) FROM loans) FROM loans_checked
  UNION ALL SELECT source, reject_reason,
    CASE source WHEN 'departures' THEN (SELECT count(*) FROM departures)
                ELSE (SELECT count(*) FROM stops) END FROM bus_checked)
WHERE reject_reason IS NOT NULL
GROUP BY table_name, reject_reason
""")
INGEST_BATCH_ALL_OR_NOTHING_SQL = with_load_rules(6, """
SELECT count(*) AS batch_rows, count(reject_reason) AS rejected_rows,
       CAST(CASE WHEN count(reject_reason) > 0 THEN 0 ELSE count(*) END AS BIGINT) AS written_rows,
       count(reject_reason) > 0 AS failed
FROM attendance_checked
""")
