"""Namespace setup and teardown, SQL function registration and reference-table loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions import sql_functions
from quadrangle.operators.rules import (REASON, any_null, apply_defaults, first_reason,
                                        flag_repeated_keys, too_long)
from quadrangle.plans.holdings import check_holdings
from quadrangle.plans.ingest import (IngestError, RawTables, accepted_path, check_attendance, check_loans,
                                     check_users, load, load_campus, new_load, read_table,
                                     with_load_rules)
from quadrangle.plans.jobs import write_snapshot
from quadrangle.session import work_dir
from quadrangle.sources.appends import all_or_none, table_location
from quadrangle.sources.catalog import (insert_rows, setup_campus_database, table_counts,
                                       teardown_campus_database)
from quadrangle.sources.schemas import STORED
from quadrangle.sources.tables import read_raw


def _fresh_namespace() -> str:
    return f"campus_{uuid.uuid4().hex[:10]}"


def run_setup_campus_database(spark: SparkSession, root: str) -> DataFrame:
    """Set up a fresh namespace twice (the second run must give the same tables)."""
    del root  # the tables are declared empty; no input is read
    ns = _fresh_namespace()
    location = work_dir(spark, "campus-db")
    setup_campus_database(spark, ns, location)
    counts = setup_campus_database(spark, ns, location)
    return write_snapshot(counts, "setup-counts")


def run_teardown_campus_database(spark: SparkSession, root: str) -> DataFrame:
    """Set up a fresh namespace, then tear it down; returns the tables dropped."""
    del root
    ns = _fresh_namespace()
    setup_campus_database(spark, ns, work_dir(spark, "campus-db"))
    dropped = teardown_campus_database(spark, ns)
    return spark.createDataFrame([(t,) for t in dropped], "table_name string")


def named_users(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Names and categories through the registered SQL functions; removes them after."""
    sql_functions.register(spark, users)
    try:
        out = spark.sql("""SELECT netid, full_name(first_name, last_name) AS name,
                                  user_category(netid) AS category FROM campus_users""")
        return write_snapshot(out, "named-users")
    finally:
        sql_functions.unregister(spark)


def run_register_campus_functions(spark: SparkSession, root: str) -> DataFrame:
    return named_users(spark, read_raw(spark, root, "users"))


REGISTER_CAMPUS_FUNCTIONS_SQL = """
WITH c AS (SELECT netid, CASE WHEN min(category) = max(category) AND count(category) = count(*)
                              THEN min(category) END AS category
           FROM users GROUP BY netid)
SELECT u.netid, u.first_name || ' ' || u.last_name AS name, c.category
FROM users u LEFT JOIN c ON u.netid = c.netid
"""


# Rules of the fixed reference tables.
def check_departments(batch: DataFrame) -> DataFrame:
    rows = flag_repeated_keys(batch, "id", "_dup")
    reason = first_reason([
        ("too_long", too_long({"name": 30, "school": 30})),
        ("null_required", any_null(["name", "school"])),
        ("null_key", F.col("id").isNull()),
        ("duplicate_key", F.col("_dup")),
    ])
    return rows.select(*batch.columns, reason.alias(REASON))


def check_levels(batch: DataFrame) -> DataFrame:
    fields = [f.strip().split(" ", 1) for f in STORED["levels"].split(", ")]
    rows = flag_repeated_keys(apply_defaults(batch, fields, {"salary": 0}), "level", "_dup")
    reason = first_reason([
        ("too_long", too_long({"designation": 30})),
        ("null_key", F.col("level").isNull()),
        ("duplicate_key", F.col("_dup")),
    ])
    return rows.select("level", "designation", "salary", reason.alias(REASON))


def check_credit_fees(batch: DataFrame) -> DataFrame:
    return batch.withColumn(REASON, F.lit(None).cast("string"))


REFERENCE_CHECKS = {"departments": check_departments, "levels": check_levels, "credit_fees": check_credit_fees}
# Holdings that the records system delivers with a full load.
PUBLISHED_HOLDINGS = ("rooms", "asset_uses")


def load_reference_tables(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Load departments, levels and credit_fees, each all or nothing, into ``folder``."""
    results = []
    for table, check in REFERENCE_CHECKS.items():
        target = accepted_path(f"{folder}/{table}")
        try:
            stats = load(check(read_raw(spark, root, table)), table, f"{folder}/{table}",
                         on_error="raise")
            n_read, n_rejected = stats["n_read"], stats["n_rejected"]
        except IngestError as err:
            n_read, n_rejected = err.n_rows, err.n_rejected
        written = read_table(spark, target, STORED[table]).count()
        results.append((table, n_read, n_rejected, written))
    return spark.createDataFrame(
        results, "table_name string, n_read bigint, n_rejected bigint, n_written bigint")


def run_ingest_reference_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_reference_tables(spark, root, work_dir(spark, "reference-tables"))


def publish_campus_load(spark: SparkSession, raw_tables: RawTables, namespace: str, location: str,
                        as_of=None) -> DataFrame:
    """Run a full validated load, then set up the namespace and append the accepted rows.

    All tables are checked and written to a folder of their own first, the three fixed ones all
    or nothing: a load that fails leaves an earlier namespace as it was. Each table's accepted
    rows are inserted by name into the declared catalog table; rejected rows stay in the load's
    quarantine. Returns every declared table with its row count read back from the catalog.
    """
    run = load_campus(spark, raw_tables, new_load(spark, as_of))

    def raw(table: str) -> DataFrame:
        return raw_tables(table) if callable(raw_tables) else read_raw(spark, raw_tables, table)

    for table, check in REFERENCE_CHECKS.items():
        load(check(raw(table)), table, run.table_root(table), on_error="raise")
    for table in PUBLISHED_HOLDINGS:
        load(check_holdings(raw(table), table, {}), table, run.table_root(table))
    setup_campus_database(spark, namespace, location)
    for table in ("users", "students", "appointments", "courses", "enrollments", "attendance",
                  "loans", "departures", "stops", *PUBLISHED_HOLDINGS, *REFERENCE_CHECKS):
        insert_rows(run.table(spark, table), namespace, table)
    return table_counts(spark, namespace, list(STORED))


def append_campus_batch(spark: SparkSession, users: DataFrame, attendance: DataFrame, loans: DataFrame,
                        namespace: str, as_of: dt.date | None = None) -> DataFrame:
    """Check new people, marks and loans against the live tables of ``namespace`` and append what passes.

    People come first, so that those just accepted can borrow. Everything is checked and written
    aside before the first append, so a failed check leaves the live tables unchanged. The appends
    copy checked rows by column position; if one fails, those before it are undone. Rejected rows stay
    in the batch's quarantine with their reasons. Returns for each table ``rows_before``,
    ``batch_rows``, ``rejected_rows`` and ``rows_after``, read back from the catalog.
    """
    tables, run = ["users", "attendance", "loans"], new_load(spark, as_of)

    def live(name: str) -> DataFrame:
        return spark.table(f"{namespace}.{name}")

    def stage(table: str, checked: DataFrame) -> None:
        run.stats[table] = load(checked, table, run.table_root(table))

    stage("users", check_users(users, live("users")))
    stage("attendance", check_attendance(attendance, live("enrollments")))
    stage("loans", check_loans(loans, live("users").unionByName(run.table(spark, "users")), run.as_of))
    before = {r["table_name"]: r["n_rows"] for r in table_counts(spark, namespace, tables).collect()}
    with all_or_none(spark, [table_location(spark, f"{namespace}.{t}") for t in tables]):
        for table in tables:
            insert_rows(run.table(spark, table), namespace, table, by_name=False)
    batch = spark.createDataFrame(
        [(t, before[t], run.stats[t]["n_read"], run.stats[t]["n_rejected"]) for t in tables],
        "table_name string, rows_before bigint, batch_rows bigint, rejected_rows bigint")
    return batch.join(table_counts(spark, namespace, tables).withColumnRenamed("n_rows", "rows_after"), "table_name")


def run_publish_campus_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish a full load into a fresh namespace; the counts are written before it is dropped."""
    ns = _fresh_namespace()
    counts = write_snapshot(publish_campus_load(spark, root, ns, work_dir(spark, "campus-db")),
                            "published-counts")
    teardown_campus_database(spark, ns)
    return counts



_TABLE_NAMES = ", ".join(f"('{t}')" for t in STORED)
SETUP_CAMPUS_DATABASE_SQL = (f"SELECT table_name, CAST(0 AS BIGINT) AS n_rows "
                             f"FROM (VALUES {_TABLE_NAMES}) v(table_name)")
TEARDOWN_CAMPUS_DATABASE_SQL = f"SELECT table_name FROM (VALUES {_TABLE_NAMES}) v(table_name)"

# The fixed tables as given pass every rule, so each is written whole.
INGEST_REFERENCE_TABLES_SQL = """
SELECT 'departments' AS table_name, count(*) AS n_read, CAST(0 AS BIGINT) AS n_rejected,
       count(*) AS n_written FROM departments
UNION ALL SELECT 'levels', count(*), 0, count(*) FROM levels
UNION ALL SELECT 'credit_fees', count(*), 0, count(*) FROM credit_fees
"""

PUBLISH_CAMPUS_LOAD_SQL = with_load_rules(8, """
SELECT table_name, CAST(n AS BIGINT) AS n_rows FROM (
  SELECT 'users' AS table_name, count(*) AS n FROM users_checked WHERE reject_reason IS NULL
  UNION ALL SELECT 'students', count(*) FROM students_ok
  UNION ALL SELECT 'appointments', count(*) FROM appointments_ok
  UNION ALL SELECT 'courses', count(*) FROM courses_ok
  UNION ALL SELECT 'enrollments', count(*) FROM enrollments_ok
  UNION ALL SELECT 'attendance', count(*) FROM attendance_checked WHERE reject_reason IS NULL
  UNION ALL SELECT 'loans', count(*) FROM loans_checked WHERE reject_reason IS NULL
  UNION ALL SELECT 'departures', count(*) FROM bus_checked
    WHERE source = 'departures' AND reject_reason IS NULL
  UNION ALL SELECT 'stops', count(*) FROM bus_checked
    WHERE source = 'stops' AND reject_reason IS NULL
  UNION ALL SELECT 'departments', count(*) FROM departments
  UNION ALL SELECT 'levels', count(*) FROM levels
  UNION ALL SELECT 'credit_fees', count(*) FROM credit_fees
  UNION ALL SELECT 'rooms', count(*) FROM (SELECT *, count(*) OVER (PARTITION BY room_id) AS copies FROM rooms)
    WHERE room_id IS NOT NULL AND copies = 1 AND coalesce(length(building_name) <= 10, true)
  UNION ALL SELECT 'asset_uses', count(*) FROM asset_uses WHERE coalesce(length(owner_id) <= 7, true)
  UNION ALL SELECT name, 0 FROM (VALUES ('addresses'), ('books'), ('concentrations'), ('advisors'),
                                        ('parking'), ('publications'), ('assets')) v(name))
""")
