"""New rows are checked against live tables and appended; a failed load replaces nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quadrangle.plans import admin
from quadrangle.plans.ingest import IngestError
from quadrangle.session import work_dir
from quadrangle.sources import catalog
from quadrangle.sources.schemas import RAW
from quadrangle.sources.tables import read_raw

DAY, COURSE = dt.date(2025, 9, 1), Decimal("101.01")


def _person(netid, password="hidden-word", category="S"):
    # A made-up person, for the test only.
    return (netid, password, "Ada", "Moss", f"{netid}@email.com", 1, None, DAY, category)


@pytest.fixture
def namespace(spark):
    name = "quadrangle_append_test"
    catalog.setup_campus_database(spark, name, work_dir(spark, "campus-db"))
    yield name
    catalog.teardown_campus_database(spark, name)


def test_batch_is_checked_against_live_tables_and_appended_by_position(spark, namespace):
    people = spark.createDataFrame([_person("old0001")], RAW["users"]).drop("password")
    catalog.insert_rows(people, namespace, "users")
    catalog.insert_rows(spark.createDataFrame([("old0001", COURSE)], "student_id string, course_id decimal(7,2)"),
                        namespace, "enrollments")
    users = spark.createDataFrame([_person("OLD0001"), _person("new0001", category="A"), _person("new0002", "short")],
                                  RAW["users"])
    marks = spark.createDataFrame([("old0001", COURSE, DAY, "p"), ("new0001", COURSE, DAY, "P")], RAW["attendance"])
    loans = spark.createDataFrame([("new0001", 5, None, None), ("new0002", 5, None, None), (None, 6, None, None)],
                                  RAW["loans"])
    got = {tuple(r) for r in admin.append_campus_batch(spark, users, marks, loans, namespace, DAY).collect()}
    assert got == {("users", 1, 3, 2, 2), ("attendance", 0, 2, 1, 1), ("loans", 0, 3, 1, 2)}
    stored = spark.table(f"{namespace}.users")
    assert "password" not in stored.columns
    assert {(r.netid, r.email, r.category) for r in stored.collect()} == {
        ("old0001", "old0001@email.com", "S"), ("new0001", "new0001@email.com", "A")}
    assert {(r.borrower_id, r.due_date) for r in spark.table(f"{namespace}.loans").collect()} == {
        ("new0001", DAY + dt.timedelta(10)), (None, DAY + dt.timedelta(5))}


def test_failed_load_keeps_the_published_tables(spark, small, namespace):
    catalog.insert_rows(spark.createDataFrame([(3, 900)], RAW["credit_fees"]), namespace, "credit_fees")

    def tables(name):
        rows = read_raw(spark, small, name).limit(20)
        return rows.unionByName(rows) if name == "departments" else rows  # repeated keys fail the load

    with pytest.raises(IngestError):
        admin.publish_campus_load(spark, tables, namespace, work_dir(spark, "campus-db"))
    assert [tuple(r) for r in spark.table(f"{namespace}.credit_fees").collect()] == [(3, 900)]


def test_failed_append_is_undone_in_all_tables(spark, namespace, monkeypatch):
    """The third append fails after writing; the tables are then as they were."""
    catalog.insert_rows(spark.createDataFrame([_person("old0001")], RAW["users"]).drop("password"), namespace, "users")
    catalog.insert_rows(spark.createDataFrame([("old0001", COURSE)], "student_id string, course_id decimal(7,2)"),
                        namespace, "enrollments")
    insert, done = catalog.insert_rows, []

    def third_fails(rows, *target, **options):
        insert(rows, *target, **options)
        done.append(target)
        if len(done) == 3:
            raise OSError("disk full")

    monkeypatch.setattr(admin, "insert_rows", third_fails)
    users = spark.createDataFrame([_person("new0001")], RAW["users"])
    marks = spark.createDataFrame([("old0001", COURSE, DAY, "P")], RAW["attendance"])
    loans = spark.createDataFrame([("new0001", 5, None, None)], RAW["loans"])
    with pytest.raises(OSError):
        admin.append_campus_batch(spark, users, marks, loans, namespace, DAY)
    assert {r["table_name"]: r["n_rows"] for r in catalog.table_counts(
        spark, namespace, ["users", "attendance", "loans"]).collect()} == {"users": 1, "attendance": 0, "loans": 0}
    monkeypatch.undo()
    admin.append_campus_batch(spark, users, marks, loans, namespace, DAY)
    assert spark.table(f"{namespace}.users").count() == 2
